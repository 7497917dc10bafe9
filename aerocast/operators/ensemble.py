"""Weighted ensembles of regressors: weight presets, fitting with isolated failures, blending.

Members are any ``pyspark.ml`` estimators that add a prediction column. Each member is fitted on
the same (cached) training table; a member that fails gets weight 0 and the others are
renormalised. Scoring appends one prediction column per member and blends them row by row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Preset weights by member list: three members, plus a sequence member, plus a seasonal member.
PRESETS = {
    3: (0.1, 0.3, 0.6),
    4: (0.1, 0.25, 0.5, 0.15),
    5: (0.1, 0.2, 0.4, 0.2, 0.1),
}
STANDARD_MEMBERS = ("gbt_subsampled", "gbt_absolute", "random_forest", "sequence_regression", "seasonal_regression")


def preset_weights(members: Sequence[str]) -> list[float]:
    """Preset weights for the standard member lists (in order), else equal weights."""
    names = tuple(members)
    if names == STANDARD_MEMBERS[: len(names)] and len(names) in PRESETS:
        return list(PRESETS[len(names)])
    return [1.0 / len(names)] * len(names) if names else []


def renormalise(weights: Sequence[float], trained: Sequence[bool]) -> list[float]:
    """Zero failed members and divide the rest by their sum; fail when every member failed."""
    kept = [w if ok else 0.0 for w, ok in zip(weights, trained)]
    total = sum(kept)
    if total <= 0:
        raise RuntimeError("every ensemble member failed to train")
    return [w / total for w in kept]


def blend(preds: Sequence[Column], weights: Sequence[float]) -> Column:
    """Σ w·p / Σ w over members with a non-null prediction and positive weight; NULL if none."""
    num = F.lit(0.0)
    den = F.lit(0.0)
    for p, w in zip(preds, weights):
        if w <= 0:
            continue
        num = num + F.when(p.isNotNull(), p * F.lit(w)).otherwise(F.lit(0.0))
        den = den + F.when(p.isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
    return F.when(den > 0, num / den)


@dataclass
class Member:
    """A named ensemble member: an estimator, or a column expression for fixed rules."""

    name: str
    estimator: Estimator | None = None
    rule: Column | None = None
    model: Model | None = None
    trained: bool = False
    error: str | None = None


@dataclass
class Ensemble:
    members: list[Member]
    weights: list[float] = field(default_factory=list)
    features_col: str = "features"

    def fit(self, train: DataFrame, label: str = "label") -> "Ensemble":
        for m in self.members:
            try:
                if m.estimator is not None:
                    est = m.estimator.copy()
                    for p, v in (("featuresCol", self.features_col), ("labelCol", label), ("predictionCol", f"pred_{m.name}")):
                        if est.hasParam(p):
                            est.set(est.getParam(p), v)
                    m.model = est.fit(train)
                m.trained = True
            except Exception as e:  # a failed member is isolated, not fatal
                m.trained, m.error = False, f"{type(e).__name__}: {e}"
        base = self.weights or preset_weights([m.name for m in self.members])
        self.weights = renormalise(base, [m.trained for m in self.members])
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``pred_<member>`` for every member (NULL for failed ones) and ``blend``."""
        out = df
        for m in self.members:
            col = f"pred_{m.name}"
            if m.trained and m.model is not None:
                try:
                    out = m.model.transform(out)
                    continue
                except Exception:
                    pass
            out = out.withColumn(col, m.rule if (m.trained and m.rule is not None) else F.lit(None).cast("double"))
        preds = [F.col(f"pred_{m.name}") for m in self.members]
        return out.withColumn("blend", blend(preds, self.weights))

    def weights_table(self, spark) -> DataFrame:
        rows = [(m.name, bool(m.trained), float(w)) for m, w in zip(self.members, self.weights)]
        return spark.createDataFrame(rows, "member string, trained boolean, weight double")

    def long_predictions(self, scored: DataFrame, keys: Sequence[str], label: str = "label") -> DataFrame:
        """One row per input row and model (members, then ``ensemble``) with its weight."""
        entries = [
            F.struct(F.lit(m.name).alias("model"), F.col(f"pred_{m.name}").cast("double").alias("prediction"),
                     F.lit(w).cast("double").alias("weight"))
            for m, w in zip(self.members, self.weights)
        ]
        entries.append(F.struct(F.lit("ensemble").alias("model"), F.col("blend").alias("prediction"),
                                F.lit(None).cast("double").alias("weight")))
        return scored.select(*keys, F.col(label).alias("label"), F.explode(F.array(*entries)).alias("e")).select(
            *keys, "label", "e.model", "e.prediction", "e.weight"
        )
