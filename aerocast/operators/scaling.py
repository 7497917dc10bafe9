"""Feature scalers fitted with plain aggregations.

MLlib's ``StandardScaler`` uses the sample deviation and does not centre by default, and its
``RobustScaler`` does not interpolate quantiles and zeroes columns with zero spread. These
scalers fit one small statistics table (one row per feature) with a single aggregation over the
training rows and apply it as column arithmetic, so scaling stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 10_000  # rank error 1/10,000 of the rows


def _long(stats: DataFrame, features: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Turn a one-row wide aggregate ``{stat}__{feature}`` into one row per feature."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), *[F.col(f"{n}__{i}").alias(n) for n in names])
        for i, f in enumerate(features)
    ])).alias("r")
    return stats.select(rows).select("r.*")


def standard_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: mean and population standard deviation (scale 1.0 when it is 0)."""
    aggs = []
    for i, f in enumerate(features):
        c = F.col(f).cast("double")
        aggs += [F.avg(c).alias(f"mean__{i}"), F.stddev_pop(c).alias(f"sd__{i}")]
    long = _long(df.agg(*aggs), features, ["mean", "sd"])
    return long.select("feature", "mean", F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"))


def exact_quantiles(df: DataFrame, features: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """Per feature the interpolated quantiles ``q``, at 0-based positions share*(n-1) of its non-null values."""
    values = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]))).select("col.*")
    return quantiles_by_feature(values, shares)


def quantiles_by_feature(values: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Interpolated quantiles ``q`` of ``x`` for each key ``feature``, nulls left out.

    A sketch gives each quantile a narrow range of values that must hold it. Values below the range
    are only counted, and just the distinct values inside it are put in order.
    """
    values = values.filter("x IS NOT NULL")
    margin = 3.0 / APPROX_ACCURACY
    edges = [min(1.0, max(0.0, s + d)) for s in shares for d in (-margin, margin)]
    sketch = values.groupBy("feature").agg(F.percentile_approx("x", edges, APPROX_ACCURACY).alias("e"), F.count("*").alias("n"), F.min("x").alias("least"), F.max("x").alias("most"))
    # Few values need no narrower range; next to the ends the sketch's error could leave out the extremes.
    few = F.col("n") < APPROX_ACCURACY
    ranges = sketch.select("feature", F.explode(F.array(*[F.struct(
        F.lit(i).alias("k"), (F.col("n") - 1).cast("double").alias("top"), F.lit(float(s)).alias("share"),
        F.when(few | F.lit(s <= margin), F.col("least")).otherwise(F.col("e")[2 * i]).alias("low"),
        F.when(few | F.lit(s >= 1 - margin), F.col("most")).otherwise(F.col("e")[2 * i + 1]).alias("high")) for i, s in enumerate(shares)])).alias("r")).select("feature", "r.*")
    placed = values.join(ranges, "feature").filter("x <= high")
    inside = F.when(F.col("x") >= F.col("low"), F.col("x"))
    counts = placed.groupBy("feature", "k", "share", "top", inside.alias("x")).agg(F.count("*").alias("c"))
    upto = F.sum("c").over(Window.partitionBy("feature", "k").orderBy(F.col("x").asc_nulls_first()))
    at = F.col("share") * F.col("top")
    ranked = counts.withColumn("upto", upto).filter("x IS NOT NULL")
    pick = ranked.groupBy("feature", "k").agg(
        F.min(F.when(F.col("upto") > F.floor(at), F.col("x"))).alias("a"), F.min(F.when(F.col("upto") > F.ceil(at), F.col("x"))).alias("b"),
        F.first(at - F.floor(at)).alias("part"))
    value = F.col("a") + (F.coalesce("b", "a") - F.col("a")) * F.col("part")
    return pick.groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("k", value.alias("v"))))["v"].alias("q"))


def robust_stats(df: DataFrame, features: Sequence[str], exact: bool = True, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per feature: quartiles, median and interquartile range (scale 1.0 when the range is 0).

    ``exact=True`` interpolates at position q*(n-1) like the usual quantile definition;
    ``exact=False`` uses ``percentile_approx`` (a mergeable sketch), which is enough to fit models.
    """
    shares = [0.25, 0.5, 0.75]
    if exact:
        long = exact_quantiles(df, features, shares)
    else:
        long = _long(df.agg(*[F.percentile_approx(F.col(f).cast("double"), shares, accuracy).alias(f"q__{i}") for i, f in enumerate(features)]), features, ["q"])
    iqr = F.col("q")[2] - F.col("q")[0]
    return long.select(
        "feature", F.col("q")[0].cast("double").alias("q1"), F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q3"), iqr.cast("double").alias("iqr"),
        F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).cast("double").alias("scale"),
    )


def collect_stats(stats: DataFrame, center: str) -> dict[str, tuple[float, float]]:
    """The fitted statistics (one small row per feature) as ``{feature: (center, scale)}``."""
    return {r["feature"]: (float(r[center] or 0.0), float(r["scale"] or 1.0)) for r in stats.collect()}


def apply_scaling(df: DataFrame, fitted: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each fitted feature ``x`` by ``(x - center) / scale``."""
    cols = [
        ((F.col(c).cast("double") - F.lit(fitted[c][0])) / F.lit(fitted[c][1])).alias(c) if c in fitted else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)
