"""Refit the serving model with newer cases and promote it only if it forecasts the newest ones better.

A model store is a folder with one saved bundle per version, the test predictions that each was
judged by, and a log of promotions. The version promoted last serves. A version is promoted after
it has been saved in full, and earlier ones stay, so promoting one of them again goes back to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.plans import serving_model
from aerocast.plans.case_series import load_cases
from aerocast.plans.splits import split_temporal
from aerocast.session import cut_lineage, new_scratch_path

RESULT = "model string, training_samples long, test_samples long, mae double, serving boolean"


class ModelStore:
    """Versions of the serving model below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _promotions(self) -> list[str]:
        if not serving_model._exists(self.spark, f"{self.folder}/promotions"):
            return []
        log = self.spark.read.schema("number long, version string").json(f"{self.folder}/promotions")
        return [r["version"] for r in log.orderBy("number").collect()]  # one row a promotion

    def save(self, version: str, bundle: serving_model.Bundle) -> None:
        serving_model.save_bundle(self.spark, bundle, f"{self.folder}/versions/{version}")

    def promote(self, version: str) -> None:
        """Let a saved version serve from now on."""
        row = self.spark.createDataFrame([(len(self._promotions()), version)], "number long, version string")
        row.coalesce(1).write.mode("append").json(f"{self.folder}/promotions")

    def serving(self) -> str | None:
        """The version that serves; ``None`` before the first promotion."""
        return next(reversed(self._promotions()), None)

    def load(self, version: str | None = None) -> serving_model.Bundle | None:
        """A version's bundle, by default that of the one that serves."""
        version = version or self.serving()
        return version and serving_model.load_bundle(self.spark, f"{self.folder}/versions/{version}")

    def judge(self, version: str, bundle: serving_model.Bundle, test: DataFrame) -> float | None:
        """Write the version's predictions of the test samples; their mean absolute error, or ``None`` without samples."""
        path = f"{self.folder}/predictions/{version}"
        bundle.score(test).select("case_id", "station_pos", F.col("label").cast("double").alias("label"), "prediction").write.parquet(path)
        return self.spark.read.parquet(path).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]


def dated_samples(cases: DataFrame) -> DataFrame:
    """Usable holdout samples with a label time, and the part (``split``) of their case in time order."""
    samples = serving_model.holdout_features(cases).filter("label IS NOT NULL AND label_time IS NOT NULL AND NOT degraded")
    return samples.join(split_temporal(cases).select("case_id", "split"), "case_id")


def retrain_and_promote(samples: DataFrame, store: ModelStore) -> DataFrame:
    """Fit ``current`` on training cases and ``candidate`` on validation cases too; promote the better one.

    Both are judged on the test cases, which are the newest. The candidate replaces the current
    model if its error is lower, or if only it has one. A model without training samples is neither
    saved nor judged.
    """
    samples = cut_lineage(samples, "dated-samples")
    test = samples.filter("split = 'test'").drop("split")
    parts = {"current": samples.filter("split = 'train'"), "candidate": samples.filter("split IN ('train', 'valid')")}
    errors = {}
    for version, part in parts.items():
        bundle = serving_model.fit(part.drop("split"))
        if bundle is not None:
            store.save(version, bundle)
            errors[version] = store.judge(version, bundle, test)
            if version == "current":
                store.promote(version)
    current, candidate = errors.get("current"), errors.get("candidate")
    better = candidate is not None and (current is None or candidate < current)
    if better:
        store.promote("candidate")
    n_test = test.count()
    rows = [(version, part.count(), n_test, errors.get(version), better == (version == "candidate")) for version, part in parts.items()]
    return store.spark.createDataFrame(rows, RESULT)


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ModelStore(spark, new_scratch_path(spark, "model-store"))
    return retrain_and_promote(dated_samples(load_cases(spark, data_dir)), store)
