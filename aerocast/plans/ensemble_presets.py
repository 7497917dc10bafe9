"""Do the sequence and the seasonal member improve the ensemble?

All five members are pipelines fitted once on the same written table of scaled training rows. Their
test predictions are then blended under the preset weights for three, four and five members.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.operators.ensemble import PRESETS, Ensemble, Member, blend, renormalise
from aerocast.operators.metrics import metric_columns
from aerocast.operators.stages import ColumnScaler, HeldOutRidge, SeasonalTerms, SequenceWindows
from aerocast.plans import research as R
from aerocast.session import cut_lineage, new_scratch_path
from aerocast.tables import read_table

SEASONAL_PENALTY = 0.1


def sequence_member() -> Member:
    """Ridge regression on the scaled features of the 24 rows before."""
    name = "sequence_regression"
    return Member(name, Pipeline(stages=[
        SequenceWindows(inputCol="standardised", outputCol="window"),
        HeldOutRidge(featuresCol="window", weightCol="whole_window", labelCol="label", predictionCol=f"pred_{name}")]))


def seasonal_member() -> Member:
    """Trend and seasons from the time alone; they multiply, so the regression is on logarithms."""
    name = "seasonal_regression"
    return Member(name, Pipeline(stages=[
        SeasonalTerms(inputCol="ts", outputCol="season"),
        LinearRegression(featuresCol="season", labelCol="log_label", predictionCol="log_prediction", regParam=SEASONAL_PENALTY, elasticNetParam=0.0),
        SQLTransformer(statement=f"SELECT *, greatest(expm1(log_prediction), 0) AS pred_{name} FROM __THIS__")]))


def scaled_table(rows: DataFrame) -> DataFrame:
    """The training table with ``split``, ``label``, ``log_label`` and its features as vectors, scaled on training rows.

    ``features`` is scaled robustly and ``standardised`` by mean and deviation.
    """
    table = R.materialized_training_table(rows)
    names = R.model_features(table)
    data = table.join(R.table_splits(rows, table), "case_id").withColumn("label", F.col("pm10").cast("double"))
    data = data.withColumn("log_label", F.log1p(F.greatest("label", F.lit(0.0))))
    scalers = Pipeline(stages=[ColumnScaler(inputCols=names, outputCol="features", kind="robust"), ColumnScaler(inputCols=names, outputCol="standardised")])
    scaled = scalers.fit(data.filter("split = 'train'")).transform(data)
    return cut_lineage(scaled.select("case_id", "row_no", "ts", "split", "label", "log_label", "features", "standardised"), "scaled-features")


def held_out_predictions(rows: DataFrame, member: Member) -> DataFrame:
    """One member fitted on the training cases: its ``prediction`` and the ``label`` of every test row."""
    data = scaled_table(rows)
    scored = member.estimator.fit(data.filter("split = 'train'")).transform(data.filter("split = 'test'"))
    return scored.select("case_id", "row_no", F.col(f"pred_{member.name}").alias("prediction"), "label")


def preset_predictions(rows: DataFrame) -> DataFrame:
    """Per test row, preset (``members`` in it) and model: ``prediction``, ``label`` and the model's ``weight`` there."""
    data = scaled_table(rows)
    ensemble = Ensemble([*R.standard_members(), sequence_member(), seasonal_member()]).fit(data.filter("split = 'train'"))
    names = [m.name for m in ensemble.members]
    entries = []
    for n, weights in PRESETS.items():
        weights = renormalise(weights, [m.trained for m in ensemble.members[:n]])
        columns = [F.col(f"pred_{name}").cast("double") for name in names[:n]]
        models = [*zip(names, columns, map(F.lit, weights)), ("ensemble", blend(columns, weights), F.lit(None).cast("double"))]
        entries += [F.struct(F.lit(n).alias("members"), F.lit(name).alias("model"), p.alias("prediction"), w.alias("weight")) for name, p, w in models]
    scored = ensemble.transform(data.filter("split = 'test'"))
    return scored.select("case_id", "row_no", "label", F.explode(F.array(*entries)).alias("e")).select("case_id", "row_no", "label", "e.*")


def compare_presets(predictions: DataFrame) -> DataFrame:
    """Errors of every model in every preset; ``best`` marks the blend with the lowest mean absolute error."""
    scores = predictions.filter("prediction IS NOT NULL").groupBy("members", "model").agg(F.first("weight").alias("weight"), *metric_columns("label", "prediction"))
    blends = F.when(F.col("model") == "ensemble", F.struct("mae", "members"))
    best = F.min(blends).over(Window.partitionBy(F.lit(1)))  # a row per preset and model
    return scores.select("members", "model", "weight", "mae", "rmse", "r2", F.coalesce(blends == best, F.lit(False)).alias("best"))


def compare_ensemble_presets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every preset's test predictions and compare the presets by them."""
    path = new_scratch_path(spark, "preset-predictions")
    preset_predictions(read_table(spark, data_dir, "feature_rows")).write.parquet(path)
    return compare_presets(spark.read.parquet(path))


def sequence_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out_predictions(read_table(spark, data_dir, "feature_rows"), sequence_member())


def seasonal_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out_predictions(read_table(spark, data_dir, "feature_rows"), seasonal_member())
