"""Pipeline stages on hand-made series, and the acceptance rules of the trained members."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from aerocast.operators.stages import ColumnScaler, HeldOutRidge, SequenceWindows
from aerocast.plans import ensemble_presets as P
from aerocast.plans import research


@pytest.fixture(scope="module")
def series(spark):
    # Made-up series of 6, 3 and 1 rows; column b has no spread.
    rows = [(case, i, float(10 * i + n), 5.0, float(i)) for n, (case, size) in enumerate([("x", 6), ("y", 3), ("z", 1)]) for i in range(size)]
    return spark.createDataFrame(rows, "case_id string, row_no long, a double, b double, label double").withColumn("ts", F.col("row_no"))


def test_windows_hold_the_rows_before_and_mark_whole_ones(series):
    stages = Pipeline(stages=[ColumnScaler(inputCols=["a"], outputCol="v"), SequenceWindows(inputCol="v", outputCol="w", length=4)])
    model = stages.fit(series)
    centre, scale = (model.stages[0].getOrDefault(p)[0] for p in ("centres", "scales"))
    got = {(r.case_id, r.row_no): ([round(x * scale + centre) for x in r.w], r.whole_window)
           for r in model.transform(series).withColumn("w", vector_to_array("w")).collect()}
    assert got["x", 5] == ([10, 20, 30, 40], 1.0) and got["x", 4] == ([0, 10, 20, 30], 1.0)
    assert got["x", 2] == ([0, 0, 0, 10], 0.0) and got["x", 0] == ([0] * 4, 0.0)
    assert got["y", 2] == ([1, 1, 1, 11], 1.0) and got["y", 1][1] == 0.0 and got["z", 0] == ([2] * 4, 0.0)


@pytest.mark.parametrize("kind", ["standard", "robust"])
def test_saved_pipeline_scales_and_predicts_identically(series, kind, tmp_path):
    stages = [ColumnScaler(inputCols=["a", "b"], outputCol="v", kind=kind), SequenceWindows(inputCol="v", outputCol="w", length=2),
              HeldOutRidge(featuresCol="w", weightCol="whole_window", labelCol="label", predictionCol="p", penalties=[0.1, 1.0])]
    model = Pipeline(stages=stages).fit(series)
    model.write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    columns = ["case_id", "row_no", "v", "w", "p"]
    before, after = (sorted(map(tuple, m.transform(series).select(columns).collect())) for m in (model, loaded))
    assert before == after and all(r[2][1] == 0 and math.isfinite(r[4]) for r in before)


def test_presets(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet")
    P.preset_predictions(rows).write.parquet(str(tmp_path / "p"))
    predictions = spark.read.parquet(str(tmp_path / "p")).cache()
    got = {(r.members, r.model): r for r in P.compare_presets(predictions).collect()}
    names = ["gbt_subsampled", "gbt_absolute", "random_forest", "sequence_regression", "seasonal_regression"]
    assert set(got) == {(n, m) for n in (3, 4, 5) for m in [*names[:n], "ensemble"]}
    assert [got[5, m].weight for m in names] == [0.1, 0.2, 0.4, 0.2, 0.1] and got[5, "ensemble"].weight is None
    table = research.materialized_training_table(rows)
    split = table.join(research.table_splits(rows, table), "case_id")
    mean = split.filter("split = 'train'").agg(F.avg("pm10")).first()[0]
    test = [r.pm10 for r in split.filter("split = 'test'").select("pm10").collect()]
    naive = math.sqrt(sum((y - mean) ** 2 for y in test) / len(test))
    for (n, model), r in got.items():
        own = predictions.filter((F.col("members") == n) & (F.col("model") == model)).select("label", "prediction").collect()
        assert len(own) == len(test)
        assert math.isclose(r.mae, sum(abs(x.label - x.prediction) for x in own) / len(own), rel_tol=1e-6)
        assert r.rmse < naive and (model == "ensemble" or r.mae == pytest.approx(got[5, model].mae))
    best = min((got[n, "ensemble"].mae, n) for n in (3, 4, 5))[1]
    assert [k for k, r in got.items() if r.best] == [(best, "ensemble")]


@pytest.mark.parametrize("job", [research.gbt_subsampled_job, research.random_forest_job])
def test_tree_members_beat_the_training_mean(spark, sf001, job):
    got = job(spark, sf001).agg(F.avg((F.col("prediction") - F.col("label")) ** 2).alias("e"), F.var_pop("label").alias("v")).first()
    assert got.e < got.v
