"""The day-ahead model beats the baseline on later days and knows nothing of the day it forecasts."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from aerocast.plans import day_ahead
from aerocast.sources.readings import backtest_baseline, upsert_merge


@pytest.fixture(scope="module")
def curated(spark, sf001):
    return upsert_merge(spark.read.parquet(f"{sf001}/pm10_readings.parquet")).cache()


def test_beats_the_baseline_on_unseen_days(spark, curated, tmp_path):
    out = day_ahead.day_ahead_backtest(curated, str(tmp_path)).cache()
    assert out.filter("model_pred IS NULL OR isnan(model_pred) OR model_pred < 0 OR model_pred = double('infinity')").isEmpty()
    assert out.count() == out.select("station_code", "timestamp").distinct().count() > 0
    errors = {(r.split, r.model): r for r in spark.read.parquet(str(tmp_path / "errors")).collect()}
    assert len(errors) == 6 and errors["test", "day_ahead"].mae < errors["test", "baseline"].mae
    assert errors["test", "baseline"].readings == out.count()
    # All splits together are the days and readings that the baseline's own backtest scores.
    scored = backtest_baseline(curated).agg(F.sum("points").alias("n"), F.sum(F.col("mae") * F.col("points")).alias("e")).first()
    baseline = [r for (_, model), r in errors.items() if model == "baseline"]
    assert sum(r.readings for r in baseline) == scored.n and math.isclose(sum(r.mae * r.readings for r in baseline), scored.e)
    # Other values on the last test day leave the saved model's forecasts for it as they were.
    last = out.agg(F.max(F.to_date("timestamp"))).first()[0]
    on_last = F.to_date("timestamp") == F.lit(last)
    changed = curated.withColumn("pm10", F.when(on_last, F.col("pm10") * 7 + 100).otherwise(F.col("pm10")))
    again = PipelineModel.load(str(tmp_path / "model")).transform(day_ahead.day_ahead_table(changed))
    columns = ["station_code", "timestamp", "baseline_pred", "model_pred"]
    pairs = out.filter(on_last).select(columns), again.filter(on_last).select(columns)
    assert not pairs[0].isEmpty() and pairs[0].exceptAll(pairs[1]).isEmpty() and pairs[1].exceptAll(pairs[0]).isEmpty()
