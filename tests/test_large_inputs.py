"""Properties that only show on more rows than one task holds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerocast.operators.ranking import global_rank
from aerocast.operators.scaling import robust_stats
from aerocast.operators.series import fill_gaps
from aerocast.plans import case_series, research
from aerocast.sources import case_documents, readings


def test_global_ranks_of_many_wide_rows(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("a"), F.rand(1).alias("b"))
    ranked = global_rank(rows.repartition(16), ["k"]).select("k", "rank").toPandas().sort_values("k")
    assert (ranked["rank"].to_numpy() == np.arange(400_000)).all()


def test_exact_quantiles_of_many_values(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.lognormal(3, 1, 50_000), 3)
    df = spark.createDataFrame([(float(v), float(i % 10 == 0)) for i, v in enumerate(x)], "x double, flag double")
    r = {row["feature"]: row for row in robust_stats(df, ["x", "flag"]).collect()}
    assert np.allclose([r["x"]["q1"], r["x"]["median"], r["x"]["q3"]], np.quantile(x, [0.25, 0.5, 0.75]))
    assert r["flag"]["iqr"] == 0 and r["flag"]["scale"] == 1


def test_filled_columns_keep_their_types(spark):
    df = spark.createDataFrame([("a", 0, 1, None, 5), ("a", 0, 2, None, None)], "case_id string, station_pos int, ts int, x int, y int")
    out = fill_gaps(df, ["x", "y"], key=["case_id", "station_pos"], order=["ts"])
    assert dict(out.dtypes)["x"] == "int" and [tuple(r)[3:] for r in out.orderBy("ts").collect()] == [(0, 5), (0, 5)]


def made_up_cases(spark, cases, readings):
    """Cases of one station each, with ``readings`` hourly values."""
    history = F.transform(F.sequence(F.lit(0), F.lit(readings - 1)), lambda i: F.struct(
        F.date_format(F.timestamp_add("HOUR", i, F.lit("2021-01-01").cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"), i.cast("double").alias("pm10")))
    station = F.struct(F.lit("a").alias("station_code"), F.lit(20.0).alias("longitude"), F.lit(50.0).alias("latitude"), history.alias("history"))
    target = F.struct(F.lit(20.0).alias("longitude"), F.lit(50.0).alias("latitude"), F.lit("2021-02-01T00:00:00").alias("prediction_start_time"))
    return spark.range(cases).select(F.col("id").cast("string").alias("case_id"), F.lit("f").alias("doc_file"), F.col("id").cast("int").alias("case_pos"), F.array(station).alias("stations"),
                                     target.alias("target"), F.lit(None).cast(case_documents.CASE_DOCUMENT["weather"].dataType).alias("weather"))


@pytest.mark.parametrize("job, rows_of_a_case", [
    (case_series.row_features_job, 30),
    (case_series.sequence_windows_job, 6),
    (case_series.fill_gaps_job, 30),
    (case_series.asof_nearest_weather_job, 30),
    (case_series.recent_stats_job, 1),
])
def test_tasks_get_a_bounded_number_of_entries(spark, tmp_path, monkeypatch, job, rows_of_a_case):
    monkeypatch.setattr(case_documents, "ENTRIES_PER_TASK", 100)
    made_up_cases(spark, 200, 30).write.parquet(str(tmp_path / "case_documents.parquet"))
    rows = job(spark, str(tmp_path))
    assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 20 * rows_of_a_case
    assert rows.select("case_id").distinct().count() == 200


def test_tasks_merge_a_bounded_number_of_readings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(readings, "READINGS_PER_TASK", 100)
    time = F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit("2021-01-01").cast("timestamp_ntz"))
    rows = spark.range(4000).select(F.lit("a").alias("station_code"), time.alias("timestamp"), F.col("id").cast("double").alias("pm10"), F.lit("f").alias("source_file"),
                                    F.col("id").alias("row_no"), F.lit("2022-01-01").cast("timestamp_ntz").alias("loaded_at"))
    rows.write.parquet(str(tmp_path / "pm10_readings.parquet"))
    merged = readings.curated_readings(spark, str(tmp_path))
    sizes = [r["count"] for r in merged.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 200


def test_growing_trees_leaves_an_executor_room_for_all_its_cores(spark):
    assert all(m.estimator.getMaxMemoryInMB() <= 256 for m in research.standard_members())
