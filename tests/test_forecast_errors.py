"""Forecast ranges and neighbours against plain calculations."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerocast.plans import forecast_errors, neighbours
from aerocast.sources import readings


def test_past_quantiles_of_extreme_and_equal_errors(spark):
    start = datetime(2020, 3, 1)
    errors = [-1e300, -5.5, -5.5, -5.5, 0.0, 2.0, 2.0, 7.25, 1e300]
    rows = [("a", start - timedelta(days=13 * i + 1), e) for i, e in enumerate(errors)] + [("a", start, 50.0)]
    got = forecast_errors.past_quantiles(
        spark.createDataFrame(rows, "station_code string, timestamp timestamp_ntz, error double"),
        spark.createDataFrame([("a", start), ("a", start), ("b", start), ("a", datetime(2019, 1, 1)), (None, start)],
                              "station_code string, start_ts timestamp_ntz"), [0.25, 0.3, 0.75, 1.0]).collect()
    assert [(r.station_code, r.start_ts, r.n) for r in got] == [("a", start, len(errors))]
    assert np.allclose(got[0].q, np.quantile(errors, [0.25, 0.3, 0.75, 1.0]))


def test_errors_are_put_in_order_once_for_all_starts(spark):
    # Made-up errors of one unit, and as many starts; rows for each pair of them would be 250,000.
    begin = datetime(2020, 1, 1)
    errors = [("a", begin + timedelta(days=i), (i * 37 % 500) / 1000) for i in range(500)]
    starts = [("a", begin + timedelta(days=i, hours=1)) for i in range(500)]
    found = forecast_errors.past_quantiles(spark.createDataFrame(errors, "station_code string, timestamp timestamp_ntz, error double"),
                                           spark.createDataFrame(starts, "station_code string, start_ts timestamp_ntz"), [0.1, 0.9])
    got = {r.start_ts: (r.n, r.q) for r in found.collect()}
    for i, (_, start) in enumerate(starts):
        assert got[start][0] == i + 1 and np.allclose(got[start][1], np.quantile([e for _, _, e in errors[:i + 1]], [0.1, 0.9]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan


def test_neighbours_are_found_far_away_and_need_shared_hours(spark):
    # Made-up stations: b is next to a but reported in other hours, d stands apart from all.
    places = [("a", 50.0, 20.0), ("b", 50.01, 20.0), ("c", 50.0, 20.0), ("d", 80.0, -100.0), ("e", None, 20.0), ("f", 50.0, float("nan"))]
    begin = datetime(2020, 1, 31)
    rows = [(code, begin + timedelta(hours=h + (500 if code == "b" else 0)), float(h + ord(code))) for code, _, _ in places for h in range(30)]
    got = neighbours.neighbour_agreement(
        spark.createDataFrame(rows, "station_code string, timestamp timestamp_ntz, pm10 double"),
        spark.createDataFrame(places, "station_code string, latitude double, longitude double")).collect()
    found = {r.station_code: (r.neighbour_code, r.shared_hours, r.median_difference, r.median_gap) for r in got}
    assert found == {"a": ("c", 30, -2.0, 2.0), "c": ("a", 30, 2.0, 2.0), "d": ("a", 30, 3.0, 3.0)}


def test_no_readings_give_no_rows(spark):
    none = spark.createDataFrame([], "station_code string, timestamp timestamp_ntz, pm10 double, loaded_at timestamp_ntz, source_file string")
    assert forecast_errors.late_data_cost(none).count() == 0
    assert neighbours.neighbour_agreement(none, spark.createDataFrame([("a", 50.0, 20.0)], "station_code string, latitude double, longitude double")).count() == 0


def test_hours_are_compared_with_the_nearest_stations_first(spark, monkeypatch):
    # Stations in one place: 0 to 39 report in the same hours, and 40 and 41 in others.
    stations = spark.range(42).select(F.format_string("%02d", "id").alias("station_code"), F.lit(50.0).alias("latitude"), F.lit(20.0).alias("longitude"))
    month = F.when(F.col("station_code") < "40", 1).otherwise(2).alias("month")
    months = stations.select("station_code", month, F.sequence(F.lit(0), F.lit(29)).alias("hours"))
    compared, write = [], neighbours.cut_lineage

    def counted(df, label):
        written = write(df, label)
        compared.append(written.count() if label == "candidates" else 0)
        return written

    monkeypatch.setattr(neighbours, "cut_lineage", counted)
    found = {r.station_code: r.neighbour_code for r in neighbours.nearest_reporting(stations, months).collect()}
    assert found == {f"{i:02d}": "01" if i == 0 else "00" for i in range(40)} | {"40": "41", "41": "40"}
    assert 0 < sum(compared) < 42 * 41 / 4
