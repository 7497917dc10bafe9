"""Hand-worked edge cases on small invented rows (values made up for the tests)."""

import math

import pytest
from pyspark.sql import functions as F
from aerocast.functions.timetext import parse_iso
from aerocast.operators import series as S
from aerocast.operators.asof import asof_nearest
from aerocast.operators.ensemble import preset_weights, renormalise
from aerocast.operators.ranking import global_rank, split_by_rank
from aerocast.operators.scaling import robust_stats, standard_stats


def one(df):
    return df.collect()[0]


def test_iso_parsing_rejects_impossible_times(spark):
    texts = ["2024-01-01T03:00:00", "2024-01-01 03:00:00", "2024-02-30T00:00:00", "2024-01-01T24:00:00", "n/a", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(parse_iso(F.col("s"))).collect()]
    assert got[0] is not None and got[1] is not None
    assert got[2:] == [None] * 5


def _series(spark, values):
    rows = [("c", 0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "case_id string, station_pos int, reading_pos int, pm10 double").withColumn(
        "ts", F.timestamp_add("HOUR", F.col("reading_pos"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    )


def test_rolling_and_fill(spark):
    df = _series(spark, [10.0, 20.0, 30.0, 40.0])
    r = S.add_rolling(df, sizes=(3,)).orderBy("reading_pos").select("rolling_mean_3").collect()
    assert [x[0] for x in r] == [None, None, 20.0, 30.0]
    filled = S.fill_gaps(S.add_rolling(df, sizes=(3,)), ["rolling_mean_3"]).orderBy("reading_pos")
    assert [x[0] for x in filled.select("rolling_mean_3").collect()] == [20.0, 20.0, 20.0, 30.0]


def test_recent_stats_on_thirty_values(spark):
    df = _series(spark, [float(v) for v in range(1, 25)])
    extra = spark.createDataFrame([("c", 0, 24 + i, float(25 + i)) for i in range(6)], "case_id string, station_pos int, reading_pos int, pm10 double")
    extra = extra.withColumn("ts", F.timestamp_add("HOUR", F.col("reading_pos"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")))
    r = one(S.recent_stats(S.dedupe_by_time(df.unionByName(extra))))
    assert r["mean_24h"] == 18.5 and r["min_24h"] == 7 and r["max_24h"] == 30
    assert math.isclose(r["std_24h"], 7.0711, abs_tol=1e-4)
    assert r["mean_7d"] == 15.5 and r["data_points"] == 30 and math.isclose(r["trend"], 1.0)


def test_sequence_windows_padding(spark):
    df = _series(spark, [1.0, 2.0])
    w = one(S.sequence_windows(df, length=4))
    assert w["window"] == [1.0, 1.0, 1.0, 1.0] and w["pm10"] == 2.0
    long = _series(spark, [float(v) for v in range(26)])
    assert S.sequence_windows(long).count() == 2


def test_asof_nearest_ties_and_tolerance(spark):
    left = spark.createDataFrame([("c", 1, "2024-01-01 12:00:00")], "g string, id int, t string").withColumn("ts", F.col("t").cast("timestamp_ntz"))
    right = spark.createDataFrame([("c", 0, "2024-01-01 11:00:00"), ("c", 1, "2024-01-01 13:00:00")], "g string, pos int, d string") \
        .withColumn("wts", F.col("d").cast("timestamp_ntz"))
    m = one(asof_nearest(left, right, ["g"], "ts", "wts", "pos", [], 7200))
    assert m["match"]["pos"] == 0
    edge = spark.createDataFrame([("c", 0, "2024-01-01 14:00:00"), ("c", 1, "2024-01-01 14:00:01")], "g string, pos int, d string") \
        .withColumn("wts", F.col("d").cast("timestamp_ntz"))
    assert one(asof_nearest(left, edge.filter("pos = 0"), ["g"], "ts", "wts", "pos", [], 7200))["match"]["pos"] == 0
    assert one(asof_nearest(left, edge.filter("pos = 1"), ["g"], "ts", "wts", "pos", [], 7200))["match"] is None


def test_weight_presets():
    assert preset_weights(["gbt_subsampled", "gbt_absolute", "random_forest"]) == [0.1, 0.3, 0.6]
    assert renormalise([0.1, 0.3, 0.6], [True, False, True]) == pytest.approx([1 / 7, 0, 6 / 7])
    with pytest.raises(RuntimeError):
        renormalise([0.5, 0.5], [False, False])


def test_scalers(spark):
    df = spark.createDataFrame([(float(v), 1.0) for v in (1, 2, 3, 4, 5, 10)], "x double, flag double")
    r = {row["feature"]: row for row in robust_stats(df, ["x", "flag"]).collect()}
    assert r["x"]["median"] == 3.5 and r["x"]["iqr"] == 2.5 and r["flag"]["scale"] == 1.0
    s = {row["feature"]: row for row in standard_stats(df, ["flag"]).collect()}
    assert s["flag"]["scale"] == 1.0


@pytest.mark.parametrize("n,sizes", [(10, (7, 1, 2)), (90, (62, 13, 15))])
def test_split_sizes(spark, n, sizes):
    df = spark.createDataFrame([(i,) for i in range(n)], "k int")
    ranked = global_rank(df, ["k"])
    out = ranked.withColumn("s", split_by_rank(F.col("rank"), F.lit(n), (0.7, 0.15, 0.15), ("train", "valid", "test")))
    counts = {r["s"]: r["count"] for r in out.groupBy("s").count().collect()}
    assert (counts["train"], counts["valid"], counts["test"]) == sizes
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(n))
