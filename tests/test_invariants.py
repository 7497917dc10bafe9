"""Laws for jobs whose results are not a fixed table: sketches, round trips, models, forecasts."""

import math

from pyspark.sql import functions as F

from aerocast.plans import case_series, research
from aerocast.sources import readings
from tests.oracle import duck


def test_approx_percentiles_within_rank_error(spark, sf001):
    got = {r["station_code"]: r for r in readings.approx_station_percentiles_job(spark, sf001).collect()}
    con = duck(sf001)
    vals = {}
    for code, v in con.sql("SELECT station_code, pm10 FROM pm10_readings WHERE pm10 IS NOT NULL").fetchall():
        vals.setdefault(code, []).append(v)
    assert set(got) == set(vals)
    for code, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert got[code]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[code][name]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_stations_within_bound(spark, sf001):
    got = {r["day"]: r["stations"] for r in readings.approx_daily_active_stations_job(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(
        "SELECT timestamp::DATE, count(DISTINCT station_code) FROM pm10_readings "
        "WHERE timestamp IS NOT NULL AND pm10 IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert got[d] == n if n <= 10 else abs(got[d] - n) <= 0.05 * n


def test_nest_cases_equals_kept_copies(spark, sf001):
    cols = ["stations", "target", "weather"]
    nested = case_series.nest_cases_job(spark, sf001).select("case_id", F.to_json(F.struct(*cols)).alias("j"))
    kept = case_series.load_cases(spark, sf001).select("case_id", F.to_json(F.struct(*cols)).alias("j"))
    assert nested.count() == kept.count()
    assert nested.exceptAll(kept).count() == 0 and kept.exceptAll(nested).count() == 0


def test_absolute_member_beats_median(spark, sf001):
    p = research.gbt_absolute_job(spark, sf001).collect()
    assert p and all(math.isfinite(r["prediction"]) for r in p)
    feature_rows = research._rows(spark, sf001)
    table = research.materialized_training_table(feature_rows)
    train = table.join(research.table_splits(feature_rows, table).filter(F.col("split") == "train"), "case_id")
    med = train.agg(F.median("pm10")).first()[0]
    mae = sum(abs(r["label"] - r["prediction"]) for r in p) / len(p)
    base = sum(abs(r["label"] - med) for r in p) / len(p)
    assert mae < base
