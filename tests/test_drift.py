"""Drift of model inputs against plain calculations over the same rows."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from aerocast.plans import drift
from aerocast.sources.feature_export import build_feature_cases_job
from aerocast.tables import read_table


@pytest.mark.parametrize("name", ["sf0001", "odd_dir"])
def test_drift_equals_a_walk_over_all_values(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = read_table(spark, folder, "feature_rows").select("row_no", "case_id", *drift.FEATURES).collect()
    first = {}
    for r in rows:
        first[r.case_id] = min(r.row_no, first.get(r.case_id, r.row_no))
    starts = {r.case_id: r.prediction_start_time for r in build_feature_cases_job(spark, folder).collect()}
    order = sorted(starts, key=lambda c: (starts[c], first[c]))
    train = set(order[:math.floor(len(order) * 0.7)])
    got = {r.feature: r for r in drift.feature_drift_report_job(spark, folder).collect()}
    assert set(got) == set(drift.FEATURES)
    for f in drift.FEATURES:
        sides = [[r[f] for r in rows if r.case_id in starts and (r.case_id in train) == old] for old in (True, False)]
        a, b = (sorted(x for x in side if x is not None and not math.isnan(x)) for side in sides)
        gap = max((abs(bisect.bisect_right(a, x) / len(a) - bisect.bisect_right(b, x) / len(b)) for x in {*a, *b}), default=None) if a and b else None
        r = got[f]
        assert (r.train_values, r.new_values) == (len(a), len(b))
        for share, side, present in ((r.train_missing, sides[0], a), (r.new_missing, sides[1], b)):
            assert share == pytest.approx(1 - len(present) / len(side)) if side else share is None
        assert r.distance == (pytest.approx(gap) if gap is not None else None)


def test_distance_of_equal_separate_and_missing_sides(spark):
    values = spark.range(2000).select((F.col("id") % 2 == 1).alias("newer"), F.explode(F.array(
        F.struct(F.lit("same").alias("feature"), F.floor(F.col("id") / 2).cast("double").alias("x")),
        F.struct(F.lit("apart").alias("feature"), (F.col("id") % 2 * 5000 + F.col("id")).cast("double").alias("x")))).alias("c")).select("newer", "c.*")
    one_sided = spark.createDataFrame([(True, "one side", 1.0)], values.schema)
    got = {r.feature: r.distance for r in drift.distribution_distances(values.union(one_sided)).collect()}
    assert got == {"same": 0.0, "apart": 1.0, "one side": None}


def test_no_rows(spark, sf0001):
    got = drift.feature_drift(read_table(spark, sf0001, "feature_rows").filter("false")).collect()
    assert len(got) == len(drift.FEATURES) and all(r.train_values == 0 and r.distance is None for r in got)
