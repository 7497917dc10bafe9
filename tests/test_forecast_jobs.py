"""Acceptance rules of jobs that fit models, on the smallest tables."""

from pyspark.sql import functions as F

from aerocast.plans import research


def test_fixed_rules_predict_unscaled_values_beside_a_custom_member(spark, sf0001):
    means = {r.model: (r.p, r.y) for r in research.custom_forecaster_job(spark, sf0001).groupBy("model").agg(
        F.avg("prediction").alias("p"), F.avg("label").alias("y")).collect()}
    last, actual = means["last"]
    assert 0.5 < last / actual < 2 and "custom_ridge" in means
