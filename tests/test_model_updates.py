"""A refitted model serves only if it forecasts the newest cases better, and can be taken back."""

import pytest
from pyspark.sql import functions as F

from aerocast.plans import model_updates as mu
from aerocast.plans.case_series import load_cases
from aerocast.session import cut_lineage


@pytest.fixture(scope="module")
def samples(spark, sf001):
    return cut_lineage(mu.dated_samples(load_cases(spark, sf001)), "samples")


def predictions(bundle, test):
    return {(r.case_id, r.station_pos): r.prediction for r in bundle.score(test).collect()}


def test_the_better_model_serves_and_repeats_its_predictions(spark, samples, tmp_path):
    store = mu.ModelStore(spark, str(tmp_path))
    assert store.serving() is None and store.load() is None
    rows = {r.model: r for r in mu.retrain_and_promote(samples, store).collect()}
    sizes = {r.split: r["count"] for r in samples.groupBy("split").count().collect()}
    assert rows["current"].training_samples == sizes["train"] and rows["candidate"].training_samples == sizes["train"] + sizes["valid"]
    for name, r in rows.items():
        written = spark.read.parquet(f"{tmp_path}/predictions/{name}").collect()
        assert len(written) == r.test_samples == sizes["test"]
        assert r.mae == pytest.approx(sum(abs(w.prediction - w.label) for w in written) / len(written), rel=1e-6)
    best = "candidate" if rows["candidate"].mae < rows["current"].mae else "current"
    assert [n for n, r in rows.items() if r.serving] == [best] == [store.serving()]
    written = {(w.case_id, w.station_pos): w.prediction for w in spark.read.parquet(f"{tmp_path}/predictions/{best}").collect()}
    assert predictions(store.load(), samples.filter("split = 'test'").drop("split")) == written
    store.promote("current")
    assert store.serving() == "current" and store.load("candidate") is not None


def test_missing_parts(spark, samples, tmp_path):
    few = samples.limit(40).withColumn("split", F.lit("valid"))
    only_new = few.union(samples.filter("split = 'test'").limit(5))
    cases = {"new": (only_new, "candidate"), "untested": (samples.filter("split = 'train'").limit(40), "current"), "none": (samples.limit(0), "current")}
    for name, (rows, serves) in cases.items():
        store = mu.ModelStore(spark, str(tmp_path / name))
        got = {r.model: r for r in mu.retrain_and_promote(rows, store).collect()}
        assert [n for n, r in got.items() if r.serving] == [serves]
        assert got["current"].mae is None and (got["candidate"].mae is not None) == (name == "new")
        assert store.serving() == (None if name == "none" else serves)
