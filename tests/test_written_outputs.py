"""What jobs write beside the rows that they return."""

import json

import pytest
from pyspark.sql import functions as F

from aerocast.plans import case_series
from aerocast.sources import readings


@pytest.fixture
def folders(monkeypatch, tmp_path):
    """Jobs of the given modules write below the test's folder instead of a new scratch folder."""
    def use(*modules):
        for module in modules:
            monkeypatch.setattr(module, "new_scratch_path", lambda spark, label: f"{tmp_path}/{label}")
        return str(tmp_path)

    return use


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_merge_rewrites_changed_months_only(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/pm10_readings.parquet").cache()
    early = rows.filter("loaded_at < '2021-06-01'")
    assert readings.merge_into(early, str(tmp_path)) > 0
    assert same(readings.curated_table(spark, str(tmp_path)), readings.upsert_merge(early))
    readings.merge_into(rows, str(tmp_path))
    before = {p.name for p in tmp_path.glob("current/*/*.parquet")}
    assert same(readings.curated_table(spark, str(tmp_path)), readings.upsert_merge(rows))
    assert readings.merge_into(rows, str(tmp_path)) == 0 and {p.name for p in tmp_path.glob("current/*/*.parquet")} == before
    fix = rows.filter("timestamp IS NOT NULL").limit(1).withColumns({"pm10": F.lit(1.25), "loaded_at": F.lit("2030-01-01").cast("timestamp_ntz")})
    assert readings.merge_into(fix, str(tmp_path)) == 1
    assert same(readings.curated_table(spark, str(tmp_path)), readings.upsert_merge(rows.unionByName(fix)))


def test_every_reading_is_clean_or_in_quarantine(spark, odd_dir, folders):
    folder = folders(readings)
    counts = readings.readings_quarantine_job(spark, odd_dir)
    rows = spark.read.parquet(f"{odd_dir}/pm10_readings.parquet")
    clean, bad = (spark.read.parquet(f"{folder}/quarantine/{t}") for t in ("curated", "quarantine"))
    assert same(clean.unionByName(bad.drop("reason")).select(rows.columns), rows) and counts.agg(F.sum("rows")).first()[0] == rows.count()


def test_canonical_tables_of_delivered_cases(spark, sf0001, folders):
    folder = folders(case_series)
    entries = case_series.ingest_case_documents_job(spark, sf0001)
    tables = {t: spark.read.parquet(f"{folder}/ingested-cases/{t}") for t in ("cases", "stations", "readings", "weather", "resent", "quarantine")}
    assert tables["quarantine"].count() == entries.filter("bad_time").count() and tables["readings"].count() == entries.count()
    assert tables["cases"].count() == tables["cases"].select("case_id").distinct().count()
