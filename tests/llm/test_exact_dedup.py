"""Exact duplicates against a dictionary of texts."""

import hashlib
from collections import defaultdict

import pytest

from aerocast.llm import exact_dedup

COLUMNS = "doc_id long, text string, run int, n string"  # two names that the operator uses itself


def expected(rows, largest):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        best = (max if largest else min)(known) if known else None
        left = True
        for i in ids:
            found.append((i, best, len(ids), left and i == best, hashlib.sha256(text.encode()).hexdigest()))
            left = left and i != best
    return sorted(found, key=str)


@pytest.mark.parametrize("largest", [True, False])
def test_groups_of_equal_texts(spark, largest):
    # Made-up texts: one in a third of all rows, some repeated, null and empty ones, null and repeated ids.
    rows = [(i, "same" if i % 3 == 0 else f"text {i % 70}" + "é" * (i % 2)) for i in range(400)]
    rows += [(None, "same"), (None, "no id"), (None, "no id"), (7, None), (8, ""), (9, "x" * 3_000_000), (10, "x" * 3_000_000), (5, "twice"), (5, "twice")]
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], COLUMNS).repartition(40)  # three rounds of merging
    got = exact_dedup.exact_duplicates(docs, largest=largest).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, largest)


def test_normalised_texts_and_empty_table(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, "A b"), (2, "a B"), (3, "c")], "doc_id long, text string")
    got = exact_dedup.exact_duplicates(docs, normalise=F.lower).orderBy("doc_id").collect()
    assert [(r.doc_id, r.keep_id, r.kept) for r in got] == [(1, 1, True), (2, 1, False), (3, 3, True)]
    assert exact_dedup.exact_duplicates(docs.limit(0)).collect() == []


def test_registered_job_on_odd_documents(spark, odd_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = exact_dedup.exact_duplicates_job(spark, odd_dir).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, True)
