"""Exact duplicates, found by merging sorted runs of digests along a tree.

Each task that reads the documents gives a run: the digests of its texts in order, each once, with
the number of rows that have it and the row to keep. In every round the runs whose numbers differ
in the last bits alone are merged into one, until a single run holds each text of the table once.
The answers for repeated texts then go back down the same tree. A text found in a third of all
documents is thus one row per run at first, and never more than ``2 ** ROUND_BITS`` rows that meet.

A digest alone never makes two texts equal: the texts' lengths and a second hash must agree as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.common import broadcast_within
from aerocast.session import cut_lineage, temporary_tables

ROUND_BITS = 4
TEXT = ["digest", "bytes", "check"]


def unchanged(text: Column) -> Column:
    """Texts are compared as they are."""
    return text


def digest_rows(docs: DataFrame, normalise: Callable[[Column], Column] = unchanged, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``row`` (its own number), ``run`` (of the task that read it), ``id`` and what identifies its text."""
    text = normalise(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(F.monotonically_increasing_id().alias("row"), F.spark_partition_id().cast("long").alias("run"), F.col(id_col).alias("id"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("check"))


def merge(rows: DataFrame, run: Column, largest: bool, best: Column, n: Column) -> DataFrame:
    """One sorted run from all rows with the same ``run``: each text once, its best row and its number of rows."""
    merged = rows.groupBy(run.alias("run"), *TEXT).agg((F.max if largest else F.min)(best).alias("best"), F.sum(n).alias("n"))
    return cut_lineage(merged.sortWithinPartitions("run", *TEXT), "digest-runs")


def repeated_texts(rows: DataFrame, largest: bool = False) -> DataFrame:
    """For every ``run`` of ``rows`` and text in it that several rows have: ``best`` and ``n`` over all runs."""
    # A row without an id is kept only if no other has one; rows that repeat an id are told apart by number.
    order = F.struct(F.col("id").isNotNull() if largest else F.col("id").isNull(), "id", "row")
    levels = [merge(rows, F.col("run"), largest, order, F.lit(1))]
    last = levels[0].agg(F.max("run")).first()[0] or 0
    while last:
        levels.append(merge(levels[-1], F.shiftright("run", ROUND_BITS), largest, F.col("best"), F.col("n")))
        last >>= ROUND_BITS
    found = levels.pop().filter("n > 1")
    while levels:
        above = cut_lineage(found.withColumnRenamed("run", "above"), "repeated-texts")
        below = levels.pop().select("run", *TEXT, F.shiftright("run", ROUND_BITS).alias("above"))
        found = below.join(broadcast_within(above, F.lit(100)), ["above", *TEXT]).drop("above")
    return found


def exact_duplicates(docs: DataFrame, normalise: Callable[[Column], Column] = unchanged, largest: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for each row of ``docs`` which row stays of all that have its text.

    Returns ``doc_id``, ``keep_id`` (the id of the row that stays: the smallest, or the ``largest``),
    ``group_size`` (rows with this text), ``kept`` and ``text_sha256`` (of the normalised text). A null
    text counts as empty. Of rows that repeat both text and id exactly one stays; a null id stays only
    where no row of the group has another. Further columns are ignored.
    """
    with temporary_tables(docs.sparkSession) as keep:
        rows = cut_lineage(digest_rows(docs, normalise, id_col, text_col), "digests")
        found = cut_lineage(repeated_texts(rows, largest), "repeated-texts")
        judged = rows.join(broadcast_within(found, F.lit(100)), ["run", *TEXT], "left")
        alone = F.col("n").isNull()
        return keep(judged.select(
            F.col("id").alias("doc_id"), F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), (alone | (F.col("best.row") == F.col("row"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256")), "exact-duplicates")


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to; the largest id of a group stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), largest=True)
