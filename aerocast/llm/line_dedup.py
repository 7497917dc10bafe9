"""Remove lines that repeat across documents, by keep bitmaps instead of rewritten text.

Only hashes of lines are shuffled. They are range-partitioned by hash, document and position, so
that a line found in a third of all documents spans many tasks, and lie sorted in a written table.
From it come the repeated lines and, per document, a bitmap of the lines to drop: an array of
64-bit words, present only for documents that lose a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.common import BLANKS, ascii_lower, unused
from aerocast.session import cut_lineage

MIN_DOCUMENTS = 10


def lines(text: Column) -> Column:
    """The text's lines; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _identity(id_col: str, text_col: str) -> Column:
    # Rows that repeat both id and text share their lines, and so their bitmap.
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def line_table(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", min_chars: int = 1) -> DataFrame:
    """One row per line whose key has ``min_chars`` code points: ``hash``, ``doc``, ``pos`` (from 0), ``first``.

    A line's key is the line without blanks at both ends, A-Z lower-cased. ``first`` marks the
    key's first line in its document. The rows are sorted by hash, document and position.
    """
    keys = F.transform(F.split(ascii_lower(F.col(text_col)), "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)))
    rows = (
        docs.filter(F.col(text_col).isNotNull())
        # A text is hashed here, once, and not for each of its lines.
        .select(_identity(id_col, text_col).alias("doc"), keys.alias("keys"))
        .select("doc", F.posexplode("keys").alias("pos", "key"))
        .filter(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("hash"), "doc", "pos")
    )
    return rows.repartitionByRange("hash", "doc", "pos").sortWithinPartitions("hash", "doc", "pos")


def drop_bitmaps(line_rows: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Per document that loses lines: ``doc`` and ``dropped``, bitmap words of 64 lines each.

    Lines found in at least ``min_documents`` documents are dropped everywhere, or, with
    ``keep_first``, everywhere but at their first place in the order of document and position.
    """
    line_rows = cut_lineage(line_rows, "line-hashes")
    # The table's sort order puts a document's equal lines side by side: the first aggregation
    # leaves one row per line and document, the second one row per line and task before its shuffle.
    per_doc = line_rows.groupBy("hash", "doc").agg(F.min("pos").alias("pos"))
    repeated = per_doc.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc", "pos")).alias("first"))
    repeated = cut_lineage(repeated.filter(F.col("n") >= min_documents).select("hash", "first"), "repeated-lines")
    lost = line_rows.join(repeated, "hash")
    if keep_first:
        lost = lost.filter(F.struct("doc", "pos") != F.col("first"))
    word = F.floor(F.col("pos") / 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("pos") % 64).cast("int"))
    words = lost.groupBy("doc", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    held = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    return words.groupBy("doc").agg(held.alias("held"), F.max("word").alias("last")).select(
        "doc", F.transform(F.sequence(F.lit(0), "last"), lambda w: F.coalesce(F.col("held")[w], F.lit(0))).alias("dropped"))


def is_dropped(bitmap: Column, pos: Column) -> Column:
    """Whether line ``pos`` is set in ``bitmap``; false beyond its end or without one."""
    word = F.get(bitmap, F.floor(pos / 64).cast("int"))
    return F.coalesce(F.call_function("getbit", word, (pos % 64).cast("int")) == 1, F.lit(False))


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", min_chars: int = 1,
                        min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped`` added.

    Every row is kept, with its other columns. A null or empty text counts as one empty line and
    gives an empty ``kept_text``. Columns of ``docs`` with an added column's name are replaced.
    Rows that repeat both id and text count as one document.
    """
    bitmaps = drop_bitmaps(line_table(docs, text_col, id_col, min_chars), min_documents, keep_first)
    doc, dropped, all_lines, left = (unused(docs, c) for c in ("_doc", "_dropped", "_lines", "_kept"))
    bitmaps = bitmaps.select(F.col("doc").alias(doc), F.col("dropped").alias(dropped))
    kept = F.filter(all_lines, lambda _, i: ~is_dropped(F.col(dropped), i))
    return (
        docs.withColumn(doc, _identity(id_col, text_col))
        .join(bitmaps, doc, "left")
        .withColumn(all_lines, lines(F.col(text_col)))
        .withColumn(left, F.when(F.col(dropped).isNull(), F.col(all_lines)).otherwise(kept))
        .withColumns({"kept_text": F.array_join(left, "\n"), "n_lines": F.size(all_lines).cast("long"),
                      "n_dropped": (F.size(all_lines) - F.size(left)).cast("long")})
        .drop(doc, dropped, all_lines, left)
    )


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in ten documents or more, dropped everywhere: counts and the kept text's digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
