"""Find passages of benchmark items in training documents.

Texts are compared as sequences of normalised words. An item's windows are its runs of ``window``
consecutive words (a shorter item is one window). A window of ten words that occurs in a document
covers a whole block of six words that starts at a multiple of five, whatever its place, so only
every fifth position of a document is looked up in the broadcast set of the items' blocks. Around a
match, the words themselves are compared with the items' windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.common import ascii_lower, broadcast_within, unused
from aerocast.session import cut_lineage

WINDOW = 10
# Everything but ASCII digits, ASCII letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Normalised words of a text: A-Z lower-cased, separators dropped; none for null."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), SEPARATORS, -1), "")


def _starts(n_words: Column, length: int, step: int) -> Column:
    # 0-based starts of whole runs of ``length`` words, ``step`` apart.
    last = n_words - length
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _blocks(words_col: Column, starts: Column, block: int, length: int) -> Column:
    # Hashes of runs of ``block`` words, for windows of ``length`` words.
    return F.transform(starts, lambda i: F.struct(
        F.lit(length).alias("length"), i.alias("at"), F.xxhash64(F.lit(length), F.slice(words_col, i + 1, block)).alias("hash")))


def item_windows(benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of all items: ``run`` (its words, space-separated), ``length``, ``items`` (ids as strings)."""
    w = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).filter(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    runs = w.select("item", "w", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("w") - length + 1)).alias("at"))
    runs = runs.select("item", "length", F.array_join(F.slice("w", F.col("at"), F.col("length")), " ").alias("run"))
    return runs.groupBy("run", "length").agg(F.collect_set("item").alias("items"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text",
                  carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs``: the columns ``carry``, ``n_words``, ``spans`` and ``items``.

    ``spans`` holds the ranges of words inside occurrences of item windows, as sorted structs of
    ``start`` and ``end`` (0-based, end exclusive) that may overlap; ``items`` the ids, as sorted
    strings, of items with an occurring window. Null and wordless texts have no words and match
    nothing, on either side; an item whose id is null marks spans but is not listed. Repeated rows
    are judged row by row.
    """
    windows = cut_lineage(item_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most ``window`` values
    # A run of ``window`` words covers a block of ``block`` words at a multiple of ``step``.
    step = (window + 1) // 2
    shapes = {n: (window + 1 - step, step) if n == window else (n, 1) for n in lengths}

    # One more entry, of length 0, keeps every document's row.
    none = F.array(F.struct(F.lit(0).alias("length"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("hash")))
    parts = [F.when(F.col("length") == n, _blocks(F.split("run", " "), _starts(F.lit(n), block, 1), block, n))
             for n, (block, _) in shapes.items()]
    blocks = windows.select(F.explode(F.coalesce(*parts, none)).alias("b")).select(F.col("b.hash").alias("hash"))
    blocks = cut_lineage(blocks.distinct().withColumn("_known", F.lit(True)), "benchmark-blocks")

    w = docs.select(F.monotonically_increasing_id().alias("_row"), *carry, words(F.col(text_col)).alias("_w"))
    probes = [_blocks(F.col("_w"), _starts(F.size("_w"), block, every), block, n) for n, (block, every) in shapes.items()]
    looked = w.withColumn("_probes", F.concat(none, *probes)).select("_row", *carry, "_w", F.explode("_probes").alias("_p"))
    looked = looked.select("_row", *carry, "_w", "_p.length", "_p.at", "_p.hash")
    found = looked.join(broadcast_within(blocks, F.lit(24)), "hash", "left").filter("length = 0 OR _known")

    # The windows that may cover a matching block, compared word by word.
    first = F.when(F.col("length") == window, F.greatest(F.col("at") - (step - 1), F.lit(0))).otherwise(F.col("at"))
    last = F.least("at", F.size("_w") - F.col("length"))
    near = F.transform(F.sequence(first, F.greatest(first, last)), lambda i: F.struct(
        i.alias("start"), F.array_join(F.slice("_w", i + 1, F.greatest(F.col("length"), F.lit(1))), " ").alias("run")))
    near = found.select("_row", *carry, "length", F.when(F.col("length") == 0, F.size("_w")).alias("_n"), F.explode(near).alias("_c"))
    hits = near.select("*", F.col("_c.start").alias("_start"), F.col("_c.run").alias("run")).join(
        broadcast_within(windows, F.octet_length("run") + 40 * (1 + F.size("items"))), ["length", "run"], "left")
    hits = hits.filter("length = 0 OR items IS NOT NULL")
    span = F.when(F.col("length") > 0, F.struct(F.col("_start").alias("start"), (F.col("_start") + F.col("length")).alias("end")))
    return hits.groupBy("_row").agg(
        *[F.first(c).alias(c) for c in carry], F.max("_n").cast("long").alias("n_words"),
        F.sort_array(F.collect_set(span)).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")).drop("_row")


def words_covered(spans: Column) -> Column:
    """The number of words inside at least one of the sorted ``spans``."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(a: Column, s: Column) -> Column:
        more = F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))
        return F.struct((a["n"] + more).alias("n"), F.greatest(a["end"], s["end"]).alias("end"))

    return F.aggregate(spans, start, add, lambda a: a["n"].cast("long"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item; columns as they were.

    Rows are told apart by id and text, so a repeated row shares its copies' verdict.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    name = unused(docs, "_key")
    keyed = docs.withColumn(name, key)
    hit = find_passages(keyed.select(name, text_col), benchmark, window, text_col, (name,)).filter(F.size("spans") > 0)
    hit = cut_lineage(hit.select(name).distinct(), "contaminated")
    return keyed.join(hit, name, "left_anti").drop(name)


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside ten-word passages of benchmark items, and those items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = words_covered(F.col("spans"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
