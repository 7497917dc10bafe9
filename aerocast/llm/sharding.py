"""Deal documents into shards of bounded size by extendible hashing.

A document's address is a 64-bit hash. The directory starts with one bucket; a bucket over the byte
limit is split on the next bit of the address, and only then. Sizes of many possible buckets are
summed in one pass, so the directory grows by several bits a pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.common import broadcast_within
from aerocast.session import cut_lineage

SHARD_BYTES = 64 * 1024 * 1024
BITS_AT_ONCE = 8
ADDRESS_BITS = 64


def _prefix(address: str | Column, bits: Column) -> Column:
    # Bits beyond the first are kept as a whole number; no bits at all are 0.
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.col(address) if isinstance(address, str) else address, (ADDRESS_BITS - bits).cast("int")))


def directory(addressed: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Buckets of a written table of ``address`` and ``bytes``: ``bits``, ``prefix``, ``shard_bytes``, ``shard_documents``.

    Every bucket is within ``max_bytes`` or holds a single document larger than that.
    """
    total = addressed.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(ADDRESS_BITS, max(0, math.ceil(math.log2(max(total / max_bytes, 1)))) + 3)
    open_rows, shards = addressed, None
    while True:
        cells = open_rows.groupBy(_prefix("address", F.lit(high)).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        cells = cut_lineage(cells, "shard-cells")
        # The buckets on every level from ``low`` to ``high``, each next to its parent.
        levels = cells.select("bytes", "n", "cell", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("bits"))
        prefix = F.when(F.col("bits") == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", "cell", F.lit(high) - F.col("bits")))
        buckets = cut_lineage(levels.groupBy("bits", prefix.alias("prefix")).agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_documents")), "shard-buckets")
        too_large = (F.col("shard_bytes") > max_bytes) & (F.col("shard_documents") > 1)
        over = buckets.filter(too_large).select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("_parent"))
        fits = buckets.filter(~too_large).withColumn("_parent", F.call_function("shiftrightunsigned", "prefix", F.lit(1)))
        roots = fits.filter(F.col("bits") == low) if low == 0 else None
        found = fits.join(over, ["bits", "_parent"], "left_semi")
        found = (found.unionByName(roots) if roots is not None else found).drop("_parent")
        shards = found if shards is None else shards.unionByName(found)
        left = buckets.filter(too_large & (F.col("bits") == high)).select(F.col("prefix").alias("_cell"))
        if high == ADDRESS_BITS or left.isEmpty():
            return cut_lineage(shards, "shard-directory")
        open_rows = open_rows.withColumn("_cell", _prefix("address", F.lit(high))).join(left, "_cell", "left_semi").drop("_cell")
        low, high = high, min(ADDRESS_BITS, high + BITS_AT_ONCE)


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``bytes`` (of the text; null: 0), ``shard`` and its size.

    ``shard`` is the bucket's address prefix as text of 0s and 1s, empty for a single shard. No
    shard exceeds ``max_bytes`` but one that holds a single larger document. The first 40 bits of an
    address depend on the id alone; the others tell rows with equal or null ids apart.
    """
    first = F.shiftleft(F.shiftrightunsigned(F.xxhash64(id_col), 24), 24)
    rest = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 40)
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    addressed = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), size.alias("bytes"), first.bitwiseOR(rest).alias("address")), "addresses")
    shards = directory(addressed, max_bytes)
    depths = [r["bits"] for r in shards.select("bits").distinct().collect()]  # at most one a bit
    looked = addressed.withColumn("bits", F.explode(F.array(*map(F.lit, depths)).cast("array<int>")))
    looked = looked.withColumn("prefix", _prefix("address", F.col("bits")))
    name = F.when(F.col("bits") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("bits"), F.lit("0")))
    return looked.join(broadcast_within(shards, F.lit(40)), ["bits", "prefix"]).select(
        "doc_id", "bytes", name.alias("shard"), "shard_bytes", "shard_documents")


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with at most 64 MiB of text in each."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
