"""Exact top-k inner-product search without random access.

Per dimension, a block of candidates is a list sorted by component. The lists are read from both
ends towards the middle, a stretch at a time, and each entry is added to its candidate's running
score. Unread components lie between the last entries read, which bounds every score from below and
above. A query stops reading once only few candidates can still reach its k-th best lower bound;
these get their final score. Blocks of queries meet blocks of candidates, so the work is spread over
all tasks and each holds one pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.session import cut_lineage

# Every vector is copied once for each block of the other side.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 4096
# Queries of a block that read the lists side by side.
QUERIES_AT_ONCE = 256


def whole_components(vector: Column, scale: float = 1024.0) -> Column:
    """Each component times ``scale``, rounded down; null for a vector with null or non-finite components."""
    doubles = vector.cast("array<double>")
    odd = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.when(~odd, F.transform(doubles, lambda x: F.floor(x * F.lit(scale))))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    # Missing components count as 0.
    if all(len(v) == width for v in vectors):
        return np.array(vectors.tolist(), dtype=np.int64).reshape(len(vectors), width)
    return np.array([np.pad(np.asarray(v, dtype=np.int64), (0, width - len(v))) for v in vectors])


class SortedLists:
    """One list per dimension of ``candidates``, sorted by component."""

    def __init__(self, candidates: np.ndarray):
        self.rows = np.argsort(candidates, axis=0, kind="stable")
        self.values = np.take_along_axis(candidates, self.rows, axis=0).astype(np.float64)

    def contenders(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Which candidates (rows) may be among the ``k`` best of which query (columns), and the entries read per list.

        Pairs marked in ``own`` are left out.
        """
        n = len(self.rows)
        keep, read = ~own, np.zeros(len(queries), dtype=int)
        if n <= 2 * k:
            return keep, read
        asking, q, score = np.arange(len(queries)), queries.astype(np.float64), np.zeros(own.shape)
        unread = np.ones(self.rows.shape)
        low, high = 0, n
        while low < high and len(asking):
            # Half of what is left of each list, from both ends.
            step = (high - low + 3) // 4
            now = np.r_[low:low + step, max(low + step, high - step):high]
            low, high = low + step, max(low + step, high - step)
            entries = np.zeros(self.rows.shape)
            np.put_along_axis(entries, self.rows[now], self.values[now], axis=0)
            np.put_along_axis(unread, self.rows[now], 0.0, axis=0)
            score += entries @ q.T
            # An unread component differs from the middle of the last entries by at most half their distance.
            least, most = self.values[low - 1], self.values[min(high, n - 1)]
            guess = score + unread @ (q * (least + most) / 2).T
            error = unread @ (np.abs(q) * (most - least) / 2).T
            lower = np.where(own[:, asking], -np.inf, guess - error)
            floor = np.partition(lower, n - k, axis=0)[n - k]
            # The margin covers the rounding of sums of doubles.
            margin = 1e-12 * np.abs(q) @ np.maximum(np.abs(self.values[0]), np.abs(self.values[-1]))
            left = (guess + error >= floor - margin) & ~own[:, asking]
            keep[:, asking], read[asking] = left, n - (high - low)
            more = left.sum(axis=0) > 2 * k
            asking, q, score = asking[more], q[more], score[:, more]
        return keep, read


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query id, id, score) of the ``k`` best ``candidates`` of each query but itself; ties to smaller ids."""
    lists, found = SortedLists(candidates), []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some, some_ids = queries[start:start + QUERIES_AT_ONCE], query_ids[start:start + QUERIES_AT_ONCE]
        keep, _ = lists.contenders(some, ids[:, None] == some_ids[None, :], k)
        for j, query in enumerate(some):
            left = np.flatnonzero(keep[:, j])
            scores = candidates[left] @ query
            best = np.lexsort((ids[left], -scores))[:k]
            found += zip([some_ids[j]] * len(best), ids[left][best], scores[best])
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector",
          query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The ``k`` highest integer inner products of every query over all ``vectors``.

    Both tables hold a whole-number id and an array of whole numbers. Returns ``query_id``, ``rank``
    (from 1), the candidate's id and ``score``; ties go to the smaller id, and a query has fewer
    rows if there are fewer candidates. Rows with the query's id are not its candidates. Null ids
    and vectors take no part; shorter vectors are filled up with zeros. Repeated candidates each
    take a rank, repeated queries are answered once.
    """
    # A row's slot decides its block; it is written once, so that all copies of the row agree.
    columns = [F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.xxhash64(F.monotonically_increasing_id()).alias("slot")]
    vectors, queries = (cut_lineage(t.select(*columns).dropna(), "search-vectors") for t in (vectors, queries.dropDuplicates([id_col])))
    sizes = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    n_queries, widest = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(sizes["width"] or 0, widest or 0)
    q_blocks, c_blocks = n_queries // query_block + 1, sizes["n"] // candidate_block + 1

    def copied(t: DataFrame, own: int, other: int, side: str) -> DataFrame:
        # Each row goes to its own block, once for every block of the other side.
        return t.select(F.lit(side == "q").alias("asks"), "id", "v", F.pmod("slot", F.lit(own)).cast("int").alias(side), F.explode(
            F.sequence(F.lit(0), F.lit(other - 1))).alias("c" if side == "q" else "q"))

    def search(key: tuple, rows: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
        asks, ids = rows["asks"].to_numpy(), rows["id"].to_numpy()
        if not asks.any() or asks.all():
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        m = _matrix(rows["v"], width)
        return pd.DataFrame(block_top_k(m[asks], ids[asks], m[~asks], ids[~asks], k), columns=["query_id", "id", "score"])

    rows = copied(queries, q_blocks, c_blocks, "q").unionByName(copied(vectors, c_blocks, q_blocks, "c"))
    found = rows.groupBy("q", "c").applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best inner products, in steps of 1/1024, for every hundredth vector over all others."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = table.select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
