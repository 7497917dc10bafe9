"""Exact global ranks without funnelling all rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single partition. Here rows
are range-partitioned on the full (unique) sort key, so even a heavily repeated leading value is
spread over several partitions; each partition numbers its rows locally, and the per-partition
row counts (one small row per partition) are turned into offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.session import cut_lineage


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add a 0-based dense position ``name`` following ``order`` (which must be unique).

    The range-partitioned rows are written once with their partition's number, as Spark draws the
    bounds of the ranges from a random sample: counting and numbering must see the same ranges.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged, "ranked")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1)
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_off")
    )


def split_by_rank(rank: Column, n: Column, ratios: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by position: the first ``floor(n*r1)`` get labels[0], the next ``floor(n*r2)`` labels[1], ...

    Products are computed in double precision (``floor(90 * 0.7)`` is 62), and the last label
    takes the remainder.
    """
    expr = None
    bound = F.lit(0).cast("long")
    for r, lab in zip(ratios, labels[:-1]):
        bound = bound + F.floor(n.cast("double") * F.lit(float(r))).cast("long")
        cond = rank < bound
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))
