"""Nearest-in-time (as-of) join within a group, composed from a union and two running windows.

Spark has no as-of join. Joining on the group key and filtering by the time band would first
build every (reading, record) pair of a group, so instead both sides are unioned into one stream
per group and two running ``last(struct, ignorenulls)`` windows carry the nearest earlier and the
nearest later record to every left row. Each record travels as one struct, so fields of different
records never mix. Cost: one shuffle by the group key and two sorts, linear in the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_nearest(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
                 right_tiebreak: str, right_columns: Sequence[str], tolerance_seconds: int,
                 match_name: str = "match") -> DataFrame:
    """Attach to each left row the right row of the same group nearest in time.

    The match minimises ``|right_time - left_time|`` and must be within ``tolerance_seconds``
    (inclusive). On equal gaps the earlier right row wins, then the lower ``right_tiebreak``.
    The result is ``left`` plus a struct column ``match_name`` holding ``right_time``,
    ``right_tiebreak`` and ``right_columns`` (NULL when nothing is within the tolerance).
    """
    by = list(by)
    payload = [right_time, right_tiebreak, *[c for c in right_columns if c not in (right_time, right_tiebreak)]]
    rec = F.struct(*[F.col(c) for c in payload])
    lside = left.select(
        *[F.col(c) for c in left.columns],
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_tb"),
        F.lit(None).cast(right.select(rec.alias("r")).schema["r"].dataType).alias("_rec"),
    )
    rside = right.select(
        *[F.col(c) for c in by],
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(right_tiebreak).cast("long").alias("_tb"),
        rec.alias("_rec"),
    )
    u = lside.unionByName(rside, allowMissingColumns=True)
    return nearest_in_stream(u, by, right_time, tolerance_seconds, match_name).select(
        *[F.col(c) for c in left.columns], match_name
    )


def nearest_in_stream(u: DataFrame, by: Sequence[str], right_time: str, tolerance_seconds: int,
                      match_name: str = "match") -> DataFrame:
    """The as-of choice over an already combined stream.

    ``u`` holds left rows (``_kind`` 1, ``_rec`` NULL) and right rows (``_kind`` 0, ``_rec`` the
    record struct with ``right_time``) with a common time ``_t`` and tiebreak ``_tb``. Returns the
    left rows with ``match_name``.
    """
    # Records sort before left rows at equal times; among records at one time the lowest
    # tiebreak is the last one seen, so a running last() keeps it.
    running = Window.unboundedPreceding, Window.currentRow
    up = Window.partitionBy(*by).orderBy(F.col("_t").asc(), F.col("_kind").asc(), F.col("_tb").desc()).rowsBetween(*running)
    down = Window.partitionBy(*by).orderBy(F.col("_t").desc(), F.col("_kind").asc(), F.col("_tb").desc()).rowsBetween(*running)
    t = u.select("*", F.last("_rec", ignorenulls=True).over(up).alias("_prev"))
    t = t.select("*", F.last("_rec", ignorenulls=True).over(down).alias("_next")).filter(F.col("_kind") == 1)
    gap_prev = F.timestamp_diff("SECOND", F.col(f"_prev.{right_time}"), F.col("_t"))
    gap_next = F.timestamp_diff("SECOND", F.col("_t"), F.col(f"_next.{right_time}"))
    ok_prev = F.col("_prev").isNotNull() & (gap_prev <= tolerance_seconds)
    ok_next = F.col("_next").isNotNull() & (gap_next <= tolerance_seconds)
    pick = (
        F.when(ok_prev & ok_next, F.when(gap_prev <= gap_next, F.col("_prev")).otherwise(F.col("_next")))
        .when(ok_prev, F.col("_prev"))
        .when(ok_next, F.col("_next"))
    )
    return t.withColumn(match_name, pick).drop("_prev", "_next")
