"""Attach run-level totals (a one-row aggregate) to every row of a result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Repeat the single row of ``totals`` on every row of ``df``.

    The totals are one row by construction (a global aggregate over partial results), so they are
    computed first and added as typed literals: no join, no Cartesian product, no single-partition
    window over ``df``.
    """
    row = totals.first()
    return df.select(
        "*",
        *[F.lit(None if row is None else row[f.name]).cast(f.dataType).alias(f.name) for f in totals.schema.fields],
    )
