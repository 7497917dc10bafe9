"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# White space inside a line or text: space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
# Largest side (bytes) that an operator sends to every executor; a larger side is shuffled.
BROADCAST_BYTES = 64 * 1024 * 1024


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    while name in df.columns:
        name += "_"
    return name


def broadcast_within(df: DataFrame, size: Column, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcasting if the summed ``size`` of its rows is within ``max_bytes``.

    ``df`` should be a written table, so measuring it is one cheap pass. Beyond the bound the join
    shuffles both sides; its result is the same.
    """
    total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
