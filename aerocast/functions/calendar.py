"""Calendar features of a timestamp column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rush hours: morning 7-9 and evening 17-19.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)


def calendar_columns(ts: Column, prefix: str = "") -> list[Column]:
    """hour, day_of_week (Monday 0), month, day_of_year, cyclic encodings and 0/1 flags."""
    hour = F.hour(ts)
    dow = F.weekday(ts)
    month = F.month(ts)
    two_pi = 2 * math.pi
    cols = [
        hour.alias("hour"),
        dow.alias("day_of_week"),
        month.alias("month"),
        F.dayofyear(ts).alias("day_of_year"),
        F.sin(F.lit(two_pi) * hour / 24).alias("hour_sin"),
        F.cos(F.lit(two_pi) * hour / 24).alias("hour_cos"),
        F.sin(F.lit(two_pi) * dow / 7).alias("dow_sin"),
        F.cos(F.lit(two_pi) * dow / 7).alias("dow_cos"),
        (dow >= 5).cast("int").alias("is_weekend"),
        hour.isin(*RUSH_HOURS).cast("int").alias("is_rush_hour"),
        ((hour >= 22) | (hour <= 5)).cast("int").alias("is_night"),
        season(month).alias("season"),
        (hour * hour).alias("hour_squared"),
    ]
    if prefix:
        cols = [c.alias(prefix + name) for c, name in zip(cols, CALENDAR_FIELDS)]
    return cols


CALENDAR_FIELDS = (
    "hour", "day_of_week", "month", "day_of_year", "hour_sin", "hour_cos", "dow_sin", "dow_cos",
    "is_weekend", "is_rush_hour", "is_night", "season", "hour_squared",
)


def season(month: Column) -> Column:
    """1 = Dec-Feb, 2 = Mar-May, 3 = Jun-Aug, 4 = Sep-Nov."""
    return F.floor((month % 12 + 3) / 3).cast("int")
