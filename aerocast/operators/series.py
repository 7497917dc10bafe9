"""Per-series window operators on long readings.

A series is keyed by ``(case_id, station_pos)`` (a station can appear in many cases). Every window
is partitioned by the series key, so Spark clusters rows by key (one shuffle at most, and none when
the input is already partitioned by ``case_id``) and each task sorts only its own series. Frames
count rows, not hours: gaps in time are ignored. Backward fills use a running ``last`` in
descending order instead of a frame ending at ``unboundedFollowing``, which would be quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.calendar import CALENDAR_FIELDS, calendar_columns

SERIES_KEY = ("case_id", "station_pos")
SERIES_ORDER = ("ts", "reading_pos")
LAGS = (1, 2, 3, 6, 12, 24, 48)
ROLLING = (3, 6, 12, 24)
SEQUENCE_LENGTH = 24


def series_window(key: Sequence[str] = SERIES_KEY, order: Sequence[str] = SERIES_ORDER, descending: bool = False) -> Window:
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    return Window.partitionBy(*key).orderBy(*cols)


def add_lags(df: DataFrame, value: str = "pm10", lags: Sequence[int] = LAGS, prefix: str = "lag_",
             key: Sequence[str] = SERIES_KEY, order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """``lag_k`` = value of the row k positions earlier in the series (NULL if none)."""
    w = series_window(key, order)
    return df.select("*", *[F.lag(value, k).over(w).alias(f"{prefix}{k}") for k in lags])


def rolling_columns(value: str, sizes: Sequence[int], w: Window, prefix: str = "rolling_", with_std: bool = True,
                    end: int = 0) -> list[Column]:
    """Trailing mean (and sample std) over n rows ending ``end`` rows from the current one.

    NULL unless the frame holds n rows that are all non-null (``count`` ignores NULLs, so
    ``count == n`` checks both at once).
    """
    out = []
    for n in sizes:
        f = w.rowsBetween(end - n + 1, end)
        full = F.count(value).over(f) == n
        out.append(F.when(full, F.avg(value).over(f)).alias(f"{prefix}mean_{n}"))
        if with_std:
            out.append(F.when(full, F.stddev_samp(value).over(f)).alias(f"{prefix}std_{n}"))
    return out


def add_rolling(df: DataFrame, value: str = "pm10", sizes: Sequence[int] = ROLLING, prefix: str = "rolling_",
                key: Sequence[str] = SERIES_KEY, order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """Trailing rolling means and sample standard deviations including the current row."""
    return df.select("*", *rolling_columns(value, sizes, series_window(key, order), prefix))


def fill_gaps(df: DataFrame, columns: Sequence[str], key: Sequence[str] = SERIES_KEY,
              order: Sequence[str] = SERIES_ORDER, backward: bool = True, default: float | None = 0.0) -> DataFrame:
    """Fill NULLs per series: nearest earlier value, then (if ``backward``) nearest later, then ``default``."""
    fwd = series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.select(
        *[c for c in df.columns if c not in columns],
        *[F.last(c, ignorenulls=True).over(fwd).alias(c) for c in columns],
    )
    if backward:
        bwd = series_window(key, order, descending=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        staged = staged.select(
            *[c for c in staged.columns if c not in columns],
            *[F.last(c, ignorenulls=True).over(bwd).alias(c) for c in columns],
        )
    if default is not None:
        types = {f.name: f.dataType for f in df.schema.fields}
        staged = staged.select(
            *[c for c in staged.columns if c not in columns],
            *[F.coalesce(F.col(c), F.lit(default).cast(types[c])).alias(c) for c in columns],
        )
    return staged.select(*df.columns)


def latest_row(df: DataFrame, key: Sequence[str] = SERIES_KEY, order: Sequence[str] = SERIES_ORDER,
               count_as: str | None = "rows") -> DataFrame:
    """Last row of each series by ``order`` (an aggregate, so partial results combine map-side)."""
    payload = [c for c in df.columns if c not in key]
    aggs = [F.max_by(F.struct(*payload), F.struct(*order)).alias("_last")]
    if count_as:
        aggs.append(F.count("*").alias(count_as))
    out = df.groupBy(*key).agg(*aggs).select(*key, "_last.*", *([count_as] if count_as else []))
    return out


def dedupe_by_time(df: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Keep one row per series and timestamp (lowest ``reading_pos``), numbered ``pos`` by time."""
    first = Window.partitionBy(*key, "ts").orderBy("reading_pos")
    kept = df.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") == 1).drop("_r")
    return kept.withColumn("pos", (F.row_number().over(Window.partitionBy(*key).orderBy("ts")) - 1).cast("int"))


def recent_stats(deduped: DataFrame, key: Sequence[str] = SERIES_KEY, recent: int = 24, longer: int = 168) -> DataFrame:
    """Statistics of the last ``recent`` and ``longer`` deduplicated rows of each series.

    mean/max/min/sample std over non-null values of the last 24 rows (std 0 for one value),
    mean of the last 168, row count and least-squares slope against the row index.
    """
    rn = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("ts").desc()))
    t = deduped.withColumn("_rn", rn)
    last = F.when(F.col("_rn") <= recent, F.col("pm10"))
    n_recent = F.count(last)
    return t.groupBy(*key).agg(
        F.avg(last).alias("mean_24h"),
        F.max(last).alias("max_24h"),
        F.min(last).alias("min_24h"),
        F.when(n_recent == 1, F.lit(0.0)).otherwise(F.stddev_samp(last)).alias("std_24h"),
        F.avg(F.when(F.col("_rn") <= longer, F.col("pm10"))).alias("mean_7d"),
        F.count("*").alias("data_points"),
        F.when(n_recent >= 2, F.coalesce(F.regr_slope(last, -F.col("_rn").cast("double")), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("trend"),
    )


def with_calendar(df: DataFrame, ts: str = "ts", prefix: str = "") -> DataFrame:
    """Append calendar fields of ``ts`` (optionally prefixed)."""
    return df.select("*", *calendar_columns(F.col(ts), prefix))


def row_feature_columns(prefix: str = "pm10_") -> list[str]:
    """Names of the research row features in model order."""
    names = [prefix + c for c in CALENDAR_FIELDS]
    names += [f"{prefix}lag_{k}" for k in LAGS]
    for n in ROLLING:
        names += [f"{prefix}rolling_mean_{n}", f"{prefix}rolling_std_{n}"]
    return names


def row_features(rows: DataFrame, key: Sequence[str] = SERIES_KEY, order: Sequence[str] = SERIES_ORDER,
                 extra_fill: Sequence[str] = (), fill: bool = True) -> DataFrame:
    """Calendar encodings, lags and rolling statistics per reading, then gaps filled per series.

    ``rows`` needs the key, ``ts``, the order columns and ``pm10``. Columns in ``extra_fill`` (for
    example joined weather) are filled along with the features.
    """
    w = series_window(key, order)
    feats = rows.select(
        "*",
        *calendar_columns(F.col("ts"), "pm10_"),
        *[F.lag("pm10", k).over(w).alias(f"pm10_lag_{k}") for k in LAGS],
        *rolling_columns("pm10", ROLLING, w, "pm10_rolling_"),
    )
    if not fill:
        return feats
    to_fill = ["pm10", *row_feature_columns(), *extra_fill]
    return fill_gaps(feats, to_fill, key, order)


def causal_features(rows: DataFrame, key: Sequence[str] = SERIES_KEY, order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """Look-ahead-free features: lag 1 and means of the 3 and 24 rows before the current one.

    Gaps are filled only from earlier rows (else 0.0); rows whose own value is NULL are dropped
    after the features are computed, so a missing label never leaks into a feature.
    """
    w = series_window(key, order)
    feats = rows.select(
        "*",
        F.lag("pm10", 1).over(w).alias("lag_1"),
        *rolling_columns("pm10", (3, 24), w, prefix="rolling_", with_std=False, end=-1),
    )
    filled = fill_gaps(feats, ["lag_1", "rolling_mean_3", "rolling_mean_24"], key, order, backward=False)
    return filled.filter(F.col("pm10").isNotNull())


def sequence_windows(rows: DataFrame, value: str = "pm10", length: int = SEQUENCE_LENGTH,
                     key: Sequence[str] = SERIES_KEY, order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """Previous ``length`` values paired with the current label; short series padded on the left.

    A series of n > length rows gives one sample per row from position ``length`` on; a series of
    2..length rows gives one sample at its last row, left-padded by repeating its first value.
    """
    w = series_window(key, order)
    prev = F.collect_list(value).over(w.rowsBetween(-length, -1))
    pos = F.row_number().over(w) - 1
    n = F.count("*").over(Window.partitionBy(*key))
    t = rows.select("*", prev.alias("_prev"), pos.alias("_pos"), n.alias("_n"))
    padded = F.concat(F.array_repeat(F.element_at("_prev", 1), F.lit(length) - F.size("_prev")), F.col("_prev"))
    return t.filter(
        ((F.col("_n") > length) & (F.col("_pos") >= length))
        | ((F.col("_n") >= 2) & (F.col("_n") <= length) & (F.col("_pos") == F.col("_n") - 1))
    ).select(
        *[c for c in rows.columns],
        F.when(F.size("_prev") == length, F.col("_prev")).otherwise(padded).alias("window"),
    )
