"""Jobs over delivered case documents: canonical tables, series features and snapshots.

Each ``*_job(spark, data_dir)`` reads the ``case_documents`` table of ``data_dir``, keeps one copy
per case and returns one result table. The functions without ``_job`` take DataFrames and are the
reusable building blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.functions.calendar import calendar_columns
from aerocast.functions.timetext import parse_iso
from aerocast.functions.weather_codes import serving_weather
from aerocast.operators import series as S
from aerocast.operators.asof import nearest_in_stream
from aerocast.session import new_scratch_path
from aerocast.sources import case_documents as cd
from aerocast.tables import read_table

WEATHER_TOLERANCE_SECONDS = 2 * 3600
# Feature list of the shipped serving model, in model order.
SERVING_FEATURES = (
    "pm10_mean_24h", "pm10_max_24h", "pm10_min_24h", "pm10_std_24h", "pm10_mean_7d", "data_points",
    "has_weather", "weather_records", "pm10_trend", "hour", "day_of_week", "month", "is_weekend",
)
WEATHER_SUMMARY = ("temp_c_mean", "wind_speed_mean", "wind_dir_mean", "wind_var_mode")
MIN_WEATHER_RECORDS_FOR_MEANS = 3
HOLDOUT_FRACTION = 0.8


def load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept case copies of ``data_dir`` (one row per case id)."""
    return cd.kept_cases(cd.spread(cd.conform(read_table(spark, data_dir, "case_documents"))))


def series(cases: DataFrame) -> DataFrame:
    """Series rows: entries with a parsable time, positions as INT."""
    return cd.series_rows(cases).select(
        "case_id",
        F.col("station_pos").cast("int").alias("station_pos"),
        "station_code",
        F.col("reading_pos").cast("int").alias("reading_pos"),
        "ts",
        "pm10",
    )


def lag_features(cases: DataFrame) -> DataFrame:
    return S.add_lags(series(cases)).select(
        "case_id", "station_pos", "reading_pos", "ts", *[f"lag_{k}" for k in S.LAGS]
    )


def rolling_stats(cases: DataFrame) -> DataFrame:
    cols = [f"rolling_{s}_{n}" for n in S.ROLLING for s in ("mean", "std")]
    return S.add_rolling(series(cases)).select("case_id", "station_pos", "reading_pos", *cols)


def fill_gaps(cases: DataFrame) -> DataFrame:
    rows = series(cases)
    w = S.series_window()
    feats = rows.select(
        "*",
        F.lag("pm10", 1).over(w).alias("lag_1"),
        *S.rolling_columns("pm10", (3,), w, with_std=False),
    )
    return S.fill_gaps(feats, ["pm10", "lag_1", "rolling_mean_3"]).select(
        "case_id", "station_pos", "reading_pos", "pm10", "lag_1", "rolling_mean_3"
    )


def latest_feature_row(cases: DataFrame) -> DataFrame:
    rows = series(cases).select("case_id", "station_pos", "reading_pos", "ts", "pm10")
    return S.latest_row(rows).select("case_id", "station_pos", "reading_pos", "ts", "pm10", "rows")


def calendar_features(cases: DataFrame) -> DataFrame:
    return series(cases).select("case_id", "station_pos", "reading_pos", *calendar_columns(F.col("ts")))


def row_features(cases: DataFrame) -> DataFrame:
    """Research row features per reading (no weather), gaps filled within the series."""
    rows = series(cases).select("case_id", "station_pos", "reading_pos", "ts", "pm10")
    return S.row_features(rows).select("case_id", "station_pos", "reading_pos", "ts", "pm10", *S.row_feature_columns())


def causal_row_features(cases: DataFrame) -> DataFrame:
    start = cases.select("case_id", parse_iso(F.col("target.prediction_start_time"), allow_space=False).alias("start_ts"))
    rows = series(cases).join(start.filter(F.col("start_ts").isNotNull()), "case_id").filter(F.col("ts") < F.col("start_ts"))
    return S.causal_features(rows.select("case_id", "station_pos", "reading_pos", "ts", "pm10")).select(
        "case_id", "station_pos", "reading_pos", "pm10", "lag_1", "rolling_mean_3", "rolling_mean_24"
    )


def dedupe_readings(cases: DataFrame) -> DataFrame:
    return S.dedupe_by_time(series(cases)).select("case_id", "station_pos", "ts", "reading_pos", "pm10", "pos")


def recent_stats(cases: DataFrame) -> DataFrame:
    st = S.recent_stats(S.dedupe_by_time(series(cases)))
    return st.select("case_id", "station_pos", "mean_24h", "max_24h", "min_24h", "std_24h", "mean_7d",
                     "data_points", "trend")


def sequence_windows(cases: DataFrame) -> DataFrame:
    rf = row_features(cases).select("case_id", "station_pos", "reading_pos", "ts", "pm10")
    return S.sequence_windows(rf).select("case_id", "station_pos", "reading_pos", "window", F.col("pm10").alias("label"))


def _history_entries_of_sample(entries: F.Column) -> F.Column:
    return F.floor(entries.cast("double") * HOLDOUT_FRACTION).cast("int")


def before_holdout(station: F.Column) -> F.Column:
    """A case's station with the history that its ``holdout_sample`` may know; none if it gives no sample."""
    n = F.size(station["history"])
    return station.withField("history", F.when(n >= cd.MIN_TRAIN_ENTRIES, F.slice(station["history"], F.lit(1), _history_entries_of_sample(n))))


def holdout_sample(cases: DataFrame) -> DataFrame:
    """One training sample per series of >= 24 raw entries: first 80% history, next entry label."""
    st = cd.stations(cases).filter(F.col("entries") >= cd.MIN_TRAIN_ENTRIES)
    k = _history_entries_of_sample(F.col("entries"))
    t = st.select("case_id", F.col("station_pos").cast("int").alias("station_pos"), "entries", k.alias("k"), "history")
    label = F.get(F.col("history"), F.col("k"))
    return t.select(
        "case_id", "station_pos", "entries", "k",
        label.getField("pm10").alias("label"),
        parse_iso(label.getField("timestamp")).alias("label_time"),
    )


def asof_nearest_weather(cases: DataFrame) -> DataFrame:
    """Nearest weather record (two hours either way) per reading of each case.

    Readings and weather entries of a case are combined into one event array inside the case row
    and exploded once, so the as-of windows run on data already partitioned by ``case_id``: one
    scan and one shuffle (the copy reduction) for the whole job.
    """
    rec_type = "struct<date_ts:timestamp_ntz,weather_pos:int>"
    readings_ev = F.flatten(F.transform(
        F.col("stations"),
        lambda s, sp: F.transform(s.history, lambda h, rp: F.struct(
            F.lit(1).alias("_kind"), sp.alias("station_pos"), rp.alias("reading_pos"),
            parse_iso(h.timestamp).alias("_t"), F.lit(None).cast("long").alias("_tb"),
            F.lit(None).cast(rec_type).alias("_rec"),
        )),
    ))
    weather_ev = F.transform(
        F.coalesce(F.col("weather"), F.array().cast("array<struct<date:string,tmp:string,wnd:string,slp:string,vis:string,dew:string>>")),
        lambda w, wp: F.struct(
            F.lit(0).alias("_kind"), F.lit(None).cast("int").alias("station_pos"), F.lit(None).cast("int").alias("reading_pos"),
            parse_iso(w.date).alias("_t"), wp.cast("long").alias("_tb"),
            F.struct(parse_iso(w.date).alias("date_ts"), wp.alias("weather_pos")).alias("_rec"),
        ),
    )
    events = cases.select("case_id", F.explode(F.concat(readings_ev, weather_ev)).alias("e")).select("case_id", "e.*")
    events = events.filter(F.col("_t").isNotNull())
    m = nearest_in_stream(events, ["case_id"], "date_ts", WEATHER_TOLERANCE_SECONDS)
    return m.select(
        "case_id", F.col("station_pos").cast("int").alias("station_pos"), F.col("reading_pos").cast("int").alias("reading_pos"),
        F.col("match.weather_pos").cast("int").alias("weather_pos"),
        F.col("match.date_ts").alias("weather_date"),
        F.timestamp_diff("MINUTE", F.col("_t"), F.col("match.date_ts")).alias("gap_minutes"),
    )


def cross_station_mean(cases: DataFrame) -> DataFrame:
    """Case-level series: mean value across stations per timestamp, at the mean station position."""
    rows = cd.series_rows(cases).filter(F.col("pm10").isNotNull())
    per_ts = rows.groupBy("case_id", "ts").agg(
        F.avg("pm10").alias("pm10"),
        F.collect_set(F.struct("station_pos", "latitude", "longitude")).alias("_at"),  # the case's stations at most
    )

    def mean(coordinate: str) -> F.Column:
        known = F.filter(F.transform("_at", lambda s: s[coordinate]), lambda x: x.isNotNull())
        return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, x: a + x) / F.size(known))

    per_ts = per_ts.withColumns({"stations": F.size("_at").cast("long"), "_lat": mean("latitude"), "_lon": mean("longitude")})
    from pyspark.sql import Window

    w = Window.partitionBy("case_id")
    return per_ts.select(
        "case_id", "ts", F.lit("AGGREGATED").alias("station_code"), "pm10", "stations",
        F.avg("_lat").over(w).alias("latitude"),
        F.avg("_lon").over(w).alias("longitude"),
    )


def parse_raw_weather(cases: DataFrame) -> DataFrame:
    wx = cd.weather(cases)
    return wx.select("case_id", F.col("weather_pos").cast("int").alias("weather_pos"),
                     *serving_weather(F.col("tmp"), F.col("wnd")))


def case_weather_summary(cases: DataFrame) -> DataFrame:
    """Per case with weather: means when more than three records (else 0.0) and the modal wind code."""
    p = parse_raw_weather(cases)
    n = F.count("*")
    enough = n > MIN_WEATHER_RECORDS_FOR_MEANS
    return p.groupBy("case_id").agg(
        n.alias("records"),
        F.when(enough, F.avg("temp_c")).otherwise(F.lit(0.0)).alias("temp_c_mean"),
        F.when(enough, F.avg("wind_speed_ms")).otherwise(F.lit(0.0)).alias("wind_speed_mean"),
        F.when(enough, F.avg("wind_dir_deg")).otherwise(F.lit(0.0)).alias("wind_dir_mean"),
        F.mode("wind_var_code", deterministic=True).alias("wind_var_mode"),
    )


def _stats_of(values, prefix: str) -> list:
    """count, sum, mean, max, min of a non-null double array column (as named columns)."""
    n = F.size(values)
    total = F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    return [n.alias(f"{prefix}_n"), F.when(n > 0, total / n).alias(f"{prefix}_mean"),
            F.array_max(values).alias(f"{prefix}_max"), F.array_min(values).alias(f"{prefix}_min")]


def snapshot_rows(cases: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per case station: raw entries, degraded flag and recent statistics, computed inside the row.

    The history is parsed, sorted by (time, position) and reduced to one entry per time with
    higher-order functions, so the statistics need no exchange after the case-copy reduction.
    """
    c = list(carry)
    st = cases.select(
        "case_id", *c,
        F.posexplode("stations").alias("station_pos", "s"),
    ).select(
        "case_id", *c, F.col("station_pos").cast("int").alias("station_pos"),
        F.coalesce(F.size("s.history"), F.lit(0)).alias("entries"),
        F.array_sort(F.transform("s.history", lambda h, i: F.struct(parse_iso(h.timestamp).alias("ts"), i.alias("pos"), h.pm10.alias("pm10")))).alias("srt"),
        F.slice(F.col("s.history"), F.greatest(F.size("s.history") - 23, F.lit(1)), F.lit(24)).alias("tail"),
    )
    # array_sort puts NULL times last; a NULL time anywhere marks the series as degraded.
    t = st.select(
        "case_id", *c, "station_pos", "entries", "tail",
        F.exists("srt", lambda e: e.ts.isNull()).alias("degraded"),
        F.filter("srt", lambda e: e.ts.isNotNull()).alias("timed"),
    )
    t = t.select(
        "*",
        F.filter("timed", lambda e, i: (i == 0) | (e.ts != F.get(F.col("timed"), i - 1).ts)).alias("d"),
    )
    t = t.select(
        "case_id", *c, "station_pos", "entries", "degraded", "tail", F.size("d").alias("data_points"),
        F.slice("d", F.greatest(F.size("d") - 23, F.lit(1)), F.lit(24)).alias("last24"),
        F.slice("d", F.greatest(F.size("d") - 167, F.lit(1)), F.lit(168)).alias("last168"),
    )
    vals24 = F.filter(F.transform("last24", lambda e: e.pm10), lambda v: v.isNotNull())
    pairs = F.filter(F.transform("last24", lambda e, i: F.struct(i.cast("double").alias("x"), e.pm10.alias("y"))), lambda p: p.y.isNotNull())
    vals168 = F.filter(F.transform("last168", lambda e: e.pm10), lambda v: v.isNotNull())
    tail_vals = F.filter(F.transform("tail", lambda h: h.pm10), lambda v: v.isNotNull())
    t = t.select(
        "case_id", *c, "station_pos", "entries", "degraded", "data_points", vals24.alias("v24"), pairs.alias("xy"),
        *_stats_of(vals24, "r"), *_stats_of(vals168, "w"), *_stats_of(tail_vals, "tl"),
    )
    sq = F.aggregate("v24", F.lit(0.0), lambda a, v: a + (v - F.col("r_mean")) * (v - F.col("r_mean")))
    sx = F.aggregate("xy", F.lit(0.0), lambda a, p: a + p.x)
    sy = F.aggregate("xy", F.lit(0.0), lambda a, p: a + p.y)
    sxy = F.aggregate("xy", F.lit(0.0), lambda a, p: a + p.x * p.y)
    sxx = F.aggregate("xy", F.lit(0.0), lambda a, p: a + p.x * p.x)
    k = F.size("xy").cast("double")
    slope = F.try_divide(k * sxy - sx * sy, k * sxx - sx * sx)
    return t.select(
        "case_id", *c, "station_pos", "entries", "degraded", F.col("tl_mean").alias("tail_mean"),
        F.col("r_mean").alias("mean_24h"), F.col("r_max").alias("max_24h"), F.col("r_min").alias("min_24h"),
        F.when(F.col("r_n") == 1, F.lit(0.0)).when(F.col("r_n") > 1, F.sqrt(sq / (F.col("r_n") - 1))).alias("std_24h"),
        F.col("w_mean").alias("mean_7d"), F.col("data_points").cast("long").alias("data_points"),
        F.when(F.col("r_n") >= 2, F.coalesce(slope, F.lit(0.0))).otherwise(F.lit(0.0)).alias("trend"),
    )


def weather_summary_in_row():
    """The case row's weather entries parsed with the serving parser, for in-row summaries."""
    return F.transform("weather", lambda w: F.struct(*serving_weather(w.tmp, w.wnd)))


def snapshot_features(cases: DataFrame, steps: int = 24) -> DataFrame:
    """Serving snapshot per eligible station and forecast hour, in one pass over the case rows."""
    start = parse_iso(F.col("target.prediction_start_time"), allow_space=False)
    base = cases.filter(cd.target_error().isNull()).select(
        "case_id", "stations", start.alias("start_ts"), weather_summary_in_row().alias("wx"),
    )
    n = F.size("wx")
    enough = n > MIN_WEATHER_RECORDS_FOR_MEANS

    def wmean(field: str):
        return F.when(enough, F.aggregate(F.transform("wx", lambda w: w[field]), F.lit(0.0), lambda a, v: a + v) / n).otherwise(F.lit(0.0))

    codes = F.transform("wx", lambda w: w.wind_var_code)
    counted = F.transform(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())),
                          lambda c: F.struct((-F.size(F.filter(codes, lambda x: x == c))).alias("neg"), c.alias("code")))
    mode = F.try_element_at(F.array_sort(counted), F.lit(1)).getField("code")
    has_wx = F.col("wx").isNotNull() & (n > 0)
    cw = base.select(
        "case_id", "stations", "start_ts",
        F.when(has_wx, wmean("temp_c")).alias("temp_c_mean"),
        F.when(has_wx, wmean("wind_speed_ms")).alias("wind_speed_mean"),
        F.when(has_wx, wmean("wind_dir_deg")).alias("wind_dir_mean"),
        F.when(has_wx, mode).alias("wind_var_mode"),
    )
    carry = ("start_ts", *WEATHER_SUMMARY)
    snap = snapshot_rows(cw, carry).filter(F.col("entries") >= cd.MIN_FORECAST_ENTRIES)
    t = snap.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")).withColumn(
        "t", F.timestamp_add("HOUR", F.col("step"), F.col("start_ts"))
    )
    deg = F.col("degraded")

    def stat(name: str, src: str) -> F.Column:
        return F.when(deg, F.lit(0.0)).otherwise(F.col(src)).alias(name)

    def cal(c: F.Column, name: str) -> F.Column:
        return F.when(deg, F.lit(0)).otherwise(c).cast("int").alias(name)

    return t.select(
        "case_id",
        "station_pos",
        F.col("step").cast("int").alias("step"),
        F.when(deg, F.col("tail_mean")).otherwise(F.col("mean_24h")).alias("pm10_mean_24h"),
        stat("pm10_max_24h", "max_24h"),
        stat("pm10_min_24h", "min_24h"),
        stat("pm10_std_24h", "std_24h"),
        stat("pm10_mean_7d", "mean_7d"),
        F.when(deg, F.col("entries")).otherwise(F.col("data_points")).cast("long").alias("data_points"),
        F.lit(0).alias("has_weather"),
        F.lit(0).alias("weather_records"),
        stat("pm10_trend", "trend"),
        cal(F.hour("t"), "hour"),
        cal(F.weekday("t"), "day_of_week"),
        cal(F.month("t"), "month"),
        cal((F.weekday("t") >= 5).cast("int"), "is_weekend"),
        *[F.when(~deg, F.col(c)).alias(c) for c in WEATHER_SUMMARY],
    )


def align_features(snapshots: DataFrame, features: tuple[str, ...] = SERVING_FEATURES,
                   keys: tuple[str, ...] = ("case_id", "station_pos", "step")) -> DataFrame:
    """Reorder to the trained feature list as doubles; extras dropped, absent or NULL columns 0.0."""
    have = set(snapshots.columns)
    cols = [
        (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in have else F.lit(0.0)).alias(c)
        for c in features
    ]
    return snapshots.select(*keys, *cols)


def select_numeric_features(features: DataFrame, exclude: tuple[str, ...] = ("case_id", "station_pos", "reading_pos", "ts", "pm10", "row_no", "station_code")) -> list[tuple[str, int]]:
    """Numeric columns usable as model inputs, with their position in the table's column order."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [
        (f.name, i) for i, f in enumerate(features.schema.fields)
        if isinstance(f.dataType, numeric) and f.name not in exclude
    ]


# ---- jobs over a data folder -------------------------------------------------------------

def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(load_cases(spark, data_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the case documents of ``data_dir``."
    return run


lag_features_job = _job(lag_features)
rolling_stats_job = _job(rolling_stats)
fill_gaps_job = _job(fill_gaps)
latest_feature_row_job = _job(latest_feature_row)
calendar_features_job = _job(calendar_features)
row_features_job = _job(row_features)
causal_row_features_job = _job(causal_row_features)
dedupe_readings_job = _job(dedupe_readings)
recent_stats_job = _job(recent_stats)
sequence_windows_job = _job(sequence_windows)
holdout_sample_job = _job(holdout_sample)
asof_nearest_weather_job = _job(asof_nearest_weather)
cross_station_mean_job = _job(cross_station_mean)
parse_raw_weather_job = _job(parse_raw_weather)
case_weather_summary_job = _job(case_weather_summary)
snapshot_features_job = _job(snapshot_features)
first_station_job = _job(cd.first_station)
filter_min_history_job = _job(cd.min_history)


def validate_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cd.validate_targets(load_cases(spark, data_dir))


def align_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_features(snapshot_features(load_cases(spark, data_dir)))


def select_numeric_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = row_features(load_cases(spark, data_dir))
    rows = select_numeric_features(feats)
    return spark.createDataFrame(rows, "feature string, position int")


def ingest_case_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the canonical tables of all cases and return the written history entries."""
    paths = cd.write_ingested(read_table(spark, data_dir, "case_documents"), new_scratch_path(spark, "ingested-cases"))
    return cd.history_entries(spark.read.parquet(paths["readings"]))


def case_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cd.case_inventory(read_table(spark, data_dir, "case_documents"))


def nest_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = cd.flatten(read_table(spark, data_dir, "case_documents"))
    readings = t["readings"].select("case_id", "station_pos", "reading_pos", "timestamp", "pm10")
    return cd.nest(t["cases"], t["stations"], readings, t["weather"])
