"""The flat feature export: one row per case, station and hour with engineered weather.

Input order is ``row_no``. Cases are rebuilt from it: invalid rows dropped, stations whose first
row lacks coordinates dropped, a target derived per case, and an engineered weather record per
row. All per-case and per-station steps are grouped aggregations (``min_by`` / ``max``), which
combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.functions.timetext import SECONDS_FORMAT, format_ts, parse_iso
from aerocast.operators.ranking import global_rank
from aerocast.tables import read_table

# Engineered weather fields of the export, in file order (wind_var_code is text).
ENGINEERED_FIELDS = (
    "temp_c", "wind_speed_ms", "wind_dir_deg", "rel_hum", "pressure_hpa", "month", "year", "week", "hour", "doy",
    "is_winter_month", "is_rush_hour", "sma_3", "tmp_qc", "dew_c", "wind_var_code", "slp_qc", "vis_m", "vis_qc",
    "wx_past_3h_1", "max_surf_temp_c", "pm10_lag_1",
)
# The thirteen fields the research features read.
RESEARCH_WEATHER = (
    "temp_c", "wind_speed_ms", "wind_dir_deg", "rel_hum", "pressure_hpa", "month", "year", "week", "hour", "doy",
    "is_winter_month", "is_rush_hour", "sma_3",
)
# Defaults for missing engineered weather.
WEATHER_DEFAULTS = {"rel_hum": 50.0, "pressure_hpa": 1013.25, "temp_c": 15.0, "wind_speed_ms": 5.0, "wind_dir_deg": 180.0}
DEFAULT_CASE_LIMIT = 100
TARGET_OFFSET_HOURS = 24


def parsed(rows: DataFrame) -> DataFrame:
    """Rows with a case id, plus ``ts`` (strict ``YYYY-MM-DDTHH:MM:SS``) and a validity flag."""
    ts = parse_iso(F.col("date"), allow_space=False)
    return rows.filter(F.col("case_id").isNotNull()).withColumn("ts", ts).withColumn(
        "valid", ts.isNotNull() & F.col("pm10").isNotNull()
    )


def station_origins(rows: DataFrame) -> DataFrame:
    """Per (case, station): coordinates of its first row by ``row_no`` and whether it has both."""
    first = F.min_by(F.struct("longitude", "latitude"), F.col("row_no"))
    return rows.groupBy("case_id", "station_code").agg(first.alias("f")).select(
        "case_id", "station_code",
        F.col("f.longitude").alias("st_longitude"), F.col("f.latitude").alias("st_latitude"),
        (F.col("f.longitude").isNotNull() & F.col("f.latitude").isNotNull()).alias("located"),
    )


def valid_readings(rows: DataFrame) -> DataFrame:
    """Valid rows of stations whose first row has coordinates, carrying those coordinates.

    The first row of each (case, station) is found with a window over that key, so the export is
    scanned once and shuffled once.
    """
    p = parsed(rows)
    first = Window.partitionBy("case_id", "station_code").orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    t = p.withColumn("_lon0", F.first("longitude").over(first)).withColumn("_lat0", F.first("latitude").over(first))
    kept = t.filter(F.col("valid") & F.col("_lon0").isNotNull() & F.col("_lat0").isNotNull())
    return kept.select(
        "row_no", "case_id", "station_code", "ts", "pm10",
        F.col("_lon0").alias("longitude"), F.col("_lat0").alias("latitude"),
        *[c for c in rows.columns if c in ENGINEERED_FIELDS],
    )


def station_totals(rows: DataFrame) -> DataFrame:
    """Per case and station: coordinates of its first row, size and mean of its valid readings, latest date of any row.

    An aggregate, so tasks combine their rows before anything is shuffled.
    """
    first = F.min_by(F.struct("longitude", "latitude"), F.col("row_no"))
    totals = parsed(rows).groupBy("case_id", "station_code").agg(
        first.alias("f"), F.count_if("valid").alias("history_count"), F.avg(F.when(F.col("valid"), F.col("pm10"))).alias("history_mean"), F.max("ts").alias("latest"))
    located = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    return totals.select("case_id", "station_code", "f.*", "history_count", "history_mean", "latest").withColumn("usable", located & (F.col("history_count") > 0))


def _targets_of(stations: DataFrame) -> DataFrame:
    loc = F.min(F.when(F.col("usable"), F.struct("station_code", "longitude", "latitude")))
    g = stations.groupBy("case_id").agg(F.max("latest").alias("_latest"), loc.alias("t"))
    start = F.timestamp_add("HOUR", F.lit(TARGET_OFFSET_HOURS), F.col("_latest"))
    return g.select(
        "case_id",
        format_ts(start, SECONDS_FORMAT).alias("prediction_start_time"),
        F.col("t.longitude").alias("target_longitude"),
        F.col("t.latitude").alias("target_latitude"),
    )


def derive_targets(rows: DataFrame) -> DataFrame:
    """Per case: latest parsable date of any row + 24 h, at the valid station with the smallest code."""
    return _targets_of(station_totals(rows))


def limit_cases(rows: DataFrame, n: int = DEFAULT_CASE_LIMIT) -> DataFrame:
    """Rows of the first ``n`` cases by first appearance (smallest ``row_no``); ``n <= 0``: all."""
    r = rows.filter(F.col("case_id").isNotNull())
    firsts = r.groupBy("case_id").agg(F.min("row_no").alias("_first"))
    ranked = global_rank(firsts, ["_first", "case_id"], name="case_rank").withColumn("case_rank", F.col("case_rank") + 1)
    if n > 0:
        ranked = ranked.filter(F.col("case_rank") <= n)
    return r.join(ranked.select("case_id", "case_rank"), "case_id")


def weather_record(rows: DataFrame) -> DataFrame:
    """Engineered weather record per row: date text, count of present fields, wind code."""
    fields = [F.col(c) for c in ENGINEERED_FIELDS]
    present = sum((c.isNotNull().cast("int") for c in fields), F.lit(0))
    r = rows.filter(F.col("case_id").isNotNull() & F.col("date").isNotNull())
    return r.select("row_no", "case_id", "date", present.cast("int").alias("present"), "wind_var_code").filter(F.col("present") >= 1)


def engineered_weather(rows: DataFrame) -> DataFrame:
    """The thirteen research weather fields of rows whose date parses strictly."""
    p = rows.filter(F.col("case_id").isNotNull()).withColumn("ts", parse_iso(F.col("date"), allow_space=False)).filter(F.col("ts").isNotNull())
    return p.select("row_no", "case_id", "ts", *[F.col(c).cast("double").alias(c) for c in RESEARCH_WEATHER])


def fill_weather_defaults(rows: DataFrame, defaults: dict[str, float] = WEATHER_DEFAULTS) -> DataFrame:
    return rows.select("row_no", *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()])


def complete_rows(rows: DataFrame) -> DataFrame:
    """Per case: rows and rows with every field present (case id, value, date and 22 fields)."""
    r = rows.filter(F.col("case_id").isNotNull())
    complete: Column = F.col("pm10").isNotNull() & F.col("date").isNotNull()
    for c in ENGINEERED_FIELDS:
        complete = complete & F.col(c).isNotNull()
    return r.groupBy("case_id").agg(F.count("*").alias("rows"), F.count_if(complete).alias("complete_rows")).withColumn(
        "usable", F.col("complete_rows") > 0
    )


def feature_cases(rows: DataFrame) -> DataFrame:
    """Per kept case and station: history size and mean, and the case's derived target."""
    stations = station_totals(rows)
    return stations.filter("usable").join(_targets_of(stations), "case_id").select(
        "case_id", "station_code", "longitude", "latitude", "history_count", "history_mean",
        "prediction_start_time", "target_longitude", "target_latitude",
    )


def nested_feature_cases(rows: DataFrame, limit: int = 0) -> DataFrame:
    """Nested case records: stations by code with history in row order, a weather record per row
    (date plus the fields that are present; absent fields are omitted when written as JSON) and
    the derived target. ``limit > 0`` keeps only the first cases, before validation."""
    r = limit_cases(rows, limit).drop("case_rank") if limit > 0 else rows.filter(F.col("case_id").isNotNull())
    v = valid_readings(r)
    hist = v.groupBy("case_id", "station_code").agg(
        F.first("longitude").alias("longitude"), F.first("latitude").alias("latitude"),
        F.sort_array(F.collect_list(F.struct("row_no", format_ts("ts").alias("timestamp"), "pm10"))).alias("h"),
    ).select(
        "case_id",
        F.struct("station_code", "longitude", "latitude",
                 F.transform("h", lambda e: F.struct(e.timestamp.alias("timestamp"), e.pm10.alias("pm10"))).alias("history")).alias("s"),
    )
    stations = hist.groupBy("case_id").agg(F.sort_array(F.collect_list("s")).alias("stations"))
    fields = [F.col(c).cast("string" if c == "wind_var_code" else "double").alias(c) for c in ENGINEERED_FIELDS]
    present = sum((F.col(c).isNotNull().cast("int") for c in ENGINEERED_FIELDS), F.lit(0))
    wx = r.filter(F.col("date").isNotNull() & (present >= 1)).select("case_id", F.struct("row_no", "date", *fields).alias("w"))
    weather = wx.groupBy("case_id").agg(F.sort_array(F.collect_list("w")).alias("w")).select(
        "case_id", F.transform("w", lambda e: e.dropFields("row_no")).alias("weather")
    )
    tg = derive_targets(r)
    return stations.join(tg, "case_id").join(weather, "case_id", "left").select(
        "case_id", "stations",
        F.struct(F.col("target_longitude").alias("longitude"), F.col("target_latitude").alias("latitude"),
                 F.col("prediction_start_time").alias("prediction_start_time")).alias("target"),
        "weather",
    )


# ---- jobs over a data folder -------------------------------------------------------------

def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def drop_invalid_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(_rows(spark, data_dir)).select("row_no", "case_id", "station_code", "ts", "pm10", "longitude", "latitude")


def derive_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_targets(_rows(spark, data_dir))


def limit_cases_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_CASE_LIMIT) -> DataFrame:
    return limit_cases(_rows(spark, data_dir), n).select("row_no", "case_id", "case_rank")


def project_weather_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_record(_rows(spark, data_dir))


def parse_engineered_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered_weather(_rows(spark, data_dir)).drop("case_id")


def fill_weather_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_weather_defaults(_rows(spark, data_dir))


def drop_incomplete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(_rows(spark, data_dir))


def build_feature_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_cases(_rows(spark, data_dir))
