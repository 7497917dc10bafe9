"""Long-layout readings: quarantine, curated upsert merge and feed monitoring.

``pm10_readings`` is the largest and fastest-growing table, and one station (a co-located check sensor) holds
about a tenth of its rows (at scale assume a third). Every job here is therefore an aggregation
with map-side partial results (``groupBy`` on keys that include the timestamp, or sketches), or
a window on small pre-aggregated tables, so the hot station never lands in a single task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.functions.calendar import season
from aerocast.functions.timetext import hours_between
from aerocast.session import cut_lineage, new_scratch_path
from aerocast.tables import read_table

READING_COLUMNS = ("station_code", "timestamp", "pm10", "source_file", "row_no", "loaded_at")
VERSION = ("station_code", "timestamp", "pm10", "loaded_at", "source_file")
VERSION_SCHEMA = "station_code string, timestamp timestamp_ntz, pm10 double, loaded_at timestamp_ntz, source_file string"
MONTH_FILES = 2
LATE_AFTER_HOURS = 24
COVERAGE_HOURS = 18
RANK_ACCURACY = 10_000  # percentile_approx relative rank error 1/10,000
READINGS_PER_TASK = 500_000  # that one task merges and sorts
DISTINCT_LG_K = 14  # HLL sketch size 2^14: ~0.8% standard error, exact at small counts

QUARANTINE_REASONS = ("null_timestamp", "null_value", "negative_value", "unregistered_station", "repeated_row")


def _row_reason(registered: Column) -> Column:
    return (
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("pm10").isNull(), F.lit("null_value"))
        .when(F.col("pm10") < 0, F.lit("negative_value"))
        .when(~registered, F.lit("unregistered_station"))
    )


def _with_registration(readings: DataFrame, registry: DataFrame) -> DataFrame:
    codes = registry.select("station_code").distinct().withColumn("_registered", F.lit(True))
    return readings.join(codes, "station_code", "left").withColumn("_registered", F.coalesce("_registered", F.lit(False)))


def quarantine_split(readings: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Row-level split into (clean rows, quarantined rows with ``reason``)."""
    r = _with_registration(readings, registry)
    copy = F.row_number().over(Window.partitionBy(*READING_COLUMNS).orderBy(F.lit(1)))
    tagged = r.withColumn("reason", F.coalesce(_row_reason(F.col("_registered")), F.when(copy > 1, F.lit("repeated_row"))))
    clean = tagged.filter(F.col("reason").isNull()).select(*READING_COLUMNS)
    bad = tagged.filter(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")
    return clean, bad


def write_quarantine(readings: DataFrame, registry: DataFrame, out_dir: str) -> dict[str, str]:
    """Write clean rows to ``out_dir/curated`` and failing rows to ``out_dir/quarantine``."""
    clean, bad = quarantine_split(readings, registry)
    paths = {"curated": f"{out_dir}/curated", "quarantine": f"{out_dir}/quarantine"}
    clean.write.mode("errorifexists").parquet(paths["curated"])
    bad.write.mode("errorifexists").partitionBy("reason").parquet(paths["quarantine"])
    return paths


def current_order() -> Column:
    """Which row of a key is current: latest ``loaded_at``, then larger value (NULL lowest)."""
    return F.struct(F.col("loaded_at"), F.col("pm10").isNotNull(), F.col("pm10"), F.col("source_file"))


def upsert_merge(readings: DataFrame) -> DataFrame:
    """One current row per (station_code, timestamp) with the count of distinct versions.

    A version is a distinct (loaded_at, pm10, source_file); exact repeats count once and a NULL
    value is one value. Both the choice (``max_by``) and the distinct count aggregate partially
    before the shuffle on the key.
    """
    r = readings.filter(F.col("timestamp").isNotNull())
    cur = F.max_by(F.struct("pm10", "loaded_at", "source_file"), current_order())
    return r.groupBy("station_code", "timestamp").agg(
        cur.alias("c"),
        F.count_distinct(F.struct("loaded_at", "pm10", "source_file")).alias("versions"),
    ).select(
        "station_code", "timestamp",
        F.col("c.pm10").alias("pm10"), F.col("c.loaded_at").alias("loaded_at"), F.col("c.source_file").alias("source_file"),
        "versions",
    )


def spread(readings: DataFrame) -> DataFrame:
    """Deal large tables over tasks by station and time, so that none merges many more than ``READINGS_PER_TASK``.

    Small tables stay as they are. The merge needs no other shuffle then.
    """
    tasks = -(-readings.count() // READINGS_PER_TASK)
    return readings.repartition(tasks, "station_code", "timestamp") if tasks > readings.sparkSession.sparkContext.defaultParallelism else readings


def merge_into(readings: DataFrame, folder: str) -> int:
    """Merge readings into the curated table below ``folder``; returns how many months changed.

    Both tables there are partitioned by month: ``versions`` has every distinct version of a reading
    and ``current`` one row per station and time. Only months with unseen versions are rewritten,
    which updates changed keys and inserts new ones; merging the same readings again writes nothing.
    A merge that fails halfway can simply be repeated, as its versions are recorded last.
    """
    spark = readings.sparkSession
    month = F.date_format("timestamp", "yyyy-MM").alias("month")
    arrived = readings.filter(F.col("timestamp").isNotNull()).select(*VERSION, month).distinct()
    try:
        known = spark.read.schema(f"{VERSION_SCHEMA}, month string").parquet(f"{folder}/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known is not None:
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"k.{c}")) for c in (*VERSION, "month")]
        arrived = arrived.alias("a").join(known.alias("k"), same, "left_anti")
    new = cut_lineage(arrived, "new-versions")
    months = [r["month"] for r in new.select("month").distinct().collect()]
    if months:
        versions = new if known is None else new.unionByName(known.filter(F.col("month").isin(months)))
        current = upsert_merge(versions).withColumn("month", month)
        # A few tasks a month, whichever station is the busiest.
        spread = current.repartition("month", F.pmod(F.xxhash64("station_code", "timestamp"), F.lit(MONTH_FILES)))
        spread.write.partitionBy("month").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{folder}/current")
        new.write.partitionBy("month").mode("append").parquet(f"{folder}/versions")
    return len(months)


def curated_table(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table that ``merge_into`` keeps below ``folder``."""
    return spark.read.schema(f"{VERSION_SCHEMA}, versions long, month string").parquet(f"{folder}/current").select(*VERSION, "versions")


def late_report(readings: DataFrame) -> DataFrame:
    """Per delivery file: timed rows, rows later than 24 h, largest delay and rows without time."""
    timed = F.col("timestamp").isNotNull()
    delay = hours_between(F.col("loaded_at"), F.col("timestamp"))
    return readings.groupBy("source_file").agg(
        F.count_if(timed).alias("rows"),
        F.count_if(timed & (delay > LATE_AFTER_HOURS)).alias("late_rows"),
        F.max(F.when(timed, delay)).alias("max_delay_hours"),
        F.count_if(~timed).alias("null_time_rows"),
    )


def daily_coverage(curated: DataFrame) -> DataFrame:
    """Per station and day: curated rows, distinct clock hours with a current value, coverage."""
    hour = F.date_trunc("hour", F.col("timestamp"))
    hours = F.count_distinct(F.when(F.col("pm10").isNotNull(), hour))
    return curated.groupBy("station_code", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"), hours.alias("hours")
    ).select(
        "station_code", "day", "readings", "hours",
        (F.col("hours") / F.lit(24.0)).alias("coverage"),
        (F.col("hours") >= COVERAGE_HOURS).alias("meets_75"),
    )


def hourly_profile(curated: DataFrame) -> DataFrame:
    """Mean current value per station, season and hour of day."""
    c = curated.filter(F.col("pm10").isNotNull())
    return c.groupBy(
        "station_code", season(F.month("timestamp")).alias("season"), F.hour("timestamp").alias("hour")
    ).agg(F.count("*").alias("readings"), F.avg("pm10").alias("mean_pm10"))


def station_percentiles(readings: DataFrame, accuracy: int = RANK_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile per station (mergeable sketches)."""
    v = readings.filter(F.col("pm10").isNotNull())
    q = F.percentile_approx("pm10", [0.5, 0.9], accuracy)
    return v.groupBy("station_code").agg(F.count("*").alias("n"), q.alias("q")).select(
        "station_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def daily_active_stations(readings: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct reporting stations per day with an HLL sketch (exact at small counts)."""
    v = readings.filter(F.col("timestamp").isNotNull() & F.col("pm10").isNotNull())
    return v.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_code", lg_k)).cast("long").alias("stations")
    )


def readings_before_midnight(curated: DataFrame, last_n: int = 24) -> DataFrame:
    """Per station and day with values: ``prior``, its last ``last_n`` values before that day's midnight, by time.

    Work is split by station and day: each day keeps only its last values (a top-k per group that
    Spark limits before the shuffle), and a window over the small day table gathers those of the
    previous ``last_n`` reading days, which always hold the last ``last_n`` values before midnight.
    """
    v = curated.filter(F.col("pm10").isNotNull()).select("station_code", "timestamp", "pm10", F.to_date("timestamp").alias("day"))
    last_in_day = F.row_number().over(Window.partitionBy("station_code", "day").orderBy(F.col("timestamp").desc()))
    tails = (
        v.withColumn("_r", last_in_day).filter(F.col("_r") <= last_n)
        .groupBy("station_code", "day")
        .agg(F.sort_array(F.collect_list(F.struct("timestamp", "pm10"))).alias("tail"))
    )
    days = Window.partitionBy("station_code").orderBy("day")
    prior = F.flatten(F.collect_list("tail").over(days.rowsBetween(-last_n, -1)))
    return tails.select("station_code", "day", F.slice(prior, F.greatest(F.size(prior) - (last_n - 1), F.lit(1)), F.lit(last_n)).alias("prior"))


def baseline_of(prior: Column, min_values: int = 12) -> Column:
    """The day-ahead baseline forecast: the mean of the values before midnight, if there are enough."""
    return F.when(F.size(prior) >= min_values, F.aggregate(prior, F.lit(0.0), lambda a, x: a + x["pm10"]) / F.size(prior))


def baseline_errors(curated: DataFrame, last_n: int = 24, min_values: int = 12) -> DataFrame:
    """Per reading of a day with a baseline forecast: ``error``, how far the reading lies above it.

    Actual values are joined to their day's forecast, so no step holds a whole station in one task.
    """
    v = curated.filter(F.col("pm10").isNotNull()).select("station_code", "timestamp", "pm10").withColumn("day", F.to_date("timestamp"))
    fc = readings_before_midnight(curated, last_n).select("station_code", "day", baseline_of(F.col("prior"), min_values).alias("forecast"))
    return v.join(fc.filter(F.col("forecast").isNotNull()), ["station_code", "day"]).select(
        "station_code", "day", "timestamp", (F.col("pm10") - F.col("forecast")).alias("error")
    )


def backtest_baseline(curated: DataFrame, last_n: int = 24, min_values: int = 12) -> DataFrame:
    """Score the day-ahead baseline (mean of the last 24 values before midnight) per station."""
    err = baseline_errors(curated, last_n, min_values)
    return err.groupBy("station_code").agg(
        F.count_distinct("day").alias("days"),
        F.count("*").alias("points"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


def union_years(readings: DataFrame, weather: DataFrame, years: list[int]) -> DataFrame:
    """Rows of each requested year's reading file (``YYYY_PM10_1g``) and weather file (``YYYY.csv``).

    Correction files are excluded. The result is empty when no requested year has a reading file
    or none has a weather file, as the combined load fails in that case.
    """
    spark = readings.sparkSession
    req = spark.createDataFrame([(int(y),) for y in years], "year int")
    r = readings.filter(F.col("source_file").rlike(r"^[0-9]{4}_PM10_1g$")).groupBy(
        F.substring("source_file", 1, 4).cast("int").alias("year")
    ).agg(F.count("*").alias("reading_rows"))
    w = weather.filter(F.col("source_file").rlike(r"^[0-9]{4}\.csv$")).groupBy(
        F.substring("source_file", 1, 4).cast("int").alias("year")
    ).agg(F.count("*").alias("weather_rows"))
    t = req.join(r, "year", "left").join(w, "year", "left").select(
        "year", F.coalesce("reading_rows", F.lit(0)).cast("long").alias("reading_rows"),
        F.coalesce("weather_rows", F.lit(0)).cast("long").alias("weather_rows"),
    )
    everything = Window.partitionBy(F.lit(1))  # the requested years: a handful of rows
    ok = (F.max("reading_rows").over(everything) > 0) & (F.max("weather_rows").over(everything) > 0)
    return t.withColumn("_ok", ok).filter("_ok").drop("_ok")


# ---- jobs over a data folder -------------------------------------------------------------

def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pm10_readings")


def curated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current reading of each station and time in ``data_dir``."""
    return upsert_merge(spread(_readings(spark, data_dir).filter("timestamp IS NOT NULL")))


def readings_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined rows to two tables and count what was written, per delivery file."""
    paths = write_quarantine(_readings(spark, data_dir), read_table(spark, data_dir, "station_registry"), new_scratch_path(spark, "quarantine"))
    clean = spark.read.parquet(paths["curated"]).select("source_file", F.lit("ok").alias("reason"))
    rows = clean.unionByName(spark.read.parquet(paths["quarantine"]).select("source_file", "reason"))
    return rows.groupBy("source_file", "reason").agg(F.count("*").alias("rows"))


def readings_upsert_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delivered readings into a new curated table and return it."""
    folder = new_scratch_path(spark, "curated-readings")
    merge_into(_readings(spark, data_dir), folder)
    return curated_table(spark, folder)


def late_readings_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_report(_readings(spark, data_dir))


def station_daily_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_coverage(curated_readings(spark, data_dir))


def hourly_network_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_profile(curated_readings(spark, data_dir))


def approx_station_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_percentiles(_readings(spark, data_dir))


def approx_daily_active_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_stations(_readings(spark, data_dir))


def baseline_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_baseline(curated_readings(spark, data_dir))


def union_years_job(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)) -> DataFrame:
    return union_years(_readings(spark, data_dir), read_table(spark, data_dir, "weather_reports"), list(years))
