"""Smog alerts while readings stream in: spells of hours with high PM10 per station.

Each batch of changed hourly means is written, and then only the spells near the changed hours are
looked at again. What differs from the alerts so far is written as that batch's changes: an alert
``raised`` (possibly while its spell lasts), ``changed`` or ``withdrawn``. Batches read only what earlier
ones wrote and overwrite their own files, so a batch that is repeated after a stop alerts nobody twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerocast.functions.timetext import add_hours
from aerocast.streaming.hourly_means import changing_means

HIGH_PM10 = 100.0
MIN_HOURS = 3
MEANS = "station_code string, hour_start timestamp_ntz, mean_pm10 double"
CHANGES = "station_code string, alert_start timestamp_ntz, alert_end timestamp_ntz, hours long, peak_pm10 double, change string"
ALERT = ("station_code", "alert_start", "alert_end", "hours", "peak_pm10")


def _newest(log: DataFrame, *key: str) -> DataFrame:
    """The last written row of each ``key`` in a log of batches."""
    others = [c for c in log.columns if c not in key and c != "batch_id"]
    return log.groupBy(*key).agg(F.max_by(F.struct(*others), "batch_id").alias("v")).select(*key, "v.*")


def high_spells(means: DataFrame, high: float = HIGH_PM10, min_hours: int = MIN_HOURS) -> DataFrame:
    """Unbroken runs of at least ``min_hours`` clock hours whose mean is above ``high``."""
    hours = means.filter(F.round("mean_pm10", 6) > high)
    place = F.row_number().over(Window.partitionBy("station_code").orderBy("hour_start")).cast("int")
    runs = hours.withColumn("run", add_hours(F.col("hour_start"), -place)).groupBy("station_code", "run").agg(
        F.min("hour_start").alias("alert_start"), add_hours(F.max("hour_start"), 1).alias("alert_end"),
        F.count("*").alias("hours"), F.max("mean_pm10").alias("peak_pm10"))
    return runs.filter(F.col("hours") >= min_hours).select(*ALERT)


def alerts(spark: SparkSession, state_dir: str, before_batch: int | None = None) -> DataFrame:
    """The alerts that stand now, or stood before a batch."""
    log = spark.read.schema(f"{CHANGES}, batch_id long").parquet(f"{state_dir}/alerts")
    if before_batch is not None:
        log = log.filter(F.col("batch_id") < before_batch)
    return _newest(log, "station_code", "alert_start").filter("change != 'withdrawn'").select(*ALERT)


def start(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1, high: float = HIGH_PM10,
          min_hours: int = MIN_HOURS) -> StreamingQuery:
    """Start (or resume) raising alerts from the readings that land in ``landing_dir``."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("station_code", "hour_start", "mean_pm10").write.mode("overwrite").parquet(f"{state_dir}/means/batch_id={batch_id}")
        log = spark.read.schema(f"{MEANS}, batch_id long").parquet(f"{state_dir}/means").filter(F.col("batch_id") <= batch_id)
        first = log.filter(F.col("batch_id") == batch_id).groupBy("station_code").agg(F.min("hour_start").alias("first"))
        if batch_id:
            standing = alerts(spark, state_dir, batch_id)
        else:
            standing = spark.createDataFrame([], CHANGES).select(*ALERT)
        # A changed hour can complete a spell that began just before it, or touch an alert of any length.
        reach = add_hours("first", 1 - min_hours)
        touched = standing.join(first, "station_code").filter(F.col("alert_end") >= reach)
        since = touched.groupBy("station_code").agg(F.min("alert_start").alias("touched"))
        since = first.join(since, "station_code", "left").select("station_code", F.least(reach, "touched").alias("since")).persist()
        earliest = since.agg(F.min("since")).first()[0]  # lets the scan skip files of older hours
        if earliest is not None:
            means = log.filter(F.col("hour_start") >= F.lit(earliest)).join(since, "station_code").filter("hour_start >= since")
            now = high_spells(_newest(means.drop("since"), "station_code", "hour_start"), high, min_hours)
            old = standing.join(since, "station_code").filter("alert_start >= since").select("station_code", "alert_start", F.struct(*ALERT[2:]).alias("old"))
            both = now.select("station_code", "alert_start", F.struct(*ALERT[2:]).alias("new")).join(old, ["station_code", "alert_start"], "full")
            change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
            changes = both.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
                "station_code", "alert_start", F.coalesce("new", "old").alias("v"), change.alias("change"))
            changes = changes.select("station_code", "alert_start", "v.*", "change")
        else:
            changes = spark.createDataFrame([], CHANGES)
        changes.write.mode("overwrite").parquet(f"{state_dir}/alerts/batch_id={batch_id}")
        since.unpersist()

    means = changing_means(spark, landing_dir, files_per_batch)
    return (means.writeStream.outputMode("update").foreachBatch(apply_batch)
            .option("checkpointLocation", f"{state_dir}/_checkpoint").trigger(availableNow=True).start())
