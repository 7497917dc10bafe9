"""Hourly mean PM10 per station from readings streamed in arrival order, with a lateness bound.

A reading counts when it arrives before its hour start + 7 days + 1 hour; later ones are counted
as too late and dropped. Exact repeats count once (deduplicated in state). The watermark on the
hour start lets Spark release an hour's state once the bound has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerocast.streaming.readings_ingest import READINGS_SCHEMA

LATENESS = "7 days 1 hour"


def _hourly(src: DataFrame) -> tuple[DataFrame, DataFrame]:
    t = src.filter(F.col("timestamp").isNotNull()).withColumn("hour_start", F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz"))
    bound = F.col("hour_start") + F.expr(f"INTERVAL {LATENESS}")
    in_time = t.filter(F.col("loaded_at") < bound)
    too_late = t.filter(F.col("loaded_at") >= bound)
    return in_time, too_late


def _arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(f"{landing_dir}/*")


def _means(in_time: DataFrame) -> DataFrame:
    ts_col = F.col("hour_start").cast("timestamp")
    dedup = (
        in_time.withColumn("_event", ts_col).withWatermark("_event", LATENESS)
        .dropDuplicates(["station_code", "timestamp", "pm10", "source_file", "row_no", "loaded_at", "_event"])
    )
    return dedup.groupBy("station_code", "_event").agg(
        F.first("hour_start").alias("hour_start"), F.count("*").alias("readings"), F.count("pm10").alias("valid_readings"),
        F.avg("pm10").alias("mean_pm10"), F.max("pm10").alias("max_pm10"),
    ).drop("_event")


def changing_means(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of hourly means; with output mode ``update``, each batch has the hours that it changed."""
    return _means(_hourly(_arrivals(spark, landing_dir, files_per_batch))[0])


def start(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1) -> list[StreamingQuery]:
    """Start (or resume) the hourly means and the too-late counter over ``landing_dir``."""
    in_time, too_late = _hourly(_arrivals(spark, landing_dir, files_per_batch))
    agg = _means(in_time)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/updates/batch_id={batch_id}")

    def write_late(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/late/batch_id={batch_id}")

    q1 = (agg.writeStream.outputMode("update").foreachBatch(write_updates)
          .option("checkpointLocation", f"{state_dir}/_checkpoint_means").trigger(availableNow=True).start())
    q2 = (too_late.select("station_code", "hour_start", "loaded_at").writeStream.foreachBatch(write_late)
          .option("checkpointLocation", f"{state_dir}/_checkpoint_late").trigger(availableNow=True).start())
    return [q1, q2]


def results(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest emitted state per station and hour."""
    u = spark.read.parquet(f"{state_dir}/updates")
    w = Window.partitionBy("station_code", "hour_start").orderBy(F.col("batch_id").desc())
    return u.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "station_code", "hour_start", "readings", "valid_readings", "mean_pm10", "max_pm10"
    )


def late_count(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/late").agg(F.count("*").alias("too_late_rows"))
