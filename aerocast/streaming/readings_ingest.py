"""Incremental ingest of delivered readings into the curated table.

Landing files sit in subfolders of the landing folder (one folder per delivery). Every micro-batch appends its distinct version rows (station, time, value, load time, file) to a
version log partitioned by batch id; the curated table is the upsert merge over the log (latest
load time wins, versions counted once), so the result does not depend on batch sizes, restarts
or replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerocast.sources.readings import upsert_merge

READINGS_SCHEMA = T.StructType([
    T.StructField("station_code", T.StringType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("pm10", T.DoubleType()), T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
])
VERSION_COLUMNS = ("station_code", "timestamp", "pm10", "loaded_at", "source_file")


def start(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1,
          available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the ingest of ``landing_dir`` into ``state_dir``."""
    src = spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(f"{landing_dir}/*")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter("timestamp IS NOT NULL").select(*VERSION_COLUMNS).distinct()
        rows.write.mode("overwrite").parquet(f"{state_dir}/versions/batch_id={batch_id}")

    w = src.writeStream.foreachBatch(apply_batch).option("checkpointLocation", f"{state_dir}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def curated(spark: SparkSession, state_dir: str) -> DataFrame:
    """The curated table: one current row per (station_code, timestamp) with its version count."""
    log = spark.read.parquet(f"{state_dir}/versions").drop("batch_id")
    return upsert_merge(log)
