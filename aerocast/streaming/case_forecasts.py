"""Continuous baseline forecasts as case documents arrive.

The ids of cases already answered are written per batch, so a resent case is ignored even across
restarts; of copies that arrive together, the first by document and position counts. Each micro-batch
forecasts its new cases with the batch baseline job and writes forecasts and rejected cases per batch
id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerocast.plans.serving import forecast_baseline
from aerocast.sources import case_documents as cd


def start(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    src = spark.readStream.schema(cd.CASE_DOCUMENT).option("maxFilesPerTrigger", files_per_batch).parquet(f"{landing_dir}/*")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = cd.kept_cases(batch)
        if batch_id:
            # A batch that is repeated after a failure has written ids of its own; they don't count.
            seen = spark.read.schema("case_id string, batch_id long").parquet(f"{state_dir}/cases").filter(F.col("batch_id") < batch_id)
            batch = batch.join(seen, "case_id", "left_anti")
        batch = batch.persist()
        batch.select("case_id").write.mode("overwrite").parquet(f"{state_dir}/cases/batch_id={batch_id}")
        forecast_baseline(batch).write.mode("overwrite").parquet(f"{state_dir}/forecasts/batch_id={batch_id}")
        rejected = cd.validate_targets(cd.kept_cases(cd.conform(batch))).filter(F.col("error").isNotNull())
        rejected.write.mode("overwrite").parquet(f"{state_dir}/rejected/batch_id={batch_id}")
        batch.unpersist()

    return (src.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", f"{state_dir}/_checkpoint").trigger(availableNow=True).start())


def forecasts(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/forecasts").drop("batch_id")
