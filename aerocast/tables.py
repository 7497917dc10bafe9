"""Access to the input tables of a data folder (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "station_registry",
    "pm10_wide",
    "pm10_readings",
    "weather_reports",
    "case_configs",
    "case_documents",
    "feature_rows",
    "station_sensors",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Parquet keeps pushdown and column pruning."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
