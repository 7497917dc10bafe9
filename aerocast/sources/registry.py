"""Station registry: resolve one official row per station code and locate stations.

Codes are compared as exact text (case and trailing spaces matter). When a code is listed more
than once, the row with the smallest ``registry_row`` is the official one. The resolved registry
is a small dimension (one row per station); Spark chooses its joins by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from aerocast.tables import read_table

# Where stations missing from the registry are placed (the city network's default point).
DEFAULT_LATITUDE = 50.057678
DEFAULT_LONGITUDE = 19.926189
HEADER_PREFIX = "PM10_"


def resolve(registry: DataFrame) -> DataFrame:
    """One row per exact code: name and coordinates of its first listed row, and its listing count."""
    first = F.min_by(F.struct("station_name", "latitude", "longitude", "registry_row"), F.col("registry_row"))
    return registry.groupBy("station_code").agg(first.alias("f"), F.count("*").alias("listings")).select(
        "station_code",
        F.col("f.station_name").alias("station_name"),
        F.col("f.latitude").alias("latitude"),
        F.col("f.longitude").alias("longitude"),
        F.col("f.registry_row").alias("registry_row"),
        "listings",
        (F.col("f.latitude").isNotNull() & F.col("f.longitude").isNotNull()).alias("has_coordinates"),
    )


def lookup_inner(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered reading stations with registry coordinates and their reading counts."""
    counts = readings.groupBy("station_code").agg(F.count("*").alias("readings"))
    reg = resolve(registry).select("station_code", "latitude", "longitude")
    return counts.join(reg, "station_code").select("station_code", "latitude", "longitude", "readings")


def station_headers(wide: DataFrame) -> list[str]:
    """Station columns of a wide workbook table: every DOUBLE column."""
    return [f.name for f in wide.schema.fields if f.dataType.typeName() == "double"]


def lookup_default(headers: DataFrame, registry: DataFrame) -> DataFrame:
    """Locate workbook headers: code without the PM10_ prefix, else the raw header for codes
    starting with Mp, else the default point."""
    reg = resolve(registry).select("station_code", "latitude", "longitude")
    code = F.replace(F.col("station_header"), F.lit(HEADER_PREFIX), F.lit(""))
    h = headers.select("station_header", code.alias("code"))
    first = reg.select(F.col("station_code").alias("code"), F.struct("latitude", "longitude").alias("m1"))
    retry = reg.select(F.col("station_code").alias("station_header"), F.struct("latitude", "longitude").alias("m2"))
    j = h.join(first, "code", "left").join(retry, "station_header", "left")
    m = F.coalesce(F.col("m1"), F.when(F.col("station_header").startswith("Mp"), F.col("m2")))
    return j.select(
        "station_header",
        F.when(m.isNotNull(), m.latitude).otherwise(F.lit(DEFAULT_LATITUDE)).alias("latitude"),
        F.when(m.isNotNull(), m.longitude).otherwise(F.lit(DEFAULT_LONGITUDE)).alias("longitude"),
        m.isNotNull().alias("matched"),
    )


# ---- jobs over a data folder -------------------------------------------------------------

def read_station_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve(read_table(spark, data_dir, "station_registry")).drop("registry_row")


def station_lookup_inner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_inner(read_table(spark, data_dir, "pm10_readings"), read_table(spark, data_dir, "station_registry"))


def station_lookup_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = read_table(spark, data_dir, "pm10_wide")
    headers = spark.range(1).select(F.explode(F.array(*[F.lit(h) for h in station_headers(wide)])).alias("station_header"))
    return lookup_default(headers, read_table(spark, data_dir, "station_registry"))
