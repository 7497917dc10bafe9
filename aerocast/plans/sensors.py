"""How completely and plausibly each mounted sensor has reported, for maintenance and replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators.scaling import quantiles_by_feature
from aerocast.plans.monitoring import hour_number
from aerocast.session import cut_lineage
from aerocast.sources.readings import curated_readings
from aerocast.tables import read_table


def sensor_readings(curated: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings with the ``sensor_id`` that took them; those taken while no sensor was mounted are left out.

    Where periods overlap, the sensor installed last counts, then the larger id. An unknown
    installation lies before any reading, an open removal after all. A station's sensors come as one
    list, so each reading meets one row.
    """
    # Null times sort below all others.
    mounted = F.sort_array(F.collect_list(F.struct("installed_at", "sensor_id", "removed_at")), asc=False)
    ts = F.col("timestamp")
    fits = F.filter("mounted", lambda s: (s.installed_at.isNull() | (s.installed_at <= ts)) & (s.removed_at.isNull() | (ts < s.removed_at)))
    found = curated.join(sensors.groupBy("station_code").agg(mounted.alias("mounted")), "station_code")
    return found.select(F.get(fits, 0)["sensor_id"].alias("sensor_id"), "timestamp", "pm10").filter("sensor_id IS NOT NULL")


def sensor_performance(curated: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per listed sensor: counts of its readings, covered clock hours and median of plausible values.

    ``coverage`` is the share of clock hours between its first and last reading that have a value of
    0 or more. Readings are added up by sensor and hour first, as one sensor may hold a third of all.
    """
    taken = cut_lineage(sensor_readings(curated, sensors), "sensor-readings")
    plausible = F.col("pm10") >= 0
    hours = taken.groupBy("sensor_id", hour_number(F.col("timestamp")).alias("hour")).agg(
        F.count("*").alias("readings"), F.count_if(F.col("pm10").isNull()).alias("missing"), F.count_if(F.col("pm10") < 0).alias("negative"),
        F.count_if(plausible).alias("plausible"))
    totals = hours.groupBy("sensor_id").agg(
        F.sum("readings").alias("readings"), F.sum("missing").alias("missing_values"), F.sum("negative").alias("negative_values"),
        F.count_if(F.col("plausible") > 0).alias("reported_hours"), (F.max("hour") - F.min("hour") + 1).alias("span"))
    medians = quantiles_by_feature(taken.filter(plausible).select(F.col("sensor_id").alias("feature"), F.col("pm10").alias("x")), [0.5])
    medians = medians.select(F.col("feature").alias("sensor_id"), F.col("q")[0].alias("median_pm10"))
    counts = ("readings", "missing_values", "negative_values", "reported_hours")
    listed = sensors.select("sensor_id", "station_code", "sensor_type")
    return listed.join(totals, "sensor_id", "left").join(medians, "sensor_id", "left").select(
        *listed.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        (F.col("reported_hours") / F.col("span")).alias("coverage"), "median_pm10")


def sensor_performance_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_performance(curated_readings(spark, data_dir), read_table(spark, data_dir, "station_sensors"))
