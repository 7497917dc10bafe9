"""Compare stations with their nearest reporting neighbour, to find faulty sensors and stand-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.operators.nearest import degree_distance
from aerocast.session import cut_lineage
from aerocast.sources import registry
from aerocast.sources.readings import curated_readings
from aerocast.tables import read_table

MIN_SHARED_HOURS = 24
FIRST_RADIUS = 0.25  # degrees
WIDER = 4
FIRST_CANDIDATES = 4  # stations whose hours are compared at a time


def _cell(value, radius: float):
    # A little larger than the radius, so that rounding cannot put a station two cells away.
    return F.floor(value / F.lit(radius * 1.001))


def nearest_reporting(stations: DataFrame, months: DataFrame, min_shared: int = MIN_SHARED_HOURS, radius: float = FIRST_RADIUS) -> DataFrame:
    """Per station its nearest other one that reported in at least ``min_shared`` of the same hours.

    ``stations`` have a position, ``months`` the ``hours`` with values per station and month. The
    search starts with stations within ``radius`` and goes on, ever wider, only for those without a
    neighbour yet, so that most pairs of stations never meet. Of the stations within the radius,
    hours are compared with the nearest few first, and with more only if none of these will do.
    """
    spread = stations.agg((F.max("latitude") - F.min("latitude")).alias("a"), (F.max("longitude") - F.min("longitude")).alias("b")).first()
    farthest = (spread.a or 0.0) + (spread.b or 0.0)
    others = stations.select(F.col("station_code").alias("neighbour_code"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    their_months = months.select(F.col("station_code").alias("neighbour_code"), "month", F.col("hours").alias("_hours"))
    left, tried, found = stations, -1.0, None
    skipped, taken = 0, FIRST_CANDIDATES
    by_distance = F.row_number().over(Window.partitionBy("station_code").orderBy("distance", "neighbour_code"))
    while True:
        around = [F.explode(F.sequence(_cell(F.col(c), radius) - 1, _cell(F.col(c), radius) + 1)) for c in ("latitude", "longitude")]
        near = left.select("*", around[0].alias("_row")).select("*", around[1].alias("_column"))
        pairs = near.join(others.withColumns({"_row": _cell(F.col("_lat"), radius), "_column": _cell(F.col("_lon"), radius)}), ["_row", "_column"])
        pairs = pairs.withColumn("distance", degree_distance(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")))
        pairs = pairs.filter((F.col("station_code") != F.col("neighbour_code")) & (F.col("distance") > tried) & (F.col("distance") <= radius))
        nearest = pairs.select("station_code", "neighbour_code", "distance", by_distance.alias("place")).filter(F.col("place") <= taken)
        nearest = cut_lineage(nearest.filter(F.col("place") > skipped), "candidates")
        shared = nearest.join(months, "station_code").join(their_months, ["neighbour_code", "month"])
        shared = shared.groupBy("station_code", "neighbour_code", "distance").agg(F.sum(F.size(F.array_intersect("hours", "_hours"))).alias("shared_hours"))
        best = F.min(F.struct("distance", "neighbour_code", "shared_hours")).alias("best")
        chosen = cut_lineage(shared.filter(F.col("shared_hours") >= min_shared).groupBy("station_code").agg(best).select("station_code", "best.*"), "neighbours")
        found = chosen if found is None else found.unionByName(chosen)
        left = cut_lineage(left.join(chosen, "station_code", "left_anti"), "stations-left")
        if left.isEmpty():
            return found
        if not nearest.filter(F.col("place") == taken).join(left, "station_code", "left_semi").isEmpty():
            skipped, taken = taken, taken * WIDER
        elif radius >= farthest:
            return found
        else:
            tried, radius, skipped, taken = radius, radius * WIDER, 0, FIRST_CANDIDATES


def neighbour_agreement(curated: DataFrame, stations: DataFrame, min_shared: int = MIN_SHARED_HOURS) -> DataFrame:
    """Per station with a neighbour: how its hourly means differ from the neighbour's in the hours they share.

    ``median_difference`` shows a sensor that reads high or low, ``median_gap`` how well the neighbour
    can stand in. Stations without a finite position are left out.
    """
    placed = stations.filter("abs(latitude) < double('infinity') AND abs(longitude) < double('infinity')").select("station_code", "latitude", "longitude")
    hour = F.date_trunc("hour", "timestamp").cast("timestamp_ntz")
    hourly = curated.filter("pm10 IS NOT NULL").join(placed.select("station_code"), "station_code").groupBy("station_code", hour.alias("hour"))
    hourly = cut_lineage(hourly.agg(F.avg("pm10").alias("value")), "hourly-values")
    in_month = ((F.day("hour") - 1) * 24 + F.hour("hour")).cast("int")
    months = hourly.groupBy("station_code", (F.year("hour") * 12 + F.month("hour")).alias("month")).agg(F.collect_list(in_month).alias("hours"))
    months = cut_lineage(months, "reported-hours")
    enough = months.groupBy("station_code").agg(F.sum(F.size("hours")).alias("n")).filter(F.col("n") >= min_shared)
    pairs = nearest_reporting(cut_lineage(placed.join(enough.select("station_code"), "station_code"), "reporting-stations"), months, min_shared)

    theirs = hourly.select(F.col("station_code").alias("neighbour_code"), "hour", F.col("value").alias("_value"))
    difference = F.col("value") - F.col("_value")
    both = pairs.join(hourly, "station_code").join(theirs, ["neighbour_code", "hour"])
    return both.groupBy("station_code", "neighbour_code", "distance", "shared_hours").agg(
        F.round(F.median(difference), 6).alias("median_difference"), F.round(F.median(F.abs(difference)), 6).alias("median_gap"))


def neighbour_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    curated = curated_readings(spark, data_dir)
    return neighbour_agreement(curated, registry.resolve(read_table(spark, data_dir, "station_registry")))
