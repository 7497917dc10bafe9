"""How far the day-ahead baseline is off: a range for each forecast, and what late data costs."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.plans.case_series import load_cases
from aerocast.plans.serving import BASELINE_ROWS, DEFAULT_FORECAST, baseline_choice, horizon
from aerocast.session import cut_lineage
from aerocast.sources.readings import baseline_errors, baseline_of, curated_readings, readings_before_midnight
from aerocast.tables import read_table

MIN_VALUES = 12
STAYS = 2**31 - 1  # the day number until which a reading's last version is known


def past_quantiles(errors: DataFrame, starts: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Per ``station_code`` and ``start_ts``: ``n`` earlier errors and their interpolated quantiles ``q``.

    Errors are counted per month and whole unit, and the counts summed over time. A start adds the
    errors of its own month to the sums before it, which tell in which unit each quantile lies. Only
    errors of that unit are put in order, not the station's whole past.
    """
    month = (F.year("t") * 12 + F.month("t")).alias("month")
    errors = cut_lineage(errors.withColumnRenamed("timestamp", "t").select("station_code", "t", month, F.floor("error").alias("unit"), "error"), "errors")
    starts = starts.select("station_code", F.col("start_ts").alias("t")).distinct().select("station_code", F.col("t").alias("start_ts"), month)

    monthly = errors.groupBy("station_code", "unit", "month").agg(F.count("*").alias("n"), F.lit(False).alias("asked"))
    asked = starts.select("station_code", "month").distinct().join(monthly.select("station_code", "unit").distinct(), "station_code")
    before = Window.partitionBy("station_code", "unit").orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
    sums = monthly.unionByName(asked.select("*", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked"))).withColumn("n", F.sum("n").over(before))
    sums = sums.filter("asked AND n > 0").select("station_code", "month", "unit", "n")
    same_month = errors.select("station_code", "month", "unit", "t", F.lit(1).cast("long").alias("n"))
    counts = starts.join(sums, ["station_code", "month"]).select("station_code", "start_ts", "unit", "n").unionByName(
        starts.join(same_month, ["station_code", "month"]).filter("t < start_ts").select("station_code", "start_ts", "unit", "n"))
    counts = counts.groupBy("station_code", "start_ts", "unit").agg(F.sum("n").alias("n"))

    start = Window.partitionBy("station_code", "start_ts")
    placed = counts.select("station_code", "start_ts", "unit", (F.sum("n").over(start.orderBy("unit")) - F.col("n")).alias("below"),
                           F.col("n").alias("inside"), F.sum("n").over(start).alias("n"))
    at = [F.lit(float(s)) * (F.col("n") - 1) for s in shares]
    ranks = F.array_distinct(F.array(*[r for a in at for r in (F.floor(a), F.ceil(a))]))
    wanted = F.filter(ranks, lambda r: (r >= F.col("below")) & (r < F.col("below") + F.col("inside")))
    units = placed.withColumn("ranks", wanted).filter(F.size("ranks") > 0)
    # Put in order once and not for each start, as many starts share a unit.
    ordered = errors.groupBy("station_code", "unit").agg(F.sort_array(F.collect_list(F.struct("error", "t"))).alias("errors"))
    earlier = F.filter("errors", lambda e: e["t"] < F.col("start_ts"))
    near = units.join(ordered, ["station_code", "unit"]).withColumn("errors", F.transform(earlier, lambda e: e["error"]))
    values = F.transform("ranks", lambda r: F.struct(r.alias("rank"), F.get("errors", (r - F.col("below")).cast("int")).alias("error")))
    found = near.groupBy("station_code", "start_ts", "n").agg(F.map_from_entries(F.flatten(F.collect_list(values))).alias("v"))

    def value(a):
        low, high = F.col("v")[F.floor(a)], F.col("v")[F.ceil(a)]
        return low + (high - low) * (a - F.floor(a))

    return found.select("station_code", "start_ts", "n", F.array(*map(value, at)).alias("q"))


def forecast_bands(cases: DataFrame, curated: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Hourly baseline forecasts with the range that the station's earlier forecast errors suggest.

    The range runs from the ``low`` to the ``high`` quantile of errors known before the forecast
    starts, and never below zero. It is null without a station or earlier errors.
    """
    chosen = cut_lineage(baseline_choice(cases), "chosen-stations")
    past = past_quantiles(baseline_errors(curated), chosen.select("station_code", "start_ts"), [low, high])
    limit = [F.greatest(F.col("pm10_pred") + F.col("q")[i], F.lit(0.0)) for i in (0, 1)]
    bands = chosen.join(past, ["station_code", "start_ts"], "left").select(
        "case_id", "start_ts", "pm10_pred", F.when(F.col("q").isNotNull(), limit[0]).alias("low"),
        F.when(F.col("q").isNotNull(), limit[1]).alias("high"), F.coalesce("n", F.lit(0)).cast("long").alias("past_errors"))
    return horizon(bands).select("case_id", F.col("step").cast("int").alias("step"), "ts", "pm10_pred", "low", "high", "past_errors")


def known_values(readings: DataFrame) -> DataFrame:
    """Which value of each reading was known on which midnights: from day number ``since`` until before ``until``.

    A midnight knows what was measured before it and had arrived by then.
    """
    arrived = F.to_date("loaded_at")
    arrived = F.date_add(arrived, (F.col("loaded_at") > arrived.cast("timestamp_ntz")).cast("int"))
    since = F.unix_date(F.greatest(arrived, F.date_add(F.to_date("timestamp"), 1)))
    latest = F.max(F.struct("loaded_at", F.col("pm10").isNotNull().alias("valued"), "pm10"))["pm10"]
    versions = readings.filter("timestamp IS NOT NULL").groupBy("station_code", "timestamp", since.alias("since")).agg(latest.alias("pm10"))
    following = F.lead("since").over(Window.partitionBy("station_code", "timestamp").orderBy("since"))
    return versions.withColumn("until", F.coalesce(following, F.lit(STAYS))).filter("pm10 IS NOT NULL")


def _forecasts_as_known(rows: pd.DataFrame) -> pd.DataFrame:
    """Go through a station's days: values arrive, some are replaced later, and rows without ``at`` ask for a forecast."""
    lasting, passing, out = [], [], []
    for r in rows.sort_values(["since", "at"], na_position="last").itertuples():
        if r.at != r.at:
            passing = [p for p in passing if p[2] > r.since and (len(lasting) < BASELINE_ROWS or p[0] > lasting[0][0])]
            last = heapq.nlargest(BASELINE_ROWS, [*lasting, *passing])
            out.append((r.station_code, r.since, sum(p[1] for p in last) / len(last) if len(last) >= MIN_VALUES else DEFAULT_FORECAST))
        elif r.until < STAYS:
            passing.append((r.at, r.pm10, r.until))
        elif len(lasting) < BASELINE_ROWS:
            heapq.heappush(lasting, (r.at, r.pm10))
        else:
            heapq.heappushpop(lasting, (r.at, r.pm10))
    return pd.DataFrame(out, columns=["station_code", "day_number", "known"])


def late_data_cost(readings: DataFrame) -> DataFrame:
    """Per station: errors of the day-ahead baseline as it was known at midnight, and from final data.

    Of values that became known and were replaced on the same days, only the last 24 can matter.
    They alone reach the step that goes through a station's days, so its input grows with the
    calendar and not with the readings.
    """
    values = cut_lineage(known_values(readings), "known-values")
    final = values.filter(F.col("until") == STAYS).select("station_code", "timestamp", "pm10")
    forecasts = readings_before_midnight(final, BASELINE_ROWS).select("station_code", "day", baseline_of(F.col("prior"), MIN_VALUES).alias("final"))
    forecasts = cut_lineage(forecasts.filter("final IS NOT NULL").withColumn("day_number", F.unix_date("day")), "final-forecasts")

    newest = F.row_number().over(Window.partitionBy("station_code", "since", "until").orderBy(F.col("timestamp").desc()))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    at = F.timestamp_diff("MICROSECOND", epoch, F.col("timestamp")).cast("double")
    events = values.withColumn("_r", newest).filter(F.col("_r") <= BASELINE_ROWS).select("station_code", "since", "until", at.alias("at"), "pm10")
    asks = forecasts.select("station_code", F.col("day_number").alias("since"), F.lit(STAYS).alias("until"),
                            F.lit(None).cast("double").alias("at"), F.lit(None).cast("double").alias("pm10"))
    known = events.unionByName(asks).groupBy("station_code").applyInPandas(_forecasts_as_known, "station_code string, day_number int, known double")

    both = forecasts.join(known, ["station_code", "day_number"]).select("station_code", "day", "final", "known")
    scored = final.withColumn("day", F.to_date("timestamp")).join(both, ["station_code", "day"])
    return scored.groupBy("station_code").agg(
        F.count_distinct("day").alias("days"), F.count("*").alias("points"),
        F.count_distinct(F.when(F.abs(F.col("known") - F.col("final")) > 0.000001, F.col("day"))).alias("changed_days"),
        F.avg(F.abs(F.col("pm10") - F.col("known"))).alias("mae_known"), F.avg(F.abs(F.col("pm10") - F.col("final"))).alias("mae_final"))


# ---- jobs over a data folder -------------------------------------------------------------

def forecast_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_bands(load_cases(spark, data_dir), curated_readings(spark, data_dir))


def late_data_forecast_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_data_cost(read_table(spark, data_dir, "pm10_readings"))
