"""Forecast the next day's readings of every station, and compare with the baseline on later days.

Everything a forecast may know is in one table with a row per station and day: what was reported
before that day's midnight. Readings of the day itself are joined to it only as what is to be
predicted, so they cannot reach a feature. Days are split in time order: the model is fitted on the
first ones, its penalty chosen on the next, and the last ones are for testing alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.functions.calendar import calendar_columns
from aerocast.operators.ranking import split_by_rank
from aerocast.session import cut_lineage, new_scratch_path
from aerocast.sources.readings import baseline_of, curated_readings, readings_before_midnight

SPLIT_RATIOS = (0.7, 0.15, 0.15)
PROFILE_DAYS = 7
PENALTIES = (0.001, 0.01, 0.1)
CALENDAR = ("hour_sin", "hour_cos", "dow_sin", "dow_cos", "is_weekend", "is_rush_hour", "is_night")
LEVELS = ("baseline", "last", "last_3", "last_6", "lowest", "highest", "week", "same_hour")


def known_at_midnight(curated: DataFrame) -> DataFrame:
    """Per station and day with a baseline forecast: recent levels, and a week's mean at each hour (``profile``)."""
    prior = readings_before_midnight(curated).withColumn("values", F.transform("prior", lambda x: x["pm10"]))

    def mean_of_last(n: int) -> Column:
        last = F.slice("values", F.greatest(F.size("values") - (n - 1), F.lit(1)), n)
        return F.aggregate(last, F.lit(0.0), lambda a, x: a + x) / F.size(last)

    levels = prior.withColumn("baseline", baseline_of(F.col("prior"))).filter("baseline IS NOT NULL").select(
        "station_code", "day", "baseline", F.element_at("values", -1).alias("last"), mean_of_last(3).alias("last_3"), mean_of_last(6).alias("last_6"),
        F.array_min("values").alias("lowest"), F.array_max("values").alias("highest"))
    hours = curated.filter("pm10 IS NOT NULL").groupBy("station_code", F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour")).agg(F.avg("pm10").alias("mean"))
    days = hours.groupBy("station_code", "day").agg(F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias("hours"))
    week = F.collect_list("hours").over(Window.partitionBy("station_code").orderBy("day").rowsBetween(-PROFILE_DAYS, -1))

    def mean(values: Column) -> Column:
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / F.size(values))

    profile = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: mean(F.filter(F.transform("week_before", lambda d: d[h]), lambda x: x.isNotNull())))
    days = days.select("station_code", "day", week.alias("week_before")).select(
        "station_code", "day", profile.alias("profile"), mean(F.flatten(F.transform("week_before", F.map_values))).alias("week"))
    return levels.join(days, ["station_code", "day"])


def day_ahead_table(curated: DataFrame) -> DataFrame:
    """A row per reading on a day that can be scored: ``pm10``, the day's ``split`` and what the forecast knows.

    Levels are logarithms, as pollution rises and falls in proportion. ``baseline_pred`` is the plain baseline.
    """
    known = cut_lineage(known_at_midnight(curated), "known-at-midnight")
    dates = known.groupBy("day").agg(F.count("*").alias("stations"))  # a row per date
    everything = Window.partitionBy(F.lit(1))
    split = dates.select("day", split_by_rank(F.row_number().over(everything.orderBy("day")) - 1, F.count("*").over(everything), SPLIT_RATIOS, ("train", "valid", "test")).alias("split"))
    readings = curated.filter("pm10 IS NOT NULL").select("station_code", "timestamp", "pm10", F.to_date("timestamp").alias("day"))
    rows = readings.join(known, ["station_code", "day"]).join(F.broadcast(split), "day")
    rows = rows.withColumn("same_hour", F.coalesce(F.get("profile", F.hour("timestamp")), "week")).withColumn("baseline_pred", F.col("baseline"))
    logs = {c: F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in LEVELS}
    calendar = [c for c in calendar_columns(F.col("timestamp"), "")]
    return rows.withColumns(logs).select("station_code", "timestamp", "pm10", "split", "baseline_pred", *LEVELS, F.log1p(F.greatest("pm10", F.lit(0.0))).alias("log_pm10"), *calendar)


def fit_day_ahead(table: DataFrame) -> PipelineModel:
    """A linear model of log PM10 fitted on training days, with the penalty that errs least on validation days."""
    train, valid = table.filter("split = 'train'"), table.filter("split = 'valid'")

    def fitted(penalty: float) -> PipelineModel:
        return Pipeline(stages=[
            VectorAssembler(inputCols=[*LEVELS, *CALENDAR], outputCol="features"),
            LinearRegression(labelCol="log_pm10", predictionCol="log_pred", regParam=penalty, elasticNetParam=0.0),
            SQLTransformer(statement="SELECT *, greatest(expm1(log_pred), 0) AS model_pred FROM __THIS__")]).fit(train)

    def error(model: PipelineModel) -> float:
        return model.transform(valid).agg(F.avg(F.abs(F.col("pm10") - F.col("model_pred")))).first()[0] or 0.0

    return min(map(fitted, PENALTIES), key=error)


def errors_by_split(scored: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the baseline on training, validation and test days."""
    both = F.array(*[F.struct(F.lit(m).alias("model"), F.abs(F.col("pm10") - F.col(c)).alias("error")) for m, c in (("baseline", "baseline_pred"), ("day_ahead", "model_pred"))])
    return scored.select("split", F.explode(both).alias("e")).groupBy("split", "e.model").agg(F.avg("e.error").alias("mae"), F.count("*").alias("readings"))


def day_ahead_backtest(curated: DataFrame, folder: str) -> DataFrame:
    """Fit and score the model; it is saved in ``folder/model`` and the errors are written to ``folder/errors``.

    Returns every reading on a test day with both forecasts.
    """
    table = cut_lineage(day_ahead_table(curated), "day-ahead-table")
    fit_day_ahead(table).write().save(f"{folder}/model")
    scored = PipelineModel.load(f"{folder}/model").transform(table)
    errors_by_split(scored).write.parquet(f"{folder}/errors")
    return scored.filter("split = 'test'").select("station_code", "timestamp", "pm10", "baseline_pred", "model_pred")


def day_ahead_model_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_ahead_backtest(cut_lineage(curated_readings(spark, data_dir), "curated-readings"), new_scratch_path(spark, "day-ahead"))
