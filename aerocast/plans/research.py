"""Research path over the flat feature export: training table, splits, scalers, ensemble, metrics.

The training table holds one row per valid reading of each case's first station (smallest code),
with row features, the nearest engineered weather record (as-of join within the case, two hours
either way) and two interactions, gaps filled within the case. Splits, scaling statistics and
metrics are aggregations; models are MLlib estimators fitted on the cached table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.functions.timetext import parse_iso
from aerocast.operators import series as S
from aerocast.operators.asof import nearest_in_stream
from aerocast.operators.ensemble import Ensemble, Member
from aerocast.operators.metrics import grade, metric_columns
from aerocast.operators.ranking import global_rank, split_by_rank
from aerocast.operators.totals import attach_totals
from aerocast.operators.scaling import apply_scaling, collect_stats, robust_stats, standard_stats
from aerocast.session import cut_lineage, new_scratch_path
from aerocast.sources import feature_export as fe
from aerocast.sources.run_folders import Run
from aerocast.tables import read_table

SPLIT_RATIOS = (0.7, 0.15, 0.15)
SPLIT_LABELS = ("train", "valid", "test")
SEED = 42
WEATHER_TOLERANCE_SECONDS = 2 * 3600
INTERACTIONS = ("temp_pm10hour_interaction", "wind_temp_interaction")
TABLE_KEY = ("case_id", "station_code")
TABLE_ORDER = ("ts", "row_no")
# Rounds and steps for tree members: fewer rounds than the single-machine trainers, larger steps.
GBT_ROUNDS = 10
GBT_STEP = 0.3
FOREST_TREES = 10


def feature_table(rows: DataFrame, first_station_only: bool = True) -> DataFrame:
    """Row features + nearest engineered weather + interactions per valid reading, filled per series.

    The export is partitioned by ``case_id`` once; every later step (first row of each station,
    first valid station, the as-of stream of readings and weather records, series windows) is a
    window whose partitioning that single exchange already satisfies.
    """
    cols = ["row_no", "case_id", "station_code", "longitude", "latitude", "pm10", "date", *fe.RESEARCH_WEATHER]
    r = rows.filter(F.col("case_id").isNotNull()).select(*cols).withColumn(
        "ts", parse_iso(F.col("date"), allow_space=False)
    ).repartition("case_id")
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    station = Window.partitionBy("case_id", "station_code").orderBy("row_no").rowsBetween(*whole)
    r = r.withColumn("_lon0", F.first("longitude").over(station)).withColumn("_lat0", F.first("latitude").over(station))
    valid = F.col("ts").isNotNull() & F.col("pm10").isNotNull() & F.col("_lon0").isNotNull() & F.col("_lat0").isNotNull()
    r = r.withColumn("_valid", valid)
    if first_station_only:
        first = F.min(F.when(F.col("_valid"), F.col("station_code"))).over(Window.partitionBy("case_id"))
        r = r.withColumn("_chosen", F.col("_valid") & (F.col("station_code") == first))
    else:
        r = r.withColumn("_chosen", F.col("_valid"))
    rec = F.struct(F.col("ts").alias("wx_ts"), F.col("row_no").alias("wx_row_no"), *[F.col(c).cast("double").alias(c) for c in fe.RESEARCH_WEATHER])
    reading_ev = F.when(F.col("_chosen"), F.struct(
        F.lit(1).alias("_kind"), F.col("ts").alias("_t"), F.lit(None).cast("long").alias("_tb"), F.lit(None).cast(rec_type(r, rec)).alias("_rec")))
    weather_ev = F.when(F.col("ts").isNotNull(), F.struct(
        F.lit(0).alias("_kind"), F.col("ts").alias("_t"), F.col("row_no").cast("long").alias("_tb"), rec.alias("_rec")))
    ev = r.select(
        "case_id", "station_code", "row_no", "ts", "pm10", F.col("_lon0").alias("longitude"), F.col("_lat0").alias("latitude"),
        F.explode(F.filter(F.array(reading_ev, weather_ev), lambda e: e.isNotNull())).alias("e"),
    ).select("*", "e.*").drop("e")
    m = nearest_in_stream(ev, ["case_id"], "wx_ts", WEATHER_TOLERANCE_SECONDS, "wx")
    readings = m.select("case_id", "station_code", "row_no", "ts", "pm10", "longitude", "latitude",
                        *[F.col(f"wx.{c}").alias(c) for c in fe.RESEARCH_WEATHER])
    feats = S.row_features(readings, key=TABLE_KEY, order=TABLE_ORDER, fill=False)
    feats = feats.withColumn("temp_pm10hour_interaction", F.col("temp_c") * F.col("pm10_hour")).withColumn(
        "wind_temp_interaction", F.col("wind_speed_ms") * F.col("temp_c")
    )
    fill = ["pm10", *S.row_feature_columns(), *fe.RESEARCH_WEATHER, *INTERACTIONS]
    # Every column is filled (else 0.0), so no row is left with a NULL to drop.
    return S.fill_gaps(feats, fill, TABLE_KEY, TABLE_ORDER)


def rec_type(df: DataFrame, rec) -> str:
    """The SQL type of a struct expression over ``df``."""
    return df.select(rec.alias("r")).schema["r"].dataType.simpleString()


def training_table(rows: DataFrame) -> DataFrame:
    t = feature_table(rows)
    return t.select("case_id", "row_no", "ts", "pm10", *S.row_feature_columns(), *fe.RESEARCH_WEATHER, *INTERACTIONS)


def materialized_training_table(rows: DataFrame) -> DataFrame:
    """The training table written to the shared checkpoint folder.

    Every later step (split, scaler fit, each member's fit, scoring) rereads it, so its long
    window-heavy lineage is computed once and the planner never re-analyses it.
    """
    return cut_lineage(training_table(rows), "training_table")


def model_features(table: DataFrame) -> list[str]:
    """Numeric training-table columns except ``row_no`` and the label ``pm10``."""
    numeric = ("int", "bigint", "double", "float", "smallint")
    return [n for n, t in table.dtypes if t in numeric and n not in ("row_no", "pm10", "station_pos", "reading_pos")]


def case_starts(rows: DataFrame) -> DataFrame:
    """Per case: derived start time and first appearance (the delivered order)."""
    tg = fe.derive_targets(rows).select("case_id", parse_iso(F.col("prediction_start_time"), allow_space=False).alias("start_ts"))
    first = rows.filter(F.col("case_id").isNotNull()).groupBy("case_id").agg(F.min("row_no").alias("first_row"))
    return tg.join(first, "case_id")


def temporal_split(cases: DataFrame, order: Sequence[str]) -> DataFrame:
    """70/15/15 by position in ``order`` (sizes floor(n*r) in double precision, test the rest)."""
    ranked = global_rank(cases, list(order))
    counts = ranked.agg(F.count("*").alias("_n"))
    return attach_totals(ranked, counts).withColumn(
        "split", split_by_rank(F.col("rank"), F.col("_n"), SPLIT_RATIOS, SPLIT_LABELS)
    ).drop("_n")


def random_order_key(case_id: str = "case_id", seed: int = SEED):
    """Pseudo-random but reproducible order: a 64-bit hash of the seed and the case id."""
    return F.xxhash64(F.lit(seed), F.col(case_id))


def table_splits(rows: DataFrame, table: DataFrame, random: bool = False, seed: int = SEED) -> DataFrame:
    """Split of the training table's cases (temporal by derived start, or seeded random)."""
    cs = case_starts(rows).join(table.select("case_id").distinct(), "case_id").filter(F.col("start_ts").isNotNull())
    if random:
        cs = cs.withColumn("_h", random_order_key("case_id", seed))
        return temporal_split(cs, ["_h", "case_id"]).select("case_id", "split")
    return temporal_split(cs, ["start_ts", "first_row", "case_id"]).select("case_id", "split")


def fit_scaler(train: DataFrame, features: Sequence[str], kind: str = "standard", exact: bool = False) -> DataFrame:
    return standard_stats(train, features) if kind == "standard" else robust_stats(train, features, exact=exact)


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep").transform(df)


def prepared(rows: DataFrame, scaler: str = "robust", random: bool = False) -> tuple[DataFrame, list[str]]:
    """Training table with ``split``, scaled features (fitted on train rows only) and ``label``.

    The columns that fixed rules predict from are kept unscaled as ``raw_<name>``.
    """
    table = materialized_training_table(rows)
    feats = model_features(table)
    split = table_splits(rows, table, random=random)
    t = table.join(split, "case_id").withColumn("label", F.col("pm10"))
    stats = fit_scaler(t.filter(F.col("split") == "train"), feats, scaler)
    t = t.select("*", *[F.col(c).cast("double").alias(f"raw_{c}") for c in RULE_COLUMNS])
    scaled = apply_scaling(t, collect_stats(stats, "mean" if scaler == "standard" else "median"))
    return assemble(scaled, feats), feats


# ---- members --------------------------------------------------------------------------------

# Histograms that every running task holds while trees grow. Deep forests fill it, so an executor needs
# this much for each of its cores; more saves passes over the data, and trees are the same.
TREE_MEMORY_MB = 256


def gbt_absolute() -> GBTRegressor:
    return GBTRegressor(lossType="absolute", maxDepth=8, maxIter=GBT_ROUNDS, stepSize=GBT_STEP, seed=SEED,
                        maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)


def gbt_subsampled(validation_col: str | None = None) -> GBTRegressor:
    g = GBTRegressor(lossType="squared", maxDepth=8, maxIter=GBT_ROUNDS, stepSize=GBT_STEP, subsamplingRate=0.8,
                     featureSubsetStrategy="0.9", minInstancesPerNode=10, seed=SEED,
                     maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)
    if validation_col:
        g.setValidationIndicatorCol(validation_col)
    return g


def random_forest() -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=FOREST_TREES, maxDepth=15, minInstancesPerNode=1,
                                 featureSubsetStrategy="all", seed=SEED, maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)


RULE_COLUMNS = ("pm10_lag_1", "pm10_rolling_mean_24")


def standard_members() -> list[Member]:
    return [Member("gbt_subsampled", gbt_subsampled()), Member("gbt_absolute", gbt_absolute()),
            Member("random_forest", random_forest())]


def deterministic_members(prefix: str = "") -> list[Member]:
    """Fixed rules with exact expected values: last value, trailing mean, constant.

    ``prefix`` names the unscaled copies of their columns in a scaled table.
    """
    last, trailing = (F.col(f"{prefix}{c}").cast("double") for c in RULE_COLUMNS)
    return [
        Member("last", rule=last),
        Member("trailing", rule=trailing),
        Member("constant", rule=F.lit(25.0)),
    ]


DETERMINISTIC_WEIGHTS = [0.1, 0.3, 0.6]


def deterministic_scores(rows: DataFrame) -> tuple[Ensemble, DataFrame]:
    table = materialized_training_table(rows).withColumn("label", F.col("pm10"))
    ens = Ensemble(deterministic_members(), list(DETERMINISTIC_WEIGHTS))
    ens.fit(table)
    return ens, ens.transform(table)


def member_metrics(long: DataFrame) -> DataFrame:
    """Per model over rows where it predicted: metrics, prediction spread, weight; sample stats for the blend."""
    p = long.filter(F.col("prediction").isNotNull())
    g = p.groupBy("model").agg(
        *metric_columns("label", "prediction"),
        F.avg("prediction").alias("mean_predicted"), F.stddev_pop("prediction").alias("std_predicted"),
        F.first("weight").alias("weight"), F.avg("label").alias("_ma"), F.stddev_pop("label").alias("_sa"),
    )
    ens = F.col("model") == "ensemble"
    return g.select(
        "model", "mae", "rmse", "r2", "mape", "mean_predicted", "std_predicted",
        F.when(~ens, F.col("weight")).alias("weight"),
        F.when(ens, F.col("samples")).alias("samples"),
        F.when(ens, F.col("_ma")).alias("mean_actual"),
        F.when(ens, F.col("_sa")).alias("std_actual"),
    )


def prediction_summary(scored: DataFrame) -> DataFrame:
    s = scored.filter(F.col("blend").isNotNull())
    both = s.select(F.explode(F.array(
        F.struct(F.lit("actual").alias("series"), F.col("pm10").cast("double").alias("v")),
        F.struct(F.lit("predicted").alias("series"), F.col("blend").alias("v")),
    )).alias("e")).select("e.*")
    return both.groupBy("series").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )


# ---- trained members on held-out rows -----------------------------------------------------

def member_predictions_on_test(rows: DataFrame, estimator, scaler: str = "robust", validation: bool = False) -> DataFrame:
    data, _ = prepared(rows, scaler)
    data = data.cache()
    train = data.filter(F.col("split").isin("train", "valid") if validation else F.col("split") == "train")
    if validation:
        train = train.withColumn("is_valid", F.col("split") == "valid")
    model = estimator.fit(train)
    test = data.filter(F.col("split") == "test")
    return model.transform(test).select("case_id", "row_no", F.col("prediction").cast("double"), F.col("label").cast("double"))


# ---- jobs over a data folder -------------------------------------------------------------

def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written training table, with a record of how many cases gave rows and how many did not."""
    rows, run = _rows(spark, data_dir), Run(spark, new_scratch_path(spark, "training-tables"))
    written = Observation("training rows")
    training_table(rows).observe(written, F.count("*").alias("rows")).write.parquet(run.path("table"))
    if not written.get["rows"]:
        raise ValueError("no case has a usable row to train on")
    table = spark.read.parquet(run.path("table")).drop("run")
    usable, cases = (df.agg(F.count_distinct("case_id")).first()[0] for df in (table, rows))
    run.finish(rows=written.get["rows"], usable_cases=usable, failed_cases=cases - usable)
    return table


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    t = materialized_training_table(rows)
    train = t.join(table_splits(rows, t).filter(F.col("split") == "train"), "case_id")
    return standard_stats(train, model_features(t))


def _robust(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    rows = _rows(spark, data_dir)
    t = materialized_training_table(rows)
    train = t.join(table_splits(rows, t).filter(F.col("split") == "train"), "case_id")
    return robust_stats(train, model_features(t), exact=exact)


def robust_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _robust(spark, data_dir, True).select("feature", "median", "iqr", "scale")


def approx_robust_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _robust(spark, data_dir, False)


def ensemble_blend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = deterministic_scores(_rows(spark, data_dir))
    return scored.select("case_id", "row_no", "blend")


def member_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ens, scored = deterministic_scores(_rows(spark, data_dir))
    return ens.long_predictions(scored, ["case_id", "row_no"]).drop("label")


def member_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ens, scored = deterministic_scores(_rows(spark, data_dir))
    return member_metrics(ens.long_predictions(scored, ["case_id", "row_no"]))


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = deterministic_scores(_rows(spark, data_dir))
    return scored.filter(F.col("blend").isNotNull()).agg(*metric_columns("pm10", "blend"))


def prediction_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = deterministic_scores(_rows(spark, data_dir))
    return prediction_summary(scored)


def grade_r2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_metrics_job(spark, data_dir).select("model", "r2", grade(F.col("r2")).alias("grade"))


def gbt_absolute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_predictions_on_test(_rows(spark, data_dir), gbt_absolute())


def gbt_subsampled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_predictions_on_test(_rows(spark, data_dir), gbt_subsampled("is_valid"), validation=True)


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_predictions_on_test(_rows(spark, data_dir), random_forest())


def ensemble_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _ = prepared(_rows(spark, data_dir))
    train = data.filter(F.col("split") == "train").cache()
    ens = Ensemble(standard_members()).fit(train)
    return ens.weights_table(spark)


def custom_forecaster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user estimator (here a ridge regression) joins fixed members with its own weight."""
    data, _ = prepared(_rows(spark, data_dir))
    data = data.cache()
    members = deterministic_members("raw_") + [Member("custom_ridge", LinearRegression(regParam=1.0, elasticNetParam=0.0))]
    ens = Ensemble(members, [0.1, 0.3, 0.2, 0.4]).fit(data.filter(F.col("split") == "train"))
    scored = ens.transform(data.filter(F.col("split") == "test"))
    return ens.long_predictions(scored, ["case_id", "row_no"])
