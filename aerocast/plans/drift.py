"""Which model inputs are distributed differently in newer cases than in the training cases.

The distance between two distributions is the largest gap between their cumulative shares. It is 0
for equal ones, 1 for ranges that do not overlap, and does not depend on a feature's unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.operators.ranking import global_rank, split_by_rank
from aerocast.operators.totals import attach_totals
from aerocast.session import cut_lineage
from aerocast.sources.feature_export import ENGINEERED_FIELDS, feature_cases
from aerocast.tables import read_table

TRAIN_SHARE = 0.7
FEATURES = ("pm10", *[c for c in ENGINEERED_FIELDS if c != "wind_var_code"])


def case_ages(rows: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Usable cases of the export with ``newer``: false for the first ``train_share`` by forecast start."""
    starts = feature_cases(rows).select("case_id", "prediction_start_time").distinct()
    firsts = rows.groupBy("case_id").agg(F.min("row_no").alias("first_row"))
    ranked = global_rank(starts.join(firsts, "case_id"), ["prediction_start_time", "first_row"])
    sized = attach_totals(ranked, ranked.agg(F.count("*").alias("n")))
    part = split_by_rank(F.col("rank"), F.col("n"), (train_share,), ("train", "newer"))
    return sized.select("case_id", (part == "newer").alias("newer"))


def distribution_distances(values: DataFrame) -> DataFrame:
    """Per ``feature``, the ``distance`` between the values ``x`` of older and ``newer`` rows; null if a side has none.

    Equal values are counted before they are shuffled. Ranges of values are then added up on their
    own, from where the ranges before them ended, so no feature has to fit in one task.
    """
    sides = ("old", "new")
    counts = values.groupBy("feature", "x").agg(F.count_if(~F.col("newer")).alias("old"), F.count_if("newer").alias("new"))
    ranges = cut_lineage(counts.repartitionByRange("feature", "x").withColumn("part", F.spark_partition_id()), "value-counts")
    ends = ranges.groupBy("feature", "part").agg(*[F.sum(s).alias(f"{s}_sum") for s in sides])
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("feature")
    ends = ends.select("feature", "part", *[F.coalesce(F.sum(f"{s}_sum").over(before), F.lit(0)).alias(f"{s}_before") for s in sides],
                       *[F.sum(f"{s}_sum").over(every).alias(f"{s}_all") for s in sides])
    inside = Window.partitionBy("feature", "part").orderBy("x")
    upto = ranges.select("feature", "part", *[F.sum(s).over(inside).alias(s) for s in sides]).join(ends, ["feature", "part"])
    old, new = (F.try_divide(F.col(s) + F.col(f"{s}_before"), F.col(f"{s}_all")) for s in sides)
    return upto.groupBy("feature").agg(F.max(F.abs(old - new)).alias("distance"))


def feature_drift(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature: values and share of missing ones on both sides, and their distance.

    All rows of usable cases count, also those without a usable reading.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None)).alias("x")) for f in features]))
    aged = cut_lineage(rows.select("case_id", *features).join(case_ages(rows), "case_id").select("newer", *features), "aged-rows")
    values = aged.select("newer", cells.alias("c")).select("newer", "c.*")
    sides = {"train": ~F.col("newer"), "new": F.col("newer")}
    present = F.col("x").isNotNull()
    totals = values.groupBy("feature").agg(*[F.count_if(side & present).alias(f"{s}_values") for s, side in sides.items()],
                                           *[F.avg(F.when(side, (~present).cast("int"))).alias(f"{s}_missing") for s, side in sides.items()])
    listed = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return listed.join(totals, "feature", "left").join(distribution_distances(values.filter(present)), "feature", "left").select(
        "feature", *[F.coalesce(f"{s}_values", F.lit(0)).cast("long").alias(f"{s}_values") for s in sides],
        *[f"{s}_missing" for s in sides], "distance")


def feature_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_drift(read_table(spark, data_dir, "feature_rows"))
