"""Pipeline stages that let every ensemble member prepare its own input from one table.

All of them can be saved and loaded within a ``PipelineModel``.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasInputCols, HasLabelCol, HasOutputCol, HasPredictionCol, HasWeightCol
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.operators.scaling import collect_stats, robust_stats, standard_stats


class _Stage(DefaultParamsReadable, DefaultParamsWritable):
    """A stage whose parameters are given by name."""

    @keyword_only
    def __init__(self, **values):
        super().__init__()
        self._setDefault(**self.defaults())
        self._set(**values)

    @staticmethod
    def defaults() -> dict:
        return {}


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class ColumnScalerModel(_Stage, Model, HasInputCols, HasOutputCol):
    """(x - centre) / scale of every input column, as one vector."""

    centres = _param("centres", "subtracted from each column", TypeConverters.toListFloat)
    scales = _param("scales", "what each column is divided by", TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        fitted = zip(self.getInputCols(), self.getOrDefault("centres"), self.getOrDefault("scales"))
        values = [(F.col(c).cast("double") - F.lit(centre)) / F.lit(scale) for c, centre, scale in fitted]
        return df.withColumn(self.getOutputCol(), array_to_vector(F.array(*values)))


class ColumnScaler(_Stage, Estimator, HasInputCols, HasOutputCol):
    """Scale by mean and population deviation (``standard``), or by median and interquartile range (``robust``).

    A column without spread is only centred. The robust form takes its quantiles from a sketch.
    """

    kind = _param("kind", "standard or robust", TypeConverters.toString)

    @staticmethod
    def defaults() -> dict:
        return {"kind": "standard"}

    def _fit(self, df: DataFrame) -> ColumnScalerModel:
        columns = self.getInputCols()
        standard = self.getOrDefault("kind") == "standard"
        fitted = collect_stats(standard_stats(df, columns), "mean") if standard else collect_stats(robust_stats(df, columns, exact=False), "median")
        return ColumnScalerModel(inputCols=columns, outputCol=self.getOutputCol(), centres=[fitted[c][0] for c in columns], scales=[fitted[c][1] for c in columns])


class SequenceWindows(_Stage, Transformer, HasInputCol, HasOutputCol, HasWeightCol):
    """The vectors of the ``length`` rows before each row of its series, side by side.

    Short windows are padded by repeating their first row, and the first row of a series by itself, so
    that every row can be scored. ``weightCol`` is 1 for rows to learn from: those with a whole window,
    and the last row of a series too short for one.
    """

    keyCols = _param("keyCols", "what identifies a series", TypeConverters.toListString)
    orderCols = _param("orderCols", "the order within a series", TypeConverters.toListString)
    length = _param("length", "rows in a window", TypeConverters.toInt)

    @staticmethod
    def defaults() -> dict:
        return {"length": 24, "keyCols": ["case_id"], "orderCols": ["ts", "row_no"], "weightCol": "whole_window"}

    def _transform(self, df: DataFrame) -> DataFrame:
        length, keys = self.getOrDefault("length"), self.getOrDefault("keyCols")
        order = Window.partitionBy(*keys).orderBy(*self.getOrDefault("orderCols"))
        rows = df.withColumn("_own", vector_to_array(self.getInputCol()))
        rows = rows.withColumns({"_before": F.collect_list("_own").over(order.rowsBetween(-length, -1)), "_last": F.lead(F.lit(1)).over(order).isNull()})
        held = F.size("_before")
        first = F.coalesce(F.get("_before", F.lit(0)), F.col("_own"))
        window = F.flatten(F.concat(F.array_repeat(first, F.lit(length) - held), F.col("_before")))
        whole = (held == length) | (F.col("_last") & (held > 0))
        return rows.withColumns({self.getOutputCol(): array_to_vector(window), self.getWeightCol(): whole.cast("double")}).drop("_own", "_before", "_last")


def seasonal_terms(ts: Column) -> list[Column]:
    """Trend, and sine and cosine waves of the time alone: three a year, two a week, three a day."""
    days = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts) / F.lit(86400.0)
    waves = [F.lit(2 * math.pi * i / period) * days for period, n in ((365.25, 3), (7.0, 2), (1.0, 3)) for i in range(1, n + 1)]
    return [days / 365.25, *[wave(x) for x in waves for wave in (F.sin, F.cos)]]


class SeasonalTerms(_Stage, Transformer, HasInputCol, HasOutputCol):
    """``seasonal_terms`` of a time column, as a vector."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), array_to_vector(F.array(*seasonal_terms(F.col(self.getInputCol())))))


class HeldOutRidge(_Stage, Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasWeightCol):
    """Ridge regression whose penalty is the one that predicts held-out groups best.

    A fifth of the training groups is held out to choose among ``penalties``; the model is then fitted
    on all rows. With too few groups to hold any out, the largest penalty is taken.
    """

    groupCol = _param("groupCol", "rows that are held out together", TypeConverters.toString)
    penalties = _param("penalties", "candidates", TypeConverters.toListFloat)

    @staticmethod
    def defaults() -> dict:
        return {"groupCol": "case_id", "penalties": [1.0, 10.0, 100.0, 1000.0]}

    def _fit(self, df: DataFrame) -> LinearRegressionModel:
        label, features, weight, group = self.getLabelCol(), self.getFeaturesCol(), self.getWeightCol(), self.getOrDefault("groupCol")
        rows = df.select(group, label, features, weight).filter(F.col(weight) > 0).withColumn("_held", F.pmod(F.xxhash64(group), F.lit(5)) == 0).persist()

        def fitted(penalty: float, part: DataFrame) -> LinearRegressionModel:
            return LinearRegression(regParam=penalty, elasticNetParam=0.0, featuresCol=features, labelCol=label, weightCol=weight,
                                    predictionCol=self.getPredictionCol()).fit(part)

        def error(penalty: float) -> float:
            scored = fitted(penalty, rows.filter("NOT _held")).transform(rows.filter("_held"))
            return scored.agg(F.avg((F.col(self.getPredictionCol()) - F.col(label)) ** 2)).first()[0]

        try:
            both = rows.agg(F.count_if("_held") * F.count_if(~F.col("_held"))).first()[0]
            penalties = self.getOrDefault("penalties")
            return fitted(min(penalties, key=error) if both else max(penalties), rows)
        finally:
            rows.unpersist()
