"""CSV deliveries: weather reports by station and year, and the flat feature export.

Files of one delivery may order their columns differently, so columns are found by the names in each
file's header: the headers are read first, then the files of each layout at once. Cells come back
exactly as written, with quotes, line breaks and outer white space; an empty cell is null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.timetext import parse_iso
from aerocast.sources.weather import GROUPS

FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
FILE = "_file"
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Columns of the feature export that hold text, and those whose header differs from the column's name.
EXPORT_TEXT = ("case_id", "station_code", "date", "wind_var_code")
EXPORT_NUMBERS = (
    "longitude", "latitude", "pm10", "temp_c", "wind_speed_ms", "wind_dir_deg", "rel_hum", "pressure_hpa", "month", "year", "week", "hour",
    "doy", "is_winter_month", "is_rush_hour", "sma_3", "tmp_qc", "dew_c", "slp_qc", "vis_m", "vis_qc", "wx_past_3h_1", "max_surf_temp_c", "pm10_lag_1",
)
EXPORT_COLUMNS = (
    "row_no", "case_id", "station_code", "longitude", "latitude", "pm10", "date", "temp_c", "wind_speed_ms", "wind_dir_deg", "rel_hum", "pressure_hpa",
    "month", "year", "week", "hour", "doy", "is_winter_month", "is_rush_hour", "sma_3", "tmp_qc", "dew_c", "wind_var_code", "slp_qc", "vis_m", "vis_qc",
    "wx_past_3h_1", "max_surf_temp_c", "pm10_lag_1",
)
EXPORT_HEADERS = {"sma_3": "3_period_SMA"}


def file_layouts(spark: SparkSession, path: str, required: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by their header: its cells, the last of which keeps a carriage return.

    One row per file comes to the driver, which lists the files anyway. A file's header is its first
    line that names all ``required`` columns; files without one are left out.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    cells = F.split(F.regexp_replace("value", '^﻿|"', ""), ",", -1)
    names = F.transform(cells, lambda c: F.rtrim(c, F.lit("\r")))
    heads = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), cells.alias("cells")).filter(
        F.size(F.array_except(F.array(*map(F.lit, required)), names)) == 0)
    layouts = defaultdict(list)
    for row in heads.groupBy("file").agg(F.min_by("cells", "at").alias("cells")).collect():
        layouts[tuple(row["cells"])].append(unquote(row["file"]))
    return layouts


def read_by_header(spark: SparkSession, path: str, columns: Sequence[str], required: Sequence[str]) -> DataFrame:
    """All rows of the CSV files below ``path`` with ``columns`` as text, and each row's file as ``_file``.

    A column that a file lacks is null in its rows; further columns are ignored.
    """
    parts = []
    for header, files in file_layouts(spark, path, required).items():
        line_end = "\r\n" if header[-1].endswith("\r") else "\n"
        names = [h.rstrip("\r") for h in header]
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        rows = spark.read.schema(schema).options(**FORMAT, multiLine=True, lineSep=line_end).csv(files)
        found = [F.nullif(F.col(f"c{names.index(c)}"), F.lit("")) if c in names else F.lit(None).cast("string") for c in columns]
        parts.append(rows.select(*[f.alias(c) for f, c in zip(found, columns)], F.col("_metadata.file_path").alias(FILE)))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in (*columns, FILE)))
    return reduce(DataFrame.unionByName, parts)


def read_weather_csv(spark: SparkSession, path: str, most_missing: float = 0.5) -> DataFrame:
    """One row per report of the weather files: station, file name, ``report_time`` and the coded groups as text.

    A group missing in at least ``most_missing`` of a file's rows is too sparse to use and null in all
    of them. A time that is no ISO date and time is null.
    """
    keys = ["wx_station", "source_file"]
    rows = read_by_header(spark, path, [*keys, "DATE", *GROUPS], ["DATE"])
    sparse = rows.groupBy(F.col(FILE).alias("_in")).agg(*[(F.count_if(F.col(g).isNull()) >= most_missing * F.count("*")).alias(f"_no_{g}") for g in GROUPS])
    kept = [F.when(~F.col(f"_no_{g}"), F.col(g)).alias(g) for g in GROUPS]
    return rows.join(F.broadcast(sparse), F.col(FILE) == F.col("_in")).select(*keys, parse_iso("DATE").alias("report_time"), *kept)  # one row per file


def _is_number(cell: str) -> Column:
    return F.regexp_like(cell, F.lit(NUMBER))


def read_feature_csv(spark: SparkSession, path: str) -> tuple[DataFrame, Observation]:
    """The flat feature export with typed columns, and counts of cells that are no number.

    Such cells are null, as are empty ones and NaN. The counts, one per numeric column, are taken while
    the rows are first written or counted, and can be got from the observation afterwards.
    """
    headers = [EXPORT_HEADERS.get(c, c) for c in EXPORT_COLUMNS]
    text = read_by_header(spark, path, headers, ["row_no", "case_id", "pm10"]).toDF(*EXPORT_COLUMNS, FILE)
    unreadable = Observation("unreadable cells")
    numeric = ("row_no", *EXPORT_NUMBERS)
    text = text.observe(unreadable, *[F.count_if(~_is_number(c) & (F.lower(c) != "nan")).alias(c) for c in numeric])
    kinds = {"row_no": "bigint"} | dict.fromkeys(EXPORT_NUMBERS, "double")
    typed = [F.when(_is_number(c), F.trim(c)).try_cast(kinds[c]).alias(c) if c in kinds else F.col(c) for c in EXPORT_COLUMNS]
    return text.select(*typed), unreadable
