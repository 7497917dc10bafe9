"""Case documents: one nested row per delivered case (stations with histories, target, weather).

A case may be delivered more than once (a resend). Every job first keeps one copy per case id,
the one with the smallest ``(doc_file, case_pos)``. That is a top-1 per key, which Spark plans as
a partial group limit before the shuffle on ``case_id`` and a final one after it, so resent copies
never travel twice. The kept rows stay hash-partitioned by ``case_id``; later per-case and
per-series work (explode, windows on ``(case_id, station_pos)``, group by ``case_id``) reuses that
partitioning without another exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.functions.timetext import parse_iso

HISTORY_ENTRY = T.StructType([T.StructField("timestamp", T.StringType()), T.StructField("pm10", T.DoubleType())])
STATION = T.StructType([
    T.StructField("station_code", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("history", T.ArrayType(HISTORY_ENTRY)),
])
TARGET = T.StructType([
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("prediction_start_time", T.StringType()),
])
RAW_WEATHER = T.StructType([T.StructField(n, T.StringType()) for n in ("date", "tmp", "wnd", "slp", "vis", "dew")])
CASE_DOCUMENT = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("doc_file", T.StringType()),
    T.StructField("case_pos", T.IntegerType()),
    T.StructField("stations", T.ArrayType(STATION)),
    T.StructField("target", TARGET),
    T.StructField("weather", T.ArrayType(RAW_WEATHER)),
])
# The nested case record of a case document file (no delivery columns).
CASE_RECORD = T.StructType([f for f in CASE_DOCUMENT.fields if f.name not in ("doc_file", "case_pos")])

# Forecast readiness thresholds (raw history entries).
MIN_FORECAST_ENTRIES = 12
MIN_TRAIN_ENTRIES = 24

# History entries that one task turns into rows and sorts by series.
ENTRIES_PER_TASK = 250_000


def conform(docs: DataFrame) -> DataFrame:
    """Cast a case-document table to the declared nested schema (missing fields become NULL)."""
    return docs.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CASE_DOCUMENT.fields])


def spread(docs: DataFrame) -> DataFrame:
    """Deal large deliveries over tasks by ``case_id``, so that none gets many more than ``ENTRIES_PER_TASK`` entries.

    Nested cases are small next to the rows made from them, so their size alone would put too many
    into one task. Small deliveries stay as they are.
    """
    entries = F.aggregate("stations", F.lit(0).cast("long"), lambda n, s: n + F.coalesce(F.size(s.history), F.lit(0)))
    tasks = -(-(docs.agg(F.sum(entries)).first()[0] or 0) // ENTRIES_PER_TASK)
    return docs.repartition(tasks, "case_id") if tasks > docs.sparkSession.sparkContext.defaultParallelism else docs


def copy_order() -> Window:
    return Window.partitionBy("case_id").orderBy(F.col("doc_file").asc(), F.col("case_pos").asc())


def kept_cases(docs: DataFrame) -> DataFrame:
    """One row per case id: the copy with the smallest ``(doc_file, case_pos)``."""
    return (
        docs.withColumn("_copy", F.row_number().over(copy_order()))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


def resent_copies(docs: DataFrame) -> DataFrame:
    """Copies that lose to an earlier copy of the same case id (the resends)."""
    return (
        docs.select("case_id", "doc_file", "case_pos")
        .withColumn("_copy", F.row_number().over(copy_order()))
        .filter(F.col("_copy") > 1)
        .withColumnRenamed("_copy", "copy_number")
    )


def targets(cases: DataFrame) -> DataFrame:
    """Target fields of each kept case, with the parsed start (T separator only)."""
    return cases.select(
        "case_id",
        "doc_file",
        "case_pos",
        F.col("target.longitude").alias("target_longitude"),
        F.col("target.latitude").alias("target_latitude"),
        F.col("target.prediction_start_time").alias("prediction_start_time"),
        parse_iso(F.col("target.prediction_start_time"), allow_space=False).alias("start_ts"),
        F.col("weather").isNotNull().alias("weather_delivered"),
    )


def stations(cases: DataFrame) -> DataFrame:
    """One row per station of each case, with its raw history length."""
    return cases.select("case_id", F.posexplode("stations").alias("station_pos", "st")).select(
        "case_id",
        "station_pos",
        F.col("st.station_code").alias("station_code"),
        F.col("st.longitude").alias("longitude"),
        F.col("st.latitude").alias("latitude"),
        F.coalesce(F.size("st.history"), F.lit(0)).cast("int").alias("entries"),
        F.col("st.history").alias("history"),
    )


def readings(cases: DataFrame) -> DataFrame:
    """One row per history entry: positions, raw time text, parsed time and value."""
    st = stations(cases)
    return st.select(
        "case_id", "station_pos", "station_code", "longitude", "latitude",
        F.posexplode("history").alias("reading_pos", "h"),
    ).select(
        "case_id",
        "station_pos",
        "station_code",
        "longitude",
        "latitude",
        "reading_pos",
        F.col("h.timestamp").alias("timestamp"),
        parse_iso(F.col("h.timestamp")).alias("ts"),
        F.col("h.pm10").alias("pm10"),
    )


def series_rows(cases: DataFrame) -> DataFrame:
    """Readings with a parsable time: the rows of each ``(case_id, station_pos)`` series."""
    return readings(cases).filter(F.col("ts").isNotNull())


def weather(cases: DataFrame) -> DataFrame:
    """One row per weather entry of each case, raw coded strings plus parsed time."""
    return cases.select("case_id", F.posexplode("weather").alias("weather_pos", "w")).select(
        "case_id",
        "weather_pos",
        F.col("w.date").alias("date"),
        parse_iso(F.col("w.date")).alias("date_ts"),
        F.col("w.tmp").alias("tmp"),
        F.col("w.wnd").alias("wnd"),
        F.col("w.slp").alias("slp"),
        F.col("w.vis").alias("vis"),
        F.col("w.dew").alias("dew"),
    )


def target_error() -> Column:
    """First failing target check: missing start, unparsable start, missing coordinate."""
    start = F.col("target.prediction_start_time")
    return (
        F.when(start.isNull() | (start == ""), F.lit("missing_start_time"))
        .when(parse_iso(start, allow_space=False).isNull(), F.lit("bad_start_time"))
        .when(F.col("target.longitude").isNull() | F.col("target.latitude").isNull(), F.lit("missing_coordinate"))
    )


def validate_targets(cases: DataFrame, strict: bool = False) -> DataFrame:
    """One row per case with ``error`` (NULL when valid) and the parsed ``start_ts``.

    With ``strict=True`` the first invalid case fails the job (``raise_error``), as the serving
    entry point does; otherwise errors are reported as data.
    """
    out = cases.select(
        "case_id",
        target_error().alias("error"),
        parse_iso(F.col("target.prediction_start_time"), allow_space=False).alias("_start"),
    ).select("case_id", "error", F.when(F.col("error").isNull(), F.col("_start")).alias("start_ts"))
    if strict:
        out = out.withColumn(
            "error",
            F.when(
                F.col("error").isNotNull(),
                F.raise_error(F.concat(F.lit("invalid target of case "), F.col("case_id"), F.lit(": "), F.col("error"))),
            ),
        )
    return out


def min_history(cases: DataFrame) -> DataFrame:
    """Per case and station: raw entries and whether it can forecast (>= 12) or train (>= 24)."""
    return stations(cases).select(
        "case_id",
        F.col("station_pos").cast("int").alias("station_pos"),
        "station_code",
        "entries",
        (F.col("entries") >= MIN_FORECAST_ENTRIES).alias("can_forecast"),
        (F.col("entries") >= MIN_TRAIN_ENTRIES).alias("can_train"),
    )


def first_station(cases: DataFrame) -> DataFrame:
    """Per case, the lowest-position station with a non-empty history."""
    st = stations(cases).filter(F.col("entries") > 0)
    best = F.min_by(F.struct("station_pos", "station_code", "entries"), F.col("station_pos"))
    return st.groupBy("case_id").agg(best.alias("b")).select(
        "case_id",
        F.col("b.station_pos").cast("int").alias("station_pos"),
        F.col("b.station_code").alias("station_code"),
        F.col("b.entries").alias("entries"),
    )


def flatten(docs: DataFrame) -> dict[str, DataFrame]:
    """Canonical tables of the kept copies: cases, stations, readings, weather and resends."""
    cases = kept_cases(conform(docs))
    tgt = targets(cases)
    return {
        "cases": tgt,
        "stations": stations(cases).drop("history"),
        "readings": readings(cases).withColumn("bad_time", F.col("ts").isNull()),
        "weather": weather(cases),
        "resent": resent_copies(docs),
    }


def history_entries(readings_df: DataFrame) -> DataFrame:
    """One row per history entry, with ``bad_time`` for unparsable text."""
    return readings_df.select(
        "case_id",
        F.col("station_pos").cast("int").alias("station_pos"),
        "station_code",
        F.col("reading_pos").cast("int").alias("reading_pos"),
        "ts",
        "pm10",
        F.col("ts").isNull().alias("bad_time"),
    )


def with_history_of(cases: DataFrame, station_pos: Column) -> DataFrame:
    """The cases with the history of one station alone, so that later steps work on nothing else.

    The others stay in their places, without history; all do where ``station_pos`` (0-based) is null.
    """
    chosen = F.transform("stations", lambda s, i: F.when(i == F.col("_chosen"), s).otherwise(s.withField("history", F.lit(None).cast(T.ArrayType(HISTORY_ENTRY)))))
    return cases.withColumn("_chosen", station_pos).withColumn("stations", chosen).drop("_chosen")


def write_ingested(docs: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the canonical tables (and a quarantine of unparsable entries) as Parquet folders."""
    tables = flatten(docs)
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(paths[name])
    q = f"{out_dir}/quarantine"
    tables["readings"].filter("bad_time").write.mode("errorifexists").parquet(q)
    paths["quarantine"] = q
    return paths


def nest(cases: DataFrame, stations_df: DataFrame, readings_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Rebuild nested case records from the canonical tables (inverse of ``flatten``).

    Histories and station lists are rebuilt with ``sort_array(collect_list(struct(pos, ...)))``
    grouped by the series or case key, so the array order is the delivered order.
    """
    hist = readings_df.groupBy("case_id", "station_pos").agg(
        F.sort_array(F.collect_list(F.struct("reading_pos", F.struct(F.col("timestamp"), F.col("pm10")).alias("e")))).alias("h")
    ).select("case_id", "station_pos", F.col("h.e").alias("history"))
    st = (
        stations_df.join(hist, ["case_id", "station_pos"], "left")
        .select(
            "case_id",
            F.struct(
                "station_pos",
                F.struct(
                    "station_code", "longitude", "latitude",
                    F.coalesce(F.col("history"), F.array().cast(T.ArrayType(HISTORY_ENTRY))).alias("history"),
                ).alias("s"),
            ).alias("sp"),
        )
        .groupBy("case_id")
        .agg(F.sort_array(F.collect_list("sp")).alias("sp"))
        .select("case_id", F.col("sp.s").alias("stations"))
    )
    wx = weather_df.groupBy("case_id").agg(
        F.sort_array(F.collect_list(F.struct("weather_pos", F.struct("date", "tmp", "wnd", "slp", "vis", "dew").alias("w")))).alias("w")
    ).select("case_id", F.col("w.w").alias("weather"))
    tgt = F.struct(
        F.col("target_longitude").alias("longitude"),
        F.col("target_latitude").alias("latitude"),
        F.col("prediction_start_time").alias("prediction_start_time"),
    )
    empty_wx = F.array().cast(T.ArrayType(RAW_WEATHER))
    empty_st = F.array().cast(T.ArrayType(STATION))
    return (
        cases.join(st, "case_id", "left")
        .join(wx, "case_id", "left")
        .select(
            "case_id",
            F.coalesce("stations", empty_st).alias("stations"),
            tgt.alias("target"),
            F.when(F.col("weather_delivered"), F.coalesce("weather", empty_wx)).alias("weather"),
        )
    )


def case_inventory(docs: DataFrame) -> DataFrame:
    """Per delivered document: cases, stations, entries and problem counts, for ingest monitoring."""
    d = conform(docs)
    repeated = F.row_number().over(copy_order()) > 1
    per_case = d.select(
        "doc_file",
        F.coalesce(F.size("stations"), F.lit(0)).alias("n_st"),
        F.coalesce(F.aggregate("stations", F.lit(0), lambda acc, s: acc + F.coalesce(F.size(s.history), F.lit(0))), F.lit(0)).alias("n_entries"),
        F.coalesce(
            F.aggregate(
                "stations",
                F.lit(0),
                lambda acc, s: acc + F.coalesce(F.size(F.filter(s.history, lambda h: parse_iso(h.timestamp).isNull())), F.lit(0)),
            ),
            F.lit(0),
        ).alias("n_bad"),
        F.coalesce(
            F.aggregate(
                "stations",
                F.lit(0),
                lambda acc, s: acc + F.coalesce(F.size(F.filter(s.history, lambda h: h.pm10.isNull())), F.lit(0)),
            ),
            F.lit(0),
        ).alias("n_null"),
        (F.col("weather").isNull() | (F.size("weather") == 0)).alias("no_wx"),
        repeated.alias("rep"),
    )
    return per_case.groupBy("doc_file").agg(
        F.count("*").alias("cases"),
        F.sum("n_st").cast("long").alias("stations"),
        F.sum("n_entries").cast("long").alias("entries"),
        F.sum("n_bad").cast("long").alias("bad_times"),
        F.sum("n_null").cast("long").alias("null_values"),
        F.count_if("no_wx").alias("no_weather"),
        F.count_if("rep").alias("repeated_cases"),
    )
