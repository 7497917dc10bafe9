"""Session helpers: a sensible local session and the shared scratch/checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Makes Spark delete a query's shuffle files when the query ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The tables written by each open block of ``temporary_tables``, innermost last.
_written: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


def build_session(master: str | None = None, app_name: str = "aerocast", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC wall-clock semantics and AQE on.

    Timestamps in this domain are zone-less wall-clock values, so the session zone is pinned to
    UTC and every time column is TIMESTAMP_NTZ.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and documents.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set. A session on one
    machine may do without it and then uses a folder below its warehouse; on a cluster the setting
    is required, as executors cannot see each other's local folders.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_aerocast_scratch"
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/aerocast/{label}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the shared scratch folder and read it back.

    The written table survives lost executors and gives later stages a short plan, which matters
    for window-heavy feature tables that are read several times (split, scaler fit, model fits).
    Inside a block of ``temporary_tables`` the table goes when the block ends.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    for tables in _written.get()[-1:]:
        tables.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that ``cut_lineage`` writes inside the block when it ends.

    The block gets a function like ``cut_lineage`` for its result, whose table outlasts it. Results
    that are not written this way cannot be read afterwards.
    """
    tables: list[str] = []
    outer = _written.get()
    token = _written.set((*outer, tables))

    def keep(df: DataFrame, label: str) -> DataFrame:
        inner = _written.set(outer)
        try:
            return cut_lineage(df, label)
        finally:
            _written.reset(inner)

    try:
        yield keep
    finally:
        _written.reset(token)
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(hadoop).delete(path, True)
