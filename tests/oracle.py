"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ("station_registry", "pm10_wide", "pm10_readings", "weather_reports", "case_configs",
          "case_documents", "feature_rows", "station_sensors")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(spark_df, con, sql, columns=None, rel_tol=1e-9):
    # A job must return every column that the SQL states; it may carry more, such as all features.
    columns = columns or con.sql(sql).columns
    assert not set(columns) - set(spark_df.columns), f"missing columns: {set(columns) - set(spark_df.columns)}"
    a = sorted(rows_of_spark(spark_df, columns), key=_key)
    b = sorted(rows_of_duck(con, sql, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
