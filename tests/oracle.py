"""Compare a Spark result with the same result computed by DuckDB from reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<table>.parquet`` of ``folder`` as a view named ``<table>``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("n", format(Decimal(repr(round(v, 9))).normalize(), "f") if v != 0 else "0")
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    expected = con.execute(sql).fetchall()
    got = spark_rows(spark_df)
    exp_cols = [d[0] for d in con.description]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in exp_cols], (spark_df.columns, exp_cols)
    a, b = normalized(got), normalized(expected)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}")
