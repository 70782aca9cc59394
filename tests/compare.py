"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = ["hr_data", "hr_delta", "hr_moves", "csv_lines", "dim_emp_prior"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is not None, str(type(v).__name__), str(v)) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, sql: str, tables_dir: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert the Spark DataFrame and the SQL give the same bag of rows and column names."""
    names, expected = duckdb_rows(sql, tables_dir)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    keep = [i for i, n in enumerate(names) if n not in ignore]
    got = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    got_n, exp_n = normalised(got), normalised(exp)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for a, b in zip(got_n, exp_n):
        assert a == b, (a, b)
    return len(got_n)
