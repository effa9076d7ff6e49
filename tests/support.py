"""Helpers shared by the tests: DuckDB reference runs and multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["personnel", "students", "school_directory", "student_demographic_columns",
              "demographic_codes", "school_years"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables (e.g. 'sf0.01' or 'odd'), under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    """Run reference SQL with each raw table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same_rows(actual, expected, ignore_order: bool = True) -> None:
    a = norm_rows(actual) if ignore_order else [tuple(norm_value(v) for v in r) for r in actual]
    e = norm_rows(expected) if ignore_order else [tuple(norm_value(v) for v in r) for r in expected]
    if a != e:
        sa, se = set(a), set(e)
        missing = [r for r in e if r not in sa][:5]
        extra = [r for r in a if r not in se][:5]
        raise AssertionError(
            f"rows differ: {len(a)} actual vs {len(e)} expected\n"
            f"missing (first 5): {missing}\nunexpected (first 5): {extra}")
