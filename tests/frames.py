"""Comparing Spark results with DuckDB results as multisets of rows."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "menu_prices", "order_items", "order_events", "run_log")


def duckdb_connection(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, duck_rel_df: pd.DataFrame, tol: float = 1e-6, columns=None):
    columns = columns or spark_df.columns
    left = rows_of([r.asDict() for r in spark_df.collect()], columns)
    right = rows_of(duck_rel_df.to_dict("records"), columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        assert all(_same(x, y, tol) for x, y in zip(a, b)), f"rows differ:\n spark  {a}\n duckdb {b}"
