"""Compare a Spark result with a DuckDB check query over the same Parquet tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

TABLES = ("dim_books", "fact_ratings", "rating_deliveries", "book_deliveries")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Assert same columns and same rows (in order when ``ordered``)."""
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = [tuple(_norm(v) for v in row) for row in result.fetchall()]
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    actual = rows_of(spark_df)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
