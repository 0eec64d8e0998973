"""DuckDB helpers for comparing a Spark result with reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLE_NAMES = [
    "invoice_lines",
    "invoice_text",
    "pickups",
    "feature_points",
    "point_text",
    "center_sets",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = sql_rows(tables_dir, sql)
    assert scols == dcols, (scols, dcols)
    a, b = normalize(srows), normalize(drows)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
