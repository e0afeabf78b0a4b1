"""Helpers for comparing Spark results with plain SQL run in DuckDB."""

from __future__ import annotations

import os
from decimal import Decimal

from touchline import schema

TABLES = [
    "venue", "club", "club_member", "player", "manager", "contract",
    "fixture", "club_stat", "goal", "player_stat", "page_store",
]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``folder`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normal(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def as_rows(rows) -> list[tuple]:
    return [tuple(normal(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(a, b, ordered: bool = False) -> bool:
    a, b = as_rows(a), as_rows(b)
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    return a == b


def frame(spark, table, rows, columns=None):
    """A small table with the declared schema; missing columns are null."""
    names = schema.column_names(table)
    if columns is None:
        columns = names[: max(len(r) for r in rows)] if rows else names
    full = [tuple(dict(zip(columns, r)).get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema.struct_type(table))


def plan_text(df) -> str:
    """What ``df.explain()`` prints."""
    import contextlib
    import io

    with contextlib.redirect_stdout(io.StringIO()) as printed:
        df.explain()
    return printed.getvalue()
