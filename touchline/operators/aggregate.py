"""Aggregation building blocks.

Appearance and goal tables are the large facts; members, players and clubs
are dimensions.  Jobs that rank members aggregate the fact by ``member_id``
first (Spark combines map-side, so a catch-all member holding a third of all
rows costs one partial row per task, not a skewed shuffle) and only then join
the much smaller result to the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def totals_by(df: DataFrame, keys: list[str], **aggs: Column) -> DataFrame:
    """``groupBy(keys).agg(alias=expr, ...)`` in keyword form."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def not_broadcast(df: DataFrame) -> DataFrame:
    """Keep ``df`` from being broadcast: joins shuffle it instead.

    Spark decides by file size, and narrow columns take many times their file's
    size in memory; so do rows that an ``explode`` multiplies.  Such a table
    passes the limit on paper and fills the driver.
    """
    return df.hint("merge")


def small_dimension(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven small, else leave it as is.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large table; beyond the bound the join falls back to a shuffle join and
    adaptive execution decides at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
