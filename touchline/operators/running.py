"""Running totals that do not need a whole partition key in one task.

A plain ``sum().over(partitionBy(club).orderBy(date))`` sorts every match of
a club in a single task; with a few dozen clubs and a growing match table,
that is a handful of ever larger tasks.  :func:`running_totals` computes the
same prefix sums in two levels instead:

1. rows are cut into chunks (by default the calendar month of the first
   order column), and each (key, chunk) gets its running sum in its own
   window partition;
2. the per-(key, chunk) totals -- a table of keys x months, tiny -- are
   prefix-summed to give each chunk its starting offset, which is joined
   back and added.

The result equals the one-level window exactly, as long as the chunk is
non-decreasing in the order columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    value_cols: dict[str, str],
    chunk: Column | None = None,
) -> DataFrame:
    """Add a cumulative sum column for each ``source -> output`` in ``value_cols``.

    Sums run over rows of the same ``partition_cols`` in ``order_cols`` order,
    up to and including the current row.  ``chunk`` must not decrease along
    that order; it defaults to the month of the first order column.
    """
    chunk = chunk if chunk is not None else F.trunc(F.col(order_cols[0]), "month")
    with_chunk = df.withColumn("_chunk", chunk)
    inner = (
        Window.partitionBy(*partition_cols, "_chunk")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for src, out in value_cols.items():
        with_chunk = with_chunk.withColumn(f"_in_{out}", F.sum(src).over(inner))

    chunk_totals = with_chunk.groupBy(*partition_cols, "_chunk").agg(
        *[F.sum(src).alias(f"_tot_{out}") for src, out in value_cols.items()]
    )
    before = (
        Window.partitionBy(*partition_cols)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keys = [*partition_cols, "_chunk"]
    offsets = chunk_totals.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_tot_{out}").over(before), F.lit(0)).alias(f"_off_{out}") for out in value_cols.values()],
    )
    # Null-safe equality, so rows with a null key still find their offset.
    cond = [with_chunk[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys]
    joined = with_chunk.join(offsets, cond, "left")
    for out in value_cols.values():
        joined = joined.withColumn(out, F.coalesce(F.col(f"_off_{out}"), F.lit(0)) + F.col(f"_in_{out}"))
    drop = [f"_k_{k}" for k in keys] + ["_chunk"]
    drop += [f"_{p}_{out}" for out in value_cols.values() for p in ("in", "off")]
    return joined.drop(*drop)
