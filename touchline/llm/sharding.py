"""Contiguous shards of near-equal size from global prefix sums.

Rows are range-partitioned in id order.  Each partition's total and the sum of
the totals before it turn running sums inside the partition into global ones,
so no task orders more than its own range.  Cutting the byte positions at
equal targets gives contiguous shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import scratch_path


def with_prefix_sums(rows: DataFrame, order: str, size: str) -> DataFrame:
    """``rows`` with ``before`` (sum of ``size`` over all earlier rows), ``position`` (number of them) and ``total``.

    Rows with equal ``order`` follow each other in an arbitrary but fixed
    order, and may fall into different partitions.  Nulls come first.
    """
    spark = rows.sparkSession
    folder = scratch_path(spark, f"prefix-sums-{uuid.uuid4().hex}")
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    stored.repartitionByRange(F.col(order), F.col("_row")).withColumn("_part", F.spark_partition_id()).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")

    parts = ranges.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("_part").orderBy(order, "_row")
    return ranges.join(offsets, "_part").select(
        *rows.columns, "total",
        (F.col("_bytes_before") + F.sum(size).over(inside) - F.col(size)).alias("before"),
        (F.col("_rows_before") + F.row_number().over(inside) - 1).alias("position"))


def _text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` contiguous id ranges of near-equal bytes.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard`` and ``slot`` (0, 1, ... within the shard, in id order).  A row
    goes where the middle of its bytes falls, so a shard misses its target by
    at most half a row at either end.  Null texts have size 1 and checksum 0;
    repeated rows each get a slot of their own; null ids come first.
    """
    sizes = docs.select(
        docs[id_column].alias("_id"), _text_size(docs[text_column]).alias("size"),
        F.coalesce(F.crc32(docs[text_column].cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    placed = with_prefix_sums(sizes, "_id", "size")
    middle = 2 * F.col("before") + F.col("size")
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / (2 * F.col("total"))), F.lit(shards - 1)).cast("int"))
    starts = placed.groupBy("shard").agg(F.min("position").alias("_start"))
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("_id").alias(id_column), "size", "text_crc32", "shard", (F.col("position") - F.col("_start")).alias("slot"))
