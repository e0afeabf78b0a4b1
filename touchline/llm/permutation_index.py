"""Approximate nearest neighbours by a permutation index.

Every vector is represented by its nearest pivots in order.  It is posted in
the inverted files of the first few of them, together with the vector itself.  A query looks into the files of its own first pivots, ranks their
entries by footrule distance between the two orders, and reranks the best by
exact cosine.  Each file answers on its own, so only short result lists move.

Equal vectors are one entry that knows its smallest ids.  Files that many
vectors share are split into parts of bounded size, and queries visit all parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import scratch_path

#: All pivots, those that represent a vector, files it is posted in, and files a query reads.
PIVOTS = 256
ORDER_LENGTH = 64
POSTED = 8
PROBED = 24
#: Entries of one file part, and how many of them are reranked by cosine.
PART_SIZE = 4_096
RERANKED = 256


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int = ORDER_LENGTH) -> np.ndarray:
    """Each vector's ``length`` nearest pivots by cosine, nearest first; all are unit vectors."""
    near = vectors @ pivots.T
    length = min(length, len(pivots))
    best = np.argpartition(-near, length - 1, axis=1)[:, :length]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable"), 1)


def footrule(query: np.ndarray, entries: np.ndarray, pivots: int) -> np.ndarray:
    """Sum of rank differences between one order and many; an absent pivot ranks last."""
    length = len(query)
    rank = np.full(pivots, length, np.int16)
    rank[query] = np.arange(length)
    met = rank[entries]
    distance = np.abs(met - np.arange(entries.shape[1], dtype=np.int16)).sum(axis=1)
    # pivots of the query that the entry lacks
    return distance + (length - np.arange(length)).sum() - np.where(met < length, length - met, 0).sum(axis=1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(column), np.float64).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """No null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows by cosine for each row that ``queries`` selects, itself excluded.

    Columns: ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``
    (cosine in double precision); ties go to smaller ids.  ``queries`` is a
    condition on the id column.  Vectors that are null, zero, of another
    length than most, or hold null or non-finite components take no part.
    Rows of equal id count as one row each if their vectors differ.
    """
    spark = vectors.sparkSession
    folder = scratch_path(spark, f"permutation-index-{uuid.uuid4().hex}")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("name", F.xxhash64(F.col("vector").cast("string")))
    lowest = Window.partitionBy("name").orderBy("id")
    # k + 1 ids are enough for any query, which may be one of them
    entries = rows.select("id", "name").distinct().withColumn("n", F.row_number().over(lowest)).where(F.col("n") <= k + 1)
    entries = entries.groupBy("name").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    entries = entries.join(rows.groupBy("name").agg(F.first("vector").alias("vector")), "name")
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    result = f"query_id long, rank int, {id_column} long, score double"
    widths = entries.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if widths is None:
        return spark.createDataFrame([], result)
    size, count = widths
    entries = entries.where(F.size("vector") == size)

    sample = entries.orderBy(F.xxhash64("name"), "name").select("vector").limit(PIVOTS).toArrow().combine_chunks()
    pivots = _unit(np.asarray(pc.list_flatten(sample["vector"]), np.float64).reshape(-1, size)).astype(np.float32)

    def files(count: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first = nearest_pivots(_unit(_matrix(batch.column("vector"), size)).astype(np.float32), pivots, count)
                yield batch.append_column("files", pa.array(first.tolist(), pa.list_(pa.int32())))
        return run

    kind = f"name long, ids array<long>, vector {rows.schema['vector'].dataType.simpleString()}, files array<int>"
    posted = entries.select("name", "ids", "vector").mapInArrow(files(POSTED), kind).withColumn("file", F.explode("files")).drop("files")
    posted.write.parquet(f"{folder}/posted")
    posted = spark.read.parquet(f"{folder}/posted")
    split = posted.groupBy("file").agg(F.ceil(F.count(F.lit(1)) / PART_SIZE).cast("int").alias("parts"))  # one row per pivot
    posted = posted.join(F.broadcast(split.toDF("file", "parts")), "file").withColumn("part", F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")).drop("parts")

    asked = rows.withColumnRenamed("id", id_column).where(queries).withColumnRenamed(id_column, "id").where(F.size("vector") == size)
    asked = asked.dropDuplicates(["id", "name"]).select("name", F.array("id").alias("ids"), "vector").mapInArrow(files(PROBED), kind)
    asked = asked.withColumn("file", F.explode("files")).drop("files").join(F.broadcast(split.toDF("file", "parts")), "file").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def answer(key: tuple, query: pa.Table, entry: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if query.num_rows and entry.num_rows:
            query, entry = query.combine_chunks(), entry.combine_chunks()
            data = _matrix(entry["vector"].combine_chunks(), size)
            norm = np.sqrt((data * data).sum(axis=1))
            order = nearest_pivots((data / norm[:, None]).astype(np.float32), pivots)
            ids = entry["ids"].to_pylist()
            asking = _matrix(query["vector"].combine_chunks(), size)
            for own, vector, wanted in zip(query["ids"].to_pylist(), asking, nearest_pivots(_unit(asking).astype(np.float32), pivots)):
                distance = footrule(wanted, order, len(pivots))
                # Entries as near as the last one that is reranked are reranked too, and so on for the scores.
                near = np.flatnonzero(distance <= np.partition(distance, RERANKED)[RERANKED]) if len(distance) > RERANKED else np.arange(len(distance))
                score = (data[near] * vector).sum(axis=1) / (norm[near] * np.sqrt((vector * vector).sum()))
                best = [(-s, i) for at in np.flatnonzero(score >= np.sort(score)[-min(k + 1, len(score))]) for s, i in ((score[at], i) for i in ids[near[at]]) if i != own[0]]
                found += [(own[0], i, -s) for s, i in sorted(best)[:k]]
        return pa.table({"query_id": pa.array([f[0] for f in found], pa.int64()), "id": pa.array([f[1] for f in found], pa.int64()),
                         "score": pa.array([f[2] for f in found], pa.float64())})

    answers = asked.groupBy("file", "part").cogroup(posted.groupBy("file", "part")).applyInArrow(answer, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    answers = answers.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return answers.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score")
