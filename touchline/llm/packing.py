"""Pack tokenized documents into training windows by non-negative least squares.

A document longer than a window is cut into whole windows and a rest.  The
rests' lengths form a histogram.  Every combination of up to three lengths that
fills a window is a column of a small matrix; a non-negative least-squares fit
says how often to use each combination, and whole repeats are taken from the
histogram.  Rests that no combination can take are laid end to end and cut at
window edges, which leaves no gap.

Only the histogram, whose size is fixed by the window, reaches the driver.
Rests are numbered within their length class by prefix sums, and the number
alone decides the window, so no task sees more than its own rows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import texts as tx
from touchline.llm.sharding import with_prefix_sums
from touchline.llm.word_encoder import word_encoder
from touchline.session import scratch_path

WINDOW = 4096
#: Lengths are rounded up to a multiple of this when windows are composed.
LENGTH_STEP = 16


def window_combinations(classes: int) -> np.ndarray:
    """Every way to write ``classes`` as a sum of one to three positive parts, unused parts 0."""
    found = [(classes, 0, 0)] + [(a, classes - a, 0) for a in range(1, classes // 2 + 1)]
    found += [(a, b, classes - a - b) for a in range(1, classes // 3 + 1) for b in range(a, (classes - a) // 2 + 1)]
    return np.array(found)


def repeat_counts(histogram: np.ndarray, combinations: np.ndarray, steps: int = 400) -> np.ndarray:
    """Whole repeats of each combination that the histogram can supply.

    ``histogram[i]`` counts pieces of length class ``i``.  The least-squares
    problem is solved by projected gradient steps with momentum and rounded
    down; what is left over is then taken greedily, long parts first.
    """
    classes = len(histogram)
    matrix = np.zeros((classes, len(combinations)))
    for part in combinations.T:
        np.add.at(matrix, (part, np.arange(len(part))), 1.0)
    matrix[0] = 0
    scale = max(histogram.max(), 1)
    goal = histogram / scale
    vector = np.random.default_rng(1).random(len(combinations))
    for _ in range(20):
        vector = matrix.T @ (matrix @ vector)
        norm = np.linalg.norm(vector)
        vector /= norm
    x = ahead = np.zeros(len(combinations))
    pace = 1.0
    for _ in range(steps):
        following = np.maximum(ahead - matrix.T @ (matrix @ ahead - goal) / (1.05 * norm), 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = following + (pace - 1) / next_pace * (following - x)
        x, pace = following, next_pace

    left = histogram.astype(np.int64).copy()
    left[0] = 0
    repeats = np.zeros(len(combinations), np.int64)
    wanted = np.floor(x * scale + 1e-6).astype(np.int64)
    by_longest = np.argsort(-combinations.max(axis=1), kind="stable")
    for limit, order in ((wanted, np.argsort(-x, kind="stable")), (np.full(len(x), np.iinfo(np.int64).max), by_longest)):
        for i in order:
            parts, times = np.unique(combinations[i][combinations[i] > 0], return_counts=True)
            n = min(int(limit[i]), int((left[parts] // times).min()))
            if n > 0:
                left[parts] -= n * times
                repeats[i] += n
    return repeats


def _pieces(docs: DataFrame, id_column: str, text_column: str, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """One row per whole window or rest of each document, with the checksum of its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in tx.chunks(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"), end_id)
                sizes = np.diff(bounds)
                count = -(-sizes // window)
                owner = np.repeat(np.arange(len(sizes)), count)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * window
                length = np.minimum(sizes[owner] - start, window)
                data, at = memoryview(ids.astype("<u4").view(np.uint8)), 4 * (bounds[owner] + start)
                crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(owner)), part.column("name").take(pa.array(owner)), pa.array(start),
                    pa.array(length), pa.array(crc, pa.int64()), pa.array(sizes[owner])], ["id", "name", "start", "length", "ids_crc32", "doc_tokens"])

    text = F.col(text_column)
    source = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("name"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, name long, start long, length long, ids_crc32 long, doc_tokens long")


def _checksums(docs: DataFrame, cuts: DataFrame, text_column: str, tokenizer: str, end_id: int) -> DataFrame:
    """``cuts`` with the checksum of each cut's ids, from encoding only the documents that were cut."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in tx.chunks(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"), end_id)
                data = ids.astype("<u4")
                at = bounds[:-1] + np.asarray(part.column("start"))
                crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + np.asarray(part.column("length"))).tolist())]
                yield part.drop_columns(["text"]).append_column("ids_crc32", pa.array(crc, pa.int64()))

    texts = docs.select(F.xxhash64(text_column).alias("name"), F.col(text_column).alias("text"))
    texts = texts.join(cuts.select("name").distinct(), "name", "left_semi").dropDuplicates(["name"])
    rows = cuts.join(texts, "name").select(*cuts.columns, "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cuts.schema)
    return rows.mapInArrow(run, f"{schema}, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Assign all tokens of ``docs`` to windows of at most ``window`` tokens.

    One row per piece: the id, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    A document's ids are those of its whole text and then ``end_id``; null
    texts count as empty and still hold the end.  Repeated rows are packed
    once each.  ``tokenizer`` is a tokenizer file that every node can read.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, f"packing-{uuid.uuid4().hex}")
    _pieces(docs, id_column, text_column, tokenizer, end_id, window).write.parquet(f"{folder}/pieces")
    classes = -(-window // LENGTH_STEP)
    pieces = spark.read.parquet(f"{folder}/pieces").withColumn("class", F.ceil(F.col("length") / LENGTH_STEP).cast("int"))

    counts = {r["class"]: r["count"] for r in pieces.groupBy("class").count().collect()}
    histogram = np.array([counts.get(i, 0) for i in range(classes + 1)])
    combinations = window_combinations(classes)
    repeats = repeat_counts(histogram, combinations)
    # slots of each class, in order: which window a run of its pieces starts at, and the place in those windows
    firsts = np.cumsum(repeats) - repeats
    slots: dict[int, list[tuple[int, int, int]]] = {}
    for i in np.flatnonzero(repeats):
        for place, part in enumerate(combinations[i]):
            if part:
                slots.setdefault(int(part), []).append((int(firsts[i]), place, int(repeats[i])))
    class_start = np.cumsum(histogram) - histogram

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = np.asarray(batch.column("class"))
            rank = np.asarray(batch.column("position")) - class_start[kind]
            window_id, spot = np.full(len(kind), -1), np.zeros(len(kind), np.int64)
            for c in np.unique(kind):
                if c in slots:
                    first, where, size = np.array(slots[c]).T
                    ends = np.cumsum(size)
                    own = np.flatnonzero((kind == c) & (rank < ends[-1]))
                    run = np.searchsorted(ends, rank[own], "right")
                    window_id[own] = first[run] + rank[own] - (ends - size)[run]
                    spot[own] = where[run]
            yield batch.drop_columns(["class", "position"]).append_column("sequence_id", pa.array(window_id)).append_column("place", pa.array(spot))

    numbered = with_prefix_sums(pieces, "class", "length").drop("total", "before")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema if f.name not in ("class", "position"))
    numbered.mapInArrow(place, f"{schema}, sequence_id long, place long").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    composed = placed.where("sequence_id >= 0").withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(columns)

    rest = with_prefix_sums(placed.where("sequence_id < 0").drop("sequence_id", "place"), "id", "length")
    edge = F.explode(F.sequence(F.floor(F.col("before") / window), F.floor((F.col("before") + F.col("length") - 1) / window)))
    rest = rest.withColumn("window", edge)
    begin = F.greatest("before", F.col("window") * window)
    end = F.least(F.col("before") + F.col("length"), (F.col("window") + 1) * window)
    rest = rest.select("id", "name", (F.col("start") + begin - F.col("before")).alias("start"), (end - begin).alias("length"), "doc_tokens",
                       (F.col("window") + int(repeats.sum())).alias("sequence_id"), (begin - F.col("window") * window).alias("offset"))
    rest = _checksums(docs, rest, text_column, tokenizer, end_id).select(columns)
    return composed.unionByName(rest).withColumnRenamed("id", id_column)
