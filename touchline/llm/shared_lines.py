"""Remove lines that many documents share, with an index that documents can enter and leave.

The index keeps three things, split into shards by the line's key:

* references: which document holds which line;
* counts: for each line, how many documents hold it and the smallest of their ids (exact);
* one cuckoo filter a shard over the lines that two documents or more hold.

Most lines of a corpus belong to one document.  The filters settle those inside
the task that reads the references, so only probable repeats are joined with the
counts, which decide.  Cuckoo filters can forget a line, so deleting a document
gives its lines back to the others.  Every change makes a new version in the
shared folder and leaves the earlier one as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import texts as tx
from touchline.llm.shared_arrays import mapped_array, write_array
from touchline.session import scratch_path

#: Shorter lines (in characters, without outer white space) are never removed.
MIN_CHARS = 10
#: Shared lines that a shard starts with, at most about so many.
LINES_PER_SHARD = 1 << 20
FULLEST = 0.85
_SLOTS = 4
#: A second byte table, so that two independent hashes name a line.
_OTHER_FOLD = np.random.default_rng(13).permutation(256).astype(np.uint8)[tx.LOWER_CASE]


class CuckooFilter:
    """Sixteen-bit marks in buckets of four; each key has two buckets it may lie in."""

    def __init__(self, table: np.ndarray):
        self.table = table.reshape(-1, _SLOTS)

    @classmethod
    def sized(cls, keys: int) -> "CuckooFilter":
        """An empty filter that ``keys`` keys fill to two thirds at most."""
        return cls(np.zeros(_SLOTS << max(0, int(np.ceil(np.log2(max(keys, 1) * 1.5 / _SLOTS)))), np.uint16))

    def _hop(self, mark: np.ndarray) -> np.ndarray:
        return (tx.mix(mark.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _placed(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mark = (b % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        return mark, (a & np.uint64(len(self.table) - 1)).astype(np.int64)

    def add(self, a: np.ndarray, b: np.ndarray, turns: int = 500) -> bool:
        """Add keys given by two hashes; False if they do not fit."""
        mark, at = self._placed(a, b)
        rng = np.random.default_rng(len(mark))
        for _ in range(turns):
            order = np.argsort(at, kind="stable")
            mark, at = mark[order], at[order]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            used = self.table[at] != 0
            fits = rank < _SLOTS - used.sum(1)
            free_first = np.argsort(used, axis=1, kind="stable")
            self.table[at[fits], free_first[fits, rank[fits]]] = mark[fits]
            mark, at = mark[~fits], at[~fits]
            if not len(mark):
                return True
            # One mark a full bucket takes the place of another; that one and all others try their second bucket.
            one = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
            slot = rng.integers(0, _SLOTS, len(one))
            moved = self.table[at[one], slot]
            self.table[at[one], slot] = mark[one]
            mark[one] = moved
            at = at ^ self._hop(mark)
        return False

    def remove(self, a: np.ndarray, b: np.ndarray) -> None:
        """Take out keys that were added."""
        mark, at = self._placed(a, b)
        while len(mark):
            other = at ^ self._hop(mark)
            # Equal marks in the same two buckets leave one at a time.
            now = np.unique((np.minimum(at, other) << 16) | mark, return_index=True)[1]
            left = now
            for bucket in (at, other):
                match = self.table[bucket[left]] == mark[left, None]
                found = match.any(1)
                self.table[bucket[left][found], match[found].argmax(1)] = 0
                left = left[~found]
            mark, at = np.delete(mark, now), np.delete(at, now)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each key was probably added; never False for one that was."""
        mark, at = self._placed(a, b)
        return (self.table[at] == mark[:, None]).any(1) | (self.table[at ^ self._hop(mark)] == mark[:, None]).any(1)


def _keyed_lines(t: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of each line, bounds of its key, and whether the key is long enough."""
    start, end = t.lines()
    solid = np.append(np.flatnonzero(~tx.WHITE[t.bytes]), len(t.bytes))
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end)
    filled = last > first
    key_start = np.where(filled, solid[first], start)
    key_end = np.where(filled, solid[np.maximum(last, 1) - 1] + 1, start)
    characters = np.zeros(len(t.bytes) + 1, np.int64)
    np.cumsum((t.bytes & 0xC0) != 0x80, out=characters[1:])
    return start, end, np.stack((key_start, key_end)), characters[key_end] - characters[key_start] >= MIN_CHARS


def line_references(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document row and distinct line of it: ``id`` and the line's key as two hashes, ``a`` and ``b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tx.chunks(batch, "text"):
                t = tx.Texts(chunk.column("text"), tx.LOWER_CASE)
                start, _, key, long_enough = _keyed_lines(t)
                owner = tx.owners(t.firsts(start))[long_enough]
                key = key[:, long_enough]
                a, b = t.hashes(*key), tx.Texts(chunk.column("text"), _OTHER_FOLD).hashes(*key)
                order = np.lexsort((b, a, owner))
                owner, a, b = owner[order], a[order], b[order]
                new = np.ones(len(a), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
                yield pa.RecordBatch.from_arrays([
                    chunk.column("id").take(pa.array(owner[new])), pa.array(a[new].view(np.int64)), pa.array(b[new].view(np.int64))],
                    ["id", "a", "b"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, a long, b long")


@dataclass(frozen=True)
class LineIndex:
    """One version of the index; ``insert`` and ``delete`` return the next."""

    spark: SparkSession
    folder: str
    reference_paths: tuple[str, ...]
    shard_bits: int

    @property
    def references(self) -> DataFrame:
        return self.spark.read.parquet(*self.reference_paths)

    @property
    def counts(self) -> DataFrame:
        """``a``, ``b``, the number ``n`` of document rows that hold the line, and their smallest id ``first``."""
        return self.spark.read.parquet(f"{self.folder}/counts").where("n > 0").drop("was")

    def insert(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> "LineIndex":
        """Add documents; an id that is there already gains the new lines."""
        folder = _new_folder(self.spark)
        line_references(docs, id_column, text_column).write.parquet(f"{folder}/references")
        fresh = _counted(self.spark.read.parquet(f"{folder}/references")).withColumn("was", F.lit(0).cast("long"))
        return self._next(folder, self.counts.withColumn("was", F.col("n")).unionByName(fresh),
                          (*self.reference_paths, f"{folder}/references"))

    def delete(self, ids: DataFrame) -> "LineIndex":
        """Take out the documents whose ids are in the first column of ``ids``."""
        folder = _new_folder(self.spark)
        gone = ids.select(ids[ids.columns[0]].alias("id")).distinct()
        self.references.join(gone, "id", "left_anti").write.parquet(f"{folder}/references")
        touched = self.references.join(gone, "id", "left_semi").select("a", "b").distinct()
        again = _counted(self.spark.read.parquet(f"{folder}/references").join(touched, ["a", "b"], "left_semi"))
        before = self.counts.withColumn("was", F.col("n"))
        rows = (before.join(touched, ["a", "b"], "left_anti")
                .unionByName(before.join(touched, ["a", "b"], "left_semi").withColumns({"n": F.lit(0).cast("long"), "first": F.lit(None)}))
                .unionByName(again.withColumn("was", F.lit(0).cast("long"))))
        return self._next(folder, rows, (f"{folder}/references",))

    def _next(self, folder: str, rows: DataFrame, references: tuple[str, ...]) -> "LineIndex":
        """Write the merged counts, then bring the filters of changed shards up to date."""
        rows.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("was").alias("was"), F.min("first").alias("first")).write.parquet(f"{folder}/counts")
        counts = self.spark.read.parquet(f"{folder}/counts")
        bits = self.shard_bits
        if bits < 0:  # the first documents decide how many shards there are
            shared = counts.where("n > 1").count()
            bits = max(1, int(np.ceil(np.log2(max(shared, 1) / LINES_PER_SHARD))))
        counts = counts.withColumn("shard", F.shiftrightunsigned("a", 64 - bits))
        earlier = f"{self.folder}/filters" if self.folder else None
        sizes = counts.groupBy("shard").agg(F.count_if(F.col("n") > 1).alias("keys"))
        slots = (self.spark.read.parquet(f"{self.folder}/sizes") if self.folder
                 else self.spark.createDataFrame([], "shard long, slots long"))
        state = sizes.join(slots, "shard", "left").withColumn(
            "fresh", F.col("slots").isNull() | (F.col("keys") > FULLEST * F.col("slots")))
        # A new or full shard is filled with all its shared lines, any other takes the changes.
        changes = counts.join(state.select("shard", "keys", "fresh"), "shard").where(
            (F.col("fresh") & F.expr("n > 1")) | (~F.col("fresh") & F.expr("(n > 1) <> (was > 1)"))
        ).select("shard", "keys", "fresh", "a", "b", F.expr("n > 1").alias("enters"))
        _update_filters(changes, earlier, f"{folder}/filters").write.parquet(f"{folder}/changed")
        changed = self.spark.read.parquet(f"{folder}/changed")
        kept = slots.join(changed, "shard", "left_anti")
        _copy_filters(kept, earlier, f"{folder}/filters").unionByName(changed).write.parquet(f"{folder}/sizes")
        return LineIndex(self.spark, folder, references, bits)


def _new_folder(spark: SparkSession) -> str:
    return scratch_path(spark, f"line-index-{uuid.uuid4().hex}")


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))


def _update_filters(changes: DataFrame, earlier: str | None, folder: str) -> DataFrame:
    """Write the filter of each shard in ``changes``; returns the shards with their numbers of slots.

    A filter that cannot take a line is stored as a single slot, which stands
    for "every line may be shared": the counts then decide alone.
    """
    def run(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        a, b = (np.asarray(rows[c]).view(np.uint64) for c in ("a", "b"))
        enters = np.asarray(rows["enters"])
        if rows["fresh"][0].as_py():
            found = CuckooFilter.sized(rows["keys"][0].as_py())
        else:
            stored = mapped_array(f"{earlier}/{shard}", "u2")
            if len(stored) == 1:
                write_array(f"{folder}/{shard}", stored)
                return pa.table({"shard": [shard], "slots": [1]})
            found = CuckooFilter(np.array(stored))
            found.remove(a[~enters], b[~enters])
        table = found.table if found.add(a[enters], b[enters]) else np.ones(1, np.uint16)
        write_array(f"{folder}/{shard}", table)
        return pa.table({"shard": [shard], "slots": [table.size]})

    return changes.groupBy("shard").applyInArrow(run, "shard long, slots long")


def _copy_filters(shards: DataFrame, earlier: str | None, folder: str) -> DataFrame:
    """Carry the filters of unchanged shards over to the new version."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("shard").to_pylist():
                write_array(f"{folder}/{shard}", mapped_array(f"{earlier}/{shard}", "u2"))
            yield batch

    return shards.mapInArrow(run, "shard long, slots long")


def build_line_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LineIndex:
    """Index the lines of ``docs``.

    Rows without an id take no part.  Rows that repeat an id count as one document
    when it is decided who keeps a line.  Null texts hold one empty line.
    """
    spark = docs.sparkSession
    folder = _new_folder(spark)
    line_references(docs, id_column, text_column).write.parquet(f"{folder}/references")
    rows = _counted(spark.read.parquet(f"{folder}/references")).withColumn("was", F.lit(0).cast("long"))
    return LineIndex(spark, "", (), -1)._next(folder, rows, (f"{folder}/references",))


def repeated_lines(index: LineIndex) -> DataFrame:
    """``id`` and key of every line that a document loses, because a document with a smaller id holds it too."""
    folder, bits = f"{index.folder}/filters", index.shard_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.asarray(batch.column(c)).view(np.uint64) for c in ("a", "b"))
            shard = a >> np.uint64(64 - bits)
            maybe = np.zeros(len(a), bool)
            for one in np.unique(shard):
                stored = mapped_array(f"{folder}/{one}", "u2")
                own = np.flatnonzero(shard == one)
                maybe[own] = len(stored) == 1 or (len(stored) > 1 and CuckooFilter(stored).holds(a[own], b[own]))
            yield batch.filter(pa.array(maybe))

    references = index.references
    shared = index.counts.where("n > 1")
    return references.mapInArrow(run, references.schema).join(shared, ["a", "b"]).where("id > first").select("id", "a")


def without_repeated_lines(docs: DataFrame, index: LineIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, its text without repeated lines, ``n_lines`` before that and ``n_dropped``.

    A line (outer white space and the case of A-Z aside) stays in the document
    with the smallest id only.  Rows without an id keep all lines; a null text
    becomes empty.  Documents outside the index keep all lines too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tx.chunks(batch, "text"):
                kept, lines, dropped = _drop_lines(chunk.column("text"), chunk.column("lost"))
                yield pa.RecordBatch.from_arrays([chunk.column("id"), kept, pa.array(lines), pa.array(dropped)],
                                                 ["id", "text", "n_lines", "n_dropped"])

    lost = repeated_lines(index).groupBy("id").agg(F.collect_set("a").alias("lost"))
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(lost, "id", "left")
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {kind}, text string, n_lines long, n_dropped long")
    return found.toDF(id_column, text_column, "n_lines", "n_dropped")


def _drop_lines(column: pa.Array, lost: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the lines whose keys are in ``lost``, and the numbers of lines before and dropped."""
    t = tx.Texts(column, tx.LOWER_CASE)
    start, end, key, long_enough = _keyed_lines(t)
    firsts = t.firsts(start)
    owner = tx.owners(firsts)
    sizes = np.asarray(lost.value_lengths().fill_null(0))
    gone_key = np.asarray(lost.flatten()).view(np.uint64)
    names, number = np.unique(np.concatenate((gone_key, t.hashes(*key))), return_inverse=True)
    gone = np.repeat(np.arange(len(sizes)), sizes) * len(names) + number[:len(gone_key)]
    drop = long_enough & np.isin(owner * len(names) + number[len(gone_key):], gone)
    keep_bytes = np.repeat(~drop, end + 1 - start)
    # The last line that stays loses the line break after it.
    stays = np.flatnonzero(~drop)
    last = stays[np.append(owner[stays][1:] != owner[stays][:-1], True)[:len(stays)]]
    keep_bytes[end[last]] = False
    offsets = np.concatenate(([0], np.cumsum(t.totals(keep_bytes)))).astype(np.int64)
    kept = pa.Array.from_buffers(pa.large_string(), t.count, [None, pa.py_buffer(offsets), pa.py_buffer(t.bytes[keep_bytes].tobytes())])
    return kept.cast(pa.string()), np.diff(firsts).astype(np.int64), tx.sums_between(drop, firsts)
