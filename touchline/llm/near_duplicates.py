"""Near-duplicate documents by one-permutation MinHash, bands and star-shaped candidates.

A document's word shingles are hashed once; the hash picks a bin and the
smallest hash of each bin is kept.  An empty bin borrows from another bin
chosen by a hash of (bin, attempt), which is the same choice in every document
(optimal densification), so two documents agree on each bin with a probability
equal to their Jaccard similarity.  Runs of bins form band keys.

Documents of equal shingle sets are one class from the start.  Each band bucket
links its members to one hub only, the smallest class, so a bucket of n classes
costs n - 1 candidate edges.  The smallest hub of a class orders the classes,
which brings near copies together, and consecutive classes form tiles of bounded
size.  A task confirms one tile, or those members of two tiles that share a
bucket, on full sets: it compares all classes that buckets connect and returns
as many links as span them.  So no link is lost to a hub that happened to be
dissimilar, and no pairs of a large group ever become rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import texts as tx
from touchline.llm.sharding import with_prefix_sums
from touchline.session import scratch_path

BINS = 192
BAND_ROWS = 6
#: Shingles of a tile's classes together; each class counts for some more, which bounds their number.
TILE_WEIGHT = 1_000_000
MEMBER_WEIGHT = 600


def _densified(bins: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill empty bins (rows are documents with at least one filled bin)."""
    count = bins.shape[1]
    out = bins.copy()
    row, col = np.nonzero(~filled)
    attempt = 0
    while len(row):
        attempt += 1
        source = (tx.mix(np.arange(count, dtype=np.uint64) + np.uint64(attempt * 1_000_003)) % np.uint64(count)).astype(np.int64)[col]
        ready = filled[row, source]
        out[row[ready], col[ready]] = bins[row[ready], source[ready]]
        row, col = row[~ready], col[~ready]
    return out


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and each text's bounds in them.

    A text with fewer than ``n`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    t = tx.Texts(column, tx.LOWER_CASE)
    start, end = t.ranges()
    firsts = t.firsts(start)
    words = t.hashes(start, end)
    runs = tx.sequence_hashes(words, n)[tx.within(firsts, len(words), n)]
    counts = np.diff(firsts)
    full = np.maximum(counts - n + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(full)))
    sets, sizes = [], np.zeros(t.count, np.int64)
    for i in range(t.count):
        if full[i]:
            own = np.sort(runs[bounds[i]:bounds[i + 1]])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif counts[i]:
            own = tx.sequence_hashes(words[firsts[i]:firsts[i + 1]], int(counts[i]))
        else:
            continue
        sets.append(own)
        sizes[i] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.concatenate(([0], np.cumsum(sizes)))


def band_keys(sets: np.ndarray, bounds: np.ndarray, bins: int = BINS, rows: int = BAND_ROWS) -> np.ndarray:
    """Band keys of each non-empty set, one row per set."""
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    owner = np.repeat(np.arange(len(full)), sizes[full])
    rank = tx.mix(sets)
    slot = owner * bins + (rank >> np.uint64(40)).astype(np.int64) % bins
    order = np.lexsort((rank, slot))
    first = np.flatnonzero(np.diff(slot[order], prepend=-1))
    lowest = np.zeros(len(full) * bins, np.uint64)
    filled = np.zeros(len(full) * bins, bool)
    lowest[slot[order][first]] = rank[order][first]
    filled[slot[order][first]] = True
    signature = _densified(lowest.reshape(-1, bins), filled.reshape(-1, bins))
    signature = signature.reshape(len(full), bins // rows, rows)
    keys = np.broadcast_to(np.arange(bins // rows, dtype=np.uint64), signature.shape[:2]).copy()
    for i in range(rows):
        keys = tx.mix(keys * np.uint64(31) + signature[:, :, i])
    return keys


def _signatures(docs: DataFrame, id_column: str, text_column: str, n: int) -> DataFrame:
    """Per row: id, set size, two hashes that name the set, band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, "text"):
                sets, bounds = shingle_sets(part.column("text"), n)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                keys = band_keys(sets, bounds)
                names = []
                for salt in (1, 2):
                    total = np.concatenate(([0], np.cumsum(tx.mix(sets ^ np.uint64(salt)), dtype=np.uint64)))
                    names.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, keys.shape[1], 0)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(sizes), pa.array(names[0]), pa.array(names[1]),
                    pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64)),
                ], ["id", "n_shingles", "set_a", "set_b", "bands"])

    source = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return source.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """Per row of (id, text): the sorted shingle hashes as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, "text"):
                sets, bounds = shingle_sets(part.column("text"), n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["id", "set"])

    return docs.mapInArrow(run, "id long, set binary")


def _labels(count: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Smallest index that edges between ``x`` and ``y`` connect each of ``count`` items to."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[x], label[y])
        following = label.copy()
        np.minimum.at(following, x, low)
        np.minimum.at(following, y, low)
        np.minimum.at(following, label[x], low)
        np.minimum.at(following, label[y], low)
        following = following[following]
        if (following == label).all():
            return label
        label = following


def _spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (item, first item of its component) between sets with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, new = owner[order], np.concatenate(([True], np.diff(values[order]) != 0))
    row = np.cumsum(new) - 1
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (8 << 20) // (4 * len(sets)))
    for start in range(0, int(row[-1]) + 1, step):
        part = slice(*np.searchsorted(row, (start, start + step)))
        held = np.zeros((step, len(sets)), np.float32)
        held[row[part] - start, owner[part]] = 1
        common += held.T @ held
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, met = [], np.zeros(len(sets), bool)
    for first in range(len(sets)):
        if not met[first]:
            met[first] = True
            frontier = np.array([first])
            while len(frontier):
                frontier = np.flatnonzero(near[frontier].any(axis=0) & ~met)
                met[frontier] = True
                links += [(i, first) for i in frontier.tolist()]
    return links


def _confirmed(percent: int):
    """For the members of one block: links between classes that buckets connect and full sets confirm."""
    def run(key: tuple, block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        classes = np.asarray(block["class"])
        bands = np.asarray(pc.list_flatten(block["bands"])).reshape(len(classes), -1)
        owner = np.repeat(np.arange(len(classes)), bands.shape[1])
        order = np.argsort(bands.ravel(), kind="stable")
        keys, owner = bands.ravel()[order], owner[order]
        same = np.flatnonzero(keys[1:] == keys[:-1])
        label = _labels(len(classes), owner[same], owner[same + 1])
        order = np.argsort(label, kind="stable")
        column = block["set"].combine_chunks()
        links = []
        for group in np.split(order, np.flatnonzero(np.diff(label[order])) + 1):
            if len(group) > 1:
                sets = [np.frombuffer(column[i].as_buffer(), np.uint64) for i in group.tolist()]
                links += [(classes[group[x]], classes[group[y]]) for x, y in _spanning_links(sets, percent)]
        x, y = zip(*links) if links else ((), ())
        return pa.table({"x": pa.array(x, pa.int64()), "y": pa.array(y, pa.int64())})

    return run


class _Steps:
    """Writes the table of each step to a folder of its own, which cuts the lineage and survives lost executors."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.count = spark, scratch_path(spark, f"near-duplicates-{uuid.uuid4().hex}"), 0

    def store(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/step-{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def components(nodes: DataFrame, links: DataFrame, store) -> DataFrame:
    """Smallest id reachable from each node through ``links`` (x, y): columns id, component.

    Alternates large-star and small-star steps, which keep the number of edges
    below the number of links and end after a logarithmic number of steps.
    """
    edges = store(links.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).where("x > y").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        low = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = both.where("y > x").join(low, "x").select(F.col("y").alias("x"), F.col("m").alias("y")).where("x <> y").distinct()
        large = store(large)
        low = large.groupBy("x").agg(F.min("y").alias("m"))
        small = (large.join(low, "x").select(F.col("y").alias("x"), F.col("m").alias("y")).where("x <> y")
                 .unionByName(low.select("x", F.col("m").alias("y"))).distinct())
        small = store(small)
        children = small.select(F.col("x").alias("y"))
        settled = small.groupBy("x").count().where("count > 1").isEmpty() and small.join(children, "y", "left_semi").isEmpty()
        edges = small
        if settled:
            break
    return nodes.select("id").join(edges.select(F.col("x").alias("id"), F.col("y").alias("component")), "id", "left") \
        .select("id", F.coalesce("component", "id").alias("component"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents; one row per row of ``docs``.

    Columns: ``id`` (as long), ``n_shingles``, ``component`` (the smallest id
    reachable through links of at least ``percent`` Jaccard similarity, the
    document's own included).  Other input columns are not read.  Texts
    without words, null ones included, have no shingles and link to nothing.
    Rows that repeat an id stay; each is linked by its own text and gets the
    smallest component of that id.  Rows without an id stay unlinked.
    """
    steps = _Steps(docs.sparkSession)
    rows = steps.store(_signatures(docs, id_column, text_column, shingle_words))
    named = rows.where("n_shingles > 0 and id is not null")
    classes = steps.store(named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("class"), F.min_by("bands", "id").alias("bands")))
    posts = classes.select("class", "n_shingles", F.explode("bands").alias("key"))
    buckets = posts.groupBy("key").agg(F.min("class").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    stars = steps.store(posts.join(buckets, "key"))
    anchors = stars.groupBy("class").agg(F.min("hub").alias("anchor"), (F.first("n_shingles") + MEMBER_WEIGHT).alias("weight"))
    tiles = steps.store(with_prefix_sums(anchors, "anchor", "weight").select("class", F.floor(F.col("before") / TILE_WEIGHT).alias("tile")))

    placed = stars.select("class", "key").join(tiles, "class")
    spread = placed.groupBy("key").agg(F.collect_set("tile").alias("others")).where(F.size("others") > 1)
    across = placed.join(spread, "key").select("class", "tile", F.explode("others").alias("other")).where("tile <> other")
    across = across.select("class", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b")).distinct()
    members = tiles.select("class", F.col("tile").alias("a"), F.col("tile").alias("b")).unionByName(across)
    source = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    full = _sets(source.join(tiles.select(F.col("class").alias("id")), "id", "left_semi"), shingle_words)
    full = full.withColumnRenamed("id", "class").join(classes.select("class", "bands"), "class")
    links = members.join(full, "class").groupBy("a", "b").applyInArrow(_confirmed(percent), "x long, y long")
    known = components(tiles.select(F.col("class").alias("id")), steps.store(links), steps.store)

    groups = named.select("id", "set_a", "set_b", "n_shingles").join(classes.drop("bands"), ["set_a", "set_b", "n_shingles"])
    groups = groups.join(known.select(F.col("id").alias("class"), "component"), "class", "left")
    groups = groups.groupBy("id").agg(F.min(F.coalesce("component", "class")).alias("component"))
    return rows.select("id", "n_shingles").join(groups, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))

