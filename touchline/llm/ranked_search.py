"""Rank all documents for given search texts, skipping those that cannot reach the top.

Documents are indexed in segments.  For each term that the searches use, a segment
holds the documents with the term and what it adds to their scores, and for each
block of documents the largest such value.  It also holds lists for pairs of terms:
the blocks in which one document has both, with the largest joint value.  Two terms
seldom peak in the same document, so the bound of a pair is tighter than the sum of
its terms' bounds, and a search can skip more:

* blocks whose pairs together stay below the tenth-best score so far;
* documents that only hold terms whose pairs together stay below it.

Every segment is searched where it lies; only its best documents move on.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import texts as tx
from touchline.session import scratch_path

#: Documents and term entries of a segment, at most about so many.
SEGMENT_DOCUMENTS = 16_384
SEGMENT_ENTRIES = 1 << 20
#: Documents of a block.
BLOCK = 256
#: Bytes of search texts handled together; their terms are held by every task.
ITEM_BYTES = 1 << 20

_SEGMENT = "ids binary, lengths binary, held array<int>, docs binary, times binary"
_INDEX = ("ids binary, starts binary, docs binary, impacts binary, term_starts binary, term_blocks binary, term_peaks binary, "
          "pair_starts binary, pair_blocks binary, pair_peaks binary")


def _record(kind: str, values: list) -> pa.RecordBatch:
    types = [pa.list_(pa.int32()) if c.endswith(">") else pa.binary() for c in kind.split(", ")]
    values = [pa.array([v if t != pa.binary() else np.ascontiguousarray(v).tobytes()], t) for v, t in zip(values, types)]
    return pa.RecordBatch.from_arrays(values, [c.split(" ")[0] for c in kind.split(", ")])


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def _text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term in order the text it is in and its hash, and the number of terms of each text."""
    t = tx.Texts(column, tx.LOWER_CASE)
    start, end = t.ranges(tx.NOT_ALPHANUMERIC)
    firsts = t.firsts(start)
    return tx.owners(firsts), t.hashes(start, end), np.diff(firsts)


def item_terms(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The distinct terms of each search text as ``item`` and ``term`` (a hash); rows that repeat an id are one item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tx.chunks(batch, "text"):
                owner, term, _ = _text_terms(chunk.column("text"))
                yield pa.RecordBatch.from_arrays([chunk.column("item").take(pa.array(owner)), pa.array(term.view(np.int64))], ["item", "term"])

    source = items.select(F.col(id_column).cast("long").alias("item"), F.col(text_column).alias("text")).where("item is not null")
    return source.mapInArrow(run, "item long, term long").distinct()


def _segments(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Segments with the numbers of terms of their documents, and for each of ``terms`` the documents that hold it and how often."""
    def finish(ids: list, lengths: list, entries: list) -> pa.RecordBatch:
        entry, times = np.unique(np.concatenate(entries), return_counts=True)
        held = np.bincount(entry >> 32, minlength=len(terms)).astype(np.int32)
        return _record(_SEGMENT, [np.concatenate(ids), np.concatenate(lengths), held, (entry & 0xFFFFFFFF).astype(np.int32), times.astype(np.int64)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, entries, documents, size = [], [], [], 0, 0
        for batch in batches:
            for chunk in tx.chunks(batch, "text"):
                owner, term, n = _text_terms(chunk.column("text"))
                at = np.searchsorted(terms, term)
                at[at == len(terms)] = 0
                known = terms[at] == term
                ids.append(np.asarray(chunk.column("id")))
                lengths.append(n)
                entries.append((at[known] << 32) | (owner[known] + documents))
                documents += chunk.num_rows
                size += int(known.sum())
                if documents >= SEGMENT_DOCUMENTS or size >= SEGMENT_ENTRIES:
                    yield finish(ids, lengths, entries)
                    ids, lengths, entries, documents, size = [], [], [], 0, 0
        if documents:
            yield finish(ids, lengths, entries)

    return docs.mapInArrow(run, _SEGMENT)


def _peaks(owner: np.ndarray, block: np.ndarray, impact: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest impact per owner and block, for entries in that order: offsets by owner, blocks and values."""
    if not len(owner):
        return np.zeros(owners + 1, np.int64), block.astype(np.int32), impact
    first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (block[1:] != block[:-1]))))
    return np.searchsorted(owner[first], np.arange(owners + 1)), block[first].astype(np.int32), np.maximum.reduceat(impact, first)


@dataclass(frozen=True)
class SearchIndex:
    """An index over ``terms`` (sorted hashes); ``pairs`` holds their positions two by two."""

    spark: SparkSession
    folder: str
    terms: np.ndarray
    rarity: np.ndarray
    pairs: np.ndarray
    block: int


def _paired(terms: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The terms of one search two by two, rare ones together: few documents hold both."""
    ordered = terms[np.lexsort((terms, rarity[terms]))]
    return np.sort(ordered[:len(ordered) // 2 * 2].reshape(-1, 2), axis=1)


def build_index(docs: DataFrame, searches: list[np.ndarray], id_column: str = "doc_id", text_column: str = "text",
                block: int = BLOCK) -> SearchIndex | None:
    """Index all ``docs`` for the given searches (term hashes); None if there is nothing to find.

    Rows without an id take no part, nor do they count.  Ids are integers.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, f"search-index-{uuid.uuid4().hex}")
    terms = np.unique(np.concatenate([np.zeros(0, np.int64), *searches])).view(np.uint64)
    terms.sort()
    if not len(terms):
        return None
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    _segments(source, terms).write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2, np.int64)
        for batch in batches:
            for row in batch.column("lengths"):
                n = np.frombuffer(row.as_py(), np.int64)
                found += (np.count_nonzero(n), n.sum())
        yield pa.RecordBatch.from_arrays([pa.array(found[:1]), pa.array(found[1:])], ["documents", "length"])

    documents, length = segments.select("lengths").mapInArrow(sizes, "documents long, length long").agg(F.sum("documents"), F.sum("length")).first()
    if not documents:
        return None
    rarity = np.zeros(len(terms), np.int64)
    for row in segments.select(F.posexplode("held")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        rarity[row.pos] = row.n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in rarity.tolist()], np.int64)
    pairs = [_paired(np.searchsorted(terms, np.sort(s.view(np.uint64))), rarity) for s in searches]
    pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), axis=0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc, times = np.frombuffer(row["docs"], np.int32), np.frombuffer(row["times"], np.int64)
                long_ = 100 - 90 + 90 * np.frombuffer(row["lengths"], np.int64) * documents // length
                term = np.repeat(np.arange(len(terms)), row["held"])
                starts = _offsets(row["held"])
                impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * long_[doc]))
                scratch = np.zeros(len(long_), np.int64)
                joint = []
                for number, (a, b) in enumerate(pairs):
                    first, second = (slice(starts[t], starts[t + 1]) for t in (a, b))
                    scratch[doc[first]] = impact[first]
                    both = np.flatnonzero(scratch[doc[second]])
                    if len(both):
                        at = doc[second][both]
                        joint.append((np.full(len(at), number), at // block, scratch[at] + impact[second][both]))
                    scratch[doc[first]] = 0
                joint = [np.concatenate(c) for c in zip(*joint)] or [np.zeros(0, np.int64)] * 3
                yield _record(_INDEX, [np.frombuffer(row["ids"], np.int64), starts, doc, impact,
                                       *_peaks(term, doc // block, impact, len(terms)), *_peaks(*joint, len(pairs))])

    segments.mapInArrow(weigh, _INDEX).write.parquet(f"{folder}/index")
    return SearchIndex(spark, folder, terms, rarity, pairs, block)


class _Segment:
    """One stored segment, ready to be searched."""

    def __init__(self, row: dict, block: int):
        self.block = block
        self.ids, self.starts, self.impacts = (np.frombuffer(row[c], np.int64) for c in ("ids", "starts", "impacts"))
        self.docs = np.frombuffer(row["docs"], np.int32)
        self._peaks = {kind: (np.frombuffer(row[f"{kind}_starts"], np.int64), np.frombuffer(row[f"{kind}_blocks"], np.int32),
                              np.frombuffer(row[f"{kind}_peaks"], np.int64)) for kind in ("term", "pair")}
        self.blocks = -(-len(self.ids) // block)

    def entries(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.docs[part], self.impacts[part]

    def raise_bound(self, bound: np.ndarray, kind: str, number: int) -> None:
        """Lift the bound of each block to the peak of a term or pair there."""
        starts, blocks, peaks = self._peaks[kind]
        part = slice(starts[number], starts[number + 1])
        bound[blocks[part]] = np.maximum(bound[blocks[part]], peaks[part])


class _Best:
    """The ``k`` best documents of one search so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> int:
        """The least score that can still enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_segment(segment: _Segment, terms: list[int], pairs: dict[tuple[int, int], int], best: _Best) -> int:
    """Add the segment's documents that belong to the best; returns how many documents it looked at.

    ``terms`` are those of one search, ``pairs`` the numbers of the pairs that some of them form, no term in two.
    """
    bound = np.zeros((len(terms), segment.blocks), np.int64)
    for row, term in zip(bound, terms):
        segment.raise_bound(row, "term", term)
    place = {term: i for i, term in enumerate(terms)}
    partner = {place[t]: place[o] for a, b in pairs for t, o in ((a, b), (b, a))}
    joint = {}
    for (a, b), number in pairs.items():
        joint[place[a]] = joint[place[b]] = row = np.maximum(bound[place[a]], bound[place[b]])
        segment.raise_bound(row, "pair", number)
    total = sum((row for i, row in joint.items() if i < partner[i]), np.zeros(segment.blocks, np.int64))
    total += bound[[i for i in range(len(terms)) if i not in partner]].sum(0)
    promising = np.argsort(-total, kind="stable")
    seen = 0
    # The most promising blocks go first; what they yield lets the others be skipped.
    for part in np.split(promising, [1, 5, 21]):
        floor = best.floor
        part = part[total[part] >= floor]
        if not len(part):
            continue
        live = np.zeros(segment.blocks, bool)
        live[part] = True
        peak = bound[:, part].max(1)
        order = np.argsort(-peak, kind="stable").tolist()
        # rest[i] bounds what the terms from the i-th on can add together: a pair counts once both are among them.
        rest, later = [0], set()
        for i in reversed(order):
            mate = partner.get(i)
            rest.append(rest[-1] + int(joint[i][part].max() - peak[mate] if mate in later else peak[i]))
            later.add(i)
        rest.reverse()
        needed = next(i for i, r in enumerate(rest) if r < floor)  # a document without one of the first so many cannot enter
        score = np.zeros(len(segment.ids), np.int64)
        for i in order[:needed]:
            doc, impact = segment.entries(terms[i])
            inside = live[doc // segment.block]
            score[doc[inside]] += impact[inside]
        found = np.flatnonzero(score)
        seen += len(found)
        for i, left in zip(order[needed:], rest[needed:]):
            found = found[score[found] + left >= floor]
            doc, impact = segment.entries(terms[i])
            if len(doc):
                at = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                score[found] += np.where(doc[at] == found, impact[at], 0)
        found = found[score[found] >= floor]
        best.add(score[found], segment.ids[found])
    return seen


def search(index: SearchIndex, searches: dict[int, np.ndarray], k: int = 10) -> DataFrame:
    """``item``, ``rank``, ``id`` and ``score`` of each search's ``k`` best documents; searches are term hashes by item."""
    number = {(a, b): i for i, (a, b) in enumerate(index.pairs.tolist())}
    plans, block = {}, index.block
    for item, hashes in searches.items():
        terms = np.searchsorted(index.terms, hashes.view(np.uint64))
        pairs = map(tuple, _paired(terms, index.rarity).tolist())
        plans[item] = terms.tolist(), {p: number[p] for p in pairs if p in number}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: _Best(k) for item in plans}
        for batch in batches:
            for row in batch.to_pylist():
                segment = _Segment(row, block)
                for item, (terms, pairs) in plans.items():
                    search_segment(segment, terms, pairs, best[item])
        rows = [(np.full(len(b.ids), item), b.ids, b.scores) for item, b in best.items()]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["item", "id", "score"])

    found = index.spark.read.parquet(f"{index.folder}/index").mapInArrow(run, "item long, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", item_column: str = "item_id",
                     text_column: str = "text", block: int = BLOCK) -> DataFrame:
    """The ``k`` documents that score highest for each row of ``items``: item id, ``rank``, document id and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case.  A rare term weighs more, repeats count less and less, and so do
    terms of long documents.  Equal scores are ordered by id; documents without a
    common term are left out.  Null and empty texts have no terms; rows without an
    id take no part.  Items are handled in parts of about one megabyte of text,
    each with an index of its own.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, f"search-items-{uuid.uuid4().hex}")
    size = items.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    item_terms(items, item_column, text_column).withColumn("part", F.pmod(F.xxhash64("item"), F.lit(parts))).write.partitionBy("part").parquet(folder)
    terms = spark.read.schema("item long, term long, part long").parquet(folder)
    out = spark.createDataFrame([], "item long, rank int, id long, score long")
    for part in range(parts):
        rows = terms.where(F.col("part") == part).select("item", "term").toArrow()
        item, term = (np.asarray(rows[c]) for c in ("item", "term"))
        order = np.argsort(item, kind="stable")
        names, first = np.unique(item[order], return_index=True)
        searches = dict(zip(names.tolist(), np.split(term[order], first[1:])))
        index = build_index(docs, list(searches.values()), id_column, text_column, block)
        if index is not None:
            out = out.unionByName(search(index, searches, k))
    return out.toDF(item_column, "rank", id_column, "score")
