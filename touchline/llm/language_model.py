"""Interpolated modified Kneser-Ney language model over word pairs.

Spark counts words and pairs of neighbouring words; tasks add the counts up in
sorted arrays and store those in the shared folder.  A word is known by its
position in the sorted array of word hashes, a pair by both positions in one
64-bit key.  Workers map the arrays and score whole texts against them, so no
task or driver ever holds the model.

Pairs are dealt to files by their first word.  A frequent first word is spread
over as many files as its count asks for, so file sizes stay even.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import texts as tx
from touchline.llm.shared_arrays import mapped_array, write_array
from touchline.session import scratch_path

#: Hash of the token that ends every text; it is also the context of a first word.
END = np.uint64(0x5DEECE66D1CE4E5B)
WORDS_PER_FILE = 1 << 18
TOKENS_PER_PAIR_FILE = 2_000_000
MIN_PAIR_FILES = 64


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and then the end, and each text's bounds."""
    t = tx.Texts(column, tx.LOWER_CASE)
    start, end = t.ranges()
    firsts = t.firsts(start)
    tokens = np.full(len(start) + t.count, END, np.uint64)
    tokens[np.arange(len(start)) + tx.owners(firsts)] = t.hashes(start, end)
    return tokens, firsts + np.arange(t.count + 1)


def added_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


def _split(part: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each distinct ``part`` with lists of the columns' values."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))[:len(part)])
    bounds = pa.array(np.append(first, len(part)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(c[order])) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int32)), *lists], ["part", *(f"c{i}" for i in range(len(lists)))])


def _joined(table: pa.Table, name: str) -> np.ndarray:
    return np.asarray(pc.list_flatten(table[name]).combine_chunks())


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays of a model lie, and its totals and discounts."""

    folder: str
    tokens: int
    words: int
    word_files: int
    first_ids: tuple[int, ...]
    pair_files: int
    pairs: int = 0
    pair_discounts: tuple[float, ...] = ()
    word_discounts: tuple[float, ...] = ()

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position (-1: unknown) and count of each of the sorted ``hashes``."""
        ids, counts = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        cuts = np.searchsorted(_word_file(hashes, self.word_files), np.arange(self.word_files + 1))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            own = mapped_array(f"{self.folder}/words-{i}", "u8")
            if a < b and len(own):
                at = np.minimum(np.searchsorted(own, hashes[a:b]), len(own) - 1)
                hit = own[at] == hashes[a:b]
                ids[a:b][hit] = at[hit] + self.first_ids[i]
                counts[a:b][hit] = mapped_array(f"{self.folder}/counts-{i}", "i8")[at[hit]]
        return ids, counts

    def pair_file(self, first: np.ndarray, second: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The file of each pair, given how often its first word occurs."""
        spread = (1 + count // TOKENS_PER_PAIR_FILE * 4).astype(np.uint64)
        home = tx.mix(first.astype(np.uint64)) + tx.mix(second.astype(np.uint64) + np.uint64(7)) % spread
        return (home % np.uint64(self.pair_files)).astype(np.int64)

    def pair_counts(self, first: np.ndarray, second: np.ndarray, count: np.ndarray) -> np.ndarray:
        """How often each pair occurs; 0 where a word is unknown."""
        found = np.zeros(len(first), np.int64)
        ready = np.flatnonzero((first >= 0) & (second >= 0))
        key = _pair_key(first[ready], second[ready])
        file = self.pair_file(first[ready], second[ready], count[ready])
        order = np.lexsort((key, file))
        cuts = np.searchsorted(file[order], np.arange(self.pair_files + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            own, part = mapped_array(f"{self.folder}/pairs-{i}", "u8"), order[cuts[i]:cuts[i + 1]]
            if len(own):
                at = np.minimum(np.searchsorted(own, key[part]), len(own) - 1)
                hit = own[at] == key[part]
                found[ready[part[hit]]] = mapped_array(f"{self.folder}/pair-counts-{i}", "u4")[at[hit]]
        return found

    def word_facts(self, ids: np.ndarray) -> np.ndarray:
        """Per word: followers seen once, twice, more often, and distinct predecessors; ``ids`` sorted."""
        facts = np.zeros((len(ids), 4), np.int64)
        file = ids // WORDS_PER_FILE
        for i in np.unique(file[ids >= 0]):
            part = np.flatnonzero(file == i)
            facts[part] = mapped_array(f"{self.folder}/facts-{i}", "i8").reshape(-1, 4)[ids[part] % WORDS_PER_FILE]
        return facts

    def score(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Token counts and log10 probabilities of each text; null counts as empty."""
        tokens, bounds = tokens_of(column)
        distinct, at = np.unique(tokens, return_inverse=True)
        ids, counts = self.known(distinct)
        base = np.log10((counts + 1) / (self.tokens + self.words + 1))
        facts = self.word_facts(ids)
        continued = (_discounted(facts[:, 3], self.word_discounts) + self._word_rest / (self.words + 1)) / max(self.pairs, 1)
        rest = facts[:, :3] @ np.asarray(self.pair_discounts)
        before = np.empty_like(at)
        before[1:] = at[:-1]
        before[bounds[:-1]] = np.searchsorted(distinct, END)
        pair, place = np.unique(before * len(distinct) + at, return_inverse=True)
        first, second = pair // len(distinct), pair % len(distinct)
        seen = self.pair_counts(ids[first], ids[second], counts[first])
        total = counts[first]
        chance = np.where(total > 0, (_discounted(seen, self.pair_discounts) + rest[first] * continued[second]) / np.maximum(total, 1), continued[second])
        score = np.log10(chance)[place]
        return {
            "n_tokens": np.diff(bounds), "n_known": tx.sums_between((counts > 0)[at], bounds),
            "base_score": np.add.reduceat(base[at], bounds[:-1]), "score": np.add.reduceat(score, bounds[:-1]),
        }

    @property
    def _word_rest(self) -> float:
        return self.word_discounts[3] if self.pairs else 1.0


def _word_file(hashes: np.ndarray, files: int) -> np.ndarray:
    """Files hold equal ranges of the hash, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(files) >> np.uint64(32)).astype(np.int64)


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)


def _discounted(count: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.maximum(count - np.asarray((0.0, *discounts[:3]))[np.minimum(count, 3)], 0)


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts for counts 1, 2 and 3 or more from how many entries have counts 1 to 4."""
    n = [max(x, 1) for x in n]
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.95 * k) for k in (1, 2, 3))


def fit_language_model(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count the words and word pairs of all ``docs`` and store the model in the shared folder.

    Null texts count as empty.  Every row counts, repeated ones included.  An
    empty table gives a model in which every word is unknown.
    """
    folder = scratch_path(docs.sparkSession, f"language-model-{uuid.uuid4().hex}")
    texts = docs.select(F.col(text_column).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, "text", 4 * tx.MAX_CHUNK_BYTES):
                word, n = np.unique(tokens_of(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    counted = texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words_path = f"{folder}/counted"
    counted.write.parquet(words_path)
    counted = docs.sparkSession.read.schema("word long, n long").parquet(words_path)
    words, tokens = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    word_files = 1 + words // WORDS_PER_FILE

    def store_words(key: tuple, table: pa.Table) -> pa.Table:
        hashes = np.asarray(table["word"].combine_chunks()).view(np.uint64)
        order = np.argsort(hashes)
        write_array(f"{folder}/words-{key[0].as_py()}", hashes[order])
        write_array(f"{folder}/counts-{key[0].as_py()}", np.asarray(table["n"].combine_chunks())[order])
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "size": pa.array([len(order)], pa.int64())})

    part = F.expr(f"shiftrightunsigned(shiftrightunsigned(word, 32) * {word_files}L, 32)")
    sizes = dict(map(tuple, counted.withColumn("part", part).groupBy("part").applyInArrow(store_words, "part long, size long").collect()))
    first_ids = np.concatenate(([0], np.cumsum([sizes.get(i, 0) for i in range(word_files)])))[:-1]
    model = LanguageModel(folder, tokens, words, word_files, tuple(map(int, first_ids)), max(MIN_PAIR_FILES, tokens // TOKENS_PER_PAIR_FILE))
    if not words:
        return LanguageModel(**{**model.__dict__, "pair_discounts": (0.0,) * 3, "word_discounts": (0.0,) * 4})
    return _with_pairs(model, texts)


def _with_pairs(model: LanguageModel, texts: DataFrame) -> LanguageModel:
    """The model with stored pair counts and, per word, what they say about it."""
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, "text", 4 * tx.MAX_CHUNK_BYTES):
                tokens, bounds = tokens_of(part.column("text"))
                distinct, at = np.unique(tokens, return_inverse=True)
                ids, counts = model.known(distinct)
                before = np.empty_like(at)
                before[1:] = at[:-1]
                before[bounds[:-1]] = np.searchsorted(distinct, END)
                pair, n = np.unique(before * len(distinct) + at, return_counts=True)
                first, second = pair // len(distinct), pair % len(distinct)
                key = _pair_key(ids[first], ids[second])
                yield _split(model.pair_file(ids[first], ids[second], counts[first]), [key.view(np.int64), n.astype(np.int32)])

    def store_pairs(key: tuple, table: pa.Table) -> pa.Table:
        pairs, n = added_up(_joined(table, "c0").view(np.uint64), _joined(table, "c1").astype(np.int64))
        write_array(f"{model.folder}/pairs-{key[0].as_py()}", pairs)
        write_array(f"{model.folder}/pair-counts-{key[0].as_py()}", n.astype(np.uint32))
        first, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        one = np.ones(len(n), np.int64)
        none = np.zeros(len(n), np.int64)
        word, *facts = added_up(np.concatenate((first, second)), *(np.concatenate(x) for x in (
            (n == 1, none), (n == 2, none), (n > 2, none), (none, one), (n == 3, none), (n == 4, none))))
        return pa.Table.from_batches([_split(word // WORDS_PER_FILE, [word, *(f.astype(np.int32) for f in facts)])])

    def store_facts(key: tuple, table: pa.Table) -> pa.Table:
        word, *facts = added_up(_joined(table, "c0"), *(_joined(table, f"c{i}").astype(np.int64) for i in range(1, 7)))
        dense = np.zeros((WORDS_PER_FILE, 4), np.int64)
        dense[word % WORDS_PER_FILE] = np.stack(facts[:4], axis=1)
        write_array(f"{model.folder}/facts-{key[0].as_py()}", dense)
        before = np.bincount(np.minimum(facts[3], 5), minlength=6)
        row = [facts[0].sum(), facts[1].sum(), facts[4].sum(), facts[5].sum(), *before[1:5], facts[3].sum(), before[3:].sum()]
        return pa.table({"totals": pa.array([[int(x) for x in row]], pa.list_(pa.int64()))})

    lists = ", ".join(f"c{i} array<int>" for i in range(1, 7))
    by_file = texts.mapInArrow(count_pairs, "part int, c0 array<long>, c1 array<int>").groupBy("part").applyInArrow(store_pairs, f"part int, c0 array<long>, {lists}")
    rows = by_file.groupBy("part").applyInArrow(store_facts, "totals array<long>").collect()
    total = np.sum([r.totals for r in rows], axis=0).tolist()
    word_discounts = _discounts(total[4:8])
    rest = float(np.dot(word_discounts, (total[4], total[5], total[9])))
    return LanguageModel(**{**model.__dict__, "pairs": total[8], "pair_discounts": _discounts(total[:4]), "word_discounts": (*word_discounts, rest)})


def language_scores(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the model's log10 probability of the text with its end,
    ``base_score`` that of add-one word frequencies.  Null texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, "_text", 4 * tx.MAX_CHUNK_BYTES):
                found = model.score(part.column("_text"))
                yield pa.RecordBatch.from_arrays([part.column("_id"), *map(pa.array, found.values())], ["_id", *found])

    source = docs.select(docs[id_column].alias("_id"), docs[text_column].alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    scored = source.mapInArrow(run, f"_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))).withColumnRenamed("_id", id_column)
