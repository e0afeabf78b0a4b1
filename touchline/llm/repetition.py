"""Quality rules from repetition coverage.

For several sequence lengths, every run of that many words is hashed and the
share of a text's word characters that lie inside runs seen earlier in the
text is measured; so is the share inside repeated lines.  A text that exceeds the limit of any
measure is repetitive.  Longer repeated runs are tolerated less, and one
heading that a short text shows twice stays below every limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm import texts as tx

#: Largest share of word characters inside repeated runs of so many words.
SEQUENCE_LIMITS = {5: 0.20, 7: 0.18, 10: 0.15}
#: Largest share of word characters inside lines equal to an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

MEASURES = pa.schema([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("sequence_coverage", pa.list_(pa.float64())), ("line_coverage", pa.float64()), ("repetitive", pa.bool_()),
])
_MEASURE_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, sequence_coverage array<double>, line_coverage double, repetitive boolean")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = twice[np.concatenate(([True], twice[1:] != twice[:-1]))]
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return twice[at] == keys


def _covered(words: np.ndarray, owner: np.ndarray, firsts: np.ndarray, n: int, first_too: bool = False) -> np.ndarray:
    """Which words lie in a run of ``n`` words equal to an earlier run of their text, or with ``first_too`` to any other."""
    runs = tx.sequence_hashes(words, n)
    whole = np.flatnonzero(tx.within(firsts, len(words), n))
    salt = tx.mix(owner[whole].astype(np.uint64) + np.uint64(1))
    keys = runs[whole] ^ salt
    found = np.flatnonzero(_repeated(keys))
    if not first_too:
        found = np.delete(found, np.unique(keys[found], return_index=True)[1])
    again = whole[found]
    change = np.zeros(len(words) + 1, np.int32)
    change[again] += 1
    change[again + n] -= 1
    return np.cumsum(change[:-1]) > 0


def measure(column: pa.Array, limits: dict[int, float] = SEQUENCE_LIMITS, line_limit: float = LINE_LIMIT) -> pa.Table:
    """Counts and repetition coverage of each text; null counts as a text without words."""
    t = tx.Texts(column)
    start, end = t.ranges()
    firsts = t.firsts(start)
    owner = tx.owners(firsts)
    words = t.hashes(start, end)
    characters = np.zeros(len(t.bytes) + 1, np.int64)
    np.cumsum((t.bytes & 0xC0) != 0x80, out=characters[1:])
    size = characters[end] - characters[start]
    n_words = np.diff(firsts)
    word_chars = tx.sums_between(size, firsts)
    share = 1.0 / np.maximum(word_chars, 1)

    line_start, line_end = t.lines()
    before = np.searchsorted(start, line_start), np.searchsorted(start, line_end)
    filled = np.flatnonzero(before[1] > before[0])
    line_start, line_end, low, high = line_start[filled], line_end[filled], before[0][filled], before[1][filled]
    line_owner = owner[low] if len(low) else np.zeros(0, np.int64)
    keys = t.hashes(line_start, line_end) ^ tx.mix(line_owner.astype(np.uint64) + np.uint64(1))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    sizes = np.concatenate(([0], np.cumsum(size)))
    n_dup_lines = np.bincount(line_owner[later], minlength=t.count)
    line_coverage = np.bincount(line_owner[later], (sizes[high] - sizes[low])[later], minlength=t.count) * share

    n_repeat_words = tx.sums_between(_covered(words, owner, firsts, 3, first_too=True), firsts)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)
    coverage = np.empty((t.count, len(limits)))
    for i, n in enumerate(limits):
        coverage[:, i] = tx.sums_between(size * _covered(words, owner, firsts, n), firsts) * share
    repetitive = (coverage > np.array(list(limits.values()))).any(axis=1) | (line_coverage > line_limit)
    lists = pa.ListArray.from_arrays(np.arange(t.count + 1, dtype=np.int32) * len(limits), coverage.ravel())
    columns = [n_words, word_chars, t.totals(_SYMBOL[t.bytes]), n_dup_lines, n_repeat_words, base_failed, lists, line_coverage, repetitive]
    return pa.Table.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=MEASURES)


def repetition(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Repetition measures of every text, one row per input row.

    Returns the id column and the columns of :data:`MEASURES`; other input
    columns are not read, so they cannot clash.  ``sequence_coverage`` follows
    the lengths of :data:`SEQUENCE_LIMITS`.  Null and empty texts have no
    words, fail the basic rules and are not repetitive.  Rows are independent:
    repeated rows and equal ids each keep their own result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, "_text"):
                found = measure(part.column("_text"))
                yield from found.add_column(0, "_id", part.column("_id")).to_batches()

    source = docs.select(docs[id_column].alias("_id"), docs[text_column].alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    return source.mapInArrow(run, f"_id {kind}, {_MEASURE_DDL}").withColumnRenamed("_id", id_column)


def without_repetition(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the basic rules and is not repetitive, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, text_column):
                found = measure(part.column(text_column))
                drop = np.asarray(found["base_failed"]) | np.asarray(found["repetitive"])
                yield part.filter(pa.array(~drop))

    return docs.mapInArrow(run, docs.schema)
