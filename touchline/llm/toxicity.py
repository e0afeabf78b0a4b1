"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and word beginnings, so invented or inflected forms of an
insult share evidence.  Besides a weight, each term has a short vector; the
products of these vectors score pairs of terms, which catches texts whose
words are harmless one by one.  So terms are never chosen by what they say
about the label on their own: all that a few sample texts hold take part.  The
model is fitted on a bounded sample of labelled texts and applied to every text
where it lies.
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
from touchline.session import scratch_path

#: Labelled texts used for fitting, at most about so many (chosen by a hash of their id).
MAX_TRAINING_TEXTS = 10_000
#: Terms of the model: the most frequent ones of the sample that at least so many of its texts hold.
MAX_TERMS = 1 << 17
MIN_TEXTS = 8
TERM_BITS = 32
BEGINNINGS = (5, 6, 7, 8)
FACTORS = 4
#: Texts of a training step, and steps to take (8 to 60 rounds over the sample).
BATCH = 256
STEPS = 500
#: Chi-square against the label at which a term's own weight learns at half speed.
HALF_TRUST = 60.0


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text: owner, term and number of occurrences, ordered by owner."""
    t = tx.Texts(column, tx.LOWER_CASE)
    start, end = t.ranges(tx.NOT_ALPHANUMERIC)
    owner = tx.owners(t.firsts(start))
    keys, owners = [t.hashes(start, end)], [owner]
    for size in BEGINNINGS:
        longer = np.flatnonzero(end - start > size)
        keys.append(t.hashes(start[longer], start[longer] + size) ^ np.uint64(size))
        owners.append(owner[longer])
    term = np.concatenate(keys) >> np.uint64(64 - TERM_BITS)
    both = np.sort((np.concatenate(owners).astype(np.uint64) << np.uint64(TERM_BITS)) | term)
    first = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1]))[:len(both)])
    count = np.diff(np.append(first, len(both)))
    both = both[first].astype(np.int64)
    return both >> TERM_BITS, both & ((1 << TERM_BITS) - 1), count


@dataclass
class FactorizationMachine:
    """Weights of the sorted ``terms``; scores are probabilities of label 1."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, count: int, owner: np.ndarray, at: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Log-odds of ``count`` texts from their term positions and values."""
        linear = np.full(count, self.bias)
        linear += np.bincount(owner, self.weights[at] * value, count)
        for f in range(self.factors.shape[1]):
            part = self.factors[at, f] * value
            linear += 0.5 * (np.bincount(owner, part, count) ** 2 - np.bincount(owner, part * part, count))
        return linear

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; null counts as empty."""
        owner, term, occurrences = text_terms(column)
        if not len(self.terms):
            return np.full(len(column), 1 / (1 + np.exp(-self.bias)))
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term
        raw = self.raw(len(column), owner[known], at[known], term_value(occurrences[known]))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def term_value(occurrences: np.ndarray) -> np.ndarray:
    return 1 + np.log(occurrences)


def term_trust(size: int, label: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How freely each term's own weight may learn, from 0 to 1: the more, the more the label depends on the term."""
    expected = np.maximum(np.bincount(at, minlength=size) * label.mean(), 1e-9)
    association = (np.bincount(at, label[owner], size) - expected) ** 2 / expected
    return association / (association + HALF_TRUST)


def fit_machine(terms: np.ndarray, label: np.ndarray, owner: np.ndarray, at: np.ndarray, value: np.ndarray,
                trust: np.ndarray | None = None, rates: tuple[float, float] = (0.3, 0.02), penalties: tuple[float, float] = (1e-5, 1e-3),
                seed: int = 7) -> FactorizationMachine:
    """Fit on the logistic loss in small batches, with step sizes of their own for each term (Adagrad).

    ``rates`` and ``penalties`` are for weights and for vectors.  ``trust`` slows
    down the weights of single terms, so that chance does not build up over the many
    terms of a text; vectors know no such brake.
    """
    count, size, rng = len(label), len(terms), np.random.default_rng(seed)
    trust = (np.ones(size) if trust is None else trust).astype(np.float32)
    # One row for the weights, then one for each place of the vectors.
    theta = np.concatenate((np.zeros((1, size)), rng.normal(0, 0.01, (FACTORS, size)))).astype(np.float32)
    power = np.full_like(theta, 1e-3)
    rate, penalty = (np.array([own] + [pair] * FACTORS, np.float32)[:, None] for own, pair in (rates, penalties))
    bias = float(np.log((label.sum() + 1) / (count - label.sum() + 1)))

    place = rng.permutation(count).astype(np.int32)
    text = place[owner]
    order = np.argsort(text, kind="stable")
    text, at, value = text[order], at[order].astype(np.int32), value[order].astype(np.float32)
    del order
    label = label[np.argsort(place)]
    starts = np.arange(0, count, BATCH)
    bounds = np.searchsorted(text, np.append(starts, count))
    batches = []
    for first, low, high in zip(starts, bounds, bounds[1:]):
        names, at[low:high] = np.unique(at[low:high], return_inverse=True)
        text[low:high] -= first
        batches.append((label[first:first + BATCH], text[low:high], names, at[low:high], value[low:high]))
    for _ in range(int(np.clip(STEPS * BATCH // count, 8, 60))):
        for b in rng.permutation(len(batches)):
            goal, text, names, local, value = batches[b]
            part = theta[:, names]
            own = part[:, local] * value
            own[0] *= trust[names][local]
            total = np.stack([np.bincount(text, row, len(goal)) for row in own])
            pairs = 0.5 * ((total[1:] ** 2).sum(0) - np.bincount(text, (own[1:] ** 2).sum(0), len(goal)))
            error = 1 / (1 + np.exp(-np.clip(bias + total[0] + pairs, -30, 30))) - goal
            slope = error[text] * value
            gradient = np.stack([np.bincount(local, slope, len(names)) * trust[names]] + [
                np.bincount(local, slope * (total[f][text] - own[f]), len(names)) for f in range(1, FACTORS + 1)])
            gradient = gradient / len(goal) + penalty * part
            power[:, names] += gradient ** 2
            theta[:, names] = part - rate * gradient / np.sqrt(power[:, names])
            bias -= rates[0] * float(error.mean())
    return FactorizationMachine(terms, bias, (theta[0] * trust).astype(np.float64), np.ascontiguousarray(theta[1:].T, np.float64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id",
                 text_column: str = "text", max_texts: int = MAX_TRAINING_TEXTS) -> FactorizationMachine:
    """Fit on the labelled rows of ``docs``, at most about ``max_texts`` of them.

    ``labels`` holds the ids and a 0/1 label; rows without either are skipped.
    Only labels and the sample's frequent terms reach the driver.
    Without usable labels every text scores one half.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_texts / max(known.count(), 1)))
    sample = F.broadcast(known.where(part).groupBy("id").agg(F.max("label").alias("label")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tx.chunks(batch, "text"):
                owner, term, occurrences = text_terms(chunk.column("text"))
                bounds = pa.array(np.searchsorted(owner, np.arange(chunk.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    chunk.column("label"), pa.ListArray.from_arrays(bounds, pa.array(term)),
                    pa.ListArray.from_arrays(bounds, pa.array(occurrences.astype(np.int32)))], ["label", "terms", "occurrences"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(sample, "id").select("label", "text")
    spark = docs.sparkSession
    path = scratch_path(spark, f"toxicity-terms-{uuid.uuid4().hex}")
    texts.mapInArrow(run, "label int, terms array<long>, occurrences array<int>").write.parquet(path)
    stored = spark.read.schema("label int, terms array<long>, occurrences array<int>").parquet(path)

    total, positive = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < positive < total:
        return FactorizationMachine(np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, FACTORS)))
    frequent = (stored.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= MIN_TEXTS).orderBy(F.desc("n"), "term").limit(MAX_TERMS))
    terms = np.sort(np.asarray(frequent.select("term").toArrow()["term"]))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = np.repeat(np.arange(batch.num_rows), np.asarray(batch.column("terms").value_lengths()))
            term, occurrences = (np.asarray(batch.column(c).flatten()) for c in ("terms", "occurrences"))
            at = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
            keep = terms[at] == term if len(terms) else np.zeros(len(term), bool)
            bounds = pa.array(np.searchsorted(owner[keep], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("label"), pa.ListArray.from_arrays(bounds, pa.array(at[keep].astype(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(term_value(occurrences[keep]).astype(np.float32)))], ["label", "at", "value"])

    rows = stored.mapInArrow(select, "label int, at array<int>, value array<float>").toArrow()
    marks = np.asarray(rows["label"], np.float64)
    owner = np.repeat(np.arange(rows.num_rows, dtype=np.int32), np.asarray(pc.list_value_length(rows["at"])))
    at, value = (np.asarray(pc.list_flatten(rows[c])) for c in ("at", "value"))
    del rows
    return fit_machine(terms, marks, owner, at, value, term_trust(len(terms), marks, owner, at))


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns of the id and ``score``, one row per row of ``docs``; null and empty texts score by the bias alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, "_text"):
                yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(model.score(part.column("_text")))], ["_id", "score"])

    source = docs.select(docs[id_column].alias("_id"), docs[text_column].alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    return source.mapInArrow(run, f"_id {kind}, score double").withColumnRenamed("_id", id_column)


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, text_column):
                yield part.filter(pa.array(model.score(part.column(text_column)) < threshold))

    return docs.mapInArrow(run, docs.schema)
