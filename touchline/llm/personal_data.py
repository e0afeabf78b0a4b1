"""Personal data by fixed patterns and a skip-chain conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card numbers and
phone numbers.  The random field labels the other words that hold a digit or
an at sign.  Its potentials come from a word's form and neighbouring words,
from the label of the next such word, and from skip links to the first number
of the document with nearly the same digits, however they are grouped; so any
two such numbers are two links apart.  Loopy belief propagation runs on the
graphs of all documents of a batch at once, until no message changes.
What the patterns found, and any other writing of the same number, is given
evidence; only what the patterns found teaches the weights, and only confident
labels add spans.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import texts as tx

KINDS = ("email", "ip", "card", "phone")
#: Texts that the weights are learned from, at most about so many (chosen by a hash of the text).
MAX_TRAINING_TEXTS = 50_000
FEATURES = 1 << 14
CONFIDENCE = 0.95
#: Largest change of a message that counts as none, and rounds after which changes are halved, again and again, so that messages that swing settle.
SETTLED = 1e-3
SWING_ROUNDS = 100
#: Final digits that make two numbers alike, and digits of a number that is complete without what follows.
ALIKE_DIGITS = 7
COMPLETE_DIGITS = 10

_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARKED = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_DIGIT_RUN = re.compile(r"[0-9]++(?:[\s()./\u2010-\u2015-]*+[0-9]++)*+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAIL_NAME:
            start -= 1
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and then position; matches that fail their check are dropped."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def digit_runs(text: str, start: int = 0, end: int | None = None) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Neighbouring digit groups with enough digits for a number: all their digits, and where each group ends in these and lies in the text."""
    for run in _DIGIT_RUN.finditer(text, start, len(text) if end is None else end):
        if run.end() - run.start() < ALIKE_DIGITS:
            continue
        parts = [m.span() for m in _DIGITS.finditer(text, run.start(), run.end())]
        digits = "".join(text[a:b] for a, b in parts)
        if len(digits) >= ALIKE_DIGITS:
            yield digits, [(size, a, b) for size, (a, b) in zip(accumulate(b - a for a, b in parts), parts)]


def repeated_spans(text: str, found: list[Span]) -> list[Span]:
    """Other writings of the phone and card numbers in ``found``: grouped otherwise, or a phone number without its first digits.

    A short form counts only where no other digits lead up to it; these would make it another number.
    """
    known: dict[str, list[tuple[str, str]]] = {}
    for kind, a, b in found:
        if kind not in ("phone", "card"):
            continue
        numbers = {_NOT_DIGIT.sub("", text[a:b])}
        if kind == "phone":
            numbers.add(_NOT_DIGIT.sub("", text[a:b].replace("(0)", "")))
            # a pattern may have taken in a number that follows
            numbers |= {digits[:size] for digits, groups in digit_runs(text, a, b) for size, *_ in groups if size >= COMPLETE_DIGITS}
        for number in numbers:
            known.setdefault(number[-ALIKE_DIGITS:], []).append((number, kind))
    if not known:
        return []
    taken = sorted((a, b) for _, a, b in found)
    reach = list(np.maximum.accumulate([b for _, b in taken]))
    spans: list[Span] = []
    for digits, groups in digit_runs(text):
        done = free = 0
        for last, (size, _, end) in enumerate(groups):
            best = None
            for number, kind in known.get(digits[max(size - ALIKE_DIGITS, 0):size], ()):
                for first in range(last, -1, -1):
                    own = digits[groups[first - 1][0] if first else 0:size].lstrip("0")
                    if not number.endswith(own):
                        break
                    whole = own == number or kind == "phone" and len(own) >= (ALIKE_DIGITS if first == free else COMPLETE_DIGITS)
                    if whole and (best is None or first < best[0]):
                        best = first, kind
            if best is None:
                continue
            start = groups[best[0]][1]
            if start > 0 and text[start - 1] == "(" and ")" in text[start:end]:
                start -= 1
            before = bisect_right(taken, (end - 1, len(text))) - 1
            if start >= done and (before < 0 or reach[before] <= start):
                spans.append((best[1], start, end))
                done, free = end, last + 1
    return spans


def _form(word: str) -> str:
    """Digits as 9, runs of letters as a, everything else as it is."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word[:40]))


class Mentions:
    """Words with a digit or at sign of many texts, their features, labels and links."""

    def __init__(self) -> None:
        self.text: list[int] = []
        self.span: list[tuple[int, int]] = []
        self.label: list[int] = []
        self.repeat: list[bool] = []
        self.features: list[tuple[int, int, int, int]] = []
        self.next: list[tuple[int, int]] = []
        self.skip: list[tuple[int, int]] = []

    def add(self, number: int, text: str, spans: list[Span], repeats: list[Span]) -> None:
        """Add a text, given what the patterns found in it and other writings of that."""
        covered = sorted((a, b, KINDS.index(k) + 1, again) for part, again in ((spans, False), (repeats, True)) for k, a, b in part)
        base = len(self.text)
        addresses: dict[str, int] = {}
        before, previous_word, at = -1, "", 0
        words = [m.span() for m in _WORD.finditer(text)]
        for i, (a, b) in enumerate(words):
            word = text[a:b]
            if not _MARKED.search(word):
                before, previous_word = -1, word
                continue
            node = len(self.text)
            while at < len(covered) and covered[at][1] <= a:
                at += 1
            label, again = next(((k, r) for s, e, k, r in covered[at:at + 8] if s < b and e > a), (0, False))
            after = text[slice(*words[i + 1])] if i + 1 < len(words) else ""
            form = _form(word)
            parts = (form, "core " + form.strip(".,;:!?\"'()[]|*$%&#"), "after " + previous_word.lower()[-12:], "before " + after.lower()[:12])
            self.text.append(number)
            self.span.append((a, b))
            self.label.append(label)
            self.repeat.append(again)
            self.features.append(tuple(zlib.crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts))
            if before >= 0:
                self.next.append((before, node))
            if "@" in word:
                other = addresses.setdefault(word.lower(), node)
                if other not in (node, before):
                    self.skip.append((other, node))
            before, previous_word = node, word
        self._link_numbers(base, text)

    def _link_numbers(self, base: int, text: str) -> None:
        """Link each word of a number to the first number that ends in the same digits; a word has one link at most."""
        ends = [b for _, b in self.span[base:]]
        chained, linked = set(self.next[-len(ends):]), {b for _, b in self.skip[-len(ends):]}
        numbers: dict[str, int] = {}
        for digits, groups in digit_runs(text):
            first = 0
            for size, start, _ in groups:
                if size < ALIKE_DIGITS:
                    continue
                while groups[first][0] <= size - ALIKE_DIGITS:
                    first += 1
                low, high = (base + bisect_right(ends, a) for a in (groups[first][1], start))
                other = numbers.setdefault(digits[size - ALIKE_DIGITS:size], high)
                for node in range(low, high + 1) if other < low else ():
                    if node not in linked and (other, node) not in chained:
                        self.skip.append((other, node))
                        linked.add(node)


@dataclass(frozen=True)
class RandomField:
    """Potentials of labels by feature, of neighbouring labels, and of linked labels."""

    unary: np.ndarray
    chain: np.ndarray
    link: np.ndarray

    def marginals(self, m: Mentions) -> np.ndarray:
        """Label probabilities of every mention; pattern labels are given."""
        own = self.unary[np.array(m.features, np.int64).reshape(-1, 4)].sum(axis=1)
        label = np.array(m.label)
        own[label > 0] = -1e3
        own[label > 0, label[label > 0]] = 0
        chain, skip = np.array(m.next, np.int64).reshape(-1, 2), np.array(m.skip, np.int64).reshape(-1, 2)
        source = np.concatenate((chain[:, 0], chain[:, 1], skip[:, 0], skip[:, 1]))
        target = np.concatenate((chain[:, 1], chain[:, 0], skip[:, 1], skip[:, 0]))
        factor = np.concatenate([np.broadcast_to(f, (n, *f.shape)) for f, n in (
            (self.chain, len(chain)), (self.chain.T, len(chain)), (self.link, len(skip)), (self.link, len(skip)))])
        n, k = len(chain), len(skip)
        back = np.concatenate((np.arange(n, 2 * n), np.arange(n), np.arange(2 * n + k, 2 * n + 2 * k), np.arange(2 * n, 2 * n + k)))
        message = np.zeros((len(source), own.shape[1]))
        active, rounds = np.arange(len(source)), 0
        text = np.array(m.text)[source]
        while len(active):
            belief = own.copy()
            np.add.at(belief, target[active], message[active])
            new = np.logaddexp.reduce((belief[source[active]] - message[back[active]])[:, :, None] + factor[active], axis=1)
            new -= new.max(axis=1, keepdims=True)
            change = (new - message[active]) * 0.5 ** (rounds // SWING_ROUNDS)
            message[active] += change
            moving = np.unique(text[active[np.abs(change).max(axis=1) > SETTLED]])
            active, rounds = active[np.isin(text[active], moving)], rounds + 1
        np.add.at(own, target, message)
        own = np.exp(own - own.max(axis=1, keepdims=True))
        return own / own.sum(axis=1, keepdims=True)


def fit_random_field(features: np.ndarray, label: np.ndarray, repeat: np.ndarray, chain: np.ndarray, skip: np.ndarray,
                     steps: int = 150, rate: float = 0.1, penalty: float = 1e-4) -> RandomField:
    """Fit all potentials by pseudo-likelihood: each label given its neighbours' labels.

    Words of a ``repeat`` count as neighbours only: they are known from the
    number they repeat, so their own form proves nothing.
    """
    labels = len(KINDS) + 1
    theta = [np.zeros((FEATURES, labels)), np.zeros((labels, labels)), np.zeros((labels, labels))]
    moments = [(np.zeros_like(t), np.zeros_like(t)) for t in theta]
    truth = np.eye(labels)[label]
    for step in range(1, steps + 1 if len(label) else 1):
        unary, pair, link = theta
        score = unary[features].sum(axis=1)
        np.add.at(score, chain[:, 0], pair.T[label[chain[:, 1]]])
        np.add.at(score, chain[:, 1], pair[label[chain[:, 0]]])
        np.add.at(score, skip[:, 0], link[label[skip[:, 1]]])
        np.add.at(score, skip[:, 1], link[label[skip[:, 0]]])
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - truth) / len(label)
        error[repeat] = 0
        slopes = [np.zeros_like(t) for t in theta]
        for column in features.T:
            np.add.at(slopes[0], column, error)
        np.add.at(slopes[1].T, label[chain[:, 1]], error[chain[:, 0]])
        np.add.at(slopes[1], label[chain[:, 0]], error[chain[:, 1]])
        for a, b in ((0, 1), (1, 0)):
            np.add.at(slopes[2], label[skip[:, b]], error[skip[:, a]])
        slopes[2] = (slopes[2] + slopes[2].T) / 2
        for t, g, (first, second) in zip(theta, slopes, moments):
            g += penalty * t
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            t -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return RandomField(*(t.astype(np.float32) for t in theta))


def _marked(column: pa.Array) -> np.ndarray:
    """Positions of the texts that hold a digit or an at sign."""
    return np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False).to_numpy(zero_copy_only=False))


def learn_personal_data(docs: DataFrame, text_column: str = "text", max_texts: int = MAX_TRAINING_TEXTS) -> RandomField:
    """Learn the field from at most about ``max_texts`` texts, labelled by the patterns."""
    texts = docs.select(F.col(text_column).alias("text"))
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_texts / max(texts.count(), 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            m = Mentions()
            for i in _marked(column).tolist():
                text = column[i].as_py()
                spans = pattern_spans(text)
                m.add(i, text, spans, repeated_spans(text, spans))
            before = dict((b, a) for a, b in m.next)
            linked = dict((b, a) for a, b in m.skip)
            yield pa.RecordBatch.from_arrays([
                pa.array(m.features, pa.list_(pa.int32())), pa.array(m.label, pa.int32()), pa.array(m.repeat, pa.bool_()),
                pa.array([i - before.get(i, i) for i in range(len(m.text))], pa.int32()),
                pa.array([i - linked.get(i, i) for i in range(len(m.text))], pa.int32())], ["features", "label", "repeat", "before", "linked"])

    rows = texts.where(part).mapInArrow(run, "features array<int>, label int, repeat boolean, before int, linked int").toArrow().combine_chunks()
    features = np.asarray(pc.list_flatten(rows["features"])).reshape(-1, 4)
    links = []
    for name in ("before", "linked"):
        step = np.asarray(rows[name])
        own = np.flatnonzero(step)
        links.append(np.stack((own - step[own], own), axis=1))
    return fit_random_field(features, np.asarray(rows["label"]), np.asarray(rows["repeat"], bool), *links)


def _added(m: Mentions, field: RandomField, texts: dict[int, str]) -> dict[int, list[Span]]:
    """Confident spans that the patterns did not find; neighbouring words of one kind are one span."""
    found: dict[int, list[Span]] = {}
    if not m.text:
        return found
    chance = field.marginals(m)
    best = chance.argmax(axis=1)
    following = {b: a for a, b in m.next}
    sure = (best > 0) & (chance.max(axis=1) >= CONFIDENCE) & (np.array(m.label) == 0)
    for i in np.flatnonzero(sure).tolist():
        word = texts[m.text[i]][slice(*m.span[i])]
        left = len(word) - len(word.lstrip(".,;:!?\"'[]|*$%&#<>"))
        start, end = m.span[i][0] + left, m.span[i][0] + len(word.rstrip(".,;:!?\"'[]|*$%&#<>"))
        own, kind, before = found.setdefault(m.text[i], []), KINDS[best[i] - 1], following.get(i, -1)
        if own and before >= 0 and sure[before] and own[-1][0] == kind:
            start = own.pop()[1]
        if start < end:
            own.append((kind, start, end))
    return found


def spans_of(column: pa.Array, field: RandomField) -> dict[int, tuple[list[Span], list[Span]]]:
    """Pattern spans and added spans of the texts that have any, by position."""
    m, texts, base, repeats = Mentions(), {}, {}, {}
    for i in _marked(column).tolist():
        texts[i] = column[i].as_py()
        base[i] = pattern_spans(texts[i])
        repeats[i] = repeated_spans(texts[i], base[i])
        m.add(i, texts[i], base[i], repeats[i])
    added = _added(m, field, texts)
    for i, spans in repeats.items():
        if spans:
            added[i] = sorted(spans + added.get(i, []), key=lambda s: s[1])
    return {i: (spans, added.get(i, [])) for i, spans in base.items() if spans or i in added}


def personal_data(docs: DataFrame, field: RandomField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``found`` and ``added`` spans (kind, start, end in code points, end exclusive).

    ``found`` holds what the patterns match, by kind and position; ``added``
    other writings of these numbers and what the random field labels besides.  Null and empty texts have none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, "_text"):
                spans = spans_of(part.column("_text"), field)
                lists = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans.get(i, ((), ()))[n]] for i in range(part.num_rows)], pa.list_(span)) for n in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("_id"), *lists], ["_id", "found", "added"])

    source = docs.select(docs[id_column].alias("_id"), docs[text_column].alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: int, end: int>>"
    return source.mapInArrow(run, f"_id {kind}, found {spans}, added {spans}").withColumnRenamed("_id", id_column)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_personal_data(docs: DataFrame, field: RandomField, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with personal data in the text replaced by its kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, text_column):
                column = part.column(text_column)
                if spans := spans_of(column, field):
                    where = np.zeros(part.num_rows, bool)
                    where[sorted(spans)] = True
                    new = pa.array([redact(column[i].as_py(), sum(spans[i], [])) for i in sorted(spans)], column.type)
                    part = part.set_column(part.schema.get_field_index(text_column), text_column, pc.replace_with_mask(column, pa.array(where), new))
                yield part

    return docs.mapInArrow(run, docs.schema)
