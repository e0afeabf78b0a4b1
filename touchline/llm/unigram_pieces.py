"""Encode and decode texts with a unigram piece vocabulary.

The pieces lie in a double-array trie over their bytes.  The best segmentation
maximises the sum of the pieces' log scores (Viterbi); a character without a
piece becomes its bytes.  White space is part of the pieces: a space marker
stands for it, also before the first word, so decoding is joining.

Cuts between two bytes that no piece holds in a row cannot be crossed, so a
text's best segmentation is that of the parts between such cuts.  Each part is
segmented once per worker, many parts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm import texts as tx
from touchline.llm.word_encoder import WordMemory

MARKER = "▁"
#: How far below the lowest score a character without a piece lies.
UNKNOWN_PENALTY = 10.0
_MAX_CELLS = 1 << 21


@dataclass(frozen=True)
class PieceVocabulary:
    """Piece bytes (marker as a space), log scores, and the double-array trie over them."""

    pieces: tuple[bytes, ...]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    spans: np.ndarray

    @property
    def unknown_score(self) -> np.float32:
        return np.float32(self.scores[self.value[self.value >= 0]].min() - UNKNOWN_PENALTY)


def double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Base, check and value arrays: child ``base[n] + byte`` of node ``n`` exists if its check is ``n``."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for i, key in enumerate(keys):
        node = 0
        for byte in key:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = i
    size = 6 * len(children) + 1024
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    waiting, free, crowded = [(0, 0)], 1, 1
    while waiting:
        node, slot = waiting.pop()
        value[slot] = ends[node]
        if not (below := children[node]):
            continue
        low = min(below)
        if len(below) == 1:  # fits the first free slot
            free = used.find(0, max(free, low + 1))
            place = free - low
        else:  # looks on from where the last such node found room
            place = crowded
            while any(used[place + b] for b in below):
                place += 1
            crowded = max(crowded, place - 64)
        base[slot] = place
        for byte, child in below.items():
            used[place + byte] = 1
            check[place + byte] = slot
            waiting.append((child, place + byte))
    length = used.rfind(1) + 257
    base, check, value = base[:length], check[:length], value[:length]
    return base, check, value


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceVocabulary:
    """Read a piece model file.

    Unigram models give log scores.  Merge models give whole negative ranks, which
    Zipf's law turns into log probabilities: the r-th piece is used about 1/r
    as often as the first.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    count = model.vocab_size()
    byte_ids = np.full(256, model.unk_id(), np.int64)
    for byte in range(256):
        found = model.piece_to_id(f"<0x{byte:02X}>")
        byte_ids[byte] = found
    pieces = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace(MARKER, " ").encode() for i in range(count)]
    plain = [i for i in range(count) if pieces[i] and not model.is_byte(i)]
    scores = np.array([model.get_score(i) for i in range(count)], np.float64)
    if (scores[plain] == np.round(scores[plain])).all():
        scores = -np.log(1 - scores) - np.log(np.log(len(plain)) + np.euler_gamma)
    return piece_vocabulary(pieces, plain, scores, byte_ids)


def piece_vocabulary(pieces: list[bytes], plain: list[int], scores: np.ndarray, byte_ids: np.ndarray) -> PieceVocabulary:
    """Build the trie of the ``plain`` pieces and the table of byte pairs that some piece spans."""
    base, check, value = double_array([pieces[i] for i in plain])
    value[value >= 0] = np.array(plain)[value[value >= 0]]
    spans = np.zeros((256, 256), bool)
    spans[:, 0x80:0xC0] = True  # inside a character
    for i in plain:
        for a, b in zip(pieces[i], pieces[i][1:]):
            spans[a, b] = True
    return PieceVocabulary(tuple(pieces), np.asarray(scores, np.float32), byte_ids, base, check, value, spans)


def _character_sizes(lead: np.ndarray) -> np.ndarray:
    return 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)


def segment(v: PieceVocabulary, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best piece ids of each byte range, one after the other, and how many each range has."""
    order = np.argsort(end - start, kind="stable")
    found, sizes, owner = [], np.zeros(len(start), np.int64), []
    at = 0
    while at < len(order):
        longest = max(1, int((end - start)[order[min(at + 4096, len(order) - 1)]]))
        rows = order[at:at + max(1, min(4096 * 8, _MAX_CELLS // (longest + 1)))]
        at += len(rows)
        ids, count = _segment_block(v, data, start[rows], end[rows])
        sizes[rows] = count
        found.append(ids)
        owner.append(np.repeat(rows, count))
    if not found:
        return np.zeros(0, np.uint32), sizes
    back = np.argsort(np.concatenate(owner), kind="stable")
    return np.concatenate(found)[back].astype(np.uint32), sizes


def _segment_block(v: PieceVocabulary, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = end - start
    width = int(size.max()) + 1
    best = np.full((width, len(start)), -np.inf, np.float32)
    piece = np.full((width, len(start)), -1, np.int64)
    length = np.zeros((width, len(start)), np.int64)
    best[0] = 0

    def relax(rows: np.ndarray, target: int | np.ndarray, score: np.ndarray, ids: np.ndarray | int, step: int | np.ndarray) -> None:
        better = score > best[target, rows]
        target = target[better] if isinstance(target, np.ndarray) else target
        best[target, rows[better]] = score[better]
        piece[target, rows[better]] = ids[better] if isinstance(ids, np.ndarray) else ids
        length[target, rows[better]] = step[better] if isinstance(step, np.ndarray) else step

    for i in range(width - 1):
        open_rows = np.flatnonzero((size > i) & (best[i] > -np.inf))
        if not len(open_rows):
            continue
        character = _character_sizes(data[start[open_rows] + i])
        alone = np.zeros(len(start), bool)
        rows, node, step = open_rows, np.zeros(len(open_rows), np.int64), 0
        single = np.zeros(len(start), np.int64)
        single[open_rows] = character
        while len(rows):
            following = v.base[node] + data[start[rows] + i + step]
            ready = v.check[following] == node
            rows, node, step = rows[ready], following[ready].astype(np.int64), step + 1
            ids = v.value[node]
            hit = ids >= 0
            relax(rows[hit], i + step, best[i, rows[hit]] + v.scores[ids[hit]], ids[hit], step)
            alone[rows[hit & (single[rows] == step)]] = True
            more = size[rows] > i + step
            rows, node = rows[more], node[more]
        lost = ~alone[open_rows]
        rows, character = open_rows[lost], character[lost]
        relax(rows, i + character, best[i, rows] + v.unknown_score, -1, character)

    ids, owner, places = [], [], []
    rows, place = np.arange(len(start)), size.copy()
    while len(rows):
        own, step = piece[place, rows], length[place, rows]
        place = place - step
        known = own >= 0
        ids.append(own[known]), owner.append(rows[known]), places.append(place[known])
        for k in range(int(step[~known].max()) if (~known).any() else 0):
            part = ~known & (step > k)
            ids.append(v.byte_ids[data[start[rows[part]] + place[part] + k]])
            owner.append(rows[part]), places.append(place[part] + k)
        more = place > 0
        rows, place = rows[more], place[more]
    ids, owner, places = map(np.concatenate, (ids, owner, places))
    order = np.lexsort((places, owner))
    return ids[order], np.bincount(owner, minlength=len(start))


class PieceEncoder:
    """Encodes and decodes batches of texts, remembering parts it has met."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.memory = WordMemory(lambda data, start, end: segment(vocabulary, data, start, end))
        sizes = np.array([len(p) for p in vocabulary.pieces])
        self._size, self._start = sizes, np.cumsum(sizes) - sizes
        self._bytes = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and each text's bounds in them; null counts as empty."""
        column = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), MARKER, " ")
        marked = pc.if_else(pc.equal(column, ""), column, pc.binary_join_element_wise(pa.scalar(" ", column.type), column, pa.scalar("", column.type)))
        t = tx.Texts(marked)
        inside = np.ones(len(t.bytes), bool)
        inside[t.bounds[1:] - 1] = False
        cut = np.ones(len(t.bytes) + 1, bool)
        cut[1:-1] = ~self.vocabulary.spans[t.bytes[:-1], t.bytes[1:]]
        cut[t.bounds], cut[t.bounds[1:] - 1] = True, True
        start = np.flatnonzero(cut[:-1] & inside)
        end = np.flatnonzero(cut[1:] & inside) + 1
        ids, sizes, firsts = self.memory.ids_of(t, start, end)
        return ids, np.concatenate(([0], np.cumsum(tx.sums_between(sizes, firsts))))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of ids with bounds, without the space before the first word; control ids have no text."""
        sizes = self._size[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        shift = np.repeat(self._start[ids] - ends[:-1], sizes)
        data = self._bytes[shift + np.arange(len(shift))]
        at = ends[bounds]
        spaced = np.diff(at) > 0
        spaced[spaced] = data[at[:-1][spaced]] == 0x20
        data = np.delete(data, at[:-1][spaced])  # the space before the first word
        at[1:] -= np.cumsum(spaced)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a piece model file."""
    return PieceEncoder(load_pieces(path))


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``n_pieces``, ``ids`` and whether decoding them gives the text back (``round_trip``).

    ``model`` is a piece model file that every node can read.  Null and empty
    texts have no ids.  A text that holds the space marker itself is read as
    holding spaces, so it does not come back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for part in tx.chunks(batch, "_text"):
                ids, bounds = encoder.encode(part.column("_text"))
                same = pc.equal(encoder.decode(ids, bounds), pc.fill_null(part.column("_text"), "").cast(pa.large_binary()))
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(np.diff(bounds)), lists, same], ["_id", "n_pieces", "ids", "round_trip"])

    source = docs.select(docs[id_column].alias("_id"), docs[text_column].alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    return source.mapInArrow(run, f"_id {kind}, n_pieces long, ids array<int>, round_trip boolean").withColumnRenamed("_id", id_column)


def decode_pieces(encoded: DataFrame, model: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text of each list of ids; a null list gives an empty text.

    The text takes the place of a column that has its name already.
    """
    encoded = encoded.drop(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            column = batch.column(ids_column)
            bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0))))
            texts = encoder.decode(np.asarray(pc.list_flatten(column)), bounds)
            text = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
            yield batch.append_column(text_column, text)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(run, ", ".join([*fields, f"`{text_column}` string"]))
