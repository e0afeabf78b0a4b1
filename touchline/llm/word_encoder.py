"""Token ids of whole texts from the ids of their words.

Texts repeat most of their words, so each word is encoded once per worker and
its ids are looked up afterwards.  The ids are the same as for the whole text if
no token ever spans the cuts between words.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from touchline.llm import texts as tx

#: A worker that knows more words starts anew, which bounds its memory.
MAX_WORDS = 2_000_000


_BYTES = np.arange(256)
_LETTER = ((_BYTES | 0x20) >= 97) & ((_BYTES | 0x20) <= 122) & (_BYTES < 128)
_KEPT = np.isin(_BYTES, np.frombuffer(b"'|", np.uint8))  # contractions and special tokens stay whole
#: White space 0, ASCII letters 2, ASCII punctuation 3, all else 1.
_CLASS = np.select([tx.WHITE, _LETTER, (_BYTES > 32) & (_BYTES < 127) & ~((_BYTES >= 48) & (_BYTES <= 57)) & ~_KEPT], [0, 2, 3], 1).astype(np.uint8)


def word_parts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges without white space, also cut where ASCII letters meet punctuation."""
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = _CLASS[data]
    cut = kind[1:] * kind[:-1] == 6
    return np.flatnonzero((kind[1:] > 0) & (cut | (kind[:-1] == 0))), np.flatnonzero((kind[:-1] > 0) & (cut | (kind[1:] == 0)))


class WordMemory:
    """Ids of the words met so far, in arrays sorted by word hash.

    ``encode`` takes all bytes and the ranges of new words and returns their
    ids, one after the other, and how many each word has.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.words, words)
        known = place < len(self.words)
        known[known] = self.words[place[known]] == words[known]
        return place, known

    def ids_of(self, t: tx.Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in order, the number of ids of each word, and each text's first word."""
        distinct, first, at = np.unique(t.hashes(start, end), return_index=True, return_inverse=True)
        place, known = self._known(distinct)
        if not known.all():
            if len(self.words) + (~known).sum() > MAX_WORDS:
                self._forget()
                known[:] = False
            new = np.flatnonzero(~known)
            ids, sizes = self.encode(t.bytes, start[first[new]], end[first[new]])
            at_new = np.searchsorted(self.words, distinct[new])
            starts = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, ids])
            self.words, self.starts, self.sizes = (np.insert(a, at_new, b) for a, b in (
                (self.words, distinct[new]), (self.starts, starts), (self.sizes, sizes)))
            place, _ = self._known(distinct)
        starts, sizes = self.starts[place][at], self.sizes[place][at]
        shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return self.ids[shift + np.arange(len(shift))], sizes, t.firsts(start)


class WordEncoder:
    """A tokenizer that drops white space and splits on it and between letters and punctuation."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memory = WordMemory(self._encode)

    def _encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter((i for x in found for i in x), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and each text's bounds; null counts as empty."""
        t = tx.Texts(column)
        found, sizes, firsts = self.memory.ids_of(t, *word_parts(t.bytes))
        per_text = tx.sums_between(sizes, firsts)
        bounds = np.concatenate(([0], np.cumsum(per_text + 1)))
        ids = np.full(bounds[-1], end_id, np.uint32)
        ids[np.arange(len(found)) + np.repeat(np.arange(t.count), per_text)] = found
        return ids, bounds


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(path)
