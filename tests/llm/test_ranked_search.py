"""Ranked search against plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from touchline.llm import jobs, ranked_search
from touchline.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, k=10):
    """Plain version over (id, text) rows."""
    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    total, length = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            long_ = 100 - 90 + 90 * sum(bag.values()) * total // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * long_))
                        for t in set(terms(text)) if t in bag)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def texts(n, seed):
    """Words with very uneven frequencies, some texts equal."""
    rng = random.Random(seed)
    found = [" ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randrange(1, 60))) for _ in range(n)]
    return [rng.choice(found[:20]) if rng.random() < 0.2 else t for t in found]


ODD = [None, "", "...", "É w1, W1!w2\x7fw3_w3", "w9 " * 40_000, "w2-w3"]


def frames(spark, docs, items):
    return (spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, id string, score int"),
            spark.createDataFrame([(i, t, "x", 1) for i, t in items], "item_id bigint, text string, item string, rank int"))


@pytest.mark.parametrize("documents, block, item_bytes", [(16_384, 256, 1 << 20), (50, 8, 1 << 20), (100, 16, 500)])
def test_ranks_match_plain_python(spark, monkeypatch, documents, block, item_bytes):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCUMENTS", documents)
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    docs = list(enumerate([*texts(600, 1), *ODD])) + [(None, "w1 w2")]
    items = list(enumerate([*texts(25, 2), *ODD[:4], "unknown words only"]))
    assert sorted(map(tuple, ranked_documents(*frames(spark, docs, items), block=block).collect())) == ranked(docs, items)


def test_empty_tables_give_no_ranks(spark):
    assert ranked_documents(*frames(spark, [], [(1, "a")])).collect() == []
    assert ranked_documents(*frames(spark, [(1, "a")], [])).collect() == []
    assert ranked_documents(*frames(spark, [(1, None)], [(1, "a")])).collect() == []


def test_pair_bounds_skip_documents(spark):
    """With the joint peaks of pairs fewer documents are looked at than with the sums of both terms' peaks."""
    docs, items = frames(spark, list(enumerate(texts(4000, 3))), list(enumerate(texts(40, 4))))
    searches = {}
    for row in ranked_search.item_terms(items).collect():
        searches.setdefault(row.item, []).append(row.term)
    searches = {i: np.array(t, np.int64) for i, t in searches.items()}
    index = ranked_search.build_index(docs, list(searches.values()), block=64)
    segments = [ranked_search._Segment(r.asDict(), 64) for r in spark.read.parquet(f"{index.folder}/index").collect()]
    number = {(a, b): i for i, (a, b) in enumerate(index.pairs.tolist())}
    seen = {True: 0, False: 0}
    for found in searches.values():
        terms = np.searchsorted(index.terms, found.view(np.uint64))
        pairs = {p: number[p] for p in map(tuple, ranked_search._paired(terms, index.rarity).tolist())}
        for paired in seen:
            best = ranked_search._Best(10)
            seen[paired] += sum(ranked_search.search_segment(s, terms.tolist(), pairs if paired else {}, best) for s in segments)
    assert seen[True] < 0.95 * seen[False] < 0.95 * 40 * 4000


def test_ranked_search_job(spark, tmp_path):
    docs, items = list(enumerate(texts(80, 5))), list(enumerate(texts(4, 6)))
    for name, frame in zip(("documents", "benchmark"), frames(spark, docs, items)):
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.ranked_search(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(docs, items)
