"""The line index against plain Python, through inserts and deletes.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from touchline.llm import jobs, shared_lines
from touchline.llm.shared_lines import CuckooFilter, build_line_index, without_repeated_lines

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def cleaned(rows):
    """Plain version: (id, text, lines, dropped) for each (id, text)."""
    def key(line):
        return line.strip(WHITE).translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or i == min(holders[key(x)])]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def texts(n, seed):
    rng = random.Random(seed)
    common = ["All rights reserved", "  all RIGHTS reserved\t", "Ärger im Büro", "ärger im büro", "ten chars.", "nine char", "", "  "]
    return ["\n".join(rng.choice(common) if rng.random() < 0.5 else f"line {rng.randrange(60)} of some text"
                      for _ in range(rng.randrange(9))) for _ in range(n)]


ODD = [(3, None), (4, ""), (5, "\n"), (6, "\n\nAll rights reserved\n"), (6, "All rights reserved"), (None, "All rights reserved\nx"),
       (7, "word " * 60_000 + "\nAll rights reserved"), (8, " " * 30)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], "doc_id bigint, text string, id string, a int, lost string")


def result(docs, index):
    return sorted(map(tuple, without_repeated_lines(docs, index).collect()), key=repr)


def test_lines_match_plain_python(spark):
    rows = [*ODD, *zip(range(10, 90), texts(80, 1))]
    docs = frame(spark, rows)
    assert result(docs, build_line_index(docs)) == sorted(cleaned(rows), key=repr)
    assert result(frame(spark, rows[:0]), build_line_index(frame(spark, rows[:0]))) == []


@pytest.mark.parametrize("per_shard", [8, 1 << 20])
def test_deleting_documents_gives_their_lines_back(spark, monkeypatch, per_shard):
    monkeypatch.setattr(shared_lines, "LINES_PER_SHARD", per_shard)
    first, second = list(zip(range(40), texts(40, 2))), list(zip(range(40, 100), texts(60, 3)))
    index = build_line_index(frame(spark, first))
    both = index.insert(frame(spark, second))
    rows = first + second
    assert result(frame(spark, rows), both) == sorted(cleaned(rows), key=repr)
    gone = set(range(0, 70, 2))
    fewer = both.delete(spark.createDataFrame([(i,) for i in gone], "doc_id bigint"))
    left = [r for r in rows if r[0] not in gone]
    assert result(frame(spark, left), fewer) == sorted(cleaned(left), key=repr)
    again = fewer.insert(frame(spark, [r for r in rows if r[0] in gone]))
    assert result(frame(spark, rows), again) == sorted(cleaned(rows), key=repr)
    assert sorted(again.counts.collect()) == sorted(both.counts.collect())


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 1 << 63, (2, 30_000)).astype(np.uint64)
    a[:3], b[:3] = a[3], b[3]
    found = CuckooFilter.sized(len(a))
    assert found.add(a[:20_000], b[:20_000]) and found.holds(a[:20_000], b[:20_000]).all()
    assert found.holds(a[20_000:], b[20_000:]).mean() < 0.001
    found.remove(a[:10_000], b[:10_000])
    assert found.holds(a[10_000:20_000], b[10_000:20_000]).all() and found.holds(a[:10_000], b[:10_000]).mean() < 0.001
    found.remove(a[10_000:20_000], b[10_000:20_000])
    assert not found.table.any()


def test_filter_that_overflows_says_so():
    a = np.zeros(20, np.uint64)
    assert not CuckooFilter.sized(2).add(a, a)


def test_line_dedup_job_returns_counts_and_digests(spark, tmp_path):
    rows = list(zip(range(30), texts(30, 4)))
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    want = [(i, lines, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, text, lines, dropped in cleaned(rows)]
    assert sorted(map(tuple, jobs.line_dedup(spark, str(tmp_path)).collect())) == want
