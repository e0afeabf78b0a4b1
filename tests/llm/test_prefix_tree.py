"""The tree of conversation beginnings against plain Python.  All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest
from plain_tree import nodes

from touchline.llm import prefix_tree as pt

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, depth string"


def rows_of(conversations):
    return [(c, i, role, text, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def conversations(n, seed):
    """Conversations with few different turns, so that many share beginnings or are equal."""
    rng = random.Random(seed)
    return {c * 7: [("user", "hello there")] * rng.choice((0, 1, 1, 1, 4)) + [
        (rng.choice(("user", "assistant")), rng.choice(("a b", "c", "", "d e f"))) for _ in range(rng.randrange(6))] for c in range(n)}


@pytest.mark.parametrize("size", [1, 3, 512])
def test_tree_matches_plain_python(spark, monkeypatch, size):
    monkeypatch.setattr(pt, "_BLOCK_BITS", 5)
    given = conversations(150, size)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id bigint")
    found = pt.prefix_tree(spark.createDataFrame(rows_of(given), SCHEMA), ids, size).collect()
    assert sorted(map(tuple, found), key=repr) == nodes(given)


def test_long_shared_opening_bursts_at_the_turn_that_differs(spark):
    given = {c: [("user", f"turn {i}") for i in range(60)] + [("assistant", f"answer {c // 2}")] for c in range(20)}
    given[50] = given[0][:60]
    found = pt.prefix_tree(spark.createDataFrame(rows_of(given), SCHEMA), container_size=4).collect()
    assert sorted(map(tuple, found), key=repr) == nodes(given)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None, "", ""), (1, 2, "user", "x" * 50_000, "", ""), (2, 5, "", "", "", ""), (None, 0, "user", "lost", "", ""),
            (3, 1, "user", "same", "", ""), (3, 1, "user", "same", "", "")]
    want = {1: [("", ""), ("user", "x" * 50_000)], 2: [("", "")], 3: [("user", "same")] * 2}
    found = pt.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == nodes(want)
    assert pt.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    silent = spark.createDataFrame([(4,), (4,), (None,)], "conv_id bigint")
    assert sorted(map(tuple, pt.prefix_tree(spark.createDataFrame([], SCHEMA), silent).collect())) == nodes({4: []})
