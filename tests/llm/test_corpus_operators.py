"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests; card and phone numbers belong to nobody.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import jobs
from touchline.llm import language_model as lm
from touchline.llm import permutation_index as pi
from touchline.llm import personal_data as pd_
from touchline.llm import repetition as rp
from touchline.llm import toxicity as tox
from touchline.llm import unigram_pieces as up
from touchline.llm.licenses import license_notices
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack, repeat_counts, window_combinations
from touchline.llm.sharding import balanced_shards

ODD = [None, "", " \t\n", "one", "one", "ONE two", "é ñ 日本語 " * 30, "x" * 30_000, "a b c\n" * 200]
SCHEMA = "doc_id bigint, text string, _text string, id string, score string"


def documents(spark, texts, ids=None):
    """Rows with extra columns whose names operators also use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_documents(spark):
    return documents(spark, [*ODD, "one"], [*range(len(ODD)), 3])


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(n)]


def test_repetition_counts_match_plain_python():
    texts = [*ODD, "a b c d a b c", "x y\n\nx y\n z", "#$ | a&b"]
    found = rp.measure(pa.array(texts)).to_pylist()
    for text, row in zip(texts, found):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        inside = {j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"]) == (len(w), sum(map(len, w)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(inside))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")


def test_repetition_keeps_clean_text_and_drops_repeated_text(spark):
    clean, junk = " ".join(words(200, 1)), " ".join(words(40, 2) * 2 + words(90, 3))
    found = rp.without_repetition(documents(spark, [clean, junk, None, "short"]))
    assert [r["doc_id"] for r in found.collect()] == [0]


def test_near_duplicates_match_all_pairs(spark, odd_documents):
    texts = []
    for group in range(12):
        base = words(20 + 12 * group, group)
        for copy in range(8):
            rng = random.Random(group * 100 + copy)
            texts.append(" ".join("edit" + str(rng.random()) if rng.random() < 0.01 * copy else w for w in base))
    texts += [" ".join(words(n, 99)) for n in (1, 2, 3, 6, 7, 8)] + [None, "", "A B", "a b"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    parent = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    got = {r["id"]: r for r in near_duplicates(documents(spark, texts), shingle_words=3, percent=85).collect()}
    assert [got[i]["component"] for i in range(len(texts))] == parent
    assert [got[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    odd = near_duplicates(odd_documents).collect()
    assert len(odd) == 10 and {r["component"] for r in odd if r["id"] in (3, 4)} == {3}


def test_factorization_machine_learns_pairs():
    """Two terms mark a text only together, which no sum of weights can express."""
    rng = np.random.default_rng(0)
    present = rng.random((3000, 2)) < 0.5
    label = (present[:, 0] == present[:, 1]).astype(float)
    owner, at = np.nonzero(present)
    model = tox.fit_machine(np.arange(2), label, owner, at, np.ones(len(at)))
    raw = model.raw(3000, owner, at, np.ones(len(at)))
    assert ((raw > 0) == (label == 1)).mean() > 0.99


@pytest.mark.parametrize("texts", [["hello there"], [""], [None], [None, "", "a", "hello there"]])
def test_toxicity_of_texts_without_known_terms(spark, texts):
    labelled = spark.createDataFrame([(i, int(i % 2)) for i in range(40)], "doc_id bigint, toxic int")
    model = tox.fit_toxicity(documents(spark, ["you fool" if i % 2 else "kind words" for i in range(40)]), labelled)
    scores = tox.toxicity_scores(documents(spark, texts), model).collect()
    assert len(scores) == len(texts) and all(0 <= r["score"] <= 1 for r in scores)
    assert tox.without_toxic(documents(spark, texts), model, 1.1).count() == len(texts)
    nothing = tox.fit_toxicity(documents(spark, texts), labelled.limit(0))
    assert {r["score"] for r in tox.toxicity_scores(documents(spark, texts), nothing).collect()} == {0.5}


def test_toxicity_learns_pairs_of_terms_that_tell_nothing_alone(spark):
    """Made-up rule: a text is toxic if its two telling words match; each word is as frequent in clean texts."""
    rng = random.Random(3)
    rows = []
    for i in range(9000):
        first, second = rng.randrange(2), rng.randrange(2)
        text = [f"w{int(rng.paretovariate(1)) % 500}" for _ in range(30)]
        if rng.random() < 0.6:
            rows.append((i, " ".join([*text, ("red", "blue")[first], ("cat", "dog")[second]]), int(first == second)))
        else:
            rows.append((i, " ".join(text), 0))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = tox.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 7000").select("doc_id", "toxic"))
    found = tox.toxicity_scores(docs, model).join(docs, "doc_id").where("doc_id >= 7000").collect()
    assert np.mean([(r["score"] >= 0.7) == r["toxic"] for r in found]) > 0.95


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = jobs.toxicity(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = scores.join(labels, "doc_id").select("predicted", "toxic").collect()
    hits = sum(r["predicted"] and r["toxic"] for r in rows)
    assert hits / sum(r["predicted"] for r in rows) > 0.98 and hits / sum(r["toxic"] for r in rows) > 0.8


def test_language_model_sums_to_one_and_beats_word_counts(spark, odd_documents):
    texts = ["a b a b c", "b a c", "a a b", None, "c c b a d"]
    model = lm.fit_language_model(documents(spark, texts))
    assert (model.tokens, model.words) == (21, 5)
    score = lambda text: float(model.score(pa.array([text]))["score"][0])
    vocabulary = ["a", "b", "c", "d", "unseen"]
    first = [10 ** (score(w) - _end_after(model, w)) for w in vocabulary] + [10 ** score("")]
    assert sum(first) == pytest.approx(1.0, abs=1e-9)
    assert lm.language_scores(odd_documents, model).count() == 10
    empty = lm.fit_language_model(documents(spark, []))
    assert np.isfinite(empty.score(pa.array(["a"]))["score"]).all()


def _end_after(model, word):
    """Log probability that a text ends after ``word``, from two texts that differ by it."""
    twice, once = (float(model.score(pa.array([t]))["score"][0]) for t in (f"{word} {word}", word))
    thrice = float(model.score(pa.array([f"{word} {word} {word}"]))["score"][0])
    # log p(w|start) + log p(end|w) = once and log p(w|w) = twice - once = thrice - twice
    assert thrice - twice == pytest.approx(twice - once, abs=1e-9)
    distinct = np.sort(np.array([lm.END, lm.tokens_of(pa.array([word]))[0][0]]))
    ids, counts = model.known(distinct)
    end, own = np.searchsorted(distinct, lm.END), 1 - np.searchsorted(distinct, lm.END)
    seen = model.pair_counts(ids[[own]], ids[[end]], counts[[own]])
    facts = model.word_facts(ids)
    continued = (lm._discounted(facts[:, 3], model.word_discounts) + model.word_discounts[3] / (model.words + 1)) / model.pairs
    if not counts[own]:
        return float(np.log10(continued[end]))
    rest = facts[own, :3] @ np.array(model.pair_discounts)
    return float(np.log10((lm._discounted(seen, model.pair_discounts)[0] + rest * continued[end]) / counts[own]))


def test_pieces_match_exhaustive_search_and_decode():
    pieces = [b"", b" ", b"a", b"b", b" a", b"ab", b"ba", b" ab", b"aba"] + [bytes([i]) for i in range(256)]
    scores = np.array([0, -4, -2, -2.5, -2.2, -3.1, -3.3, -3.6, -4.05] + [0] * 256)
    vocabulary = up.piece_vocabulary(pieces, list(range(1, 9)), scores, np.arange(9, 265))
    encoder = up.PieceEncoder(vocabulary)
    texts = ["abab", "ba ab  aba", "a\ncé", "", None, "abababab " * 50]
    ids, bounds = encoder.encode(pa.array(texts))
    assert [t.decode() for t in encoder.decode(ids, bounds).to_pylist()] == [t or "" for t in texts]
    best = {b"": 0.0}
    whole = b" abab"
    for i in range(1, len(whole) + 1):
        best[whole[:i]] = max(best[whole[:i - len(p)]] + s for p, s in zip(pieces[1:9], scores[1:9]) if whole[:i].endswith(p))
    assert scores[ids[:bounds[1]]].sum() == pytest.approx(best[whole])


def test_licence_notices(spark):
    text = "intro\nLicensed under the Apache License, Version 2.0.\nmore"
    wrapped = "x\n\nPermission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby granted, provided that the above copyright notice\nand this permission notice appear in all copies.\n\ny"
    rows = license_notices(documents(spark, [text, wrapped, "the license of nothing", None, "", text + "\n" + "Released under the MIT License."])).collect()
    assert {(r["doc_id"], r["license"]) for r in rows} == {(0, "Apache-2.0"), (1, "ISC"), (5, "Apache-2.0"), (5, "MIT")}


def test_licence_notices_inside_longer_passages(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.")
    texts = [
        "We wrote this tool for our own weekly reports and share it. " + gnu.format("").replace("\n *", "") + " Please tell us about any mistakes that you find in it.",
        "/*\n * report.c - weekly reports\n *\n * " + gnu.format("") + "\n *\n * This program is distributed in the hope that it will be useful,\n * but without any warranty.\n */",
        gnu.format("Lesser "), gnu.format("Affero "),
        "Copyright by the club, released under the MIT License, see the file. Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0. Thanks to all.",
        "Licensed under the Apache License, Version 1.1, as was usual then.",
    ]
    rows = license_notices(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["license"], r["notices"]) for r in rows) == [
        (0, "GPL-3.0", 1), (1, "GPL-3.0", 1), (2, "LGPL-3.0", 1), (3, "AGPL-3.0", 1), (4, "CC-BY-4.0", 1), (4, "CC-BY-SA-4.0", 1), (4, "MIT", 1)]


def test_personal_data_patterns_and_consistent_labels(spark):
    text = "mail a.b@x.example.com ip 10.0.0.256 10.0.0.1 card 4111 1111 1111 1111 call +1 (202) 555-0101 now"
    assert [(k, text[a:b]) for k, a, b in pd_.pattern_spans(text)] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0101")]
    rng = random.Random(5)
    number = lambda: f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"
    train = ["w{0} +1 {1} word {0} more +1 {1} end".format("abc"[i % 3], number()) if i % 2 else f"part {rng.randrange(10**6)} of {number()[:3]} things" for i in range(400)]
    field = pd_.learn_personal_data(documents(spark, train))
    known = number()
    texts = [f"reach me at +1 {known} today. Later: {known} again", "version 2.0 of 3 things", None, "", f"Later: {number()} again"]
    got = {r["doc_id"]: r for r in pd_.personal_data(documents(spark, texts), field).collect()}
    assert [texts[0][s["start"]:s["end"]] for s in got[0]["added"]] == [known]
    assert not any(got[i]["found"] or got[i]["added"] for i in (1, 2, 3, 4))  # without a clear mention, the same words prove nothing
    clean = pd_.without_personal_data(documents(spark, texts), field).where("doc_id = 0").first()["text"]
    assert known not in clean and "[phone]" in clean


def test_personal_data_finds_a_number_however_it_is_grouped():
    nothing = pd_.fit_random_field(np.zeros((0, 4), int), np.zeros(0, int), np.zeros(0, bool), *np.zeros((2, 0, 2), int))
    text = ("Call +44 20 7946 0958. Later 020 7946 0958, in 2019 (020) 7946-0958) or 02079460958; 0044 20 79 46 09 58 too. "
            "Not 030 7946 0958, 12345679460958 or 7946 0959.")
    found, added = pd_.spans_of(pa.array([text]), nothing)[0]
    assert [text[a:b] for _, a, b in found] == ["+44 20 7946 0958"]
    assert [(k, text[a:b]) for k, a, b in added] == [("phone", n) for n in ("020 7946 0958", "(020) 7946-0958", "02079460958", "0044 20 79 46 09 58")]
    m = pd_.Mentions()
    m.add(0, "+44 20 7946 0958 and 030 7946 0958", [], [])
    assert m.skip == [(3, 5), (3, 6)]  # the words that hold the last seven digits


def test_one_clear_number_settles_all_similar_ones():
    labels = len(pd_.KINDS) + 1
    field = pd_.RandomField(np.zeros((pd_.FEATURES, labels)), np.zeros((labels, labels)), 8 * np.eye(labels))
    text = "+1 202-555-0101" + "".join(f" or {i}-555-0101" for i in range(300, 340))
    chain = "1 " * 60
    for whole in (text, " or ".join(reversed(text.split(" or ")))):
        m = pd_.Mentions()
        m.add(0, whole, pd_.pattern_spans(whole), [])
        assert field.marginals(m)[:, pd_.KINDS.index("phone") + 1].min() > 0.95
    m = pd_.Mentions()
    m.add(0, "+1 202-555-0101 " + chain, [("phone", 0, 15)], [])
    near = pd_.RandomField(field.unary, field.link, field.chain)
    assert near.marginals(m)[-1].argmax() == pd_.KINDS.index("phone") + 1


def test_nearest_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(1500, 16)).astype(np.float32)
    data[700:1100] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got: dict[int, list] = {}
    for r in pi.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    assert got[0] == [700, 701, 702, 703, 704] and got[700] == [0, 701, 702, 703, 704]
    hits = 0
    for q in range(0, 1500, 50):
        near = (unit @ unit[q]).round(12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -near))[:5]) & set(got[q]))
    assert set(got) == set(range(0, 1500, 50)) and hits / 150 >= 0.9


def test_shards_are_contiguous_and_balanced(spark, odd_documents):
    rows = balanced_shards(documents(spark, ["x" * (i % 97) for i in range(4000)]), 8).orderBy("doc_id").collect()
    sizes = Counter()
    for r in rows:
        assert r["size"] == r["doc_id"] % 97 + 1
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 97 and len(sizes) == 8
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    slots = Counter(r["shard"] for r in rows)
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, n in slots.items() for i in range(n)}
    assert balanced_shards(odd_documents, 3).count() == 10
    assert balanced_shards(documents(spark, []), 3).count() == 0


def test_packing_covers_every_token_once(spark, odd_documents):
    texts = [" ".join(words(random.Random(i).randrange(1, 900), i)) for i in range(300)] + ODD
    rows = pack(documents(spark, texts), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=512).collect()
    by_document, by_window = {}, {}
    for r in rows:
        by_document.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
        by_window.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in (*by_document.values(), *by_window.values()):
        at = 0
        for start, length, *_ in sorted(parts):
            assert start == at
            at += length
        assert at == (parts[0][2] if len(parts[0]) == 3 else at)
    totals = [sum(n for _, n in parts) for parts in by_window.values()]
    assert set(by_document) == set(range(len(texts))) and max(totals) <= 512
    assert sum(totals) / (512 * len(totals)) > 0.95


def test_repeat_counts_never_exceed_the_histogram():
    combinations_ = window_combinations(32)
    histogram = np.random.default_rng(2).integers(0, 500, 33)
    used = np.zeros(33, int)
    for parts, n in zip(combinations_, repeat_counts(histogram, combinations_)):
        for part in parts[parts > 0]:
            used[part] += n
    assert (used <= histogram).all() and used[1:].sum() > 0.6 * histogram[1:].sum()


def test_copies_are_dropped_by_row_not_by_id(spark):
    import corpus_pipeline

    first, own, other = (" ".join(words(80, seed)) for seed in (21, 22, 23))
    rows = [(1, first), (2, first), (2, own), (2, own), (3, other), (4, other), (5, None), (None, first)]
    docs = documents(spark, [t for _, t in rows], [i for i, _ in rows])
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in found.collect()) == Counter([(1, first), (2, own), (3, other), (5, None), (None, first)])


def test_stages_run_on_rows_with_nulls(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, odd)
        assert found.columns == docs.columns
        docs = spark.createDataFrame(found.toPandas(), found.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]


def test_ip_parts_may_have_any_number_of_zeros():
    text = "0" * 5000 + "1.2.3.4 and 1.2.3." + "0" * 5000
    assert [s[0] for s in pd_.pattern_spans(text) if s[0] == "ip"] == ["ip", "ip"]


def test_ties_of_scaled_copies_go_to_the_smallest_ids(spark):
    """Powers of two scale a vector without any rounding, so all copies tie exactly."""
    rows = [(i, [2.0 ** (i % 20 - 10) * x for x in (1.0, 2.0, -1.0)]) for i in range(40)] + [(100 + i, [float(i), 1.0, 3.0]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = pi.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]
