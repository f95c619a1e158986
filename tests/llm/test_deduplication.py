"""Deduplication operators against brute force, on small documents made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from corpus_pipeline import near_deduplication
from scriptorium.llm import exact_copies as copies
from scriptorium.llm.components import connected_components
from scriptorium.llm.exact_copies import exact_copies
from scriptorium.llm.fuse_filter import build_filter, may_contain
from scriptorium.llm.near_duplicates import similar_documents
from scriptorium.llm.repeated_passages import remove_repeated_passages
from scriptorium.llm.tables import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents() -> list[tuple[int | None, str | None, str]]:
    """Random texts, edited copies, shared passages and odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé漢", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    for i in range(40):
        words = texts[i % 8].split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [f"{rng.choice(texts)}\n{passage}\t{rng.choice(vocabulary)}" for _ in range(10)]
    texts += ["", " \n ", "One", "one", "One\x0b", "a b", "a  b", "word " * 200, "word " * 203, texts[0].upper(), "long " + "x" * 50_000]
    rows: list[tuple[int | None, str | None, str]] = [(i, text, "clashing") for i, text in enumerate(texts)]
    return [*rows, (900, None, "n"), (901, None, "n"), rows[3], rows[3], (None, texts[5], "n"), (None, "alone here", "n")]


@pytest.fixture(scope="module")
def docs(spark):
    """The documents, with columns named like the operators' own."""
    df = spark.createDataFrame(documents(), "doc_id long, text string, row_key string")
    return stored(spark, df.selectExpr("*", "1 as n_words", "2 as bucket", "3 as found"), "test_documents")


def in_order(rows):
    return sorted(rows, key=repr)


def test_repeated_passages_equal_brute_force(docs):
    size, seen, expected = 12, Counter(), []
    split = [(i, WORD.findall(text or "")) for i, text, _ in documents()]
    for _, words in split:
        seen.update(tuple(words[p:p + size]) for p in range(len(words) - size + 1))
    for i, words in split:
        gone = [False] * len(words)
        for p in range(len(words) - size + 1):
            if seen[tuple(words[p:p + size])] > 1:
                gone[p:p + size] = [True] * size
        expected.append((i, len(words), sum(gone), [word for word, cut in zip(words, gone) if not cut]))
    cut = remove_repeated_passages(docs, size)
    assert cut.columns == ["doc_id", "text", "row_key", "bucket", "found", "n_words", "n_removed_words"]
    assert in_order((r.doc_id, r.n_words, r.n_removed_words, WORD.findall(r.text or "")) for r in cut.collect()) == in_order(expected)


def test_exact_copies_equal_brute_force(docs):
    groups = defaultdict(list)
    for i, text, _ in documents():
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), i is None, i))
    expected = []
    for i, text, _ in documents():
        group = groups["".join(WORD.findall(text or ""))]
        expected.append((i, min(group)[2], len(group)))
    assert in_order((r.doc_id, r.keep_id, r.group_size) for r in exact_copies(docs).collect()) == in_order(expected)


def test_copies_in_the_snapshot_are_found_by_its_filters(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "same text") for i in range(20)], "doc_id long, text string")
    assert {r.group_size for r in exact_copies(docs).collect()} == {20}
    known = copies.known_digests
    monkeypatch.setattr(copies, "known_digests", lambda *given: known(*given).filter("false"))
    sizes = {r.group_size for r in exact_copies(docs).collect()}
    assert max(sizes) < 20 and sum(r.kept for r in exact_copies(docs).collect()) == 2


def test_texts_are_shuffled_once_and_not_sorted(spark, monkeypatch):
    plans = {}

    def keep_plan(session, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(session, df, name)

    monkeypatch.setattr(copies, "stored", keep_plan)
    rows = [(i, text) for i, text in enumerate(["a b", "ab", "ab", None, "", "alone"] * 9)] + [(None, "ab"), (None, None), (3, None), (3, None)]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert "Exchange" not in plans["snapshot_texts"] and "ShuffledHashJoin [new" in plans["known_digests"]
    assert Counter(r.group_size for r in found) == {28: 28, 21: 21, 9: 9}
    assert {(r.group_size, r.keep_id) for r in found} == {(28, 0), (21, 3), (9, 5)}


def test_digests_travel_as_bytes_and_are_returned_in_hexadecimal(docs, monkeypatch):
    types = {}

    def keep_types(session, df, name):
        types[name] = dict(df.dtypes)
        return stored(session, df, name)

    monkeypatch.setattr(copies, "stored", keep_types)
    found = exact_copies(docs).collect()
    assert types["document_digests"]["text_sha256"] == types["snapshot_texts"]["digest"] == "binary"
    expected = [(i, sha256("".join(WORD.findall(text or "")).encode()).hexdigest()) for i, text, _ in documents()]
    assert in_order((r.doc_id, r.text_sha256) for r in found) == in_order(expected)


@pytest.mark.parametrize("words_each, percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_documents_equal_brute_force(docs, words_each, percent):
    rows, sets = documents(), []
    for _, text, _ in rows:
        words = [re.sub("[A-Z]+", lambda found: found[0].lower(), word) for word in WORD.findall(text or "")]
        sets.append({tuple(words[p:p + words_each]) for p in range(max(1, len(words) - words_each + 1))} if words else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                label = [label[b] if found == label[a] else found for found in label]
    expected = [(rows[a][0], len(sets[a]), min((rows[b][0] for b in range(len(rows)) if label[b] == label[a] and rows[b][0] is not None),
                                               default=None)) for a in range(len(rows))]
    got = similar_documents(docs, words_each, percent).collect()
    assert in_order((r.doc_id, r.n_shingles, r.component_id) for r in got) == in_order(expected)


def test_one_of_similar_documents_stays_whatever_their_ids(spark):
    words = " ".join(f"word{i}" for i in range(100))
    rows = [(i, f"{start} {words} {end}") for start, i in (("a", None), ("b", 7)) for end in "xyz"]
    rows = [(i, text if i else text[::-1]) for i, text in rows] + [(8, rows[3][1] + " more"), (9, "alone"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [row.doc_id for row in near_deduplication(spark, docs, "").collect()]
    assert sorted(left, key=repr) == [7, 9, None, None]


def test_empty_tables_give_empty_tables(docs):
    none = docs.filter("doc_id < 0")
    assert remove_repeated_passages(none).count() == exact_copies(none).count() == similar_documents(none).count() == 0


def test_filters_hold_all_their_keys():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 50, 20_000):
        keys = rng.integers(0, 2**64, size=size, dtype=np.uint64)
        made = build_filter(keys)
        assert may_contain(keys, *made).all()
        assert may_contain(rng.integers(0, 2**64, size=100_000, dtype=np.uint64), *made).mean() < 0.001


def test_components_of_chains_stars_and_pairs(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 800)] + [(9, 8), (8, 9), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 800)}, 8: 8, 9: 8}
