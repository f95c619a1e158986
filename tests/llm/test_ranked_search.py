"""Ranked search against scores of all documents."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from scriptorium.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")))


def expected(docs, items, top=10) -> list[tuple]:
    known = [(doc_id, counted(text)) for doc_id, text in docs]
    n_docs, n_words = sum(bool(words) for _, words in known), sum(words.total() for _, words in known)
    frequency = Counter(word for _, words in known for word in words)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, words in known:
            measure = 25 + 75 * words.total() * n_docs // n_words
            score = sum(n * floor(1000 * log((2 * n_docs + 2) / (2 * frequency[word] + 1))) * (10**9 * words[word] // (1000 * words[word] + 8 * measure))
                        for word, n in counted(text).items() if word in words)
            scores += [(-score, doc_id is None, doc_id or 0, doc_id)] if score else []
        rows += [(item_id, rank, entry[3], -entry[0]) for rank, entry in enumerate(sorted(scores, key=lambda entry: entry[:3])[:top], 1)]
    return rows


@pytest.mark.parametrize("small", [1, 64])
def test_equals_scores_of_all_documents(spark, monkeypatch, small):
    monkeypatch.setattr(ranked_search, "SMALL_SUBTREE", small)
    rng = random.Random(small)
    words = [f"w{number}" for number in range(60)]
    usual = [1 / (place + 1) for place in range(60)]
    docs = [(number, " ".join(rng.choices(words, usual, k=rng.randint(1, 40)))) for number in range(300)]
    docs += [(1000 + number, "w3 w4, w50.") for number in range(30)]  # more equal scores than are listed
    docs += [(400, None), (401, ""), (402, "--"), (None, "w59 w59 É"), (5, docs[5][1]), (403, "W59 é " * 30_000)]
    items = [(number, " ".join(rng.choices(words, k=8))) for number in range(25)] + [(90, None), (91, "?"), (92, "É w59 w59"), (None, "w3 w50"), (92, "w1")]
    found = ranked_search.search_items(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(docs, items), key=repr)


def test_items_in_several_passes_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(number, "a c") for number in range(9)], "item_id long, text string")
    whole = sorted(ranked_search.search_items(docs, items).collect())
    monkeypatch.setattr(ranked_search, "PASS_BYTES", 8)
    assert sorted(ranked_search.search_items(docs, items).collect()) == whole and len(whole) == 18
    assert ranked_search.search_items(docs.limit(0), items).collect() == ranked_search.search_items(docs, items.limit(0)).collect() == []
