"""Secret scans against plain versions; all credentials are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

from pyspark.sql import functions as F

from scriptorium.llm.secret_scan import ALLOWED, CLASSES, SecretFinder, listed, random_spans, scan_secrets

RANDOM_TEXT = "qZ7+xV2kLp9/RtYw4NbMs8DfGh3J"
FINDER = SecretFinder(CLASSES, ALLOWED)


def entropy(text: str) -> float:
    return -sum(n / len(text) * log2(n / len(text)) for n in Counter(text).values())


def test_windows_match_entropies_computed_anew():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices("aab" if rng.random() < 0.3 else "abcdefghijkl", k=rng.randint(0, 60)))
        bits = rng.choice([1.3, 2.01, 2.7])
        covered = {place for start in range(len(text) - 7) if entropy(text[start:start + 8]) >= bits for place in range(start, start + 8)}
        spans = list(random_spans(text, 8, bits))
        assert {place for start, end in spans for place in range(start, end)} == covered
        assert all(end < start for (_, end), (start, _) in zip(spans, spans[1:]))


def test_known_forms_are_leftmost_and_do_not_overlap():
    text = "é API_key: 'abcdefghijkl' token=short secret = \"deadbeefdeadbeef\" AKIAABCDEFGHIJKLMN AKIASHORT token=secret=abcdefghijklm"
    found = [(kind, text[start:end]) for start, kind, end in FINDER.spans(text)]
    assert found == [("assign", "API_key: 'abcdefghijkl"), ("assign", 'secret = "deadbeefdeadbeef'), ("hex", "deadbeefdeadbeef"),
                     ("access", "AKIAABCDEFGHIJKLMN"), ("assign", "token=secret=abcdefghijklm")]
    assert not FINDER.spans("toſken=abcdefghijklmnop paſſword=abcdefghijklmnop")  # only ASCII letters have two cases here


def test_random_strings_are_found_but_for_the_allow_list():
    assert [kind for _, kind, _ in FINDER.spans(f"see {RANDOM_TEXT} here")] == ["random_text"]
    assert [kind for _, kind, _ in FINDER.spans(f"token={RANDOM_TEXT}")] == ["assign"]
    assert [kind for _, kind, _ in FINDER.spans("9F3A6B0C" "7D21E854" "0B9C4F6A" "D17E3582")] == ["random_hex"]
    for plain in (f"sha512-{RANDOM_TEXT}", f"{RANDOM_TEXT}example", "123E4567-E89B-12D3-A456-426614174000", "donaudampfschifffahrtsgesellschaft",
                  "src/main/resources/templates/documents", "getElementsByTagNameAndClassName", "g" * 500):
        assert not FINDER.spans(plain), plain


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None), (2, ""), (3, "x " * 100_000 + "token=abcdefghijkl"), (3, "token=abcdefghijkl"), (None, "\U0001F600 token=abcdefghijkl")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", F.lit("clash"))
    found = scan_secrets(docs).select("doc_id", listed(F.col("secrets")).alias("spans")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(1, ""), (2, ""), (3, "assign:200000:200018"), (3, "assign:0:18"), (None, "assign:2:20")], key=repr)
    assert scan_secrets(docs.limit(0)).collect() == []
    assert re.fullmatch(r"doc_id,secrets", ",".join(scan_secrets(docs).columns))
