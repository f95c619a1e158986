"""Character and word rates against plain-Python definitions on rows built here."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from scriptorium.functions.text import edit_distance, with_word_edits
from scriptorium.operators import rates
from scriptorium.operators.recognitions import current_recognitions

SCHEMA = ("model string, dataset string, sample_id long, ground_truth string, prediction string, "
          "error string, predicted_at timestamp_ntz")


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


T0 = dt.datetime(2024, 1, 1)


def rows():
    late = T0 + dt.timedelta(hours=1)
    return [
        ("m1", "d", 1, "abc", "abd", None, T0),
        ("m1", "d", 1, "abc", "abd", None, T0),            # retried write, exact repeat
        ("m1", "d", 2, "héllo wörld", "hello world", None, T0),
        ("m1", "d", 2, "héllo wörld", "héllo wörld", None, late),  # re-run wins
        ("m1", "d", 3, "", "x", None, T0),                  # empty truth
        ("m1", "d", 4, "a\U0001D552b", "ab", None, T0),     # astral character
        ("m1", "d", 5, "zz", None, "batch failed", T0),     # failed row
        ("m2", "d", 1, "abc", "ABC", None, T0),
        ("m2", "d", 1, "abc", "abc", None, T0),             # tie on time: smaller prediction 'ABC' wins
        ("m2", "d", 2, "one  two\tthree ", " one two tree", None, T0),
    ]


def test_current_rows_pick_latest_then_present_then_smaller(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    cur = {(r.model, r.sample_id): r for r in current_recognitions(df, with_versions=True).collect()}
    assert cur[("m1", 2)].prediction == "héllo wörld"
    assert cur[("m1", 1)].n_versions == 2
    assert cur[("m2", 1)].prediction == "ABC"
    assert cur[("m1", 5)].prediction is None


def test_char_accuracy_is_a_corpus_ratio(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    got = {r.model: r for r in rates.char_accuracy(df).collect()}
    m1 = [("abc", "abd"), ("héllo wörld", "héllo wörld"), ("", "x"), ("a\U0001D552b", "ab")]
    chars = sum(len(g) for g, _ in m1)
    edits = sum(levenshtein(g, p) for g, p in m1)
    assert (got["m1"].chars, got["m1"].edits, got["m1"].n_lines, got["m1"].n_failed) == (chars, edits, 4, 1)
    assert abs(got["m1"].cer - edits / chars) < 1e-12


def test_line_cer_is_zero_for_empty_truth(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    line = {(r.model, r.sample_id): r for r in rates.line_error_rates(df).collect()}
    assert line[("m1", 3)].cer == 0.0 and line[("m1", 3)].edits == 1
    assert line[("m1", 4)].chars == 3


def test_word_edit_distance_matches_brute_force(spark):
    pairs = [("one  two\tthree ", " one two tree"), ("a b c", "a c"), ("", "x y"), ("x x x", "x"),
             ("ä b", "a b"), ("  ", "")]
    df = spark.createDataFrame(pairs, "g string, p string")
    got = [r.d for r in with_word_edits(df, "g", "p", "d").collect()]
    assert got == [levenshtein(g.split(), p.split()) for g, p in pairs]


def test_word_edit_distance_with_many_distinct_words(spark):
    pairs = [(" ".join(f"w{i}" for i in range(n)), " ".join(f"w{i}" for i in range(5, n + 5) if i % 7)) for n in (126, 200, 250, 251, 300)]
    rows = with_word_edits(spark.createDataFrame(pairs, "g string, p string"), "g", "p", "d", "n").collect()
    assert [(r.d, r.n) for r in rows] == [(levenshtein(g.split(), p.split()), len(g.split())) for g, p in pairs]


def test_rates_split_every_text_into_words_once(spark):
    plan = rates.model_dataset_matrix(spark.createDataFrame(rows(), SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 2


def test_edit_distance_of_long_and_unusual_pairs(spark):
    page = "".join(chr(97 + i * i % 23) for i in range(700))
    pairs = [(page, page[:90] + "x" + page[99:650]), (page, page[::-1]), (page, ""), (None, "a"), ("a", None), ("", ""),
             ("a\U0001D552b", "a\U0001D553"), ("\U0001D552" * 40, "\U0001D552" * 9 + "b")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.d for r in df.select(edit_distance("a", "b").alias("d")).collect()]
    assert got == [None if a is None or b is None else levenshtein(a, b) for a, b in pairs]


def test_edit_distance_of_very_long_texts_is_fast(spark):
    """A few errors in 60,000 characters: a search that walks over all text for each character takes a minute."""
    text = "".join(chr(97 + i * i % 23) for i in range(60_000))
    df = spark.createDataFrame([(text, "".join("X" if i % 1500 == 7 else c for i, c in enumerate(text)))], "a string, b string")
    start = time.monotonic()
    assert df.select(edit_distance("a", "b").alias("d")).first().d == 40
    assert time.monotonic() - start < 5


def test_caseless_accuracy_ignores_case(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    upper = df.withColumn("ground_truth", F.upper("ground_truth")).withColumn("prediction", F.upper("prediction"))
    a = {r.model: (r.chars, r.edits) for r in rates.caseless_accuracy(df).collect()}
    b = {r.model: (r.chars, r.edits) for r in rates.caseless_accuracy(upper).collect()}
    assert a["m2"] == b["m2"]


def test_leaderboard_ranks_by_accuracy(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    lines = spark.createDataFrame([(1, "d", True), (2, "d", True)], "sample_id long, dataset string, test boolean")
    lines = lines.withColumn("train", F.lit(False)).withColumn("validation", F.lit(False))
    board = rates.model_leaderboard(df, lines).collect()
    assert [r.rank for r in board] == [1, 2]
    assert board[0].accuracy >= board[1].accuracy


def test_approximate_quantiles_rank_within_one_percent(spark):
    data = [("m", "d", i, "a" * (1 + i % 37), "a" * (1 + i % 37 - (i % 5 > 2)), None, T0) for i in range(4000)]
    df = spark.createDataFrame(data, SCHEMA)
    r = rates.approx_cer_quantiles(df).collect()[0]
    cers = sorted(x.cer for x in rates.line_error_rates(df).collect())
    for q, value in ((0.5, r.p50), (0.9, r.p90)):
        lo = sum(c < value for c in cers)
        hi = sum(c <= value for c in cers)
        assert lo - 0.01 * len(cers) <= q * len(cers) <= hi + 0.01 * len(cers)


def test_fallback_for_text_samples(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    picked = rates.samples_with_text(df, "no such text", n=2, fallback=True).collect()
    assert {r.model for r in picked} == {"m1", "m2"} and all(r.rank in (1, 2) for r in picked)


def test_best_checkpoint_of_each_family(spark):
    truth = "abcdefghij"
    rows = [(m, "d", 1, truth, p, None, T0) for m, p in
            (("x.model_1", "abcdefgh"), ("x.model_2", "abcdefghi"), ("x.model_3", "abcdefghi"), ("y", "zzz"))]
    lines = spark.createDataFrame([(1, "d", True)], "sample_id long, dataset string, test boolean")
    last = spark.createDataFrame([("x.model_2", 0.5)], "model string, last_accuracy double")
    got = {r.family: r for r in rates.best_checkpoint(spark.createDataFrame(rows, SCHEMA), lines, last).collect()}
    assert (got["x"].best_model, got["x"].n_models, got["x"].last_accuracy) == ("x.model_2", 3, 0.5)  # ties by name
    assert abs(got["x"].accuracy - 0.9) < 1e-12 and got["y"].last_accuracy is None and got["y"].accuracy == 0.0
