"""Block measures and error labels on lines whose answers are counted by hand."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from scriptorium.operators import alignment, blocks
from tests.test_rates import SCHEMA, T0


def frame(spark, *pairs):
    return spark.createDataFrame([("m", "d", i, truth, prediction, None, T0) for i, (truth, prediction) in enumerate(pairs)], SCHEMA)


def test_blocks_count_their_longer_side(spark):
    df = frame(spark, ("abcdef", "abXYZdef"), ("abc", "abc"), ("", "xy"), ("kept gone", "kept"))
    got = {r.sample_id: (r.chars, r.block_errors, r.block_rate) for r in blocks.block_error_rates(df).collect()}
    assert got == {0: (6, 3, 0.5), 1: (3, 0, 0.0), 2: (0, 2, None), 3: (9, 5, 5 / 9)}


def test_a_long_line_with_forty_edits_has_forty_block_errors(spark):
    truth = "the quick brown fox jumps over it " * 150
    prediction = list(truth)
    for place in range(40):
        prediction[place * 120 + 7] = "#"
    assert blocks.block_error_rates(frame(spark, (truth, "".join(prediction)))).first().block_errors == 40


def test_lines_fall_into_length_buckets(spark):
    df = frame(spark, ("ab", "ab"), ("abcdefghijkl", "abcdefghijkX"))
    got = [(r.bucket, r.n_lines, r.mean_block_rate) for r in blocks.error_by_length(df, bins=2).orderBy("bucket").collect()]
    assert got == [(0, 1, 0.0), (1, 1, 1 / 12)]


def test_legacy_evaluation_sums_zipped_blocks(spark):
    row = blocks.legacy_evaluation(frame(spark, ("abcdef", "abXYZdef"), ("gone", ""))).first()
    assert (row.total_chars, row.n_errors) == (10, 5) and row.cer == 0.5


def test_labels_are_ranked_once_even_if_the_text_holds_the_gap_sign(spark):
    df = frame(spark, ("a∅", "ab"), ("a", "ab"), ("x", "y"))
    top = alignment.top_errors(df).collect()
    assert len({r.label for r in top}) == len(top)
    assert alignment.error_totals(df).first().distinct_errors == len(top)


def test_folded_blocks_equal_grouped_ones_in_one_pass(spark):
    random = Random(5)
    texts = ["".join(random.choices("ab c", k=random.randrange(30))) for _ in range(400)]
    rows = spark.createDataFrame([("m", "d", i, texts[i], texts[i + 200], None, T0) for i in range(200)], SCHEMA)
    rates = blocks.block_error_rates(rows)
    plan = rates._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and plan.count("Exchange") == 1 and "Join" not in plan
    longer = F.greatest(F.size("gt_chars"), F.size("pred_chars"))
    grouped = {r.sample_id: r.errors for r in blocks.mismatch_blocks(rows).groupBy("sample_id").agg(F.sum(longer).alias("errors")).collect()}
    assert {r.sample_id: r.block_errors for r in rates.collect()} == {i: grouped.get(i, 0) for i in range(200)}


def test_legacy_errors_zip_every_block_where_its_line_is_aligned(spark):
    random = Random(6)
    texts = ["".join(random.choices("ab c", k=random.randrange(30))) for _ in range(400)]
    rows = spark.createDataFrame([("m" if i % 3 else "n", "d", i, texts[i], texts[i + 200], None, T0) for i in range(200)], SCHEMA)
    errors = blocks.legacy_errors(rows)
    assert errors._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    expected = Counter()
    for block in blocks.mismatch_blocks(rows).collect():
        truth, read = block.gt_chars, block.pred_chars
        pairs = zip(truth, read) if truth and read else [(char, None) for char in truth] + [(None, char) for char in read]
        expected.update((block.model, *pair) for pair in pairs)
    assert Counter((r.model, r.gt_char, r.pred_char) for r in errors.collect()) == expected
