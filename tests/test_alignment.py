"""Alignment laws and the error analyses built on it, checked against the plain definition."""

from __future__ import annotations

import datetime as dt
import tracemalloc
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scriptorium.functions import align
from scriptorium.functions.align import align_many, align_reference
from scriptorium.operators import alignment
from tests.test_rates import SCHEMA, levenshtein

ALPHABET = st.sampled_from(list("aab ~́\U0001D552ꝑ"))
TEXTS = st.text(alphabet=ALPHABET, max_size=12)


def _pairs(g, p):
    gi, pj = align_many([g], [p])[0]
    return [(None if a < 0 else chr(a), None if b < 0 else chr(b)) for a, b in zip(gi, pj)]


@settings(max_examples=200, deadline=None)
@given(TEXTS, TEXTS)
def test_block_aligner_equals_the_definition(g, p):
    assert _pairs(g, p) == align_reference(g, p)


@settings(max_examples=100, deadline=None)
@given(TEXTS, TEXTS)
def test_alignment_laws(g, p):
    pairs = _pairs(g, p)
    assert "".join(a for a, _ in pairs if a is not None) == g
    assert "".join(b for _, b in pairs if b is not None) == p
    assert sum(a != b for a, b in pairs) == levenshtein(g, p)


@pytest.mark.parametrize("known", [None, 1])
def test_pairs_traced_from_kept_rows_equal_the_definition(monkeypatch, known):
    monkeypatch.setattr(align, "TABLE_BUDGET", 0)
    monkeypatch.setattr(align, "CELL_BUDGET", 0)
    random = Random(3)
    for _ in range(300):
        g, p = ("".join(random.choices("abc", k=random.randrange(40))) for _ in range(2))
        (gi, pj), = align_many([g], [p], [known])
        assert [(None if a < 0 else chr(a), None if b < 0 else chr(b)) for a, b in zip(gi, pj)] == align_reference(g, p)


def test_long_unlike_texts_align_in_little_memory():
    random = Random(4)
    g, p = ("".join(random.choices(letters, k=7000)) for letters in ("abcdefgh", "efghijkl"))
    tracemalloc.start()
    (gi, pj), = align_many([g], [p])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000  # the whole table has over 70 million cells
    assert sum(gi != pj) == align.bit_parallel_distance(align.code_point_array(g), align.code_point_array(p))


def test_long_alike_texts_align_without_filling_a_band(monkeypatch):
    monkeypatch.setattr(align, "_band_row", None)
    random = Random(5)
    g = "".join(random.choices("abcdefgh", k=3000))
    p = "".join(random.choice(["", letter, "x" + letter]) if random.random() < 0.1 else letter for letter in g)
    (gi, pj), = align_many([g], [p])
    assert sum(gi != pj) == align.bit_parallel_distance(align.code_point_array(g), align.code_point_array(p))


def test_many_pairs_in_one_block_match_one_by_one():
    truths = ["kitten", "", "abc", "sitting" * 5, "ab\U0001D552"]
    preds = ["sitting", "xyz", "", "kitten" * 4, "a\U0001D552"]
    together = align_many(truths, preds)
    for (g, p), got in zip(zip(truths, preds), together):
        assert [(None if a < 0 else chr(a), None if b < 0 else chr(b)) for a, b in zip(*got)] == align_reference(g, p)


def recognition_rows(spark):
    t = dt.datetime(2024, 5, 1)
    data = [("m", "d", 1, "mamma", "mama", None, t), ("m", "d", 2, "abc", "xbc", None, t),
            ("m", "d", 3, "same", "same", None, t), ("m", "d", 4, "ab", "abz", None, t),
            ("n", "d", 1, "mamma", "mamma", None, t), ("n", "d", 2, "q", None, "failed", t)]
    return spark.createDataFrame(data, SCHEMA)


def test_confusion_counts_sum_to_edits(spark):
    df = recognition_rows(spark)
    counts = alignment.confusion_counts(df).collect()
    assert sum(r.n for r in counts if r.model == "m") == 1 + 1 + 0 + 1
    labels = {r.label for r in counts}
    assert labels == {"m → ∅", "a → x", "∅ → z"}


def test_error_events_kinds_and_positions(spark):
    events = {(r.sample_id, r.pos, r.kind) for r in alignment.error_events(recognition_rows(spark)).collect()}
    assert (2, 0, "replace") in events and (4, 2, "insert") in events
    assert any(e[0] == 1 and e[2] == "delete" for e in events)


def test_error_totals_include_models_without_errors(spark):
    totals = {r.model: (r.total_errors, r.distinct_errors) for r in alignment.error_totals(recognition_rows(spark)).collect()}
    assert totals == {"m": (3, 3), "n": (0, 0)}


def test_highlight_marks_wrong_and_deleted_characters(spark):
    rows = {r.sample_id: r.marked for r in alignment.highlight_errors(recognition_rows(spark)).collect() if r.model == "m"}
    assert rows[2] == "[x]bc" and rows[4] == "ab[z]"
    assert "[_]" in rows[1]


def test_samples_with_error_accepts_both_gap_spellings(spark):
    a = alignment.samples_with_error(recognition_rows(spark), "m → ∅").collect()
    b = alignment.samples_with_error(recognition_rows(spark), "m → ''").collect()
    assert [r.sample_id for r in a] == [r.sample_id for r in b] == [1]


def test_character_performance_counts_occurrences_from_full_alignments(spark):
    rows = {(r.model, r.char): r for r in alignment.character_performance(recognition_rows(spark), min_occurrences=1).collect()}
    m = rows[("m", "m")]
    assert (m.occurrences, m.errors) == (4, 1)  # three in "mamma", one in "same"


def test_confusion_matrix_is_dense_with_zero_diagonal(spark):
    rows = alignment.confusion_matrix(recognition_rows(spark), top_n=2).collect()
    cells = {(r.gt_char, r.pred_char): r.n for r in rows if r.model == "m"}
    assert len(cells) == 4 and all(cells[(c, c)] == 0 for c in {g for g, _ in cells})


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=ALPHABET, max_size=80), st.text(alphabet=ALPHABET, max_size=80))
def test_bit_parallel_distance_equals_the_table(g, p):
    from scriptorium.functions.align import bit_parallel_distance, code_point_array
    assert bit_parallel_distance(code_point_array(g), code_point_array(p)) == levenshtein(g, p)


def test_errors_only_reproduces_zero_accuracy(spark):
    rows = alignment.character_performance(recognition_rows(spark), min_occurrences=1, errors_only=True).collect()
    assert rows and all(r.accuracy == 0.0 for r in rows)


def test_wide_comparison_has_a_column_per_model(spark):
    wide = alignment.compare_errors_wide(recognition_rows(spark), top_n=3)
    assert wide.columns == ["rank", "label", "m", "n"]
    assert {r.label: (r.m, r.n) for r in wide.collect()}["a → x"] == (1, 0)


def test_legacy_confusions_zip_replaced_blocks(spark):
    from scriptorium.operators import blocks
    rows = {(r.model, r.gt_char, r.pred_char): r.n for r in blocks.legacy_confusions(recognition_rows(spark)).collect()}
    assert rows[("m", "a", "x")] == 1 and rows[("m", None, "z")] == 1
    assert sum(n for (model, _, _), n in rows.items() if model == "n") == 0


def test_error_samples_fall_back_to_seeded_lines(spark):
    got = alignment.samples_with_error(recognition_rows(spark), "q → ∅", n=1, fallback=True).collect()
    assert {r.model for r in got} == {"m", "n"} and all(r.rank == 1 for r in got)


def test_lines_are_aligned_in_blocks(monkeypatch):
    """Many lines at once give the alignments of the definition, and none is traced on its own."""
    draw = Random(5)
    truths = ["".join(draw.choices("abcd", k=draw.choice((0, 1, 5, 40, 63, 64, 65, 130)))) for _ in range(600)]
    readings = ["".join(draw.choice(("", c, c, c, c, c + "a", "b")) for c in truth) + draw.choice(("", "x")) for truth in truths]
    expected = [align.align_reference(*pair) for pair in zip(truths, readings)]
    monkeypatch.setattr(align, "_trace_columns", None)
    got = align.alignment_array(truths, readings).to_pylist()
    assert [[(pair["gt_char"], pair["pred_char"]) for pair in line] for line in got] == expected


def test_long_texts_are_traced_near_the_diagonal(monkeypatch):
    """Long texts with few errors, or a missing passage, give the whole table's alignment without computing it."""
    draw, pairs = Random(6), []
    for _ in range(12):
        truth = "".join(draw.choices("abcd", k=1500))
        cut = draw.randrange(1400)
        reading = "".join(draw.choice(("", "a", c + "b")) if draw.random() < 0.01 else c for c in truth)
        pairs += [(truth, reading + "x"), (truth, truth[:cut] + truth[cut + 62:] + "x")]
    arrays = [tuple(map(align.code_point_array, pair)) for pair in pairs]
    expected = [align._trace_columns(*pair) for pair in arrays]
    monkeypatch.setattr(align, "_trace_columns", None)
    for pair, path in zip(arrays, expected):
        assert [side.tolist() for side in align._trace_near_diagonal(*pair)] == [side.tolist() for side in path]
