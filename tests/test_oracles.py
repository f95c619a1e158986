"""Queries against their reference SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from scriptorium.operators import conversion, datasets, rates
from scriptorium.plans import jobs

TABLES = ["corpus_files", "line_records", "recognitions", "dataset_meta", "model_cards", "norm_rules"]

CASES = {
    "line_error_rates": (jobs.line_error_rates, rates.LINE_ERROR_RATES_SQL),
    "char_accuracy": (jobs.char_accuracy, rates.CHAR_ACCURACY_SQL),
    "recognition_failures": (jobs.recognition_failures, rates.RECOGNITION_FAILURES_SQL),
    "worst_samples": (jobs.worst_samples, rates.WORST_SAMPLES_SQL),
    "samples_with_text": (jobs.samples_with_text, rates.SAMPLES_WITH_TEXT_SQL),
    "model_dataset_leaderboard": (jobs.model_dataset_leaderboard, rates.MODEL_DATASET_LEADERBOARD_SQL),
    "compare_model_pairs": (jobs.compare_model_pairs, rates.COMPARE_MODEL_PAIRS_SQL),
    "sample_predictions": (jobs.sample_predictions, rates.SAMPLE_PREDICTIONS_SQL),
    "model_dataset_matrix": (lambda spark, tables: jobs.model_dataset_matrix(spark, tables).drop("words", "word_edits", "wer"),
                             rates.MODEL_DATASET_MATRIX_SQL),
    "filter_split": (jobs.filter_split, datasets.FILTER_SPLIT_SQL),
    "sample_lines": (jobs.sample_lines, datasets.SAMPLE_LINES_SQL),
    "explore_dataset": (jobs.explore_dataset, datasets.EXPLORE_DATASET_SQL),
    "dataset_alphabet": (jobs.dataset_alphabet, datasets.DATASET_ALPHABET_SQL),
    "scan_work_files": (jobs.scan_work_files, conversion.SCAN_WORK_FILES_SQL),
}


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def folders(root):
    out = [os.path.join(root, "sf0.001")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, name):
    query, sql = CASES[name]
    for folder in folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        expected = con.execute(sql).fetchall()
        got = query(spark, folder).collect()
        assert _rows(got) == _rows(expected), f"{name} differs on {folder}"


def test_approx_distinct_words_within_five_percent(spark, data_root):
    folder = folders(data_root)[0]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW line_records AS SELECT * FROM read_parquet('{folder}/line_records.parquet')")
    exact = {r[0]: (r[1], r[2]) for r in con.execute(datasets.APPROX_DISTINCT_WORDS_EXACT_SQL).fetchall()}
    for r in jobs.approx_distinct_words(spark, folder).collect():
        d, n = exact[r.dataset]
        assert r.n_words == n and abs(r.distinct_words - d) <= 0.05 * d
