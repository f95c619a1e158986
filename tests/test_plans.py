"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from scriptorium.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["char_accuracy", "caseless_accuracy", "word_accuracy", "model_leaderboard",
                                  "line_error_rates", "model_dataset_matrix"])
def test_rates_stay_in_the_jvm(spark, tables, name):
    plan = plan_of(getattr(jobs, name)(spark, tables))
    assert not re.search(r"MapInArrow|PythonUDF|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas", plan)


def test_image_matching_has_no_nested_loops(spark, tables):
    plan = plan_of(jobs.match_images(spark, tables))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["worst_samples", "samples_with_text", "sample_lines", "explore_dataset"])
def test_top_n_is_limited_before_the_shuffle(spark, tables, name):
    plan = plan_of(getattr(jobs, name)(spark, tables))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("name", ["line_error_rates", "batch_lines", "sample_lines", "worst_samples",
                                  "read_page_lines", "confusion_counts"])
def test_no_single_partition_exchange_over_lines(spark, tables, name):
    plan = plan_of(getattr(jobs, name)(spark, tables))
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(jobs.dataset_alphabet(spark, tables))
    assert "ReadSchema: struct<dataset:string,lines:struct<text:string>>" in plan
