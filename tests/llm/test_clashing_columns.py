"""Operators on tables whose own columns have the names of results; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import passage_removal
from scriptorium.llm.chat_format import read_conversations


def test_passage_removal_keeps_all_columns(spark, scratch):
    shared = " ".join(f"word{number}" for number in range(60))
    rows = [(1, f"{shared} one", 7, "a"), (2, f"two {shared}", 8, "b"), (3, None, 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, `a.b` string")
    docs.write.parquet(scratch + "/docs")
    cut = passage_removal(spark, spark.read.parquet(scratch + "/docs"), scratch)
    assert cut.columns == docs.columns
    assert sorted((row[0], (row[1] or "").strip(), row[2], row[3]) for row in cut.collect()) == [(1, "one", 7, "a"), (2, "two", 8, "b"), (3, "", 9, None)]
    assert passage_removal(spark, docs.limit(0), scratch).collect() == []


def test_turns_are_replaced(spark):
    read = read_conversations(spark.createDataFrame([("",), (None,)], "written string").withColumn("turns", F.lit(5)))
    assert read.columns == ["written", "turns"] and [row.turns for row in read.collect()] == [[], []]
