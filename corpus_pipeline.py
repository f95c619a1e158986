"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame; its result is stored and
read again as the next stage's documents.  All but the last return the columns of the documents.

A null text counts as empty in every stage, and repeated rows as copies of each other; of equal or similar documents
that with the smallest id stays, null last.  Texts are read whole, and an empty table gives an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scriptorium.llm.exact_copies import exact_copies
from scriptorium.llm.near_duplicates import similar_documents
from scriptorium.llm.packing import pack_documents
from scriptorium.llm.quality_rules import judge
from scriptorium.llm.repeated_passages import remove_repeated_passages
from scriptorium.llm.tables import keep_rows, stored
from scriptorium.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules and come from a source that mostly does."""
    return keep_rows(docs, judge(docs).filter("kept"), "doc_id", "text")


def exact_deduplication(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group with the same text but for white space."""
    return keep_rows(docs, exact_copies(docs).filter("kept"), "doc_id", "text")


def near_deduplication(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest id, of every group of similar ones."""
    return keep_rows(docs, similar_documents(docs).filter("row_key = component_key"), "doc_id", "text")


def passage_removal(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages of 50 words or more that occur elsewhere too."""
    plain = [f"column_{place}" for place in range(len(docs.columns))]  # names that can't clash with those of the result
    cut = remove_repeated_passages(docs.toDF(*plain), id_column=plain[docs.columns.index("doc_id")],
                                   text_column=plain[docs.columns.index("text")])
    return cut.select(*plain).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of equal length and similar cost."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("exact deduplication", exact_deduplication),
    ("near deduplication", near_deduplication),
    ("passage removal", passage_removal),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
