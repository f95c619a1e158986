"""Jobs over the stored tables of a folder; each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import (byte_bpe, exact_copies, language_id, license_scan, main_text, manifest, near_duplicates, packing,
                             quality_rules, ranked_search, repeated_passages, secret_scan)
from scriptorium.sources.tables import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_passage_removal(spark: SparkSession, tables: str, window: int = 35) -> DataFrame:
    """Words per document, words removed as parts of repeated passages, and a digest of those kept."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"), window)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", F.col("n_removed_words").alias("n_removed"), F.sha2(words, 256).alias("kept_sha256"))


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which of its exact copies stays and how many there are."""
    return exact_copies.exact_copies(read_table(spark, tables, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def byte_bpe_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens per document, with digests of the ids and of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode_texts(read_table(spark, tables, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether it and its source pass the quality rules."""
    return quality_rules.judge(read_table(spark, tables, "documents")).drop("row_key")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(3)) == 1
    model = language_id.learn(docs.filter(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.extract_main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents consist of or name in a line of their own."""
    return license_scan.scan_licenses(read_table(spark, tables, "documents")).drop("row_key")


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 0.85 on shingles of four words."""
    return near_duplicates.similar_documents(read_table(spark, tables, "documents"), words_each=4, percent=85).drop("row_key", "component_key")


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences, with a checksum."""
    pieces = packing.pack_documents(read_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of known forms per document, with a digest of where they lie, and the spans of all secrets."""
    found = secret_scan.scan_secrets(read_table(spark, tables, "documents"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KNOWN_FORMS),
                        F.sha2(secret_scan.listed(of_kind(*secret_scan.KNOWN_FORMS)), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in the dataset's tree, and whether its proof holds after a tampering test.

    Of about half the documents, chosen by a checksum of their ids, the test presents the text without line ends.
    """
    docs = read_table(spark, tables, "documents")
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    presented = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf_digest(*values, F.col("text")).alias("leaf"),
                         manifest.leaf_digest(*values, presented).alias("presented"))
    folded = manifest.folded_root(F.col("document.presented"), F.col("path"))
    return manifest.build_manifest(leaves).select(
        "document.doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
