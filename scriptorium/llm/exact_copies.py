"""Exact copies among documents, found batch by batch against immutable snapshots.

A snapshot holds the texts of one batch with their digests, stored without a shuffle, and per bucket of
digests a static filter.  A new batch first groups its own copies.  Each new digest is screened by the
filters; for the few that pass, one text of the batch and one of the snapshot are fetched and compared themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.fuse_filter import build_filter, may_contain
from scriptorium.llm.tables import join_groups, row_key, stored

FILTER_SCHEMA = "bucket int, seed int, segment int, span long, cells binary"


@dataclass(frozen=True)
class Snapshot:
    """Stored tables of one batch: ``texts`` (row, digest, bucket, text) and ``filters`` (per bucket)."""

    texts: DataFrame
    filters: DataFrame


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _digest(text: Column) -> Column:
    """SHA-256 as bytes, half as long as its hexadecimal form."""
    return F.unhex(F.sha2(text, 256))


def _bucket(digest: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(buckets)).cast("int")


def _digest_keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first 64 bits of digests."""
    return np.array([int.from_bytes(digest[:8]) for digest in digests.to_pylist()], dtype=np.uint64)


def _filter(bucket: pa.Table) -> pa.Table:
    seed, segment, span, cells = build_filter(_digest_keys(bucket["digest"]))
    return pa.table({"bucket": pa.array([bucket["bucket"][0].as_py()], pa.int32()), "seed": pa.array([seed], pa.int32()),
                     "segment": pa.array([segment], pa.int32()), "span": pa.array([span], pa.int64()),
                     "cells": pa.array([cells.tobytes()], pa.binary())})


def _screen(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(incoming) or not len(filters):
        return incoming.select(["digest", "row_key"]).slice(0, 0)
    made = filters.to_pylist()[0]
    passed = may_contain(_digest_keys(incoming["digest"]), made["seed"], made["segment"], made["span"],
                         np.frombuffer(made["cells"], dtype=np.uint16))
    return incoming.select(["digest", "row_key"]).filter(pa.array(passed))


def take_snapshot(docs: DataFrame, text_column: str = "text") -> Snapshot:
    """Store the normalised texts of ``docs`` and the filters of their digests."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = docs.select(F.monotonically_increasing_id().alias("row"), normalised(F.col(text_column)).alias("text"))
    texts = stored(spark, text.withColumn("digest", _digest(F.col("text"))).withColumn("bucket", _bucket(F.col("digest"), buckets)),
                   "snapshot_texts")
    filters = stored(spark, texts.select("bucket", "digest").distinct().groupBy("bucket").applyInArrow(_filter, FILTER_SCHEMA),
                     "snapshot_filters")
    return Snapshot(texts, filters)


def known_digests(docs: DataFrame, groups: DataFrame, snapshot: Snapshot, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Digests of the new ``groups`` (digest, row_key of one member) whose text the snapshot holds.

    Column ``same_bytes`` tells whether the texts are equal, as they are unless SHA-256 collides.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    passed = (groups.select("digest", "row_key", _bucket(F.col("digest"), buckets).alias("bucket")).groupBy("bucket")
              .cogroup(snapshot.filters.groupBy("bucket")).applyInArrow(_screen, "digest binary, row_key long"))
    known = passed.join(snapshot.texts.groupBy("digest").agg(F.min("row").alias("row")), "digest")
    wanted = known.select("digest", F.explode(F.create_map(F.lit(True), "row_key", F.lit(False), "row")).alias("new", "key"))
    texts = docs.select(F.lit(True).alias("new"), row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text")).union(
        snapshot.texts.select(F.lit(False), "row", "text"))
    # hashing the few wanted keys lets the texts stream past unsorted
    pairs = (texts.join(wanted.hint("shuffle_hash"), ["new", "key"]).groupBy("digest")
             .agg(F.min(F.when(F.col("new"), F.col("text"))).alias("new_text"), F.min(F.when(~F.col("new"), F.col("text"))).alias("text")))
    return pairs.select("digest", (normalised(F.col("new_text")) == F.col("text")).alias("same_bytes"))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row of ``docs``, which of its exact copies stays.

    Texts are equal when identical without ASCII white space; null counts as empty.  Of equal
    texts the one with the most characters as written stays, then the smallest id (null last).
    Half the rows, by a hash of their ids, are taken as the standing snapshot and the other
    half as the new batch.

    Returns one row per input row: ``doc_id, row_key, keep_id, keep_key, group_size, kept, text_sha256``.
    Repeated rows (same id and text) share a key and are marked alike.  An empty
    table gives an empty table; other columns of ``docs`` play no part.  ``docs`` is read several times.
    """
    spark = docs.sparkSession
    new = F.pmod(F.xxhash64(F.col(f"`{id_column}`").cast("string")), F.lit(2)) == 1
    text = F.col(f"`{text_column}`")
    rows = stored(spark, docs.select(
        F.col(f"`{id_column}`").alias("doc_id"), row_key(id_column, text_column).alias("row_key"), new.alias("new"),
        F.length(F.coalesce(text, F.lit(""))).alias("n_chars"), _digest(normalised(text)).alias("text_sha256")),
        "document_digests")
    snapshot = take_snapshot(docs.filter(~new), text_column)
    incoming = (rows.filter("new").groupBy(F.col("text_sha256").alias("digest")).agg(F.min("row_key").alias("row_key")))
    links = (stored(spark, known_digests(docs.filter(new), incoming, snapshot, id_column, text_column), "known_digests")
             .filter("same_bytes").select(F.col("digest").alias("text_sha256"), F.lit(True).alias("link")))
    # each half has groups of its own; a link, which is a row among theirs, makes one of two
    best = F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    halves = {"new": F.col("new"), "old": ~F.col("new")}
    marked = join_groups(rows.unionByName(links, allowMissingColumns=True), ["text_sha256"], [
        F.max("link").alias("linked"), *(F.min(F.when(half, best)).alias(f"best_{name}") for name, half in halves.items()),
        *(F.count(F.when(half, 1)).alias(f"size_{name}") for name, half in halves.items())], F.col("row_key")).filter("link is null")
    chosen = marked.withColumns({
        "best": F.when(F.col("linked"), F.least("best_new", "best_old")).when(F.col("new"), F.col("best_new")).otherwise(F.col("best_old")),
        "group_size": F.when(F.col("linked"), F.col("size_new") + F.col("size_old")).when(F.col("new"), F.col("size_new")).otherwise(F.col("size_old"))})
    return chosen.select("doc_id", "row_key", F.col("best.doc_id").alias("keep_id"), F.col("best.row_key").alias("keep_key"),
                         "group_size", (F.col("row_key") == F.col("best.row_key")).alias("kept"), F.lower(F.hex("text_sha256")).alias("text_sha256"))
