"""Dataset runs: writing line dataset shards, building them from pages, exploring them.

The shard writer stores the rows it accepts as Arrow IPC shards with the dataset's alphabet in
their metadata, quarantines the rows it rejects (null text or unreadable image) as Parquet, and
reports per dataset.  The loader reads such files, and those of others, into one table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.images import image_header
from scriptorium.operators.datasets import code_point_chars, dataset_profile, explore_samples
from scriptorium.sources.datasets import load_files, write_shards

SPLIT_SHARES = (0.8, 0.1)


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def dataset_metadata(rows: DataFrame, meta: dict | None = None) -> DataFrame:
    """(dataset, meta, alphabet_size): ``meta`` with the counts of the dataset's characters added, as JSON.

    A dataset's alphabet has at most as many entries as there are code points.
    """
    counts = (rows.select("dataset", F.explode_outer(code_point_chars(F.col("text"))).alias("char"))
              .groupBy("dataset", "char").agg(F.count(F.lit(1)).alias("n")))
    entries = F.array_sort(F.collect_list(F.when(F.col("char").isNotNull(), F.struct("char", "n"))))
    given = json.dumps(meta or {}, ensure_ascii=False)[:-1] + (", " if meta else "")
    return (counts.groupBy("dataset").agg(entries.alias("alphabet"))
            .select("dataset", F.concat(F.lit(given + '"alphabet": '), F.to_json(F.map_from_entries("alphabet")),
                                        F.lit("}")).alias("meta"),
                    F.size("alphabet").alias("alphabet_size")))


def write_line_dataset(spark: SparkSession, rows: DataFrame, folder: str, meta: dict | None = None) -> DataFrame:
    """Write line rows as shards under ``folder/<dataset>/`` and report per dataset.

    ``rows`` has the ``line_records`` layout (dataset, sample_id, lines{text, im}, masks).  Rows
    with null text or an invalid image go to ``folder/_rejected`` instead.  Masks are kept as
    stored.  Writing to a folder again replaces its rows.  Returns dataset, n_rows, n_train,
    n_validation, n_test, alphabet_size, n_rejected.
    """
    folder = folder.rstrip("/")
    h = image_header(F.col("lines.im"))
    flat = rows.select("dataset", "sample_id", F.col("lines.text").alias("text"), F.col("lines.im").alias("im"),
                       "train", "validation", "test", (F.col("lines.text").isNotNull() & h["ok"]).alias("_ok"))
    accepted = flat.filter("_ok").drop("_ok")
    metadata = _store(dataset_metadata(accepted, meta), f"{folder}/_metadata")
    shards = write_shards(accepted, metadata.select("dataset", "meta"), folder)
    rejected = _store(flat.filter(~F.col("_ok"))
                      .select("dataset", "sample_id", F.when(F.col("text").isNull(), F.lit("null text"))
                              .otherwise(F.lit("unreadable image")).alias("reason")), f"{folder}/_rejected")
    counts = ("n_rows", "n_train", "n_validation", "n_test")
    written = shards.groupBy("dataset").agg(*(F.sum(c).alias(c) for c in counts))
    return (written.join(rejected.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rejected")), "dataset", "full_outer")
            .join(metadata.select("dataset", "alphabet_size"), "dataset", "left")
            .select("dataset", *(F.coalesce(c, F.lit(0)).alias(c) for c in (*counts, "alphabet_size", "n_rejected"))))


def load_dataset_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Load line dataset files, given as (path, content), into one line table.

    Every file is read once.  Stores under ``folder``: ``loaded`` (the lines), ``metadata`` (path,
    JSON object or null, number of lines of each readable file) and ``unreadable`` (path of each
    file that is no complete dataset file; nothing of it is loaded).  Returns the lines.
    """
    folder = folder.rstrip("/")
    loaded = _store(load_files(files), f"{folder}/loaded")
    about = loaded.filter(F.col("row_index").isNull())
    _store(about.filter("readable").select("path", "meta", "n_lines"), f"{folder}/metadata")
    _store(about.filter("not readable").select("path"), f"{folder}/unreadable")
    return (loaded.filter(F.col("row_index").isNotNull())
            .select("path", "row_index", "text", "im", "train", "validation", "test"))


def hash_splits(key: F.Column, shares: tuple[float, float] = SPLIT_SHARES) -> dict[str, F.Column]:
    """Exclusive train / validation / test masks from a stable hash of ``key``."""
    u = F.pmod(F.xxhash64(key, F.lit("split")), F.lit(1_000_000)) / 1_000_000.0
    return {"train": u < shares[0], "validation": (u >= shares[0]) & (u < shares[0] + shares[1]),
            "test": u >= shares[0] + shares[1]}


def explore_dataset(line_records: DataFrame, dataset_meta: DataFrame, n: int = 3, seed: int = 0) -> dict[str, DataFrame]:
    """The profile of every dataset and up to ``n`` seeded random lines of each split."""
    return {"profile": dataset_profile(line_records, dataset_meta),
            "samples": explore_samples(line_records, n, seed)}


def build_line_dataset(spark: SparkSession, files: DataFrame, base: str, folder: str) -> DataFrame:
    """Turn transcribed pages and their page images into line dataset shards.

    One dataset per (variant, work), named ``<variant>_<work>``.  Each line becomes a row with
    its text and the crop of its page image; split masks come from a stable hash of the line's
    key.  Lines whose page image is missing or does not decode are quarantined by the writer.
    """
    from scriptorium.operators.line_images import extract_line_images
    from scriptorium.sources.corpus import with_layout
    crops = extract_line_images(files, base)
    keyed = with_layout(crops, base).withColumn("dataset", F.concat_ws("_", "root", "work"))
    key = F.concat_ws("\u0000", "path", F.col("region_pos").cast("string"), F.col("line_pos").cast("string"))
    masks = hash_splits(key)
    rows = keyed.select("dataset", F.xxhash64(key).alias("sample_id"),
                        F.struct(F.col("text"), F.col("im")).alias("lines"),
                        masks["train"].alias("train"), masks["validation"].alias("validation"),
                        masks["test"].alias("test"))
    # The writer reads its input several times (alphabet, shards, quarantine, counts); storing
    # the crops once keeps XML parsing and cropping to a single pass.
    staged = f"{folder.rstrip('/')}/_lines"
    rows.write.mode("overwrite").parquet(staged)
    return write_line_dataset(spark, spark.read.parquet(staged), folder,
                              {"type": "line_recognition_baseline", "source": "pages"})
