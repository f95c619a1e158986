"""Line datasets: rows of (text, image) with split masks, their metadata and samples.

Rows come from the ``line_records`` table (one row per dataset row, ``lines`` struct of
``text`` and ``im``) or from Arrow IPC shards read by ``sources.datasets``.  Image headers are
checked inside the JVM; only pixel work (grey conversion, Lanczos resizing) runs in NumPy on
executors.  Split masks are independent booleans: a row may be in two splits or in none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.images import decode_image, image_header, resize_lanczos, scaled_width, to_grey
from scriptorium.functions.ordinal import group_ordinal
from scriptorium.functions.partitioning import spread_for_cpu
from scriptorium.functions.text import words

SPLITS = ("train", "validation", "test")


def _check_split(split: str) -> None:
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")


def code_point_chars(text) -> F.Column:
    """Array of the code points of a text as one-character strings; null or '' gives []."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?s)."), 0)


def read_line_dataset(line_records: DataFrame, split: str | None = None) -> DataFrame:
    """Every row with its text, masks and decoded image size; invalid images flagged."""
    rows = line_records
    if split is not None:
        _check_split(split)
        rows = rows.filter(F.col(split))
    h = image_header(F.col("lines.im"))
    return rows.select("sample_id", "dataset", F.col("lines.text").alias("text"), h["width"].alias("width"),
                       h["height"].alias("height"), h["channels"].alias("channels"), h["ok"].alias("image_ok"),
                       "train", "validation", "test")


def filter_split(line_records: DataFrame, split: str = "validation", dataset: str | None = None) -> DataFrame:
    """Rows of one split (by its mask), optionally of one dataset."""
    _check_split(split)
    rows = line_records.filter(F.col(split))
    if dataset is not None:
        rows = rows.filter(F.col("dataset") == dataset)
    return rows.select("sample_id", "dataset", F.col("lines.text").alias("text"), "train", "validation", "test")


def _sample_key(seed: int) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("sample_id").cast("string")))


def _split_rows(rows: DataFrame, splits: Sequence[str]) -> DataFrame:
    """One row per (row, split whose mask is true), for the requested splits."""
    for s in splits:
        _check_split(s)
    tagged = F.filter(F.array(*[F.when(F.col(s), F.lit(s)) for s in splits]), lambda v: v.isNotNull())
    return rows.withColumn("split", F.explode(tagged))


def sample_lines(line_records: DataFrame, n: int = 3, seed: int = 0, dataset: str | None = None,
                 splits: Sequence[str] | str = SPLITS) -> DataFrame:
    """Up to ``n`` seeded random rows per split, without replacement.

    Rows are ranked by the md5 hex of ``seed:sample_id`` (ties by sample_id), so the same seed
    gives the same rows whatever the partitioning.  The top-n filter over a ranking window is
    planned as a per-partition group limit, so each task forwards at most ``n`` rows per split.
    """
    if isinstance(splits, str):
        splits = SPLITS if splits == "all" else (splits,)
    rows = line_records if dataset is None else line_records.filter(F.col("dataset") == dataset)
    tagged = _split_rows(rows.select("sample_id", "dataset", F.col("lines.text").alias("text"), *SPLITS), splits)
    order = Window.partitionBy("split").orderBy(_sample_key(seed), F.col("sample_id"))
    return (tagged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select("split", F.col("rank").cast("int").alias("rank"), "sample_id", "dataset", "text"))


def explore_samples(line_records: DataFrame, n: int = 3, seed: int = 0) -> DataFrame:
    """Per dataset and split, up to ``n`` seeded random rows with their text and image size."""
    rows = line_records.select("sample_id", "dataset", F.col("lines.text").alias("text"),
                               F.octet_length("lines.im").cast("int").alias("im_bytes"), *SPLITS)
    tagged = _split_rows(rows, SPLITS)
    order = Window.partitionBy("dataset", "split").orderBy(_sample_key(seed), F.col("sample_id"))
    return (tagged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select("dataset", "split", F.col("rank").cast("int").alias("rank"), "sample_id", "text", "im_bytes"))


META_MAP = T.MapType(T.StringType(), T.StringType())


def dataset_profile(line_records: DataFrame, dataset_meta: DataFrame) -> DataFrame:
    """Per dataset: stored metadata without the alphabet, stored alphabet size and row counts."""
    parsed = F.from_json(F.col("meta"), META_MAP)
    meta = dataset_meta.select(
        "dataset",
        F.coalesce(F.map_filter(parsed, lambda k, v: k != "alphabet"), F.create_map().cast(META_MAP)).alias("meta"),
        F.size(F.from_json(parsed["alphabet"], META_MAP)).alias("_alphabet"))
    meta = meta.select("dataset", "meta",
                       F.when(F.col("_alphabet") >= 0, F.col("_alphabet")).cast("int").alias("stored_alphabet_size"))
    counts = line_records.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("train").alias("n_train"),
        F.count_if("validation").alias("n_validation"), F.count_if("test").alias("n_test"),
        F.count_if(~(F.col("train") | F.col("validation") | F.col("test"))).alias("n_unassigned"))
    out = meta.join(counts, "dataset", "full_outer")
    zero = F.lit(0).cast("long")
    return out.select("dataset", F.coalesce("meta", F.create_map().cast(META_MAP)).alias("meta"),
                      "stored_alphabet_size",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("n_rows", "n_train", "n_validation", "n_test", "n_unassigned")])


def dataset_alphabet(line_records: DataFrame) -> DataFrame:
    """Count of every code point of the transcriptions per dataset.

    Partial aggregation counts characters inside each task first, so a dataset holding a large
    share of the rows sends one row per distinct character per task through the shuffle.
    """
    chars = line_records.select("dataset", F.explode(code_point_chars(F.col("lines.text"))).alias("char"))
    return chars.groupBy("dataset", "char").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_words(line_records: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct words (HyperLogLog++, mergeable per task) and exact word count per dataset."""
    tokens = line_records.select("dataset", F.explode(words(F.col("lines.text"))).alias("word"))
    return (tokens.groupBy("dataset")
            .agg(F.approx_count_distinct("word", relative_error).alias("distinct_words"),
                 F.count(F.lit(1)).alias("n_words")))


def parse_rule(rule: str) -> tuple[str, str]:
    """'SRC:=DST,DST,...' of hexadecimal code points (any case or digit count, spaces ignored)."""
    source, _, targets = rule.replace(" ", "").partition(":=")
    if not source:
        raise ValueError(f"rule without a source: {rule!r}")
    dst = "".join(chr(int(t, 16)) for t in targets.split(",") if t)
    return chr(int(source, 16)), dst


def ordered_rules(norm_rules: DataFrame, rule_set: str) -> list[tuple[str, str]]:
    """The rules of one set in application order (sort_index, then rule text).

    Rule tables are short configuration lists; they are the only rows this module brings to the
    driver.
    """
    rows = (norm_rules.filter(F.col("rule_set") == rule_set).select("sort_index", "rule")
            .orderBy("sort_index", "rule").collect())
    return [parse_rule(r["rule"]) for r in rows]


def apply_rules(text: F.Column, rules: Sequence[tuple[str, str]]) -> F.Column:
    """Replace every occurrence of each source character, rule after rule, inside the JVM."""
    out = text
    for source, target in rules:
        out = F.replace(out, F.lit(source), F.lit(target))
    return out


def normalize_text(line_records: DataFrame, norm_rules: DataFrame, rule_set: str = "diplomatic_to_normal") -> DataFrame:
    """Every row's text with one rule set applied in order; null stays null."""
    rules = ordered_rules(norm_rules, rule_set)
    text = F.col("lines.text")
    return line_records.select("sample_id", text.alias("text"), apply_rules(text, rules).alias("normalized"))


PREPARED = T.StructType([
    T.StructField("sample_id", T.LongType()), T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("new_width", T.IntegerType()),
    T.StructField("new_height", T.IntegerType()), T.StructField("mean_value", T.DoubleType()),
])


def _prepare_batches(height: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("sample_id").to_pylist()
            out = {f.name: [] for f in PREPARED.fields}
            for sid, data in zip(ids, batch.column("im").to_pylist()):
                pixels = decode_image(data)
                if pixels is None:
                    continue
                grey = to_grey(pixels)
                h, w = grey.shape
                new_w = max(scaled_width(w, h, height), 1)
                resized = resize_lanczos(grey, height, new_w)
                out["sample_id"].append(sid)
                out["width"].append(w)
                out["height"].append(h)
                out["new_width"].append(new_w)
                out["new_height"].append(height)
                out["mean_value"].append(float(resized.astype(np.float64).mean() / 255.0))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("sample_id", pa.int64()), ("width", pa.int32()), ("height", pa.int32()),
                ("new_width", pa.int32()), ("new_height", pa.int32()), ("mean_value", pa.float64())]))
    return run


def prepare_line_images(line_records: DataFrame, height: int = 48) -> DataFrame:
    """Grey, Lanczos-resized to ``height`` (aspect kept), scaled to 0-1: sizes and mean per valid image."""
    valid = line_records.filter(image_header(F.col("lines.im"))["ok"]).select("sample_id", F.col("lines.im").alias("im"))
    return spread_for_cpu(valid).mapInArrow(_prepare_batches(height), PREPARED)


def batch_lines(line_records: DataFrame, batch_size: int = 8) -> DataFrame:
    """Consecutive valid images per shard in padded batches, widest first within a batch.

    Row positions within a shard come from ``group_ordinal`` (bounded buckets and offsets), so
    a shard of any size is never sorted in one task; the batches themselves (at most
    ``batch_size`` rows) are windowed.
    """
    h = image_header(F.col("lines.im"))
    valid = (line_records.filter(h["ok"])
             .select("shard", "row_index", "sample_id", h["width"].alias("true_width"), h["height"].alias("_height")))
    numbered = group_ordinal(valid, ["shard"], ["row_index", "sample_id"])
    batched = numbered.withColumn("batch_no", F.floor(F.col("ordinal") / batch_size).cast("int"))
    batch = Window.partitionBy("shard", "batch_no")
    order = batch.orderBy(F.col("true_width").desc(), F.col("sample_id"))
    return batched.select(
        "shard", "batch_no", (F.row_number().over(order) - 1).cast("int").alias("pos"), "sample_id", "true_width",
        F.max("true_width").over(batch).alias("padded_width"), F.max("_height").over(batch).alias("padded_height"))


PADDED = T.StructType([
    T.StructField("split", T.StringType()), T.StructField("batch_no", T.LongType()), T.StructField("sample_ids", T.ArrayType(T.LongType())),
    T.StructField("texts", T.ArrayType(T.StringType())), T.StructField("widths", T.ArrayType(T.IntegerType())),
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()), T.StructField("pixels", T.ArrayType(T.FloatType()))])


def _pad(lines: pa.Table) -> pa.Table:
    """One batch as one row: images side by side in a box of zeros, widest first."""
    rows = lines.select(["sample_id", "text"]).to_pylist()
    images = [to_grey(decode_image(im.as_py())) for im in lines["im"]]
    order = sorted(range(len(rows)), key=lambda row: (-images[row].shape[1], rows[row]["sample_id"]))
    height, width = (max(image.shape[axis] for image in images) for axis in (0, 1))
    pixels = np.zeros((len(rows), height, width), np.float32)
    for place, row in enumerate(order):
        image = images[row]
        pixels[place, :image.shape[0], :image.shape[1]] = image / np.float32(255)
    return pa.table({
        "split": lines["split"][:1], "batch_no": lines["batch_no"][:1], "sample_ids": pa.array([[rows[row]["sample_id"] for row in order]], pa.list_(pa.int64())),
        "texts": pa.array([[rows[row]["text"] for row in order]], pa.list_(pa.string())),
        "widths": pa.array([[images[row].shape[1] for row in order]], pa.list_(pa.int32())), "height": pa.array([height], pa.int32()),
        "width": pa.array([width], pa.int32()), "pixels": pa.ListArray.from_arrays(pa.array([0, pixels.size], pa.int32()), pa.array(pixels.ravel()))})


def padded_batches(lines: DataFrame, batch_size: int = 8) -> DataFrame:
    """Pixel batches of each split, ready for a recogniser: consecutive lines by ``sample_id``, widest first in a batch.

    ``pixels`` holds grey values from 0 to 1, image after image and row by row, filled up with 0 at the right and at
    the bottom to the batch's ``width`` and ``height``; ``widths`` are the true ones.  Lines without a complete image are
    left out, texts may be null, and a line of two splits counts in both.
    """
    split = F.explode(F.array_compact(F.array(*(F.when(F.col(name), F.lit(name)) for name in SPLITS))))
    readable = lines.filter(image_header(F.col("lines.im"))["ok"]).select(
        split.alias("split"), "sample_id", F.col("lines.text").alias("text"), F.col("lines.im").alias("im"))
    numbered = group_ordinal(readable, ["split"], ["sample_id", "text"])
    return numbered.withColumn("batch_no", F.expr(f"ordinal div {batch_size}")).groupBy("split", "batch_no").applyInArrow(_pad, PADDED)


# Reference SQL (DuckDB) for the dataset queries, over tables registered under their names.
FILTER_SPLIT_SQL = """
SELECT sample_id, dataset, lines.text AS text, train, validation, test FROM line_records WHERE validation
"""

SAMPLE_LINES_SQL = """
SELECT split, rank::INTEGER AS rank, sample_id, dataset, text FROM (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY md5('0:' || sample_id::VARCHAR), sample_id) AS rank
  FROM (SELECT sample_id, dataset, lines.text AS text, 'train' AS split FROM line_records WHERE train
        UNION ALL SELECT sample_id, dataset, lines.text, 'validation' FROM line_records WHERE validation
        UNION ALL SELECT sample_id, dataset, lines.text, 'test' FROM line_records WHERE test)) WHERE rank <= 3
"""

EXPLORE_DATASET_SQL = """
SELECT dataset, split, rank::INTEGER AS rank, sample_id, text, im_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, split ORDER BY md5('0:' || sample_id::VARCHAR), sample_id) AS rank
  FROM (SELECT sample_id, dataset, lines.text AS text, octet_length(lines.im)::INTEGER AS im_bytes, 'train' AS split
        FROM line_records WHERE train
        UNION ALL SELECT sample_id, dataset, lines.text, octet_length(lines.im)::INTEGER, 'validation'
        FROM line_records WHERE validation
        UNION ALL SELECT sample_id, dataset, lines.text, octet_length(lines.im)::INTEGER, 'test'
        FROM line_records WHERE test)) WHERE rank <= 3
"""

DATASET_ALPHABET_SQL = """
SELECT dataset, ch AS char, count(*) AS n
FROM (SELECT dataset, unnest(string_split(lines.text, '')) AS ch FROM line_records
      WHERE lines.text IS NOT NULL AND lines.text <> '')
GROUP BY ALL
"""

APPROX_DISTINCT_WORDS_EXACT_SQL = """
SELECT dataset, count(DISTINCT w) AS distinct_words, count(*) AS n_words
FROM (SELECT dataset, unnest(regexp_extract_all(lines.text, '\\S+')) AS w FROM line_records) GROUP BY dataset
"""
