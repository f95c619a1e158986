"""Character alignments and the error analyses built on them.

Only the alignment itself runs in Python: ``mapInArrow`` hands Arrow batches of scored lines to the
NumPy block aligner and gets an ``array<struct<gt_char, pred_char>>`` column back.  Everything
after that (exploding mismatches, counting, ranking, marking) is built-in Spark.  Error analyses
align only lines whose JVM-side edit distance is non-zero; matching lines add no mismatch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.align import ALIGNMENT_TYPE, alignment_array, mismatch_arrays
from scriptorium.functions.text import GAP_SIGN, characters, error_kind, error_label, safe_ratio
from scriptorium.operators.rates import with_fallback
from scriptorium.operators.recognitions import scored_models, scored_recognitions
from scriptorium.session import stored

ALIGNMENT_SPARK_TYPE = T.ArrayType(T.StructType([
    T.StructField("gt_char", T.StringType()), T.StructField("pred_char", T.StringType())]))


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        truths = batch.column("ground_truth").to_pylist()
        preds = batch.column("prediction").to_pylist()
        names = batch.schema.names
        distances = batch.column("_distance").to_pylist() if "_distance" in names else None
        aligned = alignment_array(truths, preds, distances)
        keep = [i for i, n in enumerate(names) if n != "_distance"]
        schema = pa.schema([batch.schema.field(i) for i in keep]).append(pa.field("alignment", ALIGNMENT_TYPE))
        yield pa.RecordBatch.from_arrays([batch.column(i) for i in keep] + [aligned], schema=schema)


def add_alignment(pairs: DataFrame) -> DataFrame:
    """Add ``alignment`` to rows with non-null ``ground_truth`` and ``prediction`` columns.

    Of pairs with a very large edit table the aligner fills only a diagonal band, its width being
    the pair's edit distance (a ``_distance`` column when present, else computed bit-parallel).
    """
    fields = [f for f in pairs.schema.fields if f.name != "_distance"]
    schema = T.StructType(fields + [T.StructField("alignment", ALIGNMENT_SPARK_TYPE)])
    return pairs.mapInArrow(_align_batches, schema)


EVENT_KEYS = ["model", "dataset", "sample_id"]
MISMATCHES = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("sample_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("gt_char", T.StringType()), T.StructField("pred_char", T.StringType()),
])


def _mismatch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, positions, chars = mismatch_arrays(batch.column("ground_truth").to_pylist(),
                                                 batch.column("prediction").to_pylist())
        take = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(k).take(take) for k in EVENT_KEYS]
            + [pa.array(positions, pa.int32()), chars.field("gt_char"), chars.field("pred_char")],
            names=[f.name for f in MISMATCHES.fields])


def unequal_lines(recognitions: DataFrame) -> DataFrame:
    """Keys and texts of the scored lines with at least one edit: the only lines that carry mismatches."""
    return (scored_recognitions(recognitions)
            .filter(F.col("ground_truth") != F.col("prediction"))
            .select(*EVENT_KEYS, "ground_truth", "prediction"))


def mismatches(recognitions: DataFrame) -> DataFrame:
    """(model, dataset, sample_id, pos, gt_char, pred_char) for every unequal aligned pair.

    Only mismatches leave the Python worker, a few percent of all aligned positions, and lines
    whose JVM-side edit distance is 0 never reach it.
    """
    return unequal_lines(recognitions).mapInArrow(_mismatch_batches, MISMATCHES)


LINE_MISMATCHES = T.StructType([*MISMATCHES.fields[:3], T.StructField("chars", T.IntegerType()),
                                T.StructField("mismatches", T.ArrayType(T.StructType(MISMATCHES.fields[3:])))])


def _line_mismatch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, positions, chars = mismatch_arrays(batch.column("ground_truth").to_pylist(), batch.column("prediction").to_pylist())
        found = pa.StructArray.from_arrays([pa.array(positions, pa.int32()), chars.field("gt_char"), chars.field("pred_char")],
                                           names=["pos", "gt_char", "pred_char"])
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in (*EVENT_KEYS, "chars")),
                                          pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)], names=LINE_MISMATCHES.names)


def line_mismatches(recognitions: DataFrame) -> DataFrame:
    """Every scored line with its truth length and all its unequal aligned pairs, in order of position."""
    truth = F.coalesce("ground_truth", "prediction").alias("ground_truth")  # a line without a truth has no mismatch
    return scored_recognitions(recognitions).select(*EVENT_KEYS, F.length("ground_truth").alias("chars"), truth, "prediction") \
        .mapInArrow(_line_mismatch_batches, LINE_MISMATCHES)


def _unequal(pair: Column) -> Column:
    return ~pair["gt_char"].eqNullSafe(pair["pred_char"])


def align_lines(recognitions: DataFrame) -> DataFrame:
    """Every scored line with its character alignment."""
    scored = scored_recognitions(recognitions).select("model", "dataset", "sample_id", "ground_truth", "prediction")
    return add_alignment(scored).select("model", "dataset", "sample_id", "alignment")


def aligned_mismatching_lines(recognitions: DataFrame) -> DataFrame:
    """Scored lines with at least one edit, aligned."""
    return add_alignment(unequal_lines(recognitions))


def error_events(recognitions: DataFrame) -> DataFrame:
    """One row per unequal aligned pair, with its position, kind and label."""
    return mismatches(recognitions).select(
        "model", "dataset", "sample_id", "pos", error_kind("gt_char", "pred_char").alias("kind"),
        "gt_char", "pred_char", error_label("gt_char", "pred_char").alias("label"))


def confusion_counts(recognitions: DataFrame) -> DataFrame:
    """Count of each unequal (truth, prediction) character pair per model, with its label."""
    events = error_events(recognitions)
    return (events.groupBy("model", "gt_char", "pred_char").agg(F.count(F.lit(1)).alias("n"))
            .select("model", "gt_char", "pred_char", error_label("gt_char", "pred_char").alias("label"), "n"))


def error_totals(recognitions: DataFrame) -> DataFrame:
    """Total errors and distinct error labels per model with at least one scored line."""
    models = scored_models(recognitions)
    counts = (confusion_counts(recognitions).groupBy("model")
              .agg(F.sum("n").alias("total_errors"), F.count_distinct("label").alias("distinct_errors")))
    return (models.join(counts, "model", "left")
            .select("model", F.coalesce("total_errors", F.lit(0)).cast("long").alias("total_errors"),
                    F.coalesce("distinct_errors", F.lit(0)).cast("long").alias("distinct_errors")))


def top_errors(recognitions: DataFrame, top_n: int = 20) -> DataFrame:
    """Commonest error labels per model, as a percentage of all that model's errors."""
    counts = confusion_counts(recognitions).groupBy("model", "label").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("model").orderBy(F.col("n").desc(), F.col("label").asc())
    return (counts
            .withColumn("total", F.sum("n").over(Window.partitionBy("model")))
            .withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top_n)
            .select("model", "rank", "label", "n", (100.0 * F.col("n") / F.col("total")).alias("pct")))


def confusion_matrix(recognitions: DataFrame, top_n: int = 20) -> DataFrame:
    """Dense top_n x top_n substitution matrix per model over its most error-prone truth characters."""
    counts = stored(confusion_counts(recognitions), "confusion_counts")
    char_errors = (counts.filter(F.col("gt_char").isNotNull())
                   .groupBy("model", F.col("gt_char").alias("char")).agg(F.sum("n").alias("errors")))
    order = Window.partitionBy("model").orderBy(F.col("errors").desc(), F.col("char").asc())
    axes = (char_errors.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") <= top_n)
            .groupBy("model").agg(F.collect_list("char").alias("chars")))
    # The grid is the output itself: at most top_n x top_n cells per model, from a bounded list.
    grid = (axes.select("model", F.explode("chars").alias("gt_char"), "chars")
            .select("model", "gt_char", F.explode("chars").alias("pred_char")))
    substitutions = counts.filter(F.col("gt_char").isNotNull() & F.col("pred_char").isNotNull()) \
        .select("model", "gt_char", "pred_char", F.col("n").alias("_n"))
    return (grid.join(substitutions, ["model", "gt_char", "pred_char"], "left")
            .select("model", "gt_char", "pred_char",
                    F.when(F.col("gt_char") == F.col("pred_char"), F.lit(0))
                    .otherwise(F.coalesce("_n", F.lit(0))).cast("long").alias("n")))


def compare_errors(recognitions: DataFrame, top_n: int = 10) -> DataFrame:
    """Top error labels pooled over all models, with each model's count or 0."""
    counts = stored(confusion_counts(recognitions), "confusion_counts")
    pooled = counts.groupBy("label").agg(F.sum("n").alias("total"))
    order = Window.orderBy(F.col("total").desc(), F.col("label").asc())
    top = (pooled.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_n)
           .agg(F.collect_list(F.struct("rank", "label")).alias("top")))
    models = scored_models(recognitions)
    grid = models.select("model", F.explode(top.scalar()).alias("t")) \
        .select(F.col("t.rank").cast("int").alias("rank"), F.col("t.label").alias("label"), "model")
    per_model = counts.groupBy("model", "label").agg(F.sum("n").alias("_n"))
    return (grid.join(per_model, ["model", "label"], "left")
            .select("rank", "label", "model", F.coalesce("_n", F.lit(0)).cast("long").alias("n")))


def compare_errors_wide(recognitions: DataFrame, top_n: int = 10) -> DataFrame:
    """``compare_errors`` as one row per label with one count column per model.

    The model names become columns, so they are the only values brought to the driver.
    """
    long = compare_errors(recognitions, top_n)
    names = [r["model"] for r in long.select("model").distinct().orderBy("model").collect()]
    return long.groupBy("rank", "label").pivot("model", names).agg(F.first("n")).orderBy("rank")


def _normalise_label_query(value: str) -> str:
    return value.replace("''", GAP_SIGN)


def samples_with_error(recognitions: DataFrame, value: str, n: int = 5,
                       fallback: bool = False, seed: int = 0) -> DataFrame:
    """Per model the first ``n`` lines (by dataset, sample_id) with a mismatch whose label contains ``value``.

    ``fallback`` gives a model without any such line ``n`` seeded random lines instead.
    """
    wanted = _normalise_label_query(value)
    texts = scored_recognitions(recognitions).select(*EVENT_KEYS, "ground_truth", "prediction")
    hits = (mismatches(recognitions).filter(error_label("gt_char", "pred_char").contains(wanted))
            .select(*EVENT_KEYS).distinct().join(texts.select(*EVENT_KEYS), EVENT_KEYS, "left_semi"))
    order = Window.partitionBy("model").orderBy("dataset", "sample_id")
    first = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    found = (first.join(texts, EVENT_KEYS)
             .select("model", F.col("rank").cast("int").alias("rank"), "dataset", "sample_id", "ground_truth",
                     "prediction"))
    return with_fallback(found, texts, n, seed) if fallback else found


def highlight_errors(recognitions: DataFrame, open_mark: str = "[", close_mark: str = "]") -> DataFrame:
    """Lines with mismatches, the prediction marked: wrong characters bracketed, deletions as '_'."""
    aligned = aligned_mismatching_lines(recognitions)

    def mark(p: Column) -> Column:
        return (F.when(p["gt_char"].eqNullSafe(p["pred_char"]), p["pred_char"])
                .when(p["pred_char"].isNull(), F.lit(open_mark + "_" + close_mark))
                .otherwise(F.concat(F.lit(open_mark), p["pred_char"], F.lit(close_mark))))

    return aligned.select(
        "model", "dataset", "sample_id", "ground_truth", "prediction",
        F.array_join(F.transform("alignment", mark), "").alias("marked"),
        F.size(F.filter("alignment", _unequal)).cast("int").alias("n_errors"))


def character_performance(recognitions: DataFrame, top_n: int = 20, min_occurrences: int = 5,
                          errors_only: bool = False) -> DataFrame:
    """Per model and truth character: occurrences, errors, error rate and accuracy.

    Every truth character appears exactly once in an alignment, so occurrences are counted from
    the truth texts directly; only the errors need the alignments of mismatching lines.  With
    ``errors_only`` occurrences are counted among mismatches alone, as an earlier analysis did,
    which makes every character's accuracy 0.
    """
    errors = (mismatches(recognitions).filter(F.col("gt_char").isNotNull())
              .groupBy("model", F.col("gt_char").alias("char")).agg(F.count(F.lit(1)).alias("errors")))
    if errors_only:
        occurrences = errors.select("model", "char", F.col("errors").alias("occurrences"))
    else:
        occurrences = (scored_recognitions(recognitions)
                       .select("model", F.explode(characters("ground_truth")).alias("char"))
                       .groupBy("model", "char").agg(F.count(F.lit(1)).alias("occurrences")))
    table = (occurrences.filter(F.col("occurrences") >= min_occurrences)
             .join(errors, ["model", "char"], "left")
             .withColumn("errors", F.coalesce("errors", F.lit(0)).cast("long"))
             .withColumn("error_rate", safe_ratio("errors", "occurrences")))
    order = Window.partitionBy("model").orderBy(F.col("occurrences").desc(), F.col("error_rate").desc(),
                                                F.col("char").asc())
    return (table.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top_n)
            .select("model", F.col("rank").cast("int").alias("rank"), "char", "occurrences", "errors",
                    "error_rate", (1 - F.col("error_rate")).alias("accuracy")))
