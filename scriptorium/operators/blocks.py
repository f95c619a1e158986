"""Error measures built from blocks of mismatches rather than from single edits.

A block is a run of unequal pairs in a line's character alignment.  Two older measures count blocks:

* the block error rate of a line sums the longer side of each block, divided by the truth length;
* the legacy evaluation pairs the characters of a block that has both sides position by position
  (the longer side's excess is lost) and counts the characters of one-sided blocks one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.align import mismatch_arrays
from scriptorium.functions.text import error_kind, error_label, safe_ratio
from scriptorium.operators.alignment import EVENT_KEYS, line_mismatches, mismatches, unequal_lines
from scriptorium.operators.recognitions import scored_recognitions
from scriptorium.session import stored


def mismatch_blocks(recognitions: DataFrame) -> DataFrame:
    """One row per block of a line: its truth characters and its predicted characters, in order."""
    line = Window.partitionBy(*EVENT_KEYS).orderBy("pos")
    pairs = F.sort_array(F.collect_list(F.struct("pos", "gt_char", "pred_char")))

    def side(name: str):
        return F.filter(F.transform("pairs", lambda pair: pair[name]), lambda char: char.isNotNull()).alias(name + "s")

    return (mismatches(recognitions).withColumn("block", F.col("pos") - F.row_number().over(line))
            .groupBy(*EVENT_KEYS, "block").agg(pairs.alias("pairs"))
            .select(*EVENT_KEYS, side("gt_char"), side("pred_char")))


def _block_errors(name: str) -> Column:
    """Fold a line's mismatches, in order of position, into the sum of each block's longer side."""
    zero = F.lit(0)

    def add(state: Column, pair: Column) -> Column:
        same = pair["pos"] == state["following"]
        return F.struct(
            (state["errors"] + F.when(same, zero).otherwise(F.greatest(state["gone"], state["new"]))).alias("errors"),
            (F.when(same, state["gone"]).otherwise(zero) + pair["gt_char"].isNotNull().cast("int")).alias("gone"),
            (F.when(same, state["new"]).otherwise(zero) + pair["pred_char"].isNotNull().cast("int")).alias("new"),
            (pair["pos"] + 1).alias("following"))

    start = F.struct(zero.alias("errors"), zero.alias("gone"), zero.alias("new"), zero.alias("following"))
    return F.aggregate(name, start, add, lambda state: state["errors"] + F.greatest(state["gone"], state["new"]))


def block_error_rates(recognitions: DataFrame) -> DataFrame:
    """Per scored line: truth length, block errors and their ratio (null for an empty truth)."""
    return (line_mismatches(recognitions).select(*EVENT_KEYS, "chars", _block_errors("mismatches").alias("block_errors"))
            .withColumn("block_rate", safe_ratio("block_errors", "chars")))


def error_by_length(recognitions: DataFrame, bins: int = 10) -> DataFrame:
    """Per model, mean block error rate and line count in equal-width buckets of truth length.

    Buckets are right-closed: bucket = max(0, ceil(bins * (len - lo) / (hi - lo)) - 1) with lo
    and hi the model's shortest and longest truth; all lines fall in bucket bins // 2 - 1 when
    lo = hi.  Empty buckets are kept with a null mean and a count of 0.  The mean is unweighted
    and skips lines with an empty truth.
    """
    # three numbers a line, stored once for both the bounds and the means
    rates = stored(block_error_rates(recognitions).select("model", "chars", "block_rate"), "block_rates")
    bounds = rates.groupBy("model").agg(F.min("chars").alias("lo"), F.max("chars").alias("hi"))
    span = (F.col("hi") - F.col("lo")).cast("long")
    bucket = F.when(span == 0, F.lit(max(bins // 2 - 1, 0))).otherwise(F.greatest(
        F.lit(0), F.ceil(F.lit(bins) * (F.col("chars") - F.col("lo")).cast("long") / span).cast("int") - 1))
    stats = (rates.join(bounds, "model").withColumn("bucket", bucket.cast("int"))
             .groupBy("model", "bucket").agg(F.avg("block_rate").alias("mean_block_rate"),
                                             F.count(F.lit(1)).alias("n_lines")))
    grid = bounds.select("model", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bucket"))
    width = (F.col("hi") - F.col("lo")).cast("double") / bins
    return (grid.join(stats, ["model", "bucket"], "left")
            .select("model", "bucket", (F.col("lo") + width * F.col("bucket")).alias("lower"),
                    (F.col("lo") + width * (F.col("bucket") + 1)).alias("upper"), "mean_block_rate",
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines")))


def _zipped_blocks(rows: np.ndarray, positions: np.ndarray, truth: np.ndarray, read: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Pair the characters of every block of mismatches: the mismatches that hold each pair's two sides, null for none.

    ``truth`` and ``read`` say which mismatches have a truth character and a predicted one.
    """
    starts = np.ones(len(rows), dtype=bool)
    starts[1:] = (np.diff(rows) != 0) | (np.diff(positions) != 1)
    block = np.cumsum(starts) - 1
    gone, new = np.flatnonzero(truth), np.flatnonzero(read)
    n_gone, n_new = (np.bincount(block[side], minlength=int(starts.sum())) for side in (gone, new))
    within = block[gone]
    place = np.arange(len(gone)) - (np.cumsum(n_gone) - n_gone)[within]
    paired = place < n_new[within]
    partner = new[(np.cumsum(n_new) - n_new)[within[paired]] + place[paired]]
    deleted, inserted = gone[n_new[within] == 0], new[n_gone[block[new]] == 0]
    return (pa.concat_arrays([pa.array(np.concatenate([gone[paired], deleted]), pa.int64()), pa.nulls(len(inserted), pa.int64())]),
            pa.concat_arrays([pa.array(partner, pa.int64()), pa.nulls(len(deleted), pa.int64()), pa.array(inserted, pa.int64())]))


def _legacy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, positions, chars = mismatch_arrays(batch.column("ground_truth").to_pylist(), batch.column("prediction").to_pylist())
        truth, read = chars.field("gt_char"), chars.field("pred_char")
        left, right = _zipped_blocks(rows, positions, *(side.is_valid().to_numpy(zero_copy_only=False) for side in (truth, read)))
        line = pa.array(rows, pa.int64()).take(pc.coalesce(left, right))
        yield pa.RecordBatch.from_arrays([batch.column("model").take(line), truth.take(left), read.take(right)],
                                         names=["model", "gt_char", "pred_char"])


def legacy_errors(recognitions: DataFrame) -> DataFrame:
    """One row per error of the legacy evaluator: (model, gt_char, pred_char, kind, label).

    A line's blocks are paired where the line is aligned, so no mismatch crosses the network.
    """
    return (unequal_lines(recognitions).select("model", "ground_truth", "prediction")
            .mapInArrow(_legacy_batches, "model string, gt_char string, pred_char string")
            .select("model", "gt_char", "pred_char", error_kind("gt_char", "pred_char").alias("kind"),
                    error_label("gt_char", "pred_char").alias("label")))


def legacy_confusions(recognitions: DataFrame) -> DataFrame:
    """Legacy confusion counts per model and (truth, predicted) character, gaps as null."""
    return (legacy_errors(recognitions).groupBy("model", "gt_char", "pred_char", "label")
            .agg(F.count(F.lit(1)).alias("n")))


def legacy_evaluation(recognitions: DataFrame, top_n: int = 10) -> DataFrame:
    """Per model: the legacy character error rate (0 for an empty corpus), accuracy, totals
    and its commonest error labels."""
    scored = scored_recognitions(recognitions)
    chars = scored.groupBy("model").agg(F.sum(F.length("ground_truth").cast("long")).alias("total_chars"))
    counts = stored(legacy_confusions(recognitions), "legacy_confusions")
    totals = counts.groupBy("model").agg(F.sum("n").alias("n_errors"))
    order = Window.partitionBy("model").orderBy(F.col("n").desc(), F.col("label"))
    common = (counts.groupBy("model", "label").agg(F.sum("n").alias("n"))
              .withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= top_n)
              .groupBy("model").agg(F.sort_array(F.collect_list(F.struct(F.col("_r").alias("rank"), "label", "n")))
                                    .alias("_common")))
    n_errors = F.coalesce("n_errors", F.lit(0)).cast("long")
    cer = F.when(F.col("total_chars") > 0, n_errors / F.col("total_chars")).otherwise(F.lit(0.0))
    return (chars.join(totals, "model", "left").join(common, "model", "left")
            .select("model", "total_chars", n_errors.alias("n_errors"), cer.alias("cer"), (1 - cer).alias("accuracy"),
                    F.transform(F.coalesce("_common", F.array()), lambda c: F.struct(c["label"].alias("label"),
                                                                                     c["n"].alias("n")))
                    .alias("common_errors")))
