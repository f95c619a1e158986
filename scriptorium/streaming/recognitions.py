"""Recognition rows as a stream: the current row per line, a live leaderboard, daily rates.

Runs append recognition rows as they finish; a line can be retried (exact repeats) or re-run
later with another prediction.  Each arriving row is scored once in the JVM (one line or one
failure, characters, edits, words, word edits).  A streaming aggregation keyed by (model,
dataset, sample_id) keeps in Spark's state store the winning row of every line (latest
``predicted_at``, then a present prediction, then the smaller prediction by code point) with its
score, and the number of rows seen; the checkpoint makes that state exactly-once.

Every micro-batch writes the lines it changed to ``updates/batch=<id>``.  For the reports it
looks up the winners those lines had before (a filter scan of earlier update partitions,
semi-joined to the batch's keys) and stores only the difference, per model in ``board`` and per
model and day in ``daily``: a re-run moves its line's score from the old winner to the new
one, a retry only adds a version.  Every write overwrites its own batch partition, so a batch
replayed after a failure rewrites the same rows; reports are sums over those small partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scriptorium.functions.text import code_points, edit_distance, safe_ratio, with_word_edits
from scriptorium.operators.recognitions import KEY

# Recognition rows later than this behind the latest predicted_at seen may be dropped.
DAILY_LATENESS = "40 days"
SCORES = ["n_lines", "n_failed", "chars", "edits", "words", "word_edits"]

def table_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or one Parquet file) as they arrive, oldest first."""
    local = location[len("file:"):] if location.startswith("file:") else location
    if os.path.isfile(local):
        folder, name = location.rsplit("/", 1)
        reader = spark.readStream.schema(spark.read.parquet(location).schema).option("pathGlobFilter", name)
    else:
        folder = location
        reader = spark.readStream.schema(spark.read.parquet(location).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def scored_arrivals(rows: DataFrame) -> DataFrame:
    """Arriving rows with their score: one line or one failure, characters, edits, words."""
    ok = F.col("prediction").isNotNull()
    scored = with_word_edits(rows.withColumn("_prediction", F.coalesce("prediction", F.lit(""))),
                             "ground_truth", "_prediction", "_word_edits", "_words")
    zero = F.lit(0).cast("long")
    return scored.select(
        *KEY, "ground_truth", "prediction", "error", "predicted_at",
        F.when(ok, 1).otherwise(0).cast("long").alias("n_lines"),
        F.when(ok, 0).otherwise(1).cast("long").alias("n_failed"),
        F.when(ok, code_points("ground_truth")).otherwise(zero).cast("long").alias("chars"),
        F.when(ok, edit_distance("ground_truth", "prediction")).otherwise(zero).cast("long").alias("edits"),
        F.when(ok, F.col("_words")).otherwise(zero).cast("long").alias("words"),
        F.when(ok, F.col("_word_edits")).otherwise(zero).cast("long").alias("word_edits"))


def line_changes(rows: DataFrame, lateness: str | None = None, with_scores: bool = True) -> DataFrame:
    """Streaming aggregation: per line touched by a micro-batch, its winning row (and, with
    ``with_scores``, its score) so far.

    The winner is the minimum of (-time, prediction is null, prediction, ...): the latest time,
    then a present prediction, then the smaller prediction.
    """
    # Hash-partition by line first, into the partitions the state store uses: scoring then runs
    # on every core, and the aggregation needs no second shuffle.
    spread = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEY)
    scored = scored_arrivals(spread) if with_scores else spread
    if lateness:
        scored = (scored.withColumn("event_time", F.col("predicted_at").cast("timestamp"))
                  .withWatermark("event_time", lateness))
    order = F.struct(
        (F.lit("1970-01-01").cast("timestamp_ntz") - F.col("predicted_at")).alias("neg_time"),  # the same in every time zone
        F.col("prediction").isNull().alias("failed"), F.col("prediction").alias("prediction"),
        F.col("ground_truth").alias("ground_truth"), F.col("error").alias("error"),
        F.col("predicted_at").alias("predicted_at"), *[F.col(c).alias(c) for c in (SCORES if with_scores else [])])
    best = scored.groupBy(*KEY).agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("n_versions"))
    fields = ("ground_truth", "prediction", "error", "predicted_at", *(SCORES if with_scores else []))
    return best.select(*KEY, *[F.col("best." + c).alias(c) for c in fields], "n_versions")


def resolved_current(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current row of every line from the stored changes: its latest change wins."""
    updates = spark.read.parquet(f"{state_dir.rstrip('/')}/updates")
    latest = updates.groupBy(*KEY).agg(F.max_by(F.struct("ground_truth", "prediction", "error", "predicted_at",
                                                         "n_versions"), "batch").alias("u"))
    return latest.select(*KEY, F.col("u.ground_truth").alias("ground_truth"), F.col("u.prediction").alias("prediction"),
                         F.col("u.error").alias("error"), F.col("u.predicted_at").alias("predicted_at"),
                         F.col("u.n_versions").cast("int").alias("n_versions"))


def _replaced(spark: SparkSession, state_dir: str, changes: DataFrame, batch_id: int) -> DataFrame:
    """The winners the changed lines had before this batch, with their scores (lines new in
    this batch have none)."""
    if batch_id == 0:
        return spark.createDataFrame([], changes.select(*KEY, "predicted_at", *SCORES).schema)
    earlier = (spark.read.parquet(f"{state_dir}/updates").filter(F.col("batch") < batch_id)
               .join(changes.select(*KEY), KEY, "left_semi"))
    latest = earlier.groupBy(*KEY).agg(F.max_by(F.struct("predicted_at", *SCORES), "batch").alias("o"))
    return latest.select(*KEY, F.col("o.predicted_at").alias("predicted_at"), *[F.col("o." + c).alias(c) for c in SCORES])


def _model_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    both = new.select("model", *SCORES).unionByName(old.select("model", *[(-F.col(c)).alias(c) for c in SCORES]))
    return both.groupBy("model").agg(*[F.sum(c).alias(c) for c in SCORES])


def _daily_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    plus = new.select("model", F.to_date("predicted_at").alias("day"), *SCORES)
    minus = old.select("model", F.to_date("predicted_at").alias("day"), *[(-F.col(c)).alias(c) for c in SCORES])
    return plus.unionByName(minus).groupBy("model", "day").agg(*[F.sum(c).alias(c) for c in SCORES])


def leaderboard(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per model: lines, failures, character and word totals and rates over current rows."""
    sums = spark.read.parquet(f"{state_dir.rstrip('/')}/board").groupBy("model") \
        .agg(*[F.sum(s).alias(s) for s in SCORES])
    return sums.select("model", "n_lines", "n_failed", "chars", "edits", safe_ratio("edits", "chars").alias("cer"),
                       "words", "word_edits", safe_ratio("word_edits", "words").alias("wer"))


def daily_rates(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per model and calendar day of the winning row's predicted_at: lines, characters, edits, CER."""
    sums = spark.read.parquet(f"{state_dir.rstrip('/')}/daily").groupBy("model", "day") \
        .agg(*[F.sum(s).alias(s) for s in ("n_lines", "chars", "edits")])
    return (sums.filter(F.col("n_lines") > 0)
            .select("model", "day", "n_lines", "chars", "edits", safe_ratio("edits", "chars").alias("cer")))


def _writer(state_dir: str, outputs: tuple[str, ...]):
    state_dir = state_dir.rstrip("/")

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        folder = f"{state_dir}/updates/batch={batch_id}"
        changes.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)
        new = spark.read.parquet(folder)
        reports = [o for o in outputs if o in ("board", "daily")]
        if reports:
            old = _replaced(spark, state_dir, new, batch_id)
            if "board" in reports:
                _model_deltas(new, old).write.mode("overwrite").parquet(f"{state_dir}/board/batch={batch_id}")
            if "daily" in reports:
                _daily_deltas(new, old).write.mode("overwrite").parquet(f"{state_dir}/daily/batch={batch_id}")
    return write_batch


def run_line_changes(source: DataFrame, state_dir: str, checkpoint_dir: str, outputs: tuple[str, ...],
                     lateness: str | None = None, wait: bool = True) -> StreamingQuery:
    """Start the per-line stream over ``source``; with ``wait`` process what is there and stop."""
    with_scores = any(o in ("board", "daily") for o in outputs)
    query = (line_changes(source, lateness, with_scores).writeStream.outputMode("update")
             .foreachBatch(_writer(state_dir, outputs))
             .option("checkpointLocation", checkpoint_dir))
    query = query.trigger(availableNow=True) if wait else query.trigger(processingTime="10 seconds")
    started = query.start()
    if wait:
        started.awaitTermination()
    return started


def upsert_recognitions(spark: SparkSession, source: DataFrame, state_dir: str, checkpoint_dir: str) -> DataFrame:
    """Merge the arrived recognition rows into the stored predictions table (``state_dir/merged``)."""
    run_line_changes(source, state_dir, checkpoint_dir, ())
    merged = f"{state_dir.rstrip('/')}/merged"
    resolved_current(spark, state_dir).write.mode("overwrite").parquet(merged)
    return spark.read.parquet(merged)


def leaderboard_stream(spark: SparkSession, source: DataFrame, state_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep the per-model leaderboard current while rows arrive; returns the board so far."""
    run_line_changes(source, state_dir, checkpoint_dir, ("board",))
    return leaderboard(spark, state_dir)


def daily_error_stream(spark: SparkSession, source: DataFrame, state_dir: str, checkpoint_dir: str,
                       lateness: str = DAILY_LATENESS) -> DataFrame:
    """Per-model daily CER by recognition time, counting rows up to ``lateness`` late."""
    run_line_changes(source, state_dir, checkpoint_dir, ("daily",), lateness=lateness)
    return daily_rates(spark, state_dir)
