"""Character and word error rates of recognisers, per line and per corpus.

Corpus rates are ratios of sums (total edits over total truth characters), never means of line
rates.  All sums are partial aggregates, so a model holding a large share of the rows is summed
on every executor before one small row per model crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import code_points, edit_distance, safe_ratio, with_word_edits
from scriptorium.operators.recognitions import current_recognitions, scored_recognitions

SPLITS = ("train", "validation", "test")


def _by(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def with_line_scores(scored: DataFrame) -> DataFrame:
    """Add chars, edits and the line cer (0 for an empty truth, even when edits > 0)."""
    return (scored
            .withColumn("chars", code_points("ground_truth"))
            .withColumn("edits", edit_distance("ground_truth", "prediction"))
            .withColumn("cer", F.when(F.col("chars") == 0, F.lit(0.0))
                        .otherwise(F.col("edits") / F.col("chars"))))


def line_error_rates(recognitions: DataFrame) -> DataFrame:
    """Edit distance, truth length and character error rate for every scored line."""
    return (with_line_scores(scored_recognitions(recognitions))
            .select("model", "dataset", "sample_id", "chars", "edits", "cer"))


def char_accuracy(recognitions: DataFrame, by: str | Sequence[str] = "model") -> DataFrame:
    """Corpus CER, accuracy (1 - CER, not clamped) and totals per group of current rows."""
    keys = _by(by)
    scored = F.col("prediction").isNotNull()
    return (current_recognitions(recognitions)
            .withColumn("_edits", F.when(scored, edit_distance("ground_truth", "prediction")))
            .groupBy(*keys)
            .agg(F.count_if(scored).alias("n_lines"),
                 F.count_if(~scored).alias("n_failed"),
                 F.coalesce(F.sum(F.when(scored, code_points("ground_truth").cast("long"))), F.lit(0)).alias("chars"),
                 F.coalesce(F.sum(F.col("_edits").cast("long")), F.lit(0)).alias("edits"))
            .withColumn("cer", safe_ratio("edits", "chars"))
            .withColumn("accuracy", 1 - F.col("cer"))
            .select(*keys, "n_lines", "n_failed", "chars", "edits", "cer", "accuracy"))


def caseless_accuracy(recognitions: DataFrame, by: str | Sequence[str] = "model") -> DataFrame:
    """``char_accuracy`` after lower-casing both texts with the full Unicode case mapping."""
    keys = _by(by)
    gt, pred = F.lower("ground_truth"), F.lower("prediction")
    return (scored_recognitions(recognitions)
            .withColumn("_edits", edit_distance(gt, pred))
            .groupBy(*keys)
            .agg(F.sum(code_points(gt).cast("long")).alias("chars"),
                 F.sum(F.col("_edits").cast("long")).alias("edits"))
            .withColumn("cer", safe_ratio("edits", "chars"))
            .withColumn("accuracy", 1 - F.col("cer"))
            .select(*keys, "chars", "edits", "cer", "accuracy"))


def word_accuracy(recognitions: DataFrame, by: str | Sequence[str] = "model") -> DataFrame:
    """Corpus word error rate and word accuracy per group."""
    keys = _by(by)
    return (with_word_edits(scored_recognitions(recognitions), "ground_truth", "prediction", "_word_edits", "_words")
            .groupBy(*keys)
            .agg(F.sum(F.col("_words").cast("long")).alias("words"),
                 F.sum(F.col("_word_edits").cast("long")).alias("word_edits"))
            .withColumn("wer", safe_ratio("word_edits", "words"))
            .withColumn("word_accuracy", 1 - F.col("wer"))
            .select(*keys, "words", "word_edits", "wer", "word_accuracy"))


def _rate_sums(scored: DataFrame, keys: list[str], with_words: bool) -> DataFrame:
    scored = scored.withColumn("_edits", edit_distance("ground_truth", "prediction"))
    aggs = [F.count(F.lit(1)).alias("n_lines"),
            F.sum(code_points("ground_truth").cast("long")).alias("chars"),
            F.sum(F.col("_edits").cast("long")).alias("edits")]
    if with_words:
        scored = with_word_edits(scored, "ground_truth", "prediction", "_word_edits", "_words")
        aggs += [F.sum(F.col("_words").cast("long")).alias("words"),
                 F.sum(F.col("_word_edits").cast("long")).alias("word_edits")]
    out = scored.groupBy(*keys).agg(*aggs).withColumn("cer", safe_ratio("edits", "chars"))
    if with_words:
        out = out.withColumn("wer", safe_ratio("word_edits", "words"))
    return out


def restrict_to_split(scored: DataFrame, line_records: DataFrame, split: str) -> DataFrame:
    """Keep rows whose (dataset, sample_id) has a line record with ``split``'s mask true."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")
    members = line_records.filter(F.col(split)).select("dataset", "sample_id")
    return scored.join(members, ["dataset", "sample_id"], "left_semi")


def model_leaderboard(recognitions: DataFrame, line_records: DataFrame, split: str = "test") -> DataFrame:
    """Models ranked on one split by character accuracy, with CER, word accuracy and size."""
    scored = restrict_to_split(scored_recognitions(recognitions), line_records, split)
    sums = (_rate_sums(scored, ["model"], with_words=True)
            .withColumn("accuracy", 1 - F.col("cer"))
            .withColumn("word_accuracy", 1 - F.col("wer")))
    # One row per model: ranking the small aggregate in a single task is cheap.
    order = Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("model").asc())
    return (sums.withColumn("rank", F.row_number().over(order))
            .select("rank", "model", "n_lines", "chars", "edits", "cer", "accuracy", "word_accuracy"))


def model_dataset_leaderboard(recognitions: DataFrame, line_records: DataFrame, split: str = "test") -> DataFrame:
    """Per dataset, the models ranked by character accuracy on that dataset's ``split``."""
    scored = restrict_to_split(scored_recognitions(recognitions), line_records, split)
    sums = _rate_sums(scored, ["dataset", "model"], with_words=False).withColumn("accuracy", 1 - F.col("cer"))
    order = Window.partitionBy("dataset").orderBy(F.col("accuracy").desc_nulls_last(), "model")
    return (sums.withColumn("rank", F.row_number().over(order))
            .select("dataset", "rank", "model", "n_lines", "chars", "edits", "cer", "accuracy"))


def compare_model_pairs(recognitions: DataFrame, line_records: DataFrame, split: str = "test") -> DataFrame:
    """For every two models, their errors on exactly the lines of ``split`` that both have read.

    A line is scored once per model and its scores meet in one row, at most one per model; the
    pairs of that row are summed in the same task, so only sums per pair are shuffled.
    """
    scored = with_line_scores(restrict_to_split(scored_recognitions(recognitions), line_records, split))
    lines = (scored.groupBy("dataset", "sample_id", "ground_truth")
             .agg(F.first("chars").alias("chars"), F.array_sort(F.collect_list(F.struct("model", "edits"))).alias("m")))
    pairs = F.flatten(F.transform("m", lambda a, i: F.transform(
        F.slice(F.col("m"), i + 2, F.size("m")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    a, b = F.col("p.a.edits"), F.col("p.b.edits")
    return (lines.select("chars", F.explode(pairs).alias("p"))
            .groupBy(F.col("p.a.model").alias("model_a"), F.col("p.b.model").alias("model_b"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("chars").alias("chars"),
                 F.sum(a).alias("edits_a"), F.sum(b).alias("edits_b"),
                 F.count_if(a < b).alias("better_a"), F.count_if(b < a).alias("better_b")))


def sample_predictions(recognitions: DataFrame, line_records: DataFrame, n: int = 5, seed: int = 0,
                       split: str = "test") -> DataFrame:
    """Up to ``n`` random recognised lines of ``split`` per model; a seed always draws the same lines."""
    scored = restrict_to_split(scored_recognitions(recognitions), line_records, split)
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), "model", "dataset", F.col("sample_id").cast("string")))
    order = Window.partitionBy("model").orderBy(key, "dataset", "sample_id")
    drawn = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return (with_line_scores(drawn)
            .select("model", "rank", "dataset", "sample_id", "ground_truth", "prediction", "cer"))


def model_dataset_matrix(recognitions: DataFrame) -> DataFrame:
    """Character and word error rate of every model on every dataset."""
    return (_rate_sums(scored_recognitions(recognitions), ["model", "dataset"], with_words=True)
            .select("model", "dataset", "n_lines", "chars", "edits", "cer", "words", "word_edits", "wer"))


def approx_cer_quantiles(recognitions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line CER per model.

    ``percentile_approx`` keeps a mergeable summary per partition, so the rank error is about
    n_lines / accuracy whatever the size of a model's share.
    """
    return (with_line_scores(scored_recognitions(recognitions))
            .groupBy("model")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.percentile_approx("cer", [0.5, 0.9], accuracy).alias("_q"))
            .select("model", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def recognition_failures(recognitions: DataFrame) -> DataFrame:
    """Failed current rows per model and error message, with the time range of the failures."""
    return (current_recognitions(recognitions)
            .filter(F.col("prediction").isNull())
            .groupBy("model", F.coalesce("error", F.lit("unknown")).alias("error"))
            .agg(F.count(F.lit(1)).alias("n_failed"),
                 F.min("predicted_at").alias("first_at"),
                 F.max("predicted_at").alias("last_at")))


def with_fallback(found: DataFrame, scored: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Add up to ``n`` seeded random lines for every model with no line in ``found``."""
    missing = scored.join(found.select("model").distinct(), "model", "left_anti")
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("dataset"), F.col("sample_id").cast("string")))
    order = Window.partitionBy("model").orderBy(key, "dataset", "sample_id")
    picks = missing.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    for c in found.columns:
        if c not in picks.columns:
            picks = picks.withColumn(c, F.lit(None).cast(found.schema[c].dataType))
    return found.unionByName(picks.select(*found.columns).withColumn("rank", F.col("rank").cast("int")))


def worst_samples(recognitions: DataFrame, n: int = 5) -> DataFrame:
    """Per model the ``n`` lines with the highest CER, ties by dataset then sample_id."""
    order = Window.partitionBy("model").orderBy(F.col("cer").desc(), "dataset", "sample_id")
    return (with_line_scores(scored_recognitions(recognitions))
            .withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= n)
            .select("model", "rank", "dataset", "sample_id", "ground_truth", "prediction", "cer"))


def samples_with_text(recognitions: DataFrame, value: str, n: int = 5,
                      fallback: bool = False, seed: int = 0) -> DataFrame:
    """Per model the first ``n`` lines (by dataset, sample_id) whose truth contains ``value``.

    ``fallback`` gives a model without any such line ``n`` seeded random lines instead.
    """
    if not value:
        raise ValueError("value must be a non-empty text")
    scored = scored_recognitions(recognitions)
    order = Window.partitionBy("model").orderBy("dataset", "sample_id")
    found = (scored.filter(F.col("ground_truth").contains(value))
             .withColumn("rank", F.row_number().over(order))
             .filter(F.col("rank") <= n)
             .select("model", "rank", "dataset", "sample_id", "ground_truth", "prediction"))
    return with_fallback(found, scored, n, seed) if fallback else found


def model_family(model: str = "model"):
    """A checkpoint's family: the model name before '.model_', or the whole name."""
    return F.when(F.col(model).contains(".model_"),
                  F.substring_index(F.col(model), ".model_", 1)).otherwise(F.col(model))


def best_checkpoint(recognitions: DataFrame, line_records: DataFrame, last_accuracy: DataFrame,
                    split: str = "test") -> DataFrame:
    """Per checkpoint family, the model with the best character accuracy on ``split``.

    ``last_accuracy`` holds (model, last_accuracy): the training accuracy at the last list
    position of each model card.
    """
    scored = restrict_to_split(scored_recognitions(recognitions), line_records, split)
    per_model = (_rate_sums(scored, ["model"], with_words=False)
                 .withColumn("accuracy", 1 - F.col("cer"))
                 .withColumn("family", model_family()))
    order = Window.partitionBy("family").orderBy(F.col("accuracy").desc_nulls_last(), "model")
    ranked = (per_model
              .withColumn("_rank", F.row_number().over(order))
              .withColumn("n_models", F.count(F.lit(1)).over(Window.partitionBy("family")).cast("int"))
              .filter(F.col("_rank") == 1))
    return (ranked.join(last_accuracy, "model", "left")
            .select("family", F.col("model").alias("best_model"), "accuracy", "n_models", "last_accuracy"))


# Reference SQL (DuckDB) for the rates above, over tables registered under their names.  DuckDB
# measures edit distance in bytes, so each pair's distinct code points are first mapped onto
# single ASCII characters; pairs with more than 127 distinct characters are out of its reach.
CURRENT_ROWS_SQL = """
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model, dataset, sample_id
                                 ORDER BY predicted_at DESC, prediction IS NULL, prediction) AS rn
    FROM recognitions) WHERE rn = 1),
ascii AS (SELECT string_agg(chr(i::INTEGER), '' ORDER BY i) AS codes FROM range(1, 128) t(i)),
scored AS (
  SELECT c.*, length(ground_truth) AS chars,
         levenshtein(translate(ground_truth, m, substr(a.codes, 1, length(m))),
                     translate(prediction, m, substr(a.codes, 1, length(m)))) AS edits
  FROM (SELECT *, array_to_string(list_distinct(string_split(ground_truth || prediction, '')), '') AS m
        FROM current_rows WHERE prediction IS NOT NULL) c, ascii a)
"""

LINE_ERROR_RATES_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT model, dataset, sample_id, chars::INTEGER AS chars, edits::INTEGER AS edits,
       CASE WHEN chars = 0 THEN 0.0 ELSE edits / chars END AS cer
FROM scored
"""

CHAR_ACCURACY_SQL = "WITH " + CURRENT_ROWS_SQL + """
, sums AS (SELECT model, count(*) AS n_lines, sum(chars)::BIGINT AS chars, sum(edits)::BIGINT AS edits
           FROM scored GROUP BY model),
failed AS (SELECT model, count(*) FILTER (WHERE prediction IS NULL) AS n_failed FROM current_rows GROUP BY model)
SELECT f.model, coalesce(s.n_lines, 0) AS n_lines, f.n_failed, coalesce(s.chars, 0) AS chars,
       coalesce(s.edits, 0) AS edits, s.edits / nullif(s.chars, 0) AS cer, 1 - s.edits / nullif(s.chars, 0) AS accuracy
FROM failed f LEFT JOIN sums s USING (model)
"""

RECOGNITION_FAILURES_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT model, coalesce(error, 'unknown') AS error, count(*) AS n_failed,
       min(predicted_at) AS first_at, max(predicted_at) AS last_at
FROM current_rows WHERE prediction IS NULL GROUP BY ALL
"""

WORST_SAMPLES_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT model, rank::INTEGER AS rank, dataset, sample_id, ground_truth, prediction, cer FROM (
  SELECT *, CASE WHEN chars = 0 THEN 0.0 ELSE edits / chars END AS cer,
         row_number() OVER (PARTITION BY model ORDER BY CASE WHEN chars = 0 THEN 0.0 ELSE edits / chars END DESC,
                            dataset, sample_id) AS rank
  FROM scored) WHERE rank <= 5
"""

SAMPLES_WITH_TEXT_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT model, rank::INTEGER AS rank, dataset, sample_id, ground_truth, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY dataset, sample_id) AS rank
  FROM current_rows WHERE prediction IS NOT NULL AND contains(ground_truth, 'am')) WHERE rank <= 5
"""

# Current test rows; a line record has one row per (dataset, sample_id).
TEST_ROWS_SQL = CURRENT_ROWS_SQL + """,
tested AS (SELECT * FROM scored SEMI JOIN (SELECT * FROM line_records WHERE test) USING (dataset, sample_id))
"""

MODEL_DATASET_LEADERBOARD_SQL = "WITH " + TEST_ROWS_SQL + """
, sums AS (SELECT dataset, model, count(*) AS n_lines, sum(chars)::BIGINT AS chars, sum(edits)::BIGINT AS edits
           FROM tested GROUP BY ALL)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY 1 - edits / nullif(chars, 0) DESC NULLS LAST, model)::INTEGER,
       model, n_lines, chars, edits, edits / nullif(chars, 0) AS cer, 1 - edits / nullif(chars, 0) AS accuracy
FROM sums
"""

COMPARE_MODEL_PAIRS_SQL = "WITH " + TEST_ROWS_SQL + """
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_lines, sum(a.chars)::BIGINT AS chars,
       sum(a.edits)::BIGINT AS edits_a, sum(b.edits)::BIGINT AS edits_b,
       count(*) FILTER (WHERE a.edits < b.edits) AS better_a, count(*) FILTER (WHERE b.edits < a.edits) AS better_b
FROM tested a JOIN tested b USING (dataset, sample_id, ground_truth)
WHERE a.model < b.model GROUP BY ALL
"""

SAMPLE_PREDICTIONS_SQL = "WITH " + TEST_ROWS_SQL + """
SELECT model, rank::INTEGER AS rank, dataset, sample_id, ground_truth, prediction,
       CASE WHEN chars = 0 THEN 0.0 ELSE edits / chars END AS cer
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY
                md5('0:' || model || ':' || dataset || ':' || sample_id), dataset, sample_id) AS rank FROM tested)
WHERE rank <= 5
"""

MODEL_DATASET_MATRIX_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT model, dataset, count(*) AS n_lines, sum(chars)::BIGINT AS chars, sum(edits)::BIGINT AS edits,
       sum(edits) / nullif(sum(chars), 0) AS cer
FROM scored GROUP BY ALL
"""
