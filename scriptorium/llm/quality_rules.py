"""Quality rules on documents and on the hosts they come from, in Spark's own functions only.

Documents are measured and held against simple rules.  Failures are then summed per host; a
host's failure rate is shrunk towards the rate of all hosts by a beta prior fitted to the
hosts' rates, so that a host with a handful of pages is not condemned by one of them.  Documents of a
host that mostly fails are rejected too, whatever their own measures say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.tables import join_groups, row_key, stored

WHITE = r"[\x20\x09-\x0D]+"
_EDGES = " \t\n\x0b\x0c\r"
REPEAT_WINDOW = 8

#: A host is rejected when its shrunk failure rate is above this.
MAX_HOST_FAILURE_RATE = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words under an 8-word window that the text holds twice or more.

    Equal windows meet by sorting their hashes; only texts with a repeated window are sorted.
    """
    hashed = rows.withColumn("_windows", F.when(
        F.size("_words") >= REPEAT_WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("_words") - REPEAT_WINDOW),
                    lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(REPEAT_WINDOW))))))
    ordered = hashed.withColumn("_ordered", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda value, i: F.struct(value.alias("value"), i.alias("i"))))))
    places = ordered.withColumn("_places", F.array_sort(F.transform(F.filter(
        "_ordered", lambda entry, k: (F.get("_ordered", k - 1)["value"] == entry["value"])
        | F.coalesce(F.get("_ordered", k + 1)["value"] == entry["value"], F.lit(False))), lambda entry: entry["i"])))
    covered = F.aggregate(
        "_places", F.struct(F.lit(0).alias("total"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda seen, i: F.struct((seen["total"] + F.least(F.lit(REPEAT_WINDOW), i - seen["last"])).alias("total"), i.alias("last")),
        lambda seen: seen["total"])
    return (places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_windows", "_ordered", "_places"))


def measure(docs: DataFrame, text: Column) -> DataFrame:
    """Add the measures of ``text`` (null: no words) to the rows."""
    rows = docs.withColumn("_text", F.btrim(F.coalesce(text, F.lit("")), F.lit(_EDGES)))
    rows = rows.withColumn("_words", F.when(F.col("_text") == "", F.array().cast("array<string>"))
                           .otherwise(F.split("_text", WHITE)))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(_EDGES)) != "")
    rows = rows.withColumn("_lines", lines)
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.regexp_replace("_text", WHITE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    return _repeated_words(rows).drop("_text", "_words", "_lines")


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """Measure every document and decide whether it stays.

    A document fails the base rules with fewer than 20 words, or with over 30 % of its words in
    repeated 8-word windows.  It fails the markup rule with more than one symbol of ``#*$%&|<>`` per ten
    words.  A failing document is rejected, and so is every document of a rejected host.

    Returns one row per input row: ``doc_id, row_key``, the measures, ``base_failed`` and ``kept``.
    Null texts have no words and fail.  Documents without a host (null) are judged as one host; repeated
    rows count each time; an empty table gives an empty table; other columns play no part.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(f"`{id_column}`").alias("doc_id"), row_key(id_column, text_column).alias("row_key"),
                         F.col(f"`{host_column}`").alias("host"), F.col(f"`{text_column}`").alias("text"))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(spark, measure(chosen, F.col("text")).drop("text").withColumn("base_failed", base)
                      .withColumn("failed", base | (10 * F.col("n_symbols") > F.col("n_words"))), "quality_measures")

    failures, documents = F.sum(F.col("failed").cast("long")), F.count("*")
    hosts = measured.groupBy("host").agg(failures.alias("failures"), documents.alias("documents"))
    rate = F.col("failures") / F.col("documents")
    # the beta prior whose mean and variance are those of the hosts' rates
    mean, spread = F.avg(rate), F.greatest(F.var_pop(rate), F.lit(1e-6))
    prior = hosts.agg(F.struct(mean.alias("mean"), F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0)).alias("weight")))
    fitted = prior.scalar()
    shrunk = (failures + fitted["mean"] * fitted["weight"]) / (documents + fitted["weight"])
    judged = join_groups(measured, ["host"], [shrunk.alias("host_failure_rate")], F.col("row_key"))
    return judged.select("doc_id", "row_key", *MEASURES, "base_failed",
                         (~F.col("failed") & (F.col("host_failure_rate") <= MAX_HOST_FAILURE_RATE)).alias("kept"),
                         "host_failure_rate")
