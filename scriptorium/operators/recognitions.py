"""The current recognition of every line.

Recognition runs are appended as they finish, so a (model, dataset, sample_id) key can carry
retried writes and re-runs.  The current row of a key is the one with the latest
``predicted_at``; among equals a non-null prediction wins, then the smaller prediction by code
point.  Failed rows (null prediction) are counted but never enter a rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.partitioning import cpu_partitions

KEY = ["model", "dataset", "sample_id"]


def scoring_partitions(df: DataFrame) -> int:
    """Partitions for CPU-heavy per-line work.

    Edit distances and alignments cost far more CPU than their bytes suggest, so the partition
    count is pinned instead of letting adaptive execution merge small shuffle outputs into a
    single task.
    """
    return cpu_partitions(df)


def current_recognitions(recognitions: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per (model, dataset, sample_id): the latest run of that line.

    Rows are hash-partitioned by the key (the one shuffle; the ranking window reuses it) into
    ``scoring_partitions`` partitions, so the per-line scoring that follows runs on every core.
    ``with_versions`` adds ``n_versions``, the number of stored rows carrying the key.
    """
    order = Window.partitionBy(*KEY).orderBy(
        F.col("predicted_at").desc(), F.col("prediction").isNull().asc(), F.col("prediction").asc())
    spread = recognitions.repartition(scoring_partitions(recognitions), *KEY)
    ranked = spread.withColumn("_rank", F.row_number().over(order))
    if with_versions:
        ranked = ranked.withColumn("n_versions", F.count(F.lit(1)).over(Window.partitionBy(*KEY)).cast("int"))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def scored_models(recognitions: DataFrame) -> DataFrame:
    """Every model with at least one scored line, found without moving any text."""
    light = recognitions.select(*KEY, "predicted_at",
                                F.when(F.col("prediction").isNotNull(), F.lit("")).alias("prediction"))
    return scored_recognitions(light).select("model").distinct()


def scored_recognitions(recognitions: DataFrame) -> DataFrame:
    """Current rows that have a prediction: the rows every rate is computed over."""
    return current_recognitions(recognitions).filter(F.col("prediction").isNotNull())
