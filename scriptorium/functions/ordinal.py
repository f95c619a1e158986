"""Positions of rows within large ordered groups, without putting a group into one task.

A ranking window over a whole group sorts the group in one task.  For groups that can hold a
large share of the data (a dataset shard, a hot work), rows are instead cut into buckets of at
most ``bucket_width`` consecutive values of the first order column.  Each bucket is ranked on
its own (a bounded window), and shifted by the number of rows of the same group in earlier
buckets, taken from one small count per (group, bucket).  The result depends on the data only,
never on partitioning, so recomputation after a lost executor gives the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_ordinal(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "ordinal",
                  bucket_width: int = 1 << 16) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its group under ``order``.

    The first order column must be numeric; later ones break its ties.
    """
    group, order = list(group), list(order)
    with_bucket = df.withColumn("_bucket", F.floor(F.col(order[0]) / F.lit(bucket_width)))
    counts = with_bucket.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    ranked = with_bucket.withColumn("_rank", F.row_number().over(within) - 1)
    return (ranked.join(offsets, group + ["_bucket"])
            .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_bucket", "_offset", "_rank"))
