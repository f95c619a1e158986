"""Partition counts for work whose cost is CPU rather than bytes.

Edit distances, alignments, XML parsing and image resampling cost far more CPU per byte than a
scan, so a small input read as one or two splits would run on one or two cores.  These helpers
spread such inputs over the cluster's cores; inputs that already have enough partitions (any
large table) are left alone, so no shuffle is added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def cpu_partitions(df: DataFrame) -> int:
    """At least the shuffle setting and the cluster's default parallelism."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over ``cpu_partitions`` when it has fewer partitions than that."""
    target = cpu_partitions(df)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
