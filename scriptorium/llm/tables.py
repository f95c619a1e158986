"""Storing intermediate tables and joining per-group values back without hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.session import run_folder

#: A hot key is joined as this many sub-keys.
SALTS = 64


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The result has no lineage, so lost executors cost no recomputation, and it can be read
    several times for the price of a scan.
    """
    folder = run_folder(spark, name)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def join_groups(rows: DataFrame, keys: list[str], aggregates: list[Column],
                spread_by: Column) -> DataFrame:
    """Give every row the aggregates of its group, also when one group holds most rows.

    ``spread_by`` is hashed into a sub-key.  Each group's result is repeated once for every
    sub-key that occurs in it, so the join has at most one group row per (key, sub-key) and a
    hot group is dealt over many tasks.  ``rows`` is read twice: pass a stored table.  Keys
    match as in GROUP BY (null equals null).
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    groups = (salted.groupBy(*keys)
              .agg(*aggregates, F.collect_set("_salt").alias("_salts"))
              .withColumn("_salt", F.explode("_salts")).drop("_salts")
              .withColumnsRenamed({key: f"_group_{key}" for key in keys})
              .withColumnRenamed("_salt", "_group_salt"))
    same = F.col("_salt") == F.col("_group_salt")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_group_{key}"))
    return salted.join(groups, same).drop("_salt", "_group_salt", *(f"_group_{key}" for key in keys))


def row_key(id_column: str, text_column: str) -> Column:
    """A 64-bit key of a document row, null-safe; only repeated rows share one by design."""
    return F.xxhash64(F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit("-")), F.col(f"`{text_column}`"))


def keep_rows(docs: DataFrame, kept: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of ``docs`` whose key is in column ``row_key`` of ``kept``, repeated rows once."""
    keyed = docs.select(F.struct("*").alias("_row"), row_key(id_column, text_column).alias("_row_key"))
    return (keyed.join(kept.select(F.col("row_key").alias("_row_key")).distinct(), "_row_key")
            .dropDuplicates(["_row_key"]).select("_row.*"))
