"""Corpus conversion that runs continuously as export files arrive.

Each micro-batch of arrived files is cleaned and converted once (XML) and stored with its batch
id under ``state/arrived``.  The works the batch touches are then re-planned over everything
that has arrived for them (an image arriving after its XML changes that XML's match, a smaller
path arriving later wins a name collision), their status rows are stored under
``state/status/batch=<id>``, and only files that are new winners are published.  Every write is
keyed by the batch id and overwrites, and targets are fixed by (work, name), so a batch
replayed after a stop rewrites the same rows and files: nothing is lost, repeated, or
published under two names.  The status of a file is its latest stored row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.functions.markup import LATEST_PAGE_VERSION, convert_page_text
from scriptorium.operators.conversion import cleaned_xml, conversion_plan
from scriptorium.sources.corpus import listed_files
from scriptorium.sources.files import publish


def _latest(df: DataFrame, key: str = "path") -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1).drop("_r")


def resolved_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest status row of every listed XML file."""
    status = spark.read.parquet(f"{state_dir.rstrip('/')}/status")
    return (_latest(status).filter(F.col("kind") == "xml")
            .select("path", "work", "status", "image_path",
                    F.when(F.col("status") == "processed", F.col("out_path")).alias("out_path")))


def _batch_writer(root: str, target: str, state_dir: str, strict: bool, version: str):
    state_dir = state_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listed = listed_files(batch, root)
        xml = cleaned_xml(listed, strict).withColumn("converted", convert_page_text(F.col("cleaned"), version))
        arrived = (listed.select("path", "work", "name", "stem", "kind",
                                 F.when(F.col("kind") == "image", F.col("content")).alias("content"))
                   .join(xml.select("path", "status", "converted"), "path", "left")
                   .withColumn("batch", F.lit(batch_id).cast("long")))
        arrived.write.mode("overwrite").parquet(f"{state_dir}/arrived/batch={batch_id}")

        arrived_all = spark.read.parquet(f"{state_dir}/arrived")
        # Latest version of every file from light columns only; file bytes join in below for
        # the files that are published.
        light = arrived_all.select("path", "work", "name", "stem", "kind", "status", "batch")
        everything = (light.groupBy("path").agg(F.max_by(F.struct(*[c for c in light.columns if c != "path"]),
                                                          "batch").alias("v"))
                      .select("path", "v.*"))
        this_batch = everything.filter(F.col("batch") == batch_id)
        touched = this_batch.select("work").distinct()
        in_touched = everything.join(touched, "work", "left_semi")
        plan = conversion_plan(in_touched, in_touched.select("path", "status"), target)
        plan = plan.withColumn("batch", F.lit(batch_id).cast("long"))
        status_dir = f"{state_dir}/status"
        try:
            before = _latest(spark.read.parquet(status_dir).filter(F.col("batch") < batch_id)) \
                .select("path", F.col("out_path").alias("_was_out"), F.col("collision").alias("_was_collision"))
        except AnalysisException:
            before = spark.createDataFrame([], "path string, _was_out string, _was_collision boolean")
        plan.write.mode("overwrite").parquet(f"{status_dir}/batch={batch_id}")
        plan = spark.read.parquet(f"{status_dir}/batch={batch_id}")

        arrivals = in_touched.select("path", F.col("batch").alias("_arrived"), "kind")
        winners = (plan.filter(F.col("out_path").isNotNull() & ~F.col("collision")).select("path", "out_path")
                   .join(before, "path", "left").join(arrivals, "path"))
        fresh = winners.filter(F.col("_was_out").isNull() | F.coalesce(F.col("_was_collision"), F.lit(False))
                               | (F.col("_arrived") == batch_id))
        data = arrived_all.select("path", F.col("batch").alias("_arrived"), "converted", "content")
        fresh = fresh.join(data, ["path", "_arrived"])
        rows = fresh.select("path", F.col("out_path").alias("target"),
                            F.when(F.col("kind") == "xml", F.encode("converted", "UTF-8"))
                            .otherwise(F.col("content")).alias("data"))
        publish(rows).write.mode("overwrite").parquet(f"{state_dir}/writes/batch={batch_id}")
    return write_batch


def convert_corpus_stream(spark: SparkSession, source: DataFrame, root: str, target: str, state_dir: str,
                          checkpoint_dir: str, strict: bool = True, version: str = LATEST_PAGE_VERSION,
                          wait: bool = True) -> DataFrame:
    """Convert arriving export files continuously; returns the resolved per-file status rows.

    With ``wait`` the stream processes everything available and stops; run it again later (or
    with ``wait=False``) to pick up new files from where the checkpoint left off.
    """
    query = (source.writeStream.foreachBatch(_batch_writer(root, target, state_dir, strict, version))
             .option("checkpointLocation", checkpoint_dir))
    query = query.trigger(availableNow=True) if wait else query.trigger(processingTime="30 seconds")
    started = query.start()
    if wait:
        started.awaitTermination()
    return resolved_status(spark, state_dir)
