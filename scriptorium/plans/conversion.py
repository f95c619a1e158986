"""Corpus conversion runs that publish files and write their reports.

A run lists one export root, decides per file what to publish (``operators.conversion``),
writes the files from executors, and stores every intermediate it reports from as Parquet in a
run folder on shared storage.  Stored tables cut the lineage: the writes happen in exactly one
job, a lost executor recomputes only from the last stored table, and the summaries read the
stored status rows instead of repeating the writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.functions.markup import LATEST_PAGE_VERSION, convert_page_text
from scriptorium.operators.conversion import (alto_counts, alto_document, cleaned_xml, conversion_plan,
                                              published_path, summarise_run, summarise_works)
from scriptorium.sources.corpus import listed_files, parse_documents
from scriptorium.sources.files import publish


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _alto_path(target: str) -> Column:
    """``a.alto.xml`` for ``a.xml``, but ``a.XML.alto.xml`` for a file marked ``stem_taken``."""
    path = published_path(target)
    return F.concat(F.when(F.col("stem_taken"), path).otherwise(F.regexp_replace(path, r"\.[^./]*$", "")),
                    F.lit(".alto.xml"))


def _stems_taken(plan: DataFrame) -> DataFrame:
    """Published PAGE files whose stem another one of their work has too, but for the first of each stem."""
    stem = F.regexp_replace("name", r"\.[^.]*$", "")
    first = F.min("path").over(Window.partitionBy("work", stem))
    return (plan.filter((F.col("kind") == "xml") & (F.col("status") == "processed") & ~F.col("collision"))
            .withColumn("stem_taken", F.col("path") != first).filter("stem_taken").select("path", "stem_taken"))


def _without_losers(files: DataFrame, losers: DataFrame) -> DataFrame:
    """Files that win their published name.

    File bytes stay where they are: the few losers are a stored table of known size, which Spark
    sends to the files while it is small and only otherwise joins by a shuffle.
    """
    return files.join(losers.select("path"), "path", "left_anti")


def convert_corpus(spark: SparkSession, files: DataFrame, root: str, target: str, work_dir: str,
                   strict: bool = True, with_alto: bool = False, version: str = LATEST_PAGE_VERSION,
                   fail_on_error: bool = False) -> dict[str, DataFrame]:
    """Convert one export root into ``target`` and report.

    Publishes every listed image and every processed PAGE file (vendor metadata removed, moved
    to ``version``) as ``target/work/name``; with ``with_alto`` also ``target/work/STEM.alto.xml``.
    Returns the stored tables: ``files`` (one row per listed XML file), ``alto`` (with
    ``with_alto``), ``writes`` (one row per written file), ``works`` and ``run``.  One bad file
    never fails the run; ``fail_on_error`` raises after the reports are stored if a work failed.
    """
    work_dir = work_dir.rstrip("/")
    listed = listed_files(files, root)
    xml = cleaned_xml(listed, strict)
    if with_alto:
        counts = alto_counts(F.col("doc.page"))
        parsed = parse_documents(xml.withColumn("content", F.encode("cleaned", "UTF-8")), spread=False)
        xml = parsed.select("path", "work", "name", "status", "cleaned", alto_document(F.col("doc.page")).alias("alto"),
                            counts["n_blocks"].alias("n_blocks"), counts["n_lines"].alias("n_lines"),
                            F.col("doc.page.width").alias("width"), F.col("doc.page.height").alias("height"))
    xml = xml.withColumnRenamed("status", "xml_status")
    xml = _store(xml.withColumn("converted", convert_page_text(F.col("cleaned"), version)).drop("cleaned"),
                 f"{work_dir}/xml")
    plan = _store(conversion_plan(listed, xml.select("path", F.col("xml_status").alias("status")), target),
                  f"{work_dir}/plan")

    losers = _store(plan.filter("collision").select("path", "collision"), f"{work_dir}/collisions")
    if with_alto:
        xml = xml.join(_store(_stems_taken(plan), f"{work_dir}/stems_taken"), "path", "left")
    processed = _without_losers(xml.filter(F.col("xml_status") == "processed"), losers)
    images = _without_losers(listed.filter(F.col("kind") == "image"), losers)
    to_write = (processed.select("path", published_path(target).alias("target"), F.encode("converted", "UTF-8").alias("data"))
                .unionByName(images.select("path", published_path(target).alias("target"), F.col("content").alias("data"))))
    if with_alto:
        to_write = to_write.unionByName(processed.select(
            "path", _alto_path(target).alias("target"), F.encode("alto", "UTF-8").alias("data")))
    writes = _store(publish(to_write), f"{work_dir}/writes")

    result = _store(plan.filter(F.col("kind") == "xml")
                    .select("path", "work", "status", "image_path",
                            F.when(F.col("status") == "processed", F.col("out_path")).alias("out_path"),
                            "collision"),
                    f"{work_dir}/files")
    failed_writes = (writes.filter(~F.col("written")).join(plan.select("path", "work"), "path")
                     .groupBy("work").agg(F.count(F.lit(1)).alias("failed_writes")))
    alto_failed = (writes.filter(~F.col("written") & F.col("target").endswith(".alto.xml"))
                   .join(plan.select("path", "work"), "path").groupBy("work")
                   .agg(F.count(F.lit(1)).alias("alto_failures")))
    works = _store(summarise_works(plan).join(failed_writes, "work", "left").join(alto_failed, "work", "left")
                   .withColumn("failed_writes", F.coalesce("failed_writes", F.lit(0)))
                   .withColumn("alto_failures", F.coalesce("alto_failures", F.lit(0))),
                   f"{work_dir}/works")
    # single failed files are counted above; a work fails when nothing of it could be written
    written = (writes.join(plan.select("path", "work"), "path").groupBy("work")
               .agg((~F.max("written")).alias("failed")))
    run = _store(summarise_run(works.select("work").join(written, "work", "left")
                               .select("work", F.coalesce("failed", F.lit(False)).alias("failed"))),
                 f"{work_dir}/run")
    out = {"files": result, "writes": writes, "works": works, "run": run}
    if with_alto:
        out["alto"] = (xml.filter(F.col("xml_status") == "processed")
                       .select("path", _alto_path(target).alias("alto_path"), "n_blocks", "n_lines",
                               "width", "height"))
    if fail_on_error and run.first()["failed_works"]:
        raise RuntimeError(f"conversion failed for works {run.first()['failed_works']}")
    return out


def write_work_files(files: DataFrame, root: str, target: str, work_dir: str) -> DataFrame:
    """Copy every listed image and PAGE file byte for byte to ``target/work/name``.

    When several files of a work share a name the smallest source path is written and the
    others get status 'collision'; written files get 'written', failed writes 'failed'.
    """
    listed = listed_files(files, root)
    statuses = _store(cleaned_xml(listed).select("path", "status"), f"{work_dir.rstrip('/')}/statuses")
    plan = _store(conversion_plan(listed, statuses, target), f"{work_dir.rstrip('/')}/plan")
    unpublished = _store(plan.filter(F.col("out_path").isNull() | F.col("collision"))
                         .select("path", F.lit(True).alias("collision")), f"{work_dir.rstrip('/')}/unpublished")
    rows = _without_losers(listed, unpublished).select("path", published_path(target).alias("target"),
                                                       F.col("content").alias("data"))
    writes = _store(publish(rows), f"{work_dir.rstrip('/')}/writes")
    return (plan.filter(F.col("out_path").isNotNull()).join(writes.select("path", "written"), "path", "left")
            .select("path", F.col("out_path").alias("target"),
                    F.when(F.col("collision"), F.lit("collision"))
                    .when(F.col("written"), F.lit("written")).otherwise(F.lit("failed")).alias("status")))
