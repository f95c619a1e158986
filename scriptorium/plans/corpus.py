"""Parse an export corpus once into stored page, region and line tables.

Every XML file under the transcription roots is parsed on executors exactly once; the parsed
records are stored, and the page, region and line tables are all derived from that stored copy,
so no later job parses XML again.  Files that do not parse are quarantined by path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators.layout import boxes_of, layouts_of, lines_of
from scriptorium.sources.corpus import xml_documents

CORPUS_ROOTS = ("abbreviated", "expanded", "repolygonized")


def load_corpus_tables(spark: SparkSession, files: DataFrame, base: str, folder: str,
                       roots: Sequence[str] = CORPUS_ROOTS) -> DataFrame:
    """Store ``pages``, ``regions``, ``lines`` and ``quarantine`` under ``folder``; return the
    per-file status (page, other or malformed) with region, line and character counts."""
    folder = folder.rstrip("/")
    xml_documents(files, base, roots).write.mode("overwrite").parquet(f"{folder}/parsed")
    docs = spark.read.parquet(f"{folder}/parsed")
    pages = (docs.filter(F.col("doc.well_formed") & (F.col("doc.root") == "PcGts"))
             .select("path", F.col("root").alias("variant"), "work", "name",
                     F.regexp_replace("name", r"(?i)\.xml$", "").alias("page_key"), F.col("doc.page").alias("page")))
    layouts_of(pages).write.mode("overwrite").partitionBy("variant").parquet(f"{folder}/pages")
    boxes_of(pages).write.mode("overwrite").parquet(f"{folder}/regions")
    lines_of(pages).write.mode("overwrite").partitionBy("variant").parquet(f"{folder}/lines")
    (docs.filter(~F.col("doc.well_formed")).select("path", "root", "work", F.lit("malformed XML").alias("reason"))
     .write.mode("overwrite").parquet(f"{folder}/quarantine"))
    is_page = F.col("doc.well_formed") & (F.col("doc.root") == "PcGts")
    n_chars = F.aggregate(F.col("doc.page.regions"), F.lit(0).cast("long"), lambda acc, r: acc + F.aggregate(
        r["lines"], F.lit(0).cast("long"), lambda a, ln: a + F.coalesce(F.length(ln["text"]), F.lit(0)).cast("long")))
    status = docs.select(
        "path",
        F.when(is_page, F.lit("page")).when(F.col("doc.well_formed"), F.lit("other")).otherwise(F.lit("malformed"))
        .alias("status"),
        F.when(is_page, F.col("doc.page.n_regions")).alias("n_regions"),
        F.when(is_page, F.col("doc.page.n_lines")).alias("n_lines"),
        F.when(is_page, n_chars).alias("n_chars"))
    status.write.mode("overwrite").parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")
