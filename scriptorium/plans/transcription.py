"""Training the recogniser on stored lines, and transcribing scanned pages with it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.pagetext import with_line_texts
from scriptorium.functions.partitioning import cpu_partitions
from scriptorium.functions.text import edit_distance
from scriptorium.operators import recogniser
from scriptorium.operators.line_images import scanned_line_images
from scriptorium.sources.corpus import page_documents
from scriptorium.sources.files import publish


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def train_recogniser(spark: SparkSession, lines: DataFrame, folder: str, rounds: int = 2) -> DataFrame:
    """Train on the train split and store the model with the fewest validation errors in ``folder/model``.

    Returns the history: per round the validation lines, their characters, wrong characters and error rate, and
    whether that round's model is the one stored (the earliest of equals).  Lines without text or without a
    complete image are left out.  Without training lines the history and the model are empty.
    """
    readable = recogniser.readable_lines(lines)
    models = recogniser.learn_glyphs(readable.filter("train"), rounds)
    validation = readable.filter("validation").filter(F.length("text") > 0).select("text", "im")
    validation = validation.repartition(cpu_partitions(validation), "text")
    history = []
    for number, glyphs in enumerate(models, 1):
        lines_read, chars, edits = recogniser.read_images(validation, glyphs).withColumn("edits", edit_distance("text", "prediction")).agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0)), F.coalesce(F.sum("edits"), F.lit(0))).first()
        history.append((number, lines_read, chars, edits, edits / chars if chars else None))
    best = min(history, key=lambda row: (row[3], row[0]), default=(0,))[0]
    table = recogniser.model_table(spark, models[best - 1]) if best else spark.createDataFrame([], recogniser.MODEL)
    table.write.mode("overwrite").parquet(f"{folder}/model")
    return spark.createDataFrame([(*row, row[0] == best) for row in history],
                                 "round int, lines long, chars long, edits long, cer double, chosen boolean")


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = [with_line_texts(content.as_py(), {(line["region_pos"], line["line_pos"]): line["prediction"] for line in lines.as_py() or []})
                for content, lines in zip(batch.column("content"), batch.column("readings"))]
        yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("target"), pa.array(data, pa.binary())], names=["path", "target", "data"])


def transcribe_pages(files: DataFrame, base: str, model: DataFrame, folder: str) -> DataFrame:
    """Read every line of the PAGE files under ``base`` and write the readings into copies of these files.

    Returns one row per line, as stored in ``folder/readings``: ``path, region_pos, line_pos, line_id`` and ``prediction``,
    which is null where no image could be cut out.  The files, in ``folder/pages`` at their paths below ``base``, differ
    from their sources in the texts of lines with a reading alone.  ``folder/written`` says which were written.
    """
    glyphs = recogniser.load_model(model)
    crops = _store(scanned_line_images(files, base).select("path", "region_pos", "line_pos", "line_id", "im"), f"{folder}/crops")
    cut = crops.filter(F.col("im").isNotNull())
    read = recogniser.read_images(cut.repartition(cpu_partitions(cut), "path", "region_pos", "line_pos"), glyphs)
    missing = crops.filter(F.col("im").isNull()).drop("im").withColumn("prediction", F.lit(None).cast("string"))
    readings = _store(read.unionByName(missing), f"{folder}/readings")
    by_page = (readings.filter(F.col("prediction").isNotNull()).groupBy(F.col("path").alias("page"))
               .agg(F.collect_list(F.struct("region_pos", "line_pos", "prediction")).alias("readings")))
    pages = page_documents(files, base, roots=None).select(F.col("path").alias("page")).join(by_page, "page", "left")
    target = F.concat(F.lit(f"{folder}/pages/"), F.substring("path", len(base.rstrip("/")) + 2, 1 << 30))
    written = (files.join(pages, F.col("path") == F.col("page")).select("path", target.alias("target"), "content", "readings")
               .mapInArrow(_rewrite, "path string, target string, data binary"))
    _store(publish(written), f"{folder}/written")
    return readings
