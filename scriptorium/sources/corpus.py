"""Export folders as tables: the file listing, its layout by root and work, and parsed XML.

The input is a recursive listing of the export folders with file bytes, as Spark's
``binaryFile`` source returns it (``path``, ``modification_time``, ``length``, ``content``).
Paths look like ``<base>/<root>/<work>/.../<name>``: the root is a transcription variant or an
export kind, the work is the first folder below it, and files sit at any depth under the work.

Everything here is column expressions except the XML parse, which runs once per file on
executors in Arrow batches (:func:`parse_documents`).  Column pruning keeps ``content`` out of
every step that only needs names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from scriptorium.functions.partitioning import spread_for_cpu
from scriptorium.functions.xmlclean import as_utf8
from scriptorium.functions.xmldoc import DOCUMENT, parse_document

# Lower-cased substrings that exclude a file from a conversion listing.
EXCLUDED_NAME_PARTS = ("doc.xml", "temp", "metadata.xml", "config.xml")
# Lower-cased extensions of page images and of XML files in a conversion listing.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "tif", "tiff")
XML_EXTENSIONS = ("xml",)

# Roots holding transcribed PAGE files, one per transcription variant.
PAGE_ROOTS = ("abbreviated", "expanded")


def read_export_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List every file below ``folder`` with its bytes, as the stored corpus tables hold them."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "modification_time", "length", "content"))


def _name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _stem(name: Column) -> Column:
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def _extension(name: Column) -> Column:
    return F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))).otherwise(F.lit(""))


def with_layout(files: DataFrame, base: str) -> DataFrame:
    """Add ``root``, ``work``, ``name``, ``stem``, ``ext`` and ``depth`` from each path under ``base``.

    ``depth`` counts the folders between the root and the file: 0 for a loose file in the root,
    whose ``work`` is null.
    """
    prefix = base.rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
    parts = F.split(rel, "/")
    name = _name(F.col("path"))
    return (files
            .withColumn("root", parts[0])
            .withColumn("depth", F.size(parts) - 2)
            .withColumn("work", F.when(F.size(parts) >= 3, parts[1]))
            .withColumn("name", name)
            .withColumn("stem", _stem(name))
            .withColumn("ext", _extension(name)))


def listed_files(files: DataFrame, root: str,
                 excluded_parts: Sequence[str] = EXCLUDED_NAME_PARTS,
                 image_extensions: Sequence[str] = IMAGE_EXTENSIONS,
                 xml_extensions: Sequence[str] = XML_EXTENSIONS) -> DataFrame:
    """Files of one export root as the conversion lists them, labelled ``image`` or ``xml``.

    A file is listed when it lies in a work folder (not loose in the root), its lower-cased name
    contains none of ``excluded_parts`` and its extension is an image or XML one.  Matching is
    case-insensitive for extensions and exclusions only.
    """
    prefix = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    parts = F.split(rel, "/")
    name = _name(F.col("path"))
    lowered = F.lower(name)
    excluded = F.lit(False)
    for part in excluded_parts:
        excluded = excluded | lowered.contains(part)
    ext = _extension(name)
    kind = (F.when(ext.isin(*image_extensions), F.lit("image"))
            .when(ext.isin(*xml_extensions), F.lit("xml")))
    return (files
            .filter(F.col("path").startswith(prefix))
            .withColumn("work", F.when(F.size(parts) >= 2, parts[0]))
            .withColumn("name", name)
            .withColumn("stem", _stem(name))
            .withColumn("kind", kind)
            .filter(F.col("work").isNotNull() & ~excluded & F.col("kind").isNotNull()))


def _parse_batches(keep: list[str], arrow_schema: pa.Schema):
    doc_type = arrow_schema.field("doc").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_pylist()
            docs = pa.array([parse_document(c) for c in contents], type=doc_type)
            kept = [pa.array(map(as_utf8, contents), pa.binary()) if k == "content" else batch.column(k) for k in keep]
            yield pa.RecordBatch.from_arrays([*kept, docs], schema=arrow_schema)

    return run


def parse_documents(files: DataFrame, keep_content: bool = False, spread: bool = True) -> DataFrame:
    """Parse the ``content`` of every row into ``doc`` (see ``xmldoc.DOCUMENT``).

    ``content`` is dropped unless ``keep_content``, and is then UTF-8.  Malformed files are rows with
    ``doc.well_formed = false``, never failures.  ``spread=False`` leaves rows that an earlier
    step has spread over the cores where they are.
    """
    fields = [f for f in files.schema.fields if keep_content or f.name != "content"]
    keep = [f.name for f in fields]
    out_schema = T.StructType(fields + [T.StructField("doc", DOCUMENT)])
    arrow_schema = to_arrow_schema(out_schema)
    return (spread_for_cpu(files) if spread else files).mapInArrow(_parse_batches(keep, arrow_schema), out_schema)


def xml_documents(files: DataFrame, base: str, roots: Sequence[str] | None = None,
                  keep_content: bool = False) -> DataFrame:
    """Parsed XML files (lower-cased name ending in .xml) under ``base``, optionally only some roots."""
    laid = with_layout(files, base).filter(F.lower(F.col("name")).endswith(".xml"))
    if roots is not None:
        laid = laid.filter(F.col("root").isin(*roots))
    return parse_documents(laid.select("path", "root", "work", "name", "depth", "content"), keep_content)


def page_documents(files: DataFrame, base: str, roots: Sequence[str] = PAGE_ROOTS,
                   keep_content: bool = False) -> DataFrame:
    """PAGE files under the given roots: well-formed XML whose root element is PcGts.

    Columns: path, variant (the root folder), work, name, page_key (name without .xml), page
    (struct) and, with ``keep_content``, content.
    """
    docs = xml_documents(files, base, roots, keep_content)
    extra = ["content"] if keep_content else []
    return (docs.filter(F.col("doc.well_formed") & (F.col("doc.root") == "PcGts"))
            .select("path", F.col("root").alias("variant"), "work", "name",
                    F.regexp_replace("name", r"(?i)\.xml$", "").alias("page_key"),
                    F.col("doc.page").alias("page"), *extra))


def parse_points(points: Column) -> Column:
    """PAGE 'x,y x,y ...' into array<struct<x: double, y: double>>; null stays null."""
    tokens = F.filter(F.split(F.trim(points), r"\s+"), lambda t: t != "")
    return F.when(points.isNull(), F.lit(None)).otherwise(F.transform(tokens, lambda p: F.struct(
        F.try_element_at(F.split(p, ","), F.lit(1)).try_cast("double").alias("x"),
        F.try_element_at(F.split(p, ","), F.lit(2)).try_cast("double").alias("y"))))


def parse_alto_points(points: Column) -> Column:
    """ALTO 'x y x y ...' into array<struct<x: double, y: double>>."""
    numbers = F.split(F.trim(points), r"\s+")
    idx = F.sequence(F.lit(0), F.floor(F.size(numbers) / 2).cast("int") - 1)
    return F.when(points.isNull() | (F.size(numbers) < 2), F.lit(None)).otherwise(
        F.transform(idx, lambda i: F.struct(numbers[i * 2].try_cast("double").alias("x"),
                                            numbers[i * 2 + 1].try_cast("double").alias("y"))))
