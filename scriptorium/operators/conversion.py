"""Corpus conversion steps: listing, image matching, PAGE detection, cleaning and migration.

A conversion takes one export root, lists each work's images and XML files, pairs every XML
file with its page image, keeps the PAGE files, removes the export tool's vendor metadata,
upgrades them to PAGE 2019 and publishes them flat per work.  These functions are the steps;
``plans.conversion`` composes them into a run that writes files and reports.

Names are matched with equi-joins only.  The fallback match (an image stem contained in the
XML stem) enumerates the substrings of each still-unmatched XML stem and joins them to image
stems on (work, stem), so a work with many images never meets a nested loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.markup import (LATEST_PAGE_VERSION, alto_points, attr, convert_page_text,
                                          declare_utf8, metadata_text, number_text, page_version, set_root_attribute,
                                          xml_escape, ALTO_NAMESPACE)
from scriptorium.functions.partitioning import spread_for_cpu
from scriptorium.functions.xmlclean import strip_vendor
from scriptorium.operators.layout import _page_types, box, region_type
from scriptorium.sources.corpus import listed_files, page_documents, parse_documents, parse_points

CLEANED = T.StructType([
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("root", T.StringType()),
    T.StructField("loose_page", T.BooleanType()),
    T.StructField("removed", T.StringType()),
    T.StructField("cleaned", T.StringType()),
])

PAGE_ROOT = "PcGts"


def scan_work_files(files: DataFrame, root: str) -> DataFrame:
    """Each listed image or XML file of an export root with its work, name, stem and kind."""
    return (listed_files(files, root)
            .select("path", "work", "name", "stem", "kind", F.col("length").alias("size")))


def detect_page_xml(files: DataFrame, strict: bool = True) -> DataFrame:
    """Every .xml file: whether it parses, its root element and whether it is PAGE XML.

    Strict: the root's local name is PcGts.  Loose: the lower-cased root tag (namespace
    included) contains pcgts or pagecontent, or any tag contains page, textregion, textline or
    coords.
    """
    xml = files.filter(F.lower("path").endswith(".xml")).select("path", "content")
    docs = parse_documents(xml)
    ok = F.coalesce(F.col("doc.well_formed"), F.lit(False))
    test = (F.col("doc.root") == PAGE_ROOT) if strict else F.col("doc.loose_page")
    return docs.select("path", ok.alias("well_formed"), F.when(ok, F.col("doc.root")).alias("root"),
                       (ok & F.coalesce(test, F.lit(False))).alias("is_page"))


def _substrings(text: Column, lengths: Column) -> Column:
    """Every distinct substring of ``text`` that has one of ``lengths`` code points."""
    fitting = F.filter(lengths, lambda k: k <= F.length(text))
    return F.array_distinct(F.flatten(F.transform(fitting, lambda k: F.transform(
        F.sequence(F.lit(1), F.length(text) - k + 1), lambda i: text.substr(i, k)))))


def image_matches(listed: DataFrame) -> DataFrame:
    """(path, image_path, match) for every listed XML file of a listing with ``kind``.

    Exact: an image of the same work with an equal stem, the smallest path if several.
    Substring: else the smallest-path image of the work whose stem occurs in the XML stem.
    Comparison is case-sensitive and works compare exactly.

    Only the smallest path of a stem can ever match, so images are reduced to one row per
    (work, stem) first and an XML file meets at most one image per substring.
    """
    xml = listed.filter(F.col("kind") == "xml").select("path", "work", "stem")
    images = (listed.filter(F.col("kind") == "image").groupBy("work", "stem")
              .agg(F.min("path").alias("image_path")))
    exact = xml.join(images, ["work", "stem"], "left")
    lengths = images.groupBy("work").agg(F.collect_set(F.length("stem")).alias("lengths"))
    pending = exact.filter(F.col("image_path").isNull()).join(lengths, "work")
    candidates = pending.select("path", "work", F.explode(_substrings(F.col("stem"), F.col("lengths"))).alias("stem"))
    contained = (candidates.join(images, ["work", "stem"]).groupBy("path")
                 .agg(F.min("image_path").alias("contained_path")))
    return (exact.join(contained, "path", "left")
            .select("path", "work", F.coalesce("image_path", "contained_path").alias("image_path"),
                    F.when(F.col("image_path").isNotNull(), F.lit("exact"))
                    .when(F.col("contained_path").isNotNull(), F.lit("substring"))
                    .otherwise(F.lit("none")).alias("match")))


def match_images(files: DataFrame, root: str) -> DataFrame:
    """Every listed XML file of an export root with its page image and how it matched."""
    return image_matches(listed_files(files, root).select("path", "work", "stem", "kind"))


def _clean_batches(keep: list[str], schema: pa.Schema):
    cleaned_type = schema.field("cleaning").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [strip_vendor(c) for c in batch.column("content").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in keep]
                                             + [pa.array(results, type=cleaned_type)], schema=schema)

    return run


def clean_files(xml: DataFrame) -> DataFrame:
    """Add ``cleaning`` (well_formed, root, loose_page, removed, cleaned) from ``content``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    keep = [f.name for f in xml.schema.fields]
    schema = T.StructType(xml.schema.fields + [T.StructField("cleaning", CLEANED)])
    return spread_for_cpu(xml).mapInArrow(_clean_batches(keep, to_arrow_schema(schema)), schema)


def strip_vendor_metadata(files: DataFrame) -> DataFrame:
    """Every well-formed .xml file without its vendor metadata element, kept as ``removed``."""
    xml = files.filter(F.lower("path").endswith(".xml")).select("path", "content")
    return (clean_files(xml).filter(F.col("cleaning.well_formed"))
            .select("path", F.col("cleaning.removed").alias("removed"), F.col("cleaning.cleaned").alias("cleaned")))


def convert_page_version(files: DataFrame, base: str, version: str = LATEST_PAGE_VERSION) -> DataFrame:
    """Every PAGE file migrated to ``version`` (2019-07-15 by default, or back to 2013-07-15)."""
    pages = page_documents(files, base, keep_content=True).withColumn("source", declare_utf8(F.col("content").cast("string")))
    converted = convert_page_text(F.col("source"), version)
    return (pages.withColumn("xml", converted)
            .select("path", page_version(F.col("source")).alias("from_version"), F.lit(version).alias("to_version"),
                    metadata_text(F.col("xml"), "Created").alias("created"),
                    metadata_text(F.col("xml"), "LastChange").alias("last_change"), "xml"))


def assign_page_ids(files: DataFrame, base: str, prefix: str = "pc-", start: int = 0, end: int = 7) -> DataFrame:
    """Every PAGE file with pcGtsId set to ``prefix`` plus characters start..end of its name."""
    pages = page_documents(files, base, keep_content=True)
    gts_id = F.concat(F.lit(prefix), F.col("name").substr(start + 1, end - start + 1))
    return (pages.withColumn("gts_id", gts_id)
            .select("path", "gts_id",
                    set_root_attribute(declare_utf8(F.col("content").cast("string")), PAGE_ROOT, "pcGtsId", F.col("gts_id")).alias("xml")))


def file_status(cleaning: Column, strict: bool = True) -> Column:
    """'processed' for PAGE files, 'skipped' for malformed or other XML, 'error' when cleaning fails."""
    ok = F.coalesce(cleaning["well_formed"], F.lit(False))
    is_page = (cleaning["root"] == PAGE_ROOT) if strict else cleaning["loose_page"]
    return (F.when(ok & F.coalesce(is_page, F.lit(False)) & cleaning["cleaned"].isNull(), F.lit("error"))
            .when(ok & F.coalesce(is_page, F.lit(False)), F.lit("processed"))
            .otherwise(F.lit("skipped")))


def cleaned_xml(listed: DataFrame, strict: bool = True) -> DataFrame:
    """Listed XML files with their conversion ``status`` and ``cleaned`` text (PAGE files only).

    The only step that reads XML bytes; it runs once per file on executors.
    """
    xml = clean_files(listed.filter(F.col("kind") == "xml").select("path", "work", "name", "content"))
    return (xml.withColumn("status", file_status(F.col("cleaning"), strict))
            .withColumn("cleaned", F.when(F.col("status") == "processed", declare_utf8(F.col("cleaning.cleaned"))))
            .select("path", "work", "name", "status", "cleaned"))


def published_path(target: str) -> Column:
    """Where a file of ``work`` called ``name`` is published."""
    return F.concat(F.lit(target.rstrip("/") + "/"), F.col("work"), F.lit("/"), F.col("name"))


def conversion_plan(listed: DataFrame, statuses: DataFrame, target: str) -> DataFrame:
    """Per listed file: its image, status, target path and whether it loses a name collision.

    ``listed`` holds (path, work, name, stem, kind) of a listing and ``statuses`` (path, status)
    of its XML files.  Images and processed PAGE files are published to ``target/work/name``;
    when several of one work share a name the smallest source path wins, the others are
    collisions.  Only names and statuses move here, never file bytes.
    """
    light = listed.select("path", "work", "name", "stem", "kind")
    matches = image_matches(light).select("path", "image_path")
    rows = light.join(statuses.select("path", "status"), "path", "left").join(matches, "path", "left")
    published = (F.col("kind") == "image") | (F.col("status") == "processed")
    out_path = F.when(published, published_path(target))
    first = F.min(F.when(published, F.col("path"))).over(Window.partitionBy("work", "name"))
    return (rows.withColumn("out_path", out_path)
            .withColumn("collision", published & (F.col("path") != first))
            .select("path", "work", "name", "kind", "image_path", "status", "out_path", "collision"))


def work_summary(files: DataFrame, root: str, strict: bool = True) -> DataFrame:
    """Per work: images, XML files, processed, skipped, without image and errors."""
    listed = listed_files(files, root)
    plan = conversion_plan(listed, cleaned_xml(listed, strict), "unused")
    return summarise_works(plan)


def summarise_works(plan: DataFrame) -> DataFrame:
    """Work counts from a conversion plan (or its stored status rows)."""
    is_xml = F.col("kind") == "xml"
    return (plan.groupBy("work")
            .agg(F.count_if(F.col("kind") == "image").alias("images"),
                 F.count_if(is_xml).alias("xml_files"),
                 F.count_if(is_xml & (F.col("status") == "processed")).alias("processed"),
                 F.count_if(is_xml & (F.col("status") == "skipped")).alias("skipped"),
                 F.count_if(is_xml & F.col("image_path").isNull()).alias("no_image"),
                 F.count_if(is_xml & (F.col("status") == "error")).alias("errors")))


def summarise_run(work_status: DataFrame) -> DataFrame:
    """One row from (work, failed): total works, successful works and failed work names."""
    return work_status.agg(
        F.count(F.lit(1)).alias("total_works"),
        F.count_if(~F.col("failed")).alias("successful"),
        F.coalesce(F.array_sort(F.collect_list(F.when(F.col("failed"), F.col("work")))),
                   F.array().cast("array<string>")).alias("failed_works"))


def run_summary(files: DataFrame, root: str) -> DataFrame:
    """The run line of a conversion that writes nothing: no work can fail in it."""
    works = listed_files(files, root).select("work").distinct().withColumn("failed", F.lit(False))
    return summarise_run(works)


def alto_document(page: Column) -> Column:
    """An ALTO v4 document for a parsed PAGE record: one TextBlock per region, boxed, with its
    polygon and tag reference, one TextLine with one String per line."""
    types = _page_types(page)
    tags = F.array_join(F.transform(types, lambda t, i: F.concat(
        F.lit('<OtherTag ID="BT'), (i + 1).cast("string"), F.lit('" TYPE="block type"'), attr("LABEL", t),
        attr("DESCRIPTION", F.concat(F.lit("block type "), t)), F.lit("/>"))), "")

    def boxed(points: Column) -> Column:
        b = box(parse_points(points))
        return F.concat(attr("HPOS", number_text(b["hpos"])), attr("VPOS", number_text(b["vpos"])),
                        attr("WIDTH", number_text(b["width"])), attr("HEIGHT", number_text(b["height"])))

    def line(ln: Column) -> Column:
        return F.concat(F.lit("<TextLine"), attr("ID", ln["line_id"]), boxed(ln["points"]), F.lit("><String"),
                        attr("CONTENT", F.coalesce(ln["text"], F.lit(""))), F.lit("/></TextLine>"))

    def block(r: Column) -> Column:
        rtype = region_type(r["type_attr"], r["custom"])
        tagref = F.when(rtype.isNotNull(), F.concat(F.lit(' TAGREFS="BT'),
                                                    F.array_position(types, rtype).cast("string"), F.lit('"')))
        polygon = parse_points(r["points"])
        shape = F.when(polygon.isNotNull(), F.concat(F.lit('<Shape><Polygon POINTS="'), alto_points(polygon),
                                                     F.lit('"/></Shape>')))
        return F.concat(F.lit("<TextBlock"), attr("ID", r["region_id"]), boxed(r["points"]),
                        F.coalesce(tagref, F.lit("")), F.lit(">"), F.coalesce(shape, F.lit("")),
                        F.array_join(F.transform(r["lines"], line), ""), F.lit("</TextBlock>"))

    return _alto_file(page["image_name"], tags, page["width"], page["height"],
                      F.array_join(F.transform(page["regions"], block), ""))


def _alto_file(image_name: Column, tags: Column, width: Column, height: Column, blocks: Column) -> Column:
    """An ALTO v4 document of one page around its serialised tags and blocks."""
    return F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?>\n<alto xmlns="' + ALTO_NAMESPACE + '">'),
        F.lit("<Description><MeasurementUnit>pixel</MeasurementUnit><sourceImageInformation><fileName>"),
        F.coalesce(xml_escape(image_name), F.lit("")),
        F.lit("</fileName></sourceImageInformation></Description><Tags>"), tags,
        F.lit('</Tags><Layout><Page ID="page_1" PHYSICAL_IMG_NR="1"'),
        attr("WIDTH", width), attr("HEIGHT", height), F.lit("><PrintSpace>"), blocks,
        F.lit("</PrintSpace></Page></Layout></alto>\n"))


def alto_counts(page: Column) -> dict[str, Column]:
    return {"n_blocks": F.size(page["regions"]).cast("int"),
            "n_lines": F.aggregate(page["regions"], F.lit(0), lambda acc, r: acc + F.size(r["lines"])).cast("int")}


def export_alto(files: DataFrame, base: str) -> DataFrame:
    """Every PAGE page as an ALTO v4 document, with its block and line counts."""
    pages = page_documents(files, base)
    counts = alto_counts(F.col("page"))
    return pages.select("path", counts["n_blocks"].alias("n_blocks"), counts["n_lines"].alias("n_lines"),
                        alto_document(F.col("page")).alias("alto"))


def reexport_alto(files: DataFrame) -> DataFrame:
    """Every ALTO document of any version written anew as ALTO v4, with its block and line counts.

    Blocks, lines, strings, boxes, polygons, region types and the image name are kept.
    """
    xml = files.filter(F.lower("path").endswith(".xml")).select("path", "content")
    docs = parse_documents(xml).filter(F.col("doc.well_formed") & (F.col("doc.root") == "alto"))

    def boxed(e: Column) -> Column:
        return F.concat(*(attr(name.upper(), number_text(e[name])) for name in ("hpos", "vpos", "width", "height")))

    def line(ln: Column) -> Column:
        strings = F.transform(ln["strings"], lambda s: F.concat(F.lit("<String"), attr("CONTENT", s), F.lit("/>")))
        return F.concat(F.lit("<TextLine"), attr("ID", ln["line_id"]), boxed(ln), F.lit(">"),
                        F.array_join(strings, ""), F.lit("</TextLine>"))

    def block(b: Column) -> Column:
        shape = F.concat(F.lit("<Shape><Polygon"), attr("POINTS", b["polygon"]), F.lit("/></Shape>"))
        return F.concat(F.lit("<TextBlock"), attr("ID", b["block_id"]), boxed(b), attr("TAGREFS", b["tagrefs"]), F.lit(">"),
                        F.when(b["polygon"].isNotNull(), shape).otherwise(F.lit("")),
                        F.array_join(F.transform(b["lines"], line), ""), F.lit("</TextBlock>"))

    alto = F.col("doc.alto")
    tags = F.transform(alto["tags"], lambda t: F.concat(F.lit("<OtherTag"), attr("ID", t["id"]), attr("LABEL", t["label"]),
                                                        F.lit("/>")))
    n_lines = F.aggregate(alto["blocks"], F.lit(0), lambda n, b: n + b["n_lines"])
    return docs.select("path", F.size(alto["blocks"]).alias("n_blocks"), n_lines.alias("n_lines"),
                       _alto_file(alto["image_name"], F.array_join(tags, ""), alto["page_width"], alto["page_height"],
                                  F.array_join(F.transform(alto["blocks"], block), "")).alias("alto"))


# Reference SQL (DuckDB) for the default listing, over corpus_files registered under its name.
SCAN_WORK_FILES_SQL = """
SELECT path, split_part(rel, '/', 1) AS work, name,
       CASE WHEN contains(name, '.') THEN regexp_extract(name, '^(.*)\\.[^.]*$', 1) ELSE name END AS stem,
       CASE WHEN lower(name) SIMILAR TO '.*\\.(jpg|jpeg|tif|tiff)' THEN 'image' ELSE 'xml' END AS kind,
       length AS size
FROM (SELECT *, substr(path, length('file:/data/htr/abbreviated/') + 1) AS rel,
             regexp_extract(path, '([^/]*)$', 1) AS name
      FROM corpus_files WHERE starts_with(path, 'file:/data/htr/abbreviated/'))
WHERE contains(rel, '/')
  AND NOT (contains(lower(name), 'doc.xml') OR contains(lower(name), 'temp')
           OR contains(lower(name), 'metadata.xml') OR contains(lower(name), 'config.xml'))
  AND lower(name) SIMILAR TO '.*\\.(jpg|jpeg|tif|tiff|xml)'
"""
