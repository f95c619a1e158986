"""Page layouts as tables: pages, regions, lines, reading order, annotations and variant pairs.

Each PAGE file arrives as one row holding its parsed record (see ``sources.corpus``).  Per-page
work (boxes, tag numbering, reading order) is done with array functions inside that row, so it
needs no shuffle.  Only comparisons between files (variants of one page, versions of one
corpus) join, on the whole page key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import code_points, edit_distance, safe_ratio, words
from scriptorium.sources.corpus import page_documents, parse_alto_points, parse_documents, parse_points, xml_documents

# Region type written in a custom attribute: 'structure {type:heading;}' or '{type:[heading];}'.
STRUCTURE_TYPE_PATTERN = r"structure\s*\{[^}]*?\btype\s*:\s*\[?\s*([^;\]\}]*?)\s*\]?\s*;"
# A custom attribute entry 'name {key:value; key:value;}'.
CUSTOM_ENTRY_PATTERN = r"([^\s{};]+)\s*\{([^}]*)\}"
REWRITE_SUFFIX = r"_rewrite$"


def _version(namespace: Column) -> Column:
    return F.nullif(F.regexp_extract(namespace, r"(\d{4}-\d{2}-\d{2})", 1), F.lit(""))


def region_type(type_attr: Column, custom: Column) -> Column:
    """The type attribute, else the custom structure type without brackets, else null."""
    from_custom = F.nullif(F.regexp_extract(custom, STRUCTURE_TYPE_PATTERN, 1), F.lit(""))
    return F.coalesce(type_attr, from_custom)


def read_page_layouts(files: DataFrame, base: str) -> DataFrame:
    """One row per PAGE file: header, image, size, counts and reading order."""
    return layouts_of(page_documents(files, base))


def layouts_of(pages: DataFrame) -> DataFrame:
    """``read_page_layouts`` over already parsed PAGE files (see ``sources.corpus.page_documents``)."""
    order = F.transform(F.array_sort("page.reading_order"), lambda r: r["region_ref"])
    return pages.select(
        "variant", "work", "page_key", "path",
        _version(F.col("page.namespace")).alias("version"),
        F.col("page.creator").alias("creator"), F.col("page.created").alias("created"),
        F.col("page.last_change").alias("last_change"), F.col("page.image_name").alias("image_name"),
        F.col("page.width").alias("width"), F.col("page.height").alias("height"),
        F.col("page.n_regions").alias("n_regions"), F.col("page.n_lines").alias("n_lines"),
        order.alias("reading_order"))


def _regions(pages: DataFrame) -> DataFrame:
    return pages.select("path", "variant", "work", "page_key",
                        F.posexplode("page.regions").alias("region_pos", "region"))


def read_page_lines(files: DataFrame, base: str) -> DataFrame:
    """One row per TextLine with its region, positions, polygon, baseline and exact text."""
    return lines_of(page_documents(files, base))


def lines_of(pages: DataFrame) -> DataFrame:
    """``read_page_lines`` over already parsed PAGE files."""
    regions = _regions(pages)
    return (regions
            .select("path", "variant", "work", "page_key", F.col("region.region_id").alias("region_id"),
                    F.col("region_pos").cast("int").alias("region_pos"),
                    F.posexplode("region.lines").alias("line_pos", "line"))
            .select("path", "variant", "work", "page_key", "region_id", "region_pos",
                    F.col("line.line_id").alias("line_id"), F.col("line_pos").cast("int").alias("line_pos"),
                    F.col("line.custom").alias("custom"),
                    parse_points(F.col("line.points")).alias("polygon"),
                    parse_points(F.col("line.baseline")).alias("baseline"),
                    F.col("line.text").alias("text")))


def box(polygon: Column) -> dict[str, Column]:
    """ALTO box of a polygon: minimum x and y, and maximum minus minimum (no +1)."""
    xs = F.transform(polygon, lambda p: p["x"])
    ys = F.transform(polygon, lambda p: p["y"])
    return {"hpos": F.array_min(xs), "vpos": F.array_min(ys),
            "width": F.array_max(xs) - F.array_min(xs), "height": F.array_max(ys) - F.array_min(ys)}


def _page_types(page: Column) -> Column:
    """Distinct non-null region types of a page in code-point order: the page's ALTO tags."""
    types = F.transform(page["regions"], lambda r: region_type(r["type_attr"], r["custom"]))
    return F.array_sort(F.array_distinct(F.filter(types, lambda t: t.isNotNull())))


def region_boxes(files: DataFrame, base: str) -> DataFrame:
    """One row per TextRegion: box, type and the page-level tag number of that type."""
    return boxes_of(page_documents(files, base))


def boxes_of(pages: DataFrame) -> DataFrame:
    """``region_boxes`` over already parsed PAGE files."""
    pages = pages.withColumn("types", _page_types(F.col("page")))
    regions = pages.select("path", "types", F.posexplode("page.regions").alias("region_pos", "region"))
    rtype = region_type(F.col("region.type_attr"), F.col("region.custom"))
    b = box(parse_points(F.col("region.points")))
    return regions.select(
        "path", F.col("region.region_id").alias("region_id"), F.col("region_pos").cast("int").alias("region_pos"),
        rtype.alias("region_type"), b["hpos"].alias("hpos"), b["vpos"].alias("vpos"),
        b["width"].alias("width"), b["height"].alias("height"),
        F.when(rtype.isNotNull(), F.array_position("types", rtype)).cast("int").alias("tag_no"),
        F.col("region.text").alias("region_text"))


def _lines_in_reading_order(page: Column) -> Column:
    """All lines of a page: regions by reading-order index, unreferenced regions after them in
    file order, lines of a region in file order."""
    order = page["reading_order"]
    keyed = F.transform(page["regions"], lambda r, i: F.struct(
        F.array_min(F.transform(F.filter(order, lambda o: o["region_ref"] == r["region_id"]),
                                lambda o: o["index"])).alias("index"),
        i.alias("pos"), r["lines"].alias("lines")))
    ranked = F.transform(keyed, lambda k: F.struct(
        k["index"].isNull().alias("unreferenced"), F.coalesce(k["index"], F.lit(0)).alias("index"),
        k["pos"].alias("pos"), k["lines"].alias("lines")))
    return F.flatten(F.transform(F.array_sort(ranked), lambda k: k["lines"]))


def reading_order_text(files: DataFrame, base: str) -> DataFrame:
    """Per page: lines numbered by reading order and the page text rebuilt from them."""
    pages = page_documents(files, base).withColumn("lines", _lines_in_reading_order(F.col("page")))
    return pages.select(
        "path", "variant", "work", "page_key", F.size("lines").cast("int").alias("n_lines"),
        F.transform("lines", lambda ln: ln["line_id"]).alias("line_ids"),
        F.array_join(F.transform("lines", lambda ln: F.coalesce(ln["text"], F.lit(""))), "\n").alias("page_text"))


def concordance(files: DataFrame, base: str, variant: str = "expanded", context: int = 5) -> DataFrame:
    """Every word of a variant's pages with its line and up to ``context`` words on either side.

    Words are runs of other characters than white space, as written, counted from 0 in reading order.  The context
    crosses lines and regions but never pages.  It is cut out of the page's word list before the
    list is exploded, so a row carries its own context only.
    """
    in_lines = F.flatten(F.transform(_lines_in_reading_order(F.col("page")), lambda line: F.transform(
        words(F.coalesce(line["text"], F.lit(""))), lambda word: F.struct(word.alias("word"), line["line_id"].alias("line_id")))))

    def around(start: Column, count: Column) -> Column:
        return F.array_join(F.slice("words.word", start, count), " ")

    places = F.transform("words", lambda word, at: F.struct(
        at.alias("word_pos"), word["line_id"].alias("line_id"), word["word"].alias("word"),
        around(F.greatest(at - context, F.lit(0)) + 1, F.least(at, F.lit(context))).alias("left"),
        around(at + 2, F.lit(context)).alias("right")))
    return (page_documents(files, base, roots=(variant,)).select("path", "work", "page_key", in_lines.alias("words"))
            .select("path", "work", "page_key", F.explode(places).alias("place"))
            .select("path", "place.word_pos", "work", "page_key", "place.line_id", "place.word", "place.left", "place.right"))


def _entries(custom: Column) -> Column:
    names = F.regexp_extract_all(F.coalesce(custom, F.lit("")), F.lit(CUSTOM_ENTRY_PATTERN), 1)
    bodies = F.regexp_extract_all(F.coalesce(custom, F.lit("")), F.lit(CUSTOM_ENTRY_PATTERN), 2)
    return F.arrays_zip(names.alias("name"), bodies.alias("body"))


def _props(body: Column) -> Column:
    """'key:value; key:value;' as a map, spaces trimmed; a repeated key keeps its first value."""
    parts = F.filter(F.split(body, ";"), lambda s: F.trim(s) != "")
    pairs = F.transform(parts, lambda s: F.struct(
        F.trim(F.regexp_extract(s, r"^([^:]*)", 1)).alias("key"),
        F.trim(F.regexp_extract(s, r"^[^:]*:(.*)$", 1)).alias("value")))
    first = F.filter(pairs, lambda p, i: ~F.exists(F.slice(pairs, 1, i), lambda q: q["key"] == p["key"]))
    return F.map_from_entries(first)


def extract_annotations(files: DataFrame, base: str) -> DataFrame:
    """One row per entry of the custom attribute of every region and line, spans resolved."""
    def elements_of(kind: str, items: Column, id_field: str) -> Column:
        return F.transform(items, lambda e, i: F.struct(
            F.lit(kind).alias("element"), i.cast("int").alias("element_pos"), e[id_field].alias("element_id"),
            e["custom"].alias("custom"), e["text"].alias("text")))

    lines = F.flatten(F.transform("page.regions", lambda r: r["lines"]))
    both = F.concat(elements_of("region", F.col("page.regions"), "region_id"), elements_of("line", lines, "line_id"))
    elements = (page_documents(files, base).select("path", F.explode(both).alias("e")).select("path", "e.*")
                .filter(F.col("custom").isNotNull()))
    entries = elements.select("path", "element", "element_pos",
                              "element_id", "text", F.posexplode(_entries(F.col("custom"))).alias("entry_pos", "entry"))
    props = _props(F.col("entry.body"))
    offset = props["offset"].try_cast("int")
    length = props["length"].try_cast("int")
    in_range = (offset >= 0) & (length >= 0) & (offset + length <= code_points("text"))
    span = F.when(offset.isNotNull() & length.isNotNull() & in_range,
                  F.substring(F.col("text"), offset + 1, length))
    return entries.select("path", "element", "element_pos", "element_id",
                          F.col("entry_pos").cast("int").alias("entry_pos"),
                          F.col("entry.name").alias("name"), props.alias("props"), span.alias("span_text"))


def pair_transcriptions(files: DataFrame, base: str, left: str = "abbreviated",
                        right: str = "expanded") -> DataFrame:
    """Abbreviated and expanded text of every line key present in either variant.

    Both variants are parsed in one pass and met by one grouping; a key repeated in a variant
    keeps its first line there.
    """
    lines = (lines_of(page_documents(files, base, roots=(left, right)))
             .withColumn("page_key", F.regexp_replace("page_key", REWRITE_SUFFIX, "")))

    def first(variant: str) -> Column:
        here = F.col("variant") == variant
        return F.min_by(F.when(here, F.struct("text")), F.when(here, F.struct("path", "region_pos", "line_pos")))

    return (lines.groupBy("work", "page_key", "line_id").agg(first(left).alias("a"), first(right).alias("b"))
            .select("work", "page_key", "line_id", F.col("a.text").alias("abbreviated"),
                    F.col("b.text").alias("expanded"), (F.col("a").isNotNull() & F.col("b").isNotNull()).alias("in_both")))


def variant_agreement(files: DataFrame, base: str) -> DataFrame:
    """Per work, the character error rate of the abbreviated text against the expanded one."""
    pairs = pair_transcriptions(files, base).filter("in_both")
    exp = F.coalesce(F.col("expanded"), F.lit(""))
    abb = F.coalesce(F.col("abbreviated"), F.lit(""))
    return (pairs.withColumn("_edits", edit_distance(exp, abb)).groupBy("work")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(exp != abb).alias("changed_lines"),
                 F.sum(code_points(exp).cast("long")).alias("chars"),
                 F.sum(F.col("_edits").cast("long")).alias("edits"))
            .withColumn("cer", safe_ratio("edits", "chars"))
            .select("work", "n_lines", "changed_lines", "chars", "edits", "cer"))


def abbreviation_lexicon(files: DataFrame, base: str) -> DataFrame:
    """Abbreviated word forms and their expansions, from lines with equal word counts."""
    pairs = (pair_transcriptions(files, base)
             .filter(F.col("in_both") & F.col("abbreviated").isNotNull() & F.col("expanded").isNotNull())
             .select("work", "page_key", "line_id", words("abbreviated").alias("wa"), words("expanded").alias("we"))
             .filter(F.size("wa") == F.size("we")))
    word_pairs = (pairs.select("work", "page_key", "line_id", F.explode(F.arrays_zip("wa", "we")).alias("p"))
                  .filter(F.col("p.wa") != F.col("p.we")))
    per_line = (word_pairs.groupBy(F.col("p.wa").alias("abbreviated"), F.col("p.we").alias("expanded"),
                                   "work", "page_key", "line_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_line.groupBy("abbreviated", "expanded")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_lines")))


def compare_geometry(files: DataFrame, base: str, before_root: str = "abbreviated",
                     after_root: str = "repolygonized") -> DataFrame:
    """Per page present in both versions: lines added, removed, reshaped or without baseline."""
    pages = page_documents(files, base, roots=(before_root, after_root))
    lines = (pages.withColumn("page_key", F.regexp_replace("page_key", REWRITE_SUFFIX, ""))
             .select("variant", "work", "page_key", "path",
                     F.posexplode_outer(F.flatten(F.transform("page.regions", lambda r: r["lines"]))).alias("pos", "line"))
             .select("work", "page_key", F.struct("path", "pos").alias("place"), F.col("line.line_id").alias("line_id"),
                     (F.col("variant") == before_root).alias("before"), parse_points(F.col("line.points")).alias("polygon"),
                     (F.col("line").isNotNull() & F.col("line.baseline").isNull()).alias("no_baseline")))
    named = F.col("line_id").isNotNull()

    def first_polygon(side):
        return F.min_by(F.when(side, F.struct("polygon")), F.when(side, F.col("place")))["polygon"]

    # pages without lines have one row with a null line
    per_line = lines.groupBy("work", "page_key", "line_id").agg(
        F.max("before").alias("page_before"), F.max(~F.col("before")).alias("page_after"),
        F.count_if(F.col("before") & named).alias("n_before"), F.count_if(~F.col("before") & named).alias("n_after"),
        F.count_if(~F.col("before") & F.col("no_baseline")).alias("no_baseline_after"),
        (~first_polygon(F.col("before")).eqNullSafe(first_polygon(~F.col("before")))).alias("differs"))
    was, now = F.col("n_before") > 0, F.col("n_after") > 0
    return (per_line.groupBy("work", "page_key").agg(
        F.max("page_before").alias("page_before"), F.max("page_after").alias("page_after"),
        F.sum("n_before").cast("int").alias("lines_before"), F.sum("n_after").cast("int").alias("lines_after"),
        F.count_if(now & ~was).cast("int").alias("added"), F.count_if(was & ~now).cast("int").alias("removed"),
        F.count_if(was & now & F.col("differs")).cast("int").alias("reshaped"),
        F.sum("no_baseline_after").cast("int").alias("no_baseline_after"))
        .filter("page_before and page_after").drop("page_before", "page_after"))


def read_alto_corpus(files: DataFrame, base: str) -> DataFrame:
    """One row per ALTO TextBlock with its box, polygon, tag-resolved type and text."""
    docs = xml_documents(files, base).filter(F.col("doc.well_formed") & (F.col("doc.root") == "alto"))
    blocks = docs.select("path", F.col("doc.alto").alias("alto"),
                         F.posexplode("doc.alto.blocks").alias("block_pos", "b"))
    label = F.try_element_at(F.filter("alto.tags", lambda t: t["id"] == F.col("b.tagrefs")), F.lit(1))["label"]
    return blocks.select(
        "path", F.col("b.block_id").alias("block_id"), F.col("block_pos").cast("int").alias("block_pos"),
        label.alias("region_type"), F.col("b.hpos").alias("hpos"), F.col("b.vpos").alias("vpos"),
        F.col("b.width").alias("width"), F.col("b.height").alias("height"),
        parse_alto_points(F.col("b.polygon")).alias("polygon"), F.col("b.n_lines").alias("n_lines"),
        F.col("b.text").alias("text"), F.col("alto.page_width").alias("page_width"),
        F.col("alto.page_height").alias("page_height"))


def read_manifests(files: DataFrame, base: str) -> DataFrame:
    """One row per page of every METS manifest, with document metadata and resolved files."""
    manifests = files.filter(F.substring_index("path", "/", -1) == "mets.xml")
    docs = (xml_documents(manifests, base)
            .filter((F.col("name") == "mets.xml") & F.col("doc.well_formed") & (F.col("doc.root") == "mets")))
    m = F.col("doc.mets")
    return (docs.select("path", m.alias("m"), F.explode(m["pages"]).alias("p"))
            .select("path", F.trim("m.doc_id").try_cast("long").alias("doc_id"), F.col("p.page_no").alias("page_no"),
                    F.col("m.title").alias("title"), F.trim("m.orig_doc_id").try_cast("long").alias("orig_doc_id"),
                    F.timestamp_millis(F.trim("m.uploaded").try_cast("long")).alias("uploaded"),
                    F.trim("m.n_pages").try_cast("int").alias("n_pages"), F.col("m.collections").alias("collections"),
                    F.col("p.image_href").alias("image_href"), F.col("p.image_md5").alias("image_md5"),
                    F.col("p.xml_href").alias("xml_href"), F.col("p.xml_md5").alias("xml_md5")))


def verify_exports(files: DataFrame) -> DataFrame:
    """Each image and PAGE file that an export folder's manifest lists: ok, missing or altered.

    A file is altered when the manifest has a checksum that is not the MD5 of its bytes.  Digests
    are taken where the files lie; only paths and digests move.
    """
    manifests = parse_documents(files.filter(F.substring_index("path", "/", -1) == "mets.xml").select("path", "content"))
    listed = (manifests.filter(F.col("doc.well_formed") & (F.col("doc.root") == "mets"))
              .select(F.col("path").alias("manifest"), F.explode("doc.mets.files").alias("f"))
              .select("manifest", "f.*")
              .withColumn("path", F.concat(F.regexp_extract("manifest", r"^(.*/)", 1), "href")))
    digests = files.select("path", F.md5("content").alias("digest"))
    status = (F.when(F.col("digest").isNull(), F.lit("missing"))
              .when(F.lower("checksum") != F.col("digest"), F.lit("altered")).otherwise(F.lit("ok")))
    return listed.join(digests, "path", "left").select("manifest", "file_id", "file_group", "href", status.alias("status"))
