"""Parsing of one exported XML file into a fixed nested record.

PAGE, ALTO and METS files are small trees (a few kB to a few hundred kB) that are parsed one file
at a time on executors and flattened into one typed record, so that every later step (exploding
regions and lines, boxes, reading order, joins between variants) is ordinary Spark work over
columns.  The record keeps raw attribute strings (``points``, ``custom``); Spark parses them.

Element names are matched by local name, so a default namespace, a prefixed namespace and no
namespace give equal records.  Text is kept exactly: a conforming XML parser turns CR LF into
LF, so carriage returns in text are protected as character references before parsing.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

from pyspark.sql import types as T

from scriptorium.functions.xmlclean import LOOSE_ROOT_MARKS, LOOSE_TAG_MARKS

LINE = T.StructType([
    T.StructField("line_id", T.StringType()),
    T.StructField("custom", T.StringType()),
    T.StructField("points", T.StringType()),
    T.StructField("baseline", T.StringType()),
    T.StructField("text", T.StringType()),
])

REGION = T.StructType([
    T.StructField("region_id", T.StringType()),
    T.StructField("type_attr", T.StringType()),
    T.StructField("custom", T.StringType()),
    T.StructField("points", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lines", T.ArrayType(LINE)),
])

PAGE = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("creator", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("last_change", T.StringType()),
    T.StructField("image_name", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("reading_order", T.ArrayType(T.StructType([
        T.StructField("index", T.IntegerType()), T.StructField("region_ref", T.StringType())]))),
    T.StructField("n_regions", T.IntegerType()),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("regions", T.ArrayType(REGION)),
])

ALTO_LINE = T.StructType([
    T.StructField("line_id", T.StringType()),
    T.StructField("hpos", T.DoubleType()),
    T.StructField("vpos", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("strings", T.ArrayType(T.StringType())),
])

ALTO_BLOCK = T.StructType([
    T.StructField("block_id", T.StringType()),
    T.StructField("tagrefs", T.StringType()),
    T.StructField("hpos", T.DoubleType()),
    T.StructField("vpos", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("polygon", T.StringType()),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("lines", T.ArrayType(ALTO_LINE)),
])

ALTO = T.StructType([
    T.StructField("image_name", T.StringType()),
    T.StructField("page_width", T.IntegerType()),
    T.StructField("page_height", T.IntegerType()),
    T.StructField("tags", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()), T.StructField("label", T.StringType())]))),
    T.StructField("blocks", T.ArrayType(ALTO_BLOCK)),
])

METS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("orig_doc_id", T.StringType()),
    T.StructField("n_pages", T.StringType()),
    T.StructField("uploaded", T.StringType()),
    T.StructField("collections", T.ArrayType(T.StringType())),
    T.StructField("pages", T.ArrayType(T.StructType([
        T.StructField("page_no", T.IntegerType()),
        T.StructField("image_href", T.StringType()), T.StructField("image_md5", T.StringType()),
        T.StructField("xml_href", T.StringType()), T.StructField("xml_md5", T.StringType())]))),
    T.StructField("files", T.ArrayType(T.StructType([
        T.StructField("file_id", T.StringType()), T.StructField("file_group", T.StringType()),
        T.StructField("href", T.StringType()), T.StructField("checksum", T.StringType())]))),
])

DOCUMENT = T.StructType([
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("root", T.StringType()),
    T.StructField("root_namespace", T.StringType()),
    T.StructField("loose_page", T.BooleanType()),
    T.StructField("page", PAGE),
    T.StructField("alto", ALTO),
    T.StructField("mets", METS),
])

# Text between two tags; carriage returns inside it are written as character references.
_TEXT_SEGMENT = re.compile(rb">[^<]*<")
_CDATA = re.compile(rb"<!\[CDATA\[(.*?)\]\]>", re.S)
# What may stand before the root element, where character references are not allowed.
_PROLOG = re.compile(rb"(?:\s|\xef\xbb\xbf|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)*", re.S)


def _protect_cr(data: bytes) -> bytes:
    """Keep the carriage returns of the root element's text, which parsers turn into line feeds."""
    if b"\r" not in data or b"\0" in data[:4]:
        return data
    start, end = _PROLOG.match(data).end(), data.rfind(b"</") + 1
    if end <= start:  # no text at all
        return data
    inside = _CDATA.sub(lambda m: m.group(1).replace(b"&", b"&amp;").replace(b"<", b"&lt;").replace(b">", b"&gt;"), data[start:end])
    return data[:start] + _TEXT_SEGMENT.sub(lambda m: m.group(0).replace(b"\r", b"&#13;"), inside) + data[end:]


def local_name(tag) -> str | None:
    if not isinstance(tag, str):
        return None
    return tag.rsplit("}", 1)[-1]


def _namespace(tag: str) -> str | None:
    return tag[1:].split("}", 1)[0] if tag.startswith("{") else None


def _first(el, name: str):
    for child in el:
        if local_name(child.tag) == name:
            return child
    return None


def _children(el, name: str) -> list:
    return [c for c in el if local_name(c.tag) == name]


def _descendants(el, name: str) -> list:
    return [e for e in el.iter() if local_name(e.tag) == name]


def _attr(el, name: str) -> str | None:
    """Attribute by local name, whatever its namespace prefix."""
    if el is None:
        return None
    if name in el.attrib:
        return el.attrib[name]
    for key, value in el.attrib.items():
        if local_name(key) == name:
            return value
    return None


def _int(value: str | None) -> int | None:
    if value is None:
        return None
    try:
        return int(float(value.strip()))
    except ValueError:
        return None


def _float(value: str | None) -> float | None:
    if value is None:
        return None
    try:
        return float(value.strip())
    except ValueError:
        return None


def _text_of(el, name: str) -> str | None:
    child = _first(el, name) if el is not None else None
    return None if child is None else (child.text or "")


def _equiv_text(el) -> str | None:
    """Unicode text of the element's own first TextEquiv: '' when empty, None when missing."""
    equiv = _first(el, "TextEquiv")
    if equiv is None:
        return None
    uni = _first(equiv, "Unicode")
    return None if uni is None else (uni.text or "")


def _coords(el, name: str) -> str | None:
    child = _first(el, name)
    return None if child is None else _attr(child, "points")


def _page_record(root) -> dict:
    meta = _first(root, "Metadata")
    page = _first(root, "Page")
    order = [{"index": _int(_attr(r, "index")), "region_ref": _attr(r, "regionRef")}
             for r in (_descendants(_first(page, "ReadingOrder"), "RegionRefIndexed")
                       if page is not None and _first(page, "ReadingOrder") is not None else [])]
    regions = []
    for region in _descendants(root, "TextRegion"):
        lines = [{"line_id": _attr(line, "id"), "custom": _attr(line, "custom"),
                  "points": _coords(line, "Coords"), "baseline": _coords(line, "Baseline"),
                  "text": _equiv_text(line)}
                 for line in _children(region, "TextLine")]
        regions.append({"region_id": _attr(region, "id"), "type_attr": _attr(region, "type"),
                        "custom": _attr(region, "custom"), "points": _coords(region, "Coords"),
                        "text": _equiv_text(region), "lines": lines})
    return {
        "namespace": _namespace(root.tag),
        "creator": _text_of(meta, "Creator"),
        "created": _text_of(meta, "Created"),
        "last_change": _text_of(meta, "LastChange"),
        "image_name": _attr(page, "imageFilename"),
        "width": _int(_attr(page, "imageWidth")),
        "height": _int(_attr(page, "imageHeight")),
        "reading_order": order,
        "n_regions": len(regions),
        "n_lines": len(_descendants(root, "TextLine")),
        "regions": regions,
    }


def _alto_box(el) -> dict:
    return {name.lower(): _float(_attr(el, name)) for name in ("HPOS", "VPOS", "WIDTH", "HEIGHT")}


def _alto_record(root) -> dict:
    pages = _descendants(root, "Page")
    page = pages[0] if pages else None
    tags = [{"id": _attr(t, "ID"), "label": _attr(t, "LABEL")} for t in _descendants(root, "OtherTag")]
    blocks = []
    for block in _descendants(root, "TextBlock"):
        shape = _first(block, "Shape")
        polygon = _first(shape, "Polygon") if shape is not None else None
        lines = _children(block, "TextLine")
        records = [{"line_id": _attr(line, "ID"), **_alto_box(line),
                    "strings": [_attr(s, "CONTENT") or "" for s in _children(line, "String")]} for line in lines]
        blocks.append({"block_id": _attr(block, "ID"), "tagrefs": _attr(block, "TAGREFS"), **_alto_box(block),
                       "polygon": _attr(polygon, "POINTS"), "n_lines": len(lines), "lines": records,
                       "text": "\n".join(s for r in records for s in r["strings"])})
    name = next(iter(_descendants(root, "fileName")), None)
    return {"image_name": None if name is None else name.text, "page_width": _int(_attr(page, "WIDTH")), "page_height": _int(_attr(page, "HEIGHT")),
            "tags": tags, "blocks": blocks}


def _mets_record(root) -> dict:
    """Document metadata and one entry per page div, its files resolved by file id.

    Pages are the divs nested in the structMap's top div; a repeated ORDER keeps the first div.
    Files are looked up in the IMG and PAGEXML file groups (named by ID, or by USE without one).
    """
    meta = next(iter(_descendants(root, "trpDocMetadata")), None)
    files: dict[tuple[str, str], tuple[str | None, str | None]] = {}
    listed: dict[str | None, dict] = {}
    for group in _descendants(root, "fileGrp"):
        name = _attr(group, "ID") or _attr(group, "USE")
        for f in _children(group, "file"):
            locat = _first(f, "FLocat")
            checksum = _attr(f, "CHECKSUM")
            files.setdefault((name, _attr(f, "ID")), (_attr(locat, "href"), checksum or None))
            if name in ("IMG", "PAGEXML"):
                listed.setdefault(_attr(f, "ID"), {"file_id": _attr(f, "ID"), "file_group": name,
                                                   "href": _attr(locat, "href"), "checksum": checksum or None})
    pages, seen = [], set()
    struct_map = next(iter(_descendants(root, "structMap")), None)
    top = _first(struct_map, "div") if struct_map is not None else None
    for div in (_children(top, "div") if top is not None else []):
        page_no = _int(_attr(div, "ORDER"))
        if page_no in seen:
            continue
        seen.add(page_no)
        ids = [_attr(a, "FILEID") for a in _descendants(div, "area")]
        image = next((files[("IMG", i)] for i in ids if ("IMG", i) in files), (None, None))
        page_xml = next((files[("PAGEXML", i)] for i in ids if ("PAGEXML", i) in files), (None, None))
        pages.append({"page_no": page_no, "image_href": image[0], "image_md5": image[1],
                      "xml_href": page_xml[0], "xml_md5": page_xml[1]})
    return {
        "doc_id": _text_of(meta, "docId"),
        "title": _text_of(meta, "title"),
        "orig_doc_id": _text_of(meta, "origDocId"),
        "n_pages": _text_of(meta, "nrOfPages"),
        "uploaded": _text_of(meta, "uploadTimestamp"),
        "collections": [c.text or "" for c in _descendants(meta, "colName")] if meta is not None else [],
        "pages": pages,
        "files": list(listed.values()),
    }


def parse_document(content: bytes | None) -> dict:
    """The typed record of one XML file; malformed input gives ``well_formed = False``."""
    if content is None:
        return {"well_formed": False}
    try:
        root = ET.fromstring(_protect_cr(bytes(content)))
    except (ET.ParseError, ValueError, UnicodeError):
        return {"well_formed": False}
    name = local_name(root.tag)
    lowered_root = root.tag.lower()
    loose = any(m in lowered_root for m in LOOSE_ROOT_MARKS) or any(
        any(m in e.tag.lower() for m in LOOSE_TAG_MARKS) for e in root.iter() if isinstance(e.tag, str))
    record = {"well_formed": True, "root": name, "root_namespace": _namespace(root.tag), "loose_page": loose}
    if name == "PcGts":
        record["page"] = _page_record(root)
    elif name == "alto":
        record["alto"] = _alto_record(root)
    elif name == "mets":
        record["mets"] = _mets_record(root)
    return record
