"""Small export folders built in memory for the corpus tests (all content made up)."""

from __future__ import annotations

import datetime as dt

BASE = "file:/data/htr"
NS13 = "http://schema.primaresearch.org/PAGE/gts/pagecontent/2013-07-15"


def page_xml(lines, prefix="", version="2013-07-15", created="2022-01-10T17:49:21.437+01:00",
             region_type=None, custom_type=None, reading_order=None, vendor=True, crlf_region=True) -> bytes:
    """A PAGE file with one region per entry of ``lines`` (a list of lists of (id, text, points, baseline))."""
    p = f"{prefix}:" if prefix else ""
    xmlns = f'xmlns:{prefix}="http://schema.primaresearch.org/PAGE/gts/pagecontent/{version}"' if prefix else \
        f'xmlns="http://schema.primaresearch.org/PAGE/gts/pagecontent/{version}"'
    vendor_el = f'<{p}TranskribusMetadata docId="1" pageId="2"/>' if vendor else ""
    order = "".join(f'<{p}RegionRefIndexed index="{i}" regionRef="{r}"/>' for i, r in (reading_order or []))
    regions = []
    for k, region in enumerate(lines):
        rid = f"r{k + 1}"
        attrs = f' type="{region_type}"' if region_type else ""
        if custom_type:
            attrs += f' custom="readingOrder {{index:{k};}} structure {{type:{custom_type};}}"'
        body = []
        for lid, text, points, baseline in region:
            base = f'<{p}Baseline points="{baseline}"/>' if baseline else ""
            escaped = None if text is None else text.replace("&", "&amp;").replace("<", "&lt;")
            uni = "" if text is None else (f"<{p}Unicode/>" if text == "" else f"<{p}Unicode>{escaped}</{p}Unicode>")
            body.append(f'<{p}TextLine id="{lid}" custom="readingOrder {{index:0;}} unclear {{offset:1; length:2;}}">'
                        f'<{p}Coords points="{points}"/>{base}<{p}TextEquiv>{uni}</{p}TextEquiv></{p}TextLine>')
        joined = ("\r\n" if crlf_region else "\n").join((t or "").replace("&", "&amp;") for _, t, _, _ in region)
        regions.append(f'<{p}TextRegion id="{rid}"{attrs}><{p}Coords points="641,384 1851,384 1851,719 641,719"/>'
                       + "".join(body) + f"<{p}TextEquiv><{p}Unicode>{joined}</{p}Unicode></{p}TextEquiv></{p}TextRegion>")
    text = (f'<?xml version="1.0" encoding="UTF-8"?>\n<{p}PcGts {xmlns}>\n<{p}Metadata><{p}Creator>c</{p}Creator>'
            f"<{p}Created>{created}</{p}Created><{p}LastChange>{created}</{p}LastChange>{vendor_el}</{p}Metadata>"
            f'<{p}Page imageFilename="x.jpg" imageWidth="2000" imageHeight="3000"><{p}ReadingOrder><{p}OrderedGroup id="g">'
            f"{order}</{p}OrderedGroup></{p}ReadingOrder>" + "".join(regions) + f"</{p}Page></{p}PcGts>\n")
    return text.encode("utf-8")


def files_frame(spark, entries):
    """corpus_files rows from (path, bytes) pairs."""
    t = dt.datetime(2024, 1, 1)
    rows = [(path, t, len(data), bytearray(data)) for path, data in entries]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
