"""ALTO documents written anew and exports checked against their manifests, on small made-up files."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from scriptorium.operators.conversion import reexport_alto
from scriptorium.operators.layout import read_alto_corpus, verify_exports

BASE = "file:/base"

ALTO = """<?xml version="1.0"?><a:alto xmlns:a="http://www.loc.gov/standards/alto/ns-v2#"><a:Description>
<a:sourceImageInformation><a:fileName>p &amp; q.jpg</a:fileName></a:sourceImageInformation></a:Description>
<a:Tags><a:OtherTag ID="T1" LABEL="heading"/></a:Tags><a:Layout><a:Page ID="x" WIDTH="641" HEIGHT="900"><a:PrintSpace>
<a:TextBlock ID="b1" HPOS="1.5" VPOS="2" WIDTH="3" HEIGHT="4" TAGREFS="T1"><a:Shape><a:Polygon POINTS="1 2 3 4"/></a:Shape>
<a:TextLine ID="l1" HPOS="7" VPOS="8" WIDTH="9" HEIGHT="10"><a:String CONTENT=" two  &#9;words "/><a:String CONTENT="&lt;b>"/></a:TextLine>
<a:TextLine ID="l2"/></a:TextBlock><a:TextBlock ID="b2"/></a:PrintSpace></a:Page></a:Layout></a:alto>"""


def files(spark, contents: dict[str, bytes]):
    return spark.createDataFrame([(f"{BASE}/{k}", bytearray(v)) for k, v in contents.items()], "path string, content binary")


def test_alto_written_anew_reads_the_same(spark):
    source = files(spark, {"r/w/a.alto.xml": ALTO.encode(), "r/w/b.xml": b"<other/>", "r/w/c.xml": b"<alto>"})
    written = reexport_alto(source)
    row = written.collect()[0]
    assert (written.count(), row.n_blocks, row.n_lines) == (1, 2, 2)
    assert "ns-v4#" in row.alto and "<fileName>p &amp; q.jpg</fileName>" in row.alto
    assert '<TextLine ID="l1" HPOS="7" VPOS="8" WIDTH="9" HEIGHT="10">' in row.alto
    before = read_alto_corpus(source, BASE).collect()
    after = read_alto_corpus(written.select("path", F.encode("alto", "UTF-8").alias("content")), BASE).collect()
    assert sorted(before, key=str) == sorted(after, key=str)
    assert {r.block_id: (r.region_type, r.text) for r in before} == {"b1": ("heading", " two  \t""words \n<b>"), "b2": (None, "")}


def test_files_are_checked_against_their_manifest(spark):
    def entry(file_id, href, checksum=None):
        given = "" if checksum is None else f' CHECKSUM="{checksum}"'
        return f'<m:file ID="{file_id}"{given}><m:FLocat x:href="{href}"/></m:file>'

    same, other = (hashlib.md5(data).hexdigest() for data in (b"one", b"two"))
    images = entry("I1", "a b.jpg", same.upper()) + entry("I2", "a b.jpg", other) + entry("I3", "A b.jpg") + entry("I4", "c.jpg", "")
    pages = entry("P1", "page/a&amp;b.xml") + entry("I1", "twice.xml")
    mets = ('<m:mets xmlns:m="http://www.loc.gov/METS/" xmlns:x="http://www.w3.org/1999/xlink"><m:fileSec><m:fileGrp ID="MASTER">'
            f'<m:fileGrp ID="IMG">{images}</m:fileGrp><m:fileGrp ID="PAGEXML">{pages}</m:fileGrp>'
            f'<m:fileGrp ID="THUMBS">{entry("T1", "t.jpg")}</m:fileGrp></m:fileGrp></m:fileSec></m:mets>')
    rows = verify_exports(files(spark, {"w/mets.xml": mets.encode(), "w/a b.jpg": b"one", "w/c.jpg": b"", "w/page/a&b.xml": b"<x/>",
                                        "v/mets.xml": b"<m:mets"})).collect()
    assert {(r.file_id, r.file_group): r.status for r in rows} == {
        ("I1", "IMG"): "ok", ("I2", "IMG"): "altered", ("I3", "IMG"): "missing", ("I4", "IMG"): "ok", ("P1", "PAGEXML"): "ok"}
