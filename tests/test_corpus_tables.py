"""Variant pairs, lexicons, geometry, manifests and stored corpus tables on made-up export files."""

from __future__ import annotations

import datetime as dt

from scriptorium.operators import conversion, layout
from scriptorium.plans import corpus
from tests.corpus_fixtures import BASE, files_frame, page_xml

ABBR = [[("l1", "dns noster ꝑ", "0,0 10,0 10,5", None), ("l2", "same", "0,10 10,10 10,15", "0,14 10,14"),
         ("l3", "only here", "0,20 10,20", None)]]
EXP = [[("l1", "dominus noster per", "0,0 10,0 10,5", None), ("l2", "same", "0,10 10,10 10,15", None),
        ("l4", "new line", "0,30 1,31", None)]]
REPOL = [[("l1", "x", "0,0 10,0 10,6", None), ("l2", "y", "0,10 10,10 10,15", None),
          ("l9", "z", "1,1 2,2", "1,1 2,2")]]


def corpus_files(spark):
    return files_frame(spark, [
        (f"{BASE}/abbreviated/w/page/p1.xml", page_xml(ABBR)),
        (f"{BASE}/expanded/w/page/p1.xml", page_xml(EXP)),
        (f"{BASE}/repolygonized/w/page/p1_rewrite.xml", page_xml(REPOL)),
        (f"{BASE}/abbreviated/w/broken.xml", b"<PcGts><Page>"),
        (f"{BASE}/abbreviated/w/mets.xml", METS),
    ])


METS = b"""<?xml version="1.0"?>
<m:mets xmlns:m="http://www.loc.gov/METS/" xmlns:x="http://www.w3.org/1999/xlink">
<m:amdSec><m:sourceMD><m:mdWrap><m:xmlData><trpDocMetadata><docId>7</docId><title>Made up</title>
<uploadTimestamp>1693226683104</uploadTimestamp><nrOfPages>2</nrOfPages><origDocId>3</origDocId>
<collectionList><colList><colName>A</colName></colList><colList><colName>B</colName></colList></collectionList>
</trpDocMetadata></m:xmlData></m:mdWrap></m:sourceMD></m:amdSec>
<m:fileSec><m:fileGrp ID="MASTER"><m:fileGrp ID="IMG">
<m:file ID="I1" CHECKSUM="abc"><m:FLocat x:href="p 1.jpg"/></m:file><m:file ID="I2" CHECKSUM=""><m:FLocat x:href="p2.jpg"/></m:file>
</m:fileGrp><m:fileGrp ID="PAGEXML"><m:file ID="X1"><m:FLocat x:href="page/p 1.xml"/></m:file></m:fileGrp></m:fileGrp></m:fileSec>
<m:structMap><m:div><m:div ORDER="1"><m:fptr><m:area FILEID="I1"/></m:fptr><m:fptr><m:area FILEID="X1"/></m:fptr></m:div>
<m:div ORDER="2"><m:fptr><m:area FILEID="I2"/></m:fptr></m:div><m:div ORDER="1"><m:fptr><m:area FILEID="I2"/></m:fptr></m:div>
</m:div></m:structMap></m:mets>
"""


def test_pairs_cover_keys_of_either_variant(spark):
    rows = {r.line_id: r for r in layout.pair_transcriptions(corpus_files(spark), BASE).collect()}
    assert rows["l1"].in_both and rows["l1"].expanded == "dominus noster per"
    assert (rows["l3"].in_both, rows["l3"].expanded) == (False, None)
    assert (rows["l4"].in_both, rows["l4"].abbreviated) == (False, None)


def test_variant_agreement_counts_paired_lines(spark):
    r = layout.variant_agreement(corpus_files(spark), BASE).collect()[0]
    assert (r.n_lines, r.changed_lines) == (2, 1)
    assert r.chars == len("dominus noster per") + len("same")


def test_lexicon_pairs_words_of_equal_count_lines(spark):
    got = {(r.abbreviated, r.expanded): (r.n, r.n_lines) for r in layout.abbreviation_lexicon(corpus_files(spark), BASE).collect()}
    assert got == {("dns", "dominus"): (1, 1), ("ꝑ", "per"): (1, 1)}


def test_geometry_compares_rewritten_pages(spark):
    r = layout.compare_geometry(corpus_files(spark), BASE).collect()[0]
    assert (r.page_key, r.lines_before, r.lines_after) == ("p1", 3, 3)
    assert (r.added, r.removed, r.reshaped, r.no_baseline_after) == (1, 1, 1, 2)


def test_manifest_pages_resolve_files(spark):
    rows = sorted(layout.read_manifests(corpus_files(spark), BASE).collect(), key=lambda r: r.page_no)
    assert [r.page_no for r in rows] == [1, 2]
    first = rows[0]
    assert (first.doc_id, first.title, first.orig_doc_id, first.n_pages) == (7, "Made up", 3, 2)
    assert first.collections == ["A", "B"] and first.uploaded == dt.datetime(2023, 8, 28, 12, 44, 43, 104000)
    assert (first.image_href, first.image_md5, first.xml_href, first.xml_md5) == ("p 1.jpg", "abc", "page/p 1.xml", None)
    assert (rows[1].image_href, rows[1].image_md5) == ("p2.jpg", None)


def test_layouts_and_loose_detection(spark):
    files = corpus_files(spark)
    pages = {r.variant: r for r in layout.read_page_layouts(files, BASE).collect()}
    assert set(pages) == {"abbreviated", "expanded"} and pages["abbreviated"].n_lines == 3
    loose = {r.path.rsplit("/", 1)[-1]: r for r in conversion.detect_page_xml(files, strict=False).collect()}
    # the loose test accepts any tag containing "page", and the manifest's nrOfPages does
    assert loose["mets.xml"].is_page is True and loose["broken.xml"].well_formed is False
    assert loose["p1_rewrite.xml"].is_page


def test_stored_corpus_tables(spark, scratch):
    status = {r.path.rsplit("/", 1)[-1]: r for r in
              corpus.load_corpus_tables(spark, corpus_files(spark), BASE, scratch + "/tables").collect()}
    assert status["broken.xml"].status == "malformed" and status["mets.xml"].status == "other"
    assert status["p1_rewrite.xml"].n_lines == 3 and status["p1_rewrite.xml"].n_chars == 3
    lines = spark.read.parquet(scratch + "/tables/lines")
    assert lines.count() == 9
    assert spark.read.parquet(scratch + "/tables/quarantine").count() == 1
