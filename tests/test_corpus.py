"""Corpus listing, image matching, PAGE parsing and conversion on made-up export folders."""

from __future__ import annotations

import os

from scriptorium.functions.xmlclean import strip_vendor
from scriptorium.operators import conversion, layout
from scriptorium.plans import conversion as runs
from tests.corpus_fixtures import BASE, files_frame, page_xml

ROOT = BASE + "/abbreviated"
LINES = [[("l1", "ab cd", "10,20 30,20 30,40 10,40", "10,35 30,35"),
          ("l2", " spaced & text ", "-5,50 40,50 40,60 -5,60", None),
          ("l3", "", "1,1 2,2", None)]]


def test_listing_applies_exclusions_and_kinds(spark):
    entries = [(f"{ROOT}/w/a.JPG", b"i"), (f"{ROOT}/w/sub/a.xml", page_xml(LINES)),
               (f"{ROOT}/w/contemplatio_1.jpg", b"i"), (f"{ROOT}/w/doc.xml", b"<a/>"),
               (f"{ROOT}/w/x.png", b"i"), (f"{ROOT}/loose.xml", b"<a/>"), (f"{BASE}/expanded/w/a.xml", b"<a/>"),
               (f"{ROOT}/w 2/b.TIF", b"i")]
    got = {r.path: (r.work, r.kind, r.stem) for r in conversion.scan_work_files(files_frame(spark, entries), ROOT).collect()}
    assert got == {f"{ROOT}/w/a.JPG": ("w", "image", "a"), f"{ROOT}/w/sub/a.xml": ("w", "xml", "a"),
                   f"{ROOT}/w 2/b.TIF": ("w 2", "image", "b")}


def brute_force_match(xml, images):
    exact = sorted(p for p, w, s in images if w == xml[1] and s == xml[2])
    if exact:
        return exact[0], "exact"
    contained = sorted(p for p, w, s in images if w == xml[1] and s in xml[2])
    return (contained[0], "substring") if contained else (None, "none")


def test_image_matching_equals_brute_force(spark):
    names = ["p1.jpg", "p10.xml", "P1.tif", "p2.xml", "q.xml", "p.jpg", "p2.jpeg", "zz.xml", "ab.jpg", "xaby.xml"]
    entries = [(f"{ROOT}/{w}/{n}", b"x") for w in ("w", "v") for n in names]
    entries.append((f"{ROOT}/v/deep/p10.jpg", b"x"))
    files = files_frame(spark, entries)
    listed = conversion.scan_work_files(files, ROOT).collect()
    images = [(r.path, r.work, r.stem) for r in listed if r.kind == "image"]
    got = {r.path: (r.image_path, r.match) for r in conversion.match_images(files, ROOT).collect()}
    for r in listed:
        if r.kind == "xml":
            assert got[r.path] == brute_force_match((r.path, r.work, r.stem), images), r.path


def test_page_lines_keep_text_and_both_namespace_forms_agree(spark):
    entries = [(f"{BASE}/abbreviated/w/page/a.xml", page_xml(LINES)),
               (f"{BASE}/expanded/w/page/a.xml", page_xml(LINES, prefix="pc", version="2019-07-15"))]
    rows = layout.read_page_lines(files_frame(spark, entries), BASE).orderBy("variant", "line_pos").collect()
    a = [(r.line_id, r.text, r.polygon, r.baseline) for r in rows if r.variant == "abbreviated"]
    b = [(r.line_id, r.text, r.polygon, r.baseline) for r in rows if r.variant == "expanded"]
    assert a == b
    assert a[1][1] == " spaced & text " and a[2][1] == "" and a[1][2][0].x == -5.0 and a[1][3] is None


def test_region_boxes_and_types(spark):
    entries = [(f"{BASE}/abbreviated/w/a.xml", page_xml(LINES, custom_type="[heading]"))]
    r = layout.region_boxes(files_frame(spark, entries), BASE).collect()[0]
    assert (r.hpos, r.vpos, r.width, r.height) == (641.0, 384.0, 1210.0, 335.0)
    assert (r.region_type, r.tag_no) == ("heading", 1)
    assert "\r\n" in r.region_text


def test_reading_order_puts_unreferenced_regions_last(spark):
    two = [[("a1", "first", "0,0 1,1", None)], [("b1", "second", "0,0 1,1", None)], [("c1", "third", "0,0 1,1", None)]]
    entries = [(f"{BASE}/abbreviated/w/a.xml", page_xml(two, reading_order=[(0, "r2"), (1, "r1")]))]
    r = layout.reading_order_text(files_frame(spark, entries), BASE).collect()[0]
    assert r.line_ids == ["b1", "a1", "c1"] and r.page_text == "second\nfirst\nthird"


def test_concordance_crosses_lines_but_not_pages(spark):
    regions = [[("a1", "dolor  sit", "0,0 1,1", None), ("a2", None, "0,0 1,1", None)], [("b1", "\u2003Lorem\u00a0ipsum ", "0,0 1,1", None)]]
    entries = [(f"{BASE}/expanded/w/a.xml", page_xml(regions, reading_order=[(0, "r2"), (1, "r1")])),
               (f"{BASE}/expanded/w/b.xml", page_xml([[("c1", "amet", "0,0 1,1", None)]])),
               (f"{BASE}/expanded/w/empty.xml", page_xml([[("d1", "", "0,0 1,1", None)]])),
               (f"{BASE}/abbreviated/w/a.xml", page_xml(regions))]
    files = files_frame(spark, entries)
    rows = layout.concordance(files, BASE, context=2).orderBy("path", "word_pos").collect()
    assert [(r.page_key, r.word_pos, r.line_id, r.left, r.word, r.right) for r in rows] == [
        ("a", 0, "b1", "", "Lorem", "ipsum dolor"), ("a", 1, "b1", "Lorem", "ipsum", "dolor sit"),
        ("a", 2, "a1", "Lorem ipsum", "dolor", "sit"), ("a", 3, "a1", "ipsum dolor", "sit", ""),
        ("b", 0, "c1", "", "amet", "")]
    assert layout.concordance(files.limit(0), BASE).count() == 0


def test_annotations_resolve_spans(spark):
    entries = [(f"{BASE}/abbreviated/w/a.xml", page_xml(LINES))]
    rows = layout.extract_annotations(files_frame(spark, entries), BASE).collect()
    spans = {r.element_id: r.span_text for r in rows if r.name == "unclear"}
    assert spans == {"l1": "b ", "l2": "sp", "l3": None}


def test_strip_vendor_metadata_is_exact_and_idempotent():
    data = page_xml(LINES)
    out = strip_vendor(data)
    assert out["removed"] == '<TranskribusMetadata docId="1" pageId="2"/>'
    assert out["cleaned"] == data.decode().replace(out["removed"], "")
    assert strip_vendor(out["cleaned"].encode())["removed"] is None


def test_version_upgrade_rules_and_idempotence(spark):
    entries = [(f"{BASE}/abbreviated/w/a.xml", page_xml(LINES))]
    first = conversion.convert_page_version(files_frame(spark, entries), BASE).collect()[0]
    assert (first.from_version, first.created) == ("2013-07-15", "2022-01-10T17:49:21")
    assert "<Comments/>" in first.xml and "\r\n" not in first.xml and "pagecontent/2019-07-15" in first.xml
    again = conversion.convert_page_version(files_frame(spark, [(entries[0][0], first.xml.encode())]), BASE).collect()[0]
    assert again.xml == first.xml
    down = conversion.convert_page_version(files_frame(spark, [(entries[0][0], first.xml.encode())]), BASE,
                                           "2013-07-15").collect()[0]
    assert down.xml == first.xml.replace("2019-07-15", "2013-07-15")


def test_page_ids_replace_or_insert(spark):
    entries = [(f"{BASE}/abbreviated/w/0123456789.xml", page_xml(LINES))]
    r = conversion.assign_page_ids(files_frame(spark, entries), BASE).collect()[0]
    assert r.gts_id == "pc-01234567" and '<PcGts pcGtsId="pc-01234567"' in r.xml


def test_convert_corpus_publishes_and_reports(spark, scratch):
    entries = [(f"{ROOT}/w/page/a.xml", page_xml(LINES)), (f"{ROOT}/w/a.jpg", b"\xff\xd8img"),
               (f"{ROOT}/w/other/a.xml", page_xml(LINES)), (f"{ROOT}/w/bad.xml", b"<PcGts><broken>"),
               (f"{ROOT}/w/notpage.xml", b"<alto/>")]
    out = runs.convert_corpus(spark, files_frame(spark, entries), ROOT, scratch + "/pub", scratch + "/run", with_alto=True)
    files = {r.path: r for r in out["files"].collect()}
    # "other/a.xml" sorts before "page/a.xml", so it wins the shared name
    assert files[f"{ROOT}/w/page/a.xml"].collision and not files[f"{ROOT}/w/other/a.xml"].collision
    assert files[f"{ROOT}/w/bad.xml"].status == "skipped" and files[f"{ROOT}/w/page/a.xml"].image_path == f"{ROOT}/w/a.jpg"
    published = open(os.path.join(scratch, "pub", "w", "a.xml"), encoding="utf-8").read()
    assert "TranskribusMetadata" not in published and "2019-07-15" in published
    assert open(os.path.join(scratch, "pub", "w", "a.jpg"), "rb").read() == b"\xff\xd8img"
    work = out["works"].collect()[0]
    # "bad" and "notpage" contain the image stem "a", so every XML file has an image
    assert (work.images, work.xml_files, work.processed, work.skipped, work.no_image) == (1, 4, 2, 2, 0)
    assert out["run"].collect()[0].failed_works == []
    alto = out["alto"].collect()
    assert alto and all(os.path.exists(r.alto_path) for r in alto)


def test_alto_export_reads_back_as_region_boxes(spark):
    entries = [(f"{BASE}/abbreviated/w/a.xml", page_xml(LINES, region_type="paragraph"))]
    files = files_frame(spark, entries)
    alto = conversion.export_alto(files, BASE).collect()[0]
    back = layout.read_alto_corpus(files_frame(spark, [(f"{BASE}/alto_export/w/a.alto.xml", alto.alto.encode())]),
                                   BASE).collect()[0]
    box = layout.region_boxes(files, BASE).collect()[0]
    assert (back.hpos, back.vpos, back.width, back.height, back.region_type) == \
        (box.hpos, box.vpos, box.width, box.height, box.region_type)
    assert back.n_lines == 3 and back.text.split("\n")[0] == "ab cd"


def test_repeated_annotation_keys_keep_the_first_value(spark):
    data = page_xml([[("l1", "abcdef", "0,0 1,1", None)]]).replace(
        b"unclear {offset:1; length:2;}", b"unclear {offset:1; length:2; offset:4;}")
    rows = layout.extract_annotations(files_frame(spark, [(f"{BASE}/abbreviated/w/a.xml", data)]), BASE).collect()
    unclear = [r for r in rows if r.name == "unclear"][0]
    assert unclear.props == {"offset": "1", "length": "2"} and unclear.span_text == "bc"
