"""Equal pages in other serialisations give equal rows (all content made up)."""

from __future__ import annotations

import pytest
from scriptorium.functions.xmldoc import _protect_cr
from scriptorium.operators import conversion, layout
from tests.corpus_fixtures import BASE, files_frame, page_xml

PAGE = page_xml([[("l1", "né d'été", "0,0 9,0 9,9 0,9", None)]])


@pytest.mark.parametrize("name, data", [
    ("line ends", PAGE.replace(b"?>\n", b"?>\r\n<!-- a\r\n -->\r\n").rstrip() + b"\r\n"),
    ("latin", PAGE.decode().replace("UTF-8", "ISO-8859-1").encode("latin-1")),
])
def test_pages_in_other_serialisations(spark, name, data):
    plain, other = (files_frame(spark, [(f"{BASE}/abbreviated/w/page/1.xml", content)]) for content in (PAGE, data))
    base = BASE
    assert [r.well_formed for r in conversion.detect_page_xml(other).collect()] == [True]
    assert layout.read_page_lines(other, base).count() == 1
    assert layout.read_page_lines(other, base).collect() == layout.read_page_lines(plain, base).collect()
    converted = conversion.convert_page_version(other, base).first()
    assert "né d'été" in converted.xml and 'encoding="UTF-8"' in converted.xml
    assert "né d'été" in conversion.assign_page_ids(other, base).first().xml
    assert "né d'été" in conversion.strip_vendor_metadata(other).first().cleaned


def test_carriage_returns_in_character_data_survive():
    import xml.etree.ElementTree as ET
    assert ET.fromstring(_protect_cr(b"<?xml version='1.0'?>\r\n<a><b>x\r\ny</b><c><![CDATA[1 > 0\r\n&]]></c></a>\r\n")).find("c").text == "1 > 0\r\n&"
