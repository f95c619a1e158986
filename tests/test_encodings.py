"""Files in several encodings, with unusual line ends, headers and groups; all contents are made up."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from scriptorium.functions.images import decode_image, image_header
from scriptorium.functions.xmldoc import parse_document
from scriptorium.operators.conversion import assign_page_ids, convert_page_version
from scriptorium.streaming.recognitions import line_changes

PAGE = ('<?xml version="1.0" encoding="{}"?>\n<PcGts xmlns="http://schema.primaresearch.org/PAGE/gts/pagecontent/2013-07-15"><Metadata>'
        "<Creator>x</Creator><Created>2022-01-01T10:00:00.5+01:00</Created><LastChange>2022-01-02T10:00:00Z</LastChange></Metadata>"
        '<Page imageFilename="a.jpg"><TextRegion id="r"><TextLine id="l"><TextEquiv><Unicode>“five” € é</Unicode></TextEquiv></TextLine></TextRegion></Page></PcGts>')


def test_twins_in_other_encodings_are_converted_alike(spark):
    files = spark.createDataFrame([(f"file:/data/htr/abbreviated/w/page/{code}.xml", PAGE.format(code).encode(code))
                                   for code in ("utf-8", "utf-16", "windows-1252")], "path string, content binary")
    converted = convert_page_version(files, "file:/data/htr").collect()
    assert len({ET.canonicalize(row.xml) for row in converted}) == 1 and "“five” € é" in converted[0].xml
    assert {row.from_version for row in converted} == {"2013-07-15"}
    numbered = assign_page_ids(files, "file:/data/htr").collect()
    assert len({ET.canonicalize(row.xml.replace(row.gts_id, "")) for row in numbered}) == 1


def test_a_self_closed_root_with_windows_line_ends_is_well_formed():
    assert parse_document(b'<?xml version="1.0"?>\r\n<PcGts\r\n/>\r\n')["well_formed"]


def test_file_groups_are_named_by_their_id():
    mets = ('<mets xmlns:x="http://www.w3.org/1999/xlink"><fileSec><fileGrp ID="IMG" USE="original"><file ID="f"><FLocat x:href="a.jpg"/></file></fileGrp>'
            "</fileSec></mets>")
    assert [entry["file_group"] for entry in parse_document(mets.encode())["mets"]["files"]] == ["IMG"]


def test_headers_with_comments_and_beyond_the_usual_length(spark):
    images = [b"P5\n2 1\n255\nab", b"P5 # made up\n2 1\n255\nab", b"P5\n#" + b"x" * 200 + b"\n2 1\n255\nab", b"P5" + b" " * 90 + b"2 1 255\nab", b"P5\n2 1\n255\na", b"P5\n2 1", b"", None]
    header = image_header(F.col("im"))
    rows = spark.createDataFrame([(im,) for im in images], "im binary").select(header["ok"], header["width"]).collect()
    assert [row[0] for row in rows] == [decode_image(im) is not None for im in images] == [True] * 4 + [False] * 4
    assert [row[1] for row in rows] == [2] * 4 + [None] * 4


def test_the_latest_reading_wins_in_any_time_zone(spark):
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:  # 02:30 did not exist in Berlin that night
        rows = [("m", "d", 1, "t", text, None, dt.datetime(2024, 3, 31, hour, minute)) for text, hour, minute in (("old", 2, 30), ("new", 3, 10))]
        schema = "model string, dataset string, sample_id long, ground_truth string, prediction string, error string, predicted_at timestamp_ntz"
        assert [row.prediction for row in line_changes(spark.createDataFrame(rows, schema), with_scores=False).collect()] == ["new"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)
