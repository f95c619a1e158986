"""Conversion runs: where files go, what happens to equal names, and which works count as failed."""

from __future__ import annotations

import os

from scriptorium.operators.conversion import image_matches
from scriptorium.plans.conversion import _without_losers, convert_corpus, write_work_files
from scriptorium.sources.corpus import listed_files
from scriptorium.sources.tables import read_table

# A made-up page without regions.
PAGE = ('<?xml version="1.0" encoding="{}"?>\n<PcGts xmlns="http://schema.primaresearch.org/PAGE/gts/pagecontent/2013-07-15">'
        '<Metadata><Creator>{}</Creator><Created>2020-01-01T00:00:00</Created><LastChange>2020-01-01T00:00:00</LastChange>'
        '</Metadata><Page imageFilename="a.jpg" imageWidth="10" imageHeight="20"/></PcGts>')


def listing(spark, files: dict[str, bytes]):
    return spark.createDataFrame([("file:/base/root/" + path, len(data), bytearray(data)) for path, data in files.items()],
                                 "path string, length long, content binary")


def page(creator: str, encoding: str = "UTF-8") -> bytes:
    return PAGE.format(encoding, creator).encode(encoding)


def test_equal_stems_of_one_work_meet_one_image(spark):
    rows = [(f"w/v{i}/0001.{ext}", "w", "0001", kind) for i in range(50) for ext, kind in (("jpg", "image"), ("xml", "xml"))]
    rows += [("w/x_0001_b.xml", "w", "x_0001_b", "xml"), ("w/zz.xml", "w", "zz", "xml"), ("u/a.xml", "u", "a", "xml")]
    found = {r["path"]: (r["image_path"], r["match"]) for r in
             image_matches(spark.createDataFrame(rows, "path string, work string, stem string, kind string")).collect()}
    assert len(found) == 53
    assert all(found[f"w/v{i}/0001.xml"] == ("w/v0/0001.jpg", "exact") for i in range(50))
    assert found["w/x_0001_b.xml"] == ("w/v0/0001.jpg", "substring")
    assert found["w/zz.xml"] == found["u/a.xml"] == (None, "none")


def test_files_are_copied_and_equal_names_reported(spark, scratch):
    files = listing(spark, {"w/v1/a.jpg": b"one", "w/v2/a.jpg": b"two", "w/a.xml": page("x"), "w/b.xml": b"<broken"})
    rows = {r["path"].rsplit("root/")[1]: r["status"] for r in
            write_work_files(files, "file:/base/root", f"{scratch}/out", f"{scratch}/state").collect()}
    assert rows == {"w/v1/a.jpg": "written", "w/v2/a.jpg": "collision", "w/a.xml": "written"}
    assert sorted(os.listdir(f"{scratch}/out/w")) == ["a.jpg", "a.xml"]
    assert open(f"{scratch}/out/w/a.jpg", "rb").read() == b"one"
    assert open(f"{scratch}/out/w/a.xml", "rb").read() == page("x")


def test_converted_pages_declare_the_encoding_they_are_written_in(spark, scratch):
    files = listing(spark, {"w/a.xml": page("Müller", "ISO-8859-1"), "w/a.XML": page("x"), "u/b.jpg": b"image"})
    done = convert_corpus(spark, files, "file:/base/root", f"{scratch}/out", f"{scratch}/state", with_alto=True)
    text = open(f"{scratch}/out/w/a.xml", encoding="utf-8").read()
    assert 'encoding="UTF-8"' in text and "<Creator>Müller</Creator>" in text
    alto = {os.path.basename(r["alto_path"]) for r in done["alto"].collect()}
    assert alto == {"a.alto.xml", "a.xml.alto.xml"} and alto < set(os.listdir(f"{scratch}/out/w"))


def test_one_failed_write_does_not_fail_a_work(spark, scratch):
    os.makedirs(f"{scratch}/out/w/a.jpg/taken")  # a folder where the image should go
    open(f"{scratch}/out/u", "w").close()  # a file where the work's folder should be
    files = listing(spark, {"w/a.jpg": b"one", "w/b.jpg": b"two", "u/a.jpg": b"three"})
    done = convert_corpus(spark, files, "file:/base/root", f"{scratch}/out", f"{scratch}/state")
    run = done["run"].first()
    assert (run["total_works"], run["successful"], run["failed_works"]) == (2, 1, ["u"])
    assert {r["work"]: r["failed_writes"] for r in done["works"].collect()} == {"w": 1, "u": 1}


def test_file_bytes_stay_in_place(spark, tables, scratch):
    files = listed_files(read_table(spark, tables, "corpus_files"), "file:/data/htr/abbreviated")
    spark.createDataFrame([("file:/data/htr/abbreviated/w/a.jpg",)], "path string").write.parquet(f"{scratch}/losers")
    losers = spark.read.parquet(f"{scratch}/losers")
    plan = _without_losers(files, losers)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
