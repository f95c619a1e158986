"""Line crops from made-up PGM page images, checked against direct slicing of the pixels."""

from __future__ import annotations

import numpy as np

from scriptorium.functions.images import decode_image
from scriptorium.operators.line_images import extract_line_images
from scriptorium.plans import datasets as runs
from scriptorium.sources.datasets import read_shards
from tests.corpus_fixtures import BASE, files_frame, page_xml

LINES = [[("l1", "first line", "10,20 50,20 50,30 10,30", None),
          ("l2", "clipped", "-5,35 300,35 300,45 -5,45", None),
          ("l3", "outside", "500,500 600,500 600,600", None)]]


def page_pixels(w=120, h=60):
    return (np.arange(w * h, dtype=np.int64) % 251).astype(np.uint8).reshape(h, w)


def pgm_bytes(pixels):
    h, w = pixels.shape
    return b"P5\n%d %d\n255\n" % (w, h) + pixels.tobytes()


def test_crops_equal_slices_of_the_page(spark):
    pixels = page_pixels()
    # PGM is not a listed image kind, so the made-up page image carries a listed extension.
    entries = [(f"{BASE}/abbreviated/w/page/p.xml", page_xml(LINES)), (f"{BASE}/abbreviated/w/p.tif", pgm_bytes(pixels))]
    rows = {r.line_id: r for r in extract_line_images(files_frame(spark, entries), BASE).collect()}
    first = rows["l1"]
    assert (first.status, first.x, first.y, first.width, first.height) == ("cropped", 10, 20, 40, 10)
    assert np.array_equal(decode_image(first.im), pixels[20:30, 10:50])
    clipped = rows["l2"]
    assert (clipped.x, clipped.width) == (0, 120) and np.array_equal(decode_image(clipped.im), pixels[35:45, 0:120])
    assert rows["l3"].status == "empty_box" and rows["l3"].im is None


def test_pages_without_decodable_images_report_boxes(spark):
    entries = [(f"{BASE}/abbreviated/w/p.xml", page_xml(LINES)), (f"{BASE}/abbreviated/w/p.jpg", b"\xff\xd8not decodable")]
    rows = {r.line_id: r.status for r in extract_line_images(files_frame(spark, entries), BASE).collect()}
    assert rows["l1"] == "undecodable"


def test_built_dataset_holds_the_crops(spark, scratch):
    pixels = page_pixels()
    entries = [(f"{BASE}/expanded/w/p.xml", page_xml(LINES)), (f"{BASE}/expanded/w/p.tif", pgm_bytes(pixels))]
    report = runs.build_line_dataset(spark, files_frame(spark, entries), BASE, scratch + "/ds").collect()[0]
    assert (report.dataset, report.n_rows, report.n_rejected) == ("expanded_w", 2, 1)
    back = {r.lines.text: r for r in read_shards(spark, scratch + "/ds").collect()}
    assert np.array_equal(decode_image(back["first line"].lines.im), pixels[20:30, 10:50])
    assert all(int(r.train) + int(r.validation) + int(r.test) == 1 for r in back.values())
