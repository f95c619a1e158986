"""Line geometry between two versions of pages, counted by hand (all content made up)."""

from __future__ import annotations

from scriptorium.operators import layout
from tests.corpus_fixtures import BASE, files_frame, page_xml

SQUARE, WIDE = "0,0 9,0 9,9 0,9", "0,0 19,0 19,9 0,9"


def test_pages_without_lines_and_lines_without_outline_count(spark):
    def entry(root, name, lines):
        return f"{BASE}/{root}/w/page/{name}.xml", page_xml([lines])

    files = files_frame(spark, [
        entry("abbreviated", "1", [("a", "x", SQUARE, "0,9 9,9"), ("b", "y", SQUARE, None), ("c", "z", "", None)]),
        entry("repolygonized", "1_rewrite", [("b", "y", WIDE, None), ("c", "z", SQUARE, None), ("d", "v", SQUARE, "0,9 9,9")]),
        entry("abbreviated", "2", [("a", "x", SQUARE, None)]), entry("repolygonized", "2_rewrite", []),
        entry("abbreviated", "3", [("a", "x", SQUARE, None)])])
    got = {r.page_key: tuple(r)[2:] for r in layout.compare_geometry(files, BASE).collect()}
    assert got == {"1": (3, 3, 1, 1, 2, 2), "2": (1, 0, 0, 1, 0, 0)}
