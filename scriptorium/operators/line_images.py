"""Line images cut from page images, and line datasets built from transcribed pages.

Every PAGE file is paired with its page image (same root and work, exact stem first, then stem
containment).  All crop boxes of a page come from its one parsed record, so a page row meets
its image once: the image bytes are never repeated per line.  Boxes are the bounding boxes of
the line polygons clipped to the page; a page image that does not decode as PGM/PPM gives the
boxes with status ``undecodable`` and no pixels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.images import decode_image, encode_pgm
from scriptorium.operators.conversion import image_matches
from scriptorium.sources.corpus import IMAGE_EXTENSIONS, PAGE_ROOTS, page_documents, parse_points, with_layout

CROP = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("region_pos", T.IntegerType()),
    T.StructField("line_pos", T.IntegerType()), T.StructField("line_id", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("image_path", T.StringType()),
    T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
    T.StructField("status", T.StringType()), T.StructField("im", T.BinaryType()),
])
_CROP_ARROW = pa.schema([("path", pa.string()), ("region_pos", pa.int32()), ("line_pos", pa.int32()),
                         ("line_id", pa.string()), ("text", pa.string()), ("image_path", pa.string()),
                         ("x", pa.int32()), ("y", pa.int32()), ("width", pa.int32()), ("height", pa.int32()),
                         ("status", pa.string()), ("im", pa.binary())])

#: Extensions of scans whose pixels can be read.
SCAN_EXTENSIONS = ("pgm", "ppm")


def page_images(files: DataFrame, base: str, roots=PAGE_ROOTS) -> DataFrame:
    """(path, image_path) for every XML file under the roots, matched within root and work."""
    laid = with_layout(files, base).filter(F.col("root").isin(*roots) & F.col("work").isNotNull())
    kind = (F.when(F.col("ext").isin(*IMAGE_EXTENSIONS), F.lit("image")).when(F.col("ext") == "xml", F.lit("xml")))
    listing = laid.select("path", F.concat_ws("/", "root", "work").alias("work"), "stem", kind.alias("kind"))
    return image_matches(listing.filter(F.col("kind").isNotNull())).select("path", "image_path")


def _crop_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {k: [] for k in _CROP_ARROW.names}
        rows = batch.to_pylist()
        for row in rows:
            pixels = decode_image(row["content"]) if row["content"] is not None else None
            if pixels is not None:
                page_h, page_w = pixels.shape[:2]
            else:
                page_w, page_h = row["page_width"], row["page_height"]
            for line in row["lines"] or []:
                xs = [p["x"] for p in (line["polygon"] or []) if p["x"] is not None]
                ys = [p["y"] for p in (line["polygon"] or []) if p["y"] is not None]
                status, x0, y0, x1, y1, crop = None, None, None, None, None, None
                if row["image_path"] is None:
                    status = "no_image"
                if xs and ys:
                    x0, y0, x1, y1 = int(np.floor(min(xs))), int(np.floor(min(ys))), int(np.ceil(max(xs))), int(np.ceil(max(ys)))
                    if page_w is not None and page_h is not None:
                        x0, x1 = max(0, min(x0, page_w)), max(0, min(x1, page_w))
                        y0, y1 = max(0, min(y0, page_h)), max(0, min(y1, page_h))
                if status is None:
                    if x0 is None or x1 <= x0 or y1 <= y0:
                        status = "empty_box"
                    elif pixels is None:
                        status = "undecodable"
                    else:
                        part = pixels[y0:y1, x0:x1]
                        if part.ndim == 3:
                            part = np.clip(np.round(part @ np.array([0.299, 0.587, 0.114])), 0, 255).astype(np.uint8)
                        crop = encode_pgm(part)
                        status = "cropped"
                out["path"].append(row["path"])
                out["region_pos"].append(line["region_pos"])
                out["line_pos"].append(line["line_pos"])
                out["line_id"].append(line["line_id"])
                out["text"].append(line["text"])
                out["image_path"].append(row["image_path"])
                out["x"].append(x0)
                out["y"].append(y0)
                out["width"].append(None if x0 is None else x1 - x0)
                out["height"].append(None if y0 is None else y1 - y0)
                out["status"].append(status)
                out["im"].append(crop)
        yield pa.RecordBatch.from_pydict(out, schema=_CROP_ARROW)


def _page_lines(pages: DataFrame) -> DataFrame:
    """Per parsed page its size, the name of its image, and all lines with their polygons."""
    lines = F.flatten(F.transform("page.regions", lambda r, ri: F.transform(
        r["lines"], lambda ln, li: F.struct(ri.alias("region_pos"), li.alias("line_pos"), ln["line_id"].alias("line_id"),
                                            ln["text"].alias("text"), parse_points(ln["points"]).alias("polygon")))))
    return pages.select("path", F.col("page.width").alias("page_width"), F.col("page.height").alias("page_height"),
                        F.col("page.image_name").alias("image_name"), lines.alias("lines"))


def _crop(matched: DataFrame, files: DataFrame, extensions) -> DataFrame:
    """Cut the lines of pages (with their ``image_path``, or null) out of the images among ``files``."""
    is_image = F.lower(F.col("path")).rlike(r"\.(" + "|".join(extensions) + r")$")
    images = files.filter(is_image).select(F.col("path").alias("image_path"), "content")
    # a page without an image joins by its own path, so that such pages don't all share one key
    joined = matched.join(images.withColumnRenamed("image_path", "_image"),
                          F.coalesce("image_path", "path") == F.col("_image"), "left")
    return joined.select("path", F.col("_image").alias("image_path"), "page_width", "page_height", "lines", "content") \
        .mapInArrow(_crop_pages, CROP)


def extract_line_images(files: DataFrame, base: str) -> DataFrame:
    """One row per text line of every PAGE file: its clipped box and, when the page image
    decodes, the cropped grey line image as PGM bytes."""
    pages = _page_lines(page_documents(files, base))
    return _crop(pages.join(page_images(files, base), "path", "left"), files, IMAGE_EXTENSIONS)


def scanned_line_images(files: DataFrame, base: str) -> DataFrame:
    """``extract_line_images`` for folders of scans: a page's XML, in ``page/`` or beside the image, names its image."""
    folder = F.regexp_replace("path", r"/(?:page/)?[^/]*$", "/")
    pages = _page_lines(page_documents(files, base, roots=None)).withColumn("image_path", F.concat(folder, "image_name"))
    return _crop(pages, files, SCAN_EXTENSIONS)
