"""Binary PGM/PPM line images: header checks in the JVM, pixels in NumPy on executors.

A valid image is a complete binary PGM (``P5``, grey) or PPM (``P6``, RGB): the magic number,
width, height and a maximum value of 255 separated by white space or comment lines, one
white-space byte, then width x height x channels bytes.  Null, truncated or other images are invalid.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Magic number, width, height and maximum value of a binary PGM/PPM header.
_GAP = r"(?:\s|#[^\n]*\n)+"
_HEADER = rf"^(P[56]){_GAP}(\d+){_GAP}(\d+){_GAP}(\d+)\s"
_HEADER_BYTES = re.compile(_HEADER.encode())
#: Bytes that hold nearly every header; images with a longer one are looked at whole.
_HEADER_LENGTH = 64


def image_header(im: Column) -> dict[str, Column]:
    """width, height, channels and ok for a binary image column, checked inside the JVM."""
    def header(data: Column) -> Column:
        return F.nullif(F.regexp_extract(F.decode(data, "ISO-8859-1"), _HEADER, 0), F.lit(""))

    def fields(head: Column) -> Column:
        magic, width, height, maxval = (F.regexp_extract(head, _HEADER, group) for group in range(1, 5))
        return F.struct(F.when(magic == "P5", 1).when(magic == "P6", 3).alias("channels"), width.try_cast("long").alias("width"),
                        height.try_cast("long").alias("height"), maxval.try_cast("int").alias("maxval"), F.length(head).alias("length"))

    def complete(found: Column) -> Column:
        return ((found["maxval"] == 255) & (found["width"] > 0) & (found["height"] > 0)
                & (F.octet_length(im) - found["length"] >= found["width"] * found["height"] * found["channels"]))

    # the header and its fields are bound in turn, so each is read once however often it is used
    head = F.coalesce(header(F.substring(im, 1, _HEADER_LENGTH)), header(im), F.lit(""))
    found = F.filter(F.transform(F.array(head), fields), complete)
    first = F.try_element_at(found, F.lit(1))
    return {"ok": F.size(found) > 0, "width": first["width"].cast("int"), "height": first["height"].cast("int"), "channels": first["channels"]}


def decode_image(data: bytes | None) -> np.ndarray | None:
    """Pixels as uint8 (H, W) or (H, W, 3), or None for an invalid image."""
    if data is None:
        return None
    m = _HEADER_BYTES.match(data)
    if m is None or int(m.group(4)) != 255:
        return None
    width, height = int(m.group(2)), int(m.group(3))
    channels = 1 if m.group(1) == b"P5" else 3
    size = width * height * channels
    start = m.end()
    if width <= 0 or height <= 0 or len(data) - start < size:
        return None
    pixels = np.frombuffer(data, dtype=np.uint8, count=size, offset=start)
    return pixels.reshape(height, width) if channels == 1 else pixels.reshape(height, width, 3)


def encode_pgm(pixels: np.ndarray) -> bytes:
    """uint8 (H, W) pixels as a binary PGM."""
    h, w = pixels.shape
    return b"P5\n%d %d\n255\n" % (w, h) + np.ascontiguousarray(pixels, dtype=np.uint8).tobytes()


def to_grey(pixels: np.ndarray) -> np.ndarray:
    """RGB to grey with the ITU-R 601-2 luma weights; grey images are returned unchanged."""
    if pixels.ndim == 2:
        return pixels
    rgb = pixels.astype(np.float64)
    return np.clip(np.round(rgb[..., 0] * 0.299 + rgb[..., 1] * 0.587 + rgb[..., 2] * 0.114), 0, 255).astype(np.uint8)


def _lanczos(x: np.ndarray, a: float = 3.0) -> np.ndarray:
    out = np.sinc(x) * np.sinc(x / a)
    out[np.abs(x) >= a] = 0.0
    return out


def _resample_axis(values: np.ndarray, new_size: int, axis: int) -> np.ndarray:
    """Lanczos-3 resampling along one axis with normalised weights; support widens when shrinking."""
    old_size = values.shape[axis]
    scale = old_size / new_size
    support = 3.0 * max(scale, 1.0)
    filter_scale = max(scale, 1.0)
    centres = (np.arange(new_size) + 0.5) * scale
    left = np.floor(centres - support).astype(np.int64)
    taps = int(np.ceil(2 * support)) + 1
    idx = left[:, None] + np.arange(taps)[None, :]
    weights = _lanczos((idx + 0.5 - centres[:, None]) / filter_scale)
    weights[(idx < 0) | (idx >= old_size)] = 0.0
    sums = weights.sum(axis=1, keepdims=True)
    weights = np.divide(weights, sums, out=np.zeros_like(weights), where=sums != 0)
    idx = np.clip(idx, 0, old_size - 1)
    moved = np.moveaxis(values, axis, 0)
    gathered = moved[idx]
    result = np.einsum("nt,nt...->n...", weights, gathered)
    return np.moveaxis(result, 0, axis)


def scaled_width(width: int, height: int, target_height: int) -> int:
    """int(width * (target_height / height)), computed in floating point as the evaluator does."""
    return int(width * (target_height / height))


def resize_lanczos(grey: np.ndarray, new_height: int, new_width: int) -> np.ndarray:
    """Lanczos resize of a grey image, rounded and clipped to 0..255 as uint8."""
    out = grey.astype(np.float64)
    out = _resample_axis(out, new_width, axis=1)
    out = _resample_axis(out, new_height, axis=0)
    return np.clip(np.round(out), 0, 255).astype(np.uint8)
