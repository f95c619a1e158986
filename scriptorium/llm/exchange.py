"""A compact exchange of hashed items between texts and hash buckets.

Every slice of texts sends each bucket one row with the hashes that fall into it, so billions of
items cross the shuffle as packed arrays of a few bytes an item instead of one row each.  An
item is named by its text's key and its position in that text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from scriptorium.llm.wordhash import SLICE_BYTES

ANSWER_SCHEMA = "home int, texts binary, positions binary"
GATHERED_SCHEMA = "text_key long, found binary"
ITEM_SCHEMA = "bucket int, texts binary, firsts binary, steps binary, hashes binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("texts", pa.binary()), ("firsts", pa.binary()),
                    ("steps", pa.binary()), ("hashes", pa.binary())])


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as shuffle partitions, which are sized to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_bytes(buckets: int) -> int:
    """Text to send at once: more for more buckets, so that each still gets some hundred items in its row."""
    return SLICE_BYTES * min(max(1, buckets // 1000), 16)


def pack(ascending: np.ndarray) -> bytes:
    """Mostly ascending numbers as steps, byte planes apart, without the high planes that are empty."""
    steps = np.diff(ascending, prepend=0).astype("<u4")
    planes = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    return bytes([planes]) + steps.view(np.uint8).reshape(-1, 4).T[:planes].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8, offset=1).reshape(packed[0], -1)
    steps = np.zeros((planes.shape[1], 4), dtype=np.uint8)
    steps[:, :len(planes)] = planes.T
    return np.cumsum(steps.view("<u4").ravel(), dtype=np.uint32).astype(np.int64)


def send(keys: np.ndarray, first: np.ndarray, at: np.ndarray, hashes: np.ndarray, buckets: int,
         width: type = np.uint64, offset: int = 0) -> Iterator[pa.RecordBatch]:
    """Deal the items of one slice to their buckets, each with the keys of only those texts that it has items of.

    ``keys`` names the texts, ``first`` their first positions, ``at`` (ascending) the items'
    positions.  ``width`` is the number type in which the hashes travel; ``offset`` shifts the
    bucket numbers so that separate exchanges can share a shuffle.
    """
    bucket = ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    stops = np.cumsum(np.bincount(bucket, minlength=buckets))
    owner = np.searchsorted(first, at, side="right") - 1
    rows = []
    for number in range(buckets):
        items = order[stops[number - 1] if number else 0:stops[number]]
        if len(items):
            texts = owner[items]
            texts = texts[np.diff(texts, prepend=-1) > 0]
            rows.append((number + offset, keys[texts].astype("<i8").tobytes(), pack(first[texts]), pack(at[items]),
                         hashes[items].astype(width).tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, type=field.type) for column, field in zip(zip(*rows), _ARROW)],
                                         schema=_ARROW)


def receive(bucket: pa.Table, width: type = np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All items of a bucket: text keys, positions in the texts, hashes."""
    keys, positions, hashes = [], [], []
    for batch in bucket.select(["texts", "firsts", "steps", "hashes"]).to_batches():
        for texts, firsts, steps, packed in zip(*(column.to_pylist() for column in batch.columns)):
            at, first = unpack(steps), unpack(firsts)
            text = np.searchsorted(first, at, side="right") - 1
            keys.append(np.frombuffer(texts, dtype="<i8")[text])
            positions.append((at - first[text]).astype(np.int32))
            hashes.append(np.frombuffer(packed, dtype=width))
    return np.concatenate(keys), np.concatenate(positions), np.concatenate(hashes)


def answer(keys: np.ndarray, positions: np.ndarray, buckets: int) -> pa.Table:
    """Send positions back towards their texts, in one row for all texts of the same home bucket."""
    home = (keys.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((positions, keys, home))
    home, keys, positions = home[order], keys[order], positions[order]
    starts = np.flatnonzero(np.diff(home, prepend=-1))
    rows = [(home[start], keys[start:stop].astype("<i8").tobytes(), pack(positions[start:stop]))
            for start, stop in zip(starts, np.append(starts[1:], len(home)))]
    return pa.table({name: pa.array([row[place] for row in rows], kind) for place, (name, kind) in enumerate(
        [("home", pa.int32()), ("texts", pa.binary()), ("positions", pa.binary())])})


def gather(home: pa.Table) -> pa.Table:
    """All positions sent back to one home bucket, packed in one row per text."""
    keys = np.concatenate([np.frombuffer(row, dtype="<i8") for row in home["texts"].to_pylist()])
    positions = np.concatenate([unpack(row) for row in home["positions"].to_pylist()])
    order = np.lexsort((positions, keys))
    keys, positions = keys[order], positions[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return pa.table({"text_key": pa.array(keys[starts], pa.int64()),
                     "found": pa.array([pack(part) for part in np.split(positions, starts[1:])], pa.binary())})
