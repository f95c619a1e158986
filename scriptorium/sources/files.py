"""Publishing bytes to files from executors, safely under task retries.

Each row names a target path and carries its bytes.  Executors write through Arrow's file
system layer (local, HDFS or object stores), first to a temporary name unique to the attempt,
then move it onto the target.  A retried or speculative task rewrites the same bytes to the
same name, so a target is never partial and never published twice under different names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WRITE_STATUS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("written", T.BooleanType()),
    T.StructField("message", T.StringType()),
])


def _filesystem(target: str) -> tuple[pafs.FileSystem, str]:
    if target.startswith("file:"):
        rest = target[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return pafs.LocalFileSystem(), rest
    if "://" in target:
        return pafs.FileSystem.from_uri(target)
    return pafs.LocalFileSystem(), target


def write_bytes(target: str, data: bytes) -> None:
    """Write ``data`` to ``target`` atomically: a temporary sibling, then a move onto it."""
    fs, path = _filesystem(target)
    folder, _, name = path.rpartition("/")
    fs.create_dir(folder, recursive=True)
    temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(temporary) as out:
        out.write(data)
    fs.move(temporary, path)


def _write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        targets = batch.column("target").to_pylist()
        datas = batch.column("data").to_pylist()
        written, messages = [], []
        for target, data in zip(targets, datas):
            if target is None or data is None:
                written.append(False)
                messages.append("nothing to write")
                continue
            try:
                write_bytes(target, data)
                written.append(True)
                messages.append(None)
            except OSError as exc:
                written.append(False)
                messages.append(f"{type(exc).__name__}: {exc}")
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(targets, pa.string()),
             pa.array(written, pa.bool_()), pa.array(messages, pa.string())],
            names=["path", "target", "written", "message"])


def publish(rows: DataFrame) -> DataFrame:
    """Write every row's ``data`` (binary) to its ``target``; one status row per input row.

    The result is lazy: store it (for example as Parquet) once, and read the stored status,
    so that each file is written by one job only.
    """
    return rows.select("path", "target", "data").mapInArrow(_write_batches, WRITE_STATUS)
