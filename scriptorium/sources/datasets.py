"""Line dataset files (Arrow IPC): writing them from executors and reading them back.

A file holds rows of ``lines`` (struct of ``text`` and ``im``) and the three split masks, and
carries the dataset's metadata (a JSON object, with the alphabet as character counts) in its
schema metadata under ``lines``.  Files written here, the shards of a dataset, also hold
``sample_id``; in files without it a row's position is its id.

Every run of the writer gives its shards new names and lists them in a manifest that is stored
last.  Readers take the newest manifest, so shards of earlier, retried or interrupted runs
never count.  Reading first lists every file's record batches with the position of their first
row, from one mask column, and then deals the batches over the executors: one large file is read
by many tasks, and a row's number is still its position in the file.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.partitioning import cpu_partitions, spread_for_cpu
from scriptorium.sources.files import _filesystem

METADATA_KEY = b"lines"
MASKS = ("train", "validation", "test")
#: Bytes of texts and images in one shard, about.
SHARD_BYTES = 256 << 20
#: Rows handed to Spark at a time; line images take a few kB each.
ROWS_PER_BATCH = 1024

LINES_ARROW = pa.struct([("text", pa.string()), ("im", pa.binary())])
SHARD_SCHEMA = pa.schema([("sample_id", pa.int64()), ("lines", LINES_ARROW), *((m, pa.bool_()) for m in MASKS)])

WRITTEN = "dataset string, shard string, n_rows long, n_train long, n_validation long, n_test long"
LINES = "struct<text: string, im: binary>"
RECORDS = (f"sample_id long, dataset string, shard string, row_index long, lines {LINES}, "
           "train boolean, validation boolean, test boolean")
LOADED = ("path string, readable boolean, meta string, n_lines long, row_index long, text string, im binary, "
          "train boolean, validation boolean, test boolean")


class _Shard:
    """One open shard: rows go to a temporary name until ``close`` moves it into place."""

    def __init__(self, folder: str, dataset: str, name: str, metadata: str):
        self.fs, base = _filesystem(folder)
        self.dataset, self.name = dataset, f"{dataset}/{name}"
        self.path = f"{base}/{self.name}"
        self.temporary = f"{base}/{dataset}/.{name}.{uuid.uuid4().hex}.tmp"
        self.fs.create_dir(f"{base}/{dataset}", recursive=True)
        self.sink = self.fs.open_output_stream(self.temporary)
        self.schema = SHARD_SCHEMA.with_metadata({METADATA_KEY: metadata})
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.counts = [0, 0, 0, 0]

    def add(self, rows: pa.RecordBatch) -> None:
        lines = pa.StructArray.from_arrays([rows.column("text"), rows.column("im")], fields=list(LINES_ARROW))
        masks = [rows.column(m) for m in MASKS]
        self.writer.write_batch(pa.RecordBatch.from_arrays([rows.column("sample_id"), lines, *masks], schema=self.schema))
        for i, n in enumerate([rows.num_rows, *(pc.sum(m).as_py() or 0 for m in masks)]):
            self.counts[i] += n

    def close(self) -> tuple:
        self.writer.close()
        self.sink.close()
        self.fs.move(self.temporary, self.path)
        return (self.dataset, self.name, *self.counts)


def _write_shards(folder: str, run: str):
    names = ["dataset", "shard", "n_rows", "n_train", "n_validation", "n_test"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{run}-{TaskContext.get().partitionId():05d}.arrow"
        shard, done = None, []
        for batch in batches:
            starts = pc.run_end_encode(batch.column("dataset")) if batch.num_rows else None
            begin = 0
            for dataset, end in zip(starts.values.to_pylist(), starts.run_ends.to_pylist()) if starts else ():
                if shard is None or shard.dataset != dataset:
                    if shard:
                        done.append(shard.close())
                    shard = _Shard(folder, dataset, name, batch.column("meta")[begin].as_py())
                shard.add(batch.slice(begin, end - begin))
                begin = end
        if shard:
            done.append(shard.close())
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema=pa.schema(
            [("dataset", pa.string()), ("shard", pa.string()), *((n, pa.int64()) for n in names[2:])]))

    return write


def write_shards(rows: DataFrame, metadata: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write (dataset, sample_id, text, im, train, validation, test) rows as shards under
    ``folder/<dataset>/``, replacing what the folder held for readers.

    ``metadata`` is a stored table of (dataset, meta), one JSON object each.  Each dataset is
    dealt over as many shards of about ``shard_bytes`` as it needs, each written by one task as
    its rows arrive.  Returns the manifest: one row per shard with its counts.
    """
    folder = folder.rstrip("/")
    run = f"run{time.time_ns():020d}"
    manifest = f"{folder}/_manifests/run={run}"
    deal_shards(rows, metadata, shard_bytes).mapInArrow(_write_shards(folder, run), WRITTEN).write.parquet(manifest)
    return rows.sparkSession.read.schema(WRITTEN).parquet(manifest)


def deal_shards(rows: DataFrame, metadata: DataFrame, shard_bytes: int) -> DataFrame:
    """``rows`` with their dataset's ``meta``, every partition being one shard of one dataset.

    As no partition mixes datasets, images need no sorting.  The metadata, which can be as large
    as a line image, is sent once per shard and joined there, not carried through the shuffle by every row.
    """
    size = F.sum(F.octet_length("text").cast("long") + F.octet_length("im"))
    counts = rows.groupBy("dataset").agg(F.greatest(F.ceil(size / shard_bytes), F.lit(1)).alias("n")).collect()  # one row per dataset
    stops = list(accumulate(row["n"] for row in counts))
    total = max(stops, default=1)
    shards = F.broadcast(rows.sparkSession.createDataFrame(
        [(row["dataset"], stop - row["n"], row["n"]) for row, stop in zip(counts, stops)], "dataset string, _first int, _shards int"))
    number = (F.col("_first") + F.pmod(F.xxhash64("sample_id"), F.col("_shards"))).cast("int")
    lines = (rows.select("dataset", "sample_id", "text", "im", *MASKS).join(shards, "dataset")
             .withColumn("_shard", number).drop("_first", "_shards").repartitionById(total, "_shard"))
    about = (metadata.join(shards, "dataset")
             .select(F.explode(F.sequence("_first", F.col("_first") + F.col("_shards") - 1)).alias("_shard"), "meta")
             .repartitionById(total, "_shard"))
    return lines.join(about.hint("shuffle_hash"), "_shard").drop("_shard")


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """(dataset, path) of the shards in the newest manifest, or of all .arrow files if there is none."""
    folder = folder.rstrip("/")
    try:
        manifests = spark.read.schema(WRITTEN + ", run string").parquet(f"{folder}/_manifests")
    except AnalysisException:
        return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.arrow").load(folder)
                .select(F.element_at(F.split("path", "/"), -2).alias("dataset"), "path"))
    newest = manifests.agg(F.max("run").alias("run"))
    return manifests.join(newest, "run").select("dataset", F.concat(F.lit(folder + "/"), "shard").alias("path"))


def _line_batches(reader: pa.ipc.RecordBatchFileReader, numbers: Iterable[int] | None = None, position: int = 0) -> Iterator[pa.RecordBatch]:
    """Rows of some record batches (by default all) as sample_id, row_index from ``position``, text, im and
    the masks, in small batches."""
    for i in range(reader.num_record_batches) if numbers is None else numbers:
        whole = reader.get_batch(i)
        for begin in range(0, whole.num_rows, ROWS_PER_BATCH):
            b = whole.slice(begin, ROWS_PER_BATCH)
            places = pa.array(range(position, position + b.num_rows), pa.int64())
            lines = b.column("lines")
            text, im = (pc.struct_field(lines, name) for name in ("text", "im"))
            ids = b.column("sample_id").cast(pa.int64()) if "sample_id" in b.schema.names else places
            yield pa.RecordBatch.from_arrays(
                [ids, places, text.cast(pa.string()), im.cast(pa.binary()), *(b.column(m).cast(pa.bool_()) for m in MASKS)],
                names=["sample_id", "row_index", "text", "im", *MASKS])
            position += b.num_rows


def _list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The record batches of each file and the position of their first rows; only one mask is read."""
    for batch in batches:
        parts = []
        for path, dataset in zip(batch.column("path").to_pylist(), batch.column("dataset").to_pylist()):
            fs, local = _filesystem(path)
            with fs.open_input_file(local) as source:
                mask = pa.ipc.open_file(source).schema.get_field_index(MASKS[0])
                reader = pa.ipc.open_file(source, options=pa.ipc.IpcReadOptions(included_fields=[mask]))
                first_row = 0
                for number in range(reader.num_record_batches):
                    parts.append((dataset, path, number, first_row))
                    first_row += reader.get_batch(number).num_rows
        columns = list(zip(*parts)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                                         names=["dataset", "path", "part", "first_row"])


def shard_parts(spark: SparkSession, folder: str) -> DataFrame:
    """(dataset, path, part, first_row) for every record batch of the dataset files under ``folder``."""
    return spread_for_cpu(list_shards(spark, folder).select("path", "dataset")).mapInArrow(
        _list_parts, "dataset string, path string, part int, first_row long")


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            path, dataset = row["path"], row["dataset"]
            fs, local = _filesystem(path)
            shard = "/".join(path.rsplit("/", 2)[-2:])
            with fs.open_input_file(local) as source:
                for b in _line_batches(pa.ipc.open_file(source), [row["part"]], row["first_row"]):
                    n = b.num_rows
                    lines = pa.StructArray.from_arrays([b.column("text"), b.column("im")], fields=list(LINES_ARROW))
                    yield pa.RecordBatch.from_arrays(
                        [b.column("sample_id"), pa.array([dataset] * n, pa.string()), pa.array([shard] * n, pa.string()),
                         b.column("row_index"), lines, *(b.column(m) for m in MASKS)],
                        names=["sample_id", "dataset", "shard", "row_index", "lines", *MASKS])


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the dataset files under ``folder/<dataset>/`` in the ``line_records`` layout."""
    parts = shard_parts(spark, folder)
    return parts.repartition(cpu_partitions(parts), "path", "part").mapInArrow(_read_parts, RECORDS)


def _metadata(reader: pa.ipc.RecordBatchFileReader) -> str | None:
    """The JSON object stored with a file, as text; null without one."""
    raw = (reader.schema.metadata or {}).get(METADATA_KEY)
    try:
        return raw.decode("utf-8") if raw is not None and isinstance(json.loads(raw), dict) else None
    except ValueError:
        return None


def _read_meta(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metas = []
        for path in batch.column("path").to_pylist():
            fs, local = _filesystem(path)
            with fs.open_input_file(local) as source:
                metas.append(_metadata(pa.ipc.open_file(source)))
        yield pa.RecordBatch.from_arrays([batch.column("dataset"), batch.column("path"), pa.array(metas, pa.string())],
                                         names=["dataset", "path", "meta"])


def read_shard_meta(spark: SparkSession, folder: str) -> DataFrame:
    """(dataset, meta) from the files under ``folder``, in the ``dataset_meta`` layout.

    Only schema headers are read.  Shards of one dataset carry the same metadata; the shard
    with the smallest path speaks for its dataset.
    """
    metas = list_shards(spark, folder).select("dataset", "path").mapInArrow(
        _read_meta, "dataset string, path string, meta string")
    return metas.groupBy("dataset").agg(F.min_by("meta", "path").alias("meta"))


def _check_columns(schema: pa.Schema) -> None:
    """Raise KeyError unless ``schema`` has the columns of a dataset file, in any order."""
    lines = schema.field("lines").type
    if not pa.types.is_struct(lines) or not {"text", "im"} <= {f.name for f in lines}:
        raise KeyError("lines")
    for mask in MASKS:
        schema.field(mask)


def _load_file(path: str, content: pa.Buffer | None) -> Iterator[pa.RecordBatch]:
    """One row about the file, then its lines; only the first row if any part is unreadable."""
    types = {"path": pa.string(), "readable": pa.bool_(), "meta": pa.string(), "n_lines": pa.int64(),
             "row_index": pa.int64(), "text": pa.string(), "im": pa.binary(), **{m: pa.bool_() for m in MASKS}}

    def rows(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[k] if k in columns else pa.nulls(n, t) for k, t in types.items()],
                                          names=list(types))

    name = pa.array([path], pa.string())
    try:
        reader = pa.ipc.open_file(pa.BufferReader(content if content is not None else b""))
        _check_columns(reader.schema)
        n_lines = 0
        for batch in _line_batches(reader):
            batch.validate(full=True)
            n_lines += batch.num_rows
    except (pa.ArrowException, KeyError, OSError, ValueError):
        yield rows(1, path=name, readable=pa.array([False]))
        return
    yield rows(1, path=name, readable=pa.array([True]), meta=pa.array([_metadata(reader)], pa.string()),
               n_lines=pa.array([n_lines], pa.int64()))
    for b in _line_batches(reader):
        yield rows(b.num_rows, path=pa.array([path] * b.num_rows, pa.string()),
                   **{k: b.column(k) for k in ("row_index", "text", "im", *MASKS)})


def _load_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            yield from _load_file(path.as_py(), content.as_buffer() if content.is_valid else None)


def load_files(files: DataFrame) -> DataFrame:
    """Dataset files given as (path, content): per file one row with ``readable``, ``meta`` and
    ``n_lines`` (null ``row_index``), and for readable ones a row per line."""
    return spread_for_cpu(files.select("path", "content")).mapInArrow(_load_files, LOADED)
