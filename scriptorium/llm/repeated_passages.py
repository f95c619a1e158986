"""Removing passages that occur more than once in a corpus.

A passage of ``window`` words that occurs twice contains, in either place, a whole block of
``(window + 1) // 2`` words whose position is a multiple of that size.  So the corpus is indexed by its
non-overlapping blocks only, and every rolling window of the block size probes that index.  A hit is
extended to all ``window``-word windows around it; those that occur elsewhere too, joined
together, are the maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm import exchange
from scriptorium.llm.wordhash import slices, words_of


def _probes(window: int, buckets: int):
    """Rolling block-size windows of every text long enough to hold a repeat."""
    block = (window + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", exchange.slice_bytes(buckets)):
            words = words_of(batch.column("text"))
            at, hashes = words.windows(block)
            long_enough = np.repeat(words.counts() >= window, words.counts())[at]
            yield from exchange.send(batch.column("text_key").to_numpy(), words.first, at[long_enough],
                                     hashes[long_enough], buckets, np.uint32)
    return run


def _anchor_hits(window: int, buckets: int):
    """Of one bucket, the windows that equal a reference block at another place."""
    block = (window + 1) // 2

    def run(bucket: pa.Table) -> pa.Table:
        keys, positions, hashes = exchange.receive(bucket, np.uint32)
        reference = positions % block == 0
        blocks, counts = np.unique(hashes[reference], return_counts=True)
        if not len(blocks):
            return exchange.answer(keys[:0], positions[:0], buckets)
        likely = np.zeros(1 << 22, dtype=bool)
        likely[blocks & (len(likely) - 1)] = True
        chosen = np.flatnonzero(likely[hashes & (len(likely) - 1)])
        place = np.minimum(np.searchsorted(blocks, hashes[chosen]), len(blocks) - 1)
        elsewhere = counts[place] > reference[chosen]
        chosen = chosen[(blocks[place] == hashes[chosen]) & elsewhere]
        return exchange.answer(keys[chosen], positions[chosen], buckets)
    return run


def _extensions(window: int, buckets: int):
    """All windows of the full size that cover a hit."""
    block = (window + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("document").field("text"), batch.column("found")],
                names=["text_key", "text", "found"])
            for part in slices(iter([texts]), "text", exchange.slice_bytes(buckets)):
                words = words_of(part.column("text"))
                edges = np.zeros(len(words.hashes) + window + 1, dtype=np.int64)
                for first, found in zip(words.first, part.column("found").to_pylist()):
                    hits = first + exchange.unpack(found)
                    np.add.at(edges, np.maximum(hits - (window - block), first), 1)
                    np.add.at(edges, hits + 1, -1)
                covered = np.cumsum(edges) > 0
                at, hashes = words.windows(window)
                near = covered[at]
                yield from exchange.send(part.column("text_key").to_numpy(), words.first, at[near],
                                         hashes[near], buckets)
    return run


def _repeats(buckets: int):
    """Of one bucket, the windows that occur more than once."""
    def run(bucket: pa.Table) -> pa.Table:
        keys, positions, hashes = exchange.receive(bucket)
        _, group, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated = counts[group] > 1
        return exchange.answer(keys[repeated], positions[repeated], buckets)
    return run


def _cut(window: int, schema: pa.Schema):
    """Cut the words under repeated windows out of each text."""
    place = schema.get_field_index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(iter([batch.append_column("text", batch.column("document").field("text"))]), "text"):
                words = words_of(part.column("text"))
                raw = words.data.tobytes()
                kept, removed = part.column("text").to_pylist(), []
                for row, found in enumerate(part.column("found").to_pylist()):
                    first, last = words.first[row], words.first[row + 1]
                    if not found:
                        removed.append(0)
                        continue
                    edges = np.zeros(last - first + 2, dtype=np.int64)
                    starts = np.unique(exchange.unpack(found))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.minimum(starts + window, last - first), -1)
                    gone = np.cumsum(edges)[:last - first] > 0
                    removed.append(int(gone.sum()))
                    # a word goes with the white space after it
                    limits = np.append(words.starts[first:last], words.bounds[row + 1])
                    turns = np.flatnonzero(np.diff(gone, prepend=True, append=True))
                    pieces = [raw[words.bounds[row]:limits[0]]]
                    pieces += [raw[limits[a]:limits[b]] for a, b in turns.reshape(-1, 2)]
                    kept[row] = b"".join(pieces).decode()
                document = part.column("document")
                columns = [document.field(i) for i in range(len(schema) - 2)]
                columns[place] = pa.array(kept, schema.field(place).type)
                yield pa.RecordBatch.from_arrays(
                    [*(column.cast(field.type) for column, field in zip(columns, schema)),
                     pa.array(words.counts(), pa.int64()), pa.array(removed, pa.int64())], schema=schema)
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Remove every word covered by a ``window``-word passage that also occurs elsewhere.

    Returns the rows and columns of ``docs`` with the text cut, and two more columns,
    ``n_words`` and ``n_removed_words`` (a column of ``docs`` with such a name is replaced).  Every
    occurrence goes, the first one too; passages are judged on the texts as given, within one text as
    between two.  Words are runs of characters other than ASCII white space and must match
    exactly.  The white space between words that stay is kept.

    Null and empty texts, and texts without a repeat, come back unchanged; repeated rows are repeats of each
    other; an empty table gives an empty table.  ``docs`` is read more than once and must give the
    same rows each time: pass a stored table.

    Texts are told apart by a 64-bit hash of id and text, and windows by 64-bit hashes.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    buckets = exchange.bucket_count(spark)
    columns = [column for column in docs.columns if column not in ("n_words", "n_removed_words")]
    names = ["text" if column == text_column else f"column_{i}" for i, column in enumerate(columns)]
    inner = docs.select(*(F.col(f"`{column}`").alias(name) for column, name in zip(columns, names)))
    key = F.xxhash64(F.coalesce(F.col(names[columns.index(id_column)]).cast("string"), F.lit("-")), F.col("text"))
    keyed = inner.select(F.struct(*names).alias("document"), key.alias("text_key"))

    def gathered(found: DataFrame) -> DataFrame:
        return found.groupBy("home").applyInArrow(exchange.gather, exchange.GATHERED_SCHEMA)

    hits = (inner.select(key.alias("text_key"), "text").mapInArrow(_probes(window, buckets), exchange.ITEM_SCHEMA)
            .groupBy("bucket").applyInArrow(_anchor_hits(window, buckets), exchange.ANSWER_SCHEMA))
    repeats = (keyed.join(gathered(hits), "text_key")
               .mapInArrow(_extensions(window, buckets), exchange.ITEM_SCHEMA)
               .groupBy("bucket").applyInArrow(_repeats(buckets), exchange.ANSWER_SCHEMA))
    result = T.StructType([*(T.StructField(name, field.dataType) for name, field in zip(names, docs.select(*(f"`{c}`" for c in columns)).schema)),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed_words", T.LongType())])
    cut = (keyed.join(gathered(repeats), "text_key", "left")
           .mapInArrow(_cut(window, to_arrow_schema(result)), result))
    return cut.toDF(*columns, "n_words", "n_removed_words")
