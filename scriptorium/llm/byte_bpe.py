"""Byte-level BPE encoding and decoding by a rank file.

Merges wait in one bucket per merge rank.  A bitmap in two levels marks the filled buckets, so the
next merge is a find-first-set away however long the piece is; its entries are positions in a linked
list of tokens, and entries that an earlier merge has overtaken are skipped.  A piece of n bytes
takes on the order of n steps, where scanning for the lowest rank again and again takes n squared.

The many short pieces of a batch share one list and one queue: a bucket then holds the merges of a
rank in all of them, which are done at once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How a text is split into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces that a worker remembers; all are forgotten when it is full.
REMEMBERED_PIECES = 600_000
#: Longer pieces (in characters) are encoded one by one and not remembered.
SHORT_PIECE = 64
#: Characters of text whose new pieces are encoded together.
BATCH_CHARACTERS = 1 << 21


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token, white space, rank per line)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class RankQueue:
    """Entries by merge rank; a bitmap in two levels finds the lowest rank that has any."""

    def __init__(self) -> None:
        self.buckets: dict[int, list] = {}
        self.leaves: dict[int, int] = {}  # bit i of leaf j: bucket 256 * j + i is filled
        self.top = 0                      # bit j: leaf j has a bit set

    def push(self, rank: int, entry) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], entry)
        else:
            self.fill(rank, [entry])

    def fill(self, rank: int, entries: list) -> None:
        """Give an empty bucket its entries, in order."""
        self.buckets[rank] = entries
        leaf = rank >> 8
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 255)
        self.top |= 1 << leaf

    def lowest(self) -> int:
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        return leaf << 8 | (bits & -bits).bit_length() - 1

    def take(self, rank: int) -> list:
        """Empty a bucket."""
        leaf = rank >> 8
        self.leaves[leaf] ^= 1 << (rank & 255)
        if not self.leaves[leaf]:
            self.top ^= 1 << leaf
        return self.buckets.pop(rank)


class ByteBpe:
    """Encoder and decoder for one rank table and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.remembered: dict[str, bytes] = {}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], dtype=np.int64)
        # every two tokens that together are one, as a sorted number, and the rank of that one
        self.none = max(ranks.values()) + 1
        pairs = sorted((ranks[token[:cut]] * (self.none + 1) + ranks[token[cut:]], rank) for token, rank in ranks.items()
                       for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
        self.pairs, self.pair_ranks = np.array([*pairs, (1 << 62, -1)], dtype=np.int64).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of tokens; -1 for those that don't merge."""
        pair = left * (self.none + 1) + right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.pair_ranks[place], -1)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece of any length."""
        ranks, size, queue = self.ranks, len(piece), RankQueue()
        if piece in ranks:
            return [ranks[piece]]
        following = list(range(1, size + 1))     # start of the next token
        before = list(range(-1, size - 1))       # start of the token before

        def offer(start: int, end: int) -> None:
            rank = ranks.get(piece[start:end])
            if rank is not None:
                queue.push(rank, (start, end))

        for start in range(size - 1):
            offer(start, start + 2)
        while queue.top:
            rank = queue.lowest()
            start, end = heappop(queue.buckets[rank])
            if not queue.buckets[rank]:
                queue.take(rank)
            middle = following[start]
            if middle < 0 or middle >= size or following[middle] != end:
                continue  # one of the two tokens has been merged since
            following[start], following[middle] = end, -1
            if end < size:
                before[end] = start
                offer(start, following[end])
            if before[start] >= 0:
                offer(before[start], end)
        ids, start = [], 0
        while start < size:
            ids.append(ranks[piece[start:following[start]]])
            start = following[start]
        return ids

    def merge_together(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (little-endian unsigned 32-bit) of many short, non-empty pieces."""
        if not pieces:
            return []
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes, size, queue = np.array([len(piece) for piece in pieces]), len(data), RankQueue()
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(pieces)), sizes)
        # One entry per byte and a last one that stands for "no token"; only starts of tokens count.
        token = np.append(self.byte_ids[data], self.none)
        following, before = np.arange(1, size + 2), np.arange(-1, size)
        following[ends - 1], before[ends - sizes] = size, size
        rank_at = np.append(self._rank(token[:-1], token[following[:-1]]), -1)  # of a token and the next
        waiting = np.flatnonzero(rank_at >= 0)
        waiting = waiting[np.argsort(rank_at[waiting], kind="stable")]
        ranks, starts = np.unique(rank_at[waiting], return_index=True)
        for rank, entries in zip(ranks.tolist(), np.split(waiting, starts[1:])):
            queue.fill(rank, entries.tolist())
        while queue.top:
            rank = queue.lowest()
            left = np.array(queue.take(rank))
            left = np.unique(left[rank_at[left] == rank])  # others have been overtaken
            if not len(left):
                continue
            # a merge can bring up a lower rank in its piece, so each piece does its first one only
            first = np.append(True, owner[left[1:]] != owner[left[:-1]])
            if not first.all():
                queue.fill(rank, left[~first].tolist())
                left = left[first]
            right = following[left]
            after = following[right]
            following[left], before[after], token[left] = after, left, rank
            token[right] = rank_at[right] = -1
            changed = np.concatenate([left, before[left]])
            found = self._rank(token[changed], np.concatenate([token[after], token[left]]))
            found[changed == size] = -1
            rank_at[changed] = found
            merging = found >= 0
            for new, place in zip(found[merging].tolist(), changed[merging].tolist()):
                queue.push(new, place)
        alive = token[:-1] >= 0
        ids = token[:-1][alive].astype("<u4").tobytes()
        stops = (4 * np.cumsum(alive)[ends - 1]).tolist()
        return [ids[start:stop] for start, stop in zip([0, *stops], stops)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts as little-endian unsigned 32-bit integers."""
        encoded, missing = [], []
        for text in texts:
            pieces = self.split(text)
            known = list(map(self.remembered.get, pieces))
            if None in known:
                missing += [piece for piece, ids in zip(pieces, known) if ids is None]
            encoded.append(known)
        new = dict.fromkeys(missing)
        short = [piece for piece in new if len(piece) <= SHORT_PIECE]
        made = dict(zip(short, self.merge_together([piece.encode() for piece in short])))
        if len(self.remembered) + len(made) > REMEMBERED_PIECES:
            self.remembered.clear()
        self.remembered.update(made)
        for piece in new:
            if piece not in made:
                made[piece] = np.array(self.merge(piece.encode()), dtype="<u4").tobytes()
        fill = map(made.__getitem__, missing)
        return [b"".join([next(fill) if ids is None else ids for ids in known] if None in known else known)
                for known in encoded]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(file: str, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(SparkFiles.get(file)), pattern)


def _batches(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into runs of about ``most`` bytes."""
    start, total = 0, 0
    for row, size in enumerate(sizes):
        total += size
        if total >= most:
            yield slice(start, row + 1)
            start, total = row + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))


def encode_texts(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text: ``doc_id, ids`` (binary, little-endian unsigned 32-bit).

    ``rank_file`` is a path on the driver; Spark sends the file to every executor.  Null and empty
    texts give no ids, repeated rows one row each, an empty table an empty table.  No string is special.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rstrip("/").rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, pattern)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for rows in _batches(np.array([len(text or "") for text in texts]), BATCH_CHARACTERS):
                ids = pa.array(encoder.encode([text or "" for text in texts[rows]]), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], ids], names=["doc_id", "ids"])

    chosen = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    return chosen.mapInArrow(run, T.StructType([chosen.schema["doc_id"], T.StructField("ids", T.BinaryType())]))


def decode_ids(encoded: DataFrame, rank_file: str, ids_column: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add column ``decoded`` (binary): the bytes of every row's ids (null: null)."""
    encoded.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rstrip("/").rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, pattern)
        for batch in batches:
            ids = batch.column(ids_column).to_pylist()
            for rows in _batches(np.array([len(row or b"") for row in ids]), 1 << 24):
                part = batch.slice(rows.start, rows.stop - rows.start)
                decoded = pa.array([None if row is None else encoder.decode(row) for row in ids[rows]], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())]))
