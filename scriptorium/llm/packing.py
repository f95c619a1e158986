"""Packing tokenised documents into training sequences of equal compute cost.

A sequence's cost is its tokens plus, for attention, the square of each document piece in it.
Documents are dealt into small groups.  In a group, whole sequences are cut off long documents first; what
remains is placed in descending order, each piece into the cheapest sequence that still has room for it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.tables import row_key

#: Text bytes packed together; each group leaves at most one sequence short.
GROUP_BYTES = 1 << 21
#: Pieces of text whose ids a worker remembers; all are forgotten when there are more.
REMEMBERED_PIECES = 800_000


class WordEncoder:
    """A tokenizer that lower-cases text, drops white space and encodes each word, digit or run of signs alone."""

    #: Lower-case letters of the characters up to U+017F, for which splitting and lower-casing need no tokenizer.
    LETTERS = "a-zªµºß-öø-ſ"
    PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9²³¹¼½¾]|[^\t-\r \x85\xa0{LETTERS}0-9²³¹¼½¾]+")
    OTHER = re.compile("[^\0-ſ]")
    WORD = re.compile(r"[^\t-\r ]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 65536 else np.uint32
        self.remembered: dict[str, bytes] = {}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # byte-level vocabularies write other bytes from U+0100 on
        others = [byte for byte in range(256) if byte not in printable]
        self.written = {byte: 256 + place for place, byte in enumerate(others)}

    def _ids(self, piece: str) -> bytes:
        if self.OTHER.search(piece):
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            ids = [token.id for token in self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.written))]
        return np.array(ids, dtype=self.type).tobytes()

    def _pieces(self, text: str) -> list[str]:
        if not self.OTHER.search(text):
            return self.PIECE.findall(text.lower())
        pieces = []
        for word in self.WORD.findall(text):  # words with further characters are left to the tokenizer whole
            pieces += [word] if self.OTHER.search(word) else self.PIECE.findall(word.lower())
        return pieces

    def encode(self, text: str) -> bytes:
        """All token ids of a text, as numbers of ``type``."""
        pieces = self._pieces(text)
        encoded = list(map(self.remembered.get, pieces))
        if None in encoded:
            if len(self.remembered) > REMEMBERED_PIECES:
                self.remembered.clear()
            for place, ids in enumerate(encoded):
                if ids is None:
                    piece = pieces[place]
                    encoded[place] = self.remembered.get(piece) or self.remembered.setdefault(piece, self._ids(piece))
        return b"".join(encoded)


@lru_cache(maxsize=1)
def _encoder(file: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(file))


def place_pieces(sizes: list[int], capacity: int, attention: float) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given sizes: pieces as (document, start, length, sequence, offset)."""
    pieces, rests, sequences = [], [], 0
    for document, size in enumerate(sizes):
        for start in range(0, size - capacity + 1, capacity):
            pieces.append((document, start, capacity, sequences, 0))
            sequences += 1
        if size % capacity:
            rests.append((size % capacity, document))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))
    opened = -(-sum(size for size, _ in rests) // capacity)
    open_sequences = [(0.0, sequences + place) for place in range(opened)]
    heapify(open_sequences)
    filled = dict.fromkeys(range(sequences, sequences + opened), 0)

    def put(document: int, start: int, length: int, cost: float, sequence: int) -> None:
        pieces.append((document, start, length, sequence, filled[sequence]))
        filled[sequence] += length
        if filled[sequence] < capacity:
            heappush(open_sequences, (cost + length + attention * length * length, sequence))

    for size, document in rests:
        start, passed = sizes[document] - size, []
        while open_sequences:
            cost, sequence = heappop(open_sequences)
            if capacity - filled[sequence] >= size:
                put(document, start, size, cost, sequence)
                size = 0
                break
            passed.append((cost, sequence))
        if size:  # it fits nowhere whole: cut it over the emptiest
            passed.sort(key=lambda entry: (filled[entry[1]], entry))
            while size:
                cost, sequence = passed.pop(0)
                length = min(size, capacity - filled[sequence])
                put(document, start, length, cost, sequence)
                start, size = start + length, size - length
        for entry in passed:
            heappush(open_sequences, entry)
    return pieces


def _tokenise(file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        end = np.array([end_id], dtype=encoder.type).tobytes()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start in range(0, len(texts), 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(text or "") + end for text in texts[start:start + 256]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("pack"), pa.array(ids, pa.binary()),
                                                  pa.array([encoder.type().itemsize] * len(ids), pa.int32())],
                                                 names=["doc_id", "pack", "ids", "width"])
    return run


def _pack(capacity: int, attention: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        width = group["width"][0].as_py()
        ids = [np.frombuffer(row, dtype=f"<u{width}") for row in group["ids"].to_pylist()]
        pieces = place_pieces([len(row) for row in ids], capacity, attention)
        document, start, length, sequence, offset = (np.array(column, dtype=np.int64) for column in zip(*pieces))
        cut = [ids[row][first:first + size].astype("<u4").tobytes() for row, first, size, _, _ in pieces]
        return pa.table({"doc_id": group["doc_id"].take(pa.array(document)), "start": start, "length": length,
                         "doc_tokens": np.array([len(row) for row in ids], dtype=np.int64)[document],
                         "sequence_id": (group["pack"][0].as_py() << 32) + sequence, "offset": offset, "ids": pa.array(cut, pa.binary())})
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048,
                   attention: float = 1 / 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``capacity`` tokens.

    ``tokenizer_file`` is a path on the driver to a tokenizer that drops white space; Spark sends the file to
    every executor.  Each document ends with ``end_id``.  ``attention`` weighs a squared piece length against a token.

    Returns one row per piece: ``doc_id, start`` (tokens of the document before it), ``length,
    doc_tokens, sequence_id, offset`` (place in the sequence) and ``ids`` (binary, little-endian unsigned 32-bit).
    Each token is in exactly one piece.  Null and empty texts are packed as their end token; repeated rows
    are packed each; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]
    total = docs.agg(F.sum(F.octet_length(f"`{text_column}`"))).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    chosen = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"),
                         F.pmod(row_key(id_column, text_column), F.lit(groups)).alias("pack"))
    tokenised = chosen.mapInArrow(_tokenise(name, end_id), T.StructType([
        chosen.schema["doc_id"], T.StructField("pack", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("width", T.IntegerType())]))
    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    return tokenised.groupBy("pack").applyInArrow(_pack(capacity, attention), T.StructType([
        chosen.schema["doc_id"], *(T.StructField(column, T.LongType()) for column in numbers), T.StructField("ids", T.BinaryType())]))
