"""Linking documents whose sets of word shingles have a high Jaccard similarity, without missing a pair.

Put the shingles of every set in one global order.  Two similar sets then share shingles near the
front: with prefixes of ``size - needed + slack`` shingles they share ``slack`` of them at least.  That holds
for any order, so a pair must pass under each of several, and only pairs that do are verified.

1. Every distinct set sends its prefixes to hash buckets, which tell how many sets share each
   shingle.  A set with too few shared shingles in any prefix has no partner and goes.
2. Of the shared shingles of a prefix, all but ``slack - 1`` are enough to meet a partner; the rarest are taken.
   Sets joined by them, directly or through others, form blocks.
3. Blocks are dealt into tiles of bounded size.  In a tile, pairs that share a rare shingle in every
   order are compared in full, unless they are known to be connected already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm import exchange
from scriptorium.llm.components import connected_components, local_forest, thinned
from scriptorium.llm.tables import join_groups, row_key, stored
from scriptorium.llm.wordhash import mix, slices, words_of

ORDERS = 2
#: Sets and shingles in one part of a tile; a tile has two parts.
TILE_SETS, TILE_SHINGLES = 1000, 1_000_000
_SEEDS = np.array([0x5851F42D4C957F2D, 0x14057B7EF767814F], dtype=np.uint64)


def needed(size, percent: int):
    """Shingles that a set of ``size`` must share with any similar set."""
    return -(-percent * size // 100)


def slack(size, percent: int):
    """Shared shingles asked for in a prefix, from sets of this size up."""
    return np.maximum(1, (100 - percent) * size // 100)


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, ascending, and where each text's begin.

    ASCII letters count as lower case.  A text with fewer words is one shingle as a whole.
    """
    words = words_of(texts, fold_case=True)
    at, hashes = words.windows(words_each)
    counts = words.counts()
    text = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((counts > 0) & (counts < words_each))
    text = np.concatenate([text, short])
    hashes = np.concatenate([hashes, words.ranges(words.first[short], words.first[short + 1])])
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.uint16 if len(counts) < 65536 else np.int64), kind="stable")]
    text, hashes = text[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    text, hashes = text[new], hashes[new]
    return hashes, np.searchsorted(text, np.arange(len(counts) + 1))


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key per set: equal sets have equal keys."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ _SEEDS[0]))])
    return mix((sums[first[1:]] - sums[first[:-1]]) ^ np.diff(first).astype(np.uint64)).view(np.int64)


def _turned(hashes: np.ndarray, order: int) -> np.ndarray:
    """The same hashes in another order: their halves change places."""
    return hashes if order == 0 else hashes << np.uint64(32) | hashes >> np.uint64(32)


def _describe(words_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first = shingle_sets(batch.column("text"), words_each)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(set_keys(hashes, first)),
                                              pa.array(np.diff(first))], names=["doc_id", "row_key", "set_key", "n_shingles"])
    return run


def _prefixes(words_each: int, percent: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", exchange.slice_bytes(buckets)):
            hashes, first = shingle_sets(batch.column("text"), words_each)
            keys, sizes = set_keys(hashes, first), np.diff(first)
            once = np.zeros(len(keys), dtype=bool)
            once[np.unique(keys, return_index=True)[1]] = True
            text = np.repeat(np.arange(len(keys)), sizes)
            length = np.where(once, sizes - needed(sizes, percent) + slack(sizes, percent), 0)
            for order in range(ORDERS):
                turned = _turned(hashes, order)
                if order:
                    ranked = np.argsort(turned)
                    turned = turned[ranked[np.argsort(text[ranked].astype(np.uint16 if len(keys) < 65536 else np.int64), kind="stable")]]
                at = np.flatnonzero(np.arange(len(hashes)) - first[text] < length[text])
                yield from exchange.send(keys, first, at, turned[at], buckets, offset=order * buckets)
    return run


def _shared(buckets: int):
    """Of one bucket, the shingles that two or more different sets have, with their number."""
    def run(bucket: pa.Table) -> pa.Table:
        order = bucket["bucket"][0].as_py() // buckets
        keys, _, hashes = exchange.receive(bucket)
        ranked = np.lexsort((keys, hashes))
        keys, hashes = keys[ranked], hashes[ranked]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1])
        keys, hashes = keys[new], hashes[new]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        sets = np.repeat(np.diff(np.append(starts, len(hashes))), np.diff(np.append(starts, len(hashes))))
        common = sets > 1
        return pa.table({"set_key": keys[common], "ordering": pa.array(np.full(int(common.sum()), order, np.int32)),
                         "n_sets": sets[common].astype(np.int32), "shingle": hashes[common].view(np.int64)})
    return run


def _sharing(sets: np.ndarray, shingles: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` sets have one of the given shingles in common."""
    share = np.zeros((count, count), dtype=bool)
    order = np.argsort(shingles, kind="stable")
    for members in np.split(sets[order], np.flatnonzero(np.diff(shingles[order])) + 1):
        if len(members) > 1:
            share[np.ix_(members, members)] = True
    return share


def _verify(words_each: int, percent: int):
    """Links between the sets of one tile, as a forest."""
    def run(tile: pa.Table) -> pa.Table:
        hashes, first = shingle_sets(tile["text"].combine_chunks(), words_each)
        keys = set_keys(hashes, first)
        chosen = np.unique(keys, return_index=True)[1]
        chosen = chosen[keys[chosen] == tile["set_key"].to_numpy()[chosen]]
        sizes = np.diff(first)[chosen]
        candidates = np.triu(np.ones((len(chosen), len(chosen)), dtype=bool), 1)
        for order in range(ORDERS):
            rare = [np.array(row, dtype=np.int64) for row in tile[f"rare_{order}"].take(pa.array(chosen)).to_pylist()]
            candidates &= _sharing(np.repeat(np.arange(len(rare)), [len(row) for row in rare]), np.concatenate([*rare, np.zeros(0, np.int64)]), len(rare))
        parts = [hashes[first[row]:first[row + 1]] for row in chosen]
        _, numbers = np.unique(np.concatenate([*parts, np.zeros(0, np.uint64)]), return_inverse=True)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(len(numbers) + 1, dtype=bool)
        label = np.arange(len(chosen))
        for row in np.flatnonzero(candidates.any(axis=1)):
            close = 100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(sizes, sizes[row])
            others = np.flatnonzero(candidates[row] & close & (label != label[row]))
            if not len(others):
                continue
            own = numbers[begins[row]:begins[row + 1]]
            marked[own] = True
            lengths = sizes[others]
            offsets = np.cumsum(lengths) - lengths
            places = np.arange(lengths.sum()) + np.repeat(begins[others] - offsets, lengths)
            both = np.add.reduceat(marked[numbers[places]].astype(np.int64), offsets)
            marked[own] = False
            linked = others[100 * both >= percent * (lengths + sizes[row] - both)]
            if len(linked):
                label[np.isin(label, label[linked])] = label[row]
        names = keys[chosen]
        node, other = local_forest(names, names[label])
        return pa.table({"node": pa.array(node, pa.int64()), "other": pa.array(other, pa.int64())})
    return run


def similar_documents(docs: DataFrame, words_each: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of ``percent`` hundredths or more.

    A document's set holds its distinct shingles of ``words_each`` words, ASCII letters in lower
    case; a shorter text is one shingle.  Returns one row per input row: ``doc_id, row_key, n_shingles,
    component_id`` (the smallest id in the group, its own for a document alone) and ``component_key`` (the
    ``row_key`` of one row with that id).  Null and empty texts have no shingles and stay alone; repeated rows are in
    one group; other columns play no part; an empty table gives an empty table.  ``docs`` is read several times.

    Sets and shingles are told apart by 64-bit hashes.  No pair, group or bucket is cut short.
    """
    spark = docs.sparkSession
    buckets = exchange.bucket_count(spark)
    text = docs.select(row_key(id_column, text_column).alias("row_key"), F.col(f"`{text_column}`").alias("text"))
    named = docs.select(F.col(f"`{id_column}`").alias("doc_id"), row_key(id_column, text_column).alias("row_key"),
                        F.col(f"`{text_column}`").alias("text"))
    rows = stored(spark, named.mapInArrow(_describe(words_each), T.StructType([
        named.schema["doc_id"], *(T.StructField(name, T.LongType()) for name in ("row_key", "set_key", "n_shingles"))])), "shingle_sets")

    shared = (text.mapInArrow(_prefixes(words_each, percent, buckets), exchange.ITEM_SCHEMA)
              .groupBy("bucket").applyInArrow(_shared(buckets), "set_key long, ordering int, n_sets int, shingle long"))
    entry = F.struct("n_sets", "shingle")
    listed = shared.groupBy("set_key").agg(*(F.sort_array(F.collect_list(F.when(F.col("ordering") == order, entry))).alias(f"shared_{order}")
                                             for order in range(ORDERS)))
    sets = rows.filter("n_shingles > 0").groupBy("set_key").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"))
    least = F.ceil(F.col("n_shingles") * percent / 100)
    asked = F.greatest(F.lit(1), F.floor((100 - percent) * least / 100)).cast("int")
    able = stored(spark, listed.join(sets, "set_key").withColumn("asked", asked)
                  .filter(" and ".join(f"size(shared_{order}) >= asked" for order in range(ORDERS)))
                  .select("set_key", "row_key", "n_shingles", *(
                      F.slice(f"shared_{order}.shingle", F.lit(1), F.size(f"shared_{order}") - F.col("asked") + 1).alias(f"rare_{order}")
                      for order in range(ORDERS))), "similar_candidates")

    # sets and shingles as one graph: a block is what rare shingles hold together
    holds = able.select("set_key", F.explode("rare_0").alias("shingle")).select("set_key", F.xxhash64("shingle", F.lit("shingle")))
    blocks = connected_components(thinned(holds)).withColumnsRenamed({"node": "set_key", "component": "block"})
    placed = stored(spark, able.join(blocks, "set_key").withColumn("band", F.floor(F.log("n_shingles") / -np.log(percent / 100)).cast("int")), "similar_blocks")
    # similar sets lie in the same band of sizes or in neighbouring ones
    banded = stored(spark, placed.select("set_key", "block", "n_shingles", F.explode(F.array("band", F.col("band") + 1)).alias("band")), "similar_bands")
    parts = F.greatest(F.ceil(F.count("*") / TILE_SETS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("parts")
    crowded = join_groups(banded, ["block", "band"], [parts, F.count("*").alias("members")], F.col("set_key")).filter("members > 1")
    own = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    tiles = (crowded.withColumn("own", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("set_key", "block", "band", F.least("own", "part").alias("low"), F.greatest("own", "part").alias("high")))
    readable = text.join(placed.select("row_key", "set_key", *(f"rare_{order}" for order in range(ORDERS))), "row_key").dropDuplicates(["row_key"])
    links = (tiles.join(readable, "set_key").select("block", "band", "low", "high", "set_key", "text", *(f"rare_{order}" for order in range(ORDERS)))
             .groupBy("block", "band", "low", "high").applyInArrow(_verify(words_each, percent), "node long, other long"))

    groups = connected_components(links).withColumnsRenamed({"node": "set_key", "component": "group"})
    grouped = stored(spark, rows.join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key")), "similar_groups")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("least")
    alone = F.col("n_shingles") == 0
    return join_groups(grouped, ["group"], [least], F.col("row_key")).select(
        "doc_id", "row_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        F.when(alone, F.col("row_key")).otherwise(F.col("least.row_key")).alias("component_key"))
