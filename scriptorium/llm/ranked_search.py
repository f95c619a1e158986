"""Ranked lexical search: the best documents for every item of a query set, found exactly.

Only the items' terms matter, so each document is restricted to them: a vector of terms, the most frequent first, with
their frequencies in it.  The vectors of a task's documents form a prefix tree.  For every subtree the largest frequency
of each term and the smallest length measure bound the scores of all its documents.  Each item searches the tree depth
first, the most promising branch first, and leaves out branches that cannot reach its list of the best.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.tables import stored

#: Bytes of item texts that are searched in one pass over the documents; more items take more passes.
PASS_BYTES = 8 << 20
#: Entries of the vectors in one tree.
TREE_ENTRIES = 4 << 20
#: Subtrees of up to so many documents are scored without going deeper; more with many terms, to keep to so many bounds.
SMALL_SUBTREE = 64
TREE_CELLS = 32 << 20
#: Letters to lower case; every other ASCII character but digits and letters to a space.
_TERM_BYTES = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in range(256)).lower()


def terms(text: bytes, step: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, some ``step`` bytes at a time."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + step)
        end = end if end >= 0 else len(text)
        yield text[start:end].split()
        start = end


def _restrict(vocabulary: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, found, counts = [], [0], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
            for text in batch.column("text").cast(pa.binary()):
                length, known = 0, Counter()
                for part in terms(text.as_py() or b""):
                    length += len(part)
                    known.update(map(vocabulary.get, part))
                known.pop(None, None)
                lengths.append(length)
                ends.append(ends[-1] + len(known))
                found.append(np.fromiter(known.keys(), np.int32, len(known)))
                counts.append(np.fromiter(known.values(), np.int32, len(known)))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts)))], names=["doc_id", "length", "terms", "counts"])
    return run


def saturated(tf: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """A term's share of its weight, in millionths: more for more occurrences, less in longer documents."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * measure)


class Best:
    """The best documents found for one item so far."""

    def __init__(self, weights: dict[int, int], top: int):
        self.terms = np.array(sorted(weights), dtype=np.int64)
        self.weights = np.array([weights[term] for term in sorted(weights)], dtype=np.int64)
        self.top, self.entries = top, []

    def least(self) -> int:
        """The score that a document must reach to be listed."""
        return -self.entries[-1][0] if len(self.entries) == self.top else 1

    def add(self, score: int, doc_id) -> None:
        insort(self.entries, (-score, doc_id is None, doc_id))
        del self.entries[self.top:]


class DocumentTree:
    """A prefix tree over restricted documents, with bounds for every subtree.

    Documents are sorted by their vectors, so a subtree is a range of them.  Small branches beside each other share a leaf.
    """

    def __init__(self, ids: list, measures: np.ndarray, lengths: np.ndarray, ranks: np.ndarray, counts: np.ndarray, n_terms: int,
                 small: int = SMALL_SUBTREE):
        owner = np.repeat(np.arange(len(ids)), lengths)
        by_rank = np.lexsort((ranks, owner))
        starts = np.concatenate([[0], np.cumsum(lengths)])
        written = ranks[by_rank].astype(">u4").tobytes()
        keys = [written[4 * start:4 * end] for start, end in zip(starts[:-1].tolist(), starts[1:].tolist())]
        order = np.array(sorted(range(len(ids)), key=keys.__getitem__), dtype=np.int64)
        self.ids = [ids[place] for place in order.tolist()]
        self.measures, self.lengths = measures[order], lengths[order]
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        entries = by_rank[np.repeat(starts[order] - self.starts[:-1], self.lengths) + np.arange(self.starts[-1])]
        self.ranks, self.counts = ranks[entries].astype(np.int64), counts[entries].astype(np.int64)
        self.entry_measures = np.repeat(self.measures, self.lengths)
        self.weights = np.zeros(n_terms, np.int64)
        self._grow(max(small, 4 * len(ids) * n_terms // TREE_CELLS))

    def _grow(self, small: int) -> None:
        """Split the documents into subtrees, down to ``small`` ones, and take their bounds from below upwards."""
        self.ranges, self.children = [(0, len(self.ids))], [range(0)]
        for node, (low, high) in enumerate(self.ranges):  # grows meanwhile
            if high - low <= small:
                continue
            first, last = (self.ranks[self.starts[place]:self.starts[place + 1]] for place in (low, high - 1))
            length = min(len(first), len(last))
            apart = np.flatnonzero(first[:length] != last[:length])
            depth = int(apart[0]) if len(apart) else length
            if depth == len(last):  # all alike
                continue
            longer = low + int(np.count_nonzero(self.lengths[low:high] <= depth))
            branch = self.ranks[self.starts[longer:high] + depth]
            cuts = [low]
            ends = [*([longer] if longer > low else []), *(longer + 1 + np.flatnonzero(np.diff(branch))).tolist(), high]
            for end, next_end in zip(ends, ends[1:]):
                if next_end - cuts[-1] > small:
                    cuts.append(end)
            self.children[node] = range(len(self.ranges), len(self.ranges) + len(cuts))
            self.ranges += zip(cuts, [*cuts[1:], high])
            self.children += [range(0)] * len(cuts)
        self.most = np.zeros((len(self.ranges), len(self.weights)), np.int32)
        self.least_measure = np.zeros(len(self.ranges), np.int64)
        for node in reversed(range(len(self.ranges))):
            low, high = self.ranges[node]
            self.least_measure[node] = self.measures[low:high].min()
            if self.children[node]:
                children = self.children[node]
                self.most[children.start:children.stop].max(axis=0, out=self.most[node])
            else:
                span = slice(self.starts[low], self.starts[high])
                np.maximum.at(self.most[node], self.ranks[span], self.counts[span].astype(np.int32))

    def score(self, low: int, high: int, best: Best) -> None:
        """List those of the documents low to high that are good enough."""
        span = slice(self.starts[low], self.starts[high])
        shares = self.weights[self.ranks[span]]
        hits = np.flatnonzero(shares)
        shares[hits] *= saturated(self.counts[span][hits], self.entry_measures[span][hits])
        sums = np.concatenate([[0], np.cumsum(shares)])
        places = self.starts[low:high + 1] - self.starts[low]
        scores = sums[places[1:]] - sums[places[:-1]]
        for place in np.flatnonzero(scores >= best.least()).tolist():
            if scores[place] >= best.least():
                best.add(int(scores[place]), self.ids[low + place])

    def search(self, best: Best) -> None:
        """Bring the documents of this tree that belong there into the list of an item."""
        self.weights[best.terms] = best.weights
        open_subtrees = [(1 << 62, 0)]
        while open_subtrees:
            bound, node = open_subtrees.pop()
            if bound < best.least():
                continue
            children = self.children[node]
            if not children:
                self.score(*self.ranges[node], best)
                continue
            most = self.most[children.start:children.stop, best.terms].astype(np.int64)
            bounds = (best.weights * saturated(most, self.least_measure[children.start:children.stop, None])).sum(axis=1)
            for place in np.argsort(bounds, kind="stable").tolist():
                if bounds[place] >= best.least():
                    open_subtrees.append((int(bounds[place]), children[place]))
        self.weights[best.terms] = 0


def _search(items: list[dict[int, int]], rank_of: np.ndarray, n_docs: int, n_words: int, top: int, small: int):
    def tree(batches: list[pa.RecordBatch]) -> DocumentTree:
        table = pa.Table.from_batches(batches).combine_chunks()
        measures = np.array([25 + 75 * length * n_docs // n_words for length in table["length"].to_pylist()], dtype=np.int64)
        terms_, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
        lengths = np.diff(terms_.offsets.to_numpy()).astype(np.int64)
        return DocumentTree(table["doc_id"].to_pylist(), measures, lengths, rank_of[terms_.flatten().to_numpy()],
                            counts.flatten().to_numpy(), len(rank_of), small)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [Best(weights, top) for weights in items]
        held, entries, id_type = [], 0, pa.null()

        def search_held() -> None:
            documents = tree(held)
            for best in lists:
                if len(best.terms):
                    documents.search(best)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            if batch.num_rows:
                held.append(batch)
                entries += len(batch.column("terms").flatten())
            if entries > TREE_ENTRIES:
                search_held()
                held, entries = [], 0
        if not held and not any(best.entries for best in lists):
            return
        if held:
            search_held()
        rows = [(item, doc_id, -score) for item, best in enumerate(lists) for score, _, doc_id in best.entries]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], id_type), pa.array(columns[2], pa.int64())],
                                         names=["item", "doc_id", "score"])
    return run


def _search_pass(docs: DataFrame, items: list, top: int) -> DataFrame | None:
    spark = docs.sparkSession
    wanted = [Counter(term for part in terms((text or "").encode()) for term in part) for _, text in items]
    vocabulary = {term: place for place, term in enumerate(sorted(set().union(*wanted)))}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    vectors = stored(spark, docs.mapInArrow(_restrict(vocabulary), f"doc_id {id_type}, length long, terms array<int>, counts array<int>"),
                     "restricted_documents")
    n_docs, n_words = vectors.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    if not n_words or not vocabulary:
        return None
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the items
        frequency[term] = n
    rank_of = np.empty(len(vocabulary), np.int64)
    rank_of[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
    weight = [floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in frequency.tolist()]
    weights = [{int(rank_of[vocabulary[term]]): n * weight[vocabulary[term]] for term, n in counts.items() if weight[vocabulary[term]]}
               for counts in wanted]
    found = vectors.mapInArrow(_search(weights, rank_of, n_docs, n_words, top, SMALL_SUBTREE), f"item int, doc_id {id_type}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(place, name) for place, (name, _) in enumerate(items)], "item int, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def search_items(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``top`` documents for every item, by the terms they share.

    Terms are runs of letters and digits; only A-Z are lower-cased, and every character outside ASCII counts as a
    letter.  A rarer term weighs more, further occurrences and longer documents less.  The item's repeated terms count
    each.  Returns ``item_id, rank`` (from 1), ``doc_id`` and ``score`` for documents with a score above 0; equal scores
    rank by id, null last.

    Null and empty texts match nothing; an item without terms has no rows.  Repeated rows of ``docs`` and ``items``
    are ranked each.  Texts are read whole, however long.  An empty table on either side gives an empty table.  Other
    columns play no part.  Items are read in passes of ``PASS_BYTES``, each over all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    items = items.select(F.col(f"`{item_column}`").cast("long").alias("item_id"), F.col(f"`{item_text_column}`").alias("text"))
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    found = None
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        ranked = _search_pass(docs, part.collect(), top)
        if ranked is not None:
            found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        id_type = docs.schema["doc_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id long, rank int, doc_id {id_type}, score long")
    return found
