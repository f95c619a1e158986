"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.tables import join_groups, stored

_EDGES = "node long, other long"


def local_forest(nodes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join each node of some edges to the smallest node it reaches by them: at most one edge a node."""
    names, ends = np.unique(np.concatenate([nodes, others]), return_inverse=True)
    left, right = ends[:len(nodes)], ends[len(nodes):]
    label = np.arange(len(names))
    while True:
        lower = label.copy()
        np.minimum.at(lower, left, label[right])
        np.minimum.at(lower, right, label[left])
        np.minimum.at(lower, label, lower.copy())
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = np.flatnonzero(label != np.arange(len(names)))
    return names[moved], names[label[moved]]


def thinned(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same components, where many of them join the same nodes."""
    return edges.toDF("node", "other").mapInArrow(_thin, _EDGES)


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by a forest with the same components."""
    for batch in batches:
        if len(batch):
            node, other = local_forest(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(other, pa.int64())], names=["node", "other"])


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two long columns): the smallest node reachable.

    Each round hangs every node's larger neighbours on its smallest neighbour, then its
    smaller ones too, until only stars are left.  The number of rounds grows with the logarithm of
    the graph's size.  Rounds are stored, and hubs with very many neighbours are dealt over many tasks.
    """
    spark = edges.sparkSession
    current = stored(spark, edges.toDF("node", "other").filter("node <> other").distinct(), "components")
    before = None
    while (now := _fingerprint(current)) != before:
        before = now
        both = stored(spark, current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other"))), "components")
        least = [F.least(F.min("other"), F.min("node")).alias("least")]
        larger = (join_groups(both, ["node"], least, F.col("other")).filter("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        down = stored(spark, larger, "components")
        # every row now leads from a node to a smaller one; all of a node's smaller ones meet at the least
        smaller = join_groups(down, ["node"], [F.min("other").alias("least")], F.col("other"))
        current = stored(spark, smaller.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("edge"))
            .select("edge.*").filter("node <> other").distinct(), "components")
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return current.select("node", F.col("other").alias("component")).unionByName(roots)
