"""Merkle manifests: one digest for a whole dataset, and a proof of membership for every document.

Every group of documents (such as a source) is a tree whose leaves are document digests in the order of
their ids; the groups' roots are the leaves of a last tree.  Leaves are never sorted to find their places.
Each group's ids are a bitmap instead, stored as its non-empty 64-bit words.  A directory holds the number
of rows before each word, so an id's place is that number plus the bits set below its own.  Nodes then go
into arrays by place, and each array is folded into one node some levels higher.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.tables import stored

#: Nodes that one parent joins.
RUN = 3
#: Bits of a bitmap word's number that each upper level of the directory leaves to the level below.
DIRECTORY = (20, 19)


def framed(value: Column) -> Column:
    """A value with its length in bytes before it, or ``-`` for null: no two lists of values read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """The digest of a document's values, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*map(framed, values)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; it is the manifest's root only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda digest, run: F.sha2(
        F.array_join(F.transform(run, lambda node: F.when(node == "", digest).otherwise(node)), ""), 256))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on a path."""
    return F.sha2(F.array_join(F.flatten(path), ""), 256)


def _directory(counts: DataFrame, groups: list[str], widths: tuple[int, ...] = DIRECTORY) -> DataFrame:
    """Add ``before``, the rows in earlier nodes of a group, and ``total``, all its rows, to (groups, node, rows).

    Counts are summed within parents of at most 2 ** width nodes, so no window holds more of them.
    """
    if not widths:
        whole = Window.partitionBy(*groups)
        earlier = whole.orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumns({"before": F.coalesce(F.sum("rows").over(earlier), F.lit(0)), "total": F.sum("rows").over(whole)})
    counts = counts.withColumn("parent", F.shiftright("node", widths[0]))
    parents = counts.groupBy(*groups, F.col("parent").alias("node")).agg(F.sum("rows").alias("rows"))
    above = _directory(parents, groups, widths[1:]).select(*groups, F.col("node").alias("parent"), F.col("before").alias("base"), "total")
    earlier = Window.partitionBy(*groups, "parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("inside", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(above, [*groups, "parent"])
            .withColumn("before", F.col("base") + F.col("inside")).drop("parent", "base", "inside"))


def _ranked(rows: DataFrame, groups: list[str], key: str) -> DataFrame:
    """Add ``before``, the rows of a group with a smaller ``key``, ``same``, those with an equal one, and ``total``."""
    node, bit = F.shiftright(key, 6), F.col(key).bitwiseAND(F.lit(63)).cast("int")
    words = (rows.groupBy(*groups, key).agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*groups, node.alias("node")).agg(
                 F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"), F.sum("n").alias("rows"),
                 F.collect_list(F.when(F.col("n") > 1, F.struct(bit.alias("bit"), (F.col("n") - 1).alias("more")))).alias("repeated")))
    words = _directory(stored(rows.sparkSession, words, "manifest_bitmaps"), groups)

    def more(which) -> Column:
        return F.aggregate(F.filter("repeated", which), F.lit(0).cast("long"), lambda total, entry: total + entry["more"])

    set_up_to = F.bit_count(F.call_function("shiftleft", F.col("bits"), 63 - bit))
    return rows.withColumn("node", node).join(words, [*groups, "node"]).select(
        *rows.columns, "total", (F.col("before") + set_up_to - 1 + more(lambda entry: entry["bit"] < bit)).alias("before"),
        (more(lambda entry: entry["bit"] == bit) + 1).alias("same"))


def _placed(leaves: DataFrame) -> DataFrame:
    """Give leaves (tree, id, leaf, ...) their ``position`` and their tree's ``total``; of equal ids, the smaller leaf is first."""
    spark = leaves.sparkSession
    rest = stored(spark, leaves.withColumns({
        "_id": F.coalesce(F.col("id"), F.lit(-1 << 63)), "_leaf": F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long"),
        "_row": F.monotonically_increasing_id(), "position": F.lit(0).cast("long")}), "manifest_leaves")
    placed, groups = [], ["tree"]
    for key in ("_id", "_leaf", "_row"):
        ranked = _ranked(rest.drop("total"), groups, key).withColumn("position", F.col("position") + F.col("before"))
        if placed:  # the rows of one id or one leaf only, not of the tree
            totals = placed[0].groupBy("tree").agg(F.max("total").alias("total"))
            ranked = ranked.drop("total").join(totals, "tree")
        ranked = stored(spark, ranked.drop("before"), "manifest_places")
        placed.append(ranked)
        rest = ranked.filter("same > 1").drop("same")
        groups.append(key)
        if rest.isEmpty():
            break
    result = placed[-1].filter("same = 1")
    for earlier in placed[:-1]:
        result = result.unionByName(earlier.filter("same = 1"))
    return result.drop("same", "_id", "_leaf", "_row")


def _digest(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def _levels(nodes: pa.Table, height: int) -> list[list[list[str]]]:
    """The runs of every level that the nodes of one array are folded through; the last level is the top node alone."""
    slots = [""] * nodes.num_rows
    for position, digest in zip(nodes["position"].to_pylist(), nodes["digest"].to_pylist()):
        slots[position % RUN ** height] = digest
    levels, width = [], nodes["total"][0].as_py()
    while width > 1 and len(levels) < height:
        runs = [slots[start:start + RUN] for start in range(0, len(slots), RUN)]
        levels.append(runs)
        slots, width = list(map(_digest, runs)), -(-width // RUN)
    return [*levels, [slots]]


def _fold(height: int):
    def run(nodes: pa.Table) -> pa.Table:
        total = nodes["total"][0].as_py()
        return pa.table({"tree": nodes["tree"][:1], "position": [nodes["position"][0].as_py() // RUN ** height],
                         "total": [-(-total // RUN ** height)], "digest": _levels(nodes, height)[-1][0]})
    return run


def _prove(height: int):
    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        *levels, _ = _levels(nodes, height)
        further, paths = above["path"][0].as_py(), []
        for position in nodes["position"].to_pylist():
            place, path = position % RUN ** height, []
            for runs in levels:
                siblings = runs[place // RUN].copy()
                siblings[place % RUN] = ""
                path.append(siblings)
                place //= RUN
            paths.append(path + further)
        for name in above.column_names:
            if name not in ("tree", "array", "path"):
                nodes = nodes.append_column(name, above[name].take(pa.array([0] * nodes.num_rows)))
        return nodes.drop_columns("array").append_column("path", pa.array(paths, pa.list_(pa.list_(pa.string()))))
    return run


def _array(height: int) -> Column:
    return F.expr(f"position div {RUN ** height}").alias("array")


def _fold_up(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes (tree, position, total, digest) of every level that starts an array; the last one holds the roots."""
    spark, levels = nodes.sparkSession, [nodes]
    width = nodes.agg(F.max("total")).first()[0] or 0
    while width > 1:
        folded = (levels[-1].select("tree", "position", "total", "digest").groupBy("tree", _array(height))
                  .applyInArrow(_fold(height), "tree string, position long, total long, digest string"))
        levels.append(stored(spark, folded, "manifest_nodes"))
        width = -(-width // RUN ** height)
    return levels


def _prove_down(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Add ``path`` and the other columns of ``above`` (tree, path, ...: one row per root) to the lowest nodes."""
    above = above.withColumn("position", F.lit(0).cast("long"))
    if len(levels) == 1:
        return levels[0].join(above.drop("position"), "tree")
    further = [name for name in above.columns if name not in ("tree", "position", "path")]
    for nodes in reversed(levels[:-1]):
        nodes = nodes.withColumn("array", _array(height))
        schema = T.StructType([field for field in nodes.schema if field.name != "array"]
                              + [above.schema[name] for name in further] + [above.schema["path"]])
        above = (nodes.groupBy("tree", "array")
                 .cogroup(above.select("tree", F.col("position").alias("array"), "path", *further).groupBy("tree", "array"))
                 .applyInArrow(_prove(height), schema))
    return above


def build_manifest(leaves: DataFrame, id_column: str = "doc_id", group_column: str = "source",
                   leaf_column: str = "leaf", height: int = 6) -> DataFrame:
    """Place all leaves in the dataset's tree.

    ``leaves`` holds one row per document: an integer id, its group and its digest (see ``leaf_digest``).  In a group,
    leaves ascend by id; groups ascend by the bytes of their UTF-8 names, null first.

    Returns the columns of ``leaves`` as struct ``document``, and ``leaf, subroot`` (its group's root), ``root`` and ``path``:
    for every level the run that the document's node is in, with an empty string in place of that node.

    One task folds arrays of 3 ** ``height`` nodes at a time.

    A null id stands before all others.  Rows with the same id are leaves each, in the order of their digests.  Null and
    empty texts are the business of ``leaf_digest``, which tells them apart.  Texts of any length are one digest
    here.  An empty table gives an empty table.
    """
    spark = leaves.sparkSession
    documents = _placed(leaves.select(
        F.struct("*").alias("document"), framed(F.col(f"`{group_column}`")).alias("tree"), F.col(f"`{group_column}`").cast("string").alias("name"),
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{leaf_column}`").alias("leaf"))).withColumn("digest", F.col("leaf"))
    levels = _fold_up(documents, height)
    roots = levels[-1].select("tree", "digest")
    names = documents.groupBy("tree").agg(F.first("name").alias("name"))
    numbered = (names.join(roots.distinct(), "tree").orderBy("name").select("tree", "digest").rdd.zipWithIndex()
                .map(lambda entry: (entry[0].tree, entry[1], entry[0].digest)))
    groups = stored(spark, spark.createDataFrame(numbered, "group string, position long, digest string"), "manifest_groups")
    top = _fold_up(groups.withColumns({"tree": F.lit("all"), "total": F.lit(groups.count()).cast("long")}), height)
    nothing = F.array().cast("array<array<string>>")
    subroots = _prove_down(top, top[-1].select("tree", F.col("digest").alias("root"), nothing.alias("path")).distinct(), height)
    return (_prove_down(levels, subroots.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), height)
            .select("document", "leaf", "subroot", "root", "path"))
