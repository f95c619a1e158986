"""Merkle manifests against a plain tree built in memory."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scriptorium.llm import manifest

SCHEMA = "doc_id long, source string, text string, root string"


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:3])


def tree(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            start = place // 3 * 3
            path.append([*nodes[start:place], "", *nodes[place + 1:start + 3]])
        places = [place // 3 for place in places]
        nodes = [digest(nodes[start:start + 3]) for start in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for group in groups.values():
        group.sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
    trees = {name: tree(list(map(leaf, groups[name]))) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return [(row[0], leaf(row), trees[name][0], root, path + further)
            for name, further in zip(names, above) for row, path in zip(groups[name], trees[name][1])]


def built(spark, rows, height=6) -> list[tuple]:
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    return [tuple(row) for row in manifest.build_manifest(leaves, height=height).select("document.doc_id", "leaf", "subroot", "root", "path").collect()]


@pytest.mark.parametrize("height", [2, 6])
def test_equals_a_plain_tree(spark, height):
    rng = random.Random(7)
    ids = [*rng.sample(range(200), 40), *(rng.randrange(-1 << 63, 1 << 63) for _ in range(12)), (1 << 63) - 1]
    rows = [(number, rng.choice(["a", "a", "é", "", None]), f"text {number}", "clash") for number in ids]
    rows += [(5000, "one", None, None), (7, "a", "x", None), (7, "a", "x", None), (7, "a", "y", None), (None, "a", "", None), (None, "a", None, None)]
    assert sorted(built(spark, rows, height), key=repr) == sorted(expected(rows), key=repr)


def test_a_changed_leaf_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(number, "s", f"{number}\n", None) for number in range(10)], SCHEMA)
    values = [F.col("doc_id"), F.col("source")]
    leaves = docs.select("doc_id", "source", manifest.leaf_digest(*values, F.col("text")).alias("leaf"),
                         manifest.leaf_digest(*values, F.trim(F.replace("text", F.lit("\n"), F.when(F.col("doc_id") > 4, "").otherwise("\n")))).alias("shown"))
    rows = manifest.build_manifest(leaves).select("document.doc_id", manifest.folded_root(F.col("document.shown"), F.col("path")).alias("folded"), "root")
    assert {row.doc_id for row in rows.collect() if row.folded == row.root} == {0, 1, 2, 3, 4}


def test_empty_and_single(spark):
    assert built(spark, []) == []
    only = (3, None, "t", None)
    assert built(spark, [only]) == [(3, leaf(only), leaf(only), leaf(only), [])]
