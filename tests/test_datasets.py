"""Line dataset operators against plain-Python versions on rows built here."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scriptorium.functions.ordinal import group_ordinal
from scriptorium.operators import datasets
from scriptorium.plans import datasets as runs
from scriptorium.sources.datasets import read_shard_meta, read_shards

SCHEMA = ("sample_id long, dataset string, shard string, row_index long, lines struct<text:string, im:binary>, "
          "train boolean, validation boolean, test boolean")


def pgm(w, h, value=200, magic=b"P5"):
    channels = 1 if magic == b"P5" else 3
    return b"%s\n%d %d\n255\n" % (magic, w, h) + bytes([value]) * (w * h * channels)


def records(spark):
    rows = [
        (1, "a", "a-0", 0, ("ab c", pgm(20, 4)), True, False, False),
        (2, "a", "a-0", 1, ("  tab\tx ", pgm(35, 5, magic=b"P6")), True, True, False),
        (3, "a", "a-0", 2, (None, pgm(10, 4)), False, False, True),
        (4, "a", "a-0", 3, ("\u017f \u00e9\u0301", pgm(8, 4)[:-3]), False, True, False),   # truncated image
        (5, "b", "b-0", 0, ("\U0001D552x", None), False, False, False),
        (6, "b", "b-0", 1, ("", b"GIF89a"), True, False, False),
    ] + [(100 + i, "c", "c-0", i, (f"w{i % 7}", pgm(10 + (i * 7) % 13, 3 + i % 4)), i % 3 == 0, i % 3 == 1, i % 3 == 2)
         for i in range(23)]
    return spark.createDataFrame(rows, SCHEMA)


def test_image_header_validity(spark):
    got = {r.sample_id: (r.image_ok, r.width, r.height, r.channels) for r in datasets.read_line_dataset(records(spark)).collect()}
    assert got[1] == (True, 20, 4, 1) and got[2] == (True, 35, 5, 3)
    assert got[4][0] is False and got[5][0] is False and got[6][0] is False


def test_unknown_split_is_an_error_and_empty_split_is_empty(spark):
    with pytest.raises(ValueError):
        datasets.filter_split(records(spark), "dev")
    assert datasets.filter_split(records(spark), "test", dataset="b").count() == 0


def test_sample_lines_follow_the_seeded_md5_order_whatever_the_partitioning(spark):
    df = records(spark)
    a = datasets.sample_lines(df, n=3, seed=7).collect()
    b = datasets.sample_lines(df.repartition(7), n=3, seed=7).collect()
    assert sorted(a) == sorted(b)
    train = sorted((hashlib.md5(f"7:{r.sample_id}".encode()).hexdigest(), r.sample_id)
                   for r in df.filter("train").collect())
    assert [r.sample_id for r in sorted(a, key=lambda r: r.rank) if r.split == "train"] == [s for _, s in train[:3]]


def test_alphabet_counts_code_points(spark):
    got = {(r.dataset, r.char): r.n for r in datasets.dataset_alphabet(records(spark)).collect()}
    expected = Counter()
    for r in records(spark).collect():
        for ch in r.lines.text or "":
            expected[(r.dataset, ch)] += 1
    assert got == dict(expected)


def test_normalisation_rules_apply_in_order(spark):
    rules = spark.createDataFrame([("s", 20, "0065 :=0301"), ("s", 10, "017f:=0073"), ("s", 30, "1D552:=0061,0061"),
                                   ("s", 40, "0301:=")], "rule_set string, sort_index int, rule string")
    got = {r.sample_id: r.normalized for r in datasets.normalize_text(records(spark), rules, "s").collect()}
    # precomposed U+00E9 is not 'e', so it stays; the combining acute after it is deleted
    assert got[4] == "s \u00e9" and got[5] == "aax" and got[3] is None


def test_profile_counts_and_meta(spark):
    meta = spark.createDataFrame([("a", '{"type": "x", "alphabet": {"a": 1, "b": 2}, "n": 3}'), ("z", None)],
                                 "dataset string, meta string")
    got = {r.dataset: r for r in datasets.dataset_profile(records(spark), meta).collect()}
    assert got["a"].meta == {"type": "x", "n": "3"} and got["a"].stored_alphabet_size == 2
    assert (got["a"].n_rows, got["a"].n_train, got["a"].n_validation, got["a"].n_test) == (4, 2, 2, 1)
    assert got["z"].meta == {} and got["z"].n_rows == 0 and got["b"].n_unassigned == 1


def test_group_ordinal_matches_a_sort_across_buckets(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000).alias("k"))
    got = {(r.g, r.k): r.ordinal for r in group_ordinal(df, ["g"], ["k"], bucket_width=37).collect()}
    for g in range(3):
        keys = sorted(k for (gg, k) in got if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(len(keys)))


def test_batches_are_consecutive_and_widest_first(spark):
    rows = datasets.batch_lines(records(spark), batch_size=4).filter(F.col("shard") == "c-0").collect()
    valid = sorted(r for r in records(spark).filter("shard = 'c-0'").collect())
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_no, []).append(r)
    for b, members in by_batch.items():
        assert sorted(m.sample_id for m in members) == [v.sample_id for v in valid[b * 4:(b + 1) * 4]]
        ordered = sorted(members, key=lambda m: m.pos)
        assert [m.true_width for m in ordered] == sorted((m.true_width for m in members), reverse=True)
        assert all(m.padded_width == ordered[0].true_width for m in members)


def test_prepared_width_follows_the_float_rule(spark):
    df = spark.createDataFrame([(1, "a", "s", 0, ("t", pgm(205, 41, 100)), True, False, False),
                                (2, "a", "s", 1, ("t", pgm(200, 96, 255, b"P6")), True, False, False)], SCHEMA)
    got = {r.sample_id: r for r in datasets.prepare_line_images(df).collect()}
    assert got[1].new_width == 239 and got[2].new_width == 100
    assert abs(got[1].mean_value - 100 / 255) < 0.05 * 100 / 255


def test_written_shards_read_back_unchanged(spark, scratch):
    df = records(spark)
    report = {r.dataset: r for r in runs.write_line_dataset(spark, df, scratch + "/ds").collect()}
    assert report["a"].n_rows == 2 and report["a"].n_rejected == 2 and report["b"].n_rows == 0
    back = read_shards(spark, scratch + "/ds").select("sample_id", "lines", "train", "validation", "test")
    written = df.filter(F.col("sample_id").isin(1, 2) | (F.col("dataset") == "c")) \
        .select("sample_id", "lines", "train", "validation", "test")
    assert back.exceptAll(written).count() == 0 and written.exceptAll(back).count() == 0


def test_shard_metadata_feeds_the_profile(spark, scratch):
    df = records(spark)
    runs.write_line_dataset(spark, df, scratch + "/ds", {"type": "made-up"}).collect()
    meta = read_shard_meta(spark, scratch + "/ds")
    profile = {r.dataset: r for r in datasets.dataset_profile(read_shards(spark, scratch + "/ds"), meta).collect()}
    assert profile["a"].meta == {"type": "made-up"} and profile["a"].stored_alphabet_size == len(set("ab c  tab\tx "))
    assert profile["c"].n_rows == 23


def test_writing_a_folder_again_replaces_its_rows(spark, scratch):
    df = records(spark)
    runs.write_line_dataset(spark, df.repartition(5), scratch + "/ds").collect()
    runs.write_line_dataset(spark, df.filter("sample_id < 110").coalesce(1), scratch + "/ds").collect()
    assert sorted(r.sample_id for r in read_shards(spark, scratch + "/ds").collect()) == [1, 2, *range(100, 110)]


def dataset_file(fields=("text", "im"), rows=5, metadata=None, masks=("train", "validation", "test")) -> bytes:
    """A made-up dataset file of two record batches."""
    values = {"text": pa.array([None, "", *(f"t{i}" for i in range(rows - 2))]), "im": pa.array([b"x"] * rows)}
    lines = pa.StructArray.from_arrays([values[f] for f in fields], names=list(fields))
    batch = pa.RecordBatch.from_arrays([*(pa.array([m == "train"] * rows) for m in masks), lines], names=[*masks, "lines"])
    batch = batch.replace_schema_metadata(metadata)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def test_dataset_files_load_whole_or_not_at_all(spark, scratch):
    files = {"plain": dataset_file(), "swapped": dataset_file(("im", "text"), metadata={"lines": '{"type": "made up"}'}),
             "cut": dataset_file()[:-40], "half": dataset_file()[:600], "pointer": b"version https://example.org\noid 1",
             "no_mask": dataset_file(masks=("train", "test")), "no_im": dataset_file(("text",)), "empty": b""}
    table = spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "path string, content binary")
    rows = runs.load_dataset_files(spark, table, scratch + "/out").collect()
    for name in ("plain", "swapped"):
        mine = sorted((r for r in rows if r.path == name), key=lambda r: r.row_index)
        assert [(r.row_index, r.text) for r in mine] == list(enumerate([None, "", "t0", "t1", "t2"] * 2))
        assert all((r.im, r.train, r.validation, r.test) == (b"x", True, False, False) for r in mine)
    assert {r.path for r in rows} == {"plain", "swapped"}
    meta = {r.path: (r.meta, r.n_lines) for r in spark.read.parquet(scratch + "/out/metadata").collect()}
    assert meta == {"plain": (None, 10), "swapped": ('{"type": "made up"}', 10)}
    assert {r.path for r in spark.read.parquet(scratch + "/out/unreadable").collect()} == set(files) - set(meta)
