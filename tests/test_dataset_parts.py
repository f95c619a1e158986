"""Dataset files in several record batches, shards by size, and padded pixel batches; all rows are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from scriptorium.functions.images import decode_image, encode_pgm, to_grey
from scriptorium.operators.datasets import padded_batches
from scriptorium.sources.datasets import LINES_ARROW, MASKS, deal_shards, read_shards, shard_parts, write_shards


def test_one_file_is_read_in_parts_with_the_same_positions(spark, scratch):
    schema = pa.schema([("lines", LINES_ARROW), *((mask, pa.bool_()) for mask in MASKS)])
    sizes, row = [5, 0, 3000, 1], 0
    with pa.OSFile(scratch + "/a.arrow", "wb") as sink, pa.ipc.new_file(sink, schema) as writer:
        for size in sizes:
            lines = pa.array([{"text": str(row + place), "im": b"x" * 50} for place in range(size)], LINES_ARROW)
            writer.write_batch(pa.RecordBatch.from_arrays([lines, *[pa.array([True] * size, pa.bool_())] * 3], schema=schema))
            row += size
    assert sorted(tuple(part)[2:] for part in shard_parts(spark, scratch).collect()) == [(0, 0), (1, 5), (2, 5), (3, 3005)]
    read = read_shards(spark, scratch)
    assert read.count() == read.filter(F.col("row_index").cast("string") == F.col("lines.text")).count() == 3006
    assert read.select(F.spark_partition_id()).distinct().count() > 1


def test_shards_follow_the_size_of_a_dataset(spark, scratch):
    rows = spark.range(400).select(F.when(F.col("id") < 390, "large").otherwise("small").alias("dataset"), F.col("id").alias("sample_id"),
                                   F.lit("text").alias("text"), F.repeat(F.lit("x"), 1000).cast("binary").alias("im"), *(F.lit(True).alias(m) for m in MASKS))
    metadata = spark.createDataFrame([("large", "{}"), ("small", "{}")], "dataset string, meta string")
    manifest = write_shards(rows, metadata, scratch, shard_bytes=20_000)
    count = {row.dataset: row["count"] for row in manifest.groupBy("dataset").count().collect()}
    assert count["small"] == 1 and count["large"] > 2
    assert read_shards(spark, scratch).count() == 400


def test_a_task_writes_one_shard_without_sorting_images(spark, scratch):
    rows = spark.range(600).select(
        F.when(F.col("id") % 21 < 20, F.concat(F.lit("d"), F.col("id") % 21)).alias("dataset"),
        F.when(F.col("id") % 5 > 0, F.col("id") % 100).alias("sample_id"), F.col("id").cast("string").alias("text"),
        F.repeat(F.lit("x"), 100).cast("binary").alias("im"), *(F.lit(True).alias(m) for m in MASKS))
    metadata = rows.groupBy("dataset").agg(F.lit("{}").alias("meta"))
    assert "Sort" not in deal_shards(rows, metadata, 2000)._jdf.queryExecution().executedPlan().toString()
    shards = [row.shard for row in write_shards(rows, metadata, scratch, shard_bytes=2000).collect()]
    assert len(shards) > 20 and len({shard.split("/")[1] for shard in shards}) == len(shards)
    # rows without a dataset have no place; those without an id or with a repeated one stay
    written = {(row.dataset, row.sample_id, row.lines.text) for row in read_shards(spark, scratch).collect()}
    assert written == {(row.dataset, row.sample_id, row.text) for row in rows.collect() if row.dataset}


def test_padded_batches_hold_every_image_once_per_split(spark):
    rng = np.random.default_rng(1)
    images = {number: encode_pgm(rng.integers(0, 255, (rng.integers(3, 6), rng.integers(2, 9)), dtype=np.uint8)) for number in range(21)}
    images[3] = b"P6\n2 1\n255\n" + bytes([10, 200, 30, 0, 0, 255])
    rows = [(number, (None if number == 4 else f"t{number}", im), number % 2 == 0, number % 3 == 0, False) for number, im in images.items()]
    rows += [(50, ("broken", b"P5\n2 2\n255\nx"), True, True, True), (51, ("none", None), True, True, True)]
    lines = spark.createDataFrame(rows, "sample_id long, lines struct<text: string, im: binary>, train boolean, validation boolean, test boolean")
    found = padded_batches(lines, 4).collect()
    for split, members in (("train", [n for n in images if n % 2 == 0]), ("validation", [n for n in images if n % 3 == 0])):
        batches = sorted((row for row in found if row.split == split), key=lambda row: row.batch_no)
        assert [sorted(row.sample_ids) for row in batches] == [members[start:start + 4] for start in range(0, len(members), 4)]
        for row in batches:
            assert row.widths == sorted(row.widths, reverse=True) and row.width == row.widths[0]
            pixels = np.array(row.pixels, np.float32).reshape(len(row.sample_ids), row.height, row.width)
            for number, text, width, image in zip(row.sample_ids, row.texts, row.widths, pixels):
                grey = to_grey(decode_image(images[number]))
                assert text == (None if number == 4 else f"t{number}") and width == grey.shape[1]
                expected = np.zeros_like(image)
                expected[:grey.shape[0], :width] = grey / np.float32(255)
                assert (image == expected).all()
    assert {row.split for row in found} == {"train", "validation"} and padded_batches(lines.limit(0)).collect() == []
