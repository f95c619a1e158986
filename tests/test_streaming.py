"""Streams end equal to the batch answer, also after a restart and after a replayed batch."""

from __future__ import annotations

import datetime as dt
import os

from scriptorium.operators import rates
from scriptorium.operators.recognitions import KEY, current_recognitions
from scriptorium.streaming import recognitions as st
from tests.test_rates import SCHEMA

T0 = dt.datetime(2024, 3, 1)


def arrivals(spark, folder, part, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def batch_answer(spark, rows):
    return current_recognitions(spark.createDataFrame(rows, SCHEMA), with_versions=True) \
        .select(*KEY, "ground_truth", "prediction", "error", "predicted_at", "n_versions")


def test_upsert_survives_restart_and_replay(spark, scratch):
    first = [("m", "d", 1, "abc", "abd", None, T0), ("m", "d", 2, "xy", None, "failed", T0),
             ("m", "d", 1, "abc", "abd", None, T0)]
    second = [("m", "d", 1, "abc", "abc", None, T0 + dt.timedelta(days=1)), ("m", "d", 2, "xy", "xy", None, T0),
              ("n", "d", 1, "abc", "", None, T0 - dt.timedelta(days=3))]
    inbox, state, ckpt = scratch + "/in", scratch + "/state", scratch + "/ckpt"
    arrivals(spark, inbox, 0, first)
    schema = spark.createDataFrame(first, SCHEMA).schema
    stream = spark.readStream.schema(schema).parquet(inbox)
    st.upsert_recognitions(spark, stream, state, ckpt)
    arrivals(spark, inbox, 1, second)
    stream = spark.readStream.schema(schema).parquet(inbox)
    merged = st.upsert_recognitions(spark, stream, state, ckpt)
    expected = batch_answer(spark, first + second)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0

    # Forget the last commit: the restarted stream replays that batch and must not double count.
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    stream = spark.readStream.schema(schema).parquet(inbox)
    replayed = st.upsert_recognitions(spark, stream, state, ckpt)
    assert replayed.exceptAll(expected).count() == 0 and expected.exceptAll(replayed).count() == 0


def test_leaderboard_stream_equals_batch_rates(spark, scratch):
    rows = [("m", "d", i, "abcd" * (i % 3), "abed" * (i % 3), None, T0 + dt.timedelta(minutes=i)) for i in range(12)]
    rows += [("m", "d", 3, "x", "y", None, T0 - dt.timedelta(days=2)), ("n", "d", 1, "q", None, "oom", T0)]
    for k in range(3):
        arrivals(spark, scratch + "/in", k, rows[k::3])
    schema = spark.createDataFrame(rows, SCHEMA).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(scratch + "/in")
    board = {r.model: r for r in st.leaderboard_stream(spark, stream, scratch + "/state", scratch + "/ckpt").collect()}
    batch = {r.model: r for r in rates.char_accuracy(spark.createDataFrame(rows, SCHEMA)).collect()}
    for model, r in batch.items():
        assert (board[model].n_lines, board[model].n_failed, board[model].chars, board[model].edits) == \
            (r.n_lines, r.n_failed, r.chars, r.edits)


def test_daily_stream_moves_rerun_lines_between_days(spark, scratch):
    day1, day2 = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 5, 9)
    first = [("m", "d", 1, "abcd", "abxd", None, day1), ("m", "d", 2, "xy", "xy", None, day1)]
    second = [("m", "d", 1, "abcd", "abcd", None, day2)]
    arrivals(spark, scratch + "/in", 0, first)
    arrivals(spark, scratch + "/in", 1, second)
    schema = spark.createDataFrame(first, SCHEMA).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(scratch + "/in")
    rows = {(r.day.day, r.n_lines, r.chars, r.edits) for r in
            st.daily_error_stream(spark, stream, scratch + "/state", scratch + "/ckpt").collect()}
    assert rows == {(1, 1, 2, 0), (5, 1, 4, 0)}


def test_conversion_stream_matches_late_images_and_survives_replay(spark, scratch):
    import os as _os

    from scriptorium.streaming.conversion import convert_corpus_stream
    from tests.corpus_fixtures import BASE, files_frame, page_xml

    root = BASE + "/abbreviated"
    lines = [[("l1", "text", "0,0 5,5", None)]]
    first = [(f"{root}/w/page/a.xml", page_xml(lines)), (f"{root}/w/b.xml", b"<broken")]
    second = [(f"{root}/w/a.jpg", b"\xff\xd8image"), (f"{root}/v/c.xml", page_xml(lines))]
    files_frame(spark, first).coalesce(1).write.parquet(scratch + "/in/part=0")
    files_frame(spark, second).coalesce(1).write.parquet(scratch + "/in/part=1")
    schema = files_frame(spark, first).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(scratch + "/in")
    target, state, ckpt = scratch + "/pub", scratch + "/state", scratch + "/ckpt"
    rows = {r.path: r for r in convert_corpus_stream(spark, stream, root, target, state, ckpt).collect()}
    assert rows[f"{root}/w/page/a.xml"].image_path == f"{root}/w/a.jpg"
    assert rows[f"{root}/w/b.xml"].status == "skipped" and rows[f"{root}/v/c.xml"].status == "processed"
    assert open(_os.path.join(target, "w", "a.jpg"), "rb").read() == b"\xff\xd8image"
    assert sorted(_os.listdir(_os.path.join(target, "w"))) == ["a.jpg", "a.xml"]

    commits = _os.path.join(ckpt, "commits")
    last = max(int(f) for f in _os.listdir(commits) if f.isdigit())
    _os.remove(_os.path.join(commits, str(last)))
    if _os.path.exists(_os.path.join(commits, f".{last}.crc")):
        _os.remove(_os.path.join(commits, f".{last}.crc"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(scratch + "/in")
    again = {r.path: r for r in convert_corpus_stream(spark, stream, root, target, state, ckpt).collect()}
    assert again == rows
