"""Distributed recognition: run user-supplied recognisers over line images and evaluate them.

A recogniser is given as a factory: a picklable callable returning ``predict(images) -> texts``
for a list of grey float images (H x W, values 0-1, all of the recogniser's height).  Each task
calls every factory once (a model is loaded once per task, not per row), prepares its images
(grey, Lanczos-resized, scaled), feeds them in batches of ``batch_size`` widest first, and emits
one prediction row per (model, line).  A failed batch gives null predictions with the error
message, so failures are counted rather than lost.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.images import decode_image, resize_lanczos, scaled_width, to_grey
from scriptorium.functions.partitioning import spread_for_cpu
from scriptorium.operators import alignment, rates

Predict = Callable[[list[np.ndarray]], list[str]]
RecogniserFactory = Callable[[], Predict]

PREDICTIONS = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("sample_id", T.LongType()), T.StructField("ground_truth", T.StringType()),
    T.StructField("prediction", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("predicted_at", T.TimestampNTZType()),
])
_ARROW = pa.schema([("model", pa.string()), ("dataset", pa.string()), ("sample_id", pa.int64()),
                    ("ground_truth", pa.string()), ("prediction", pa.string()), ("error", pa.string()),
                    ("predicted_at", pa.timestamp("us"))])


def prepare(data: bytes | None, height: int | None) -> np.ndarray | None:
    """Grey float image of ``height`` rows (None: as it is) scaled to 0-1, or None for an invalid image."""
    pixels = decode_image(data)
    if pixels is None:
        return None
    grey = to_grey(pixels)
    h, w = grey.shape
    if height is None:
        return grey.astype(np.float32) / 255.0
    return resize_lanczos(grey, height, max(scaled_width(w, h, height), 1)).astype(np.float32) / 255.0


def _recognise(recognisers: Mapping[str, RecogniserFactory], batch_size: int, height: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = {name: factory() for name, factory in recognisers.items()}
        for batch in batches:
            ids = batch.column("sample_id").to_pylist()
            datasets = batch.column("dataset").to_pylist()
            truths = [t if t is not None else "" for t in batch.column("text").to_pylist()]
            images = [prepare(im, height) for im in batch.column("im").to_pylist()]
            out = {k: [] for k in _ARROW.names}
            for name, predict in models.items():
                preds: list[str | None] = [None] * len(ids)
                errors: list[str | None] = ["invalid image" if im is None else None for im in images]
                valid = [k for k, im in enumerate(images) if im is not None]
                for start in range(0, len(valid), batch_size):
                    chunk = valid[start:start + batch_size]
                    order = sorted(chunk, key=lambda k: (-images[k].shape[1], ids[k]))
                    try:
                        texts = predict([images[k] for k in order])
                        if len(texts) != len(order):
                            raise ValueError(f"recogniser returned {len(texts)} texts for {len(order)} images")
                        for k, text in zip(order, texts):
                            preds[k] = text
                    except Exception as exc:
                        message = f"{type(exc).__name__}: {exc}" or traceback.format_exc(limit=1)
                        for k in order:
                            errors[k] = message
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out["model"] += [name] * len(ids)
                out["dataset"] += datasets
                out["sample_id"] += ids
                out["ground_truth"] += truths
                out["prediction"] += preds
                out["error"] += errors
                out["predicted_at"] += [now] * len(ids)
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW)
    return run


def recognize_lines(samples: DataFrame, recognisers: Mapping[str, RecogniserFactory], batch_size: int = 8,
                    height: int | None = 48) -> DataFrame:
    """One prediction row per (recogniser, line) of ``samples`` (``line_records`` layout).

    Model names key the output; they are the mapping's keys, so duplicates cannot occur.
    """
    if not recognisers:
        raise ValueError("no recognisers given")
    rows = samples.select("sample_id", "dataset", F.col("lines.text").alias("text"), F.col("lines.im").alias("im"))
    return spread_for_cpu(rows).mapInArrow(_recognise(dict(recognisers), batch_size, height), PREDICTIONS)


def evaluate_models(spark: SparkSession, line_records: DataFrame, recognisers: Mapping[str, RecogniserFactory],
                    work_dir: str, split: str = "validation", batch_size: int = 8, height: int | None = 48) -> dict[str, DataFrame]:
    """Recognise one split with every recogniser, store the predictions once, and report.

    Returns ``predictions`` (stored Parquet) and ``report``: per model the corpus CER and
    accuracy, word accuracy, failed lines and error totals, all read from the stored predictions.
    """
    if split not in rates.SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {rates.SPLITS}")
    folder = f"{work_dir.rstrip('/')}/predictions"
    recognize_lines(line_records.filter(F.col(split)), recognisers, batch_size, height) \
        .write.mode("overwrite").parquet(folder)
    predictions = spark.read.parquet(folder)
    chars = rates.char_accuracy(predictions)
    word = rates.word_accuracy(predictions).select("model", "words", "word_edits", "word_accuracy")
    errors = alignment.error_totals(predictions)
    report = (chars.join(word, "model", "left").join(errors, "model", "left")
              .orderBy(F.col("accuracy").desc_nulls_last(), "model"))
    return {"predictions": predictions, "report": report}
