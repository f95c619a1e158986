"""A text recogniser for lines written in a regular hand or type: learned and applied by Spark.

The model is a table with one row per character: the columns that it takes and the chance of ink in
each cell of its box.  Spark learns it from transcribed line images.  A linear regression of image
widths on character counts gives first widths, and so the places of characters near a line's ends.
Further rounds align every text with its image, then sum the pixels under each character over all
lines.  Only these sums, whose number depends on the alphabet alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions import glyphs as shapes
from scriptorium.functions.glyphs import COLUMNS, ROWS, SHIFTS, Glyphs
from scriptorium.functions.images import decode_image, image_header, to_grey
from scriptorium.functions.partitioning import cpu_partitions
from scriptorium.functions.text import characters
from scriptorium.session import stored

MODEL = "char string, seen long, advance int, ink array<double>"
#: Characters at each end of a line whose places are known well enough from widths alone.
KNOWN_ENDS = 6
#: Columns that any character takes at least.
NARROWEST = 3
#: Line images decoded at once.
LINES_AT_ONCE = 128
_CELLS = ROWS * COLUMNS
#: What is summed for a character: ink by cell, its occurrences, and its distances to the next one.
_SUMS = _CELLS + 1 + 2 * COLUMNS


def readable_lines(lines: DataFrame) -> DataFrame:
    """Lines with a complete image: their columns ``text``, ``im`` and ``width`` beside the others."""
    header = image_header(F.col("lines.im"))
    return (lines.filter(header["ok"]).withColumns({"text": F.col("lines.text"), "im": F.col("lines.im"), "width": header["width"]})
            .drop("lines"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few enough lines to hold their decoded images."""
    for batch in batches:
        for start in range(0, batch.num_rows, LINES_AT_ONCE):
            yield batch.slice(start, LINES_AT_ONCE)


def _first_places(text: list[int], ink: np.ndarray, widths: np.ndarray, margin: float) -> Iterator[tuple[int, int]]:
    """Places in ``text`` near its ends, and the columns where they start if widths are right."""
    ends = np.concatenate([[0], np.cumsum(widths[text])])
    starts = margin / 2 + ends * (ink.shape[1] - margin) / max(ends[-1], 1)
    for place in sorted({*range(len(text))[:KNOWN_ENDS], *range(len(text))[-KNOWN_ENDS:]}):
        yield place, min(max(round(float(starts[place])), 0), ink.shape[1] - 1)


def _sums(chars: list[str], widths: np.ndarray, margin: float, glyphs: Glyphs | None, slack: int):
    number = {char: place for place, char in enumerate(chars)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(chars), _SUMS))
        for part in _parts(batches):
            cells, texts = [], []
            for written, image in zip(part.column("text").to_pylist(), part.column("im")):
                ink = shapes.inked(to_grey(decode_image(image.as_py())))
                text = [number[char] for char in written]
                cells.append(shapes.boxes(ink, SHIFTS))
                texts.append(text)
                if glyphs is None:
                    for place, column in _first_places(text, ink, widths, margin):
                        total[text[place], :_CELLS] += cells[-1][SHIFTS, column].ravel()
                        total[text[place], _CELLS] += 1
            if glyphs is None:
                continue
            for boxes, text, found in zip(cells, texts, shapes.align_lines(cells, texts, glyphs, slack)):
                if found is None:  # the image is too narrow for its text
                    continue
                columns, under = np.array(found[0]), boxes[found[1], found[0]].reshape(len(text), -1)
                chosen, numbers = np.unique(text, return_inverse=True)
                total[chosen, :_CELLS] += (np.arange(len(chosen))[:, None] == numbers).astype(np.float32) @ under
                np.add.at(total, (text, _CELLS), 1)
                np.add.at(total, (text[:-1], _CELLS + 1 + np.minimum(np.diff(columns), 2 * COLUMNS - 1)), 1)
        places, sums = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(sums, pa.int32()), pa.array(total[places, sums], pa.float64())],
                                         names=["place", "sum", "value"])
    return run


def learn_glyphs(lines: DataFrame, rounds: int = 2) -> list[Glyphs]:
    """Models of the alphabet after each round of training on ``lines`` (see ``readable_lines``).

    Lines without text, or whose image is too narrow or too wide for it, teach nothing.  Images must show one line each, at the size in which others will be read.
    """
    length = F.length("text")
    lines = (lines.filter((length > 0) & F.col("width").between(NARROWEST * length, COLUMNS * (length + KNOWN_ENDS)))
             .select("text", "im", "width"))
    # every round reads all lines, so their images are checked and dealt out once, evenly even if many have the same text
    lines = stored(lines.repartition(cpu_partitions(lines)), "readable_lines")
    counted = lines.select(characters("text").alias("chars"), F.col("width").cast("double").alias("label"))
    if counted.isEmpty():
        return []
    vocabulary = CountVectorizer(inputCol="chars", outputCol="features", vocabSize=1 << 20).fit(counted)
    fit = LinearRegression(regParam=0.01, standardization=False).fit(vocabulary.transform(counted).select("features", "label"))
    chars, widths = list(vocabulary.vocabulary), np.clip(fit.coefficients.toArray(), NARROWEST, COLUMNS)
    advances, glyphs, models = np.ceil(widths - 0.4).astype(np.int64), None, []
    for number in range(rounds + 1):
        summed = lines.select("text", "im").mapInArrow(_sums(chars, widths, max(fit.intercept, 0.0), glyphs, 2 if number < rounds else 1), "place int, sum int, value double")
        total = np.zeros((len(chars), _SUMS))
        for row in summed.groupBy("place", "sum").agg(F.sum("value").alias("value")).collect():  # bounded by the alphabet
            total[row.place, row.sum] = row.value
        seen, steps = total[:, _CELLS], total[:, _CELLS + 1:]
        if glyphs is not None:
            advances = np.where(steps.any(axis=1), steps.argmax(axis=1).clip(NARROWEST, COLUMNS), advances)
        glyphs = Glyphs(chars, seen.astype(np.int64), advances, ((total[:, :_CELLS] + 0.02) / (seen[:, None] + 1)).reshape(-1, ROWS, COLUMNS))
        if number:
            models.append(glyphs)
    return models


def model_table(spark: SparkSession, glyphs: Glyphs) -> DataFrame:
    """A model as a table, to be stored."""
    rows = zip(glyphs.chars, glyphs.seen.tolist(), glyphs.advances.tolist(), glyphs.ink.reshape(len(glyphs.chars), -1).tolist())
    return spark.createDataFrame(list(rows), MODEL)


def load_model(table: DataFrame) -> Glyphs:
    """The model that a table holds."""
    rows = table.orderBy("char").collect()  # one for each character
    return Glyphs([row.char for row in rows], np.array([row.seen for row in rows]), np.array([row.advance for row in rows]),
                  np.array([row.ink for row in rows]).reshape(-1, ROWS, COLUMNS))


def _read(glyphs: Glyphs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            texts = shapes.read_lines([shapes.inked(to_grey(decode_image(image.as_py()))) for image in batch.column("im")], glyphs)
            names = [name for name in batch.schema.names if name != "im"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(texts, pa.string())], names=[*names, "prediction"])
    return run


def read_images(lines: DataFrame, glyphs: Glyphs) -> DataFrame:
    """Replace ``im``, a complete line image, by ``prediction``, the text that the model reads in it."""
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in lines.schema if field.name != "im")
    return lines.mapInArrow(_read(glyphs), f"{fields}, prediction string")


def predictor(glyphs: Glyphs) -> Callable[[], Callable[[list[np.ndarray]], list[str]]]:
    """A model as a recogniser for ``plans.recognition``; images must keep their size."""
    def load():
        return lambda images: shapes.read_lines([shapes.inked(np.rint(image * 255).astype(np.uint8)) for image in images], glyphs)
    return load
