"""Training on, and reading of, lines written in an alphabet that is made up for the test."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from scriptorium.functions import glyphs
from scriptorium.functions.images import encode_pgm
from scriptorium.functions.xmldoc import parse_document
from scriptorium.operators import recogniser
from scriptorium.operators.line_images import scanned_line_images
from scriptorium.plans import transcription

LETTERS = "abcdefgh\U0001D510"
SHAPES = {letter: np.random.default_rng(place).random((9, 4 + place % 4)) < 0.5 for place, letter in enumerate(LETTERS)}
for shape in SHAPES.values():
    shape[0, 0] = shape[-1, -1] = shape[3, 0] = shape[4, -1] = True
SHAPES[" "] = np.zeros((9, 5), bool)


def written(text: str, rng: random.Random) -> np.ndarray:
    """A line image: some letters touch, all stand a little up or down, and there are specks."""
    columns, ends = [np.zeros((14, 3), bool)], []
    for letter in text:
        box = np.zeros((14, SHAPES[letter].shape[1] + (rng.random() < 0.9)), bool)
        top = 2 + rng.randint(0, 1)
        box[top:top + 9, :SHAPES[letter].shape[1]] = SHAPES[letter]
        columns.append(box)
        ends.append(box.shape[1])
    ink = np.concatenate([*columns, np.zeros((14, 3), bool)], axis=1)
    grey = np.where(ink, 60 + rng.randint(0, 40), 240).astype(np.uint8)
    for _ in range(3):
        grey[rng.randrange(14), rng.randrange(grey.shape[1])] = 130
    return grey


def random_text(rng: random.Random) -> str:
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 6))) for _ in range(rng.randint(2, 5)))


@pytest.fixture(scope="module")
def lines(spark):
    rng, rows = random.Random(4), []
    for number in range(260):
        text = random_text(rng)
        rows.append((number, (text, encode_pgm(written(text, rng))), number < 200, 200 <= number < 230, number >= 230))
    rows += [(900, (None, rows[0][1][1]), True, False, False), (901, ("abc", None), True, False, False), (902, ("abc", b"P5\n9 9\n255\nx"), True, False, False),
             (903, ("", rows[0][1][1]), True, False, False), (904, ("abcd" * 20, encode_pgm(written("ab", rng))), True, False, False)]
    return spark.createDataFrame(rows, "sample_id long, lines struct<text: string, im: binary>, train boolean, validation boolean, test boolean")


@pytest.fixture(scope="module")
def trained(spark, lines, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    return transcription.train_recogniser(spark, lines, folder, rounds=3).collect(), spark.read.parquet(folder + "/model")


def test_training_reports_each_round_and_keeps_the_best(trained):
    history, model = trained
    assert [row.round for row in history] == [1, 2, 3] and sum(row.chosen for row in history) == 1
    assert {row.lines for row in history} == {30}
    assert min(row.edits for row in history) == next(row.edits for row in history if row.chosen)
    assert {row.char: row.advance for row in model.collect()} == {letter: shape.shape[1] + 1 for letter, shape in SHAPES.items()}


def test_boxes_of_a_line_share_their_pixels():
    cells = glyphs.boxes(np.eye(14, 40, dtype=bool), glyphs.SHIFTS)
    assert cells.shape == (2 * glyphs.SHIFTS + 1, 40, glyphs.ROWS, glyphs.COLUMNS)
    assert all(np.shares_memory(cells, boxes.reshape(40, -1)) for boxes in cells)
    assert cells[glyphs.SHIFTS, 3, :, 0].argmax() == 3


def test_lines_together_give_what_each_gives_alone(trained):
    model = recogniser.load_model(trained[1])
    rng = random.Random(8)
    texts = [random_text(rng)[:size] for size in (1, 2, 9, 30, 30, 30)] + ["ab" * 200]
    images = [written(text, rng) < 128 for text in texts] + [np.zeros((14, 30), bool)]
    assert glyphs.read_lines(images, model) == [glyphs.read_lines([image], model)[0] for image in images]
    cells, places = [glyphs.boxes(image, glyphs.SHIFTS) for image in images], [[model.chars.index(c) for c in text] for text in texts]
    places.append([0] * 40)  # too long for its image
    for slack in (1, 2):
        assert glyphs.align_lines(cells, places, model, slack) == [glyphs.align(*line, model, slack) for line in zip(cells, places)]


def test_alignment_leaves_out_columns_closed_to_a_character(trained):
    """Most columns of a line leave no room for the characters before or after, so no table of all columns is held."""
    model, rng = recogniser.load_model(trained[1]), random.Random(9)
    texts = ["".join(rng.choices(LETTERS, k=250)) for _ in range(8)]
    cells = [glyphs.boxes(written(text, rng) < 128, glyphs.SHIFTS) for text in texts]
    places = [[model.chars.index(c) for c in text] for text in texts]
    tracemalloc.start()
    found = glyphs.align_lines(cells, places, model, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(found) and peak < 4 * sum(len(text) * boxes.shape[1] for text, boxes in zip(texts, cells)) / 2


def test_reads_lines_that_it_has_not_seen(lines, trained):
    glyphs = recogniser.load_model(trained[1])
    unseen = recogniser.readable_lines(lines.filter("test")).select("sample_id", "text", "im")
    edits, chars = recogniser.read_images(unseen, glyphs).agg(F.sum(F.levenshtein("text", "prediction")), F.sum(F.length("text"))).first()
    assert edits <= 0.02 * chars
    assert recogniser.predictor(glyphs)()([np.ones((14, 40), np.float32)]) == [""]


def test_lines_with_the_same_text_are_dealt_out_evenly(spark, monkeypatch):
    dealt = []

    def kept(df, name):
        dealt.append([row.n for row in df.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()])
        return df

    monkeypatch.setattr(recogniser, "stored", kept)
    image = encode_pgm(written("abc", random.Random(1)))
    lines = spark.createDataFrame([("abc", image, 21)] * 400, "text string, im binary, width int").coalesce(1)
    recogniser.learn_glyphs(lines, rounds=1)
    assert sum(dealt[0]) == 400 and max(dealt[0]) <= 400 / len(dealt[0]) * 1.5 and len(dealt[0]) > 1


def test_all_rounds_read_their_lines_once(spark, lines):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    assert len(recogniser.learn_glyphs(recogniser.readable_lines(lines.mapInArrow(counted, lines.schema)), rounds=2)) == 2
    assert seen.value == lines.count()


def test_ink_is_nearer_to_the_darkest_writing_than_to_the_ground():
    random_bytes = np.random.default_rng(3)
    for size in range(1, 60):
        grey = random_bytes.choice([10, 60, 130, 240], (3, size), p=[0.03, 0.1, 0.07, 0.8]).astype(np.uint8)
        ground, dark = np.median(grey), np.percentile(grey, 5)
        assert np.array_equal(glyphs.inked(grey), (grey < (ground + dark) / 2) & (ground - dark > 20))


def test_nothing_to_learn_from(spark, lines, scratch):
    assert transcription.train_recogniser(spark, lines.limit(0), scratch).collect() == []
    assert spark.read.parquet(scratch + "/model").collect() == []


def test_transcribed_pages_change_only_in_their_texts(spark, trained, scratch):
    rng, texts = random.Random(9), ["abc fed", "gh ab", "dead beef"]
    page = np.full((80, 120), 240, np.uint8)
    body = ""
    for number, text in enumerate(texts):
        line = written(text, rng)
        page[5 + 20 * number:19 + 20 * number, 4:4 + line.shape[1]] = line
        box = f"4,{4 + 20 * number} {4 + line.shape[1]},{4 + 20 * number} {4 + line.shape[1]},{20 + 20 * number} 4,{20 + 20 * number}"
        old = ["<TextEquiv><Unicode>old &amp; wrong</Unicode></TextEquiv>", "<TextEquiv><Unicode/></TextEquiv>", ""][number]
        body += f'<TextLine id="l{number}"><Coords points="{box}"/>{old}</TextLine>\r\n'
    xml = (f'<?xml version="1.0" encoding="{{}}"?>\r\n<PcGts xmlns="http://schema.primaresearch.org/PAGE/gts/pagecontent/2019-07-15"><!-- é -->'
           f'<Page imageFilename="{{}}" imageWidth="120" imageHeight="80"><TextRegion id="r"><Coords points="0,0 9,9"/>{body}'
           '<TextLine id="off"><Coords points="500,500 600,510"/><TextEquiv><Unicode>kept é</Unicode></TextEquiv></TextLine></TextRegion></Page></PcGts>')
    image = b"P5\n# made for a test\n120 80\n255\n" + page.tobytes()
    files = [("file:/scans/w/p.pgm", image), ("file:/scans/w/v/q.pgm", image)]
    files += [(f"file:/scans/w/page/{code}.xml", xml.format(code, "p.pgm").encode(code)) for code in ("utf-8", "utf-16", "windows-1252")]
    files += [("file:/scans/w/v/page/q.xml", xml.format("utf-8", "q.pgm").encode()), ("file:/scans/w/page/none.xml", xml.format("utf-8", "missing.pgm").encode()),
              ("file:/scans/w/page/broken.xml", b"<PcGts><Page>")]
    table = spark.createDataFrame(files, "path string, content binary")
    found = transcription.transcribe_pages(table, "file:/scans", trained[1], scratch)
    read = {(row.path.rsplit("/", 1)[1], row.line_id): row.prediction for row in found.collect()}
    assert len(read) == 20
    for path, content in files[2:7]:
        name = path.rsplit("/", 1)[1]
        expected = parse_document(content)
        for line, text in zip(expected["page"]["regions"][0]["lines"], texts):
            reading = read[name, line["line_id"]]
            assert reading == (None if name == "none.xml" else text)
            line["text"] = line["text"] if reading is None else reading
        assert read[name, "off"] is None
        with open(os.path.join(scratch, "pages", path.removeprefix("file:/scans/")), "rb") as copy:
            assert parse_document(copy.read()) == expected
    assert {row.status for row in scanned_line_images(table, "file:/scans").filter("path like '%none.xml'").collect()} == {"no_image"}
