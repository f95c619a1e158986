"""Ready-to-run jobs over a folder of stored tables.

Each function takes a session and the folder holding the collection's Parquet tables
(``<folder>/<table>.parquet``), reads what it needs and returns the job's DataFrame.  The
operators they call take DataFrames; these wrappers only fix where the tables come from and the
default parameters.  Jobs that publish files write under ``target`` and keep their run state
under ``work_dir``; both default to a fresh folder below the session's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators import alignment, blocks, conversion, datasets, layout, line_images, models, rates, recogniser
from scriptorium.plans import conversion as conversion_runs
from scriptorium.plans import corpus as corpus_runs
from scriptorium.plans import datasets as dataset_runs
from scriptorium.plans import recognition, transcription
from scriptorium.session import run_folder
from scriptorium.streaming import conversion as conversion_stream
from scriptorium.streaming import recognitions as recognition_stream
from scriptorium.sources.tables import read_table

# Folder under which the export roots (abbreviated, expanded, repolygonized, alto_export) were
# listed; corpus_files paths start with it.
EXPORT_BASE = "file:/data/htr"
# Where the scanned pages of the stored listing lie.
SCAN_BASE = "file:/data/scans"
# The export root converted by default: the abbreviated transcriptions.
DEFAULT_ROOT = EXPORT_BASE + "/abbreviated"


def _recognitions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "recognitions")


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "corpus_files")


def _folders(spark: SparkSession, name: str, target: str | None, work_dir: str | None) -> tuple[str, str]:
    run = run_folder(spark, name) if target is None or work_dir is None else None
    return target or f"{run}/published", work_dir or f"{run}/state"


# Recogniser evaluation -------------------------------------------------------------------

def line_error_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Edit distance, truth length and character error rate for every scored line."""
    return rates.line_error_rates(_recognitions(spark, tables))


def char_accuracy(spark: SparkSession, tables: str, by: str | list[str] = "model") -> DataFrame:
    """Corpus CER, accuracy (1 - CER, not clamped) and totals per group of current rows."""
    return rates.char_accuracy(_recognitions(spark, tables), by)


def caseless_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """char_accuracy after lower-casing both texts with the full Unicode case mapping."""
    return rates.caseless_accuracy(_recognitions(spark, tables))


def word_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus word error rate and word accuracy per group."""
    return rates.word_accuracy(_recognitions(spark, tables))


def model_leaderboard(spark: SparkSession, tables: str, split: str = "test") -> DataFrame:
    """Models ranked on one split by character accuracy, with CER, word accuracy and size."""
    return rates.model_leaderboard(_recognitions(spark, tables), read_table(spark, tables, "line_records"), split)


def model_dataset_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Character and word error rate of every model on every dataset."""
    return rates.model_dataset_matrix(_recognitions(spark, tables))


def model_dataset_leaderboard(spark: SparkSession, tables: str, split: str = "test") -> DataFrame:
    """Per dataset, the models ranked by character accuracy on that dataset's split."""
    return rates.model_dataset_leaderboard(_recognitions(spark, tables), _lines(spark, tables), split)


def compare_model_pairs(spark: SparkSession, tables: str, split: str = "test") -> DataFrame:
    """For every two models, their errors on exactly the lines that both have read."""
    return rates.compare_model_pairs(_recognitions(spark, tables), _lines(spark, tables), split)


def sample_predictions(spark: SparkSession, tables: str, n: int = 5, seed: int = 0, split: str = "test") -> DataFrame:
    """Up to n seeded random recognised lines per model, for review."""
    return rates.sample_predictions(_recognitions(spark, tables), _lines(spark, tables), n, seed, split)


def approx_cer_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of line CER per model."""
    return rates.approx_cer_quantiles(_recognitions(spark, tables))


def recognition_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Failed current rows per model and error message, with the time range of the failures."""
    return rates.recognition_failures(_recognitions(spark, tables))


def worst_samples(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Per model the n lines with the highest CER, ties by dataset then sample_id."""
    return rates.worst_samples(_recognitions(spark, tables), n)


def samples_with_text(spark: SparkSession, tables: str, value: str = "am", n: int = 5) -> DataFrame:
    """Per model the first n lines (by dataset, sample_id) whose truth contains value."""
    return rates.samples_with_text(_recognitions(spark, tables), value, n)


def best_checkpoint(spark: SparkSession, tables: str, split: str = "test") -> DataFrame:
    """Per checkpoint family, the model with the best character accuracy on split."""
    return rates.best_checkpoint(_recognitions(spark, tables), read_table(spark, tables, "line_records"),
                                 models.last_accuracy(read_table(spark, tables, "model_cards")), split)


def align_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every scored line with its character alignment."""
    return alignment.align_lines(_recognitions(spark, tables))


def error_events(spark: SparkSession, tables: str) -> DataFrame:
    """One row per unequal aligned pair, with its position, kind and label."""
    return alignment.error_events(_recognitions(spark, tables))


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count of each unequal (truth, prediction) character pair per model, with its label."""
    return alignment.confusion_counts(_recognitions(spark, tables))


def error_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total errors and distinct error labels per model with at least one scored line."""
    return alignment.error_totals(_recognitions(spark, tables))


def top_errors(spark: SparkSession, tables: str, top_n: int = 20) -> DataFrame:
    """Commonest error labels per model, as a percentage of all that model's errors."""
    return alignment.top_errors(_recognitions(spark, tables), top_n)


def confusion_matrix(spark: SparkSession, tables: str, top_n: int = 20) -> DataFrame:
    """Dense top_n x top_n substitution matrix per model over its most error-prone truth characters."""
    return alignment.confusion_matrix(_recognitions(spark, tables), top_n)


def compare_errors(spark: SparkSession, tables: str, top_n: int = 10) -> DataFrame:
    """Top error labels pooled over all models, with each model's count or 0."""
    return alignment.compare_errors(_recognitions(spark, tables), top_n)


def samples_with_error(spark: SparkSession, tables: str, value: str = "m →", n: int = 5) -> DataFrame:
    """Per model the first n lines (by dataset, sample_id) with a mismatch whose label contains
    value."""
    return alignment.samples_with_error(_recognitions(spark, tables), value, n)


def highlight_errors(spark: SparkSession, tables: str, open_mark: str = "[", close_mark: str = "]") -> DataFrame:
    """Lines with mismatches, the prediction marked: wrong characters bracketed, deletions as '_'."""
    return alignment.highlight_errors(_recognitions(spark, tables), open_mark, close_mark)


def character_performance(spark: SparkSession, tables: str, top_n: int = 20, min_occurrences: int = 5) -> DataFrame:
    """Per model and truth character: occurrences, errors, error rate and accuracy."""
    return alignment.character_performance(_recognitions(spark, tables), top_n, min_occurrences)


def block_error_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per scored line: truth length, block errors and their ratio (null for an empty truth)."""
    return blocks.block_error_rates(_recognitions(spark, tables))


def error_by_length(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Per model, mean block error rate and line count in equal-width buckets of truth length."""
    return blocks.error_by_length(_recognitions(spark, tables), bins)


def legacy_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Per model: the legacy character error rate (0 for an empty corpus), accuracy, totals and its
    commonest error labels."""
    return blocks.legacy_evaluation(_recognitions(spark, tables))


def legacy_confusions(spark: SparkSession, tables: str) -> DataFrame:
    """Legacy confusion counts per model and (truth, predicted) character, gaps as null."""
    return blocks.legacy_confusions(_recognitions(spark, tables))


# Model cards -----------------------------------------------------------------------------

def read_model_history(spark: SparkSession, tables: str) -> DataFrame:
    """Long table of all histories: series 'accuracy' or the metric name, by list position."""
    return models.read_model_history(read_table(spark, tables, "model_cards"))


def model_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per model: spec, type, alphabet size, epochs, best and last accuracy, input shape."""
    return models.model_summary(read_table(spark, tables, "model_cards"))


def training_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Metric histories, without metrics that never have a valid value for that model."""
    return models.training_curves(read_table(spark, tables, "model_cards"))


def compare_training_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Union of metric histories, keeping metric names present for every model with a history."""
    return models.compare_training_metrics(read_table(spark, tables, "model_cards"))


# Page layouts ----------------------------------------------------------------------------

def read_page_layouts(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """One row per PAGE file: header, image, size, counts and reading order."""
    return layout.read_page_layouts(_files(spark, tables), base)


def read_page_lines(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """One row per TextLine with its region, positions, polygon, baseline and exact text."""
    return layout.read_page_lines(_files(spark, tables), base)


def region_boxes(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """One row per TextRegion: box, type and the page-level tag number of that type."""
    return layout.region_boxes(_files(spark, tables), base)


def reading_order_text(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """Per page: lines numbered by reading order and the page text rebuilt from them."""
    return layout.reading_order_text(_files(spark, tables), base)


def concordance(spark: SparkSession, tables: str, base: str = EXPORT_BASE, context: int = 5) -> DataFrame:
    """Every word of the expanded transcriptions with its place and the words around it."""
    return layout.concordance(_files(spark, tables), base, context=context)


def extract_annotations(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """One row per entry of the custom attribute of every region and line, spans resolved."""
    return layout.extract_annotations(_files(spark, tables), base)


def pair_transcriptions(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """Abbreviated and expanded text of every line key present in either variant."""
    return layout.pair_transcriptions(_files(spark, tables), base)


def variant_agreement(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """Per work, the character error rate of the abbreviated text against the expanded one."""
    return layout.variant_agreement(_files(spark, tables), base)


def abbreviation_lexicon(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """Abbreviated word forms and their expansions, from lines with equal word counts."""
    return layout.abbreviation_lexicon(_files(spark, tables), base)


def compare_geometry(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """Per page present in both versions: lines added, removed, reshaped or without baseline."""
    return layout.compare_geometry(_files(spark, tables), base)


def read_alto_corpus(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """One row per ALTO TextBlock with its box, polygon, tag-resolved type and text."""
    return layout.read_alto_corpus(_files(spark, tables), base)


def read_manifests(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """One row per page of every METS manifest, with document metadata and resolved files."""
    return layout.read_manifests(_files(spark, tables), base)


def export_alto(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """Every PAGE page as an ALTO v4 document, with its block and line counts."""
    return conversion.export_alto(_files(spark, tables), base)


def reexport_alto(spark: SparkSession, tables: str) -> DataFrame:
    """Every ALTO document written anew as ALTO v4, with its block and line counts."""
    return conversion.reexport_alto(_files(spark, tables))


def verify_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Each file listed in a scan folder's manifest: ok, missing or altered since the export."""
    return layout.verify_exports(read_table(spark, tables, "scan_files"))


def load_corpus_tables(spark: SparkSession, tables: str, base: str = EXPORT_BASE, folder: str | None = None) -> DataFrame:
    """Store pages, regions, lines and quarantine under folder; return the per-file status (page,
    other or malformed) with region, line and character counts."""
    folder = folder or run_folder(spark, "load_corpus_tables") + "/tables"
    return corpus_runs.load_corpus_tables(spark, _files(spark, tables), base, folder)


# Corpus conversion -----------------------------------------------------------------------

def scan_work_files(spark: SparkSession, tables: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Each listed image or XML file of an export root with its work, name, stem and kind."""
    return conversion.scan_work_files(_files(spark, tables), root)


def detect_page_xml(spark: SparkSession, tables: str, strict: bool = True) -> DataFrame:
    """Every .xml file: whether it parses, its root element and whether it is PAGE XML."""
    return conversion.detect_page_xml(_files(spark, tables), strict)


def match_images(spark: SparkSession, tables: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every listed XML file of an export root with its page image and how it matched."""
    return conversion.match_images(_files(spark, tables), root)


def strip_vendor_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Every well-formed .xml file without its vendor metadata element, kept as removed."""
    return conversion.strip_vendor_metadata(_files(spark, tables))


def convert_page_version(spark: SparkSession, tables: str, version: str = "2019-07-15",
                         base: str = EXPORT_BASE) -> DataFrame:
    """Every PAGE file migrated to version (2019-07-15 by default, or back to 2013-07-15)."""
    return conversion.convert_page_version(_files(spark, tables), base, version)


def assign_page_ids(spark: SparkSession, tables: str, prefix: str = "pc-", start: int = 0, end: int = 7,
                    base: str = EXPORT_BASE) -> DataFrame:
    """Every PAGE file with pcGtsId set to prefix plus characters start..end of its name."""
    return conversion.assign_page_ids(_files(spark, tables), base, prefix, start, end)


def work_summary(spark: SparkSession, tables: str, root: str = DEFAULT_ROOT, strict: bool = True) -> DataFrame:
    """Per work: images, XML files, processed, skipped, without image and errors."""
    return conversion.work_summary(_files(spark, tables), root, strict)


def run_summary(spark: SparkSession, tables: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """The run line of a conversion that writes nothing: no work can fail in it."""
    return conversion.run_summary(_files(spark, tables), root)


def write_work_files(spark: SparkSession, tables: str, root: str = DEFAULT_ROOT, target: str | None = None,
                     work_dir: str | None = None) -> DataFrame:
    """Copy every listed image and PAGE file byte for byte to target/work/name."""
    target, work_dir = _folders(spark, "write_work_files", target, work_dir)
    return conversion_runs.write_work_files(_files(spark, tables), root, target, work_dir)


def convert_corpus(spark: SparkSession, tables: str, root: str = DEFAULT_ROOT, target: str | None = None,
                   work_dir: str | None = None) -> DataFrame:
    """Convert one export root: publish images and upgraded PAGE files flat per work under
    target; one status row per listed XML file (reports are stored beside the run state)."""
    target, work_dir = _folders(spark, "convert_corpus", target, work_dir)
    return conversion_runs.convert_corpus(spark, _files(spark, tables), root, target, work_dir)["files"]


def convert_corpus_alto(spark: SparkSession, tables: str, root: str = DEFAULT_ROOT, target: str | None = None,
                        work_dir: str | None = None) -> DataFrame:
    """convert_corpus that also publishes every processed PAGE file as ALTO v4; one row per
    processed file with its ALTO path, block and line counts and page size."""
    target, work_dir = _folders(spark, "convert_corpus_alto", target, work_dir)
    return conversion_runs.convert_corpus(spark, _files(spark, tables), root, target, work_dir,
                                          with_alto=True)["alto"]


# Line datasets ---------------------------------------------------------------------------

def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "line_records")


def read_line_dataset(spark: SparkSession, tables: str, split: str | None = None) -> DataFrame:
    """Every row with its text, masks and decoded image size; invalid images flagged."""
    return datasets.read_line_dataset(_lines(spark, tables), split)


def filter_split(spark: SparkSession, tables: str, split: str = "validation", dataset: str | None = None) -> DataFrame:
    """Rows of one split (by its mask), optionally of one dataset."""
    return datasets.filter_split(_lines(spark, tables), split, dataset)


def sample_lines(spark: SparkSession, tables: str, n: int = 3, seed: int = 0) -> DataFrame:
    """Up to n seeded random rows per split, without replacement."""
    return datasets.sample_lines(_lines(spark, tables), n, seed)


def dataset_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per dataset: stored metadata without the alphabet, stored alphabet size and row counts."""
    return datasets.dataset_profile(_lines(spark, tables), read_table(spark, tables, "dataset_meta"))


def explore_dataset(spark: SparkSession, tables: str, n: int = 3, seed: int = 0, folder: str | None = None) -> DataFrame:
    """Up to n seeded random lines of each split of every dataset; the profile of every dataset is
    stored as folder/profile."""
    found = dataset_runs.explore_dataset(_lines(spark, tables), read_table(spark, tables, "dataset_meta"), n, seed)
    folder = folder or run_folder(spark, "explore_dataset")
    found["profile"].write.mode("overwrite").parquet(f"{folder}/profile")
    return found["samples"]


def load_dataset_files(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Load line dataset files into one line table; their metadata and the paths of unreadable files
    are stored under folder."""
    folder = folder or run_folder(spark, "load_dataset_files")
    return dataset_runs.load_dataset_files(spark, read_table(spark, tables, "dataset_files"), folder)


def dataset_alphabet(spark: SparkSession, tables: str) -> DataFrame:
    """Count of every code point of the transcriptions per dataset."""
    return datasets.dataset_alphabet(_lines(spark, tables))


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct words (HyperLogLog++, mergeable per task) and exact word count per
    dataset."""
    return datasets.approx_distinct_words(_lines(spark, tables))


def normalize_text(spark: SparkSession, tables: str, rule_set: str = "diplomatic_to_normal") -> DataFrame:
    """Every row's text with one rule set applied in order; null stays null."""
    return datasets.normalize_text(_lines(spark, tables), read_table(spark, tables, "norm_rules"), rule_set)


def prepare_line_images(spark: SparkSession, tables: str, height: int = 48) -> DataFrame:
    """Grey, Lanczos-resized to height (aspect kept), scaled to 0-1: sizes and mean per valid image."""
    return datasets.prepare_line_images(_lines(spark, tables), height)


def batch_lines(spark: SparkSession, tables: str, batch_size: int = 8) -> DataFrame:
    """Consecutive valid images per shard in padded batches, widest first within a batch."""
    return datasets.batch_lines(_lines(spark, tables), batch_size)


def padded_batches(spark: SparkSession, tables: str, batch_size: int = 8) -> DataFrame:
    """All readable line images as zero-padded pixel batches per split, with texts and true widths."""
    return datasets.padded_batches(read_table(spark, tables, "training_lines"), batch_size)


def write_line_dataset(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write line rows as shards under folder/<dataset>/ and report per dataset."""
    folder = folder or run_folder(spark, "write_line_dataset") + "/shards"
    return dataset_runs.write_line_dataset(spark, _lines(spark, tables), folder)


def extract_line_images(spark: SparkSession, tables: str, base: str = EXPORT_BASE) -> DataFrame:
    """One row per text line of every PAGE file: its clipped box and, when the page image decodes,
    the cropped grey line image as PGM bytes."""
    return line_images.extract_line_images(_files(spark, tables), base)


def build_line_dataset(spark: SparkSession, tables: str, base: str = EXPORT_BASE, folder: str | None = None) -> DataFrame:
    """Turn transcribed pages and their page images into line dataset shards."""
    folder = folder or run_folder(spark, "build_line_dataset") + "/shards"
    return dataset_runs.build_line_dataset(spark, _files(spark, tables), base, folder)


# Recognition -----------------------------------------------------------------------------

def train_recognizer(spark: SparkSession, tables: str, folder: str | None = None, rounds: int = 2) -> DataFrame:
    """Train a recogniser on the training lines; returns validation errors per round and stores the best model."""
    return transcription.train_recogniser(spark, read_table(spark, tables, "training_lines"), folder or run_folder(spark, "train_recognizer"), rounds)


def _trained_recognisers(spark: SparkSession, tables: str, rounds: int) -> dict:
    lines = recogniser.readable_lines(read_table(spark, tables, "training_lines").filter("train"))
    return {f"glyphs_round_{number}": recogniser.predictor(glyphs) for number, glyphs in enumerate(recogniser.learn_glyphs(lines, rounds), 1)}


def recognize_lines(spark: SparkSession, tables: str, split: str = "test", recognisers: dict | None = None, folder: str | None = None) -> DataFrame:
    """One stored prediction per model and line of a split; without ``recognisers``, those of two training rounds."""
    recognisers = recognisers or _trained_recognisers(spark, tables, rounds=2)
    lines = read_table(spark, tables, "training_lines").filter(F.col(split)).withColumn("dataset", F.lit("training_lines"))
    folder = folder or run_folder(spark, "recognize_lines")
    recognition.recognize_lines(lines, recognisers, height=None).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def evaluate_models(spark: SparkSession, tables: str, split: str = "validation", recognisers: dict | None = None,
                    folder: str | None = None) -> DataFrame:
    """Run every recogniser over a split, store its predictions, and report rates and errors per model."""
    recognisers = recognisers or _trained_recognisers(spark, tables, rounds=2)
    lines = read_table(spark, tables, "training_lines").withColumn("dataset", F.lit("training_lines"))
    return recognition.evaluate_models(spark, lines, recognisers, folder or run_folder(spark, "evaluate_models"), split, height=None)["report"]


def transcribe_pages(spark: SparkSession, tables: str, base: str = SCAN_BASE, folder: str | None = None) -> DataFrame:
    """Read the lines of all scanned pages with a recogniser trained on the training lines; PAGE files with the
    readings are written below ``folder``."""
    folder = folder or run_folder(spark, "transcribe_pages")
    train_recognizer(spark, tables, folder)
    return transcription.transcribe_pages(read_table(spark, tables, "scan_files"), base, spark.read.parquet(f"{folder}/model"), folder)


# Streams ---------------------------------------------------------------------------------

def _stream_folders(spark: SparkSession, name: str, state_dir: str | None, checkpoint_dir: str | None) -> tuple[str, str]:
    run = run_folder(spark, name) if state_dir is None or checkpoint_dir is None else None
    return state_dir or f"{run}/state", checkpoint_dir or f"{run}/checkpoint"


def upsert_recognitions(spark: SparkSession, tables: str, state_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Merge the arrived recognition rows into the stored predictions table (state_dir/merged)."""
    state_dir, checkpoint_dir = _stream_folders(spark, "upsert_recognitions", state_dir, checkpoint_dir)
    source = recognition_stream.table_stream(spark, f"{tables.rstrip('/')}/recognitions.parquet")
    return recognition_stream.upsert_recognitions(spark, source, state_dir, checkpoint_dir)


def leaderboard_stream(spark: SparkSession, tables: str, state_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Keep the per-model leaderboard current while rows arrive; returns the board so far."""
    state_dir, checkpoint_dir = _stream_folders(spark, "leaderboard_stream", state_dir, checkpoint_dir)
    source = recognition_stream.table_stream(spark, f"{tables.rstrip('/')}/recognitions.parquet")
    return recognition_stream.leaderboard_stream(spark, source, state_dir, checkpoint_dir)


def daily_error_stream(spark: SparkSession, tables: str, state_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Per-model daily CER by recognition time, counting rows up to lateness late."""
    state_dir, checkpoint_dir = _stream_folders(spark, "daily_error_stream", state_dir, checkpoint_dir)
    source = recognition_stream.table_stream(spark, f"{tables.rstrip('/')}/recognitions.parquet")
    return recognition_stream.daily_error_stream(spark, source, state_dir, checkpoint_dir)


def convert_corpus_stream(spark: SparkSession, tables: str, root: str = DEFAULT_ROOT, target: str | None = None,
                          state_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Convert arriving export files continuously; returns the resolved per-file status rows."""
    state_dir, checkpoint_dir = _stream_folders(spark, "convert_corpus_stream", state_dir, checkpoint_dir)
    target = target or f"{state_dir.rsplit('/', 1)[0]}/published"
    source = recognition_stream.table_stream(spark, f"{tables.rstrip('/')}/corpus_files.parquet")
    return conversion_stream.convert_corpus_stream(spark, source, root, target, state_dir, checkpoint_dir)
