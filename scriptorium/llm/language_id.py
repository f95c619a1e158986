"""Language identification by cross-parsing.

Text of each known language is held in a suffix automaton.  A text is cut, left to right, into
the longest phrases that occur in that language's sample.  The language that needs the fewest phrases per
character explains the text best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from scriptorium.llm.tables import row_key
from scriptorium.llm.wordhash import slices

UNKNOWN = "und"
_SEGMENT = 512  # characters parsed in one run; a phrase ends with its segment


@dataclass(frozen=True)
class LanguageModel:
    """The sample text of each language, in the order of their names."""

    languages: tuple[str, ...]
    samples: tuple[str, ...]


def learn(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
          texts: int = 64, characters: int = 1000) -> LanguageModel:
    """Sample text per language: of ``texts`` different rows, up to ``characters`` each.

    The sample is bounded on purpose: it is the model, which every worker holds.  It is chosen by
    a hash of the text, so it covers the whole table.  Rows without a label or text teach nothing.
    """
    rows = labelled.select(F.col(f"`{language_column}`").alias("lang"), row_key(id_column, text_column).alias("row_key"),
                           F.xxhash64(f"`{text_column}`").alias("draw"), (F.length(f"`{text_column}`") >= 200).alias("long"),
                           F.col(f"`{text_column}`").alias("text")).filter("lang is not null and length(text) > 0")
    order = Window.partitionBy("lang").orderBy(F.desc("long"), "draw")
    different = rows.groupBy("lang", "long", "draw").agg(F.min("row_key").alias("row_key"))
    drawn = [row.row_key for row in different.withColumn("place", F.row_number().over(order))
             .filter(F.col("place") <= texts).select("row_key").collect()]
    found = rows.filter(F.col("row_key").isin(drawn)).select("lang", F.substring("text", 1, characters).alias("text")).distinct()
    samples: dict[str, list[str]] = {}
    for row in sorted(found.collect()):
        samples.setdefault(row.lang, []).append(row.text)
    return LanguageModel(tuple(sorted(samples)), tuple("\n".join(samples[lang]) for lang in sorted(samples)))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter's code point, and 32 for what is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            lower = character.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _codes(text: bytes) -> np.ndarray:
    """UTF-32 text as lower-case letters, with one space for every run of other characters."""
    codes = _letters()[np.frombuffer(text, dtype="<u4")]
    other = codes == 32
    other[1:] &= codes[:-1] == 32
    other[:1] = False
    return codes[~other]


def _automaton(codes: list[int]) -> tuple[list[dict[int, int]], int]:
    """The suffix automaton of a text: transitions per state, state 0 being the start."""
    moves, links, longest, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = links[at]
        if at >= 0:
            target = moves[at][code]
            if longest[target] == longest[at] + 1:
                links[state] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[at] + 1)
                links.append(links[target])
                links[target] = links[state] = clone
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = clone
                    at = links[at]
        last = state
    return moves, len(moves)


class _Parser:
    """All languages' automata as one transition table, to step through many texts at once."""

    def __init__(self, model: LanguageModel):
        samples = [_codes(sample.encode("utf-32-le")) for sample in model.samples]
        alphabet = np.unique(np.concatenate(samples)) if samples else np.zeros(0, np.uint32)
        # column 0: a character no sample has; last column: beyond the end of a text
        self.column = np.zeros(0x110000, dtype=np.int32)
        self.column[alphabet] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 2
        self.starts, tables, base = [], [], 1
        for sample in samples:
            moves, size = _automaton(self.column[sample].tolist())
            table = np.zeros((size, self.width), dtype=np.int32)
            for state, targets in enumerate(moves):
                if targets:
                    table[state, list(targets)] = [base + target for target in targets.values()]
            table[:, -1] = base
            self.starts.append(base)
            tables.append(table)
            base += size
        self.table = np.concatenate([np.zeros((1, self.width), np.int32), *tables]).ravel()

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        sizes = np.array([len(text) for text in texts])
        pieces = -(-sizes // _SEGMENT)
        padded = np.full(int(pieces.sum()) * _SEGMENT, self.width - 1, dtype=np.int32)
        begins = np.concatenate([[0], np.cumsum(pieces)[:-1]]) * _SEGMENT
        for begin, text in zip(begins, texts):
            padded[begin:begin + len(text)] = self.column[text]
        steps = np.ascontiguousarray(padded.reshape(-1, _SEGMENT).T)
        filled = np.repeat(np.arange(len(texts)), pieces)
        result = np.zeros((len(texts), len(self.starts)))
        for language, start in enumerate(self.starts):
            state = np.full(steps.shape[1], start, dtype=np.int64)
            count = np.ones(steps.shape[1], dtype=np.int64)
            for column in steps:
                following = self.table[state * self.width + column]
                ended = np.flatnonzero(following == 0)
                count[ended] += 1
                again = self.table[start * self.width + column[ended]]
                following[ended] = np.where(again == 0, start, again)
                state = following.astype(np.int64)
            np.add.at(result[:, language], filled, count)
        return result


@lru_cache(maxsize=1)
def _parser(model: LanguageModel) -> _Parser:
    return _Parser(model)


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``doc_id, lang_pred, score``.

    ``score`` is how far the best language is ahead: 1 less its phrases over those of the runner-up,
    from 0 (a tie, which the first name wins) to 1.  Texts that are null or have no letter, and all texts when the
    model knows no language, get ``und`` and score 0.  One row per input row, repeated ones too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(model)
        for batch in slices(batches, "text"):
            texts = [_codes(text.encode("utf-32-le")) for text in pc.fill_null(batch.column("text"), "").to_pylist()]
            known = np.array([bool((text != 32).any()) for text in texts], dtype=bool) & bool(model.languages)
            best, scores = np.full(len(texts), -1), np.zeros(len(texts))
            if known.any():
                needed = parser.phrases([text for text, is_known in zip(texts, known) if is_known])
                best[known] = needed.argmin(axis=1)
                ranked = np.sort(needed, axis=1)
                scores[known] = 1 - ranked[:, 0] / ranked[:, 1] if ranked.shape[1] > 1 else 1
            names = [model.languages[place] if place >= 0 else UNKNOWN for place in best]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    chosen = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    return chosen.mapInArrow(run, T.StructType([chosen.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                                                T.StructField("score", T.DoubleType())]))
