"""Writing conversations as training text with a loss mask, and reading them back.

A template says how a turn of each role begins and ends and whether its text is learnt.  A finite-state machine over
the roles checks the order of turns.  Control strings inside texts are escaped with a backslash, so that
the written text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ESCAPED = r"(\\|###|</turn>)"
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+):\n((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)


@dataclass(frozen=True)
class ChatTemplate:
    """Which roles are learnt, and which may follow which.

    ``moves`` maps a state and a role to the next state; a conversation is in order if every turn has a
    move from ``start`` on and the last state is in ``final``.
    """

    learnt: frozenset[str] = frozenset({"assistant"})
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "briefed", ("start", "user"): "asked", ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})
    start: str = "start"
    final: frozenset[str] = frozenset({"asked", "answered"})


def unescaped(text: Column) -> Column:
    """Undo the escaping of written text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_column: str = "conv_id",
                         turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Write every conversation as segments of text: ``conv_id, segments, in_order``.

    ``segments`` is an array of (text, loss); its texts joined are the training text, and those with
    ``loss`` are what is learnt: the texts of learnt roles and nothing else.  ``in_order`` tells whether
    the turns follow the template's order; conversations out of order are written all the same.

    Turns are sorted by number, then role and text, so ties have one order.  Null texts and roles count as
    empty, repeated rows are turns of their own, and rows without a conversation id form one conversation.
    """
    said = F.struct(F.col(f"`{turn_column}`").alias("turn"), F.coalesce(F.col(f"`{role_column}`"), F.lit("")).alias("role"),
                    F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(f"`{id_column}`").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        role = F.regexp_replace(turn["role"], r"(\\|:|###|</turn>)", r"\\$1")
        return F.array(segment(F.concat(F.lit("### "), role, F.lit(":\n")), F.lit(False)),
                       segment(F.regexp_replace(turn["text"], _ESCAPED, r"\\$1"), turn["role"].isin(*template.learnt)),
                       segment(F.lit("</turn>\n"), F.lit(False)))

    moves = F.create_map(*(F.lit(part) for (state, role), following in template.moves.items() for part in (f"{state}\n{role}", following)))
    state = F.aggregate("turns", F.lit(template.start), lambda state, turn: F.coalesce(
        F.try_element_at(moves, F.concat(state, F.lit("\n"), turn["role"])), F.lit("out of order")))
    return grouped.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"),
                          state.isin(*template.final).alias("in_order"))


def training_text(segments: Column) -> Column:
    """The written text of a conversation."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda segment: segment["loss"]), lambda segment: unescaped(segment["text"])), "")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def plain(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        turns = [[{"role": plain(role), "text": plain(text)} for role, text in _TURN.findall(written or "")]
                 for written in batch.column("written").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, kind)], names=[*batch.schema.names, "turns"])


def read_conversations(written: DataFrame) -> DataFrame:
    """Read turns back from column ``written``: adds ``turns``, an array of (role, text), in place of a column of that name.

    Null and empty texts have no turns; an empty table gives an empty table.
    """
    written = written.drop("turns")
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return written.mapInArrow(_read, T.StructType([*written.schema.fields, T.StructField("turns", T.ArrayType(turn))]))
