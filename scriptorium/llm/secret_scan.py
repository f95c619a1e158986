"""Finding credentials in text: by their known forms, and by the entropy of their characters.

Known forms are assignments such as ``token = "..."``, access key ids and long hexadecimal strings.
Other random strings have no form of their own, but their characters are spread more evenly than
those of words.  A window slides over every long string of one character class; its Shannon entropy
follows from counts that change by one character in and one out.  Windows above the class's limit
are joined to spans.  Strings of the allow-list, such as UUIDs and placeholders, give no such spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import floor, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms: pattern, the group whose length counts, and the least length of a secret.
KNOWN_FORMS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Random-looking strings that are no secrets: UUIDs, labelled digests, alphabets, placeholders.
ALLOWED = (r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}", r"sha(?:1|256|384|512)[-_=].*",
           r"(?i:.*(?:example|sample|placeholder|abcdefgh|01234567|x{6}).*)")
#: Entropies are summed as whole numbers of this part of a bit, so that sliding adds no rounding errors.
_PARTS = 1 << 32


@dataclass(frozen=True)
class CharacterClass:
    """Strings of ``characters`` hold a secret where ``window`` of them have an entropy of ``bits`` or more."""

    kind: str
    characters: str
    window: int
    bits: float


#: 32 decimal digits reach 3.3 bits only when spread evenly, random hexadecimal ones nearly always.
#: 24 random characters of Base64 have 4.2 bits, identifiers, paths and words below 4.
CLASSES = (CharacterClass("random_hex", "0-9A-Fa-f", 32, 3.3), CharacterClass("random_text", "A-Za-z0-9+/_-", 24, 4.0))


@lru_cache(maxsize=4096)
def _weight(count: int) -> int:
    return round(count * log2(count) * _PARTS) if count else 0


def random_spans(text: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Joined spans of all windows of ``text`` whose characters have an entropy of at least ``bits``."""
    if len(text) < window:
        return
    most = floor((log2(window) - bits) * window * _PARTS)
    counts = Counter(text[:window])
    weight = sum(map(_weight, counts.values()))
    start = end = -1
    for place in range(len(text) - window + 1):
        if place:
            gone, new = text[place - 1], text[place + window - 1]
            weight += _weight(counts[gone] - 1) - _weight(counts[gone])
            counts[gone] -= 1
            weight += _weight(counts[new] + 1) - _weight(counts[new])
            counts[new] += 1
        if weight <= most:
            if place > end:
                if end > 0:
                    yield start, end
                start = place
            end = place + window
    if end > 0:
        yield start, end


def _covered(found: list[tuple[int, str, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the parts of a text that spans cover, without overlaps."""
    starts, ends = [], []
    for start, _, end in sorted(found):
        if ends and start <= ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


class SecretFinder:
    """Finds the spans of secrets in single texts."""

    def __init__(self, classes: Sequence[CharacterClass], allowed: Sequence[str]):
        self.classes = [(kind, re.compile(f"(?<![{kind.characters}])[{kind.characters}]{{{kind.window},}}")) for kind in classes]
        self.allowed = re.compile("|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)", re.DOTALL)
        self.order = {kind: place for place, kind in enumerate([*KNOWN_FORMS, *(each.kind for each in classes)])}

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        """All secrets of a text as (start, kind, end), in code points."""
        found = [(match.start(), kind, match.end()) for kind, (form, group, least) in KNOWN_FORMS.items()
                 for match in form.finditer(text) if match.end(group) - match.start(group) >= least]
        for kind, candidates in self.classes:
            starts, ends = _covered(found)
            for candidate in candidates.finditer(text):
                if self.allowed.fullmatch(candidate[0]):
                    continue
                for start, end in random_spans(candidate[0], kind.window, kind.bits):
                    start, end = start + candidate.start(), end + candidate.start()
                    next_ = bisect_right(ends, start)
                    if next_ == len(ends) or starts[next_] >= end:
                        found.append((start, kind.kind, end))
        return sorted(found, key=lambda span: (span[0], self.order[span[1]]))


def _scan(finder: SecretFinder):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": name, "start": start, "end": end} for start, name, end in finder.spans(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "secrets"])
    return run


def scan_secrets(docs: DataFrame, classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where secrets lie in every text.

    Returns one row per input row: ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` by start, then
    by kind in the order of ``KNOWN_FORMS`` and ``classes``; offsets are code points, ``end`` is exclusive.
    The allow-list holds patterns for entire strings; it and overlaps with known forms suppress only random strings.

    Null and empty texts have no secrets, repeated rows are scanned each, null ids are kept, an empty table gives an
    empty table, and other columns play no part.  Long texts are scanned whole, in time that grows with their length.
    """
    chosen = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    return chosen.mapInArrow(_scan(SecretFinder(classes, allowed)),
                             f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def listed(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
