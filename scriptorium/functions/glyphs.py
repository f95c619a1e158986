"""Finding known characters in binary line images: evidence per place, best readings and alignments.

A glyph is the chance of ink in each cell of a small box, and the columns to the next character.
The evidence for a glyph at a place is the logarithm of how much likelier the pixels under it are
than on empty ground.  Touching characters stand one column closer than usual.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Cells of a glyph's box.
ROWS, COLUMNS = 14, 10
#: Chance of a speck on empty ground.
SPECK = 0.01
#: Rows that a character may stand above or below its usual place.
SHIFTS = 2
#: Of the table of an alignment, one row in so many is kept; very long lines fit into little memory so.
KEPT_EVERY = 64
#: Columns of all the lines that are read or aligned at once.
BLOCK_COLUMNS = 16_384
#: Lines with more characters are aligned one by one.
LONGEST_IN_BLOCK = 256
#: Logarithmic costs of touching the next character, and of one empty column more than usual.
TOUCHING, WIDER = -2.0, -5.0


@dataclass(frozen=True)
class Glyphs:
    """An alphabet: how often each character was seen, the columns it takes, the gap included, and its chances of ink."""

    chars: list[str]
    seen: np.ndarray
    advances: np.ndarray
    ink: np.ndarray

    @cached_property
    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """What an inked pixel in each cell adds to the evidence, and the evidence of a box without ink."""
        chance = np.clip(self.ink, SPECK, 1 - SPECK)
        used = np.arange(COLUMNS) < self.advances[:, None, None] - 1
        empty = np.where(used, np.log((1 - chance) / (1 - SPECK)), 0)
        inked = np.where(used, np.log(chance / SPECK), 0)
        return (inked - empty).reshape(len(self.chars), -1).astype(np.float32), empty.sum(axis=(1, 2)).astype(np.float32)


def inked(grey: np.ndarray) -> np.ndarray:
    """Pixels of a grey image of bytes nearer to its darkest writing (the 5th percentile) than to its ground (the median)."""
    below, last = np.cumsum(np.bincount(grey.ravel(), minlength=256)), grey.size - 1
    ranks = [last // 2, grey.size // 2, last // 20, min(last // 20 + 1, last)]
    low, high, dark, darker = np.searchsorted(below, ranks, side="right").tolist()
    ground, dark = (low + high) / 2, dark + (darker - dark) * (last / 20 - last // 20)
    return grey < (ground + dark) / 2 if ground - dark > 20 else np.zeros(grey.shape, bool)


def boxes(ink: np.ndarray, shifts: int) -> np.ndarray:
    """All boxes of a line as (shift, column, row, column in it), for so many shifts up and down from its first row."""
    height, width = ink.shape
    padded = np.zeros((max(height, ROWS) + 2 * shifts, width + COLUMNS), np.float32)
    padded[shifts:shifts + height, :width] = ink
    # the rows of a column's boxes lie one after the other, so the boxes of one shift are a matrix without a copy
    columns = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, COLUMNS, axis=1)[:, :width].swapaxes(0, 1))
    return np.lib.stride_tricks.sliding_window_view(columns, ROWS, axis=1).transpose(1, 0, 3, 2)


def evidence(cells: np.ndarray, glyphs: Glyphs, chosen: np.ndarray | None = None) -> np.ndarray:
    """For each glyph, or each ``chosen`` one, and column the best evidence over all shifts."""
    weights, empty = glyphs.weights
    if chosen is not None:
        weights, empty = weights[chosen], empty[chosen]
    best = cells[0].reshape(cells.shape[1], -1) @ weights.T
    for boxes_ in cells[1:]:
        np.maximum(best, boxes_.reshape(len(boxes_), -1) @ weights.T, out=best)
    return np.ascontiguousarray(best.T) + empty[:, None]


def best_shifts(cells: np.ndarray, places: list[int], columns: list[int], glyphs: Glyphs) -> list[int]:
    """The shift with the best evidence for each glyph of ``places`` at its column."""
    under = cells[:, columns].reshape(len(cells), len(columns), -1)
    return np.einsum("sck,ck->sc", under, glyphs.weights[0][places]).argmax(axis=0).tolist()


def blocks(widths: list[int]) -> Iterator[list[int]]:
    """The numbers of lines of these widths, in groups of similar width."""
    group: list[int] = []
    for number in sorted(range(len(widths)), key=widths.__getitem__):
        if group and (len(group) + 1) * widths[number] > BLOCK_COLUMNS:
            yield group
            group = []
        group.append(number)
    if group:
        yield group


def read_lines(lines: list[np.ndarray], glyphs: Glyphs) -> list[str]:
    """The most likely text of each line, by a Viterbi search over the columns of many lines at once."""
    texts = [""] * len(lines)
    inked_lines = [number for number, ink in enumerate(lines) if ink.any()]
    for group in blocks([lines[number].shape[1] for number in inked_lines]):
        numbers = [inked_lines[place] for place in group]
        for number, text in zip(numbers, _read_block([lines[number] for number in numbers], glyphs)):
            texts[number] = text
    return texts


def _read_block(lines: list[np.ndarray], glyphs: Glyphs) -> list[str]:
    prior = np.log((glyphs.seen + 1) / (glyphs.seen.sum() + len(glyphs.seen)))[:, None]
    alike = [(advance, np.flatnonzero(glyphs.advances == advance)) for advance in np.unique(glyphs.advances).tolist()]
    # for each distance to the next character, the farthest first, the best glyph at every column
    distances = sorted({distance for advance, _ in alike for distance in (advance - 1, advance, advance + 1)}, reverse=True)
    farthest, width = distances[0], max(ink.shape[1] for ink in lines)
    values = np.full((width + farthest, len(distances), len(lines)), -np.inf)  # by the column where the next character starts
    members = np.zeros(values.shape, np.int32)
    for line, ink in enumerate(lines):
        scores = evidence(boxes(ink, SHIFTS), glyphs) + prior
        columns = np.arange(ink.shape[1])
        for advance, same in alike:
            first = scores[same].argmax(axis=0)
            value, chosen = scores[same[first], columns], same[first]
            for distance, cost in ((advance, 0.0), (advance - 1, TOUCHING), (advance + 1, WIDER)):
                way = distances.index(distance)
                known, glyph = values[distance:distance + len(columns), way, line], members[distance:distance + len(columns), way, line]
                better = value + cost > known
                np.copyto(known, value + cost, where=better)
                np.copyto(glyph, chosen, where=better)
    best = np.full((farthest + len(values), len(lines)), -np.inf)  # nothing starts before the first column
    came, before = np.full((len(values), len(lines)), -1), farthest - np.array(distances)
    for column, value in enumerate(values):
        value += best[column + before]
        way = value.argmax(axis=0)
        most = value.max(axis=0)
        came[column] = np.where(most > 0, way, -1)
        np.maximum(most, 0, out=best[farthest + column])
    return [_text(came[:, line].tolist(), int(end), distances, members[:, :, line], glyphs)
            for line, end in enumerate(best[farthest:].argmax(axis=0))]


def _text(came: list[int], column: int, distances: list[int], members: np.ndarray, glyphs: Glyphs) -> str:
    text = []
    while came[column] >= 0:
        text.append(glyphs.chars[members[column, came[column]]])
        column -= distances[came[column]]
    return "".join(reversed(text))


def align_lines(cells: list[np.ndarray], texts: list[list[int]], glyphs: Glyphs, slack: int) -> list[tuple[list[int], list[int]] | None]:
    """``align`` for many lines at once."""
    found: list[tuple[list[int], list[int]] | None] = [None] * len(texts)
    together = int(glyphs.advances.min()) > max(slack, 1)
    short = [line for line, places in enumerate(texts) if together and len(places) <= LONGEST_IN_BLOCK]
    for line in set(range(len(texts))).difference(short):
        found[line] = align(cells[line], texts[line], glyphs, slack)
    # the first column where each character can start, and the columns open to it if all others are to fit into the line
    firsts = [np.cumsum([0, *(glyphs.advances[texts[line][:-1]] - max(slack, 1))]) for line in short]
    rooms = [cells[line].shape[1] - int(first[-1]) for line, first in zip(short, firsts)]
    fitting = [place for place, room in enumerate(rooms) if room > 0]
    for group in blocks([rooms[place] for place in fitting]):
        members = [fitting[place] for place in group]
        lines = [short[place] for place in members]
        paths = _align_block([cells[line] for line in lines], [texts[line] for line in lines], [firsts[place] for place in members],
                             max(rooms[place] for place in members), glyphs, slack)
        for line, path in zip(lines, paths):
            found[line] = path
    return found


def _align_block(cells: list[np.ndarray], texts: list[list[int]], firsts: list[np.ndarray], room: int, glyphs: Glyphs,
                 slack: int) -> list[tuple[list[int], list[int]] | None]:
    """Alignments of lines in which each character starts at most ``room`` columns from the first one open to it."""
    lines, lengths = np.arange(len(texts)), np.array([len(places) for places in texts])
    longest, touching = int(lengths.max()), max(slack, 1)
    steps = np.arange(-touching, slack + 1)
    costs = np.where(steps < 0, TOUCHING * -steps, WIDER * steps / touching).astype(np.float32)
    # for each character the best evidence up to its start at every column open to it; nothing starts outside a line
    margin = touching + slack
    ways = np.full((longest, len(texts), margin + room), -np.inf, np.float32)
    for line, (boxes_, places, first) in enumerate(zip(cells, texts, firsts)):
        chosen, numbers = np.unique(places, return_inverse=True)
        scores = np.full((len(chosen), boxes_.shape[1] + room), -np.inf, np.float32)
        scores[:, :boxes_.shape[1]] = evidence(boxes_, glyphs, chosen)
        ways[:len(places), line, margin:] = np.lib.stride_tricks.sliding_window_view(scores, room, axis=1)[numbers, first]
    best, moved = np.empty((2, len(texts), room), np.float32)
    for here, following in zip(ways, ways[1:]):
        np.add(here[:, margin:], costs[0], out=best)
        for back, cost in enumerate(costs[1:], 1):
            np.maximum(best, np.add(here[:, margin - back:margin - back + room], cost, out=moved), out=best)
        following[:, margin:] += best
    last = ways[lengths - 1, lines]
    place_of = last.argmax(axis=1)
    reached, starts = np.isfinite(last[lines, place_of]), np.zeros((longest, len(texts)), np.int64)
    for place in range(longest - 1, -1, -1):
        if place < longest - 1:
            before = place_of[:, None] - np.arange(len(steps))
            way = (ways[place][lines[:, None], np.maximum(before, 0)] + costs).argmax(axis=1)
            place_of = np.where(place < lengths - 1, before[lines, way], place_of)
        starts[place] = place_of - margin
    found: list[tuple[list[int], list[int]] | None] = []
    for line, (boxes_, places, first) in enumerate(zip(cells, texts, firsts)):
        columns = (starts[:len(places), line] + first).tolist()
        found.append((columns, best_shifts(boxes_, places, columns, glyphs)) if reached[line] else None)
    return found


def align(cells: np.ndarray, places: list[int], glyphs: Glyphs, slack: int) -> tuple[list[int], list[int]] | None:
    """Where the characters of a known text stand: columns and shifts.

    ``places`` are the glyphs of the text.  Each may take up to ``slack`` columns more or less than usual.
    """
    chosen, numbers = np.unique(places, return_inverse=True)
    scores, width = evidence(cells, glyphs, chosen), cells.shape[1]
    steps = np.arange(-max(slack, 1), slack + 1)
    costs = np.where(steps < 0, TOUCHING * -steps, WIDER * steps / max(slack, 1)).tolist()
    ways = [[(max(int(glyphs.advances[glyph]) + step, 1), cost) for step, cost in zip(steps.tolist(), costs)] for glyph in chosen]
    numbers = numbers.tolist()
    margin = max(advance for way in ways for advance, _ in way)
    value = np.full(margin + width, -np.inf, np.float32)  # nothing starts before the first column
    moved = [[(value[margin - advance:margin - advance + width], cost) for advance, cost in way] for way in ways]
    here, one = value[margin:], np.empty(width, np.float32)

    def following(total: np.ndarray, number: int) -> np.ndarray:
        """The best evidence up to a start of the next character at each column."""
        np.add(total, scores[number], out=here)
        (first, cost), *others = moved[number]
        best = first + cost
        for other, cost in others:
            np.maximum(best, np.add(other, cost, out=one), out=best)
        return best

    def advance_to(column: int, total: np.ndarray, number: int) -> int:
        """The advance that leads from the best start of a character to the next one's at ``column``."""
        return max(((total[column - advance] + scores[number, column - advance] + cost, -way, advance)
                    for way, (advance, cost) in enumerate(ways[number]) if advance <= column))[2]

    total, kept = np.zeros(width, np.float32), []
    for place, number in enumerate(numbers[:-1]):
        if place % KEPT_EVERY == 0:
            kept.append(total)
            block = []  # all rows since the last kept one
        block.append(total)
        total = following(total, number)
    last = total + scores[numbers[-1]]
    column = int(last.argmax())
    if not np.isfinite(last[column]):
        return None
    columns = [column]
    for start in reversed(range(0, len(numbers) - 1, KEPT_EVERY)):  # rows between the kept ones are computed again, a block at a time
        members = numbers[:-1][start:start + KEPT_EVERY]
        if start + KEPT_EVERY < len(numbers) - 1:
            block = [kept[start // KEPT_EVERY]]
            for number in members[:-1]:
                block.append(following(block[-1], number))
        for total, number in zip(reversed(block), reversed(members)):
            column -= advance_to(column, total, number)
            columns.append(column)
    columns.reverse()
    return columns, best_shifts(cells, places, columns, glyphs)
