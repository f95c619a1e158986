"""Character alignment of a truth text and a recognised text, computed on executors.

The alignment is the unit-cost edit table traced back from its last cell, taking the diagonal
when ``D[i][j] = D[i-1][j-1] + (g_i != p_j)``, else a deletion when ``D[i][j] = D[i-1][j] + 1``,
else an insertion.  Texts are compared by code point.

The table's columns are held as bits, which say for each cell whether it equals its diagonal neighbour
and whether it is one more than the cell above; these are all that a traceback asks.  Pairs of lines are
filled and traced many at a time, with their bits in NumPy arrays; the bits of longer texts, and of pairs
with few others of their size, are Python integers.

Pairs whose bits would take much memory are traced in a band: pairs of similar size are stacked into a NumPy block and the table
is filled row by row for the whole block, using the identity
``D[i][j] = min_k<=j (T[k] + j - k)`` to resolve the left-neighbour dependency with one
cumulative minimum.  Only the diagonal band |i - j| <= w is filled, which is exact once the
distance found is at most w (otherwise the pair is redone with w set to that upper bound), and
only a one-byte choice per cell is kept for the traceback.  A common suffix is cut first: equal
last characters are always matched on the diagonal, so the traceback is unchanged.  Of a very long
and very different pair only some rows are kept, and the choices between them computed twice.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

DIAGONAL, DELETE, INSERT = 0, 1, 2

# Texts up to this length are aligned in blocks of pairs, if a block has enough of them to be worth it.
LINE_LENGTH = 512
FEWEST_IN_BLOCK = 32

# Upper bound on the 64-bit words of column bits held at once for one block of pairs.
WORD_BUDGET = 1_000_000

# Upper bound on table cells (bytes of choice codes) held at once for one block of pairs.
CELL_BUDGET = 8_000_000

# A pair whose own table has more cells is traced back from a few kept rows instead.
TABLE_BUDGET = 64_000_000


def code_point_array(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)


def _common_suffix(g: np.ndarray, p: np.ndarray) -> int:
    k = min(len(g), len(p))
    if k == 0:
        return 0
    tail_equal = g[len(g) - k:][::-1] == p[len(p) - k:][::-1]
    if tail_equal.all():
        return k
    return int(np.argmin(tail_equal))


INF = 1 << 40
FAR = 1 << 30  # stands for INF in kept rows of 32 bits


def bit_parallel_distance(a: np.ndarray, b: np.ndarray, columns: list[tuple[int, int]] | None = None) -> int:
    """Unit-cost edit distance of two code-point arrays (Myers, JACM 1999), with the columns of
    the table held as bits of Python integers, so a long line costs len(b) word-parallel steps.

    For each column ``columns`` gets the cells equal to their diagonal neighbours, and those one more than the cell above."""
    m = len(a)
    if m == 0:
        return len(b)
    peq: dict[int, int] = {}
    for i, c in enumerate(a.tolist()):
        peq[c] = peq.get(c, 0) | (1 << i)
    mask = (1 << m) - 1
    high = 1 << (m - 1)
    pv, mv, score = mask, 0, m
    for c in b.tolist():
        eq = peq.get(c, 0)
        xv, before = eq | mv, mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph = mv | (~(xh | pv) & mask)
        mh = pv & xh
        if ph & high:
            score += 1
        elif mh & high:
            score -= 1
        ph = ((ph << 1) | 1) & mask
        mh = (mh << 1) & mask
        pv = mh | (~(xv | ph) & mask)
        if columns is not None:
            columns.append((xh | before, pv))
        mv = ph & xv
    return score


def _trace_columns(g: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The alignment of one pair, traced back over the bits of its table's columns."""
    columns: list[tuple[int, int]] = []
    bit_parallel_distance(g, p, columns)
    truth, prediction, i, j = g.tolist(), p.tolist(), len(g), len(p)
    steps_g, steps_p = [], []
    while i > 0 and j > 0:
        same, more = columns[j - 1]
        if truth[i - 1] == prediction[j - 1] or not same >> i - 1 & 1:
            i, j = i - 1, j - 1
            steps_g.append(i)
            steps_p.append(j)
        elif more >> i - 1 & 1:
            i -= 1
            steps_g.append(i)
            steps_p.append(-1)
        else:
            j -= 1
            steps_g.append(-1)
            steps_p.append(j)
    steps_g += [*range(i - 1, -1, -1), *[-1] * j]
    steps_p += [*[-1] * i, *range(j - 1, -1, -1)]
    return np.array(steps_g[::-1], dtype=np.int64), np.array(steps_p[::-1], dtype=np.int64)


def _trace_near_diagonal(g: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_trace_columns`` for long texts that are mostly alike: only cells near the diagonal are computed.

    Cells outside count as too large, never as too small, so a path with no more edits than the band's width is the one
    that the whole table gives.  Otherwise the band is widened.
    """
    truth, prediction, band = g.tolist(), p.tolist(), LINE_LENGTH // 2
    peq: dict[int, int] = {}
    for i, c in enumerate(truth):
        peq[c] = peq.get(c, 0) | (1 << i)
    while 4 * band < max(len(truth), len(prediction)):
        columns, low, high, pv, mv = [], 0, 0, 0, 0
        for start in range(0, len(prediction), band):
            top, end = min(max(start - band, 0), len(truth)), min(start + 2 * band, len(truth))
            pv, mv = (pv | (1 << end - low) - (1 << high - low)) >> top - low, mv >> top - low
            low, high, mask, near = top, end, (1 << end - top) - 1, {}
            for c in prediction[start:start + band]:
                if c not in near:
                    near[c] = peq.get(c, 0) >> low & mask
                eq = near[c]
                xv, xh = eq | mv, (((eq & pv) + pv) ^ pv) | eq
                ph, mh = (mv | (~(xh | pv) & mask)) << 1 | 1, (pv & xh) << 1
                same = xh | mv
                pv, mv = (mh | ~(xv | ph)) & mask, ph & xv & mask
                columns.append((low, high, same, pv))
        i, j, edits, steps_g, steps_p = len(truth), len(prediction), 0, [], []
        while i > 0 and j > 0 and edits <= band:
            low, high, same, more = columns[j - 1]
            if not low < i <= high:
                edits = band + 1
            elif truth[i - 1] == prediction[j - 1] or not same >> i - 1 - low & 1:
                edits += truth[i - 1] != prediction[j - 1]
                i, j = i - 1, j - 1
                steps_g.append(i)
                steps_p.append(j)
            elif more >> i - 1 - low & 1:
                i, edits = i - 1, edits + 1
                steps_g.append(i)
                steps_p.append(-1)
            else:
                j, edits = j - 1, edits + 1
                steps_g.append(-1)
                steps_p.append(j)
        if edits + i + j <= band:
            steps_g += [*range(i - 1, -1, -1), *[-1] * j]
            steps_p += [*[-1] * i, *range(j - 1, -1, -1)]
            return np.array(steps_g[::-1], dtype=np.int64), np.array(steps_p[::-1], dtype=np.int64)
        band *= 4
    return _trace_columns(g, p)


def _padded(texts: list[str], width: int, filler: int) -> np.ndarray:
    """Code points of many texts as the rows of one array."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = np.full((len(texts), width), filler, dtype=np.int32)
    rows[np.arange(width) < lengths[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<i4")
    return rows


def _column_bits(G: np.ndarray, P: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every pair the column bits of ``bit_parallel_distance``, as (column, word, pair)."""
    words, one = G.shape[1] // 64, np.uint64(1)
    same = np.empty((P.shape[1], words, len(G)), dtype=np.uint64)
    more = np.empty_like(same)
    pv, mv = np.full((words, len(G)), ~np.uint64(0)), np.zeros((words, len(G)), dtype=np.uint64)
    for j in range(P.shape[1]):
        eq = np.packbits(G == P[:, j, None], axis=1, bitorder="little").view("<u8").T
        xv, carried = eq | mv, eq & pv
        total = carried + pv
        over = total[0] < carried[0]
        for word in range(1, words):  # add what the word below carries over
            summed = total[word] + over
            over = (total[word] < carried[word]) | (summed < total[word])
            total[word] = summed
        xh = (total ^ pv) | eq
        ph, mh = mv | ~(xh | pv), pv & xh
        np.bitwise_or(xh, mv, out=same[j])
        up, down = ph << one, mh << one
        up[0] |= one
        up[1:] |= ph[:-1] >> np.uint64(63)
        down[1:] |= mh[:-1] >> np.uint64(63)
        pv, mv = np.bitwise_or(down, ~(xv | up), out=more[j]), up & xv
    return same, more


def _trace_lines(truths: list[str], predictions: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Alignments of a block of pairs as (truth code points or -1, predicted code points or -1), all traced back together."""
    i, j = (np.fromiter(map(len, texts), np.int64, len(texts)) for texts in (truths, predictions))
    G, P = _padded(truths, 64 * max(-(-int(i.max()) // 64), 1), -1), _padded(predictions, max(int(j.max()), 1), -2)
    same, more = (bits.reshape(-1) for bits in _column_bits(G, P))
    words, pairs, steps = G.shape[1] // 64, len(truths), int((i + j).max())
    paths = np.full((2, pairs, steps), -1, dtype=np.int32)
    place, ends, active = steps, np.full(pairs, 0), np.arange(pairs)
    while len(active):
        finished = (i == 0) & (j == 0)
        if finished.any():
            ends[active[finished]] = place
            i, j, active = i[~finished], j[~finished], active[~finished]
            continue
        place -= 1
        row, column = np.maximum(i - 1, 0), np.maximum(j - 1, 0)
        cell, bit = (column * words + (row >> 6)) * pairs + active, (row & 63).astype(np.uint64)
        g, p = G[active, row], P[active, column]
        inside = (i > 0) & (j > 0)
        diagonal = inside & ((g == p) | (same[cell] >> bit & 1 == 0))
        delete = ~diagonal & (i > 0) & (~inside | (more[cell] >> bit & 1 == 1))
        insert = ~(diagonal | delete)
        paths[0, active, place], paths[1, active, place] = np.where(insert, -1, g), np.where(delete, -1, p)
        i, j = i - ~insert, j - ~delete
    return [(paths[0, k, end:], paths[1, k, end:]) for k, end in enumerate(ends.tolist())]


def _align_lines(truths: list[str], predictions: list[str], out: list[tuple[np.ndarray, np.ndarray] | None]) -> None:
    """Fill in the alignments of unequal pairs of lines, in blocks of pairs of similar size."""
    sizes = sorted((-(-len(t) // 64), len(p), k) for k, (t, p) in enumerate(zip(truths, predictions))
                   if max(len(t), len(p)) <= LINE_LENGTH and t != p)
    start = 0
    while start < len(sizes):
        words, stop = sizes[start][0], start + 1
        while stop < len(sizes) and sizes[stop][0] == words and (stop - start + 1) * max(words, 1) * sizes[stop][1] <= WORD_BUDGET:
            stop += 1
        block = [k for *_, k in sizes[start:stop]]
        if len(block) >= FEWEST_IN_BLOCK:
            for k, path in zip(block, _trace_lines([truths[k] for k in block], [predictions[k] for k in block])):
                out[k] = path
        start = stop


def _band_row(i: int, g: np.ndarray, P: np.ndarray, m: np.ndarray, offs: np.ndarray, prev: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row ``i`` of a block's banded tables and its choice codes, from the row before; ``g`` is each pair's truth character."""
    ramp = offs - offs[0]
    j = i + offs
    invalid = (j[None, :] < 0) | (j[None, :] > m[:, None])
    pj = P[:, np.clip(j - 1, 0, P.shape[1] - 1)]
    diag = prev + ((g[:, None] != pj) | (j[None, :] < 1))
    up = np.concatenate([prev[:, 1:], np.full((len(prev), 1), INF, dtype=np.int64)], axis=1) + 1
    row = np.minimum(diag, up)
    at_zero = j == 0
    row[:, at_zero] = i
    row[invalid] = INF
    cur = np.minimum.accumulate(row - ramp, axis=1) + ramp
    cur[invalid] = INF
    code = np.where(cur == diag, DIAGONAL, np.where(cur == up, DELETE, INSERT)).astype(np.uint8)
    code[:, at_zero] = DELETE
    return cur, code


def _banded_block(gs: list[np.ndarray], ps: list[np.ndarray], w: int):
    """Band-limited edit tables for a block of pairs, all with half-width ``w``.

    Band coordinates: cell (i, j) is stored at t = j - i + w.  Returns the distance found at each
    pair's last cell (INF when it lies outside the band) and the choice codes for the traceback.
    A found distance U <= w is exact and so is the traceback: every cell on an optimal path has
    |i - j| <= D[i][j] <= U <= w, and every comparison against a cell outside the band fails in
    the full table as well.
    """
    b = len(gs)
    n_max = max(len(g) for g in gs)
    m_max = max(len(p) for p in ps)
    width = 2 * w + 1
    n = np.array([len(g) for g in gs], dtype=np.int64)
    m = np.array([len(p) for p in ps], dtype=np.int64)
    G = np.full((b, max(n_max, 1)), -1, dtype=np.int64)
    P = np.full((b, max(m_max, 1)), -2, dtype=np.int64)
    for k, (g, p) in enumerate(zip(gs, ps)):
        G[k, :len(g)] = g
        P[k, :len(p)] = p
    offs = np.arange(width, dtype=np.int64) - w
    choice = np.empty((b, n_max + 1, width), dtype=np.uint8)
    choice[:, 0, :] = INSERT
    j0 = offs
    prev = np.where((j0[None, :] >= 0) & (j0[None, :] <= m[:, None]), j0[None, :], INF)
    last = np.full(b, INF, dtype=np.int64)
    done = n == 0
    end_t = m - n + w
    inside = (end_t >= 0) & (end_t < width)
    last[done & inside] = prev[done & inside, end_t[done & inside]]
    for i in range(1, n_max + 1):
        cur, choice[:, i, :] = _band_row(i, G[:, i - 1], P, m, offs, prev)
        ends = (n == i) & inside
        if ends.any():
            last[ends] = cur[ends, end_t[ends]]
        prev = cur
    return last, choice


def _trace_banded(choice: np.ndarray, k: int, n: int, m: int, w: int) -> tuple[np.ndarray, np.ndarray]:
    i, t = n, m - n + w
    steps_g, steps_p = [], []
    block = choice[k]
    while i > 0 or i - w + t > 0:
        j = i - w + t
        code = INSERT if i == 0 else block[i, t]
        if code == DIAGONAL:
            steps_g.append(i - 1)
            steps_p.append(j - 1)
            i -= 1
        elif code == DELETE:
            steps_g.append(i - 1)
            steps_p.append(-1)
            i -= 1
            t += 1
        else:
            steps_g.append(-1)
            steps_p.append(j - 1)
            t -= 1
    return np.array(steps_g[::-1], dtype=np.int64), np.array(steps_p[::-1], dtype=np.int64)


def _align_long(g: np.ndarray, p: np.ndarray, w: int) -> tuple[int, tuple[np.ndarray, np.ndarray] | None]:
    """Distance and path of one long pair, the path only when the distance is at most ``w``.

    Only every ``step``-th row of the table is kept.  The traceback computes the choices between two
    kept rows anew, so memory grows with the square root of the table's height instead of with the height.
    """
    n, m = len(g), np.array([len(p)], dtype=np.int64)
    step = 2 * math.isqrt(n) + 1
    offs = np.arange(2 * w + 1, dtype=np.int64) - w
    P = p[None, :] if len(p) else np.full((1, 1), -2, dtype=np.int64)
    row = np.where((offs >= 0) & (offs <= m[0]), offs, INF)[None, :]
    kept = []
    for i in range(1, n + 1):
        if (i - 1) % step == 0:
            kept.append(np.minimum(row, FAR).astype(np.int32))
        row, _ = _band_row(i, g[i - 1:i], P, m, offs, row)
    t = len(p) - n + w
    distance = int(row[0, t]) if 0 <= t <= 2 * w else INF
    if distance > w:
        return distance, None
    i, steps_g, steps_p = n, [], []
    for place in range(len(kept) - 1, -1, -1):
        low, high = place * step, min(n, (place + 1) * step)
        row = kept.pop().astype(np.int64)
        codes = np.empty((high - low, 2 * w + 1), dtype=np.uint8)
        for k in range(low + 1, high + 1):
            row, codes[k - low - 1] = _band_row(k, g[k - 1:k], P, m, offs, row)
        while i > low:
            code = int(codes[i - low - 1, t])
            steps_g.append(-1 if code == INSERT else i - 1)
            steps_p.append(-1 if code == DELETE else i - w + t - 1)
            i -= code != INSERT
            t += (code == DELETE) - (code == INSERT)
    rest = np.arange(t - w)
    return distance, (np.concatenate([np.full(len(rest), -1), np.array(steps_g[::-1], dtype=np.int64)]),
                      np.concatenate([rest, np.array(steps_p[::-1], dtype=np.int64)]))


def _align_banded(pairs: list[tuple[int, np.ndarray, np.ndarray, int]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Align (key, g, p, half_width) pairs; pairs whose band was too narrow are retried once with
    the width set to the upper bound found, which is then exact."""
    out: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    pending = sorted(pairs, key=lambda e: (e[3], len(e[1]), len(e[2])))
    retry = []
    start = 0
    while start < len(pending):
        stop, w, n_max = start, 0, 0
        while stop < len(pending):
            ww, nn = max(w, pending[stop][3]), max(n_max, len(pending[stop][1]))
            if stop > start and (stop - start + 1) * (nn + 1) * (2 * ww + 1) > CELL_BUDGET:
                break
            w, n_max, stop = ww, nn, stop + 1
        block = pending[start:stop]
        if len(block) == 1 and (n_max + 1) * (2 * w + 1) > TABLE_BUDGET:
            key, g, p, _ = block[0]
            distance, path = _align_long(g, p, w)
            if path is not None:
                out[key] = path
            else:
                retry.append((key, g, p, min(distance, len(g) + len(p))))
            start = stop
            continue
        last, choice = _banded_block([g for _, g, _, _ in block], [p for _, _, p, _ in block], w)
        for idx, (key, g, p, _) in enumerate(block):
            if last[idx] <= w:
                out[key] = _trace_banded(choice, idx, len(g), len(p), w)
            else:
                retry.append((key, g, p, int(min(last[idx], len(g) + len(p)))))
        start = stop
    if retry:
        out.update(_align_banded(retry))
    return out


def align_many(truths: list[str], predictions: list[str],
               distances: list[int | None] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Alignments of many pairs as (truth code points or -1, predicted code points or -1).

    The band width of a pair with a very large table is its edit distance: given in ``distances`` when already
    known, else computed bit-parallel first.
    """
    out: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(truths)
    _align_lines(truths, predictions, out)
    pending, paths = [], {}
    for k, (t, p) in enumerate(zip(truths, predictions)):
        if out[k] is not None:
            continue
        g, q = code_point_array(t), code_point_array(p)
        if len(g) == len(q) and np.array_equal(g, q):
            out[k] = (g, q)
            continue
        cut = _common_suffix(g, q)
        gg, qq = g[:len(g) - cut], q[:len(q) - cut]
        if len(gg) * len(qq) < TABLE_BUDGET // 2:
            paths[k] = _trace_near_diagonal(gg, qq)
            pending.append((k, gg, qq, 0))
            continue
        known = distances[k] if distances is not None else None
        width = known if known is not None else bit_parallel_distance(gg, qq)
        pending.append((k, gg, qq, max(int(width), 1)))
    paths |= _align_banded([pair for pair in pending if pair[0] not in paths])
    for k, gg, qq, _ in pending:
        g, q = code_point_array(truths[k]), code_point_array(predictions[k])
        cut = len(g) - len(gg)
        gi, pj = paths[k]
        gi = np.concatenate([gi, np.arange(len(g) - cut, len(g))])
        pj = np.concatenate([pj, np.arange(len(q) - cut, len(q))])
        out[k] = (np.where(gi >= 0, g[np.maximum(gi, 0)] if len(g) else -1, -1),
                  np.where(pj >= 0, q[np.maximum(pj, 0)] if len(q) else -1, -1))
    return out


def utf8_strings(code_points: np.ndarray) -> pa.Array:
    """Arrow string array with one code point per entry; negative entries become null."""
    valid = code_points >= 0
    cp = np.where(valid, code_points, 0).astype(np.uint32)
    one = valid & (cp < 0x80)
    two = valid & (cp >= 0x80) & (cp < 0x800)
    three = valid & (cp >= 0x800) & (cp < 0x10000)
    four = valid & (cp >= 0x10000)
    lengths = one * 1 + two * 2 + three * 3 + four * 4
    offsets = np.zeros(len(cp) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    data = np.zeros(int(offsets[-1]), dtype=np.uint8)
    at = offsets[:-1]
    data[at[one]] = cp[one]
    c = cp[two]
    data[at[two]] = 0xC0 | (c >> 6)
    data[at[two] + 1] = 0x80 | (c & 0x3F)
    c = cp[three]
    data[at[three]] = 0xE0 | (c >> 12)
    data[at[three] + 1] = 0x80 | ((c >> 6) & 0x3F)
    data[at[three] + 2] = 0x80 | (c & 0x3F)
    c = cp[four]
    data[at[four]] = 0xF0 | (c >> 18)
    data[at[four] + 1] = 0x80 | ((c >> 12) & 0x3F)
    data[at[four] + 2] = 0x80 | ((c >> 6) & 0x3F)
    data[at[four] + 3] = 0x80 | (c & 0x3F)
    bitmap = np.packbits(valid, bitorder="little")
    return pa.StringArray.from_buffers(len(cp), pa.py_buffer(offsets), pa.py_buffer(data),
                                       pa.py_buffer(bitmap), null_count=int((~valid).sum()))


ALIGNMENT_TYPE = pa.list_(pa.struct([("gt_char", pa.string()), ("pred_char", pa.string())]))


def alignment_array(truths: list[str], predictions: list[str],
                    distances: list[int | None] | None = None) -> pa.Array:
    """Arrow list<struct<gt_char, pred_char>> alignment for each pair, a gap being null."""
    paths = align_many(truths, predictions, distances)
    sizes = np.array([len(g) for g, _ in paths], dtype=np.int32)
    offsets = np.zeros(len(paths) + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    flat_g = np.concatenate([g for g, _ in paths]) if paths else np.empty(0, np.int64)
    flat_p = np.concatenate([p for _, p in paths]) if paths else np.empty(0, np.int64)
    pairs = pa.StructArray.from_arrays([utf8_strings(flat_g), utf8_strings(flat_p)],
                                       names=["gt_char", "pred_char"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs, type=ALIGNMENT_TYPE)


def align_reference(truth: str, prediction: str) -> list[tuple[str | None, str | None]]:
    """Plain full-table alignment, the definition itself; used to check the block version."""
    g, p = list(truth), list(prediction)
    n, m = len(g), len(p)
    d = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n + 1):
        d[i][0] = i
    for j in range(m + 1):
        d[0][j] = j
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            d[i][j] = min(d[i - 1][j - 1] + (g[i - 1] != p[j - 1]), d[i - 1][j] + 1, d[i][j - 1] + 1)
    i, j, path = n, m, []
    while i > 0 or j > 0:
        if i > 0 and j > 0 and d[i][j] == d[i - 1][j - 1] + (g[i - 1] != p[j - 1]):
            path.append((g[i - 1], p[j - 1]))
            i, j = i - 1, j - 1
        elif i > 0 and d[i][j] == d[i - 1][j] + 1:
            path.append((g[i - 1], None))
            i -= 1
        else:
            path.append((None, p[j - 1]))
            j -= 1
    return path[::-1]


MISMATCH_TYPE = pa.struct([("pos", pa.int32()), ("gt_char", pa.string()), ("pred_char", pa.string())])


def mismatch_arrays(truths: list[str], predictions: list[str],
                    distances: list[int | None] | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Only the unequal pairs of every alignment: (row index, pos, gt_char, pred_char) columns,
    gaps as null, ``pos`` the position in the alignment."""
    paths = align_many(truths, predictions, distances)
    rows, positions, gts, preds = [], [], [], []
    for k, (g, p) in enumerate(paths):
        unequal = np.nonzero(g != p)[0]
        if len(unequal):
            rows.append(np.full(len(unequal), k, dtype=np.int64))
            positions.append(unequal.astype(np.int32))
            gts.append(g[unequal])
            preds.append(p[unequal])
    if not rows:
        empty = np.empty(0, np.int64)
        return empty, np.empty(0, np.int32), pa.StructArray.from_arrays(
            [utf8_strings(empty), utf8_strings(empty)], names=["gt_char", "pred_char"])
    flat_g, flat_p = np.concatenate(gts), np.concatenate(preds)
    return (np.concatenate(rows), np.concatenate(positions),
            pa.StructArray.from_arrays([utf8_strings(flat_g), utf8_strings(flat_p)], names=["gt_char", "pred_char"]))
