"""The exchange of hashed items between texts and buckets."""

import numpy as np
import pyarrow as pa
import pytest

from scriptorium.llm import exchange


@pytest.mark.parametrize("buckets", [32, 2000, 20000])
def test_items_arrive_whole_and_cost_few_bytes_at_any_number_of_buckets(buckets):
    random = np.random.default_rng(buckets)
    texts = exchange.slice_bytes(buckets) // (6 * 400)  # a word has about six bytes
    sizes = random.integers(0, 800, texts)
    sizes[[0, 5, 6, -1]] = 0
    first = np.concatenate([[0], np.cumsum(sizes)])
    keys = random.integers(-2**63, 2**63 - 1, len(sizes))
    at = np.flatnonzero(random.random(first[-1]) < 0.9)
    hashes = random.integers(0, 2**64 - 1, len(at), dtype=np.uint64)

    rows = list(exchange.send(keys, first, at, hashes, buckets, np.uint32))
    # at worst an item brings its hash (4 bytes), its text's key (8) and two positions (up to 4 each)
    assert sum(batch.nbytes for batch in rows) < 20 * len(at)

    found = [exchange.receive(pa.Table.from_batches([batch]), np.uint32) for batch in rows]
    got = [np.concatenate(column) for column in zip(*found)]
    text = np.repeat(np.arange(len(sizes)), sizes)[at]
    sent = [keys[text], at - first[text], hashes.astype(np.uint32)]
    assert all((ours[np.lexsort(got[:2])] == theirs[np.lexsort(sent[:2])]).all() for ours, theirs in zip(got, sent, strict=True))


def test_packed_numbers_come_back():
    for numbers in ([], [0], [3, 3, 260], [5, 70000, 2**31], [9, 4, 7]):
        assert exchange.unpack(exchange.pack(np.array(numbers, dtype=np.int64))).tolist() == numbers
