"""Ids from remembered pieces against the tokenizer library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np

from scriptorium.llm.packing import WordEncoder

ODD = ["a", "B", "É", "İ", "Σ", "ς", "Ⱥ", "ſ", "ß", "ẞ", "\x00", "\x1c", "\x85", "\xa0", " ", " ", "\n", "'", "s", "'S", "'LL", "9", "²", "½",
       "漢", "\U0001F600", "_", "<|endoftext|>", "µ", "ŉ", "̇", "ﬁ", "K"]


def test_remembered_pieces_give_the_library_s_ids():
    encoder, rng = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choices(ODD, k=rng.randint(0, 40)))
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.type).tolist() == expected, text
