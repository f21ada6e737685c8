"""Encoded texts have the ids that the vocabulary file gives them whole; the texts are made up."""

import os
import random

import numpy as np
import pytest

from tidyhouse.llm import tokens
from tidyhouse.llm.tokens import TextEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["the", "ing", "B", "é", "日本", "1", "٣", ".", "'s", "'", "<|endoftext|>", "\u0301", "😀", "\u200b", "\x1c", "\x00"]
SPACES = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u202f", "\u205f", "\u3000"]


@pytest.mark.parametrize("segment", [1 << 18, 5])
def test_ids_equal_encoding_whole_texts(monkeypatch, segment):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "SEGMENT_CHARACTERS", segment)
    plain, encoder, rng = Tokenizer.from_file(FILE), TextEncoder(FILE), random.Random(1)
    plain.encode_special_tokens = True
    for _ in range(20_000):
        text = "".join(rng.choice(PIECES if rng.random() < 0.6 else SPACES) for _ in range(rng.randint(0, 30)))
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert encoder.ids(None) == b""
