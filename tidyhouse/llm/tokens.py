"""Token ids of whole texts, however long, with a byte-level vocabulary.

The vocabulary's merges run in tiktoken's encoder, which gives the ids that the
vocabulary's own file stands for in a quarter of the time. No token reaches from a
visible character into the white space after it, so long texts are cut there.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

# White space as the vocabulary's splitting rule sees it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
SEGMENT_CHARACTERS = 1 << 18
# How texts are split before merging: contractions, words, numbers and signs with the space before them, white space.
_SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _segments(text: str) -> Iterator[str]:
    at = 0
    while at < len(text):
        cut = _CUT.search(text, at + SEGMENT_CHARACTERS)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def _token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by bytes; its file writes printable bytes as themselves and the others as characters from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


class TextEncoder:
    """Encodes texts as little-endian 32-bit token ids; special tokens in a text are plain text."""

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as f:
            content = json.load(f)
        special = {t["content"] for t in content["added_tokens"]}
        vocabulary = {t: i for t, i in content["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding(
            tokenizer_file, pat_str=_SPLIT, mergeable_ranks=_token_bytes(vocabulary), special_tokens={}
        )

    def ids(self, text: str | None) -> bytes:
        encode = self._encoding.encode_to_numpy
        return b"".join(encode(s, disallowed_special=()).astype("<u4").tobytes() for s in _segments(text or ""))

    def counts(self, texts: list[str]) -> list[int]:
        return [len(self.ids(t)) // 4 for t in texts]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process, read once for all its tasks."""
    return TextEncoder(tokenizer_file)
