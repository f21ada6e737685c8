"""Token counts that follow edits without encoding whole texts again.

A text is cut where a single space stands between two other characters; no token
crosses such a place, so the counts of the parts add up. They are the leaves of a
segment tree. An edit encodes only the leaves it touches, with their neighbours
where the edit reaches a border, and corrects the sums above them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidyhouse.llm.tokens import text_encoder

LEAF_CHARACTERS = 256
_CUT = re.compile(r"(?<=\S) (?=\S)")


class TokenTree:
    """Token count of one text; ``count`` gives the numbers of tokens of a list of strings."""

    def __init__(self, text: str, count: Callable[[list[str]], list[int]]) -> None:
        self.count, self.starts, at = count, [0], 0
        while cut := _CUT.search(text, at + LEAF_CHARACTERS):
            at = cut.start()
            self.starts.append(at)
        self.parts = [text[a:b] for a, b in zip(self.starts, [*self.starts[1:], len(text)])]
        self.owner = list(range(len(self.parts)))  # the leaf that holds a merged leaf's text
        self.size, self.encoded = len(self.parts), 0
        self.sums = [0] * self.size + count(self.parts)
        for i in range(self.size - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    @property
    def total(self) -> int:
        return self.sums[1]

    def _set(self, leaf: int, tokens: int) -> None:
        node, change = leaf + self.size, tokens - self.sums[leaf + self.size]
        while node and change:
            self.sums[node] += change
            node //= 2

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of characters ``start`` to ``end`` of the first text; edits go from the last to the first."""
        first = self.owner[bisect_right(self.starts, max(0, start - 2)) - 1]
        last = bisect_right(self.starts, end + 1) - 1
        text, at = "".join(self.parts[first : last + 1]), self.starts[first]
        self.parts[first] = text[: start - at] + new + text[end - at :]
        self.encoded += len(self.parts[first])
        self._set(first, self.count([self.parts[first]])[0])
        for leaf in range(first + 1, last + 1):
            self.parts[leaf], self.owner[leaf] = "", first
            self._set(leaf, 0)
        for leaf in range(last + 1, self.size):
            if self.owner[leaf] <= first or self.owner[leaf] > last:
                break
            self.owner[leaf] = first


def count_edited(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokens of ``documents(doc_id, text, edits)`` before and after their edits.

    ``edits`` lists structs ``start, end, new`` in characters of the text, not
    overlapping; a null list has none, and places past the end mean the end.
    Returns ``doc_id, tokens_before, tokens, encoded_chars`` (how many characters
    the edits made it encode again). A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = text_encoder(tokenizer_file).counts
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or ""
                tree = TokenTree(text, count)
                before = tree.total
                for e in sorted(edits.as_py() or [], key=lambda e: (e["start"], e["end"]), reverse=True):
                    tree.replace(min(e["start"], len(text)), min(e["end"], len(text)), e["new"] or "")
                rows.append((before, tree.total, tree.encoded))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns]], ["doc_id", "tokens_before", "tokens", "encoded_chars"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "edits").mapInArrow(
        run, f"doc_id {kind}, tokens_before long, tokens long, encoded_chars long"
    )
