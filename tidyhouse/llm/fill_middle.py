"""Fill-in-the-middle training texts.

Each text is cut at two random places into prefix, middle and suffix, and the
middle moves to the end, so that a model learns to fill gaps. Places are counted
in units (code points, or matches of a pattern), texts are cut at code points; an
indexable skip list that knows both widths of every link leads from one to the other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyhouse.llm.text_arrays import sliced_rows

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
NODE_UNITS = 64
LANE_STEP = 8


class UnitIndex:
    """A skip list over the units of one text, built once, so its lanes are plain arrays.

    A node holds up to ``NODE_UNITS`` units; a link of each express lane passes
    ``LANE_STEP`` links of the lane below it. Every link carries how many units and how many
    code points it passes. Without ``unit`` every code point is a unit; otherwise a unit
    ends where a match of the pattern ends, and the last one takes what is left over.
    """

    def __init__(self, text: str, unit: re.Pattern | None = None) -> None:
        if unit is None:
            self.ends, self.units = None, len(text)
            bounds = np.append(np.arange(0, len(text), NODE_UNITS), len(text))
        else:
            self.ends = np.array([0, *(m.end() for m in unit.finditer(text))], np.int64)
            self.units = len(self.ends) - 1
            self.ends[1:][-1:] = len(text)
            bounds = self.ends[np.append(np.arange(0, self.units, NODE_UNITS), self.units)]
        points = np.diff(bounds)
        units = np.full(len(points), NODE_UNITS)
        units[-1:] = self.units - NODE_UNITS * (len(points) - 1)
        self.lanes = [(units, points)]
        while len(self.lanes[-1][0]) > LANE_STEP:
            starts = np.arange(0, len(self.lanes[-1][0]), LANE_STEP)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))

    def code_point(self, rank: int) -> int:
        """Where the first ``rank`` units end, in code points."""
        link = units = points = 0
        for unit_widths, point_widths in reversed(self.lanes):
            link *= LANE_STEP
            while link < len(unit_widths) and units + unit_widths[link] <= rank:
                units += int(unit_widths[link])
                points += int(point_widths[link])
                link += 1
        return points + rank - units if self.ends is None else int(self.ends[rank])


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four random numbers below 2**32 that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(
    documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, unit: str | None = None
) -> DataFrame:
    """``documents(doc_id, text)`` with the middle of most texts moved to their end.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``: the text's number of
    units, its form, two lengths in code points and the new text. ``psm`` puts the suffix
    after the prefix, ``spm`` before it (in ``spm_percent`` of the changed texts), both
    behind markers; ``plain`` leaves the text as it is and has null lengths. Empty texts
    and texts that already hold a marker are plain, so ``original_text`` gives every text
    back; so are ``plain_percent`` of the others.

    A null text counts as empty. A null id has draws of its own; rows that repeat an id
    share theirs. Whole texts are used however long they are, a few at a time. An empty
    table gives an empty result, and other columns are ignored.
    """
    pattern = re.compile(unit) if unit else None

    def rearrange(doc_id: object, text: str) -> tuple:
        index = UnitIndex(text, pattern)
        one, two, plain, order = _draws(seed, doc_id)
        if not text or any(m in text for m in MARKERS) or plain % 100 >= 100 - plain_percent:
            return index.units, "plain", None, None, text
        a, b = sorted(index.code_point(h % (index.units + 1)) for h in (one, two))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < spm_percent:
            return index.units, "spm", a, b - a, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
        return index.units, "psm", a, b - a, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in sliced_rows(batch.column(1)):
                part = batch.slice(first, end - first)
                rows = [rearrange(d, t or "") for d, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    part = F.split(output, "|".join(MARKERS), -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
