"""Near-duplicate documents by SimHash fingerprints, compared in vantage-point trees.

Two 64-bit fingerprints that differ in at most 3 bits have a half that differs in
at most one. Each half therefore gets a vantage-point tree of its own: a node sends
the fingerprints whose half lies within a distance of its vantage point to one side
and the others to the other side. By the triangle inequality, only those near that
border can have partners across it, so only they visit both sides. The tree's leaves
are shards; inside a shard a finer tree, built and searched in one pass, leaves few
fingerprints to compare in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyhouse.llm.graph import components
from tidyhouse.llm.staging import stage
from tidyhouse.llm.text_arrays import sliced_rows

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
HALVES = 2
#: A pair within MAX_BITS differs in no more bits than this in at least one half.
HALF_BITS = MAX_BITS // HALVES
#: Fingerprints a shard should own, and the most rows that one task compares; larger shards are cut into stripes.
SHARD_ROWS, STRIPE_ROWS = 20_000, 200_000
#: Fingerprints from which the shards' trees are grown, at most. They decide where rows go, not what is found.
SAMPLE_ROWS = 1_000_000
LEAF_ROWS = 128
_SPACE = re.compile(rb"[ \t-\r]")


def _word_runs(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``data``, about ``size`` bytes at a time."""
    at = 0
    while at < len(data):
        space = _SPACE.search(data, at + size)
        end = space.start() if space else len(data)
        yield data[at:end].split()
        at = end


def fingerprint(text: str | None) -> int:
    """SimHash of a text's 3-word shingles, repeats included, A-Z lower-cased; 0 for a text without words."""
    ones, total, held = np.zeros(64, np.int64), 0, []
    for words in _word_runs((text or "").encode().lower()):
        held = held[1 - SHINGLE_WORDS :] + words if total else held + words
        shingles = [b" ".join(s) for s in zip(*(held[k:] for k in range(SHINGLE_WORDS)))]
        if shingles:
            hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(shingles)
    if not total and held:
        return xxhash.xxh64_intdigest(b" ".join(held), HASH_SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


class Node(NamedTuple):
    vantage: int
    radius: int
    inside: Node | int
    outside: Node | int


def _distance(values: np.ndarray, vantage: int) -> np.ndarray:
    return np.bitwise_count(values ^ values.dtype.type(vantage)).astype(np.int8)


def grow(values: np.ndarray, leaf_rows: int, first_leaf: int = 0) -> tuple[Node | int, int]:
    """A vantage-point tree with about ``leaf_rows`` of ``values`` per leaf, and the next free leaf number.

    Values that one vantage point can't tell apart stay in one leaf.
    """
    if len(values) > leaf_rows:
        vantage = int(values[len(values) // 2])
        distance = _distance(values, vantage)
        radius = int(np.median(distance))
        radius -= radius == distance.max()
        within = distance <= radius
        if within.any():
            inside, leaf = grow(values[within], leaf_rows, first_leaf)
            outside, leaf = grow(values[~within], leaf_rows, leaf)
            return Node(vantage, radius, inside, outside), leaf
    return first_leaf, first_leaf + 1


def spread(
    node: Node | int, values: np.ndarray, own: np.ndarray, guests: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per leaf: which of ``values`` (row numbers) live there and which visit it.

    Any two rows within ``HALF_BITS``, at least one of them from ``own``, meet in
    exactly one leaf, where at least one of them lives.
    """
    if not len(own) and not len(guests):
        return
    if isinstance(node, int):
        yield node, own, guests
        return
    home, visit = _distance(values[own], node.vantage), _distance(values[guests], node.vantage)
    within = home <= node.radius
    border = within & (home + HALF_BITS > node.radius)
    yield from spread(node.inside, values, own[within], guests[visit - HALF_BITS <= node.radius])
    yield from spread(node.outside, values, own[~within], np.concatenate([guests[visit + HALF_BITS > node.radius], own[border]]))


def spanning(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """Positions of some of the links ``a-b`` between ``nodes`` rows that connect all that the links connect."""
    label, kept, live = np.arange(nodes), [], np.arange(len(a))
    while True:
        x, y = label[a[live]], label[b[live]]
        live, high, low = live[x != y], np.maximum(x, y)[x != y], np.minimum(x, y)[x != y]
        if not len(live):
            return np.concatenate(kept) if kept else live
        joined, first = np.unique(high, return_index=True)
        kept.append(live[first])
        up = np.arange(nodes)
        up[joined] = low[first]
        while (up[up] != up).any():
            up = up[up]
        label = up[label]


def close_links(prints: np.ndarray, half: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of links within ``MAX_BITS`` that connect all close rows of one shard.

    Row pairs without an ``own`` row are left to the shards in which one of them lives.
    """
    home, guests = np.flatnonzero(own), np.flatnonzero(~own)
    tree, _ = grow(half[home], LEAF_ROWS)
    found = [(home[:0], home[:0])]
    for _, living, visiting in spread(tree, half, home, guests):
        others = np.concatenate([living, visiting])
        step = max(1, (1 << 20) // max(1, len(others)))
        for at in range(0, len(living), step):
            rows = living[at : at + step]
            i, j = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[others][None, :]) <= MAX_BITS)
            differ = at + i < j
            i, j = at + i[differ], j[differ]
            best = spanning(i, j, len(others))
            found.append((others[i[best]], others[j[best]]))
    a, b = (np.concatenate(side) for side in zip(*found))
    best = spanning(a, b, len(prints))
    return a[best], b[best]


def _halves(prints: np.ndarray) -> list[np.ndarray]:
    return [(prints >> np.uint64(32 * k)).astype(np.uint32) for k in range(HALVES)]


def _shard_trees(prints: DataFrame, total: int) -> list[Node | int]:
    """One vantage-point tree per half, whose leaves should own about ``SHARD_ROWS`` of all fingerprints."""
    wanted = min(SAMPLE_ROWS, max(10_000, 32 * total // SHARD_ROWS))
    sample = prints.sample(min(1.0, wanted / max(1, total)), seed=7).toArrow()
    values = sample.column(0).to_numpy().view(np.uint64)
    leaf_rows = max(16, len(values) * SHARD_ROWS // max(1, total))
    return [grow(half, leaf_rows)[0] for half in _halves(values)]


def _sharded(prints: DataFrame) -> DataFrame:
    """``(shard, fingerprint, own)`` for every shard that a fingerprint lives in or visits; ``shard % HALVES`` is its half."""
    trees = _shard_trees(prints, prints.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(batches, 32):
            values = pa.Table.from_batches(some).column(0).to_numpy().view(np.uint64)
            everyone = np.arange(len(values))
            for k, half in enumerate(_halves(values)):
                for leaf, own, guests in spread(trees[k], half, everyone, everyone[:0]):
                    rows = np.concatenate([own, guests])
                    shard, lives = np.full(len(rows), leaf * HALVES + k), np.arange(len(rows)) < len(own)
                    columns = [pa.array(shard), pa.array(values[rows].view(np.int64)), pa.array(lives)]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "fingerprint", "own"])

    return prints.mapInArrow(run, "shard long, fingerprint long, own boolean")


def _striped(shards: DataFrame) -> DataFrame:
    """Add ``cell``: any two rows of a shard share one, and no cell has many more than twice ``STRIPE_ROWS`` rows."""
    sizes = shards.groupBy("shard").agg(F.ceil(F.count("*") / STRIPE_ROWS).alias("stripes"))
    stripe = F.pmod(F.xxhash64("fingerprint"), F.col("stripes"))
    rows = shards.join(sizes, "shard").withColumn("stripe", stripe)
    partners = F.filter(F.sequence(F.lit(0).cast("long"), F.col("stripes") - 1), lambda other: other != F.col("stripe"))
    cells = F.transform(partners, lambda other: F.struct(F.least(other, "stripe").alias("i"), F.greatest(other, "stripe").alias("j")))
    alone = F.array(F.struct(F.col("stripe").alias("i"), F.col("stripe").alias("j")))
    return rows.withColumn("cell", F.explode(F.when(F.col("stripes") == 1, alone).otherwise(cells)))


def _compared(cell: pa.Table) -> pa.Table:
    prints = cell.column("fingerprint").to_numpy().view(np.uint64)
    half = _halves(prints)[cell.column("shard")[0].as_py() % HALVES]
    a, b = close_links(prints, half, cell.column("own").to_numpy())
    return pa.table({"a": prints[a].view(np.int64), "b": prints[b].view(np.int64)})


def _looked_up(rows: DataFrame, table: DataFrame, key: str, most: int = 1000) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per ``key`` and the number ``n`` of rows that hold it.

    Keys with more than one in ``most`` of these rows are fewer than ``most``, so they are broadcast.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    crowded = table.where(F.col("n") * most > total).drop("n")
    others = table.where(F.col("n") * most <= total).drop("n")
    rest = rows.join(F.broadcast(crowded.select(key)), key, "left_anti").join(others, key, "left")
    return rows.join(F.broadcast(crowded), key).unionByName(rest)


def similar_prints(documents: DataFrame) -> DataFrame:
    """Per row of ``documents(doc_id, text)``: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 hexadecimal digits. Documents whose fingerprints differ in at
    most 3 bits are linked, and ``component_id`` is the smallest id reachable over links.

    Null, empty and blank texts have fingerprint zero and are linked like any other. A
    null id is linked with nothing and gets no component. Rows that repeat an id are
    compared each by its own text. Long texts are read piece by piece. An empty table
    gives an empty result, and other columns are ignored.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in sliced_rows(batch.column(1)):
                prints = [fingerprint(t.as_py()) for t in batch.column(1).slice(first, end - first)]
                columns = [batch.column(0).slice(first, end - first), pa.array(np.array(prints, np.uint64).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    signed = stage(documents.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, fingerprint long"), "fingerprints")
    # Copies count once from here on.
    distinct = signed.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    distinct = stage(distinct, "distinct-fingerprints")
    cells = _striped(stage(_sharded(distinct.select("fingerprint")), "shards"))
    links = cells.groupBy("shard", "cell").applyInArrow(_compared, "a long, b long")
    parts = components(links).select(F.col("node").alias("fingerprint"), "component")
    grouped = stage(distinct.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "groups")
    names = stage(grouped.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("n")), "group-names")
    labels = _looked_up(grouped.select("fingerprint", "component", F.col("n").alias("copies")), names, "component")
    labels = stage(labels.select("fingerprint", "component_id", F.col("copies").alias("n")), "labels")
    known = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return _looked_up(signed, labels, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), known)
