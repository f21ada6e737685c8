"""Near-duplicate documents by compressed MinHash registers, confirmed on full shingle sets.

Each document's shingle hashes fall into 128 buckets. A bucket keeps only its
smallest hash, and of that only the count of leading zeros and ten mantissa bits
(HyperMinHash). Four neighbouring registers, read as one integer, are a band:
documents that share a band are compared by their registers first, and by their
whole shingle sets where the registers allow the wanted similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyhouse.llm.graph import components
from tidyhouse.llm.staging import stage
from tidyhouse.llm.text_arrays import WordHasher, mixed, shingle_sets, text_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BUCKETS = 128
BANDS = BUCKETS // 4
MANTISSA_BITS = 10
BLOCK_ROWS = 1000
#: Shingles of one side of a block whose full sets are compared in memory; a longer document has a block side of its own size.
BLOCK_SHINGLES = 1 << 20
#: Chance that two different minima leave the same register: their exponents agree in about a third of cases.
CHANCE_MATCH = 0.35 / 2**MANTISSA_BITS

_rng = np.random.default_rng(20240501)
#: For each bucket, the order in which it looks for a filled bucket to borrow from.
BORROW_ORDER = np.argsort(_rng.random((BUCKETS, BUCKETS)), axis=1)


def least_estimate(similarity: float) -> float:
    """The lowest estimate that a pair of this true similarity gives, but for one in some three million pairs."""
    return similarity - 5 * np.sqrt(similarity * (1 - similarity) / BUCKETS)


def _estimate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Similarity of each row's two sets, corrected for registers that agree by chance."""
    return ((x == y).mean(axis=-1) - CHANCE_MATCH) / (1 - CHANCE_MATCH)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 128 16-bit registers per non-empty sorted hash set; empty buckets borrow from filled ones."""
    lengths = np.array([len(s) for s in sets], np.int64)
    flat, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
    place = doc * BUCKETS + (flat >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    mantissa, exponent = np.frexp((flat[first] & np.uint64(2**57 - 1)).astype(np.float64))
    zeros = np.clip(57 - exponent, 0, 62)
    value = (zeros << MANTISSA_BITS) | np.clip((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1), 0, 2**MANTISSA_BITS - 1).astype(np.int64)
    out, filled = np.zeros(len(sets) * BUCKETS, np.uint16), np.zeros(len(sets) * BUCKETS, bool)
    out[place[first]], filled[place[first]] = value, True
    rest = np.flatnonzero(~filled)
    for turn in range(BUCKETS):
        if not len(rest):
            break
        source = rest - rest % BUCKETS + BORROW_ORDER[rest % BUCKETS, turn]
        ready = filled[source]
        out[rest[ready]] = out[source[ready]]
        rest = rest[~ready]
    return out.reshape(len(sets), BUCKETS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set fingerprint and bands of every document."""
    hasher = WordHasher()
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(hasher.words(data, offsets), SHINGLE_WORDS)
            some = np.flatnonzero([len(s) > 0 for s in sets])
            bands = np.zeros((len(sets), BANDS), np.int64)
            if len(some):
                bands[some] = registers([sets[i] for i in some]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, end - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                ],
                ["doc_id", "n_shingles", "set_sum", "set_mixed_sum", "bands"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(hasher.words(data, offsets), SHINGLE_WORDS)
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            hashes = pa.ListArray.from_arrays(bounds, np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), hashes], ["doc_id", "shingles"])


def _spanning(a: np.ndarray, b: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Of the links a-b, taken in ``order``, those that join two parts not joined before."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for i, x, y in zip(order.tolist(), a[order].tolist(), b[order].tolist()):
        if (x := top(x)) != (y := top(y)):
            parent[max(x, y)] = min(x, y)
            kept.append(i)
    return np.array(kept, np.int64)


def _whole_blocks(batches: Iterator[pa.RecordBatch], least_rows: int) -> Iterator[pa.Table]:
    """Tables of whole blocks from rows sorted by block, their first column."""
    held: pa.Table | None = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        block = held.column(0).to_numpy()
        whole = int(np.searchsorted(block, block[-1])) if len(block) else 0
        if whole >= max(1, least_rows):
            yield held.slice(0, whole)
            held = held.slice(whole)
    if held is not None and len(held):
        yield held


def _close_pairs(batches: Iterator[pa.RecordBatch], least: float, first_band_only: bool) -> Iterator[pa.RecordBatch]:
    """The best links that hold each block's documents of allowed similarity together, from rows sorted by block.

    Columns: block, doc, size, component, side, band number, bands. Documents of
    one component, or of one side of a two-sided block, are not paired with each
    other. With ``first_band_only``, a pair counts only in the first band it shares.
    """

    def pairs(table: pa.Table) -> pa.RecordBatch:
        block, doc, size, part, side, band = (table.column(i).to_numpy() for i in range(6))
        regs = table.column(6).combine_chunks().flatten().to_numpy().reshape(len(doc), BANDS)
        found, step = [], 0
        live = np.arange(len(doc))
        while True:
            step += 1
            live = live[live + step < len(doc)]
            live = live[block[live] == block[live + step]]
            if not len(live):
                break
            x, y = live, live + step
            wanted = (part[x] != part[y]) & ((side[x] < 0) | (side[x] != side[y]))
            wanted &= 100 * np.minimum(size[x], size[y]) >= MIN_SIMILARITY_PERCENT * np.maximum(size[x], size[y])
            x, y = x[wanted], y[wanted]
            for at in range(0, len(x), 4096):
                i, j = x[at : at + 4096], y[at : at + 4096]
                estimate = _estimate(regs[i].view(np.uint16), regs[j].view(np.uint16))
                near = estimate >= least
                if first_band_only:
                    near &= (regs[i] == regs[j]).argmax(axis=1) == band[i]
                found.append((doc[i[near]], doc[j[near]], estimate[near]))
        a, b, estimate = (np.concatenate(z) for z in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        best = _spanning(a, b, np.argsort(-estimate, kind="stable"))
        a, b = a[best], b[best]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    for table in _whole_blocks(batches, BLOCK_ROWS):
        yield pairs(table)


def _links_in_block(table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of one block, confirmed on full shingle sets, that join components not joined before.

    Columns: block, doc, size, component, side, bands, shingles.
    """
    doc, size, group, side = (table.column(i).to_numpy().copy() for i in range(1, 5))
    regs = table.column(5).combine_chunks().flatten().to_numpy().view(np.uint16).reshape(len(doc), BUCKETS)
    sets = table.column(6).combine_chunks()
    bounds = np.r_[0, np.cumsum(sets.value_lengths().to_numpy())]
    values, local = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    marked, a, b = np.zeros(len(values), bool), [], []
    for i in range(len(doc) - 1):
        j = np.arange(i + 1, len(doc))
        j = j[(group[j] != group[i]) & ((side[j] < 0) | (side[j] != side[i]))]
        j = j[100 * np.minimum(size[i], size[j]) >= MIN_SIMILARITY_PERCENT * np.maximum(size[i], size[j])]
        j = j[_estimate(regs[i], regs[j]) >= least]
        if not len(j):
            continue
        own = local[bounds[i] : bounds[i + 1]]
        marked[own] = True
        for k in j.tolist():
            if group[k] != group[i]:
                common = int(np.count_nonzero(marked[local[bounds[k] : bounds[k + 1]]]))
                if 100 * common >= MIN_SIMILARITY_PERCENT * (size[i] + size[k] - common):
                    a.append(doc[i])
                    b.append(doc[k])
                    group[group == group[k]] = group[i]
        marked[own] = False
    return np.array(a, np.int64), np.array(b, np.int64)


def _linked_parts(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for table in _whole_blocks(batches, 1):
        block = table.column(0).to_numpy()
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(block)]):
            if end - start > 1:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, _links_in_block(table.slice(start, end - start), least))), ["a", "b"])


def _compare(rows: DataFrame, bands: DataFrame, first_band_only: bool) -> DataFrame:
    """Candidate links ``(a, b)`` among ``rows(block, doc, size, part, side, band)``."""
    least = least_estimate(MIN_SIMILARITY_PERCENT / 100)
    full = rows.join(bands, "doc").select("block", "doc", "size", "part", "side", "band", "bands")
    return (
        full.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(lambda batches: _close_pairs(batches, least, first_band_only), "a long, b long")
        .distinct()
    )


def _confirmed(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Those ``links(a, b)`` whose full shingle sets reach the similarity."""
    links = stage(links, "candidates")
    asked = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stage(
        documents.join(asked, "doc_id", "left_semi").mapInArrow(_full_sets, "doc_id long, shingles array<long>"), "shingles"
    )
    pairs = links.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.select("a", "b", F.size("x").alias("nx"), F.size("y").alias("ny"), common.alias("common"))
        .where(100 * F.col("common") >= MIN_SIMILARITY_PERCENT * (F.col("nx") + F.col("ny") - F.col("common")))
        .select("a", "b")
    )


def _shared_bands(classes: DataFrame) -> DataFrame:
    """``(bucket, band, doc, size)`` for every band that at least two different sets share."""
    rows = classes.select("doc", "size", F.posexplode("bands").alias("band", "key"))
    rows = rows.select(F.xxhash64("band", "key").alias("bucket"), "band", "doc", "size").repartition("bucket")
    crowded = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return rows.join(crowded, "bucket")


def _within_blocks(shared: DataFrame) -> DataFrame:
    """Each bucket cut at random into blocks of bounded size; other bands cut the same documents otherwise."""
    cuts = F.ceil(F.col("members") / BLOCK_ROWS)
    return shared.select(
        F.xxhash64("bucket", F.pmod(F.xxhash64("doc", "bucket"), cuts)).alias("block"),
        "doc", "size", F.col("doc").alias("part"), F.lit(-1).alias("side"), "band",
    )


def _every_two(own: str, cuts: str) -> Column:
    """Cells ``(i, j, side)`` in which part ``own`` of ``cuts`` meets itself and every other part once."""
    return F.transform(
        F.sequence(F.lit(0), F.col(cuts) - 1),
        lambda k: F.struct(
            F.least(k, F.col(own)).alias("i"),
            (-1 - F.greatest(k, F.col(own))).alias("j"),
            F.when(k == F.col(own), -1).when(k < F.col(own), 1).otherwise(0).alias("side"),
        ),
    )


def _across_components(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """Blocks that bring together all members of a bucket from different components.

    The members of a bucket's largest component meet only the others, so a
    group that is already linked costs no more than its few stragglers need.
    """
    rows = shared.join(parts.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "part", F.coalesce("component", "doc")
    )
    counts = rows.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    split = counts.groupBy("bucket").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n_all")
    )
    rows = rows.join(split.where("n_all > n_main"), "bucket")
    main = F.col("part") == F.col("main")
    cuts, main_cuts = F.ceil((F.col("n_all") - F.col("n_main")) / BLOCK_ROWS), F.ceil(F.col("n_main") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("doc", "bucket"), F.when(main, main_cuts).otherwise(cuts))
    rows = rows.select("bucket", "band", "doc", "size", "part", main.alias("is_main"), own.alias("own"), cuts.alias("cuts"), main_cuts.alias("main_cuts"))
    against_main = F.when(
        F.col("is_main"), F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda i: F.struct(i.alias("i"), F.col("own").alias("j"), F.lit(1).alias("side")))
    ).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("main_cuts") - 1), lambda j: F.struct(F.col("own").alias("i"), j.alias("j"), F.lit(0).alias("side")))
    )
    cells = F.when(F.col("is_main"), against_main).otherwise(F.concat(against_main, _every_two("own", "cuts")))
    return rows.select("bucket", "band", "doc", "size", "part", F.explode(cells).alias("c")).select(
        F.xxhash64("bucket", "c.i", "c.j").alias("block"), "doc", "size", "part", F.col("c.side").alias("side"), "band"
    )


def _links_in_clusters(candidates: DataFrame, parts: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """Confirmed links between different components, from ``candidates(a, b)`` that hold clusters of similar documents together.

    Each document's full set goes once to every block of its cluster, however
    many others it resembles, and only links that join components come out.
    """
    least = least_estimate(MIN_SIMILARITY_PERCENT / 100)
    clusters = components(candidates).select(F.col("node").alias("doc"), F.col("component").alias("cluster"))
    members = (
        clusters.join(classes.select("doc", "size", "bands"), "doc")
        .join(parts.withColumnRenamed("node", "doc"), "doc", "left")
        .select("doc", "cluster", "size", "bands", F.coalesce("component", "doc").alias("part"))
    )
    cuts = members.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("cuts"))
    own = F.pmod(F.xxhash64("doc", "cluster"), F.col("cuts"))
    members = members.join(cuts, "cluster").withColumn("own", own).withColumn("cell", F.explode(_every_two("own", "cuts")))
    asked = documents.join(clusters, documents.doc_id == clusters.doc, "left_semi")
    sets = asked.mapInArrow(_full_sets, "doc_id long, shingles array<long>").withColumnRenamed("doc_id", "doc")
    rows = members.join(sets, "doc").select(
        F.xxhash64("cluster", "cell.i", "cell.j").alias("block"), "doc", "size", "part", "cell.side", "bands", "shingles"
    )
    return (
        rows.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(lambda batches: _linked_parts(batches, least), "a long, b long")
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of ``documents(doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    Words are separated by white space, A-Z counts as a-z, and a document is the
    set of its 5-word shingles (a shorter one: its whole sequence). Documents
    whose sets have a Jaccard similarity of 0.75 or more are linked, and
    ``component_id`` is the smallest id among all documents reachable over links.
    ``kept`` marks the one document of each group that has this id.

    Documents with equal sets form one class before any comparison, so copies
    are never paired. Classes that share a band are compared block by block: the
    first pass confirms the best links of each block. The second gathers what is
    still in different components into clusters of similar documents and compares
    the full sets there, so no link between components is lost and no list of
    all similar pairs is ever written.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat a ``doc_id`` count as one document; a null id is linked
    with nothing. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage(
        documents.mapInArrow(
            _sign, "doc_id long, n_shingles long, set_sum long, set_mixed_sum long, bands array<long>"
        ),
        "signatures",
    )
    same = ["n_shingles", "set_sum", "set_mixed_sum"]
    classes = stage(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"))
        .withColumn("size", F.col("n_shingles")),
        "classes",
    )
    bands = classes.select("doc", "bands")
    shared = stage(_shared_bands(classes), "shared-bands")
    links = stage(_confirmed(_compare(_within_blocks(shared), bands, False), documents), "links")
    parts = components(links)
    rest = _compare(_across_components(shared, parts), bands, True)
    parts = components(links.unionByName(_links_in_clusters(rest, parts, classes, documents)))
    of_class = classes.join(parts.withColumnRenamed("node", "doc"), "doc", "left").select(
        *same, F.coalesce("component", "doc").alias("component")
    )
    return signed.join(of_class, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )
