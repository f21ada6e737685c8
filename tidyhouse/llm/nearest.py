"""Approximate nearest neighbours by a permutation index.

Every vector is described by the order of its nearest pivots and posted in the
inverted files of the first few. A query reads the files of its own nearest
pivots, ranks what it finds by footrule distance between the two orders, and
computes exact inner products for the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyhouse.llm.staging import stage

PIVOTS = 64
#: Inverted files that a row is posted in, and that a query reads. Vectors without any clusters need this many.
POSTED, SEARCHED = 4, 16
BLOCK_ROWS, BLOCK_QUERIES = 4000, 400
RERANKED_SHARE = 0.3


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors(vec_id, embedding)`` without null ids and null, zero or not wholly finite vectors."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """One row per list; shorter lists are followed by zeros."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def pivot_orders(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the pivots by angle from each vector, nearest first."""
    width = min(x.shape[1], pivots.shape[1])
    return np.argsort(-(x[:, :width] @ pivots[:, :width].T), axis=1, kind="stable").astype(np.int16)


def _block_nearest(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of one block for each of its queries."""
    asks = table.column("is_query").to_numpy()
    ids, x = table.column("vec_id").to_numpy(), _matrix(table.column("embedding").combine_chunks())
    orders = _matrix(table.column("pivots").combine_chunks()).astype(np.int64)
    rows, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
    place = np.argsort(orders, axis=1).astype(np.int16)
    places = place[rows]
    keep, found = max(10 * k, int(RERANKED_SHARE * len(rows))), []
    for q in queries if len(rows) else []:
        footrule = np.abs(places - place[q]).sum(axis=1, dtype=np.int32)
        # Rows as far as the last one kept stay too, so equal vectors are never told apart by chance.
        near = np.flatnonzero(footrule <= np.partition(footrule, keep)[keep]) if keep < len(rows) else np.arange(len(rows))
        near = rows[near][ids[rows[near]] != ids[q]]
        score = np.einsum("ij,j->i", x[near], x[q])
        best = np.lexsort((ids[near], -score))[:k]
        found.append((np.full(len(best), ids[q]), ids[near[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def _search(index: DataFrame, queries: DataFrame, posted: int, searched: int, k: int) -> DataFrame:
    """``(query_id, vec_id, score)`` from the ``searched`` files nearest to each query, with rows posted in ``posted`` files."""
    posts = index.select("*", F.explode(F.slice("pivots", 1, posted)).alias("pivot"), F.lit(False).alias("is_query"))
    asks = queries.select("*", F.explode(F.slice("pivots", 1, searched)).alias("pivot"), F.lit(True).alias("is_query"))
    both = posts.unionByName(asks)
    sizes = both.groupBy("pivot").agg(
        F.ceil(F.sum((~F.col("is_query")).cast("int")) / BLOCK_ROWS).alias("row_cuts"),
        F.ceil(F.sum(F.col("is_query").cast("int")) / BLOCK_QUERIES).alias("query_cuts"),
    )
    # At most PIVOTS rows. Each file is cut into blocks of rows and of queries, and every two of them meet once.
    both = both.join(F.broadcast(sizes.where("row_cuts > 0 and query_cuts > 0")), "pivot")
    part = lambda cuts: F.pmod(F.xxhash64("vec_id", "pivot"), cuts)
    every = lambda cuts: F.sequence(F.lit(0).cast("long"), F.col(cuts) - 1)
    cells = F.when(F.col("is_query"), F.transform(every("row_cuts"), lambda i: F.struct(i.alias("i"), part(F.col("query_cuts")).alias("j")))).otherwise(
        F.transform(every("query_cuts"), lambda j: F.struct(part(F.col("row_cuts")).alias("i"), j.alias("j")))
    )
    blocks = both.select("vec_id", "embedding", "pivots", "is_query", "pivot", F.explode(cells).alias("cell"))
    found = blocks.groupBy("pivot", "cell").applyInArrow(
        lambda table: _block_nearest(table, k), "query_id long, vec_id long, score double"
    )
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``vec_id``; a query is compared with all rows
    but its own. Ties go to the smaller id and repeated rows count once. Vectors
    that are null, zero or not finite take no part. Of two vectors with different
    lengths, the shorter one counts as followed by zeros. A query whose files hold
    fewer than ``k`` rows reads all files, so it gets fewer only if there are no more.
    The pivots are a sample of at most ``PIVOTS`` vectors.
    """
    vectors = usable(vectors)
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(20 * PIVOTS).collect()
    if not drawn:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = np.unique(_matrix(pa.array([r["embedding"] for r in drawn], pa.list_(pa.float64()))), axis=0)
    pivots = np.random.default_rng(3).permutation(pivots)[:PIVOTS]
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = pivot_orders(_matrix(batch.column(1)), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order))], ["vec_id", "embedding", "pivots"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    index = stage(vectors.mapInArrow(describe, f"vec_id long, embedding {kind}, pivots array<smallint>"), "pivot-index")
    queries = index.where(is_query)
    found = stage(_search(index, queries, POSTED, SEARCHED, k), "neighbours")
    served = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = queries.join(served, queries.vec_id == served.query_id, "left_anti")
    found = found.join(served, "query_id", "left_semi").unionByName(_search(index, short, 1, PIVOTS, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
