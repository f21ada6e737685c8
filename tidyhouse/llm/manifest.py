"""A Merkle manifest of a data set: one digest stands for all rows, and each row can prove that it belongs.

Rows are leaves of one tree per group, and the groups' roots are leaves of a top
tree. Every inner node is stored as a record from its digest to its children's
digests. Proofs come from descending these records from the root: each step
follows the next digit of a node's rank and collects the children it passes by.
All nodes of a level descend together, so a path's upper part is built once for
all rows below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyhouse.llm.staging import stage
from tidyhouse.operators.ordinal import with_ordinal

FANOUT = 16
_PATH = "array<struct<left: string, right: string>>"


def record_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of the values, each written as its length in bytes, ``:`` and the value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _siblings(children: Column, place: Column) -> Column:
    """The children before and after ``place`` (from 0), each side joined to one text."""
    before, after = F.slice(children, F.lit(1), place), F.slice(children, place + 2, F.lit(FANOUT))
    return F.struct(F.array_join(before, "").alias("left"), F.array_join(after, "").alias("right"))


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves(grp, ord, digest, row)`` with ``tree`` (rank of the group), ``rank`` in it and ``n``, the group's size.

    The rows are sorted over all tasks and written once; their places in the files
    then become ranks by a shift per file and group, so no task sees a whole group.
    """
    order = ["grp", "ord", "digest", "tie"]
    # The tie breaker lets many equal rows spread over several tasks.
    rows = stage(leaves.withColumn("tie", F.monotonically_increasing_id()), "leaves")
    placed = stage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("ord", "tie").withColumn("at", F.monotonically_increasing_id()),
        "sorted-leaves",
    )
    part = F.shiftright("at", 33).alias("part")
    runs = placed.groupBy("grp", part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("grp").orderBy("part")
    runs = stage(runs.withColumn("before", F.sum("rows").over(earlier) - F.col("rows")), "leaf-runs")
    trees = with_ordinal(runs.groupBy("grp").agg(F.sum("rows").alias("n")), ["grp"], "tree")
    shifts = runs.join(trees.withColumnRenamed("grp", "g"), F.col("grp").eqNullSafe(F.col("g"))).select(
        "g", F.col("part").alias("p"), (F.col("before") - F.col("first")).alias("shift"), "tree", "n"
    )
    here = F.col("grp").eqNullSafe(F.col("g")) & (F.shiftright("at", 33) == F.col("p"))
    return placed.join(shifts, here).select("tree", (F.col("at") + F.col("shift")).alias("rank"), "n", "digest", "row")


def _parents(nodes: DataFrame, child: Column) -> DataFrame:
    """Every ``FANOUT`` consecutive ``nodes(tree, rank, n, digest)`` as one parent with its ``children`` in order."""
    above = F.floor(F.col("rank") / FANOUT).alias("rank")
    grouped = nodes.groupBy("tree", above, F.ceil(F.col("n") / FANOUT).alias("n"), (F.col("n") == 1).alias("alone"))
    return grouped.agg(F.array_sort(F.collect_list(child)).alias("children"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build trees from their lowest nodes.

    Returns, from the lowest level up, the records ``(digest, children)`` that lead down to a level, and
    the nodes of that level that have no parent.
    """
    records, tops = [], []
    while True:
        tops.append(nodes.where("n = 1").select("tree", "digest"))
        if nodes.where("n > 1").isEmpty():
            return records, tops
        parents = _parents(nodes.where("n > 1"), F.struct("rank", "digest"))
        hashed = parents.select(
            "tree", "rank", "n", F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), F.col("children.digest").alias("children")
        )
        nodes = stage(hashed, "nodes")
        records.append(nodes.select("digest", "children").dropDuplicates(["digest"]))


def _join_paths(paths: DataFrame, others: DataFrame, on: str | list[str]) -> DataFrame:
    """Join rows that hold a ``path`` without a broadcast, at any size.

    A path takes kilobytes, but neighbours share most of theirs, so the rows compress to a small part of
    that. Spark decides by compressed sizes and would gather in its driver far more than it expects.
    """
    return paths.hint("merge").join(others, on)


def _descend(requests: DataFrame, records: DataFrame) -> DataFrame:
    """One step down for ``requests(digest, rank, path, *)``: a request for each child, its siblings added to the path."""
    others = [c for c in requests.columns if c not in ("digest", "rank", "path")]
    below = _join_paths(requests, records, "digest").select(*others, "rank", "path", "children", F.posexplode("children").alias("digit", "digest"))
    return below.select(
        *others,
        "digest",
        (F.col("rank") * FANOUT + F.col("digit")).alias("rank"),
        F.array_append("path", _siblings(F.col("children"), F.col("digit"))).alias("path"),
    )


def inclusion_proofs(rows: DataFrame, digest: Column, group: str, order: str) -> DataFrame:
    """Where each row stands in the manifest of all ``rows``, whose leaves are ``digest``.

    Leaves of one ``group`` ascend by ``order``; every 16 consecutive nodes get a
    parent, the digest of their digests, until one node is left. The groups' roots,
    in the order of the groups, form the top tree in the same way. Returns ``row``
    (all columns of the row), ``leaf, subroot, root`` and ``path``: per level, from
    the leaf up, the digests to the ``left`` and to the ``right`` of the row's node.

    A null group or order comes first. Rows that repeat an order are sorted by
    digest. A group with one row has that leaf as its root. An empty table gives an
    empty result. ``row`` is shuffled, so pass only the columns that the result needs.
    """
    everything = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    leaves = _ranked(rows.select(F.col(group).alias("grp"), F.col(order).alias("ord"), digest.alias("digest"), everything.alias("row")))
    runs = _parents(leaves, F.struct("rank", "digest", "row"))
    joined = F.sha2(F.array_join("children.digest", ""), 256)
    runs = stage(runs.withColumn("digest", F.when(F.col("alone"), F.col("children")[0]["digest"]).otherwise(joined)), "runs")

    records, tops = _grow(runs.select("tree", "rank", "n", "digest"))
    subroots = stage(
        reduce(DataFrame.unionByName, [t.withColumn("level", F.lit(level)) for level, t in enumerate(tops)]), "subroots"
    )
    top_records, top = _grow(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.lit(subroots.count()).alias("n"), "digest"))
    requests = top[-1].select("digest", F.col("digest").alias("root"), F.lit(0).cast("long").alias("rank"), F.array().cast(_PATH).alias("path"))
    for step in reversed(top_records):
        requests = _descend(requests, step)
    starts = _join_paths(requests.select(F.col("rank").alias("tree"), "root", "path"), subroots, "tree")
    starts = stage(starts.select("tree", "level", "digest", F.col("digest").alias("subroot"), "root", F.lit(0).cast("long").alias("rank"), "path"), "starts")

    requests = starts.where(F.col("level") == len(records)).drop("level")
    for level, step in reversed(list(enumerate(records))):
        requests = _descend(requests, step).unionByName(starts.where(F.col("level") == level).drop("level"))
    members = _join_paths(requests.drop("digest"), runs.select("tree", "rank", "alone", "children"), ["tree", "rank"])
    above = F.reverse("path")
    each = members.select("alone", "subroot", "root", above.alias("above"), F.col("children.digest").alias("digests"), F.posexplode("children").alias("digit", "leaf"))
    own = F.array(_siblings(F.col("digests"), F.col("digit")))
    return each.select(
        "leaf.row", F.col("leaf.digest").alias("leaf"), "subroot", "root", F.when(F.col("alone"), F.col("above")).otherwise(F.concat(own, "above")).alias("path")
    )
