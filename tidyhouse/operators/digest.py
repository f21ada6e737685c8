"""Chunked digests: many lines, a bounded number per message.

The lines get a global ordinal without funnelling them through one task, and
chunks then hold at most ``max_lines`` lines, so no message row grows with the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyhouse.operators.ordinal import with_ordinal


def digest(lines: DataFrame, line: Column, order: list[str], heading: str, max_lines: int) -> DataFrame:
    """Messages of ``heading`` followed by up to ``max_lines`` lines each, in ``order``.

    Output: ``chunk`` (0, 1, ...), ``lines`` and ``text``. No lines give no message.
    """
    numbered = with_ordinal(lines.withColumn("_line", line), order)
    chunked = numbered.withColumn("chunk", F.floor(F.col("ordinal") / F.lit(max_lines)).cast("int"))
    grouped = chunked.groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "_line"))).alias("_items")
    )
    body = F.array_join(F.transform("_items", lambda x: F.concat(F.lit("\n"), x["_line"])), "")
    return grouped.select(
        "chunk", F.size("_items").cast("int").alias("lines"), F.concat(F.lit(heading), body).alias("text")
    )
