"""Pick the latest exported version of each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame,
    columns: list[str] | None = None,
    where: Column | None = None,
    key: str = "issue_id",
    order: str = "exported_at",
) -> DataFrame:
    """One row per ``key``: its version with the greatest ``order``.

    Rows that share ``key`` and ``order`` are identical copies, so any one of
    them may stand for the version. ``where`` is applied to the latest version
    only, but it is also evaluated before the shuffle of the wide columns:
    the full rows of records whose latest version fails it never move. Only
    the narrow ``(key, max(order))`` aggregate sees every record.
    """
    cols = [key, order] + [c for c in (columns or df.columns) if c not in (key, order)]
    newest = df.groupBy(key).agg(F.max(order).alias(order))
    rows = df.select(*cols)
    if where is not None:
        rows = rows.where(where)
    # Copies are identical rows, so a plain distinct removes them as a hash aggregate.
    return rows.join(newest, [key, order], "left_semi").distinct()


def version_counts(df: DataFrame, key: str = "issue_id", order: str = "exported_at") -> DataFrame:
    """Number of distinct versions per key."""
    return df.groupBy(key).agg(F.count_distinct(order).alias("versions"))
