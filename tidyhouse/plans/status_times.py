"""Time that issues spent in each status, from their change histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyhouse.operators.versions import latest_versions


def _status_changes() -> Column:
    """The dated status changes of one issue in order: by time, then as they are listed."""
    items = F.transform(
        "histories",
        lambda h, i: F.transform(
            h["items"],
            lambda x, j: F.struct(
                h["created"].alias("at"), i.alias("i"), j.alias("j"), x["field"].alias("field"),
                x["from_string"].alias("before"), x["to_string"].alias("after"),
            ),
        ),
    )
    listed = F.flatten(F.filter(items, lambda x: x.isNotNull()))
    return F.array_sort(F.filter(listed, lambda x: (x["field"] == "status") & x["at"].isNotNull()))


def issue_time_in_status(issue_docs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per issue and status: how often and how many seconds the issue was in it until ``as_of``.

    An issue starts in the status that its first change left, or in its present
    one if it never changed. Changes dated before the issue's creation count as
    made at creation. Periods are built within each row, so histories don't move.
    """
    issues = latest_versions(issue_docs, ["key", "status", "created", "histories"], where=F.col("created") < F.lit(as_of))
    issues = issues.select("issue_id", "key", "status", "created", _status_changes().alias("changes"))
    start = F.struct(
        F.when(F.size("changes") > 0, F.get("changes", F.lit(0))["before"]).otherwise(F.col("status")).alias("status"),
        F.col("created").alias("since"),
    )
    later = F.transform("changes", lambda c: F.struct(c["after"].alias("status"), F.greatest(c["at"], F.col("created")).alias("since")))
    periods = issues.select("issue_id", "key", F.concat(F.array(start), later).alias("all")).select(
        "issue_id", "key", "all", F.posexplode("all").alias("n", "period")
    )
    until = F.least(F.coalesce(F.get("all", F.col("n") + 1)["since"], F.lit(as_of)), F.lit(as_of))
    spans = periods.where(F.col("period.since") < F.lit(as_of)).select(
        "issue_id", "key", "period.status", (F.unix_micros(until) - F.unix_micros("period.since")).alias("micros")
    )
    return spans.groupBy("issue_id", "key", "status").agg(
        F.count(F.lit(1)).alias("periods"), (F.sum("micros") / F.lit(1e6)).alias("seconds")
    )
