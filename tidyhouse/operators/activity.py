"""Archive-state filters, age cutoffs and newest-activity aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyhouse.vocabulary import ARCHIVED_PREFIX, ARCHIVED_STATUS



def cutoff(as_of: dt.datetime, days: int) -> Column:
    """``as_of`` minus ``days`` as a timestamp literal; Catalyst folds it into the scan filter."""
    return F.lit(as_of - dt.timedelta(days=days))


def is_archived_project(pname: Column) -> Column:
    """True for names starting ``[Archived]`` (case-sensitive); NULL for a NULL name."""
    return pname.startswith(ARCHIVED_PREFIX)


def unarchived_projects(projects: DataFrame) -> DataFrame:
    """Projects with a name that does not start ``[Archived]``; a NULL name is dropped."""
    return projects.where(F.col("pname").isNotNull() & ~is_archived_project(F.col("pname")))


def unarchived_spaces(spaces: DataFrame) -> DataFrame:
    """Spaces whose status is known and not exactly ``ARCHIVED``."""
    return spaces.where(F.col("status").isNotNull() & (F.col("status") != ARCHIVED_STATUS))


def last_activity(activity: DataFrame, key: str, ts: str, alias: str = "last_activity") -> DataFrame:
    """Newest non-NULL ``ts`` per ``key`` over entities with at least one such value.

    The age filter must come after this aggregate: filtering rows first would
    make an active entity look idle.
    """
    return activity.where(F.col(ts).isNotNull()).groupBy(key).agg(F.max(ts).alias(alias))


def idle_days(last: Column, as_of: dt.datetime) -> Column:
    """Whole days from ``last`` to ``as_of``, rounded down (negative when ``last`` is later)."""
    micros = F.unix_micros(F.lit(as_of)) - F.unix_micros(last)
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("int")
