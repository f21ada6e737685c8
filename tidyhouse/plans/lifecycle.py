"""Project lifecycle: idle, empty and leaderless tracker projects.

Activity is aggregated per project before it meets the project table, so the
join sees one row per project instead of one per issue; a very large project
is absorbed by the partial (map-side) aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyhouse.operators.activity import (
    cutoff,
    idle_days,
    is_archived_project,
    last_activity,
    unarchived_projects,
    unarchived_spaces,
)
from tidyhouse.vocabulary import PROJECT_CREATED

PROJECT_COLUMNS = ["project_id", "pkey", "pname", "lead"]


def stale_projects(projects: DataFrame, issue_docs: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Unarchived projects whose newest issue update is strictly before ``as_of - days``.

    Every exported version of an issue counts. Projects without issues, or with
    only NULL updates, never appear.
    """
    last = last_activity(issue_docs.select("project_id", "updated"), "project_id", "updated", "last_updated")
    idle = last.where(F.col("last_updated") < cutoff(as_of, days))
    return unarchived_projects(projects).select(*PROJECT_COLUMNS).join(idle, "project_id")


def creation_records(audit_log: DataFrame) -> DataFrame:
    """Audit rows that record a project's creation (summary exactly ``Project created``)."""
    return audit_log.where(F.col("summary") == PROJECT_CREATED)


def _object_matches_project(projects: DataFrame, audit: DataFrame):
    # The project id is written as text, never the other way round: '007' must not match 7.
    return projects["project_id"].cast("string") == audit["object_id"]


def empty_projects(
    projects: DataFrame, audit_log: DataFrame, issue_docs: DataFrame, as_of: dt.datetime, days: int = 90
) -> DataFrame:
    """Unarchived projects created before ``as_of - days`` that have no issue at all."""
    created = creation_records(audit_log).where(F.col("created") < cutoff(as_of, days)).select("object_id")
    candidates = unarchived_projects(projects).select(*PROJECT_COLUMNS)
    with_creation = candidates.join(created, _object_matches_project(candidates, created), "left_semi")
    used = issue_docs.select("project_id").distinct()
    return with_creation.join(used, "project_id", "left_anti")


def project_last_activity(projects: DataFrame, issue_docs: DataFrame) -> DataFrame:
    """Newest update and issue count of every project, archived or not."""
    per_project = issue_docs.groupBy("project_id").agg(
        F.max("updated").alias("last_updated"), F.count_distinct("issue_id").alias("issue_count")
    )
    return projects.join(per_project, "project_id", "left").select(
        "project_id",
        "pkey",
        "last_updated",
        F.coalesce("issue_count", F.lit(0)).alias("issue_count"),
        is_archived_project(F.col("pname")).alias("archived"),
    )


def project_creation_records(projects: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Each project paired with each of its creation records."""
    audit = creation_records(audit_log).select("audit_id", "object_id", "created")
    p = projects.select("project_id", "pkey")
    return p.join(audit, _object_matches_project(p, audit)).select("project_id", "pkey", "audit_id", "created")


def most_idle_projects(stale: DataFrame, k: int) -> DataFrame:
    """The ``k`` stale projects idle longest, ranked 1..k (a distributed top-k)."""
    top = stale.orderBy("last_updated", "project_id").limit(k)
    rank = F.row_number().over(Window.orderBy("last_updated", "project_id"))
    return top.select(rank.alias("rank"), "project_id", "pkey", "pname", "lead", "last_updated")


_BUCKETS = [(30, "0-29"), (90, "30-89"), (180, "90-179"), (365, "180-364")]


def _bucket(days):
    expr = F.when(days.isNull(), F.lit("none"))
    for upper, label in _BUCKETS:
        expr = expr.when(days < upper, F.lit(label))
    return expr.otherwise(F.lit("365+"))


def idle_age_histogram(
    projects: DataFrame, issue_docs: DataFrame, spaces: DataFrame, content: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Unarchived projects and spaces counted by how many whole days they have been idle."""
    p_last = last_activity(issue_docs.select("project_id", "updated"), "project_id", "updated")
    p = unarchived_projects(projects).select("project_id").join(p_last, "project_id", "left")
    s_last = last_activity(content.select("space_id", "lastmoddate"), "space_id", "lastmoddate")
    s = unarchived_spaces(spaces).select("space_id").join(s_last, "space_id", "left")
    both = p.select(F.lit("project").alias("kind"), "last_activity").unionByName(
        s.select(F.lit("space").alias("kind"), "last_activity")
    )
    bucketed = both.select("kind", _bucket(idle_days(F.col("last_activity"), as_of)).alias("bucket"))
    return bucketed.groupBy("kind", "bucket").agg(F.count(F.lit(1)).alias("entities"))


def leaderless_projects(projects: DataFrame, accounts: DataFrame) -> DataFrame:
    """Unarchived projects whose lead is missing, unknown, deactivated or only matches with another case."""
    tracker = accounts.where(F.col("app") == "tracker").select(
        F.lower("user_name").alias("lower_name"), "user_name", "active"
    )
    p = unarchived_projects(projects).select("project_id", "pkey", "lead")
    joined = p.join(tracker, F.lower(p["lead"]) == tracker["lower_name"], "left")
    exact = joined["user_name"] == joined["lead"]
    active = joined["active"] == "T"
    per_project = joined.groupBy("project_id", "pkey", "lead").agg(
        F.max(F.when(exact & active, 1).otherwise(0)).alias("exact_active"),
        F.max(F.when(active, 1).otherwise(0)).alias("any_active"),
        F.count("user_name").alias("matches"),
    )
    reason = (
        F.when(F.col("lead").isNull(), "no_lead")
        .when(F.col("exact_active") == 1, "active")
        .when(F.col("any_active") == 1, "case_mismatch")
        .when(F.col("matches") > 0, "inactive")
        .otherwise("unknown")
    )
    return per_project.select("project_id", "pkey", "lead", reason.alias("reason")).where(F.col("reason") != "active")
