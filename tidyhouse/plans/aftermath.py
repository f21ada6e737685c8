"""What happened after earlier runs: outcomes of archive tickets, and archived places still in use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyhouse.functions.text import squash_space
from tidyhouse.operators.activity import cutoff, is_archived_project, last_activity
from tidyhouse.operators.versions import latest_versions
from tidyhouse.plans.tickets import archive_candidates, first_matches, is_open
from tidyhouse.vocabulary import ARCHIVED_STATUS

PROJECT_PIPELINES = ("stale_projects", "empty_projects")
SPACE_PIPELINES = ("stale_spaces", "orphaned_spaces")
OUTCOMES = ("archived", "in_use", "lost", "waiting", "unfinished")


def archived_still_in_use(
    projects: DataFrame, issue_docs: DataFrame, spaces: DataFrame, content: DataFrame, as_of: dt.datetime, project_days: int, space_days: int
) -> DataFrame:
    """Archived projects and spaces changed within their idle period, with the number of changed items.

    Only changes since the cutoff matter, so older ones are dropped in the scan.
    """

    def recent(rows: DataFrame, owner: str, changed: str, item: str, days: int) -> DataFrame:
        return rows.where(F.col(changed) >= cutoff(as_of, days)).groupBy(owner).agg(
            F.max(changed).alias("last_activity"), F.count_distinct(item).alias("changed")
        )

    p = projects.where(is_archived_project(F.col("pname"))).join(
        recent(issue_docs, "project_id", "updated", "issue_id", project_days), "project_id"
    )
    s = spaces.where(F.col("status") == ARCHIVED_STATUS).join(
        recent(content, "space_id", "lastmoddate", "content_id", space_days), "space_id"
    )
    found = lambda df, kind, key, name: df.select(
        F.lit(kind).alias("kind"), F.col(key).alias("entity_id"), F.col(name).alias("name"), "last_activity", "changed"
    )
    return found(p, "project", "project_id", "pname").unionByName(found(s, "space", "space_id", "spacename"))


def _ticket_targets(projects: DataFrame, issue_docs: DataFrame, spaces: DataFrame, content: DataFrame) -> DataFrame:
    """``(of_space, target, is_archived, last_activity)`` per project key and space key; the lowest id stands for a repeated key."""

    def first(df: DataFrame, of_space: bool, target: str, key: str, archived, last: DataFrame) -> DataFrame:
        one = df.groupBy(F.col(target).alias("target")).agg(
            F.min(key).alias(key), F.min_by(F.coalesce(archived, F.lit(False)), key).alias("is_archived")
        )
        return one.join(last, key, "left").select(F.lit(of_space).alias("of_space"), "target", "is_archived", "last_activity")

    return first(
        projects, False, "pkey", "project_id", is_archived_project(F.col("pname")), last_activity(issue_docs, "project_id", "updated")
    ).unionByName(
        first(spaces, True, "spacekey", "space_id", F.col("status") == ARCHIVED_STATUS, last_activity(content, "space_id", "lastmoddate"))
    )


def archival_run_outcomes(
    applied: DataFrame, projects: DataFrame, issue_docs: DataFrame, spaces: DataFrame, content: DataFrame
) -> DataFrame:
    """Per run and pipeline: how many archive tickets it created and what became of them.

    Each ticket has the first outcome that holds: its project or space is
    ``archived``, or ``in_use`` since the ticket was created; the ticket is
    ``lost`` from the exports, still ``waiting``, or done and so ``unfinished``.
    """
    tickets = applied.where((F.col("action") == "create_ticket") & F.col("pipeline").isin(*PROJECT_PIPELINES, *SPACE_PIPELINES))
    tickets = tickets.select("run_id", "pipeline", "target", "created_key", "applied_at", F.col("pipeline").isin(*SPACE_PIPELINES).alias("of_space"))
    issue_of_key = issue_docs.groupBy(F.col("key").alias("created_key")).agg(F.min("issue_id").alias("issue_id"))
    issue_of_key = issue_of_key.join(tickets, "created_key", "left_semi")
    states = issue_of_key.join(latest_versions(issue_docs, ["status_category"]), "issue_id").select(
        "created_key", is_open(F.col("status_category")).alias("open")
    )
    outcome = (
        F.when(F.col("is_archived"), "archived")
        .when(F.col("last_activity") > F.col("applied_at"), "in_use")
        .when(F.col("open").isNull(), "lost")
        .when(F.col("open"), "waiting")
        .otherwise("unfinished")
    )
    judged = (
        tickets.join(_ticket_targets(projects, issue_docs, spaces, content), ["of_space", "target"], "left")
        .join(states, "created_key", "left")
        .select("run_id", "pipeline", outcome.alias("outcome"))
    )
    return judged.groupBy("run_id", "pipeline").agg(
        F.count(F.lit(1)).alias("tickets"), *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES]
    )


def answered_archive_tickets(
    projects: DataFrame, spaces: DataFrame, tickets: DataFrame, planned: DataFrame, reminder_account: str, reminder: str
) -> DataFrame:
    """Projects and spaces whose open archive ticket somebody answered, with the newest answer.

    An answer is a comment with text that ``reminder_account`` didn't write and that isn't
    a reminder itself. ``tickets`` comes from ``tickets.planner_tickets``; ``planned(kind,
    target, ticket_key, action)`` are this run's steps, and ``due`` tells whether they
    archive the place although it was answered.
    """
    names = projects.select(F.lit("project").alias("kind"), F.col("project_id").alias("entity_id"), F.col("pkey").alias("target"))
    names = names.unionByName(spaces.select(F.lit("space").alias("kind"), F.col("space_id").alias("entity_id"), F.col("spacekey").alias("target")))
    listed = F.transform(
        "comments", lambda c, i: F.struct(c["created"].alias("created"), i.alias("i"), c["author"].alias("author"), c["body"].alias("body"))
    )
    is_answer = lambda c: (
        ~c["author"].eqNullSafe(F.lit(reminder_account)) & (squash_space(c["body"]) != "") & ~c["body"].startswith(reminder)
    )
    answered = (
        first_matches(archive_candidates(projects, spaces), tickets, ["kind", "entity_id"], ("comments",))
        .select("kind", "entity_id", "ticket_key", F.filter(listed, is_answer).alias("answers"))
        .where(F.size("answers") > 0)
    )
    archiving = planned.where(F.col("action").isin("archive_project", "archive_space"))
    archiving = archiving.select("kind", "target", "ticket_key").distinct().withColumn("due", F.lit(True))
    newest = F.array_max("answers")
    return (
        answered.join(names, ["kind", "entity_id"])
        .join(archiving, ["kind", "target", "ticket_key"], "left")
        .select(
            "kind", "entity_id", "ticket_key", F.size("answers").cast("bigint").alias("answers"),
            newest["author"].alias("last_author"), newest["body"].alias("last_answer"), newest["created"].alias("answered_at"),
            F.coalesce("due", F.lit(False)).alias("due"),
        )
    )
