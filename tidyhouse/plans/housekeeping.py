"""One housekeeping run: every planner for one cutoff, its actions, messages and overview.

The run is a single lazy plan per output table. Nothing is applied to any
service: actions and messages are written as the ``run_id`` partition of their
tables (see ``tidyhouse.sources.sinks.write_run_partition``), replacing an
earlier write of the same run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyhouse.operators.activity import is_archived_project

ACTION_COLUMNS = ["run_id", "pipeline", "target", "seq", "action", "action_id", "payload"]
MESSAGE_COLUMNS = ["run_id", "pipeline", "source_key", "transport", "recipient", "subject", "text", "message_id"]


def row_id(*parts: Column) -> Column:
    """A stable id, equal exactly when all parts are equal (SHA-256 of their JSON)."""
    return F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256)


def _payload(fields: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def action_log(
    run_id: str,
    stale_project_actions: DataFrame,
    empty_project_actions: DataFrame,
    space_actions: DataFrame,
    orphan_actions: DataFrame,
    revocations: DataFrame,
    backfill: DataFrame,
) -> DataFrame:
    """All planned actions of one run in one table, each with a stable ``action_id``."""
    proj_fields = ["ticket_key", "assignee", "text", "detail"]
    parts = [
        stale_project_actions.select(
            F.lit("stale_projects").alias("pipeline"), "target", "seq", "action", _payload(proj_fields).alias("payload")
        ),
        empty_project_actions.select(
            F.lit("empty_projects").alias("pipeline"), "target", "seq", "action", _payload(proj_fields).alias("payload")
        ),
        space_actions.select(
            F.lit("stale_spaces").alias("pipeline"), "target", F.lit(1).alias("seq"), "action",
            _payload(["ticket_key", "assignee", "text", "url", "cc", "description"]).alias("payload"),
        ),
        orphan_actions.select(
            F.lit("orphaned_spaces").alias("pipeline"), "target", F.lit(1).alias("seq"), "action",
            _payload(["assignee", "text", "url", "description"]).alias("payload"),
        ),
        revocations.select(
            F.lit("revocations").alias("pipeline"),
            F.col("user_name").alias("target"),
            F.row_number().over(Window.partitionBy("user_name").orderBy("group_name")).alias("seq"),
            "action",
            _payload(["group_name"]).alias("payload"),
        ),
        backfill.select(
            F.lit("backfill").alias("pipeline"), F.col("key").alias("target"), F.lit(1).alias("seq"), "action",
            _payload(["issue_id", "field_id", "value_json", "notify"]).alias("payload"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    run = F.lit(run_id)
    return out.select(
        run.alias("run_id"),
        "pipeline",
        "target",
        F.col("seq").cast("int").alias("seq"),
        "action",
        row_id(run, F.col("pipeline"), F.col("target"), F.col("seq")).alias("action_id"),
        "payload",
    )


def message_outbox(
    run_id: str, revocation_digest: DataFrame, count_notices: DataFrame, chat_alerts: DataFrame, email_alerts: DataFrame
) -> DataFrame:
    """All chat and email messages of one run in one table, each with a stable ``message_id``."""
    none = F.lit(None).cast("string")
    parts = [
        revocation_digest.select(
            F.lit("revocations").alias("pipeline"), F.col("chunk").cast("string").alias("source_key"),
            F.lit("chat").alias("transport"), none.alias("recipient"), none.alias("subject"), "text",
        ),
        count_notices.select(
            F.lit("license_counts").alias("pipeline"), F.concat("instance", F.lit("/"), "product").alias("source_key"),
            "transport", none.alias("recipient"), none.alias("subject"), "text",
        ),
        chat_alerts.select(
            F.lit("expiry_chat").alias("pipeline"), F.col("instance").alias("source_key"),
            "transport", none.alias("recipient"), none.alias("subject"), "text",
        ),
        email_alerts.select(
            F.lit("expiry_email").alias("pipeline"), F.col("instance").alias("source_key"),
            "transport", "recipient", "subject", "text",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    run = F.lit(run_id)
    return out.select(
        run.alias("run_id"), "pipeline", "source_key", "transport", "recipient", "subject", "text",
        row_id(run, F.col("pipeline"), F.col("source_key")).alias("message_id"),
    )


OVERVIEW_METRICS = (
    "stale_projects",
    "empty_projects",
    "stale_spaces",
    "orphaned_spaces",
    "fully_orphaned_spaces",
    "inactive_licensed_users",
    "revocations",
    "tickets_to_create",
    "reminders",
    "archives",
    "expiry_alerts",
)


def overview(counted: dict[str, DataFrame], planned_actions: list[DataFrame], reminder_prefix: str) -> DataFrame:
    """One row per metric, 0 when empty: row counts of ``counted`` and action kinds of ``planned_actions``."""
    tagged = None
    for metric, df in counted.items():
        part = df.select(F.lit(metric).alias("metric"))
        tagged = part if tagged is None else tagged.unionByName(part)
    for df in planned_actions:
        kind = (
            F.when(F.col("action") == "create_ticket", "tickets_to_create")
            .when((F.col("action") == "add_comment") & F.col("text").startswith(reminder_prefix), "reminders")
            .when(F.col("action") == "archive_project", "archives")
        )
        tagged = tagged.unionByName(df.select(kind.alias("metric")).where(F.col("metric").isNotNull()))
    counts = tagged.groupBy("metric").agg(F.count(F.lit(1)).alias("value"))
    spark = counts.sparkSession
    metrics = spark.createDataFrame([(m,) for m in OVERVIEW_METRICS], "metric string")
    return metrics.join(counts, "metric", "left").select("metric", F.coalesce("value", F.lit(0)).alias("value"))


def person_pending_items(stale: DataFrame, empty: DataFrame, stale_spaces: DataFrame, revocations: DataFrame) -> DataFrame:
    """Per person (lower-cased), every project, space and license group the run expects an answer on."""
    projects = stale.select("lead", "pkey").unionByName(empty.select("lead", "pkey")).where(F.col("lead").isNotNull())
    parts = [
        projects.select(F.lower("lead").alias("person"), F.lit("project").alias("kind"), F.col("pkey").alias("item")),
        stale_spaces.select(
            F.lower(F.get("usernames", 0)).alias("person"), F.lit("space").alias("kind"), F.col("spacekey").alias("item")
        ),
        revocations.select(
            F.lower("user_name").alias("person"), F.lit("license").alias("kind"), F.col("group_name").alias("item")
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("person").isNotNull()).distinct()


def project_lifecycle(projects: DataFrame, audit_creations: DataFrame, issue_docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Creation, first and last issue activity, archive state and open archive ticket of every project.

    ``audit_creations`` are project creation records (``project_id, created``);
    ``matches`` are archive-ticket matches (``kind, entity_id, ticket_key``).
    """
    created = audit_creations.groupBy("project_id").agg(F.min("created").alias("created"))
    activity = issue_docs.groupBy("project_id").agg(
        F.min("created").alias("first_issue"), F.max("updated").alias("last_update")
    )
    tickets = matches.where(F.col("kind") == "project").select(F.col("entity_id").alias("project_id"), "ticket_key")
    base = projects.select("project_id", "pkey", is_archived_project(F.col("pname")).alias("archived"))
    out = base.join(created, "project_id", "left").join(activity, "project_id", "left").join(tickets, "project_id", "left")
    return out.select("project_id", "pkey", "created", "first_issue", "last_update", "archived", "ticket_key")
