"""Archival planners: the ticket, reminder, archive and close steps as action rows.

A planner never calls a service. It turns candidates and the current state
of their archive tickets into rows that a reviewer can read and an applier can
execute. The state between runs lives in the tickets' comments, so the ladder
moves one step per applied run:

- no open archive ticket: create one, assigned to the lead;
- fewer than ``max_reminders`` reminders to the current lead: remind again;
- otherwise: archive the project, and when the ticket offers the close
  transition, leave a closing note and close the ticket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyhouse.functions.text import form_encode, reminder_text, squash_space
from tidyhouse.operators.ordinal import with_ordinal
from tidyhouse.plans.tickets import (
    PROJECT_SUFFIX,
    SPACE_SUFFIX,
    exact_matches,
    first_matches,
    project_ticket_state,
)
from tidyhouse.settings import RunSettings
from tidyhouse.vocabulary import ARCHIVED_NAME_PREFIX, ARCHIVED_STATUS, REMINDER_PATTERN

ACTION_FIELDS = ["action", "ticket_key", "assignee", "text", "detail"]


def _step(action: str, ticket_key: Column, assignee: Column, text: Column, detail: Column) -> Column:
    return F.struct(
        F.lit(action).alias("action"),
        ticket_key.cast("string").alias("ticket_key"),
        assignee.cast("string").alias("assignee"),
        text.cast("string").alias("text"),
        detail.cast("string").alias("detail"),
    )


def project_archival_actions(candidates: DataFrame, tickets: DataFrame, s: RunSettings) -> DataFrame:
    """Next archival steps for each candidate project (rows of stale or empty projects).

    ``tickets`` comes from ``tickets.planner_tickets``.
    """
    state = project_ticket_state(
        candidates.select("project_id", "pkey", "pname", "lead"), tickets, s.close_transition, s.reminder_text
    )
    none = F.lit(None).cast("string")
    key = F.col("ticket_key")
    summary = F.concat("pname", F.lit(PROJECT_SUFFIX))
    create = _step(
        "create_ticket",
        none,
        F.col("lead"),
        summary,
        F.concat(F.lit(s.project_ticket_detail + " "), F.col("pname"), F.lit(" " + s.browse_url), F.col("pkey")),
    )
    remind = _step("add_comment", key, none, F.col("reminder"), none)
    archive = _step(
        "archive_project",
        key,
        none,
        F.concat(F.lit(ARCHIVED_NAME_PREFIX), F.col("pname"), F.lit(" ")),
        F.lit(s.archive_scheme),
    )
    note = _step("add_comment", key, none, F.lit(s.closing_text), none)
    close = _step("close_ticket", key, none, none, F.lit(s.close_transition_id))
    steps = (
        F.when(key.isNull(), F.array(create))
        .when(F.col("reminders") < s.max_reminders, F.array(remind))
        .when(F.col("closable"), F.array(archive, note, close))
        .otherwise(F.array(archive))
    )
    out = state.select(F.col("pkey").alias("target"), F.posexplode(steps).alias("pos", "step"))
    return out.select("target", (F.col("pos") + 1).cast("int").alias("seq"), *[F.col(f"step.{c}").alias(c) for c in ACTION_FIELDS])


def _space_url(s: RunSettings) -> Column:
    return F.concat(F.lit(s.wiki_url + "/"), F.col("spacekey"), F.lit("/"), form_encode(F.col("spacename")))


def _space_candidates(spaces: DataFrame) -> DataFrame:
    return spaces.withColumn("wanted", squash_space(F.concat("spacename", F.lit(SPACE_SUFFIX))))


def _copied_admins() -> Column:
    """The admins a new ticket names in copy: all of them when there are several."""
    return F.when(F.size("usernames") >= 2, F.col("usernames")).otherwise(F.array().cast("array<string>"))


def _space_ticket_text(s: RunSettings) -> Column:
    cc = _copied_admins()
    named = F.array_join(F.transform(cc, lambda name: F.concat(F.lit("[~"), name, F.lit("]"))), ", ")
    copied = F.when(F.size(cc) > 0, F.concat(F.lit("\nCC:"), named)).otherwise(F.lit(""))
    return F.concat(F.lit(s.space_ticket_detail + " "), "spacename", F.lit(" "), _space_url(s), copied)


def space_archival_actions(stale: DataFrame, tickets: DataFrame, s: RunSettings) -> DataFrame:
    """A reminder on the open archive ticket of each stale space, or a new ticket for its first admin.

    ``stale`` has ``space_id, spacekey, spacename, usernames`` (sorted). Spaces
    have no reminder limit and no archival step. A new ticket names all admins in copy
    when there are several.
    """
    c = _space_candidates(stale.withColumn("first_admin", F.get("usernames", 0)))
    first = first_matches(c, tickets, ["space_id"])
    joined = c.join(first, "space_id", "left")
    url = _space_url(s)
    summary = F.concat("spacename", F.lit(SPACE_SUFFIX))
    has_ticket = F.col("ticket_key").isNotNull()
    create = ~has_ticket
    cc = F.when(create, _copied_admins()).otherwise(F.array().cast("array<string>"))
    return joined.select(
        F.col("spacekey").alias("target"),
        F.when(has_ticket, "add_comment").otherwise("create_ticket").alias("action"),
        F.col("ticket_key"),
        F.when(create, F.col("first_admin")).alias("assignee"),
        F.when(has_ticket, reminder_text(s.reminder_text, F.col("first_admin"))).otherwise(summary).alias("text"),
        F.when(create, url).alias("url"),
        cc.alias("cc"),
        F.when(create, _space_ticket_text(s)).alias("description"),
    )


def space_reminder_ladder(stale: DataFrame, tickets: DataFrame, s: RunSettings) -> DataFrame:
    """Next archival steps for each stale space, escalating as for projects.

    Reminders to anybody count, so a change of admins doesn't start over. Applied by
    sites that want idle spaces archived; ``space_archival_actions`` only reminds.
    """
    c = _space_candidates(stale.withColumn("first_admin", F.get("usernames", 0)))
    state = c.join(first_matches(c, tickets, ["space_id"], ("comments", "transitions")), "space_id", "left")
    none, key, admin = F.lit(None).cast("string"), F.col("ticket_key"), F.col("first_admin")
    reminders = F.size(F.filter("comments", lambda m: m["body"].rlike(REMINDER_PATTERN)))
    closable = F.coalesce(F.exists("transitions", lambda t: t["name"] == F.lit(s.close_transition)), F.lit(False))
    create = _step("create_ticket", none, admin, F.concat("spacename", F.lit(SPACE_SUFFIX)), _space_ticket_text(s))
    remind = _step("add_comment", key, none, reminder_text(s.reminder_text, admin), none)
    archive = _step("archive_space", key, none, F.lit(ARCHIVED_STATUS), none)
    note = _step("add_comment", key, none, F.lit(s.space_closing_text), none)
    close = _step("close_ticket", key, none, none, F.lit(s.close_transition_id))
    steps = (
        F.when(key.isNull(), F.array(create))
        .when(reminders < s.max_reminders, F.array(remind))
        .when(closable, F.array(archive, note, close))
        .otherwise(F.array(archive))
    )
    out = state.select("space_id", F.col("spacekey").alias("target"), F.posexplode(steps).alias("pos", "step"))
    return out.select("space_id", "target", (F.col("pos") + 1).cast("int").alias("seq"), *[F.col(f"step.{c}").alias(c) for c in ACTION_FIELDS])


def orphan_space_archival_actions(orphans: DataFrame, tickets: DataFrame, s: RunSettings) -> DataFrame:
    """A ticket for a fixed assignee for each orphaned space without an open archive ticket.

    A space that already has a ticket is skipped; the others are planned as usual.
    """
    c = _space_candidates(orphans)
    matched = exact_matches(c, tickets).select("space_id")
    todo = c.join(matched, "space_id", "left_anti")
    url = _space_url(s)
    return todo.select(
        F.col("spacekey").alias("target"),
        F.lit("create_ticket").alias("action"),
        F.lit(s.orphan_assignee).alias("assignee"),
        F.concat("spacename", F.lit(SPACE_SUFFIX)).alias("text"),
        url.alias("url"),
        F.concat(F.lit(s.space_ticket_detail + " "), F.col("spacename"), F.lit(" "), url).alias("description"),
    )


ARCHIVAL_PIPELINES = ("stale_projects", "empty_projects", "stale_spaces", "orphaned_spaces")


def archival_digests(applied: DataFrame, issue_docs: DataFrame, s: RunSettings) -> DataFrame:
    """Chat digests of the archive tickets that each planner run created, ``digest_max_lines`` tickets per message.

    ``applied`` comes from ``receipts.applied_actions``, so an action that was tried again
    gives one line. A ticket is listed with its present summary and its link; one deleted
    since is left out.
    """
    created = applied.where(
        (F.col("action") == "create_ticket") & F.col("pipeline").isin(*ARCHIVAL_PIPELINES) & F.col("exported")
    )
    created = created.select("run_id", "pipeline", F.col("created_key").alias("key"), "target", "seq")
    tickets = issue_docs.select("key", "summary", "exported_at").join(created.select("key"), "key", "left_semi")
    tickets = tickets.groupBy("key").agg(F.max_by(F.coalesce("summary", F.lit("")), "exported_at").alias("summary"))
    head, _, tail = s.ticket_url_template.partition("{key}")
    line = F.concat("summary", F.lit(" - " + head), "key", F.lit(tail))
    run = ["run_id", "pipeline"]
    lines = with_ordinal(created.join(tickets, "key").select(*run, "key", "target", "seq", line.alias("line")), [*run, "key", "target", "seq"])
    starts = lines.groupBy(*run).agg(F.min("ordinal").alias("start"))
    chunk = F.floor((F.col("ordinal") - F.col("start")) / s.digest_max_lines).cast("int").alias("chunk")
    chunks = (
        lines.join(starts, run)
        .groupBy(*run, chunk)
        .agg(F.array_sort(F.collect_list(F.struct("ordinal", "line"))).alias("items"))
    )
    title = F.concat(F.lit("New archive tickets ("), F.replace("pipeline", F.lit("_"), F.lit(" ")), F.lit("):\n"))
    text = F.concat(title, F.array_join("items.line", "\n")).alias("text")
    return chunks.select(*run, "chunk", F.size("items").alias("lines"), text)
