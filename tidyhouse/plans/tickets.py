"""Archive tickets: find them, match them to projects and spaces, count reminders.

An archive ticket is an issue in any project whose summary reads
``<name> Project Archive`` or ``<name> Space Archive``. Matching compares
summaries after lower-casing, trimming and collapsing white space, which makes
it an equi-join on the normalized text instead of a per-candidate search.
Tickets are narrowed to open archive-like summaries before any wide column is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyhouse.functions.text import reminder_text, squash_space, word_tokens
from tidyhouse.operators.activity import idle_days, last_activity, unarchived_projects, unarchived_spaces
from tidyhouse.operators.versions import latest_versions
from tidyhouse.vocabulary import PROJECT_SUFFIX, REMINDER_PATTERN, SPACE_SUFFIX



def is_open(status_category: Column) -> Column:
    return F.lower(status_category) != F.lit("done")


def _looks_like_archive(summary: Column, strict: bool) -> Column:
    norm = squash_space(summary)
    lead = " " if strict else ""
    return norm.endswith(lead + "project archive") | norm.endswith(lead + "space archive")


def open_issues(issue_docs: DataFrame, columns: list[str], where: Column | None = None) -> DataFrame:
    """Latest version of every open issue (status category other than done, any case)."""
    pred = is_open(F.col("status_category"))
    if where is not None:
        pred = pred & where
    return latest_versions(issue_docs, ["key", "summary", "status_category", *columns], where=pred)


def open_archive_tickets(issue_docs: DataFrame, columns: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Open issues whose latest summary ends like an archive ticket, with ``norm`` added.

    ``strict`` demands a name before the ending (``' project archive'``).
    """
    tickets = open_issues(issue_docs, list(columns), _looks_like_archive(F.col("summary"), strict))
    return tickets.withColumn("norm", squash_space(F.col("summary")))


def archive_candidates(projects: DataFrame, spaces: DataFrame) -> DataFrame:
    """Unarchived projects and spaces with the ticket summary each would get."""
    p = unarchived_projects(projects).select(
        F.lit("project").alias("kind"),
        F.col("project_id").alias("entity_id"),
        F.col("pname").alias("name"),
        F.concat("pname", F.lit(PROJECT_SUFFIX)).alias("wanted_summary"),
    )
    s = unarchived_spaces(spaces).where(F.col("spacename").isNotNull()).select(
        F.lit("space").alias("kind"),
        F.col("space_id").alias("entity_id"),
        F.col("spacename").alias("name"),
        F.concat("spacename", F.lit(SPACE_SUFFIX)).alias("wanted_summary"),
    )
    return p.unionByName(s).withColumn("wanted", squash_space(F.col("wanted_summary")))


def exact_matches(candidates: DataFrame, tickets: DataFrame) -> DataFrame:
    """Pairs of candidate and open ticket whose normalized summaries are equal."""
    return candidates.join(tickets.withColumnRenamed("norm", "wanted"), "wanted")


def first_matches(candidates: DataFrame, tickets: DataFrame, keys: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """Per candidate (``keys``): the matching ticket with the lowest issue id, and the match count."""
    pairs = exact_matches(candidates, tickets)
    first = F.min_by(F.struct("key", *carry), "issue_id")
    return pairs.groupBy(*keys).agg(first.alias("first"), F.count(F.lit(1)).alias("matches")).select(
        *keys, F.col("first.key").alias("ticket_key"), *[F.col(f"first.{c}").alias(c) for c in carry], "matches"
    )


def archive_ticket_matches(projects: DataFrame, spaces: DataFrame, issue_docs: DataFrame) -> DataFrame:
    """Each unarchived project and space with an open archive ticket: its first ticket and the count."""
    candidates = archive_candidates(projects, spaces)
    tickets = open_archive_tickets(issue_docs)
    return first_matches(candidates, tickets, ["kind", "entity_id"])


def archive_ticket_token_matches(projects: DataFrame, spaces: DataFrame, issue_docs: DataFrame) -> DataFrame:
    """Open tickets whose words include every word of a candidate's archive summary.

    Each candidate is joined on its rarest word only and the rest is checked
    on the joined pairs, so the join never fans out on a common word such as
    ``archive`` unless every word of the candidate is that common.
    """
    candidates = archive_candidates(projects, spaces).withColumn("want_tokens", word_tokens(F.col("wanted_summary")))
    # Every wanted summary holds 'archive' and 'project' or 'space'; tickets without them cannot match.
    words = word_tokens(F.col("summary"))
    wordy = F.array_contains(words, "archive") & (
        F.array_contains(words, "project") | F.array_contains(words, "space")
    )
    tickets = open_issues(issue_docs, [], wordy).select(
        "issue_id", "key", squash_space(F.col("summary")).alias("norm"), words.alias("tokens")
    )
    # One narrow row per ticket word; the word arrays join back only for the candidate pairs.
    ticket_words = tickets.select("issue_id", F.explode("tokens").alias("token"))
    freq = ticket_words.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    cand_words = candidates.select("kind", "entity_id", F.explode("want_tokens").alias("token"))
    rated = cand_words.join(freq, "token", "left").withColumn("freq", F.coalesce("freq", F.lit(0)))
    rarest = rated.groupBy("kind", "entity_id").agg(
        F.min_by("token", F.struct("freq", "token")).alias("token"), F.min("freq").alias("min_freq")
    ).where(F.col("min_freq") > 0)
    probe = rarest.join(candidates.select("kind", "entity_id", "want_tokens", "wanted"), ["kind", "entity_id"])
    pairs = probe.join(ticket_words, "token").join(tickets, "issue_id")
    pairs = pairs.where(F.size(F.array_except("want_tokens", "tokens")) == 0)
    return pairs.select(
        "kind", "entity_id", F.col("key").alias("ticket_key"), (F.col("norm") == F.col("wanted")).alias("exact")
    )


def planner_tickets(issue_docs: DataFrame) -> DataFrame:
    """Open archive tickets with their comments and transitions, as the planners read them.

    Build it once per run and hand the same DataFrame to every planner, so
    Spark computes (and shuffles) it once for all of them.
    """
    return open_archive_tickets(issue_docs, ("comments", "transitions"))


def project_ticket_state(candidates: DataFrame, tickets: DataFrame, close_name: str, base_text: str) -> DataFrame:
    """For project candidates: first open archive ticket, reminders to the current lead, closability.

    ``candidates`` has ``project_id, pkey, pname, lead``; ``tickets`` comes from
    ``planner_tickets``. Output adds ``ticket_key`` (NULL without a ticket),
    ``reminder``, ``reminders``, ``other_comments`` and ``closable``.
    """
    c = candidates.withColumn("wanted", squash_space(F.concat("pname", F.lit(PROJECT_SUFFIX))))
    first = first_matches(c, tickets, ["project_id"], ("comments", "transitions"))
    out = c.join(first, "project_id", "left").withColumn("reminder", reminder_text(base_text, F.col("lead")))
    reminders = F.size(F.filter("comments", lambda m: m["body"] == F.col("reminder")))
    closable = F.coalesce(F.exists("transitions", lambda t: t["name"] == F.lit(close_name)), F.lit(False))
    return out.select(
        "project_id",
        "pkey",
        "pname",
        "lead",
        "ticket_key",
        "reminder",
        reminders.cast("bigint").alias("reminders"),
        (F.size("comments") - reminders).cast("bigint").alias("other_comments"),
        closable.alias("closable"),
    )


def reminder_counts(projects: DataFrame, tickets: DataFrame, base_text: str, close_name: str) -> DataFrame:
    """Reminders to the current lead already posted on each project's first open archive ticket."""
    state = project_ticket_state(
        unarchived_projects(projects).select("project_id", "pkey", "pname", "lead"), tickets, close_name, base_text
    )
    return state.where(F.col("ticket_key").isNotNull()).select("project_id", "ticket_key", "reminders", "other_comments")


def closable_tickets(issue_docs: DataFrame, name: str = "Close Issue") -> DataFrame:
    """Every open issue and whether it offers the transition ``name`` now."""
    t = open_issues(issue_docs, ["transitions"])
    offered = F.filter("transitions", lambda x: x["name"] == F.lit(name))
    return t.select(
        "issue_id",
        "key",
        (F.size(offered) > 0).alias("closable"),
        F.get(offered, 0)["id"].alias("close_id"),
    )


def obsolete_archive_tickets(issue_docs: DataFrame, still_wanted: DataFrame) -> DataFrame:
    """Open archive tickets that no current candidate needs.

    ``still_wanted`` holds one ``wanted_summary`` per current candidate.
    """
    tickets = open_archive_tickets(issue_docs, strict=True)
    wanted = still_wanted.select(squash_space(F.col("wanted_summary")).alias("norm")).distinct()
    left = tickets.join(wanted, "norm", "left_anti")
    kind = F.when(F.col("norm").endswith(" project archive"), "project").otherwise("space")
    return left.select("issue_id", "key", "summary", kind.alias("kind"))


def unfinished_archivals(projects: DataFrame, spaces: DataFrame, issue_docs: DataFrame, content: DataFrame) -> DataFrame:
    """Idle projects and spaces whose archive ticket was closed although they were never archived.

    An entity with an open archive ticket is still being dealt with, and one used since its
    last ticket was created was kept on purpose; neither appears. Tickets are summed up per
    summary before they meet the entities, so equal names don't multiply.
    """
    tickets = latest_versions(issue_docs, ["key", "summary", "status_category", "created"], where=_looks_like_archive(F.col("summary"), False))
    done = ~is_open(F.col("status_category"))
    per_summary = tickets.groupBy(squash_space(F.col("summary")).alias("wanted")).agg(
        F.max_by(F.struct("key", "created"), F.when(done, F.col("issue_id"))).alias("last"),
        F.count(F.when(done, 1)).alias("closed_tickets"),
        F.count("*").alias("tickets"),
    )
    closed = archive_candidates(projects, spaces).join(per_summary.where("tickets = closed_tickets"), "wanted")
    used = last_activity(issue_docs.select("project_id", "updated"), "project_id", "updated").select(
        F.lit("project").alias("kind"), F.col("project_id").alias("entity_id"), "last_activity"
    )
    edited = last_activity(content.select("space_id", "lastmoddate"), "space_id", "lastmoddate").select(
        F.lit("space").alias("kind"), F.col("space_id").alias("entity_id"), "last_activity"
    )
    idle = F.col("last_activity").isNull() | (F.col("last_activity") < F.col("last.created"))
    return closed.join(used.unionByName(edited), ["kind", "entity_id"], "left").where(idle).select(
        "kind", "entity_id", "name", F.col("last.key").alias("ticket_key"), "closed_tickets", "last_activity"
    )


def reminder_load_per_user(issue_docs: DataFrame) -> DataFrame:
    """Open archive tickets and reminders waiting on each person named in a reminder."""
    tickets = open_archive_tickets(issue_docs, ("comments",), strict=True)
    comments = tickets.select("issue_id", F.explode("comments").alias("c"))
    named = comments.where(F.col("c.body").rlike(REMINDER_PATTERN)).select(
        "issue_id", F.regexp_extract("c.body", REMINDER_PATTERN, 1).alias("user")
    )
    return named.groupBy("user").agg(
        F.count_distinct("issue_id").alias("tickets"), F.count(F.lit(1)).alias("reminders")
    )


def archive_ticket_ages(issue_docs: DataFrame, as_of) -> DataFrame:
    """How long each open archive ticket has waited, and how many reminders it has collected.

    One row per open archive ticket (latest version): ``kind`` by its ending,
    ``age_days`` from creation to ``as_of``, the reminders posted on it (any
    person) and when the last one was posted.
    """
    t = open_archive_tickets(issue_docs, ("created", "comments"), strict=True)
    reminders = F.filter("comments", lambda c: c["body"].rlike(REMINDER_PATTERN))
    last = F.array_max(F.transform(reminders, lambda c: c["created"]))
    kind = F.when(F.col("norm").endswith(" project archive"), "project").otherwise("space")
    out = t.select(
        "issue_id",
        "key",
        kind.alias("kind"),
        idle_days(F.col("created"), as_of).alias("age_days"),
        F.size(reminders).cast("bigint").alias("reminders"),
        last.alias("last_reminder_at"),
    )
    return out.withColumn("days_since_reminder", idle_days(F.col("last_reminder_at"), as_of))
