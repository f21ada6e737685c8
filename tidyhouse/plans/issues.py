"""Nested issue documents: change histories, worklogs, copies and export checks.

Issue documents carry their worklogs, histories and comments as arrays. Work
inside one issue is done with array functions on the row itself (filter,
transform, sort, posexplode), so it needs no shuffle; the only shuffle is the
choice of each issue's latest exported version, and it moves only the columns
a job reads, after filters that can be checked on each version.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyhouse.functions.parse import duration_seconds
from tidyhouse.functions.text import strip_controls
from tidyhouse.operators.versions import latest_versions
from tidyhouse.vocabulary import STATUS_CATEGORIES



def _left_value(field: str, value: str) -> Column:
    """True when some history item changed ``field`` away from ``value`` (exact, case-sensitive)."""
    return F.exists(
        "histories",
        lambda h: F.exists(h["items"], lambda i: (i["field"] == F.lit(field)) & (i["from_string"] == F.lit(value))),
    )


def field_changes(issue_docs: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per history item of each issue's latest version."""
    pred = F.size("histories") > 0
    if where is not None:
        pred = pred & where
    issues = latest_versions(issue_docs, ["key", "histories"], where=pred)
    hist = issues.select("issue_id", "key", F.explode("histories").alias("h"))
    items = hist.select(
        "issue_id",
        "key",
        F.col("h.history_id").alias("history_id"),
        F.col("h.created").alias("changed_at"),
        F.col("h.author").alias("author"),
        F.posexplode("h.items").alias("item_pos", "item"),
    )
    return items.select(
        "issue_id",
        "key",
        "history_id",
        "changed_at",
        "author",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.field").alias("field"),
        F.col("item.from_string").alias("from_string"),
        F.col("item.to_string").alias("to_string"),
    )


def changed_from_matches(issue_docs: DataFrame, field: str, value: str) -> DataFrame:
    """Every history item where ``field`` left ``value``; issues without one are dropped before the shuffle."""
    changes = field_changes(issue_docs, where=_left_value(field, value))
    hits = changes.where((F.col("field") == field) & (F.col("from_string") == value))
    return hits.select("issue_id", "key", "history_id", "item_pos", "changed_at", "to_string")


def field_backfill_actions(
    issue_docs: DataFrame, target_field: str, field: str = "priority", from_value: str = "High", value: str = "High"
) -> DataFrame:
    """One ``update_field`` action per issue whose ``field`` ever left ``from_value``.

    The new value is ``{"value": <value>}`` and notifications stay off; several
    matching history items still give one action.
    """
    issues = latest_versions(issue_docs, ["key", "histories"], where=_left_value(field, from_value))
    return issues.select(
        "issue_id",
        "key",
        F.lit("update_field").alias("action"),
        F.lit(target_field).alias("field_id"),
        F.lit(json.dumps({"value": value})).alias("value_json"),
        F.lit(False).alias("notify"),
    )


def issue_clone_actions(issue_docs: DataFrame, project_key: str, copy_field: str) -> DataFrame:
    """One linked copy per latest issue of ``project_key``; there is no duplicate check."""
    issues = latest_versions(
        issue_docs,
        ["key", "summary", "custom_fields", "priority", "components", "fix_versions"],
        where=F.col("project_key") == project_key,
    )
    custom = F.get(F.filter("custom_fields", lambda f: f["field_id"] == F.lit(copy_field)), 0)["value"]
    return issues.select(
        F.col("key").alias("source_key"),
        "summary",
        custom.alias("custom_value"),
        F.col("priority.id").alias("priority_id"),
        F.col("priority.name").alias("priority_name"),
        F.transform("components", lambda c: c["name"]).alias("components"),
        F.transform("fix_versions", lambda c: c["name"]).alias("fix_versions"),
        F.lit("includes").alias("link_type"),
    )


def sprint_issues(issue_docs: DataFrame, project: str, sprints: tuple[int, ...], columns: list[str]) -> DataFrame:
    """Latest versions of ``project``'s issues in any of ``sprints``."""
    wanted = F.array(*[F.lit(int(s)).cast("bigint") for s in sprints])
    in_sprint = F.coalesce(F.arrays_overlap("sprint_ids", wanted), F.lit(False))
    return latest_versions(issue_docs, columns, where=(F.col("project_key") == project) & in_sprint)


def worklog_report(issue_docs: DataFrame, project: str, sprints: tuple[int, ...]) -> DataFrame:
    """Every worklog of the sprint issues, comments cleaned; commented worklogs are listed first."""
    issues = sprint_issues(issue_docs, project, sprints, ["key", "summary", "worklogs"])
    numbered = F.transform("worklogs", lambda w, i: F.struct(i.alias("pos"), w.alias("w")))
    ordered = F.concat(
        F.filter(numbered, lambda x: x["w"]["comment"].isNotNull()),
        F.filter(numbered, lambda x: x["w"]["comment"].isNull()),
    )
    rows = issues.select("key", "summary", F.posexplode(ordered).alias("line0", "x"))
    return rows.select(
        "key",
        "summary",
        F.col("x.w.author.display_name").alias("author"),
        F.col("x.w.time_spent").alias("timeSpent"),
        strip_controls(F.col("x.w.comment")).alias("comment"),
        F.col("x.pos").cast("int").alias("pos"),
        (F.col("line0") + 1).cast("int").alias("line"),
    )


def worklog_time_per_author(
    issue_docs: DataFrame, project: str, sprints: tuple[int, ...], hours_per_day: int = 8, days_per_week: int = 5
) -> DataFrame:
    """Worklogs, parsed seconds and unparsed entries per author name in the sprint issues."""
    issues = sprint_issues(issue_docs, project, sprints, ["worklogs"])
    logs = issues.select(F.explode("worklogs").alias("w")).select(
        F.col("w.author.name").alias("author"),
        duration_seconds(F.col("w.time_spent"), hours_per_day, days_per_week).alias("seconds"),
    )
    return logs.groupBy("author").agg(
        F.count(F.lit(1)).alias("worklogs"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("seconds"),
        F.count(F.when(F.col("seconds").isNull(), 1)).alias("unparsed"),
    )


def issue_field_as_of(issue_docs: DataFrame, field: str, at: dt.datetime) -> DataFrame:
    """The value ``field`` had on each issue at ``at``, rebuilt from its change history."""
    issues = latest_versions(issue_docs, ["key", "created", "histories", "priority"], where=F.col("created") <= F.lit(at))
    per_history = F.transform(
        "histories",
        lambda h, hi: F.transform(
            h["items"],
            lambda it, ii: F.struct(
                h["created"].alias("t"),
                hi.alias("hi"),
                ii.alias("ii"),
                it["field"].alias("field"),
                it["from_string"].alias("from_string"),
                it["to_string"].alias("to_string"),
            ),
        ),
    )
    changes = F.array_sort(
        F.filter(F.flatten(per_history), lambda c: (c["field"] == F.lit(field)) & c["t"].isNotNull())
    )
    before = F.filter(changes, lambda c: c["t"] <= F.lit(at))
    after = F.filter(changes, lambda c: c["t"] > F.lit(at))
    current = F.col("priority.name") if field == "priority" else F.lit(None).cast("string")
    value = (
        F.when(F.size(before) > 0, F.element_at(before, -1)["to_string"])
        .when(F.size(after) > 0, F.get(after, 0)["from_string"])
        .otherwise(current)
    )
    source = (
        F.when(F.size(before) > 0, "history").when(F.size(after) > 0, "before_first_change").otherwise("current")
    )
    return issues.select("issue_id", "key", value.alias("value"), source.alias("source"))


def issue_export_problems(issue_docs: DataFrame, projects: DataFrame) -> DataFrame:
    """Quarantine rows: one per exported version and rule it breaks."""
    versions = issue_docs.select(
        "issue_id", "exported_at", "key", "project_id", "project_key", "summary", "status_category", "created", "updated"
    ).dropDuplicates(["issue_id", "exported_at"])
    known = projects.select(F.col("project_id").alias("known_id")).distinct()
    v = versions.join(known, versions["project_id"] == known["known_id"], "left")
    prefix = F.concat(F.col("project_key"), F.lit("-"))
    number = F.substr(F.col("key"), F.length(prefix) + 1)
    good_key = F.coalesce(F.col("key").startswith(prefix) & number.rlike(r"^(0|[1-9][0-9]*)\z"), F.lit(False))
    checks = [
        (F.col("known_id").isNull(), "unknown_project"),
        (~good_key, "bad_key"),
        (F.col("updated").isNull(), "missing_updated"),
        (F.coalesce(F.col("updated") < F.col("created"), F.lit(False)), "updated_before_created"),
        (F.coalesce(F.col("summary").rlike(r"(?U)^\s*$"), F.lit(True)), "empty_summary"),
        (~F.coalesce(F.col("status_category").isin(*STATUS_CATEGORIES), F.lit(False)), "odd_status_category"),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in checks]), lambda p: p.isNotNull())
    return v.select("issue_id", "exported_at", F.explode(problems).alias("problem"))


def clean_issue_docs(issue_docs: DataFrame, projects: DataFrame) -> DataFrame:
    """Exported versions that break no rule, unchanged."""
    broken = issue_export_problems(issue_docs, projects).select("issue_id", "exported_at")
    return issue_docs.join(broken, ["issue_id", "exported_at"], "left_anti").select(issue_docs.columns)


def issue_clone_links(applied: DataFrame, issue_docs: DataFrame) -> DataFrame:
    """One ``link_issues`` action per copy that was created: the new issue inward, its source outward.

    ``applied`` comes from ``receipts.applied_actions``, so a copy that was tried again gets one
    link. Copies or sources that are no longer among the issues get none.
    """
    done = applied.where((F.col("pipeline") == "clones") & (F.col("action") == "create_issue") & F.col("exported"))
    pairs = done.select(F.col("created_key").alias("inward_key"), F.col("target").alias("outward_key"))
    keys = issue_docs.select("key")
    found = pairs.join(keys, F.col("outward_key") == F.col("key"), "left_semi")
    return found.select(F.lit("link_issues").alias("action"), F.lit("includes").alias("link_type"), "inward_key", "outward_key")


def issue_contents(issues: DataFrame) -> DataFrame:
    """What each issue document holds: its plain fields, and how many worklogs and changes."""
    names = lambda c: F.transform(c, lambda x: x["name"])
    changes = F.aggregate("histories", F.lit(0), lambda n, h: n + F.coalesce(F.size(h["items"]), F.lit(0)))
    return issues.select(
        "issue_id",
        "key",
        "summary",
        "updated",
        F.col("priority.name").alias("priority"),
        names("components").alias("components"),
        names("fix_versions").alias("fix_versions"),
        F.size("worklogs").cast("bigint").alias("worklogs"),
        F.size(F.filter("worklogs", lambda w: w["comment"].isNull())).cast("bigint").alias("uncommented"),
        changes.cast("bigint").alias("changes"),
    )


CURRENT_ISSUES = (
    "issue_id BIGINT, key STRING, project_id BIGINT, status_category STRING, updated TIMESTAMP, exported_at TIMESTAMP, "
    "versions BIGINT, export_times ARRAY<TIMESTAMP>"
)


def merge_current_issues(current: DataFrame, export: DataFrame) -> DataFrame:
    """The current-issues table ``current`` with one export of issue documents merged in.

    The table keeps, per issue, the latest exported version and the export times
    seen, so applying the same export twice, or exports in any order, gives the
    same table.
    """
    columns = ["issue_id", "key", "project_id", "status_category", "updated", "exported_at"]
    # Copies go before the times are gathered, so a list is as long as an issue has exported versions.
    fresh = export.select(*columns).distinct().withColumn("export_times", F.array("exported_at"))
    rows = current.select(*fresh.columns).unionByName(fresh)
    times = F.array_sort(F.array_distinct(F.flatten(F.collect_list("export_times"))))
    merged = rows.groupBy("issue_id").agg(F.max_by(F.struct(*columns[1:]), "exported_at").alias("v"), times.alias("export_times"))
    return merged.select("issue_id", "v.*", F.size("export_times").cast("bigint").alias("versions"), "export_times")
