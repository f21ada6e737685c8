"""Saved result pages of the tracker's issue search, read into the issue table that the jobs use.

A page nests an issue's data by where the tracker keeps it (``fields``, ``changelog``,
``worklog``); the pages are read with that form declared, never inferred, so a
column exists even where every page lacks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.sources.schemas import schema_of

_NAMED = "struct<id: string, name: string>"
_USER = "struct<name: string, displayName: string>"
_ISSUE = f"""struct<
  id: string, key: string, transitions: array<{_NAMED}>,
  fields: struct<
    project: struct<id: string, key: string>, issuetype: {_NAMED}, summary: string,
    status: struct<name: string, statusCategory: struct<key: string>>,
    created: string, updated: string, assignee: {_USER}, priority: {_NAMED},
    components: array<{_NAMED}>, fixVersions: array<{_NAMED}>,
    worklog: struct<worklogs: array<struct<id: string, author: {_USER}, started: string, timeSpent: string, comment: string>>>,
    comment: struct<comments: array<struct<id: string, author: {_USER}, body: string, created: string>>>>,
  changelog: struct<histories: array<struct<id: string, author: {_USER}, created: string,
    items: array<struct<field: string, fromString: string, toString: string>>>>>>"""
_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


def _time(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit(_TIME))


def _number(text: Column) -> Column:
    return text.try_cast("bigint")


def read_issue_pages(spark: SparkSession, path: str, page_per_line: bool = False) -> DataFrame:
    """One row per issue on the pages at ``path``, in the form of the ``issue_docs`` export.

    A file holds one page, or one page per line. A page that isn't whole JSON stops the
    job, because its issues would be missing. Numbers and times that can't be read are
    NULL, lists that a page lacks are empty. ``exported_at`` is when the page was saved;
    ``sprint_ids`` are not part of a page.
    """
    raw = spark.read.text(path, wholetext=not page_per_line)
    page = F.from_json("value", f"struct<issues: array<{_ISSUE}>>", {"mode": "FAILFAST"})
    # The same pages as name and raw value of each field hold the custom fields, whatever they are called.
    named = F.from_json("value", "struct<issues: array<struct<fields: map<string, string>>>>")
    issues = raw.select(
        F.explode(F.arrays_zip(page["issues"].alias("i"), named["issues"]["fields"].alias("named"))).alias("x"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
    ).select("x.i", "x.named", "exported_at")
    f = F.col("i.fields")
    custom = F.filter(F.map_entries("named"), lambda e: e["key"].startswith("customfield_"))
    columns = {
        "issue_id": _number(F.col("i.id")),
        "key": F.col("i.key"),
        "project_id": _number(f["project"]["id"]),
        "project_key": f["project"]["key"],
        "issue_type": f["issuetype"]["name"],
        "summary": f["summary"],
        "status": f["status"]["name"],
        "status_category": f["status"]["statusCategory"]["key"],
        "created": _time(f["created"]),
        "updated": _time(f["updated"]),
        "exported_at": F.col("exported_at"),
        "assignee": f["assignee"]["name"],
        "sprint_ids": F.lit(None),
        "priority": f["priority"],
        "components": F.transform(f["components"], lambda c: F.struct(c["name"])),
        "fix_versions": F.transform(f["fixVersions"], lambda v: F.struct(v["name"])),
        "custom_fields": F.transform(custom, lambda e: F.struct(e["key"], e["value"])),
        "worklogs": F.transform(
            f["worklog"]["worklogs"],
            lambda w: F.struct(
                _number(w["id"]), F.struct(w["author"]["name"], w["author"]["displayName"]), _time(w["started"]), w["timeSpent"], w["comment"]
            ),
        ),
        "histories": F.transform(
            F.col("i.changelog.histories"), lambda h: F.struct(_number(h["id"]), h["author"]["name"], _time(h["created"]), h["items"])
        ),
        "comments": F.transform(
            f["comment"]["comments"], lambda c: F.struct(_number(c["id"]), c["author"]["name"], c["body"], _time(c["created"]))
        ),
        "transitions": F.col("i.transitions"),
    }
    lists = ("components", "fix_versions", "custom_fields", "worklogs", "histories", "comments", "transitions")
    return issues.select(
        *[
            F.coalesce(columns[c.name].cast(c.dataType), F.array().cast(c.dataType)).alias(c.name) if c.name in lists
            else columns[c.name].cast(c.dataType).alias(c.name)
            for c in schema_of("issue_docs")
        ]
    )


def load_issue_pages(spark: SparkSession, path: str, out: str, page_per_line: bool = False) -> DataFrame:
    """Write the issues on saved pages as an ``issue_docs`` table at ``out`` and return it."""
    read_issue_pages(spark, path, page_per_line).write.mode("overwrite").parquet(out)
    return spark.read.schema(schema_of("issue_docs")).parquet(out)
