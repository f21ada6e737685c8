"""Round trips through the sinks and the current-issues upsert (all rows are made up)."""

import csv
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.tables import AS_OF, ago, issue, table
from tidyhouse.plans import issues
from tidyhouse.sources import sinks
from tidyhouse.sources.exports import Exports
from tidyhouse.sources.kept import KeptTable
from tidyhouse.sources.schemas import schema_of
from tidyhouse.sources.search_pages import load_issue_pages, read_issue_pages
from tidyhouse.sources.typed import load_typed_exports, typed


def test_json_lines_keep_null_fields(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "project_id bigint, lead string")
    out = os.path.join(tempfile.mkdtemp(), "out")
    sinks.write_json_lines(df, out)
    rows = [json.loads(line) for f in glob.glob(f"{out}/*.json") for line in open(f)]
    assert sorted(rows, key=lambda r: r["project_id"]) == [{"project_id": 1, "lead": None}, {"project_id": 2, "lead": "x"}]


def test_report_csv_keeps_spaces_and_doubles_quotes(spark):
    df = spark.createDataFrame(
        [("K-1", ' two  spaces ', 'say "hi"', None), ("K-2", "a,b", "", "x")],
        "key string, summary string, comment string, author string",
    )
    out = os.path.join(tempfile.mkdtemp(), "out")
    sinks.write_report_csv(df, out, ["key"])
    (path,) = glob.glob(f"{out}/*.csv")
    raw = open(path, encoding="utf-8", newline="").read()
    assert raw.startswith("key,summary,comment,author\r\n")
    assert '"say ""hi"""' in raw
    rows = list(csv.reader(open(path, encoding="utf-8", newline="")))
    assert rows[1] == ["K-1", " two  spaces ", 'say "hi"', ""]
    assert rows[2] == ["K-2", "a,b", "", "x"]


def test_report_in_many_files_is_one_csv(spark):
    out = os.path.join(tempfile.mkdtemp(), "out")
    df = spark.range(20_000).select(F.concat(F.lit("K-"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("key"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_report_csv(df, out, ["key"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(f"{out}/*.csv"))]
    assert len(parts) > 1
    rows = list(csv.reader("".join(parts).splitlines()))
    assert rows[0] == ["key", "id"] and rows[1:] == [[f"K-{i:06}", str(i)] for i in range(20_000)]


def test_run_partition_replaces_only_its_run(spark):
    out = os.path.join(tempfile.mkdtemp(), "actions")
    a = spark.createDataFrame([("t1", 1)], "target string, seq int")
    b = spark.createDataFrame([("t2", 1), ("t3", 1)], "target string, seq int")
    sinks.write_run_partition(a, out, "r1")
    sinks.write_run_partition(b, out, "r2")
    sinks.write_run_partition(b, out, "r1")
    sinks.write_run_partition(b, out, "r1")
    got = sorted((r.run_id, r.target) for r in spark.read.parquet(out).collect())
    assert got == [("r1", "t2"), ("r1", "t3"), ("r2", "t2"), ("r2", "t3")]


def test_typed_flags_and_empty_tables(spark):
    d = tempfile.mkdtemp()
    table(spark, "user_groups", [
        {"group_id": 1, "app": "codehost", "group_name": "g", "active": "T", "directory_id": 1},
        {"group_id": 2, "app": "codehost", "group_name": "h", "active": "t", "directory_id": 1},
        {"group_id": 3, "app": "codehost", "group_name": "i", "active": None, "directory_id": 1},
    ]).write.parquet(os.path.join(d, "user_groups.parquet"))
    table(spark, "accounts", []).write.parquet(os.path.join(d, "accounts.parquet"))
    summary = {r.table: r for r in load_typed_exports(spark, d, os.path.join(d, "typed"), ("user_groups", "accounts")).collect()}
    assert (summary["user_groups"].rows_in, summary["user_groups"].flag_nulls) == (3, 1)
    assert summary["accounts"].rows_out == 0
    typed_groups = spark.read.parquet(os.path.join(d, "typed", "user_groups"))
    assert dict(typed_groups.dtypes)["active"] == "boolean"
    assert sorted(r.active is True for r in typed_groups.collect()) == [False, False, True]
    empty = spark.read.parquet(os.path.join(d, "typed", "accounts"))
    assert "attributes" in empty.columns
    assert typed(Exports(spark, d).accounts, "accounts").count() == 0


def test_current_issues_upsert_is_idempotent_and_order_free(spark):
    first = table(spark, "issue_docs", [issue(1, exported_at=ago(2), status_category="new"), issue(2, exported_at=ago(2))])
    second = table(spark, "issue_docs", [issue(1, exported_at=ago(1), status_category="done"), issue(3)])

    def rows(df):
        return sorted(tuple(r) for r in df.drop("export_times").collect())

    def merged(*exports):
        current = KeptTable(spark, tempfile.mkdtemp(), issues.CURRENT_ISSUES)
        for export in exports:
            current.replace(issues.merge_current_issues(current.read(), export))
        return current.read()

    once, twice, reverse = merged(first, second), merged(first, second, second), merged(second, first)
    assert rows(once) == rows(twice) == rows(reverse)
    state = {r.issue_id: (r.status_category, r.versions) for r in once.collect()}
    assert state == {1: ("done", 2), 2: ("new", 1), 3: ("new", 1)}
    assert once.where(F.col("exported_at") > F.lit(AS_OF)).count() == 0


def test_saved_search_page_fills_every_column(spark):
    """The page is made up, in the form in which the tracker's search answers."""
    page = {
        "startAt": 0,
        "total": 2,
        "issues": [
            {
                "id": "10012",
                "key": "OPS-12",
                "transitions": [{"id": "2", "name": "Close Issue"}],
                "fields": {
                    "project": {"id": "7", "key": "OPS"},
                    "issuetype": {"id": "3", "name": "Task"},
                    "summary": "Caf\u00e9  down\n",
                    "status": {"name": "Open", "statusCategory": {"id": 2, "key": "new"}},
                    "created": "2026-01-02T03:04:05.678+0000",
                    "updated": "2026-01-02T05:04:05.678+0200",
                    "assignee": {"name": "ann", "displayName": "Ann"},
                    "priority": {"id": "1", "name": "High"},
                    "components": [{"id": "5", "name": "db"}, {"id": "6", "name": "api"}],
                    "fixVersions": [],
                    "customfield_1": "plain",
                    "customfield_2": {"value": "x"},
                    "worklog": {"worklogs": [
                        {"id": "1", "author": {"name": "bo", "displayName": "Bo"}, "started": "2026-01-02T03:04:05.000+0000", "timeSpent": "3h", "comment": ""},
                        {"id": "2", "author": {"name": "bo", "displayName": "Bo"}, "timeSpent": "1d"},
                    ]},
                    "comment": {"comments": [{"id": "9", "author": {"name": "cy"}, "body": "hi", "created": "2026-01-02T03:04:05.000+0000"}]},
                },
                "changelog": {"histories": [
                    {"id": "4", "author": {"name": "cy"}, "created": "2026-01-02T03:04:05.000+0000", "items": [{"field": "priority", "fromString": "High", "toString": None}]},
                ]},
            },
            {"id": "10013", "key": "OPS-13", "fields": {"summary": ""}},
        ],
    }
    folder = os.path.join(tempfile.mkdtemp(), "pages")
    os.makedirs(folder)
    with open(os.path.join(folder, "page-1.json"), "w") as f:
        json.dump(page, f, indent=2)
    full, bare = sorted(load_issue_pages(spark, folder, tempfile.mkdtemp()).collect(), key=lambda r: r.issue_id)
    assert [c for c in full.asDict() if full[c] is None] == ["sprint_ids"]
    assert (full.issue_id, full.project_id, full.project_key, full.issue_type, full.status_category) == (10012, 7, "OPS", "Task", "new")
    assert full.summary == "Caf\u00e9  down\n" and full.created == full.updated and full.assignee == "ann"
    assert full.priority.name == "High" and [c.name for c in full.components] == ["db", "api"] and full.fix_versions == []
    assert {c.field_id: c.value for c in full.custom_fields} == {"customfield_1": "plain", "customfield_2": '{"value":"x"}'}
    assert [(w.worklog_id, w.author.display_name, w.time_spent, w.comment) for w in full.worklogs] == [(1, "Bo", "3h", ""), (2, "Bo", "1d", None)]
    assert full.histories[0]["items"][0].from_string == "High" and full.comments[0].body == "hi" and full.transitions[0].id == "2"
    assert (bare.summary, bare.updated, bare.worklogs, bare.histories) == ("", None, [], [])
    changed = issues.changed_from_matches(spark.createDataFrame([full, bare], schema_of("issue_docs")), "priority", "High")
    assert [r.key for r in changed.collect()] == ["OPS-12"]


def test_broken_search_page_stops_the_job(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "page.json"), "w") as f:
        f.write('{"issues": [{"id": "1"')
    with pytest.raises(Exception, match="MALFORMED|malformed|Malformed"):
        read_issue_pages(spark, folder).collect()


def test_response_files_keep_their_folder_names(spark):
    from tidyhouse.sources.exports import read_response_files

    d = tempfile.mkdtemp()
    folder = os.path.join(d, "responses", "instance=007", "kind=codehost_users", "status=200")
    os.makedirs(folder)
    with open(os.path.join(folder, "1782864000000-7.body"), "w") as f:
        f.write('{"size":\n 42}')
    snaps = read_response_files(spark, os.path.join(d, "responses")).collect()
    assert [(r.snapshot_id, r.instance, r.kind, r.http_status, r.body) for r in snaps] == [
        (7, "007", "codehost_users", 200, '{"size":\n 42}')
    ]
    assert snaps[0].captured_at.year == 2026


def test_typed_snapshots_are_partitioned_by_day(spark):
    d = tempfile.mkdtemp()
    table(spark, "snapshots", [
        {"snapshot_id": 1, "instance": "i", "captured_at": ago(1), "kind": "codehost_users", "http_status": 200, "body": "{}"},
        {"snapshot_id": 2, "instance": "i", "captured_at": ago(2), "kind": "codehost_users", "http_status": 200, "body": "{}"},
    ]).write.parquet(os.path.join(d, "snapshots.parquet"))
    summary = load_typed_exports(spark, d, os.path.join(d, "typed"), ("snapshots",)).first()
    assert (summary.rows_in, summary.rows_out) == (2, 2)
    days = sorted(p for p in os.listdir(os.path.join(d, "typed", "snapshots")) if p.startswith("capture_date="))
    assert len(days) == 2
