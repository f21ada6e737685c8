"""Issue histories, worklogs, copies and export checks on hand-built documents (all rows are made up)."""

import datetime as dt

from tests.tables import AS_OF, ago, issue, table
from tidyhouse.plans import issues


def _history(hid, created, *items):
    return {"history_id": hid, "author": "someone", "created": created,
            "items": [{"field": f, "from_string": a, "to_string": b} for f, a, b in items]}


def _worklog(wid, comment, spent="1h", name="w", display="W"):
    return {"worklog_id": wid, "author": {"name": name, "display_name": display}, "started": ago(3),
            "time_spent": spent, "comment": comment}


def test_backfill_and_changed_from(spark):
    docs = table(
        spark,
        "issue_docs",
        [
            issue(1, histories=[_history(1, ago(9), ("priority", "High", "Low")), _history(2, ago(5), ("priority", "High", "Medium"))]),
            issue(2, histories=[_history(3, ago(9), ("priority", "Low", "High"))]),
            issue(3, histories=[]),
            issue(4, histories=[_history(4, ago(9), ("priority", "high", "Low"))]),
        ],
    )
    actions = issues.field_backfill_actions(docs, "customfield_1").collect()
    assert [(a.issue_id, a.value_json, a.notify) for a in actions] == [(1, '{"value": "High"}', False)]
    matches = issues.changed_from_matches(docs, "priority", "High").collect()
    assert sorted((m.issue_id, m.history_id, m.to_string) for m in matches) == [(1, 1, "Low"), (1, 2, "Medium")]


def test_worklog_report_order_and_cleanup(spark):
    docs = table(
        spark,
        "issue_docs",
        [
            issue(1, project_key="OPS", sprint_ids=[9001], worklogs=[
                _worklog(1, None), _worklog(2, "a\nb\tc\r"), _worklog(3, ""), _worklog(4, None, spent="1w 2d"),
            ]),
            issue(2, project_key="OPS", sprint_ids=None, worklogs=[_worklog(5, "x")]),
            issue(3, project_key="OPS", sprint_ids=[], worklogs=[_worklog(6, "x")]),
            issue(4, project_key="DEV", sprint_ids=[9001], worklogs=[_worklog(7, "x")]),
        ],
    )
    rows = sorted(issues.worklog_report(docs, "OPS", (9001,)).collect(), key=lambda r: r.line)
    assert [(r.comment, r.pos, r.line) for r in rows] == [("abc", 1, 1), ("", 2, 2), (None, 0, 3), (None, 3, 4)]
    per_author = issues.worklog_time_per_author(docs, "OPS", (9001,)).collect()
    assert [(r.worklogs, r.seconds, r.unparsed) for r in per_author] == [(4, 3 * 3600 + 7 * 8 * 3600, 0)]


def test_clone_copies_names_and_custom_field(spark):
    docs = table(
        spark,
        "issue_docs",
        [issue(1, project_key="OPS", fix_versions=[{"name": "1.0"}, {"name": "2.0"}],
               custom_fields=[{"field_id": "cf_2", "value": "x"}, {"field_id": "cf_1", "value": "13"}],
               priority={"id": "2", "name": "High"})],
    )
    (row,) = issues.issue_clone_actions(docs, "OPS", "cf_1").collect()
    assert (row.components, row.fix_versions, row.custom_value, row.priority_name) == ([], ["1.0", "2.0"], "13", "High")


def test_field_as_of_sources(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    before, after = at - dt.timedelta(days=3), at + dt.timedelta(days=3)
    docs = table(
        spark,
        "issue_docs",
        [
            issue(1, created=before, priority={"id": "1", "name": "Low"},
                  histories=[_history(1, before, ("priority", "Low", "High")), _history(2, after, ("priority", "High", "Low"))]),
            issue(2, created=before, priority={"id": "1", "name": "Low"}, histories=[_history(3, after, ("priority", "Medium", "Low"))]),
            issue(3, created=before, priority={"id": "1", "name": "Low"}),
            issue(4, created=after, priority={"id": "1", "name": "Low"}),
        ],
    )
    got = {r.issue_id: (r.value, r.source) for r in issues.issue_field_as_of(docs, "priority", at).collect()}
    assert got == {1: ("High", "history"), 2: ("Medium", "before_first_change"), 3: ("Low", "current")}


def test_export_problems(spark):
    projects = table(spark, "tracker_projects", [{"project_id": 1, "pkey": "P1", "project_type": "software"}])
    docs = table(
        spark,
        "issue_docs",
        [
            issue(1, key="P1-1", updated=AS_OF),
            issue(2, key="P1-01", updated=AS_OF, status_category="Done"),
            issue(3, project_id=2, key="P2-3", updated=None, summary="  "),
            issue(4, key="P1-4", created=AS_OF, updated=ago(1)),
            issue(4, key="P1-4", created=AS_OF, updated=ago(1)),
        ],
    )
    got = sorted((r.issue_id, r.problem) for r in issues.issue_export_problems(docs, projects).collect())
    assert got == [
        (2, "bad_key"), (2, "odd_status_category"),
        (3, "empty_summary"), (3, "missing_updated"), (3, "unknown_project"),
        (4, "updated_before_created"),
    ]
