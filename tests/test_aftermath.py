"""Outcomes of earlier runs and times in status on small made-up tables."""

from tests.rows import diff
from tests.tables import AS_OF, UTC, ago, issue, table
from tidyhouse.plans import aftermath, status_times, tickets

ANSWERED_TICKETS = """
WITH matches AS ({archive_ticket_matches}), stale AS ({stale_project_archival_actions}),
empty_ones AS ({empty_project_archival_actions}), ladder AS ({stale_space_reminder_ladder}),
latest AS (SELECT * FROM issue_docs QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1),
comments AS (
  SELECT kind, entity_id, ticket_key, i, comments[i + 1] AS c
  FROM (SELECT m.*, comments, unnest(range(len(comments))) AS i FROM matches m JOIN latest ON key = ticket_key)
), answers AS (
  SELECT * FROM comments WHERE c.author IS DISTINCT FROM 'svc.housekeeper' AND regexp_matches(c.body, '\\S')
    AND NOT starts_with(c.body, 'Please, provide an update')
), archiving AS (
  SELECT 'project' AS kind, project_id AS entity_id FROM tracker_projects
  WHERE pkey IN (SELECT target FROM stale WHERE action = 'archive_project' UNION ALL SELECT target FROM empty_ones WHERE action = 'archive_project')
  UNION ALL SELECT 'space', space_id FROM ladder WHERE action = 'archive_space'
)
SELECT kind, entity_id, ticket_key, count(*), last(c.author ORDER BY c.created NULLS FIRST, i), last(c.body ORDER BY c.created NULLS FIRST, i),
  max(c.created), (kind, entity_id) IN (SELECT (kind, entity_id) FROM archiving)
FROM answers GROUP BY kind, entity_id, ticket_key
"""


def test_archived_places_count_changes_since_the_cutoff(spark):
    projects = table(spark, "tracker_projects", [{"project_id": 1, "pname": "[Archived] - A"}, {"project_id": 2, "pname": "B"}, {"project_id": 3, "pname": "[Archived] - C"}])
    docs = table(spark, "issue_docs", [
        issue(1, 1, updated=ago(90)), issue(1, 1, exported_at=ago(1), updated=ago(95)), issue(2, 1, updated=ago(-1)), issue(3, 2, updated=ago(1)), issue(4, 3, updated=ago(90, 1)),
    ])
    spaces = table(spark, "wiki_spaces", [{"space_id": 7, "status": "ARCHIVED"}, {"space_id": 8, "status": None}])
    content = table(spark, "space_content", [{"content_id": i, "space_id": s, "lastmoddate": ago(180)} for i, s in ((1, 7), (1, 7), (2, 8))])
    rows = aftermath.archived_still_in_use(projects, docs, spaces, content, AS_OF, 90, 180).collect()
    found = {(r.kind, r.entity_id, r.name, r.last_activity.astimezone(UTC), r.changed) for r in rows}
    assert found == {("project", 1, "[Archived] - A", ago(-1), 2), ("space", 7, None, ago(180), 1)}


def test_each_ticket_has_its_first_outcome(spark):
    names = {"GONE": "[Archived] - x", "USED": None, "LOST": "l", "WAIT": "w", "DONE": "d"}
    projects = table(spark, "tracker_projects", [{"project_id": i, "pkey": k, "pname": n} for i, (k, n) in enumerate(names.items())])
    docs = table(spark, "issue_docs", [
        issue(1, 1, updated=ago(5)), issue(20, 9, key="T-WAIT"), issue(21, 9, key="T-DONE", status_category="Done"), issue(22, 9, key="T-SPACE", status_category="done"),
        issue(20, 9, key="T-WAIT", exported_at=ago(3), status_category="done"),
    ])
    spaces = table(spark, "wiki_spaces", [{"space_id": 1, "spacekey": "GONE", "status": "CURRENT"}])
    tickets = [("r", "stale_projects", k, "create_ticket", f"T-{k}", ago(10)) for k in names]
    tickets += [("r", "stale_spaces", "GONE", "create_ticket", "T-SPACE", ago(10)), ("r", "other", "GONE", "create_ticket", "T-1", ago(10)), ("r", "stale_projects", "GONE", "create_issue", "T-2", ago(10))]
    applied = spark.createDataFrame(tickets, "run_id string, pipeline string, target string, action string, created_key string, applied_at timestamp")
    rows = aftermath.archival_run_outcomes(applied, projects, docs, spaces, table(spark, "space_content", [])).collect()
    assert {tuple(r) for r in rows} == {("r", "stale_projects", 5, 1, 1, 1, 1, 1), ("r", "stale_spaces", 1, 0, 0, 0, 0, 1)}


def test_times_in_status_add_up_to_the_issues_age(spark):
    change = lambda days, *steps: {"history_id": 1, "author": "a", "created": days and ago(days), "items": [{"field": f, "from_string": b, "to_string": a} for f, b, a in steps]}
    docs = table(spark, "issue_docs", [
        issue(1, created=ago(10), histories=[change(4, ("status", "Doing", "Open"), ("priority", "x", "y")), change(7, ("status", "Open", "Doing"))]),
        issue(2, created=ago(10)),
        issue(3, created=ago(10), histories=[change(12, ("status", None, "Open"), ("status", "Open", "Done")), change(None, ("status", "a", "b")), change(-2, ("status", "Done", "Late"))]),
        issue(4, created=ago(-1)),
    ])
    day = 86400.0
    rows = {(r.issue_id, r.status): (r.periods, r.seconds / day) for r in status_times.issue_time_in_status(docs, AS_OF).collect()}
    assert rows == {(1, "Open"): (2, 7.0), (1, "Doing"): (1, 3.0), (2, "Open"): (1, 10.0), (3, None): (1, 0.0), (3, "Open"): (1, 0.0), (3, "Done"): (1, 10.0)}


def test_newest_answer_counts_and_reminders_do_not(spark):
    said = lambda author, body, days: {"comment_id": 1, "author": author, "body": body, "created": days and ago(days)}
    projects = table(spark, "tracker_projects", [{"project_id": i, "pkey": f"K{i}", "pname": f"N{i}"} for i in (1, 2)])
    docs = table(spark, "issue_docs", [
        issue(1, 9, key="T-1", summary="n1 project archive", comments=[
            said("ann", "Keep it", 3), said("bo", "Archive it", 3), said(None, "Undated", None), said("svc.housekeeper", "Note", 1), said("cy", " ", 1), said("cy", None, 1),
        ]),
        issue(2, 9, key="T-2", summary="N2 Project Archive", comments=[said("ann", "Please, provide an update [~x]", 1)]),
    ])
    planned = spark.createDataFrame([("project", "K1", "T-1", "archive_project")], "kind string, target string, ticket_key string, action string")
    rows = aftermath.answered_archive_tickets(
        projects, table(spark, "wiki_spaces", []), tickets.planner_tickets(docs), planned, "svc.housekeeper", "Please, provide an update"
    ).collect()
    assert [(r.entity_id, r.ticket_key, r.answers, r.last_author, r.last_answer, r.due) for r in rows] == [(1, "T-1", 3, "bo", "Archive it", True)]
