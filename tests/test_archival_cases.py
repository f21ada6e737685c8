"""Archive tickets and the archival ladder on hand-built tables (all rows are made up)."""

from pyspark.sql import functions as F

from tests.tables import AS_OF, ago, comment, issue, table
from tidyhouse.functions.text import form_encode
from tidyhouse.plans import archival, lifecycle, tickets
from tidyhouse.settings import RunSettings

S = RunSettings()
CLOSE = [{"id": "2", "name": "Close Issue"}]


def reminder(lead):
    return f"Please, provide an update [~{lead}]"


def ladder(spark, projects, ticket_rows):
    p = table(spark, "tracker_projects", projects)
    docs = table(spark, "issue_docs", ticket_rows)
    rows = archival.project_archival_actions(p, tickets.planner_tickets(docs), S).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.target, r.seq)):
        out.setdefault(r.target, []).append(r.action)
    return out


def test_ladder_rows(spark):
    projects = [
        {"project_id": i, "pkey": k, "pname": n, "lead": "lee"}
        for i, k, n in [(1, "NOT", "No ticket"), (2, "DONE", "Done only"), (3, "TWO", "Two reminders"),
                        (4, "OLD", "Former lead"), (5, "CLS", "Closable"), (6, "STAY", "Not closable")]
    ]
    t = [
        issue(100, 99, summary="Done only Project Archive", status_category="Done"),
        issue(101, 99, summary="two  REMINDERS project archive",
              comments=[comment(reminder("lee")), comment(reminder("lee")), comment("I still need it")]),
        issue(102, 99, summary="Former lead Project Archive", comments=[comment(reminder("old"))] * 3),
        issue(103, 99, summary="Closable Project Archive", comments=[comment(reminder("lee"))] * 3, transitions=CLOSE),
        issue(104, 99, summary="Not closable Project Archive", comments=[comment(reminder("lee"))] * 3,
              transitions=[{"id": "9", "name": "close issue"}]),
    ]
    got = ladder(spark, projects, t)
    assert got == {
        "NOT": ["create_ticket"],
        "DONE": ["create_ticket"],
        "TWO": ["add_comment"],
        "OLD": ["add_comment"],
        "CLS": ["archive_project", "add_comment", "close_ticket"],
        "STAY": ["archive_project"],
    }


def test_five_applied_runs_archive_an_idle_project(spark):
    """Applying each run's actions moves one step per run; the sixth run plans nothing."""
    project = {"project_id": 1, "pkey": "IDLE", "pname": "Idle one", "lead": "lee"}
    issues = [issue(1, 1, updated=ago(400))]
    history = []
    for _ in range(6):
        p = table(spark, "tracker_projects", [project])
        docs = table(spark, "issue_docs", issues)
        stale = lifecycle.stale_projects(p, docs, AS_OF, 90)
        planned = archival.project_archival_actions(stale, tickets.planner_tickets(docs), S)
        rows = sorted(planned.collect(), key=lambda r: r.seq)
        history.append([r.action for r in rows])
        for r in rows:
            if r.action == "create_ticket":
                issues.append(issue(len(issues) + 1, 2, summary=r.text, transitions=CLOSE))
            elif r.action == "add_comment":
                t = next(i for i in issues if i["key"] == r.ticket_key)
                t["comments"] = t["comments"] + [comment(r.text, len(t["comments"]) + 1)]
            elif r.action == "archive_project":
                project = dict(project, pname=r.text)
            elif r.action == "close_ticket":
                t = next(i for i in issues if i["key"] == r.ticket_key)
                t["status_category"] = "done"
    assert history == [
        ["create_ticket"],
        ["add_comment"],
        ["add_comment"],
        ["add_comment"],
        ["archive_project", "add_comment", "close_ticket"],
        [],
    ]


def test_exact_and_token_matching(spark):
    projects = table(spark, "tracker_projects", [{"project_id": 1, "pkey": "D", "pname": "Data"}])
    spaces = table(spark, "wiki_spaces", [{"space_id": 9, "spacekey": "S", "spacename": "Team  Notes", "status": "CURRENT"}])
    docs = table(
        spark,
        "issue_docs",
        [
            issue(1, 2, summary="Big Data Project Archive"),
            issue(2, 2, summary="team notes space archive"),
            issue(3, 2, summary="Data Project Archive", exported_at=ago(2)),
            issue(3, 2, summary="Data Project Archive", status_category="done"),
        ],
    )
    exact = {(r.kind, r.entity_id): r.ticket_key for r in tickets.archive_ticket_matches(projects, spaces, docs).collect()}
    assert exact == {("space", 9): "P2-2"}
    tokens = {(r.kind, r.entity_id, r.ticket_key, r.exact) for r in
              tickets.archive_ticket_token_matches(projects, spaces, docs).collect()}
    assert tokens == {("project", 1, "P2-1", False), ("space", 9, "P2-2", True)}


def test_space_actions_and_url_encoding(spark):
    stale = spark.createDataFrame(
        [(1, "K1", "a b*~é", ["ann", "bo"]), (2, "K2", "Has ticket", ["cy"])],
        "space_id bigint, spacekey string, spacename string, usernames array<string>",
    )
    docs = table(spark, "issue_docs", [issue(1, 2, summary="Has ticket Space Archive")])
    rows = {r.target: r for r in archival.space_archival_actions(stale, tickets.planner_tickets(docs), S).collect()}
    assert rows["K1"].action == "create_ticket" and rows["K1"].assignee == "ann"
    assert rows["K1"].url.endswith("/K1/a+b%2A%7E%C3%A9") and rows["K1"].cc == ["ann", "bo"]
    assert rows["K2"].action == "add_comment" and rows["K2"].text == reminder("cy")
    enc = spark.createDataFrame([("a b*~é",)], "s string").select(form_encode(F.col("s"))).first()[0]
    assert enc == "a+b%2A%7E%C3%A9"


def test_orphans_skip_only_spaces_with_tickets(spark):
    orphans = spark.createDataFrame(
        [(1, "A", "First", ["x"]), (2, "B", "Second", ["y"]), (3, "C", "Third", ["z"])],
        "space_id bigint, spacekey string, spacename string, usernames array<string>",
    )
    docs = table(spark, "issue_docs", [issue(1, 2, summary="First Space Archive")])
    rows = archival.orphan_space_archival_actions(orphans, tickets.planner_tickets(docs), S).collect()
    assert sorted(r.target for r in rows) == ["B", "C"]
    assert {r.assignee for r in rows} == {S.orphan_assignee}
