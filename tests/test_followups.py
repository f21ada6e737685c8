"""Unfinished archivals, successors, the space ladder and the seat forecast on small made-up tables."""

from pytest import approx

from tests.tables import AS_OF, account, ago, comment, issue, table
from tidyhouse.plans import archival, spaces, tickets, usage
from tidyhouse.settings import RunSettings

S = RunSettings()


def test_closed_ticket_without_archival(spark):
    names = {1: "Idle", 2: "Used since", 3: "Still open", 4: "idle ", 5: "Never touched", 6: "[Archived] - Idle "}
    projects = table(spark, "tracker_projects", [{"project_id": i, "pkey": f"P{i}", "pname": n} for i, n in names.items()])
    ticket = lambda i, name, **kw: issue(i, 99, summary=f"{name} Project Archive", created=ago(100), **kw)
    docs = table(spark, "issue_docs", [
        ticket(10, "Idle", status_category="DONE"), ticket(11, "idle", status_category="done"), ticket(12, "Used since", status_category="done"),
        ticket(13, "Still open", status_category="done"), ticket(14, "Still open"), ticket(15, "Never touched", status_category="done"),
        issue(1, 1, updated=ago(200)), issue(2, 2, updated=ago(50)), issue(4, 4, updated=ago(100)),
    ])
    none = table(spark, "wiki_spaces", []), table(spark, "space_content", [])
    rows = tickets.unfinished_archivals(projects, none[0], docs, none[1]).collect()
    assert {(r.entity_id, r.name, r.ticket_key, r.closed_tickets) for r in rows} == {(1, "Idle", "P99-11", 2), (5, "Never touched", "P99-15", 1)}


def test_successor_is_the_most_active_contributor(spark):
    item = lambda i, space, who, days=1: {"content_id": i, "space_id": space, "creator": who, "lastmoddate": days and ago(days)}
    content = [
        item(1, 1, "ann", 9), item(2, 1, "ann", 9), item(2, 1, "ann", 9), item(3, 1, "bo", 5), item(4, 1, "bo", 8), item(5, 1, "gone"), item(6, 1, "gone"),
        item(7, 1, "gone"), item(8, 2, "bo", None), item(9, 2, "ann", None), item(10, 3, "gone"), item(11, 3, "ANN"),
    ]
    accounts = [account(1, "ann", "wiki"), account(2, "ann", "wiki", 2), account(3, "bo", "wiki"), account(4, "gone", "wiki", active="F"), account(5, "gone")]
    orphaned = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "space_id bigint, spacekey string")
    rows = spaces.space_successors(orphaned, table(spark, "space_content", content), table(spark, "accounts", accounts)).collect()
    assert {(r.spacekey, r.successor, r.contributions) for r in rows} == {("A", "bo", 2), ("B", "ann", 1), ("C", None, 0)}


def test_space_ladder_ends_in_archiving(spark):
    stale = spark.createDataFrame(
        [(i, f"K{i}", f"S{i}", ["ann", "bo"]) for i in range(1, 5)], "space_id bigint, spacekey string, spacename string, usernames array<string>"
    )
    reminded = lambda *names: [comment(f"Please, provide an update [~{n}]", i) for i, n in enumerate(names)]
    close = [{"id": "2", "name": "Close Issue"}]
    docs = table(spark, "issue_docs", [
        issue(2, 9, summary="S2 Space Archive", comments=reminded("ann", "x", "")),
        issue(3, 9, summary="s3  space archive", comments=reminded("x", "y", "bo"), transitions=close),
        issue(4, 9, summary="S4 Space Archive", comments=reminded("x", "y", "bo")),
    ])
    rows = archival.space_reminder_ladder(stale, tickets.planner_tickets(docs), S).collect()
    steps = {}
    for r in sorted(rows, key=lambda r: (r.space_id, r.seq)):
        steps.setdefault(r.target, []).append(r.action)
    assert steps == {
        "K1": ["create_ticket"], "K2": ["add_comment"], "K3": ["archive_space", "add_comment", "close_ticket"], "K4": ["archive_space"],
    }
    assert next(r.detail for r in rows if r.target == "K1").endswith("\nCC:[~ann], [~bo]")


def test_seat_forecast_for_growing_flat_and_falling_lines(spark):
    history, snaps = [], []
    for name, per_day, limit in [("grows", 2, 1000), ("flat", 0, 1000), ("falls", -1, 1000), ("full", 2, 50), ("unknown", 2, None), ("new", 0, 9)]:
        for day in range(1, 2 if name == "new" else 11):
            history.append((name, "tracker-software", ago(day).date(), 100 - per_day * day))
        body = "{}" if limit is None else f'{{"maximumNumberOfUsers": {limit}}}'
        snaps.append({"snapshot_id": 1, "instance": name, "captured_at": ago(1), "kind": "tracker_license", "http_status": 200, "body": body})
    df = spark.createDataFrame(history, "instance string, product string, day date, seats bigint")
    rows = {r.instance: r for r in usage.seat_limit_forecast(df, table(spark, "snapshots", snaps), AS_OF).collect()}
    assert set(rows) == {"grows", "flat", "falls", "full", "unknown"}
    assert rows["grows"].seats_now == approx(100) and rows["grows"].per_day == approx(2) and rows["grows"].days_left == approx(450)
    assert rows["full"].days_left == 0
    assert rows["flat"].days_left is rows["falls"].days_left is rows["unknown"].days_left is None and rows["unknown"].seat_limit is None
