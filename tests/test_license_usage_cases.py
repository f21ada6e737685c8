"""License reclamation, seat parsing and expiry alerts on hand-built rows (all rows are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from tests.tables import AS_OF, account, ago, millis, table
from tidyhouse.functions.parse import day_month_year, month_day_short_year
from tidyhouse.operators.digest import digest
from tidyhouse.plans import licenses, usage


def _groups(spark):
    return table(
        spark,
        "user_groups",
        [
            {"group_id": 1, "app": "codehost", "group_name": "stash-a", "active": "T", "directory_id": 1},
            {"group_id": 2, "app": "codehost", "group_name": "stash-b", "active": "T", "directory_id": 1},
            {"group_id": 3, "app": "codehost", "group_name": "stash-c", "active": "T", "directory_id": 1},
            {"group_id": 4, "app": "codehost", "group_name": "stash-off", "active": "F", "directory_id": 1},
            {"group_id": 5, "app": "codehost", "group_name": "Stash-Legacy", "active": "T", "directory_id": 1},
            {"group_id": 6, "app": "codehost", "group_name": "team-a", "active": "T", "directory_id": 1},
        ],
    )


def _member(i, user, group, directory_id=1):
    return {"membership_id": i, "app": "codehost", "parent_name": group, "lower_parent_name": group.lower(),
            "lower_child_name": user, "directory_id": directory_id, "membership_type": "GROUP_USER"}


def test_inactive_licensed_users_rules(spark):
    accounts = table(
        spark,
        "accounts",
        [
            account(1, "old", login_ms=millis(ago(61))),
            account(2, "edge", login_ms=millis(ago(60))),
            account(3, "never"),
            account(4, "bad", login_ms="x"),
            account(5, "gone", active="F", login_ms=millis(ago(100))),
            account(6, "offgroup", login_ms=millis(ago(100))),
            account(7, "legacy", login_ms=millis(ago(100))),
            account(8, "team", login_ms=millis(ago(100))),
            account(9, "elsewhere", login_ms=millis(ago(100))),
        ],
    )
    mem = table(
        spark,
        "memberships",
        [
            _member(1, "old", "stash-a"), _member(2, "edge", "stash-a"), _member(3, "never", "stash-a"),
            _member(4, "bad", "stash-a"), _member(5, "gone", "stash-a"), _member(6, "offgroup", "stash-off"),
            _member(7, "legacy", "Stash-Legacy"), _member(8, "team", "team-a"), _member(9, "elsewhere", "stash-a", 2),
        ],
    )
    rows = licenses.inactive_licensed_users(accounts, mem, _groups(spark), AS_OF, 1, 60).collect()
    assert [(r.user_name, r.group_names) for r in rows] == [("old", ["stash-a"])]


def test_revocations_per_group_and_cap(spark):
    inactive = spark.createDataFrame(
        [("one", ["stash-a"]), ("two", ["stash-a", "stash-b"]), ("three", ["stash-a", "stash-b", "stash-c"])],
        "user_name string, group_names array<string>",
    )
    def counts(max_groups):
        rows = licenses.license_revocation_actions(inactive, max_groups).collect()
        out = {}
        for r in rows:
            out[r.user_name] = out.get(r.user_name, 0) + 1
        return out
    assert counts(None) == {"one": 1, "two": 2, "three": 3}
    assert counts(2) == {"one": 1, "two": 2, "three": 2}


def test_digest_chunks_keep_order(spark):
    lines = spark.createDataFrame([(f"u{i:03d}",) for i in range(120)], "name string").repartition(7)
    msgs = sorted(digest(lines, F.col("name"), ["name"], "Head:", 50).collect(), key=lambda r: r.chunk)
    assert [m.lines for m in msgs] == [50, 50, 20]
    body = "".join(m.text[len("Head:"):] for m in msgs)
    assert body == "".join(f"\nu{i:03d}" for i in range(120))
    empty = spark.createDataFrame([], "name string")
    assert digest(empty, F.col("name"), ["name"], "Head:", 50).count() == 0


def _snap(i, kind, body, status=200, captured=None, instance="i1"):
    return {"snapshot_id": i, "instance": instance, "captured_at": captured or ago(1), "kind": kind,
            "http_status": status, "body": body}


def test_seat_parsing(spark):
    snaps = table(
        spark,
        "snapshots",
        [
            _snap(1, "codehost_users", '{"size": 1000, "limit": 1000}'),
            _snap(2, "codehost_users", '{"size": 42'),
            _snap(3, "wiki_users", '<p class="a">x</p><p data-totalsize="17">'),
            _snap(4, "wiki_users", '<div><p class="n" data-totalsize="17">17</p>'),
            _snap(5, "tracker_roles", '[{"userCount": 3, "key": "tracker-desk"}, {"userCount": 9}]'),
            _snap(6, "tracker_roles", "not json"),
            _snap(7, "codehost_users", '{"size": 5}', status=503),
        ],
    )
    got = sorted((r.snapshot_id, r.product, r.seats) for r in usage.license_usage(snaps).collect())
    assert got == [
        (1, "codehost", 1000), (2, "codehost", None), (3, "wiki", None), (4, "wiki", 17),
        (5, "role_1", 9), (5, "tracker-desk", 3), (6, None, None), (7, "codehost", None),
    ]
    problems = {r.snapshot_id: r.problem for r in usage.snapshot_problems(snaps).collect()}
    assert problems == {2: "unparseable", 3: "unparseable", 6: "unparseable", 7: "http_error"}


def test_date_parsing(spark):
    df = spark.createDataFrame([("1/2/68", "5 March 2027 05:00 PM"), ("1/2/69", "31 February 2024 05:00 PM")], "a string, b string")
    rows = df.select(month_day_short_year(F.col("a")).alias("a"), day_month_year(F.col("b")).alias("b")).collect()
    assert rows[0].a == dt.date(2068, 1, 2) and rows[0].b == dt.date(2027, 3, 5)
    assert rows[1].a == dt.date(1969, 1, 2) and rows[1].b is None


def test_expiry_alert_days(spark):
    days = [181, 180, 91, 90, 60, 59, 31, 30, 0, -1, None]
    summary = spark.createDataFrame([(f"i{i}", d) for i, d in enumerate(days)], "instance string, tracker_days int")
    rows = usage.expiry_chat_alerts(summary, "in {n} days").collect()
    assert sorted(r.days_left for r in rows) == [-1, 0, 30, 60, 90, 180]
    assert {r.text for r in rows if r.days_left == 0} == {"in 0 days"}


def test_usage_summary_takes_latest_valid_capture(spark):
    snaps = table(
        spark,
        "snapshots",
        [
            _snap(1, "codehost_users", '{"size": 5}', captured=ago(10)),
            _snap(2, "codehost_users", '{"size": 7}', captured=ago(5)),
            _snap(3, "codehost_users", '{"size": 9}', captured=ago(5)),
            _snap(4, "codehost_users", "oops", captured=ago(1)),
            _snap(5, "codehost_users", '{"size": 11}', captured=AS_OF + dt.timedelta(days=1)),
        ],
    )
    row = usage.usage_summary(usage.license_usage(snaps), AS_OF).first()
    assert row.codehost_seats == 9 and row.wiki_seats is None
