"""Properties of the project jobs against a brute-force reading of the rules (random made-up rows)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.tables import AS_OF, ago, issue, table
from tidyhouse.plans import lifecycle

NAMES = st.sampled_from(["Alpha", "[Archived] - Beta ", "[archived] Gamma", None, " Delta  x"])
PROJECT = st.tuples(st.integers(1, 12), NAMES, st.sampled_from(["ann", None]))
ISSUE = st.tuples(st.integers(1, 14), st.one_of(st.none(), st.integers(0, 200)))
AUDIT = st.tuples(st.sampled_from(["1", "2", "3", "007", "12", "x"]), st.sampled_from(["Project created", "project created"]),
                  st.integers(0, 200))


def brute_stale(projects, issues, days):
    cutoff = AS_OF - dt.timedelta(days=days)
    out = set()
    for pid, name, _ in projects:
        if name is None or name.startswith("[Archived]"):
            continue
        times = [ago(age) for p, age in issues if p == pid and age is not None]
        if times and max(times) < cutoff:
            out.add(pid)
    return out


def brute_empty(projects, issues, audit, days):
    cutoff = AS_OF - dt.timedelta(days=days)
    used = {p for p, _ in issues}
    out = set()
    for pid, name, _ in projects:
        if name is None or name.startswith("[Archived]") or pid in used:
            continue
        if any(o == str(pid) and s == "Project created" and ago(age) < cutoff for o, s, age in audit):
            out.add(pid)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    projects=st.lists(PROJECT, max_size=8, unique_by=lambda p: p[0]),
    issues=st.lists(ISSUE, max_size=12),
    audit=st.lists(AUDIT, max_size=6),
    parts=st.integers(1, 5),
)
def test_project_jobs_match_brute_force(spark, projects, issues, audit, parts):
    p = table(spark, "tracker_projects", [{"project_id": i, "pkey": f"K{i}", "pname": n, "lead": lead}
                                          for i, n, lead in projects]).repartition(parts)
    docs = table(spark, "issue_docs", [issue(n, pid, updated=None if age is None else ago(age))
                                       for n, (pid, age) in enumerate(issues)]).repartition(parts)
    log = table(spark, "audit_log", [{"audit_id": n, "object_id": o, "object_type": "project", "summary": s,
                                      "created": ago(age)} for n, (o, s, age) in enumerate(audit)])
    stale = {r.project_id for r in lifecycle.stale_projects(p, docs, AS_OF, 90).collect()}
    empty = {r.project_id for r in lifecycle.empty_projects(p, log, docs, AS_OF, 90).collect()}
    assert stale == brute_stale(projects, issues, 90)
    assert empty == brute_empty(projects, issues, audit, 90)
    assert not stale & empty


USERS = st.sampled_from(["ann", "bo", "cy", "di"])
ACCOUNT = st.tuples(USERS, st.sampled_from([1, 2]), st.sampled_from(["T", "F", "t", None]),
                    st.one_of(st.none(), st.integers(0, 200), st.just("x")))
MEMBER = st.tuples(USERS, st.sampled_from(["stash-a", "stash-b", "Stash-Legacy", "team"]), st.sampled_from([1, 2]))


def brute_inactive(accounts, members, directory, days):
    cutoff = AS_OF - dt.timedelta(days=days)
    licensed = {"stash-a", "stash-b"}
    out = {}
    for name, d, flag, login in accounts:
        if d != directory or flag != "T" or login is None or login == "x":
            continue
        when = ago(login)
        if when >= cutoff:
            continue
        groups = sorted(g for u, g, md in members if u == name and md == directory and g in licensed)
        if groups:
            out[(name, when.replace(microsecond=0))] = groups
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(accounts=st.lists(ACCOUNT, max_size=8, unique_by=lambda a: (a[0], a[1])), members=st.lists(MEMBER, max_size=10))
def test_inactive_licensed_users_match_brute_force(spark, accounts, members):
    from tests.tables import account, millis
    from tidyhouse.plans import licenses

    acc = table(spark, "accounts", [
        dict(account(i, n, directory_id=d, active=f, login_ms=None if lg is None else ("x" if lg == "x" else millis(ago(lg)))))
        for i, (n, d, f, lg) in enumerate(accounts)
    ])
    mem = table(spark, "memberships", [
        {"membership_id": i, "app": "codehost", "parent_name": g, "lower_parent_name": g.lower(), "lower_child_name": u,
         "directory_id": d, "membership_type": "GROUP_USER"} for i, (u, g, d) in enumerate(members)
    ])
    groups = table(spark, "user_groups", [
        {"group_id": i, "app": "codehost", "group_name": g, "active": "T", "directory_id": 1}
        for i, g in enumerate(["stash-a", "stash-b", "Stash-Legacy", "team"])
    ])
    got = {(r.user_name, r.last_login.replace(microsecond=0, tzinfo=dt.timezone.utc)): r.group_names
           for r in licenses.inactive_licensed_users(acc, mem, groups, AS_OF, 1, 60).collect()}
    assert got == brute_inactive(accounts, members, 1, 60)


FACT = st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 500), st.one_of(st.none(), st.integers(0, 9)))
EVENT = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-20, 520))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=st.lists(FACT, max_size=25), events=st.lists(EVENT, max_size=25), bucket=st.sampled_from([1, 7, 60, 3600]))
def test_asof_any_bucket_width(spark, facts, events, bucket):
    from tidyhouse.operators.asof import asof_latest

    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    f_rows = [(k, base + dt.timedelta(seconds=t), i, v) for i, (k, t, v) in enumerate(facts)]
    e_rows = [(k, base + dt.timedelta(seconds=t), j) for j, (k, t) in enumerate(events)]
    fdf = spark.createDataFrame(f_rows, "k string, t timestamp, o bigint, v bigint")
    edf = spark.createDataFrame(e_rows, "k string, et timestamp, id bigint")
    got = {r.id: r.v for r in asof_latest(edf, fdf, "k", "et", "t", "o", ["v"], bucket).collect()}
    want = {}
    for k, et, j in e_rows:
        cands = [(t, o, v) for fk, t, o, v in f_rows if fk == k and t <= et and v is not None]
        want[j] = max(cands)[2] if cands else None
    assert got == want


def test_asof_salted_buckets_match_unsalted(spark):
    from tidyhouse.operators.asof import asof_latest

    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    facts = [("a", base + dt.timedelta(seconds=s), s, s % 5 or None) for s in range(0, 3600, 97)]
    events = [("a", base + dt.timedelta(seconds=(s * 37) % 3600), s) for s in range(400)]
    fdf = spark.createDataFrame(facts, "k string, t timestamp, o bigint, v bigint")
    edf = spark.createDataFrame(events, "k string, et timestamp, id bigint")
    plain = {r.id: r.v for r in asof_latest(edf, fdf, "k", "et", "t", "o", ["v"], 3600).collect()}
    salted = {r.id: r.v for r in asof_latest(edf, fdf, "k", "et", "t", "o", ["v"], 3600, max_bucket_rows=7).collect()}
    assert salted == plain and len(plain) == 400
