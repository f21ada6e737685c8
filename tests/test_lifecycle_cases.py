"""Hand-built cases for project and space lifecycle jobs (all rows are made up)."""

from tests.tables import AS_OF, account, ago, issue, table
from tidyhouse.plans import lifecycle, spaces


def projects_frame(spark, rows):
    return table(spark, "tracker_projects", rows)


def test_stale_boundary_and_archive_names(spark):
    projects = projects_frame(
        spark,
        [
            {"project_id": 1, "pkey": "A", "pname": "Just over", "lead": "ann"},
            {"project_id": 2, "pkey": "B", "pname": "Exactly", "lead": "bo"},
            {"project_id": 3, "pkey": "C", "pname": "[Archived] - A", "lead": "cy"},
            {"project_id": 4, "pkey": "D", "pname": "[archived] B", "lead": None},
            {"project_id": 5, "pkey": "E", "pname": None, "lead": "ed"},
            {"project_id": 6, "pkey": "F", "pname": "Mixed ages", "lead": "fy"},
            {"project_id": 7, "pkey": "G", "pname": "No issues", "lead": "gi"},
            {"project_id": 8, "pkey": "H", "pname": "Only null updates", "lead": "hu"},
        ],
    )
    docs = table(
        spark,
        "issue_docs",
        [
            issue(1, 1, updated=ago(90, 1)),
            issue(2, 2, updated=ago(90)),
            issue(3, 3, updated=ago(400)),
            issue(4, 4, updated=ago(400)),
            issue(5, 5, updated=ago(400)),
            issue(6, 6, updated=ago(400)),
            issue(7, 6, updated=ago(1)),
            issue(8, 8, updated=None),
        ],
    )
    got = {r.project_id: r.lead for r in lifecycle.stale_projects(projects, docs, AS_OF, 90).collect()}
    assert got == {1: "ann", 4: None}


def test_raising_days_never_adds_rows(spark):
    projects = projects_frame(spark, [{"project_id": i, "pkey": f"K{i}", "pname": f"p{i}"} for i in range(20)])
    docs = table(spark, "issue_docs", [issue(i, i, updated=ago(10 * i)) for i in range(20)])
    previous = None
    for days in (30, 60, 90, 120):
        ids = {r.project_id for r in lifecycle.stale_projects(projects, docs, AS_OF, days).collect()}
        if previous is not None:
            assert ids <= previous
        previous = ids


def test_empty_projects_creation_rules(spark):
    projects = projects_frame(
        spark,
        [
            {"project_id": 1, "pkey": "A", "pname": "Two records", "lead": "ann"},
            {"project_id": 2, "pkey": "B", "pname": "Null lead", "lead": None},
            {"project_id": 7, "pkey": "C", "pname": "Padded id", "lead": "cy"},
            {"project_id": 4, "pkey": "D", "pname": "No record", "lead": "dee"},
            {"project_id": 5, "pkey": "E", "pname": "Has an issue", "lead": "ed"},
            {"project_id": 6, "pkey": "F", "pname": "Lower-case summary", "lead": "fi"},
        ],
    )
    audit = table(
        spark,
        "audit_log",
        [
            {"audit_id": 1, "object_id": "1", "object_type": "project", "summary": "Project created", "created": ago(91)},
            {"audit_id": 2, "object_id": "1", "object_type": "project", "summary": "Project created", "created": ago(95)},
            {"audit_id": 3, "object_id": "2", "object_type": "project", "summary": "Project created", "created": ago(91)},
            {"audit_id": 4, "object_id": "007", "object_type": "project", "summary": "Project created", "created": ago(91)},
            {"audit_id": 5, "object_id": "5", "object_type": "project", "summary": "Project created", "created": ago(91)},
            {"audit_id": 6, "object_id": "6", "object_type": "project", "summary": "project created", "created": ago(91)},
        ],
    )
    docs = table(spark, "issue_docs", [issue(1, 5, updated=None)])
    rows = lifecycle.empty_projects(projects, audit, docs, AS_OF, 90).collect()
    assert sorted((r.project_id, r.lead) for r in rows) == [(1, "ann"), (2, None)]


def _space_tables(spark):
    sp = table(
        spark,
        "wiki_spaces",
        [
            {"space_id": 1, "spacekey": "MIX", "spacename": "Mixed", "status": "CURRENT"},
            {"space_id": 2, "spacekey": "OFF", "spacename": "Only gone", "status": "CURRENT"},
            {"space_id": 3, "spacekey": "ARC", "spacename": "Archived", "status": "ARCHIVED"},
            {"space_id": 4, "spacekey": "NUL", "spacename": "Null status", "status": None},
            {"space_id": 5, "spacekey": "EMP", "spacename": "No content", "status": "CURRENT"},
            {"space_id": 6, "spacekey": "TWO", "spacename": "Twice", "status": "current"},
        ],
    )
    content = table(
        spark,
        "space_content",
        [{"content_id": i, "space_id": s, "content_type": "page", "creator": "x", "version": 1, "lastmoddate": ago(200)}
         for i, s in enumerate([1, 2, 3, 4, 6, 6])],
    )
    perms = table(
        spark,
        "space_permissions",
        [
            {"perm_id": 1, "space_id": 1, "perm_type": "SETSPACEPERMISSIONS", "perm_user_key": "k-ann"},
            {"perm_id": 2, "space_id": 1, "perm_type": "SETSPACEPERMISSIONS", "perm_user_key": "k-bo"},
            {"perm_id": 3, "space_id": 2, "perm_type": "SETSPACEPERMISSIONS", "perm_user_key": "k-bo"},
            {"perm_id": 4, "space_id": 3, "perm_type": "SETSPACEPERMISSIONS", "perm_user_key": "k-ann"},
            {"perm_id": 5, "space_id": 4, "perm_type": "SETSPACEPERMISSIONS", "perm_user_key": "k-ann"},
            {"perm_id": 6, "space_id": 5, "perm_type": "SETSPACEPERMISSIONS", "perm_user_key": "k-ann"},
            {"perm_id": 7, "space_id": 6, "perm_type": "SETSPACEPERMISSIONS", "perm_user_key": "k-cy"},
            {"perm_id": 8, "space_id": 6, "perm_type": "VIEWSPACE", "perm_user_key": "k-bo"},
            {"perm_id": 9, "space_id": 6, "perm_type": "SETSPACEPERMISSIONS", "perm_user_key": None, "perm_group": "g"},
        ],
    )
    mapping = table(
        spark,
        "user_mapping",
        [{"user_key": f"k-{n}", "username": n, "lower_username": n} for n in ("ann", "bo", "cy")],
    )
    accounts = table(
        spark,
        "accounts",
        [
            account(1, "ann", app="wiki", active="T"),
            account(2, "bo", app="wiki", active="F"),
            account(3, "cy", app="wiki", directory_id=1, active="T"),
            account(4, "cy", app="wiki", directory_id=2, active="T"),
        ],
    )
    return sp, content, perms, mapping, accounts


def test_stale_and_orphaned_spaces(spark):
    t = _space_tables(spark)
    stale = {r.spacekey: r.usernames for r in spaces.stale_spaces(*t, AS_OF, 180).collect()}
    orphaned = {r.spacekey: r.usernames for r in spaces.orphaned_spaces(*t, AS_OF, 180).collect()}
    fully = {r.spacekey for r in spaces.fully_orphaned_spaces(*t, AS_OF, 180).collect()}
    assert stale == {"MIX": ["ann"], "TWO": ["cy", "cy"]}
    assert orphaned == {"MIX": ["bo"], "OFF": ["bo"]}
    assert fully == {"OFF"}


def test_admin_roster_counts_group_grants(spark):
    sp, _, perms, mapping, accounts = _space_tables(spark)
    roster = {r.spacekey: r for r in spaces.space_admin_roster(sp, perms, mapping, accounts).collect()}
    assert roster["TWO"].group_grants == 1 and roster["TWO"].active_admins == ["cy", "cy"]
    assert roster["EMP"].active_admins == ["ann"] and roster["EMP"].unresolved == 0


def test_empty_inputs_keep_schema(spark):
    projects = projects_frame(spark, [])
    docs = table(spark, "issue_docs", [])
    df = lifecycle.stale_projects(projects, docs, AS_OF, 90)
    assert df.count() == 0
    assert df.columns == ["project_id", "pkey", "pname", "lead", "last_updated"]
