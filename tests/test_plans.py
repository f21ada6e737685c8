"""Every batch job plans without Python UDFs, Cartesian products or nested-loop joins."""

import inspect

import pytest

from tidyhouse import jobs

SIDE_EFFECTS = {"chat_command_replies", "latest_usage_stream", "typed_exports_load"}
JOBS = sorted(
    name
    for name, f in vars(jobs).items()
    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not name.startswith("_")
    and name not in SIDE_EFFECTS
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_only_and_join_keyed(name, spark, sf0001, capsys):
    getattr(jobs, name)(spark, sf0001).explain("extended")
    plan = capsys.readouterr().out
    for word in FORBIDDEN:
        assert word not in plan, word


def test_scans_prune_columns(spark, sf0001, capsys):
    jobs.stale_projects(spark, sf0001).explain("formatted")
    plan = capsys.readouterr().out
    issue_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "updated" in line]
    assert issue_scan and all("histories" not in line and "worklogs" not in line for line in issue_scan)


# Wide nested columns each job must not read from the issue documents.
PRUNED = {
    "stale_projects": ("histories", "worklogs", "comments", "custom_fields"),
    "empty_projects": ("histories", "worklogs", "comments", "sprint_ids"),
    "issue_current_state": ("histories", "worklogs", "comments", "transitions"),
    "closable_tickets": ("histories", "worklogs", "comments"),
    "field_changes": ("worklogs", "comments", "transitions"),
    "worklog_report": ("histories", "comments", "transitions"),
    "archive_ticket_matches": ("histories", "worklogs", "comments"),
}


@pytest.mark.parametrize("name", sorted(PRUNED))
def test_issue_scans_read_only_needed_columns(name, spark, sf0001, capsys):
    getattr(jobs, name)(spark, sf0001).explain("formatted")
    plan = capsys.readouterr().out
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for line in schemas:
        for column in PRUNED[name]:
            assert f"{column}:" not in line, (name, column)
