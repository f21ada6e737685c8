"""The command line writes each job with its sink."""

import glob
import os
import tempfile

from tidyhouse.__main__ import main


def test_cli_sinks(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    main(["stale_projects", "--tables", sf0001, "--out", os.path.join(out, "stale")])
    assert glob.glob(os.path.join(out, "stale", "*.json"))
    main(["worklog_report", "--tables", sf0001, "--out", os.path.join(out, "report")])
    (first, *_) = sorted(glob.glob(os.path.join(out, "report", "*.csv")))
    assert open(first, encoding="utf-8").readline().strip() == "key,summary,author,timeSpent,comment"
    main(["housekeeping_action_log", "--tables", sf0001, "--out", os.path.join(out, "actions")])
    assert os.path.isdir(os.path.join(out, "actions", "run_id=r1"))


def test_quarantine_jobs_write_what_passed(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    for job, table, key in [
        ("account_validation", "accounts", ["user_id"]),
        ("issue_export_validation", "issue_docs", ["issue_id", "exported_at"]),
        ("snapshot_validation", "readings", ["snapshot_id"]),
    ]:
        path = os.path.join(out, job)
        main([job, "--tables", sf0001, "--out", path])
        bad, good = spark.read.parquet(path), spark.read.parquet(f"{path}-{table}")
        rows = good.count()
        assert rows and bad.count() and bad.join(good, key).count() == 0
        main([job, "--tables", sf0001, "--out", path])
        assert spark.read.parquet(f"{path}-{table}").count() == rows


def test_kept_tables_do_not_grow_when_a_run_repeats(spark, sf0001):
    state, out = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="cli-")
    counts = set()
    try:
        for _ in range(2):
            main(["issue_current_state", "--tables", sf0001, "--out", os.path.join(out, "issues"), "--conf", f"tidyhouse.state_dir={state}"])
            counts.add(spark.read.parquet(os.path.join(out, "issues")).count())
    finally:
        spark.conf.unset("tidyhouse.state_dir")
    issues = spark.read.parquet(os.path.join(sf0001, "issue_docs.parquet")).select("issue_id").distinct().count()
    assert counts == {issues} and os.path.isdir(os.path.join(state, "current-issues"))
