"""Run one housekeeping job over a folder of exports and write its result.

    python -m tidyhouse JOB --tables DIR --out PATH [--conf tidyhouse.as_of=2026-07-01T00:00:00]

The sink follows the job: candidate lists are written as JSON Lines (NULL
fields kept), the worklog report as CSV, planned actions and messages as the
``run_id`` partition of an actions or messages table (a repeated run replaces
its own partition), everything else as Parquet. A job that quarantines rows also
writes what is fit for use, beside PATH: accounts with readable flags, issue
documents that keep the rules, or the readings of service responses.

Tables that are kept between runs (current issues, license facts) lie in the folder
that ``--conf tidyhouse.state_dir=DIR`` names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from tidyhouse import jobs
from tidyhouse.plans import issues, license_facts, licenses, usage
from tidyhouse.session import build_session
from tidyhouse.settings import RunSettings
from tidyhouse.sources import sinks
from tidyhouse.sources.exports import Exports

JSON_LINES = {
    "stale_projects",
    "empty_projects",
    "stale_spaces",
    "orphaned_spaces",
    "fully_orphaned_spaces",
    "inactive_licensed_users",
}
CSV_REPORTS = {"worklog_report": ["key", "summary", "author", "timeSpent", "comment"]}
ACTION_TABLES = {
    "stale_project_archival_actions",
    "empty_project_archival_actions",
    "space_archival_actions",
    "orphan_space_archival_actions",
    "license_revocation_actions",
    "field_backfill_actions",
    "issue_clone_actions",
    "issue_clone_links",
    "stale_space_reminder_ladder",
    "housekeeping_action_log",
}
MESSAGE_TABLES = {
    "revocation_digest",
    "archival_digests",
    "license_count_notices",
    "expiry_chat_alerts",
    "expiry_email_alerts",
    "slash_license_replies",
    "housekeeping_message_outbox",
}


# Per quarantine job: the table of what passed, written to PATH-<name>.
PASSED_TABLES = {
    "account_validation": ("accounts", lambda x: licenses.clean_accounts(x.accounts)),
    "issue_export_validation": ("issue_docs", lambda x: issues.clean_issue_docs(x.issue_docs, x.tracker_projects)),
    "snapshot_validation": ("readings", lambda x: license_facts.readings(usage.readable_snapshots(x.snapshots))),
}


def write(name: str, df, out: str, run_id: str) -> None:
    if name in JSON_LINES:
        sinks.write_json_lines(df, out)
    elif name in CSV_REPORTS:
        sinks.write_report_csv(df, out, ["key", "line"], CSV_REPORTS[name])
    elif name in ACTION_TABLES or name in MESSAGE_TABLES:
        sinks.write_run_partition(df.withColumn("run_id", F.lit(run_id)) if "run_id" not in df.columns else df, out, run_id)
    else:
        df.write.mode("overwrite").parquet(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidyhouse", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet exports")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--master", default=None)
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster shuffle and file settings")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, cluster=args.cluster, **conf)
    job = getattr(jobs, args.job)
    df = job(spark, args.tables)
    write(args.job, df, args.out, RunSettings.from_conf(spark).run_id)
    if args.job in PASSED_TABLES:
        name, passed = PASSED_TABLES[args.job]
        passed(Exports(spark, args.tables)).write.mode("overwrite").parquet(f"{args.out.rstrip('/')}-{name}")


if __name__ == "__main__":
    main()
