"""Named jobs over a folder of exports: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the exports it needs with their declared schemas, takes its
parameters from ``RunSettings.from_conf(spark)`` and returns a lazy
DataFrame; nothing is collected to the driver. ``python -m tidyhouse`` runs a
job and writes its result with the job's sink.

A ``Site`` builds every intermediate result once. Jobs that combine several
others (the action log, the overview) therefore hand the very same
DataFrames to each branch, and Spark plans the shared scans and shuffles once
for the whole query instead of once per branch.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.plans import aftermath, archival, backlog, chat, housekeeping, issues, license_facts, licenses, lifecycle, receipts, spaces
from tidyhouse.plans import status_times, tickets, usage
from tidyhouse.session import fresh_path
from tidyhouse.settings import RunSettings
from tidyhouse.sources import typed
from tidyhouse.sources.exports import Exports
from tidyhouse.sources.kept import KeptTable
from tidyhouse.streaming import chat_replies, latest_usage


class Site:
    """The exports of one site and the run settings, with each intermediate built once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.tables_dir = tables_dir
        self.x = Exports(spark, tables_dir)
        self.s = RunSettings.from_conf(spark)

    @cached_property
    def state_dir(self) -> str:
        """Where this site's kept tables are."""
        return self.s.state_dir.rstrip("/") or fresh_path(self.spark, "state")

    # Projects and spaces.

    @cached_property
    def stale_projects(self) -> DataFrame:
        return lifecycle.stale_projects(self.x.tracker_projects, self.x.issue_docs, self.s.as_of, self.s.project_idle_days)

    @cached_property
    def empty_projects(self) -> DataFrame:
        x = self.x
        return lifecycle.empty_projects(x.tracker_projects, x.audit_log, x.issue_docs, self.s.as_of, self.s.project_idle_days)

    @cached_property
    def admins(self) -> DataFrame:
        return spaces.admin_accounts(self.x.space_permissions, self.x.user_mapping, self.x.accounts)

    @cached_property
    def idle_spaces(self) -> DataFrame:
        return spaces.idle_spaces(self.x.wiki_spaces, self.x.space_content, self.s.as_of, self.s.space_idle_days)

    @cached_property
    def stale_spaces(self) -> DataFrame:
        return spaces.spaces_with_admins(self.idle_spaces, self.admins, "T")

    @cached_property
    def orphaned_spaces(self) -> DataFrame:
        return spaces.spaces_with_admins(self.idle_spaces, self.admins, "F")

    @cached_property
    def fully_orphaned_spaces(self) -> DataFrame:
        return spaces.without_active_admin(self.orphaned_spaces, self.admins)

    # Archive tickets and planners.

    @cached_property
    def planner_tickets(self) -> DataFrame:
        return tickets.planner_tickets(self.x.issue_docs)

    @cached_property
    def stale_project_actions(self) -> DataFrame:
        return archival.project_archival_actions(self.stale_projects, self.planner_tickets, self.s)

    @cached_property
    def empty_project_actions(self) -> DataFrame:
        return archival.project_archival_actions(self.empty_projects, self.planner_tickets, self.s)

    @cached_property
    def space_actions(self) -> DataFrame:
        return archival.space_archival_actions(self.stale_spaces, self.planner_tickets, self.s)

    @cached_property
    def orphan_actions(self) -> DataFrame:
        return archival.orphan_space_archival_actions(self.orphaned_spaces, self.planner_tickets, self.s)

    @cached_property
    def applied_actions(self) -> DataFrame:
        return receipts.applied_actions(self.x.receipts, self.x.issue_docs)

    # Licenses.

    @cached_property
    def inactive_licensed_users(self) -> DataFrame:
        x, s = self.x, self.s
        return licenses.inactive_licensed_users(
            x.accounts, x.memberships, x.user_groups, s.as_of, s.directory_id, s.login_idle_days, s.license_prefix
        )

    @cached_property
    def revocations(self) -> DataFrame:
        return licenses.license_revocation_actions(self.inactive_licensed_users, self.s.max_groups)

    @cached_property
    def revocation_digest(self) -> DataFrame:
        s = self.s
        return licenses.revocation_digest(self.revocations, self.inactive_licensed_users, s.revocation_heading, s.digest_max_lines)

    # Issues.

    @cached_property
    def backfill(self) -> DataFrame:
        s = self.s
        return issues.field_backfill_actions(
            self.x.issue_docs, s.backfill_target_field, s.backfill_field, s.backfill_from_value, s.backfill_value
        )

    # Seats and expiry.

    @cached_property
    def timed_values(self) -> DataFrame:
        return license_facts.values_from_responses(self.x.snapshots)

    @cached_property
    def license_usage(self) -> DataFrame:
        return usage.license_usage(self.x.snapshots)

    @cached_property
    def usage_summary(self) -> DataFrame:
        return usage.usage_summary(self.license_usage, self.s.as_of)

    @cached_property
    def expiry_days(self) -> DataFrame:
        return usage.license_expiry_days(self.x.snapshots)

    @cached_property
    def expiry_summary(self) -> DataFrame:
        return usage.license_expiry_summary(self.expiry_days, self.s.as_of)

    @cached_property
    def expiry_chat_alerts(self) -> DataFrame:
        s = self.s
        return usage.expiry_chat_alerts(self.expiry_summary, s.chat_expiry_template, s.milestones, s.alert_within)

    @cached_property
    def expiry_email_alerts(self) -> DataFrame:
        s = self.s
        return usage.expiry_email_alerts(
            self.expiry_summary, s.email_expiry_template, s.email_subject, s.email_recipients, s.milestones, s.alert_within
        )


# Project lifecycle.


def stale_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).stale_projects


def empty_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).empty_projects


def project_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Site(spark, tables_dir).x
    return lifecycle.project_last_activity(x.tracker_projects, x.issue_docs)


def project_creation_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Site(spark, tables_dir).x
    return lifecycle.project_creation_records(x.tracker_projects, x.audit_log)


def most_idle_projects_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return lifecycle.most_idle_projects(site.stale_projects, site.s.top_k)


def idle_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    x = site.x
    return lifecycle.idle_age_histogram(x.tracker_projects, x.issue_docs, x.wiki_spaces, x.space_content, site.s.as_of)


def leaderless_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Site(spark, tables_dir).x
    return lifecycle.leaderless_projects(x.tracker_projects, x.accounts)


def project_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Site(spark, tables_dir).x
    creations = lifecycle.project_creation_records(x.tracker_projects, x.audit_log)
    matches = tickets.archive_ticket_matches(x.tracker_projects, x.wiki_spaces, x.issue_docs)
    return housekeeping.project_lifecycle(x.tracker_projects, creations, x.issue_docs, matches)


# Wiki spaces.


def stale_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).stale_spaces


def orphaned_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).orphaned_spaces


def fully_orphaned_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).fully_orphaned_spaces


def space_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Site(spark, tables_dir).x
    return spaces.space_last_activity(x.wiki_spaces, x.space_content)


def space_admin_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Site(spark, tables_dir).x
    return spaces.space_admin_roster(x.wiki_spaces, x.space_permissions, x.user_mapping, x.accounts)


# Archive tickets.


def archive_ticket_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Site(spark, tables_dir).x
    return tickets.archive_ticket_matches(x.tracker_projects, x.wiki_spaces, x.issue_docs)


def archive_ticket_token_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Site(spark, tables_dir).x
    return tickets.archive_ticket_token_matches(x.tracker_projects, x.wiki_spaces, x.issue_docs)


def reminder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return tickets.reminder_counts(site.x.tracker_projects, site.planner_tickets, site.s.reminder_text, site.s.close_transition)


def closable_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return tickets.closable_tickets(site.x.issue_docs, site.s.close_transition)


def reminder_load_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.reminder_load_per_user(Site(spark, tables_dir).x.issue_docs)


def obsolete_archive_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    projects = site.stale_projects.select("pname").unionByName(site.empty_projects.select("pname"))
    space_names = site.stale_spaces.select("spacename").unionByName(site.orphaned_spaces.select("spacename"))
    wanted = projects.select(F.concat("pname", F.lit(tickets.PROJECT_SUFFIX)).alias("wanted_summary")).unionByName(
        space_names.select(F.concat("spacename", F.lit(tickets.SPACE_SUFFIX)).alias("wanted_summary"))
    )
    return tickets.obsolete_archive_tickets(site.x.issue_docs, wanted)


def archive_ticket_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return tickets.archive_ticket_ages(site.x.issue_docs, site.s.as_of)


# Archival planners.


def stale_project_archival_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).stale_project_actions


def empty_project_archival_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).empty_project_actions


def space_archival_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).space_actions


def orphan_space_archival_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).orphan_actions


# Licenses and directory accounts.


def inactive_licensed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).inactive_licensed_users


def license_revocation_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).revocations


def revocation_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).revocation_digest


def last_login_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return licenses.last_login_per_account(site.x.accounts, site.s.as_of)


def user_license_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    x = site.x
    return licenses.user_license_groups(x.accounts, x.memberships, x.user_groups, site.s.license_prefix)


def seat_counts_from_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    x = site.x
    return licenses.seat_counts_from_accounts(x.accounts, x.memberships, x.user_groups, site.s.license_prefix)


def seat_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    x, s = site.x, site.s
    return licenses.seat_utilization(x.accounts, x.memberships, x.user_groups, s.as_of, s.login_idle_days, s.license_prefix)


def seats_after_revocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    x, s = site.x, site.s
    return licenses.seats_after_revocation(
        x.accounts, x.memberships, x.user_groups, s.as_of, s.login_idle_days, s.license_prefix
    )


def departed_user_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    x = site.x
    return licenses.departed_user_holdings(
        x.accounts, x.tracker_projects, x.wiki_spaces, x.space_permissions, x.user_mapping, x.memberships,
        site.s.license_prefix,
    )


def duplicate_directory_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.duplicate_directory_accounts(Site(spark, tables_dir).x.accounts)


def account_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.account_problems(Site(spark, tables_dir).x.accounts)


# Issue documents.


def field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.field_changes(Site(spark, tables_dir).x.issue_docs)


def changed_from_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return issues.changed_from_matches(site.x.issue_docs, site.s.backfill_field, site.s.backfill_from_value)


def field_backfill_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).backfill


def issue_clone_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return issues.issue_clone_actions(site.x.issue_docs, site.s.clone_project_key, site.s.clone_copy_field)


def worklog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return issues.worklog_report(site.x.issue_docs, site.s.report_project, site.s.report_sprints)


def worklog_time_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    s = site.s
    return issues.worklog_time_per_author(site.x.issue_docs, s.report_project, s.report_sprints, s.hours_per_day, s.days_per_week)


def issue_field_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return issues.issue_field_as_of(site.x.issue_docs, site.s.field_as_of_field, site.s.field_as_of_at)


def issue_time_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return status_times.issue_time_in_status(site.x.issue_docs, site.s.as_of)


def issue_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept table of current issues, with this folder's export merged into it."""
    site = Site(spark, tables_dir)
    table = KeptTable(spark, f"{site.state_dir}/current-issues", issues.CURRENT_ISSUES)
    return table.replace(issues.merge_current_issues(table.read(), site.x.issue_docs)).drop("export_times")


def issue_export_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Site(spark, tables_dir).x
    return issues.issue_export_problems(x.issue_docs, x.tracker_projects)


# Seat counts and license expiry.


def license_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).license_usage


def usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).usage_summary


def license_count_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.license_count_notices(Site(spark, tables_dir).usage_summary)


def license_expiry_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).expiry_days


def license_expiry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).expiry_summary


def expiry_chat_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).expiry_chat_alerts


def expiry_email_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).expiry_email_alerts


def expiry_alert_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    s = site.s
    return usage.expiry_alert_calendar(site.expiry_summary, s.as_of, s.milestones, s.alert_within)


def snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.snapshot_problems(Site(spark, tables_dir).x.snapshots)


def seat_history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.seat_history_daily(Site(spark, tables_dir).license_usage)


def seat_growth_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.seat_growth_monthly(Site(spark, tables_dir).license_usage)


def seat_limit_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    history = usage.seat_history_daily(site.license_usage)
    return usage.seat_limit_forecast(history, site.x.snapshots, site.s.as_of, site.s.forecast_window_days)


def license_fact_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept history of seat counts and expiry dates, with this folder's responses landed."""
    site = Site(spark, tables_dir)
    return license_facts.LicenseFacts(spark, f"{site.state_dir}/license-facts").land(site.x.snapshots, site.s.run_id)


def latest_usage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-usage table kept by the streaming job over landed service responses."""
    Site(spark, tables_dir)
    base = fresh_path(spark, "latest-usage")
    return latest_usage.run_latest_usage(spark, tables_dir, "snapshots.parquet", f"{base}/table", f"{base}/checkpoint")


# Chat bot.


def chat_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.chat_event_dedup(Site(spark, tables_dir).x.chat_events)


def direct_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return chat.direct_mentions(site.x.chat_events, site.s.bot_id)


def routed_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return chat.routed_commands(chat.direct_mentions(site.x.chat_events, site.s.bot_id), site.s.routes)


def chat_command_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies produced by the streaming job over the landed event log (run until caught up)."""
    site = Site(spark, tables_dir)
    base = fresh_path(spark, "chat-replies")
    facts = license_facts.LicenseFacts(spark, f"{site.state_dir}/license-facts")
    facts.land(site.x.snapshots, site.s.run_id)
    return chat_replies.run_chat_replies(
        spark,
        tables_dir,
        "chat_events.parquet",
        facts.periods,
        f"{base}/messages",
        f"{base}/checkpoint",
        site.s,
    )


def chat_command_replies_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies to the whole landed event log in one batch run."""
    site = Site(spark, tables_dir)
    return chat.chat_command_replies(site.x.chat_events, site.timed_values, site.s)


def chat_command_replies_first_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return chat.chat_command_replies_first_per_poll(site.x.chat_events, site.timed_values, site.s)


def slash_license_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return chat.slash_license_replies(site.x.chat_events, site.timed_values, site.s)


def chat_command_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    replies = chat.chat_command_replies(site.x.chat_events, site.timed_values, site.s, keep=("event_ts",))
    return chat.chat_command_volume(replies)


def late_chat_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return chat.late_chat_events(site.x.chat_events, site.s.late_threshold_seconds)


def ignored_bot_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return chat.ignored_bot_mentions(site.x.chat_events, site.s.bot_id)


# Answers to applied actions.


def stale_space_reminder_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return archival.space_reminder_ladder(site.stale_spaces, site.planner_tickets, site.s)


def unfinished_archivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = Site(spark, tables_dir).x
    return tickets.unfinished_archivals(x.tracker_projects, x.wiki_spaces, x.issue_docs, x.space_content)


def archived_still_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    x, s = site.x, site.s
    return aftermath.archived_still_in_use(
        x.tracker_projects, x.issue_docs, x.wiki_spaces, x.space_content, s.as_of, s.project_idle_days, s.space_idle_days
    )


def archival_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    x = site.x
    return aftermath.archival_run_outcomes(site.applied_actions, x.tracker_projects, x.issue_docs, x.wiki_spaces, x.space_content)


def answered_archive_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    ladder = archival.space_reminder_ladder(site.stale_spaces, site.planner_tickets, site.s)
    step = lambda df, kind: df.select(F.lit(kind).alias("kind"), "target", "ticket_key", "action")
    planned = step(site.stale_project_actions.unionByName(site.empty_project_actions), "project").unionByName(step(ladder, "space"))
    return aftermath.answered_archive_tickets(
        site.x.tracker_projects, site.x.wiki_spaces, site.planner_tickets, planned, site.s.reminder_account, site.s.reminder_text
    )


def archival_backlog_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    x, s = site.x, site.s
    due = backlog.due_projects(x.tracker_projects, x.audit_log, x.issue_docs, s)
    return backlog.archival_backlog(due, site.planner_tickets, s, s.forecast_runs)


def orphan_space_successors(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return spaces.space_successors(site.fully_orphaned_spaces, site.x.space_content, site.x.accounts)


def archival_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue that each applied create action created."""
    return Site(spark, tables_dir).applied_actions


def archival_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return archival.archival_digests(site.applied_actions, site.x.issue_docs, site.s)


def issue_clone_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return issues.issue_clone_links(site.applied_actions, site.x.issue_docs)


# A whole housekeeping run.


def housekeeping_action_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planner of one run, for one cutoff, in one action table."""
    site = Site(spark, tables_dir)
    return housekeeping.action_log(
        site.s.run_id,
        site.stale_project_actions,
        site.empty_project_actions,
        site.space_actions,
        site.orphan_actions,
        site.revocations,
        site.backfill,
    )


def housekeeping_message_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat and email message of one run in one outbox table."""
    site = Site(spark, tables_dir)
    return housekeeping.message_outbox(
        site.s.run_id,
        site.revocation_digest,
        usage.license_count_notices(site.usage_summary),
        site.expiry_chat_alerts,
        site.expiry_email_alerts,
    )


def housekeeping_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    counted = {
        "stale_projects": site.stale_projects,
        "empty_projects": site.empty_projects,
        "stale_spaces": site.stale_spaces,
        "orphaned_spaces": site.orphaned_spaces,
        "fully_orphaned_spaces": site.fully_orphaned_spaces,
        "inactive_licensed_users": site.inactive_licensed_users,
        "revocations": site.revocations,
        "expiry_alerts": site.expiry_chat_alerts,
    }
    planned = [site.stale_project_actions, site.empty_project_actions, site.space_actions, site.orphan_actions]
    return housekeeping.overview(counted, planned, site.s.reminder_text)


def person_pending_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    site = Site(spark, tables_dir)
    return housekeeping.person_pending_items(site.stale_projects, site.empty_projects, site.stale_spaces, site.revocations)


def typed_exports_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed copies of every export to a fresh folder below the shared checkpoint folder."""
    Site(spark, tables_dir)
    return typed.load_typed_exports(spark, tables_dir, fresh_path(spark, "typed-exports"))
