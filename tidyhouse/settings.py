"""Run settings shared by every housekeeping job.

Time enters a job only through ``as_of``; thresholds, names, URLs and message
texts are plain fields so that a site can change them without touching code.
``RunSettings.from_conf`` lets a cluster job override any field through Spark
configuration keys of the form ``tidyhouse.<field>``.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from dataclasses import dataclass, field

from tidyhouse.vocabulary import CHAT_ROUTES

UTC = dt.timezone.utc



@dataclass(frozen=True)
class RunSettings:
    """Parameters of one housekeeping run.

    The defaults describe the example site of the sample exports
    (cutoff, directory, bot id, URLs); a real site overrides them.
    """

    as_of: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=UTC)
    run_id: str = "r1"
    # Folder of the tables that are kept between runs; a new one below spark.checkpoint.dir if empty.
    state_dir: str = ""

    # Age rules.
    project_idle_days: int = 90
    space_idle_days: int = 180
    login_idle_days: int = 60

    # Tracker.
    browse_url: str = "https://tracker.invalid/browse/"
    archive_scheme: str = "10202"
    close_transition: str = "Close Issue"
    close_transition_id: str = "2"
    max_reminders: int = 3
    forecast_runs: int = 8
    reminder_text: str = "Please, provide an update"
    # The account that posts the reminders.
    reminder_account: str = "svc.housekeeper"
    closing_text: str = (
        "Due to the fact that no comments were received, the project will be archived "
        "and the task will be closed."
    )
    space_closing_text: str = (
        "Due to the fact that no comments were received, the space will be archived and the task will be closed."
    )
    project_ticket_detail: str = "Please, approve project archive"
    space_ticket_detail: str = "Please, approve space archive"
    ticket_url_template: str = "https://tracker.invalid/browse/{key}"

    # Wiki.
    wiki_url: str = "https://wiki.invalid/display"
    orphan_assignee: str = "svc.housekeeper"

    # Code host directory and license groups.
    directory_id: int = 32769
    license_prefix: str = "stash-"
    max_groups: int | None = None
    digest_max_lines: int = 50
    revocation_heading: str = "Code host user(s) removed due to inactivity for 60 days:"

    # Issue documents.
    backfill_target_field: str = "customfield_20042"
    backfill_field: str = "priority"
    backfill_from_value: str = "High"
    backfill_value: str = "High"
    clone_project_key: str = "OPS"
    clone_copy_field: str = "customfield_20011"
    report_project: str = "OPS"
    report_sprints: tuple[int, ...] = (9001,)
    hours_per_day: int = 8
    days_per_week: int = 5
    field_as_of_field: str = "priority"
    field_as_of_at: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=UTC)
    top_k: int = 25

    # Licenses and alerts.
    milestones: tuple[int, ...] = (180, 90, 60)
    alert_within: int = 30
    forecast_window_days: int = 365
    chat_expiry_template: str = "Licenses will expire in: {n} days"
    email_expiry_template: str = "Licenses will be expired in: {n} days"
    email_subject: str = "License expiration"
    email_recipients: tuple[str, ...] = ("it-admins@corp.invalid", "ops@corp.invalid")

    # Chat.
    bot_id: str = "UHKBOT001"
    late_threshold_seconds: int = 60
    slash_ack: str = "Please, wait a bit, working on your request"
    asof_bucket_seconds: int = 3600
    reply_period: str = "yyyy-MM"
    routes: tuple[tuple[str, str], ...] = field(default=CHAT_ROUTES)

    @property
    def as_of_literal(self) -> str:
        """``as_of`` as a UTC timestamp literal understood by Spark SQL and DuckDB."""
        return self.as_of.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")

    def replace(self, **changes) -> "RunSettings":
        return dataclasses.replace(self, **changes)

    @classmethod
    def from_conf(cls, spark, base: "RunSettings | None" = None) -> "RunSettings":
        """Overlay ``tidyhouse.<field>`` Spark configuration values on ``base``."""
        base = base or cls()
        conf = {k: v for k, v in spark.conf.getAll.items() if k.startswith("tidyhouse.")}
        changes = {}
        for f in dataclasses.fields(cls):
            raw = conf.get(f"tidyhouse.{f.name}")
            if raw is None:
                continue
            current = getattr(base, f.name)
            if isinstance(current, dt.datetime):
                value = dt.datetime.fromisoformat(raw)
                value = value if value.tzinfo else value.replace(tzinfo=UTC)
            elif isinstance(current, bool):
                value = raw.lower() in ("1", "true", "yes")
            elif isinstance(current, int) or f.name == "max_groups":
                value = None if raw.lower() in ("", "none") else int(raw)
            elif isinstance(current, tuple):
                value = tuple(tuple(v) if isinstance(v, list) else v for v in json.loads(raw))
            else:
                value = raw
            changes[f.name] = value
        return dataclasses.replace(base, **changes)
