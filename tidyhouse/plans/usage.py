"""Seat counts and license expiry read from archived service responses.

Each snapshot row holds one response body. Bodies are parsed with JVM-side
JSON and regular-expression functions; a body that cannot be read gives NULL,
never an error, so one malformed capture cannot abort the job. "Latest value"
questions are per-key ``max_by`` aggregates, which Spark combines map-side
before the shuffle, so a busy instance costs no more than a quiet one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyhouse.functions.parse import attribute, day_month_year, first_tag, json_body, month_day_short_year, whole_number
from tidyhouse.vocabulary import SEAT_TEXTS

SEAT_KINDS = ("codehost_users", "tracker_roles", "wiki_users")
EXPIRY_KINDS = ("codehost_license", "tracker_license")
KNOWN_KINDS = SEAT_KINDS + EXPIRY_KINDS

# Product of each seat column of the usage summary.
SUMMARY_PRODUCTS = (
    ("codehost_seats", "codehost"),
    ("tracker_software_seats", "tracker-software"),
    ("tracker_desk_seats", "tracker-desk"),
    ("wiki_seats", "wiki"),
)

NOTICE_TEXTS = SEAT_TEXTS

_ROLE = "struct<key: string, userCount: bigint>"


def _ok() -> Column:
    return F.col("http_status") == 200


def _codehost_size() -> Column:
    return json_body(F.col("body"), "struct<size: bigint>")["size"]


def _wiki_total() -> Column:
    return whole_number(attribute(first_tag(F.col("body"), "p"), "data-totalsize"))


def _roles() -> Column:
    return json_body(F.col("body"), f"array<{_ROLE}>")


def license_usage(snapshots: DataFrame) -> DataFrame:
    """Seats in use per snapshot and product; NULL seats where the response cannot be read."""
    s = snapshots.where(F.col("kind").isin(*SEAT_KINDS))
    roles = _roles()
    # A roles body that is not an array of objects still gives one row, with no product.
    elements = F.when(roles.isNull(), F.array(F.lit(None).cast(_ROLE))).otherwise(roles)
    single = F.array(
        F.struct(
            F.when(F.col("kind") == "codehost_users", F.lit("codehost")).otherwise(F.lit("wiki")).alias("product"),
            F.when(F.col("kind") == "codehost_users", _codehost_size()).otherwise(_wiki_total()).alias("seats"),
        )
    )
    per_role = F.transform(
        elements,
        lambda r, i: F.struct(
            F.when(roles.isNull(), F.lit(None).cast("string"))
            .otherwise(F.coalesce(r["key"], F.concat(F.lit("role_"), i.cast("string"))))
            .alias("product"),
            r["userCount"].alias("seats"),
        ),
    )
    rows = F.when(F.col("kind") == "tracker_roles", per_role).otherwise(single)
    out = s.select("snapshot_id", "instance", "captured_at", "http_status", F.explode(rows).alias("r"))
    return out.select(
        "snapshot_id",
        "instance",
        "captured_at",
        F.col("r.product").alias("product"),
        F.when(_ok(), F.col("r.seats")).alias("seats"),
    )


def _latest(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: ``value`` of the row with the greatest ``captured_at`` (ties: greatest ``snapshot_id``)."""
    pick = F.max_by(F.struct(value, "captured_at"), F.struct("captured_at", "snapshot_id"))
    return df.groupBy(*keys).agg(pick.alias("_v")).select(*keys, F.col(f"_v.{value}").alias(value), "_v.captured_at")


def usage_summary(usage: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest known seats of each product per instance as of ``as_of``, one record per instance."""
    products = [p for _, p in SUMMARY_PRODUCTS]
    valid = usage.where(
        F.col("seats").isNotNull() & (F.col("captured_at") <= F.lit(as_of)) & F.col("product").isin(*products)
    )
    latest = _latest(valid, ["instance", "product"], "seats")
    return latest.groupBy("instance").agg(
        *[F.max(F.when(F.col("product") == p, F.col("seats"))).alias(c) for c, p in SUMMARY_PRODUCTS]
    )


def license_count_notices(summary: DataFrame) -> DataFrame:
    """One chat notice per instance and product with a known seat count."""
    columns = dict((p, c) for c, p in SUMMARY_PRODUCTS)
    notices = F.array(
        *[
            F.struct(F.lit(p).alias("product"), F.col(columns[p]).alias("n"), F.lit(text).alias("text"))
            for p, text in NOTICE_TEXTS
        ]
    )
    rows = summary.select("instance", F.explode(notices).alias("x")).where(F.col("x.n").isNotNull())
    return rows.select(
        "instance",
        F.col("x.product").alias("product"),
        F.lit("chat").alias("transport"),
        F.concat(F.col("x.text"), F.col("x.n").cast("string")).alias("text"),
    )


def _expiry_text() -> Column:
    title = attribute(first_tag(F.col("body"), "time"), "title")
    json_date = json_body(F.col("body"), "struct<expiryDateString: string>")["expiryDateString"]
    return F.when(F.col("kind") == "codehost_license", title).otherwise(json_date)


def _expiry_date(text: Column) -> Column:
    return F.when(F.col("kind") == "codehost_license", day_month_year(text)).otherwise(month_day_short_year(text))


def license_expiry_days(snapshots: DataFrame) -> DataFrame:
    """Expiry date and days left at capture time of every license response."""
    s = snapshots.where(F.col("kind").isin(*EXPIRY_KINDS))
    expiry = F.when(_ok(), _expiry_date(_expiry_text()))
    out = s.select("snapshot_id", "instance", "captured_at", "kind", expiry.alias("expiry"))
    return out.withColumn("days_left", F.datediff("expiry", F.to_date("captured_at")))


def license_expiry_summary(expiry_days: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest known expiry of the code-host and tracker licenses per instance, and days left at ``as_of``."""
    valid = expiry_days.where(F.col("expiry").isNotNull() & (F.col("captured_at") <= F.lit(as_of)))
    latest = _latest(valid, ["instance", "kind"], "expiry")
    per = latest.groupBy("instance").agg(
        F.max(F.when(F.col("kind") == "codehost_license", F.col("expiry"))).alias("codehost_expiry"),
        F.max(F.when(F.col("kind") == "tracker_license", F.col("expiry"))).alias("tracker_expiry"),
    )
    today = F.to_date(F.lit(as_of))
    return per.select(
        "instance",
        "codehost_expiry",
        "tracker_expiry",
        F.datediff("codehost_expiry", today).alias("codehost_days"),
        F.datediff("tracker_expiry", today).alias("tracker_days"),
    )


def due_for_alert(days: Column, milestones: tuple[int, ...], within: int) -> Column:
    """Days left equal to a milestone, or at most ``within`` (expired included)."""
    return days.isNotNull() & (days.isin(*milestones) | (days <= within))


def _fill(template: str, n: Column) -> Column:
    head, _, tail = template.partition("{n}")
    return F.concat(F.lit(head), n.cast("string"), F.lit(tail))


def expiry_chat_alerts(summary: DataFrame, template: str, milestones=(180, 90, 60), within: int = 30) -> DataFrame:
    due = summary.where(due_for_alert(F.col("tracker_days"), milestones, within))
    return due.select(
        "instance",
        F.col("tracker_days").alias("days_left"),
        F.lit("chat").alias("transport"),
        _fill(template, F.col("tracker_days")).alias("text"),
    )


def expiry_email_alerts(
    summary: DataFrame, template: str, subject: str, recipients: tuple[str, ...], milestones=(180, 90, 60), within: int = 30
) -> DataFrame:
    due = summary.where(due_for_alert(F.col("tracker_days"), milestones, within))
    return due.select(
        "instance",
        F.col("tracker_days").alias("days_left"),
        F.lit("email").alias("transport"),
        F.lit("; ".join(recipients)).alias("recipient"),
        F.lit(subject).alias("subject"),
        _fill(template, F.col("tracker_days")).alias("text"),
    )


def _snapshot_problem() -> Column:
    """Why a response can't be relied on, or NULL."""
    kind = F.col("kind")
    roles = _roles()
    roles_ok = roles.isNotNull() & F.forall(roles, lambda r: r["userCount"].isNotNull())
    text = _expiry_text()
    readable = (
        F.when(kind == "codehost_users", _codehost_size().isNotNull())
        .when(kind == "wiki_users", _wiki_total().isNotNull())
        .when(kind == "tracker_roles", roles_ok)
        .otherwise(text.isNotNull())
    )
    dated = _expiry_date(text).isNotNull()
    return (
        F.when(~kind.isin(*KNOWN_KINDS), "unknown_kind")
        .when(F.col("http_status") != 200, "http_error")
        .when(~F.coalesce(readable, F.lit(False)), "unparseable")
        .when(kind.isin(*EXPIRY_KINDS) & ~dated, "bad_date")
    )


def snapshot_problems(snapshots: DataFrame) -> DataFrame:
    """Quarantine rows: snapshots that yield no seat count or expiry date, with the reason."""
    out = snapshots.select("snapshot_id", "instance", "kind", _snapshot_problem().alias("problem"))
    return out.where(F.col("problem").isNotNull())


def readable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots without any problem, unchanged."""
    return snapshots.where(_snapshot_problem().isNull())


def seat_history_daily(usage: DataFrame) -> DataFrame:
    """Seats per instance, product and UTC day: the day's last capture, and how many captures there were."""
    valid = usage.where(F.col("seats").isNotNull() & F.col("product").isNotNull()).withColumn(
        "day", F.to_date("captured_at")
    )
    pick = F.max_by("seats", F.struct("captured_at", "snapshot_id"))
    return valid.groupBy("instance", "product", "day").agg(
        pick.alias("seats"), F.count(F.lit(1)).alias("captures")
    )


def seat_growth_monthly(usage_rows: DataFrame) -> DataFrame:
    """Month-end seat count per instance and product, with the change from the month before.

    The per-month value is the last valid capture of the month (ties: greatest
    snapshot id). The month-over-month window runs per instance and product
    over at most one row per month, so its size is bounded by the time span.
    """
    valid = usage_rows.where(F.col("seats").isNotNull() & F.col("product").isNotNull())
    monthly = valid.groupBy(
        "instance", "product", F.trunc(F.to_date("captured_at"), "month").alias("month")
    ).agg(F.max_by("seats", F.struct("captured_at", "snapshot_id")).alias("seats"))
    before = Window.partitionBy("instance", "product").orderBy("month")
    # A month without captures leaves the next one without a comparison.
    adjacent = F.lag("month").over(before) == F.add_months("month", -1)
    prev = F.when(adjacent, F.lag("seats").over(before))
    return monthly.withColumn("previous_seats", prev).withColumn("change", F.col("seats") - F.col("previous_seats"))


def expiry_alert_calendar(summary: DataFrame, as_of: dt.datetime, milestones=(180, 90, 60), within: int = 30) -> DataFrame:
    """Upcoming dates on which each instance's tracker-license alert will fire.

    From the expiry known at ``as_of``: one row per milestone still ahead
    (``kind`` 'milestone') and one for the day the daily alerts start
    (``kind`` 'daily_from', ``within`` days before expiry). Dates on or
    before the UTC date of ``as_of`` are left out; where the daily alerts have
    already started, they go on from the next day.
    """
    today = F.to_date(F.lit(as_of))
    marks = F.array(
        *[F.struct(F.lit("milestone").alias("kind"), F.lit(m).alias("days_left")) for m in milestones],
        F.struct(F.lit("daily_from").alias("kind"), F.lit(within).alias("days_left")),
    )
    rows = summary.where(F.col("tracker_expiry").isNotNull()).select(
        "instance", "tracker_expiry", F.explode(marks).alias("m")
    )
    planned = F.date_sub("tracker_expiry", F.col("m.days_left"))
    next_day = F.when(F.col("m.kind") == "daily_from", F.greatest(planned, F.date_add(today, 1))).otherwise(planned)
    dated = rows.withColumn("alert_date", next_day)
    return dated.where(F.col("alert_date") > today).select(
        "instance",
        "alert_date",
        F.col("m.kind").alias("kind"),
        F.datediff("tracker_expiry", "alert_date").alias("days_left"),
    )


def seat_limit_forecast(history: DataFrame, snapshots: DataFrame, as_of: dt.datetime, window: int = 365) -> DataFrame:
    """When each instance's seats in use will reach what its tracker license allows.

    ``history`` comes from ``seat_history_daily``. A straight line is fitted to the tracker's
    daily seats of the last ``window`` days, by least squares; ``seats_now`` is its value on
    the day of ``as_of`` and ``per_day`` its slope. ``days_left`` is 0 once the limit is
    reached, and NULL while seats don't grow or no limit is known.
    """
    today = F.to_date(F.lit(as_of))
    day = F.datediff("day", today)
    points = history.where((F.col("product") == "tracker-software") & day.between(-window, -1))
    lines = (
        points.groupBy("instance")
        .agg(F.count(F.lit(1)).alias("n"), F.regr_intercept("seats", day).alias("seats_now"), F.regr_slope("seats", day).alias("per_day"))
        .where(F.col("n") >= 2)
    )
    allowed = json_body(F.col("body"), "struct<maximumNumberOfUsers: bigint>")["maximumNumberOfUsers"]
    licensed = snapshots.where((F.col("kind") == "tracker_license") & _ok() & (F.to_date("captured_at") < today))
    limits = _latest(licensed.withColumn("seat_limit", allowed).where(F.col("seat_limit").isNotNull()), ["instance"], "seat_limit")
    days_left = F.when(F.col("seats_now") >= F.col("seat_limit"), F.lit(0.0)).when(
        F.col("per_day") >= 0.000001, (F.col("seat_limit") - F.col("seats_now")) / F.col("per_day")
    )
    return lines.join(limits, "instance", "left").select("instance", "seat_limit", "seats_now", "per_day", days_left.alias("days_left"))
