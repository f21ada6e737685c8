"""Chat bot: find the commands addressed to the bot and answer them.

The same functions serve a batch replay of the landed event log and each
micro-batch of the streaming job (``tidyhouse.streaming.chat_replies``), so
both give the same rows. ``facts`` are timed seat counts and expiry dates
(``tidyhouse.plans.license_facts``). Redelivered copies of an event are dropped after the
cheap per-row filters, on the narrow projected rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyhouse.functions.text import strip_space
from tidyhouse.operators.asof import asof_latest
from tidyhouse.plans.license_facts import EXPIRY_FACTS, SEAT_FACTS
from tidyhouse.settings import RunSettings
from tidyhouse.vocabulary import COMBINED_SEAT_TEXTS, HELP_TEXT, SEAT_TEXTS

FACT_COLUMNS = [*SEAT_FACTS, *EXPIRY_FACTS.values()]


def distinct_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``event_id``.

    Copies of an event are identical, so a plain ``distinct`` of the projected
    columns removes them; it runs as a hash aggregate with map-side combining.
    """
    return events.select("event_id", *[c for c in columns if c != "event_id"]).distinct()


def chat_event_dedup(events: DataFrame) -> DataFrame:
    """Each distinct event once, with the number of copies that were delivered."""
    cols = ["event_id", "instance", "poll_id", "type", "text", "channel", "event_ts", "received_at"]
    # Copies are identical rows, so grouping by every column gives one group per event (a hash aggregate).
    return events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def _mention(bot_id: str) -> str:
    """How a message names the bot."""
    return f"<@{bot_id}>"


def _command(text: Column, bot_id: str) -> Column:
    """What follows the mention on the first line of a text that starts with it."""
    rest = F.substr(text, F.lit(len(_mention(bot_id)) + 1))
    return strip_space(F.substring_index(rest, "\n", 1))


def direct_mentions(events: DataFrame, bot_id: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Messages without subtype whose text starts by mentioning the bot; ``command`` is the rest of the first line."""
    text = F.col("text")
    hits = events.where(
        (F.col("type") == "message") & ~F.col("has_subtype") & text.startswith(_mention(bot_id))
    )
    rows = hits.select("event_id", "instance", "poll_id", "channel", *extra, _command(text, bot_id).alias("command"))
    return rows.distinct()


def route(command: Column, routes) -> Column:
    """First matching case-sensitive prefix wins; anything else is ``help``."""
    expr = None
    for prefix, name in routes:
        cond = command.startswith(prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("help"))


def routed_commands(mentions: DataFrame, routes, extra: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty bot commands with the answer each asks for."""
    cmds = mentions.where(F.col("command") != "")
    return cmds.select("event_id", "instance", "channel", *extra, "command", route(F.col("command"), routes).alias("route"))


def values_as_of_event(requests: DataFrame, facts: DataFrame, bucket_seconds: int) -> DataFrame:
    """Each request with the seat counts and expiries known for its instance at its ``event_ts``."""
    return asof_latest(requests, facts, "instance", "event_ts", "captured_at", "snapshot_id", FACT_COLUMNS, bucket_seconds)


def _shown(c: Column) -> Column:
    """A value as the bot prints it: the number, or ``None`` when unknown."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def combined_counts_text() -> Column:
    wiki, tracker, codehost = COMBINED_SEAT_TEXTS
    return F.concat(
        F.lit(wiki), _shown(F.col("wiki_seats")),
        F.lit(tracker), _shown(F.col("tracker_software_seats")),
        F.lit(codehost), _shown(F.col("codehost_seats")),
    )


def help_text(routes) -> str:
    return HELP_TEXT.format(routes="(" + ", ".join(repr(p) for p, _ in routes) + ")")


def answer_text(s: RunSettings) -> Column:
    days = F.datediff(F.col("codehost_expiry"), F.to_date("event_ts"))
    head, _, tail = s.chat_expiry_template.partition("{n}")
    texts = dict(SEAT_TEXTS)
    r = F.col("route")
    return (
        F.when(r == "codehost", F.concat(F.lit(texts["codehost"]), _shown(F.col("codehost_seats"))))
        .when(r == "tracker", F.concat(F.lit(texts["tracker-software"]), _shown(F.col("tracker_software_seats"))))
        .when(r == "wiki", F.concat(F.lit(texts["wiki"]), _shown(F.col("wiki_seats"))))
        .when(r == "all", combined_counts_text())
        .when(r == "expiry", F.concat(F.lit(head), _shown(days), F.lit(tail)))
        .otherwise(F.lit(help_text(s.routes)))
    )


def answer_commands(routed: DataFrame, facts: DataFrame, s: RunSettings, keep: tuple[str, ...] = ()) -> DataFrame:
    """One reply per routed command (``event_id, instance, channel, route, event_ts``), plus ``keep`` columns."""
    valued = values_as_of_event(routed, facts, s.asof_bucket_seconds)
    return valued.select("event_id", "instance", "channel", "route", answer_text(s).alias("text"), *keep)


def chat_command_replies(
    events: DataFrame, facts: DataFrame, s: RunSettings, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Replies to every direct mention with a non-empty command (``keep`` adds e.g. ``event_ts``)."""
    mentions = direct_mentions(events, s.bot_id, ("event_ts",))
    return answer_commands(routed_commands(mentions, s.routes, ("event_ts",)), facts, s, keep)


def chat_command_replies_first_per_poll(events: DataFrame, facts: DataFrame, s: RunSettings) -> DataFrame:
    """Replies under the one-command-per-poll rule: only each poll's first mention counts."""
    mentions = direct_mentions(events, s.bot_id, ("event_ts", "received_at"))
    first = mentions.groupBy("instance", "poll_id").agg(
        F.min_by("event_id", F.struct("received_at", "event_id")).alias("event_id")
    )
    kept = mentions.join(first.select("event_id"), "event_id", "left_semi")
    return answer_commands(routed_commands(kept, s.routes, ("event_ts",)), facts, s)


def slash_license_replies(events: DataFrame, facts: DataFrame, s: RunSettings) -> DataFrame:
    """An acknowledgement and the combined seat counts for each ``/license`` slash command."""
    slash = events.where((F.col("type") == "slash_command") & (F.col("command") == "/license"))
    req = distinct_events(slash, ["instance", "response_url", "event_ts"])
    valued = values_as_of_event(req, facts, s.asof_bucket_seconds)
    return valued.select(
        "event_id", "instance", "response_url", F.lit(s.slash_ack).alias("ack"), combined_counts_text().alias("text")
    )


def chat_command_volume(replies_with_time: DataFrame) -> DataFrame:
    """Replies and distinct channels per instance, UTC day and route."""
    return replies_with_time.groupBy("instance", F.to_date("event_ts").alias("day"), "route").agg(
        F.count(F.lit(1)).alias("replies"), F.count_distinct("channel").alias("channels")
    )


def late_chat_events(events: DataFrame, threshold_seconds: int) -> DataFrame:
    """Events received more than ``threshold_seconds`` after they happened."""
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(1_000_000)).cast("bigint")
    late = events.where(lag > threshold_seconds)
    return distinct_events(late.withColumn("lag_seconds", lag), ["instance", "type", "event_ts", "lag_seconds"])


def ignored_bot_mentions(events: DataFrame, bot_id: str) -> DataFrame:
    """Messages that mention the bot but get no answer, with the reason."""
    text = F.col("text")
    cands = events.where((F.col("type") == "message") & text.contains(_mention(bot_id)))
    reason = (
        F.when(F.col("has_subtype"), "has_subtype")
        .when(~text.startswith(_mention(bot_id)), "not_at_start")
        .when(_command(text, bot_id) == "", "empty_command")
    )
    rows = cands.select("event_id", "instance", "channel", reason.alias("reason")).where(F.col("reason").isNotNull())
    return rows.distinct()
