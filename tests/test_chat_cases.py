"""Chat commands, the as-of lookup and the streaming replies (all events are made up for the tests)."""

import datetime as dt
import os
import random
import tempfile

from tests.tables import ago, table
from tidyhouse.operators.asof import asof_latest
from tidyhouse.plans import chat
from tidyhouse.plans.license_facts import LicenseFacts, periods, readings, values_from_responses
from tidyhouse.settings import RunSettings
from tidyhouse.streaming.chat_replies import answer_batch, read_replies, reply_batches
from tidyhouse.streaming.sources import read_landed

S = RunSettings(bot_id="UBOT")


def _event(i, text, poll=1, type_="message", has_subtype=False, instance="i1", **kw):
    row = {"event_id": i, "instance": instance, "poll_id": poll, "type": type_, "has_subtype": has_subtype,
           "text": text, "channel": f"C{i}", "user": "U1", "event_ts": ago(0, 100 - i), "received_at": ago(0, 99 - i)}
    row.update(kw)
    return row


EVENTS = [
    _event(1, "<@UBOT> licenses"),
    _event(2, "<@UBOT> License", poll=2),
    _event(3, "<@UBOT>", poll=3),
    _event(4, "hi <@UBOT> license", poll=4),
    _event(5, "<@UOTHER> license", poll=5),
    _event(6, "<@UBOT> license", poll=6, has_subtype=True),
    _event(7, "<@UBOT>jira license\nplease", poll=7),
    _event(8, "<@UBOT> bitbucket license", poll=8),
    _event(9, "<@UBOT> expiration date", poll=8),
    _event(9, "<@UBOT> expiration date", poll=8),
]


def _snapshots(spark):
    return table(
        spark,
        "snapshots",
        [
            {"snapshot_id": 1, "instance": "i1", "captured_at": ago(3), "kind": "codehost_users", "http_status": 200,
             "body": '{"size": 12}'},
            {"snapshot_id": 2, "instance": "i1", "captured_at": ago(3), "kind": "codehost_license", "http_status": 200,
             "body": '<time title="11 July 2026 05:00 PM">'},
        ],
    )


def _values(spark):
    return values_from_responses(_snapshots(spark))


def _periods(spark):
    return periods(readings(_snapshots(spark)))


def test_mentions_routes_and_replies(spark):
    events = table(spark, "chat_events", EVENTS)
    mentions = {r.event_id: r.command for r in chat.direct_mentions(events, "UBOT").collect()}
    assert mentions == {1: "licenses", 2: "License", 3: "", 7: "jira license", 8: "bitbucket license", 9: "expiration date"}
    replies = {r.event_id: (r.route, r.text) for r in chat.chat_command_replies(events, _values(spark), S).collect()}
    assert replies[1][0] == "all" and replies[2][0] == "help" and replies[7][0] == "tracker"
    assert replies[8] == ("codehost", "Count of Bitbucket licenses: 12")
    assert replies[9] == ("expiry", "Licenses will expire in: 11 days")
    assert replies[7][1] == "Count of Jira Software licenses: None"
    assert set(replies) == {1, 2, 7, 8, 9}
    first = {r.event_id for r in chat.chat_command_replies_first_per_poll(events, _values(spark), S).collect()}
    assert first == {1, 2, 7, 8}
    ignored = {r.event_id: r.reason for r in chat.ignored_bot_mentions(events, "UBOT").collect()}
    assert ignored == {3: "empty_command", 4: "not_at_start", 6: "has_subtype"}


def test_asof_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    facts = []
    for i in range(300):
        key = rnd.choice(["a", "a", "a", "b", "c"])
        t = base + dt.timedelta(minutes=rnd.randrange(0, 3000))
        v = rnd.choice([None, rnd.randrange(100)])
        facts.append((key, t, i, v))
    events = [(rnd.choice(["a", "b", "c", "d"]), base + dt.timedelta(minutes=rnd.randrange(-60, 3100)), j) for j in range(400)]
    events += [(f[0], f[1], 1000 + n) for n, f in enumerate(facts[:30])]
    fdf = spark.createDataFrame(facts, "k string, t timestamp, o bigint, v bigint")
    edf = spark.createDataFrame(events, "k string, et timestamp, id bigint")
    got = {r.id: r.v for r in asof_latest(edf, fdf, "k", "et", "t", "o", ["v"], bucket_seconds=3600).collect()}
    want = {}
    for k, et, j in events:
        best = None
        for fk, ft, fo, fv in facts:
            if fk == k and ft <= et and fv is not None and (best is None or (ft, fo) > best[0]):
                best = ((ft, fo), fv)
        want[j] = best[1] if best else None
    assert got == want


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    table(spark, "chat_events", EVENTS[:5]).write.parquet(os.path.join(landing, "part1"))
    out = tempfile.mkdtemp(prefix="replies-")
    checkpoint = os.path.join(out, "checkpoint")
    facts = lambda: _periods(spark)
    stream = lambda: read_landed(spark, "chat_events", os.path.join(landing, "*"), "*.parquet")
    reply_batches(stream(), facts, os.path.join(out, "messages"), checkpoint, S).awaitTermination()
    table(spark, "chat_events", EVENTS[5:]).write.parquet(os.path.join(landing, "part2"))
    reply_batches(stream(), facts, os.path.join(out, "messages"), checkpoint, S).awaitTermination()
    reply_batches(stream(), facts, os.path.join(out, "messages"), checkpoint, S).awaitTermination()
    streamed = sorted(tuple(r) for r in read_replies(spark, os.path.join(out, "messages")).collect())
    batch = sorted(tuple(r) for r in chat.chat_command_replies(table(spark, "chat_events", EVENTS), _values(spark), S).collect())
    assert streamed == batch


def test_events_landing_in_any_order_are_answered_once(spark):
    """The newer half lands first, months before the older one, which also repeats some newer events."""
    events = [_event(i, "<@UBOT> license", event_ts=ago(200 - i), received_at=ago(200 - i)) for i in range(20)]
    landing, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-replies-")

    def run():
        stream = read_landed(spark, "chat_events", os.path.join(landing, "*"), "*.parquet")
        reply_batches(stream, lambda: _periods(spark), os.path.join(out, "messages"), os.path.join(out, "cp"), S).awaitTermination()
        return sorted(tuple(r) for r in read_replies(spark, os.path.join(out, "messages")).collect())

    table(spark, "chat_events", events[10:]).write.parquet(os.path.join(landing, "newer"))
    assert len(run()) == 10
    table(spark, "chat_events", events[:13]).write.parquet(os.path.join(landing, "older"))
    batch = chat.chat_command_replies(table(spark, "chat_events", events), _values(spark), S)
    assert run() == run() == sorted(tuple(r) for r in batch.collect())


def test_retried_batch_replaces_its_replies(spark):
    out = tempfile.mkdtemp(prefix="retried-")
    for batch_id in (0, 0, 1):
        answer_batch(table(spark, "chat_events", EVENTS), batch_id, _periods(spark), out, S)
    assert sorted(r.event_id for r in read_replies(spark, out).collect()) == [1, 2, 7, 8, 9]


def test_license_facts_are_the_same_however_responses_land(spark):
    """Values change within a day, across days and back again; some responses share a moment or are broken."""
    rnd = random.Random(4)
    sizes = [rnd.choice([10, 10, 11, 12, None]) for _ in range(60)]
    rows = [
        {"snapshot_id": i, "instance": rnd.choice("ab"), "captured_at": ago(40 - i // 3, 3600 * (i % 2)), "kind": "codehost_users",
         "http_status": 200, "body": "{" if n is None else f'{{"size": {n}}}'}
        for i, n in enumerate(sizes)
    ]
    want = {}
    for r in sorted(rows, key=lambda r: (r["captured_at"], r["snapshot_id"])):
        if r["body"] != "{":
            want.setdefault(r["instance"], {})[r["captured_at"]] = r["body"][9:-1]
    expected = []
    for instance, values in want.items():
        steps = [(t, v) for i, (t, v) in enumerate(values.items()) if i == 0 or list(values.values())[i - 1] != v]
        ends = [t for t, _ in steps[1:]] + [None]
        expected += [(instance, "codehost_seats", v, t, end) for (t, v), end in zip(steps, ends)]

    def kept(*landings):
        facts = LicenseFacts(spark, tempfile.mkdtemp(prefix="facts-"))
        for name, part in landings:
            facts.land(table(spark, "snapshots", part), name)
        utc = dt.timezone.utc
        return sorted(
            ((r.instance, r.fact, r.value, r.valid_from.astimezone(utc), r.valid_to and r.valid_to.astimezone(utc)) for r in facts.periods().collect()),
            key=str,
        )

    assert kept(("all", rows)) == sorted(expected, key=str)
    assert kept(("b", rows[30:]), ("a", rows[:35]), ("b", rows[30:]), ("c", rows[::4])) == sorted(expected, key=str)


def test_latest_usage_stream_keeps_newest_across_batches(spark):
    from tidyhouse.streaming.latest_usage import start_latest_usage

    landing = tempfile.mkdtemp(prefix="snapshots-")
    out = tempfile.mkdtemp(prefix="latest-")

    def snap(i, size, days):
        return {"snapshot_id": i, "instance": "i1", "captured_at": ago(days), "kind": "codehost_users",
                "http_status": 200, "body": f'{{"size": {size}}}'}

    def land(name, rows):
        table(spark, "snapshots", rows).write.parquet(os.path.join(landing, name))

    def run():
        q = start_latest_usage(spark, os.path.join(landing, "*"), "*.parquet", os.path.join(out, "table"),
                               os.path.join(out, "checkpoint"))
        q.awaitTermination()
        return [(r.product, r.seats) for r in spark.read.parquet(os.path.join(out, "table")).collect()]

    land("a", [snap(1, 10, 5), snap(2, 20, 3)])
    assert run() == [("codehost", 20)]
    land("b", [snap(3, 5, 9)])
    assert run() == [("codehost", 20)]
    land("c", [snap(4, 30, 1)])
    assert run() == [("codehost", 30)]
    assert run() == [("codehost", 30)]


def test_stream_reads_json_lines_event_log(spark):
    landing = tempfile.mkdtemp(prefix="jsonlog-")
    table(spark, "chat_events", EVENTS).write.json(os.path.join(landing, "day1"))
    out = tempfile.mkdtemp(prefix="replies-json-")
    stream = read_landed(spark, "chat_events", os.path.join(landing, "*"), "*.json", fmt="json")
    reply_batches(stream, lambda: _periods(spark), os.path.join(out, "messages"), os.path.join(out, "cp"), S).awaitTermination()
    got = {r.event_id for r in read_replies(spark, os.path.join(out, "messages")).collect()}
    assert got == {1, 2, 7, 8, 9}
