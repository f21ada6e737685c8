"""What the coming housekeeping runs will bring if nobody reacts.

A project's steps follow from when it falls due and from its archive ticket, so the
tables are read once, not once per run. Only projects of the same name affect each
other, because they share their tickets; each name is played through by itself.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyhouse.functions.text import reminder_text, squash_space
from tidyhouse.operators.activity import last_activity, unarchived_projects
from tidyhouse.plans.lifecycle import creation_records
from tidyhouse.settings import RunSettings
from tidyhouse.vocabulary import PROJECT_SUFFIX

PIPELINES = ("stale_projects", "empty_projects")
_STEPS = "run int, pipeline string, tickets bigint, reminders bigint, archived bigint, closed bigint"


def due_projects(projects: DataFrame, audit_log: DataFrame, issue_docs: DataFrame, s: RunSettings, every: int = 7) -> DataFrame:
    """Unarchived projects that are or will be stale or empty, with the first run (from 1) in which they are."""
    named = unarchived_projects(projects).select("project_id", "pname", "lead")
    updated = last_activity(issue_docs.select("project_id", "updated"), "project_id", "updated", "since")
    unused = named.join(issue_docs.select("project_id").distinct(), "project_id", "left_anti")
    created = creation_records(audit_log).groupBy("object_id").agg(F.min("created").alias("since"))
    empty = unused.join(created, F.col("project_id").cast("string") == F.col("object_id")).drop("object_id")
    both = named.join(updated, "project_id").withColumn("pipeline", F.lit(PIPELINES[0])).unionByName(
        empty.withColumn("pipeline", F.lit(PIPELINES[1]))
    )
    late = F.unix_micros("since") - F.unix_micros(F.lit(s.as_of - dt.timedelta(days=s.project_idle_days)))
    # A project that is exactly old enough is not due yet.
    first_run = F.greatest(F.lit(1), F.floor(late / F.lit(every * 86_400_000_000)) + 2)
    return both.withColumn("due", first_run.cast("int"))


def coming_steps(projects: list[dict], tickets: list[dict], runs: int, most_reminders: int) -> Iterator[tuple]:
    """``(run, pipeline, tickets, reminders, archived, closed)`` for the projects of one name.

    ``projects`` have ``reminder, due, pipeline`` and how many (``n``) are alike, ``tickets`` are the
    open ones, oldest first, with ``closable`` and the ``reminders`` posted.
    """
    queue, fresh, waiting = [(t["closable"], Counter(t["reminders"])) for t in tickets], 0, list(projects)
    for run in range(1, runs + 1):
        if not queue and fresh:
            queue, fresh = [(True, Counter())], fresh - 1
        opened, posted, left, finished = 0, Counter(), [], False
        for p in waiting:
            n = p["n"]
            if p["due"] > run:
                left.append(p)
            elif not queue:
                yield run, p["pipeline"], n, 0, 0, 0
                opened += n
                left.append(p)
            elif queue[0][1][p["reminder"]] < most_reminders:
                yield run, p["pipeline"], 0, n, 0, 0
                posted[p["reminder"]] += n
                left.append(p)
            else:
                finished |= queue[0][0]
                yield run, p["pipeline"], 0, 0, n, n if queue[0][0] else 0
        # All steps of a run are planned on what the runs before left.
        if queue:
            queue[0][1].update(posted)
        if finished:
            queue.pop(0)
        fresh, waiting = fresh + opened, left


def archival_backlog(due: DataFrame, tickets: DataFrame, s: RunSettings, runs: int = 8, every: int = 7) -> DataFrame:
    """Tickets, reminders, archived projects and closed tickets per coming run and pipeline, zeros included.

    ``due`` comes from ``due_projects`` and ``tickets`` from ``tickets.planner_tickets``. Runs
    are ``every`` so many days, the first at ``as_of``, and all their actions are applied.
    """
    wanted = squash_space(F.concat("pname", F.lit(PROJECT_SUFFIX)))
    alike = due.where(F.col("due") <= runs).groupBy(
        wanted.alias("norm"), "due", "pipeline", reminder_text(s.reminder_text, F.col("lead")).alias("reminder")
    )
    names = alike.agg(F.count("*").alias("n")).groupBy("norm").agg(F.collect_list(F.struct("reminder", "due", "pipeline", "n")).alias("projects"))
    closable = F.exists("transitions", lambda t: t["name"] == F.lit(s.close_transition))
    posted = F.filter(F.transform("comments", lambda c: c["body"]), lambda body: body.startswith(s.reminder_text))
    open_tickets = tickets.groupBy("norm").agg(
        F.array_sort(F.collect_list(F.struct("issue_id", closable.alias("closable"), posted.alias("reminders")))).alias("tickets")
    )
    most = s.max_reminders

    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = [x for r in batch.to_pylist() for x in coming_steps(r["projects"], r["tickets"] or [], runs, most)]
            kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*steps) if steps else ((),) * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["run", "pipeline", "tickets", "reminders", "archived", "closed"]
            )

    steps = names.join(open_tickets, "norm", "left").select("projects", "tickets").mapInArrow(play, _STEPS)
    totals = steps.groupBy("run", "pipeline").agg(*[F.sum(c).alias(c) for c in ("tickets", "reminders", "archived", "closed")])
    calendar = [(run, p, s.as_of + dt.timedelta(days=every * (run - 1))) for run in range(1, runs + 1) for p in PIPELINES]
    return due.sparkSession.createDataFrame(calendar, "run int, pipeline string, as_of timestamp").join(totals, ["run", "pipeline"], "left").select(
        "run", "pipeline", "as_of", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tickets", "reminders", "archived", "closed")]
    )
