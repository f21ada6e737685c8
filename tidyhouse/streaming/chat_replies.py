"""Streaming chat replies.

Landed chat events are read as a stream, and each micro-batch is answered with the
same functions as a replay of the whole log. An event may land at any time and more
than once: before a batch is answered, its events are compared with the replies
already written for the same period, so no late event is lost and no copy is
answered again, and nothing has to be remembered forever.

Values come from the kept license facts, of which a batch reads only its own
instances and time span. Replies are written below the event's period and the batch's
number; a period is a month, or a day where many batches a day are answered
(``RunSettings.reply_period``). A retried batch replaces what it wrote before, and a restart resumes from
the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyhouse.plans import chat
from tidyhouse.plans.license_facts import values_from_periods
from tidyhouse.settings import RunSettings
from tidyhouse.streaming.sources import read_landed

REPLIES = "event_id BIGINT, instance STRING, channel STRING, route STRING, text STRING, event_period STRING, batch_id BIGINT"


def _replies_of(spark: SparkSession, out_path: str, periods: list[str]) -> DataFrame:
    """Replies written for events of these periods; only their folders are listed and read."""
    try:
        reader = spark.read.schema(REPLIES).option("basePath", out_path)
        return reader.parquet(f"{out_path}/event_period={{{','.join(periods)}}}")
    except AnalysisException:
        # None of these periods has replies yet.
        return spark.createDataFrame([], REPLIES)


def answer_batch(events: DataFrame, batch_id: int, periods: DataFrame, out_path: str, s: RunSettings) -> None:
    """Write the replies to those commands in ``events`` that no other batch has answered."""
    spark = events.sparkSession
    mentions = chat.direct_mentions(events, s.bot_id, ("event_ts",))
    period = F.date_format("event_ts", s.reply_period)
    commands = chat.routed_commands(mentions, s.routes, ("event_ts",)).withColumn("event_period", period).persist()
    try:
        # One row per period that the batch touches.
        spans = commands.groupBy("event_period").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last")).collect()
        if not spans:
            return
        answered = _replies_of(spark, out_path, [r["event_period"] for r in spans]).where(F.col("batch_id") != batch_id)
        open_commands = commands.join(answered.select("event_id"), "event_id", "left_anti")
        facts = values_from_periods(periods, min(r["first"] for r in spans), max(r["last"] for r in spans))
        facts = facts.join(commands.select("instance").distinct(), "instance", "left_semi")
        replies = chat.answer_commands(open_commands, facts, s, keep=("event_period",)).withColumn("batch_id", F.lit(batch_id))
        # One file per period; a batch may reach years back, so they are spread over all cores.
        replies.repartition(spark.sparkContext.defaultParallelism, "event_period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "event_period", "batch_id"
        ).parquet(out_path)
    finally:
        commands.unpersist()


def reply_batches(
    events: DataFrame,
    periods: Callable[[], DataFrame],
    out_path: str,
    checkpoint: str,
    settings: RunSettings,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the reply stream over ``events`` (a streaming DataFrame of chat events).

    ``periods`` gives the kept license facts as they are when a batch is answered.
    """

    def answer(batch: DataFrame, batch_id: int) -> None:
        answer_batch(batch, batch_id, periods(), out_path, settings)

    writer = events.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def run_chat_replies(
    spark: SparkSession,
    events_folder: str,
    events_pattern: str,
    periods: Callable[[], DataFrame],
    out_path: str,
    checkpoint: str,
    settings: RunSettings,
) -> DataFrame:
    """Answer everything landed so far (``availableNow``) and return the replies table."""
    events = read_landed(spark, "chat_events", events_folder, events_pattern)
    reply_batches(events, periods, out_path, checkpoint, settings).awaitTermination()
    return read_replies(spark, out_path)


def read_replies(spark: SparkSession, out_path: str) -> DataFrame:
    """The replies written so far, one row per event."""
    try:
        df = spark.read.schema(REPLIES).parquet(out_path)
    except AnalysisException:
        # No batch has written replies yet.
        df = spark.createDataFrame([], REPLIES)
    return df.select("event_id", "instance", "channel", "route", "text")
