"""A kept history of seat counts and license expiry dates.

Service responses are large and only a few numbers in them matter. Every landing of
responses is parsed once into small readings; from all readings follow the periods in
which a fact had one value. Whoever needs the values of some moment reads the periods.

Periods are found day by day: inside a day, changes of value are seen by comparing
neighbours; across days, only each day's last value and first change are carried
on. A busy instance is thereby spread over as many tasks as it has days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyhouse.plans.usage import SUMMARY_PRODUCTS, license_expiry_days, license_usage
from tidyhouse.sources.kept import KeptTable
from tidyhouse.sources.sinks import write_run_partition

SEAT_FACTS = [fact for fact, _ in SUMMARY_PRODUCTS]
EXPIRY_FACTS = {"codehost_license": "codehost_expiry", "tracker_license": "tracker_expiry"}
READINGS = "instance STRING, fact STRING, value STRING, captured_at TIMESTAMP, snapshot_id BIGINT"
PERIODS = "instance STRING, fact STRING, value STRING, valid_from TIMESTAMP, valid_to TIMESTAMP"


def readings(snapshots: DataFrame) -> DataFrame:
    """Every seat count and expiry date that the responses hold; unreadable ones give none."""
    seats = license_usage(snapshots)
    fact_of = {product: fact for fact, product in SUMMARY_PRODUCTS}
    seat_fact = F.coalesce(*[F.when(F.col("product") == p, F.lit(f)) for p, f in fact_of.items()])
    expiry_fact = F.coalesce(*[F.when(F.col("kind") == k, F.lit(f)) for k, f in EXPIRY_FACTS.items()])
    parts = [
        seats.select("instance", seat_fact.alias("fact"), F.col("seats").cast("string").alias("value"), "captured_at", "snapshot_id"),
        license_expiry_days(snapshots).select(
            "instance", expiry_fact.alias("fact"), F.col("expiry").cast("string").alias("value"), "captured_at", "snapshot_id"
        ),
    ]
    return parts[0].unionByName(parts[1]).where(F.col("fact").isNotNull() & F.col("value").isNotNull())


def periods(found: DataFrame) -> DataFrame:
    """Longest periods in which a fact had one value, from ``readings`` in any order, repeats included."""
    fact = ["instance", "fact"]
    # Of several responses at one moment, the one with the greatest id counts.
    moments = found.groupBy(*fact, "captured_at").agg(F.max_by("value", F.struct("snapshot_id", "value")).alias("value"))
    moments = moments.withColumn("day", F.to_date("captured_at"))
    inside = Window.partitionBy(*fact, "day").orderBy("captured_at")
    changes = moments.withColumn("before", F.lag("value").over(inside)).where("before is null or before <> value")

    days = changes.groupBy(*fact, "day").agg(F.max_by("value", "captured_at").alias("last"))
    carried = days.select(*fact, "day", F.lag("last").over(Window.partitionBy(*fact).orderBy("day")).alias("carried"))
    starts = changes.join(carried, [*fact, "day"]).where("before is not null or carried is null or carried <> value")

    firsts = starts.groupBy(*fact, "day").agg(F.min("captured_at").alias("first"))
    following = F.lead("first").over(Window.partitionBy(*fact).orderBy("day")).alias("following")
    ends = F.coalesce(F.lead("captured_at").over(inside), "following")
    return starts.join(firsts.select(*fact, "day", following), [*fact, "day"]).select(
        *fact, "value", F.col("captured_at").alias("valid_from"), ends.alias("valid_to")
    )


class LicenseFacts:
    """The kept history below ``path``: readings per landing, and the periods that follow from all of them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.readings_path = spark, f"{path.rstrip('/')}/readings"
        self.table = KeptTable(spark, f"{path.rstrip('/')}/periods", PERIODS)

    def land(self, snapshots: DataFrame, landing: str) -> DataFrame:
        """Add the responses of one ``landing`` and return the new periods.

        Landings may come in any order, overlap or be repeated.
        """
        write_run_partition(readings(snapshots), self.readings_path, landing)
        kept = self.spark.read.schema(READINGS).parquet(self.readings_path).select("instance", "fact", "value", "captured_at", "snapshot_id")
        return self.table.replace(periods(kept).sort("valid_from"))

    def periods(self) -> DataFrame:
        return self.table.read()


def _fact_columns() -> list[Column]:
    """The value of a reading or period in the column of its fact, with NULL in the others."""
    types = {**dict.fromkeys(SEAT_FACTS, "bigint"), **dict.fromkeys(EXPIRY_FACTS.values(), "date")}
    return [F.when(F.col("fact") == f, F.col("value")).try_cast(t).alias(f) for f, t in types.items()]


def values_from_responses(snapshots: DataFrame) -> DataFrame:
    """Timed values (``instance, captured_at, snapshot_id`` and a column per fact) straight from the responses."""
    return readings(snapshots).select("instance", "captured_at", "snapshot_id", *_fact_columns())


def values_from_periods(history: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """The same timed values from kept periods, as far as they matter between ``first`` and ``last``."""
    touching = (F.col("valid_from") <= F.lit(last)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(first)))
    order = F.lit(0).cast("bigint").alias("snapshot_id")
    return history.where(touching).select("instance", F.col("valid_from").alias("captured_at"), order, *_fact_columns())
