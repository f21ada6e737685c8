"""What became of applied actions, from the answers that the tracker gave.

An applier notes every attempt at an action as a receipt: failures, repeats and
answers that arrived twice. Jobs that name created issues start from
``applied_actions``, which has one row per action however often it was tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTION_KEY = ["run_id", "pipeline", "target", "seq", "action"]
CREATING_ACTIONS = ("create_ticket", "create_issue")


def applied_actions(receipts: DataFrame, issue_docs: DataFrame) -> DataFrame:
    """One row per create action that succeeded: the first issue it created, and how it went.

    ``created_key`` and ``applied_at`` come from the earliest success, ``attempts`` counts
    all receipts of the action and ``keys`` the different issues it created (more than one
    if a retry created another). ``exported`` tells whether the issue is among the exported ones.
    """
    success = (F.col("http_status") == 201) & F.col("created_key").isNotNull()
    first = F.min_by(F.struct("created_key", "applied_at"), F.when(success, F.struct("applied_at", "receipt_id")))
    actions = (
        receipts.where(F.col("action").isin(*CREATING_ACTIONS))
        .groupBy(*ACTION_KEY)
        .agg(
            first.alias("first"),
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct(F.when(success, F.col("created_key"))).alias("keys"),
        )
        .where(F.col("keys") > 0)
    )
    exported = issue_docs.select(F.col("key").alias("created_key")).distinct().withColumn("exported", F.lit(True))
    created = actions.select(*ACTION_KEY, "first.created_key", "first.applied_at", "attempts", "keys")
    return created.join(exported, "created_key", "left").select(
        *ACTION_KEY, "created_key", "applied_at", "attempts", "keys", F.coalesce("exported", F.lit(False)).alias("exported")
    )
