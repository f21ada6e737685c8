"""Streaming latest-usage table.

Service responses are parsed as they land, and a streaming aggregate keeps,
per instance and product, the value of the newest capture (ties: greatest
snapshot id). The aggregate's state lives in the checkpoint, so late rows with
an older capture time never replace a newer value, and a restart resumes
without losing or repeating rows. Each micro-batch rewrites the (small) table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyhouse.plans.usage import license_usage
from tidyhouse.streaming.sources import read_landed

SCHEMA = "instance STRING, product STRING, seats BIGINT, captured_at TIMESTAMP"


def latest_usage(usage: DataFrame) -> DataFrame:
    """Per instance and product: seats and capture time of the newest valid capture."""
    valid = usage.where(F.col("seats").isNotNull() & F.col("product").isNotNull())
    pick = F.max_by(F.struct("seats", "captured_at"), F.struct("captured_at", "snapshot_id"))
    return valid.groupBy("instance", "product").agg(pick.alias("v")).select(
        "instance", "product", "v.seats", "v.captured_at"
    )


def start_latest_usage(
    spark: SparkSession, folder: str, pattern: str, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    snapshots = read_landed(spark, "snapshots", folder, pattern)
    table = latest_usage(license_usage(snapshots))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = table.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_latest_usage(spark: SparkSession, folder: str, pattern: str, out_path: str, checkpoint: str) -> DataFrame:
    """Process everything landed so far and return the latest-usage table."""
    start_latest_usage(spark, folder, pattern, out_path, checkpoint).awaitTermination()
    try:
        return spark.read.schema(SCHEMA).parquet(out_path)
    except AnalysisException:
        # Nothing has landed yet, so no batch has published the table.
        return spark.createDataFrame([], SCHEMA)
