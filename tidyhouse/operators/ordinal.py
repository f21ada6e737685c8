"""Global positions and running totals over rows of any number, without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyhouse.session import fresh_path


def with_ordinal(df: DataFrame, order: list[str], name: str = "ordinal", total_of: str | None = None) -> DataFrame:
    """Add a 0-based global position of each row in ``order`` (which must be a total order).

    With ``total_of``, also add ``total_before``: the sum of that column over all earlier rows.

    The ranged rows are written once below ``spark.checkpoint.dir`` with their
    partition number, because a recomputed range sort may cut its partitions
    elsewhere and the numbers would no longer fit together.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, "ranged")
    df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    value = F.col(total_of).cast("bigint") if total_of else F.lit(0).cast("bigint")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
        .select(
            "_part",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_total"),
        )
    )
    local = Window.partitionBy("_part").orderBy(*order)
    out = ranged.withColumn("_local", F.row_number().over(local) - 1)
    if total_of:
        out = out.withColumn("_before", F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, 0)) - value)
    # One row per written partition.
    out = out.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
    if total_of:
        out = out.withColumn("total_before", F.col("_total") + F.col("_before"))
    return out.drop("_part", "_local", "_before", "_offset", "_total")
