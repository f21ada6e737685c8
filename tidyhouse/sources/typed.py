"""Typed copies of the raw exports.

Every export is read with its declared schema and written as a typed table:
``'T'``/``'F'`` flags become booleans (any other value becomes NULL) and
timestamps stay UTC. Service responses and chat events are also partitioned
by UTC day. Nothing is dropped, and an empty input still yields a table with
its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.functions.parse import flag
from tidyhouse.sources.exports import read_export
from tidyhouse.sources.schemas import EXPORT_TABLES, FLAG_COLUMNS


# Typed copies of the time-series exports are partitioned by UTC day, so jobs that
# look at a time range (captures up to a cutoff, events of a day) prune folders.
DAY_PARTITIONS = {"snapshots": ("capture_date", "captured_at"), "chat_events": ("received_date", "received_at")}


def typed(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the flag columns of export ``name`` read as booleans."""
    flags = FLAG_COLUMNS.get(name, ())
    return df.withColumns({c: flag(F.col(c)) for c in flags}) if flags else df


def _flag_nulls(df: DataFrame, name: str):
    flags = FLAG_COLUMNS.get(name, ())
    if not flags:
        return F.lit(0).cast("bigint")
    lost = [F.count(F.when(F.col(c).isNotNull() & ~F.col(c).isin("T", "F"), 1)) for c in flags]
    total = lost[0]
    for x in lost[1:]:
        total = total + x
    return total


def load_typed_exports(
    spark: SparkSession, tables_dir: str, out_dir: str, tables: tuple[str, ...] = EXPORT_TABLES, fmt: str = "parquet"
) -> DataFrame:
    """Write one typed table per export under ``out_dir`` and return rows read, rows written and flags lost."""
    summaries = []
    for name in tables:
        raw = read_export(spark, tables_dir, name, fmt)
        target = f"{out_dir.rstrip('/')}/{name}"
        out = typed(raw, name)
        if name in DAY_PARTITIONS:
            day, ts = DAY_PARTITIONS[name]
            out = out.withColumn(day, F.to_date(ts))
            # A partitioned write of no rows leaves no file to carry the schema.
            if not raw.isEmpty():
                out.write.mode("overwrite").partitionBy(day).parquet(target)
            else:
                out.write.mode("overwrite").parquet(target)
        else:
            out.write.mode("overwrite").parquet(target)
        written = spark.read.schema(out.schema).parquet(target)
        rows_in = raw.agg(F.count(F.lit(1)).alias("rows_in"), _flag_nulls(raw, name).alias("flag_nulls"))
        rows_out = written.agg(F.count(F.lit(1)).alias("rows_out"))
        key = F.lit(name).alias("table")
        summaries.append(
            rows_in.select(key, "rows_in", F.col("flag_nulls").cast("bigint").alias("flag_nulls"))
            .join(rows_out.select(key, "rows_out"), "table")
            .select("table", "rows_in", "rows_out", "flag_nulls")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
