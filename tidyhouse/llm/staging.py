"""Tables written once in the cluster's shared folder, so that later steps neither recompute nor resample them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyhouse.session import fresh_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table below ``spark.checkpoint.dir``; it survives lost executors and cuts the lineage."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
