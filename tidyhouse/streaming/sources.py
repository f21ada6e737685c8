"""Streaming reads of landed export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyhouse.sources.schemas import schema_of


def read_landed(
    spark: SparkSession,
    name: str,
    folder: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Files, or folders of files, matching ``pattern`` in ``folder`` as a stream with the declared schema of ``name``.

    ``fmt`` is the landed file format: Parquet, or JSON Lines as an event log
    is often written (one event object per line).
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark streams a single file only if its path is a glob; braces make it one.
    return reader.format(fmt).load(f"{folder.rstrip('/')}/{{{pattern}}}")
