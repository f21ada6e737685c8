"""Scan the raw exports with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.sources.schemas import ALL_TABLES, schema_of


def read_export(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read export ``name`` from ``tables_dir`` with its declared schema.

    The file is ``<tables_dir>/<name>.<fmt>``; ``fmt`` is any file source Spark
    knows (parquet, json, orc). Filters and projections applied later reach the
    scan, so a job reads only the columns it uses.
    """
    return spark.read.schema(schema_of(name)).format(fmt).load(f"{tables_dir.rstrip('/')}/{name}.{fmt}")


class Exports:
    """The tables of one site, read lazily and once per session."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ALL_TABLES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            frames[name] = read_export(self.spark, self.tables_dir, name, self.fmt)
        return frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_response_files(spark: SparkSession, root: str) -> DataFrame:
    """Archived service responses stored one file per capture, as a ``snapshots`` table.

    Layout: ``<root>/instance=<name>/kind=<kind>/status=<http status>/<epoch millis>-<snapshot id>.body``.
    The whole file is the body; instance, kind and status come from the folder
    names (so a filter on them prunes folders) and the capture time and id from
    the file name.
    """
    # Declared, so that a folder named 007 isn't read as the number 7.
    layout = "value STRING, instance STRING, kind STRING, status STRING"
    raw = spark.read.schema(layout).text(root, wholetext=True, pathGlobFilter="*.body")
    name = F.col("_metadata.file_name")
    pattern = r"^(-?[0-9]+)-([0-9]+)\.body$"
    return raw.select(
        F.regexp_extract(name, pattern, 2).try_cast("bigint").alias("snapshot_id"),
        "instance",
        F.timestamp_millis(F.regexp_extract(name, pattern, 1).try_cast("bigint")).alias("captured_at"),
        "kind",
        F.col("status").try_cast("int").alias("http_status"),
        F.col("value").alias("body"),
    )
