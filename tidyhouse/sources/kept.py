"""Tables that are kept between runs and replaced as a whole, in one step for their readers."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSIONS = "version BIGINT, folder STRING"


class KeptTable:
    """A table at ``path`` with one folder per version and a list of finished versions.

    A new version is written beside the others and only then added to the list, so
    readers see the table before or after a change, never in between, and a run that
    fails leaves it as it was. A version may be computed from the one before. One
    writer at a time; versions that nobody reads any more can be deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _latest(self) -> tuple[int, str | None]:
        try:
            versions = self.spark.read.schema(_VERSIONS).json(f"{self.path}/versions")
        except AnalysisException:
            return 0, None
        row = versions.agg(F.max("version"), F.max_by("folder", "version")).first()
        return row[0] or 0, row[1]

    def read(self) -> DataFrame:
        """The latest finished version; no rows before the first one."""
        folder = self._latest()[1]
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the table's latest version and return it."""
        folder = f"data-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{folder}")
        commit = self.spark.createDataFrame([(self._latest()[0] + 1, folder)], _VERSIONS)
        commit.coalesce(1).write.mode("append").json(f"{self.path}/versions")
        return self.read()
