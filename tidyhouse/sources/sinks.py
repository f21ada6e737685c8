"""Writers for results, reports, actions and messages.

Action and message tables are partitioned by ``run_id``, one folder per
run, so repeating a run replaces its own rows and never touches other runs. Task retries are harmless because Spark commits
output files per job.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines, one object per row, with NULL fields written as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_report_csv(df: DataFrame, path: str, order: list[str], columns: list[str] | None = None) -> None:
    """UTF-8 comma-separated text in ``order``, with one header however many files it takes.

    A large report is written by many tasks; its files, one after another by name, are
    one CSV. Spaces are kept, quotes are doubled, NULL and empty strings are both written
    as an empty field and lines end in CRLF, as spreadsheet tools expect.
    """
    columns = columns or df.columns
    sorting = [F.col(c).alias(f"_by{i}") for i, c in enumerate(order)]
    rows = df.select(F.lit(1).alias("_row"), *sorting, *[F.col(c).cast("string").alias(c) for c in columns])
    # The header is the row that sorts before all others.
    header = df.sparkSession.range(1).select(F.lit(0).alias("_row"), *[F.lit(c).alias(c) for c in columns])
    lines = header.unionByName(rows, allowMissingColumns=True).orderBy("_row", *[f"_by{i}" for i in range(len(order))])
    (
        lines.select(*columns)
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\r\n")
        .csv(path)
    )


def write_run_partition(df: DataFrame, path: str, run_id: str, fmt: str = "parquet") -> None:
    """Write ``df`` as the ``run_id`` partition of the table at ``path``.

    An earlier write of the same run is replaced, also by a run without rows; other runs stay as they are.
    """
    if "run_id" in df.columns:
        df = df.where(F.col("run_id") == F.lit(run_id)).drop("run_id")
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/run_id={quote(run_id, safe=' ')}")
