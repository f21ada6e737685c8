"""Results that must not depend on how Spark cuts or stores its input."""

import pytest
from pyspark.sql import functions as F

from tidyhouse import jobs
from tidyhouse.operators.digest import digest
from tidyhouse.sources.sinks import write_run_partition


def test_digest_keeps_every_line_when_partitions_merge(spark):
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lines = spark.range(20_000).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("wide"))
        out = digest(lines, F.col("id").cast("string"), ["id"], "ids", 50).orderBy("chunk").collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert len(out) == 400
    assert [int(x) for row in out for x in row.text.split("\n")[1:]] == list(range(20_000))


@pytest.mark.parametrize("job, table", [("latest_usage_stream", "snapshots"), ("chat_command_replies", "chat_events")])
def test_streams_read_folder_shaped_tables(spark, sf0001, tmp_path, job, table):
    for name in ("snapshots", "chat_events"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.repartition(3 if name == table else 1).write.parquet(f"{tmp_path}/{name}.parquet")
    from_files = getattr(jobs, job)(spark, sf0001)
    from_folders = getattr(jobs, job)(spark, str(tmp_path))
    assert from_files.count() == from_folders.count() > 0


def test_a_run_without_rows_replaces_its_earlier_write(spark, tmp_path):
    path = str(tmp_path / "actions")
    one = spark.createDataFrame([("close",)], "action string")
    for run in ("r1", "r2"):
        write_run_partition(one, path, run)
    write_run_partition(one.where("false"), path, "r1")
    assert [r.run_id for r in spark.read.parquet(path).collect()] == ["r2"]
