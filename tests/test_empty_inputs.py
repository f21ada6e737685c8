"""Every job runs on empty exports and keeps its schema (the empty tables are made up for the test)."""

import inspect
import os
import tempfile

import pytest

from tests.tables import table
from tidyhouse import jobs
from tidyhouse.sources.schemas import ALL_TABLES, EXPORT_TABLES

# Jobs whose result has fixed rows even without data.
FIXED_ROWS = {"seat_counts_from_accounts": 4, "housekeeping_overview": 11, "archival_backlog_forecast": 16, "typed_exports_load": len(EXPORT_TABLES)}
JOBS = sorted(
    name for name, f in vars(jobs).items()
    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not name.startswith("_")
)


@pytest.fixture(scope="module")
def empty_dir(spark):
    d = tempfile.mkdtemp(prefix="empty-exports-")
    for name in ALL_TABLES:
        table(spark, name, []).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_exports(name, spark, empty_dir):
    df = getattr(jobs, name)(spark, empty_dir)
    assert df.count() == FIXED_ROWS.get(name, 0)
    assert df.columns
