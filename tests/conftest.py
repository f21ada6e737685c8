import os
import tempfile

import duckdb
import pytest

from tidyhouse.session import build_session
from tidyhouse.sources.schemas import ALL_TABLES


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tidyhouse-tests-")
    session = build_session(
        "local[*]",
        app_name="tidyhouse-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def duck_views(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_views(sf001)
