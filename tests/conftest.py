"""Shared fixtures: the Spark session and the dataset directories used by the query tests."""

import os

import pytest

from rosterlake import storage
from rosterlake.session import build_session
from rosterlake.sources.datasets import DATASETS
from rosterlake.table.users import open_users_table
from tests.awkward_data import make_edge_case_datasets
from tests.support import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Allow two attempts per task, so that tests can exercise task retries as on a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Many short jobs on small data run faster without the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        # Use a half-hour UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    with build_session("rosterlake tests", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("awkward"), make_edge_case_datasets())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("empty"), {name: [] for name in DATASETS}
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def table(spark, tmp_path):
    return open_users_table(spark, str(tmp_path / "users"))


@pytest.fixture
def new_process(monkeypatch):
    """Return a callable that simulates a restart by clearing the record of written files."""
    return lambda: monkeypatch.setattr(storage, "_own_paths", set())
