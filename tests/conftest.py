import os

import pytest

from termloom.plans.sizes import BROADCAST_SETTING
from termloom.session import build_session
from tests.awkward_archive import write_edge_case_archive
from tests.support import settings

# Tuned for many tiny jobs in one small JVM: fast JIT compilation, small memory pages, limited history.
TEST_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    "spark.driver.memory": "2g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_archive(archive_dir)
    return str(archive_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the query plans used at full scale."""
    with settings(
        spark, {BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
