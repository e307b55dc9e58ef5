import os
from pathlib import Path

import pytest

from forecourt.session import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_TASK_CONF,
    build_session,
    overriding,
)
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler, which does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def as_if_huge(spark):
    """Lower the thresholds so that small inputs hit the code paths for large and skewed data."""
    with overriding(spark, {ROWS_PER_TASK_CONF: "9", BROADCAST_BYTES_CONF: "0"}):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_scale(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def odd_data(spark, small_data, tmp_path_factory) -> str:
    return write_edge_case_tables(spark, small_data, tmp_path_factory.mktemp("odd"))
