import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import write_dataset
from topictables.settings import (
    BLOCK_ROWS_CONF,
    BROADCAST_BYTES_CONF,
    PARTITION_BYTES_CONF,
    build_session,
    session_setting,
)

# Force a few hundred rows through the skewed-key code paths, in a non-UTC time zone.
LARGE_DATA_CONF = {
    BLOCK_ROWS_CONF: "7",
    BROADCAST_BYTES_CONF: "0",
    PARTITION_BYTES_CONF: "3000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "topictables-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in LARGE_DATA_CONF.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample dataset with default settings, then the edge-case dataset with every key treated as skewed."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
