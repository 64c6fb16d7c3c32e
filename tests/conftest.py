import uuid
from contextlib import ExitStack

import pytest

from riskweave.session import build_session, setting
from riskweave.sources.inputs import Inputs
from riskweave.sources.tables import Target
from tests import odd_rows
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Inputs are tiny, so high parallelism, checksum files, large memory pages and the
            # optimizing JIT compiler would all cost more than they save.
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC time zone with daylight saving to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so that small tables get the same query plans as large ones."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with ExitStack() as stack:
        for key, value in conf_overrides.items():
            stack.enter_context(setting(spark, key, value))
        yield


@pytest.fixture(scope="session")
def odd_tables():
    return odd_rows.generate_with_smallest_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("inputs"), **odd_tables)


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs.in_folder(spark, odd_dir)


@pytest.fixture
def folder_target(spark, tmp_path):
    return Target(spark, str(tmp_path / "out"))


@pytest.fixture
def catalog_target(spark):
    return Target(spark, f"default.out_{uuid.uuid4().hex}")


@pytest.fixture(params=["folder_target", "catalog_target"])
def target(request):
    return request.getfixturevalue(request.param)
