import os

import pytest
from pyspark.sql import SparkSession

from newsloom.session import LOW_OVERHEAD_CONF
from newsloom.settings import Storage
from newsloom.sources.warehouse import Warehouse
from tests.odd_rows import make_edge_case_datasets
from tests.support import FileBackedTopic, write_datasets

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The next two settings cut planning and startup time, which dominates the many tiny jobs.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config(map=LOW_OVERHEAD_CONF)
        # Use a zone far from UTC to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def datasets(data_dir, tmp_path_factory):
    """Return the directories of the sample, edge-case and empty datasets."""
    return {
        "sample": data_dir,
        "odd": write_datasets(
            tmp_path_factory.mktemp("odd"), **make_edge_case_datasets()
        ),
        "empty": write_datasets(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def storage(tmp_path):
    return Storage(str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(spark, storage):
    return Warehouse(spark, storage)


@pytest.fixture
def topic(tmp_path):
    return FileBackedTopic(tmp_path / "topic")


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs run like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)
