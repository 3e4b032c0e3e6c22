import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.event_log import measure_work
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_data_dir


def pytest_addoption(parser):
    help_text = (
        "the folder of TEST_DATA_DIR to run on; the accuracy tests need sf0.01 or more"
    )
    parser.addoption("--scale", default="sf0.01", help=help_text)


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd tables"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create an untuned session in a non-UTC zone; results must not depend on tuning or time zone.

    Failed tasks are retried, as on a cluster.
    """
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    originals = {}

    def override_settings(settings):
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in originals.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large-table query plans by disabling partition coalescing and auto-broadcast."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def work_of(spark, tmp_path_factory, configure):
    """Return a function that runs a job and collects its scan, parse and shuffle metrics."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return partial(measure_work, spark, tmp_path_factory)
