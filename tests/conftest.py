"""Shared Spark session and warehouse fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up

# Tests run many short jobs, for which the optimizing JIT compiler costs more time than it saves.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session in a non-UTC time zone, to catch code that assumes UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Anchorage")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """A sample warehouse with 10,000 voters."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small warehouse of edge cases: nulls, duplicates, ties and unparseable dates."""
    return made_up.warehouse(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A warehouse without voters, ballots or files."""
    return made_up.warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    """A fresh output path for a job's tables."""
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """A function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
