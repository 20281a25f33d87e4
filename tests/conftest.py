import os
from pathlib import Path

import pytest

from farehouse.jobs import JOBS
from farehouse.models.registry import INPUTS
from farehouse.session import build_session
from farehouse.sources.warehouse import Warehouse
from tests.support.messy import make_messy_tables
from tests.support.tables import write_source

# The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST. Results must not depend on the zone."""
    session = build_session(
        "farehouse tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Hadoop spawns a subprocess per local file created, so skip .crc and _SUCCESS files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a function that overrides the Spark configuration for one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def medium():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_rows():
    return make_messy_tables(seed=7)


@pytest.fixture(scope="session")
def messy(tmp_path_factory, messy_rows):
    return write_source(tmp_path_factory.mktemp("messy"), messy_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def source(tmp_path):
    """Provide a function that adds a file per table to the test's source path and returns it."""
    return lambda **tables: write_source(tmp_path / "source", tables)


@pytest.fixture
def job(spark, source):
    """Provide a function that runs a job by name, with raw table rows or job options as kwargs."""

    def run_job(name, **kwargs):
        tables = {table: kwargs.pop(table) for table in INPUTS if table in kwargs}
        return JOBS[name](spark, source(**tables), **kwargs)

    return run_job


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
