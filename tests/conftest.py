"""Shared pytest fixtures: the Spark session and test datasets."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from galleria.sources import storage
from tests.messy_shop import generate_messy_tables
from tests.support import get_physical_plan, write_shop
from tests.tiny_shop import build_tiny_tables

# Codegen for thousands of small queries overflows the JVM's default code cache.
_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xms2g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in an unusual time zone, since results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable auto-broadcast and partition coalescing so small tables are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def written_plans(monkeypatch, settings):
    """Capture the physical plan of every Parquet write during a test."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def small_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("tiny"), **build_tiny_tables(migrated=True)
    )


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that fails a job just before it writes a record file with a given suffix."""

    @contextmanager
    def inject_failure(suffix):
        write_record = storage.write_record

        def write_or_fail(spark, location, record):
            if location.endswith(suffix):
                raise OSError("stopped by the test")
            write_record(spark, location, record)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(storage, "write_record", write_or_fail)
            yield

    return inject_failure


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
