import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskloom.runtime import ROWS_PER_TASK_SETTING
from riskloom.sources.models import load_served_model
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The suite runs thousands of queries that are too short to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    # Start Spark in an empty directory so workers can only import the package if it was shipped to them.
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.chdir(tmp_path_factory.mktemp("spark"))
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(data_root, small):
    """Return the path to the small dataset with injected nulls and duplicates, falling back to ``small``."""
    return str(data_root / "odd") if (data_root / "odd").is_dir() else small


@pytest.fixture(scope="session")
def model(spark, tiny):
    return load_served_model(spark, tiny)


@pytest.fixture
def sliced(spark):
    """Lower the rows-per-task limit so that small groups exercise the query plans for large data."""
    with settings(spark, {ROWS_PER_TASK_SETTING: 4}):
        yield
