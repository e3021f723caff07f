import os
from collections.abc import Callable, Iterator
from contextlib import chdir

import pytest
from pyspark.sql import DataFrame, SparkSession

from ratewake.session import build_session
from ratewake.sources.files import Location
from ratewake.sources.warehouse import Warehouse
from tests.rows import table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        # Tests run many short queries on few rows, so use small memory pages and only the C1 JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Start Spark outside the repository so that, as on a cluster, Python workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the directory of small edge-case tables with nulls, duplicate rows and duplicate keys."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return (
        path
        if os.path.isdir(path)
        else pytest.skip("TEST_DATA_DIR has no folder named odd")
    )


@pytest.fixture
def data_folder(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes tables, given as DataFrames or lists of records, to a new data folder."""

    def write_tables(**tables: DataFrame | list) -> str:
        path = tmp_path_factory.mktemp("data")
        for name, rows in tables.items():
            (
                rows if isinstance(rows, DataFrame) else table(spark, name, rows)
            ).write.parquet(f"{path}/{name}.parquet")
        return str(path)

    return write_tables


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse(folder / "warehouse")
