import os
from pathlib import Path

import pytest

from tests.builders import append_parquet_file, make_country_entries
from tests.odd_tables import write_edge_case_tables
from trendlens.session import build_session
from trendlens.sources.dataset import TABLES

JVM_OPTIONS = "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Marquesas",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={spark_dir}/derby.log",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create the data directory of a fresh installation: one country configured and no data fetched yet."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_parquet_file(
            data_dir,
            table,
            make_country_entries("IE") if table == "chart_countries" else [],
        )
    return str(data_dir)
