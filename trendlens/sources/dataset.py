"""Readers for the five input tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens import schemas
from trendlens.sources.files import STREAM_OPTIONS

TABLES = {
    "chart_countries": schemas.COUNTRY_ENTRY,
    "chart_pages": schemas.PAGE_REQUEST,
    "chart_snapshots": schemas.SNAPSHOT,
    "chart_facts": schemas.FACT,
    "warehouse_videos": schemas.WAREHOUSE_VIDEO,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(TABLES[table]).options(**STREAM_OPTIONS)
    # Use a glob pattern so the path can match either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")


def with_row_ids(scan: DataFrame) -> DataFrame:
    """Add a deterministic ``row_id`` (row index and file path) to a plain Parquet scan."""
    return scan.withColumn(
        "row_id", F.struct("_metadata.row_index", "_metadata.file_path")
    )


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the configured country list as entered, without normalization."""
    return read_table(spark, data_dir, "chart_countries")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chart service request log."""
    return read_table(spark, data_dir, "chart_pages")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw zone, with one row per snapshot."""
    return read_table(spark, data_dir, "chart_snapshots")


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table, with one row per loaded chart entry."""
    return read_table(spark, data_dir, "chart_facts")


def read_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse table, with one row per video."""
    return read_table(spark, data_dir, "warehouse_videos")
