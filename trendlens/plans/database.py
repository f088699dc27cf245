"""Jobs that write facts, summaries and the keyed warehouse table to a relational database."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlens.functions.measures import total
from trendlens.operators.facts import get_latest_date
from trendlens.operators.snapshots import chart_entries, fact_columns, with_valid_dates
from trendlens.plans.summaries import publish_summaries, side_by_side
from trendlens.plans.warehouse import REJECTED_FACT, insertion_report, new_videos
from trendlens.schemas import (
    CHANNEL_SUMMARY,
    CHART_KEY,
    COUNTRY_SUMMARY,
    FACT,
    WAREHOUSE_VIDEO,
)
from trendlens.sources import files
from trendlens.sources.dataset import read_facts, read_snapshots, read_warehouse
from trendlens.sources.jdbc import Database, JdbcTable, connection_properties
from trendlens.sources.tables import AppendableTable, ParquetTable
from trendlens.workspace import is_local_mode, new_scratch_path

URL_SETTING = "spark.trendlens.database.url"


def session_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.trendlens.database.url``, using credentials from the environment.

    If the setting is absent, fall back to a new database in the shared directory, using Spark's embedded
    Derby. Embedded Derby is limited to a single process, so a cluster must configure an external database.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url, connection_properties())
    scheme, _, db_path = files.qualify_path(
        spark, new_scratch_path(spark, "database")
    ).partition(":")
    if scheme != "file" or not is_local_mode(spark):
        raise ValueError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    return Database(f"jdbc:derby:{db_path};create=true", connections=4)


def summary_table(
    spark: SparkSession, database: Database, table_name: str, schema: StructType
) -> JdbcTable:
    """Return a JDBC table for the channel or country summary, written in ascending order of its measures."""
    return JdbcTable(spark, database, table_name, schema, order=schema.names[1:])


def warehouse_table(
    spark: SparkSession, database: Database, table_name: str
) -> JdbcTable:
    """Return the warehouse JDBC table, where the database enforces a unique, non-null ``video_id``."""
    return JdbcTable(spark, database, table_name, WAREHOUSE_VIDEO, key="video_id")


def load_warehouse(
    snapshots: DataFrame, warehouse: AppendableTable, rejects: AppendableTable
) -> None:
    """Insert the first chart entry of each new video and write all other entries to ``rejects``.

    Entries are ordered by date, ``object_key`` and position, all ascending. Snapshots without a valid
    date are ignored. Existing rows are never updated, so a rerun adds nothing to the warehouse.
    """
    row_id = F.struct("object_key", "position").alias("row_id")
    facts = chart_entries(with_valid_dates(snapshots)).select(*fact_columns(), row_id)
    warehouse.append(new_videos(warehouse.read(), facts, ["extract_date"], rejects))


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def chart_checksums(facts: DataFrame) -> DataFrame:
    """Compute per-chart checksums that detect nulls, arrays, long text or timestamps altered in transit."""
    return facts.groupBy(*CHART_KEY).agg(
        F.count("*").alias("fact_rows"),
        total("views").alias("total_views"),
        F.count_if(F.isnull("likes")).alias("null_likes"),
        F.count_if(F.isnull("tags")).alias("null_tag_lists"),
        total(F.array_size("tags")).alias("tag_count"),
        total(F.length("description")).alias("description_chars"),
        F.max("publish_time").alias("last_publish_time"),
    )


def database_append_and_scan(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Append the historical facts and then the latest day to a database table, and return its checksums.

    Returns one row per chart, computed from the rows read back. ``database`` and ``table_name`` default
    to the session's database and a new table.
    """
    table = JdbcTable(
        spark,
        database or session_database(spark),
        table_name or _unique_name("facts"),
        FACT,
    )
    facts = read_facts(spark, data_dir)
    is_latest = F.col("extract_date").eqNullSafe(get_latest_date(facts))
    table.append(facts.where(~is_latest))
    table.append(facts.where(is_latest))
    return chart_checksums(table.read())


def publish_stats_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    channel_table: str | None = None,
    country_table: str | None = None,
) -> DataFrame:
    """Publish both summaries to a database, first without and then with the latest day, and read them back.

    Returns one row per channel name and one per country, distinguished by ``summary``. The second publish
    fully overwrites the first. Defaults to new tables in the session's database.
    """
    database = database or session_database(spark)
    facts = read_facts(spark, data_dir)
    channels = summary_table(
        spark, database, channel_table or _unique_name("channels"), CHANNEL_SUMMARY
    )
    countries = summary_table(
        spark, database, country_table or _unique_name("countries"), COUNTRY_SUMMARY
    )
    publish_summaries(
        facts.where(~F.col("extract_date").eqNullSafe(get_latest_date(facts))),
        channels,
        countries,
    )
    publish_summaries(facts, channels, countries)
    return side_by_side(channels.read(), countries.read())


def load_warehouse_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Seed a new keyed database table from the warehouse, load all snapshots into it, and read it back.

    Returns one row per video in the table, with the number of its chart entries rejected as duplicate keys.
    ``database`` and ``table_name`` default to the session's database and a new table.
    """
    existing_videos = read_warehouse(spark, data_dir)
    table = warehouse_table(
        spark, database or session_database(spark), table_name or _unique_name("videos")
    )
    if not table.exists():
        table.append(existing_videos)
    rejects = ParquetTable(spark, new_scratch_path(spark, "rejects"), REJECTED_FACT)
    load_warehouse(read_snapshots(spark, data_dir), table, rejects)
    report_columns = ["extract_date", "country_code", "title", "views", "dislikes"]
    return insertion_report(
        existing_videos, table.read(), rejects.read(), report_columns
    )
