"""The command line: one command per job, and one that runs any query on a data folder."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendlens import schemas
from trendlens.catalog import named_queries
from trendlens.plans import repair, star
from trendlens.plans.archive import LIVE_DAYS, archive_days
from trendlens.plans.daily import DailySettings, run_pipeline_for_dates
from trendlens.plans.database import summary_table, warehouse_table
from trendlens.plans.extract import fetch_and_classify, ingest
from trendlens.plans.load import QUARANTINE, load, load_checked
from trendlens.plans.resume import Ledger, load_unfinished
from trendlens.plans.summaries import publish_summaries
from trendlens.plans.warehouse import merge_into
from trendlens.session import build_session
from trendlens.sources.chart_service import API_KEY_VARIABLE, ChartService
from trendlens.sources.jdbc import Database, JdbcTable, connection_properties
from trendlens.sources.parts import PartedTable
from trendlens.sources.raw_zone import RawZone
from trendlens.sources.tables import (
    DatedTable,
    FactTable,
    ParquetTable,
    ReplaceableTable,
    VersionedTable,
)

# Secrets come from the environment, so that they never show in a process list.
DATABASE_URL_ENV_VAR = "TRENDLENS_DATABASE_URL"

_DATABASE_PREFIX = "db:"
_TABLE_HELP = (
    f"a folder, or {_DATABASE_PREFIX}NAME for a table at ${DATABASE_URL_ENV_VAR}"
)
_OPTION_HELP = {
    "url": f"address of the chart service; its key is read from ${API_KEY_VARIABLE}",
    "countries": "country codes, separated by commas",
    "log": "folder of the request log",
    "raw": "folder of the raw zone",
    "ledger": "folder that records the finished dates",
    "facts": f"the fact table: {_TABLE_HELP}",
    "warehouse": _TABLE_HELP,
    "archive": "folder of the archived facts",
    "videos": "folder of the video versions",
    "appearances": "folder of the appearances",
    "channel-summary": _TABLE_HELP,
    "country-summary": _TABLE_HELP,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command."""
    logging.basicConfig(level=logging.WARNING)
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    else:
        options.run(spark or build_session(), options)


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Request today's charts and add the answers to the request log; failed countries are named."""
    service = ChartService(options.url, os.environ.get(API_KEY_VARIABLE, ""))
    countries = _build_countries_df(spark, options)
    request_log = _open_request_log(spark, options)
    fetch_and_classify(countries, service, options.today, int(time.time()), request_log)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn the logged responses into snapshots in the raw zone."""
    requests = _open_request_log(spark, options).read()
    ingest(
        requests,
        _build_countries_df(spark, options),
        RawZone(spark, options.raw),
        options.dates,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the snapshots to the fact table; with --quarantine, only their sound videos."""
    raw_zone = RawZone(spark, options.raw)
    facts = _open_fact_table(spark, options.facts)
    if options.quarantine:
        load_checked(
            raw_zone,
            facts,
            ParquetTable(spark, options.quarantine, QUARANTINE),
            options.dates,
        )
    else:
        load(raw_zone, facts, options.dates)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append every snapshot whose chart has no facts yet."""
    snapshots = RawZone(spark, options.raw).read()
    repair.append_missing_charts(snapshots, _open_fact_table(spark, options.facts))


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Let the snapshots replace the facts of their charts."""
    snapshots = RawZone(spark, options.raw).read(options.dates)
    repair.replace_charts(snapshots, _open_fact_table(spark, options.facts))


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load every date of the raw zone that the ledger doesn't list as finished."""
    facts = _open_fact_table(spark, options.facts)
    load_unfinished(RawZone(spark, options.raw), facts, Ledger(spark, options.ledger))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the channel and the country summary; with --archive, its facts count too."""
    facts = _open_existing_fact_table(spark, options).read()
    if options.archive:
        facts = facts.unionByName(PartedTable(spark, options.archive).read())
    publish_summaries(facts, *_open_summary_tables(spark, options))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the warehouse's one row per video up to date from the facts of some dates."""
    facts = _open_fact_table(spark, options.facts).read()
    place = _parse_database_address(options.warehouse)
    warehouse = (
        warehouse_table(spark, *place)
        if place
        else VersionedTable(spark, options.warehouse)
    )
    merge_into(warehouse, facts.where(facts["extract_date"].isin(options.dates)))


def _split(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the facts of some dates into the video and the appearance table of the star schema."""
    videos = ParquetTable(spark, options.videos, star.VIDEO_VERSION)
    appearances = DatedTable(spark, options.appearances, star.APPEARANCE)
    star.load_star(
        _open_existing_fact_table(spark, options).read(),
        options.dates,
        videos,
        appearances,
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move the facts of old days to the archive."""
    archive_days(
        _open_existing_fact_table(spark, options),
        PartedTable(spark, options.archive),
        options.keep_days,
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest, reload and publish in one go; with --url, fetch first."""
    settings = DailySettings(
        _build_countries_df(spark, options),
        RawZone(spark, options.raw),
        _open_fact_table(spark, options.facts),
        *_open_summary_tables(spark, options),
    )
    if options.url:
        _fetch(spark, options)
    run_pipeline_for_dates(
        _open_request_log(spark, options).read(), settings, options.dates
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a data folder, and show its first rows or write them all."""
    result = named_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(timezone.utc).date()
    parser = argparse.ArgumentParser(
        prog="trendlens", description="Trending-chart jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run, *required: str, dated: bool = False) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.set_defaults(run=run, today=today)
        for name in required:
            command.add_argument(f"--{name}", required=True, help=_OPTION_HELP[name])
        if dated:
            command.add_argument(
                "--dates",
                nargs="+",
                type=date.fromisoformat,
                default=[today],
                help="default: today",
            )
        return command

    summaries = ("channel-summary", "country-summary")
    add(_fetch, "url", "countries", "log")
    add(_ingest, "log", "countries", "raw", dated=True)
    add(_load, "raw", "facts", dated=True).add_argument(
        "--quarantine", help="folder for unsound videos"
    )
    add(_backfill, "raw", "facts")
    add(_reload, "raw", "facts", dated=True)
    add(_resume, "raw", "facts", "ledger")
    add(_publish, "facts", *summaries).add_argument(
        "--archive", help=_OPTION_HELP["archive"]
    )
    add(_merge, "facts", "warehouse", dated=True)
    add(_split, "facts", "videos", "appearances", dated=True)
    add(_archive, "facts", "archive").add_argument(
        "--keep-days", type=int, default=LIVE_DAYS
    )
    daily = add(_daily, "log", "countries", "raw", "facts", *summaries, dated=True)
    daily.add_argument("--url", help=_OPTION_HELP["url"])
    query = add(_query)
    query.add_argument("name", choices=sorted(named_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    commands.add_parser("list", help="List the queries.")
    return parser


def _build_countries_df(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    entries = list(enumerate(options.countries.split(",")))
    return spark.createDataFrame(entries, schemas.COUNTRY_ENTRY)


def _open_request_log(spark: SparkSession, options: argparse.Namespace) -> DatedTable:
    return DatedTable(spark, options.log, schemas.PAGE_REQUEST)


def _parse_database_address(address: str) -> tuple[Database, str] | None:
    """The database and the table name that an address stands for, unless it is a folder."""
    if not address.startswith(_DATABASE_PREFIX):
        return None
    database = Database(
        os.environ.get(DATABASE_URL_ENV_VAR, ""), connection_properties()
    )
    return database, address.removeprefix(_DATABASE_PREFIX)


def _open_fact_table(spark: SparkSession, address: str) -> FactTable:
    place = _parse_database_address(address)
    return (
        JdbcTable(spark, *place, schemas.FACT) if place else DatedTable(spark, address)
    )


def _open_existing_fact_table(
    spark: SparkSession, options: argparse.Namespace
) -> FactTable:
    facts = _open_fact_table(spark, options.facts)
    if not facts.exists():
        raise FileNotFoundError(f"There is no fact table at {options.facts}")
    return facts


def _open_summary_tables(
    spark: SparkSession, options: argparse.Namespace
) -> list[ReplaceableTable]:
    def table(address: str, schema: StructType) -> ReplaceableTable:
        place = _parse_database_address(address)
        return (
            summary_table(spark, *place, schema)
            if place
            else VersionedTable(spark, address)
        )

    return [
        table(options.channel_summary, schemas.CHANNEL_SUMMARY),
        table(options.country_summary, schemas.COUNTRY_SUMMARY),
    ]
