"""End-to-end daily pipeline: extract, load and publish."""

from collections.abc import Collection
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators.countries import configured_countries
from trendlens.operators.facts import filter_not_null
from trendlens.plans.extract import IngestReport, ingest
from trendlens.plans.repair import replace_charts, create_working_copy
from trendlens.plans.summaries import publish_summaries
from trendlens.schemas import CHART_KEY
from trendlens.sources.dataset import read_countries, read_facts, read_pages
from trendlens.sources.raw_zone import RawZone
from trendlens.sources.tables import (
    FactTable,
    ReplaceableTable,
    VersionedTable,
    distinct_dates,
)
from trendlens.workspace import new_scratch_path


@dataclass(frozen=True)
class DailySettings:
    """Countries and output destinations for a daily run. All fields are required."""

    countries: DataFrame
    raw_zone: RawZone
    facts: FactTable
    channel_summary: ReplaceableTable
    country_summary: ReplaceableTable

    def __post_init__(self) -> None:
        missing = [
            setting.name
            for setting in fields(self)
            if getattr(self, setting.name) is None
        ]
        if missing:
            raise ValueError(f"Missing settings: {', '.join(missing)}")
        if configured_countries(self.countries).isEmpty():
            raise ValueError("No country is configured")


def run_pipeline_for_dates(
    requests: DataFrame, settings: DailySettings, dates: Collection[date]
) -> IngestReport:
    """Ingest ``dates`` from the request log, load the facts and publish the summaries. Safe to rerun.

    Stages run sequentially and exchange data through storage. If all fetches for a chart failed,
    its existing facts are left unchanged.
    """
    report = ingest(requests, settings.countries, settings.raw_zone, dates)
    fetched_chart_keys = filter_not_null(report.charts, "run_id").select(*CHART_KEY)
    replace_charts(settings.raw_zone.read(dates), settings.facts, fetched_chart_keys)
    publish_summaries(
        settings.facts.read(), settings.channel_summary, settings.country_summary
    )
    return report


def run_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every date in the request log against a copy of the facts and return the channel summary.

    A complete fetch overwrites its chart's stored facts, even if the fetch is empty. Charts without a
    complete fetch and countries that aren't configured keep their existing facts.
    """
    requests = read_pages(spark, data_dir)
    output_dir = new_scratch_path(spark, "daily")
    settings = DailySettings(
        countries=read_countries(spark, data_dir),
        raw_zone=RawZone(spark, f"{output_dir}/raw"),
        facts=create_working_copy(read_facts(spark, data_dir)),
        channel_summary=VersionedTable(spark, f"{output_dir}/channels"),
        country_summary=VersionedTable(spark, f"{output_dir}/countries"),
    )
    run_pipeline_for_dates(requests, settings, distinct_dates(requests))
    return settings.channel_summary.read()
