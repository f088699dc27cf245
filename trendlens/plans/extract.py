"""Extract job: combine paginated responses into one JSON snapshot per date and configured country."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.json_text import arrays_to_json
from trendlens.functions.responses import concat_ids, video_count
from trendlens.operators import fetches
from trendlens.operators.countries import blank_entries, expected_charts
from trendlens.schemas import CHART_KEY, PAGE_REQUEST
from trendlens.sources.chart_service import (
    URL_SETTING,
    ChartService,
    fetch_pages,
    session_service,
)
from trendlens.sources.dataset import read_countries, read_pages
from trendlens.sources.raw_zone import RawZone, object_key
from trendlens.sources.tables import AppendableTable, DatedTable, distinct_dates
from trendlens.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

_MAX_LOGGED_FAILURES = 200


@dataclass(frozen=True)
class IngestReport:
    """Summary of an extract run. Contains no URLs, response bodies or error messages, and so no credentials.

    ``charts`` lists every expected chart with its ``object_key`` and source ``run_id``, which is
    null if no fetch completed.
    """

    charts: DataFrame
    failed_fetches: DataFrame
    blank_countries: DataFrame

    def problem_counts(self) -> dict[str, int]:
        """Return the number of failed fetches per outcome and the number of blank country entries."""
        blanks = self.blank_countries.select(F.lit("blank_country").alias("outcome"))
        problems = self.failed_fetches.select("outcome").union(blanks)
        return dict(problems.groupBy("outcome").count().collect())


def ingest(
    requests: DataFrame,
    countries: DataFrame,
    raw_zone: RawZone,
    dates: Collection[date],
) -> IngestReport:
    """Write a snapshot for every configured country on each of ``dates``.

    Each chart is built from its latest complete fetch. A country without one gets an empty snapshot, never
    a partial one, and only if no snapshot exists yet, so a failed rerun can't overwrite a valid chart.
    """
    requests = requests.where(F.col("extract_date").isin(list(dates)))
    traversed_pages = materialize(fetches.traverse_pages(requests))
    existing_keys = raw_zone.keys(dates).withColumn("is_stored", F.lit(True))
    charts = materialize(
        expected_charts(countries, dates)
        .withColumn("object_key", object_key())
        .join(fetches.latest_complete_runs(traversed_pages), CHART_KEY, "left")
        .join(existing_keys, "object_key", "left")
    )
    write_snapshots(
        requests,
        traversed_pages,
        charts.where("run_id IS NOT NULL OR is_stored IS NULL"),
        raw_zone,
    )
    report = IngestReport(
        charts=charts.select(*CHART_KEY, "object_key", "run_id"),
        failed_fetches=fetches.filter_failed_fetches(
            fetches.classify_fetches(requests, traversed_pages)
        ),
        blank_countries=blank_entries(countries),
    )
    log_failures(report.failed_fetches)
    if not report.blank_countries.isEmpty():
        log.warning("The country list has blank entries, which were skipped")
    return report


def write_snapshots(
    requests: DataFrame,
    traversed_pages: DataFrame,
    charts: DataFrame,
    raw_zone: RawZone,
) -> None:
    """Write each chart's snapshot from the fetch with its ``run_id``, or an empty snapshot if that is null."""
    raw_zone.write(
        fetches.assemble_charts(requests, traversed_pages, charts).withColumns(
            {
                "object_key": object_key(),
                "extract_date": F.col("extract_date").cast("string"),
            }
        )
    )


def log_failures(failed_fetches: DataFrame) -> None:
    """Log the country, date and cause of up to ``_MAX_LOGGED_FAILURES`` failed fetches and count the rest."""
    rows = failed_fetches.orderBy(*CHART_KEY, "run_id").take(_MAX_LOGGED_FAILURES + 1)
    lines = [
        f"{row.country_code} on {row.extract_date} ({row.outcome})"
        for row in rows[:_MAX_LOGGED_FAILURES]
    ]
    if len(rows) > _MAX_LOGGED_FAILURES:
        lines.append(f"and {failed_fetches.count() - _MAX_LOGGED_FAILURES} more")
    if lines:
        log.warning("These fetches failed: %s", ", ".join(lines))


def fetch_and_classify(
    countries: DataFrame,
    service: ChartService,
    run_date: date,
    run_id: int,
    request_log: AppendableTable | None = None,
) -> DataFrame:
    """Fetch the current chart for every configured country, log failures, and return each fetch's outcome."""
    requests = fetch_pages(countries, service, run_date, run_id)
    if request_log is not None:
        request_log.append(requests)
    outcomes = materialize(
        fetches.classify_fetches(requests, fetches.traverse_pages(requests))
    )
    log_failures(fetches.filter_failed_fetches(outcomes))
    return outcomes


def fetch_live_charts(
    spark: SparkSession,
    data_dir: str,
    service: ChartService | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Fetch today's chart for every configured country and return each fetch's outcome.

    Returns one row per country. ``service`` defaults to the one at ``spark.trendlens.service.url``, using
    the API key in ``TRENDLENS_API_KEY``. Responses are written to a new request log with ``run_id`` 1.
    """
    service = service or session_service(spark)
    if service is None:
        raise ValueError(f"Set {URL_SETTING} to the address of the chart service")
    request_log = DatedTable(spark, new_scratch_path(spark, "requests"), PAGE_REQUEST)
    run_date = run_date or datetime.now(timezone.utc).date()
    return fetch_and_classify(
        read_countries(spark, data_dir), service, run_date, 1, request_log
    )


def ingest_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every date in the request log into a new raw zone and list the snapshots written.

    Returns one row per logged date and configured country. ``run_id`` identifies the chart's source run,
    and is null if the snapshot is empty because no fetch completed.
    """
    requests = read_pages(spark, data_dir)
    raw_zone = RawZone(spark, new_scratch_path(spark, "raw"))
    report = ingest(
        requests, read_countries(spark, data_dir), raw_zone, distinct_dates(requests)
    )
    written_snapshots = raw_zone.read().select(
        "object_key",
        video_count(F.col("videos")).alias("video_count"),
        concat_ids(F.col("videos.video_id")).alias("video_ids"),
    )
    return report.charts.join(written_snapshots, "object_key").select(
        *CHART_KEY, "object_key", "run_id", "video_count", "video_ids"
    )


def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each item of every valid page into a video row, with arrays serialized as JSON strings.

    A page is valid if it has status 200 and is a JSON object with an ``items`` array. Duplicate requests
    are counted once. Values are not validated yet, so counters are still strings.
    """
    return arrays_to_json(fetches.page_videos(read_pages(spark, data_dir)))
