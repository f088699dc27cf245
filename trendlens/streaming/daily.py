"""Streaming version of the daily pipeline. Refetching or reloading a chart overwrites its previous output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.operators import fetches
from trendlens.plans.extract import log_failures, write_snapshots
from trendlens.plans.repair import replace_charts
from trendlens.plans.summaries import RunningSummaries
from trendlens.schemas import BIGINT, CHART_KEY, DATE, TEXT, record
from trendlens.sources.dataset import stream_table
from trendlens.sources.parts import PartedTable
from trendlens.sources.raw_zone import RawZone
from trendlens.sources.tables import (
    DatedTable,
    FactTable,
    VersionedTable,
    distinct_dates,
)
from trendlens.streaming.runs import DistinctRowStore, StreamRun
from trendlens.workspace import materialize, new_scratch_path

FETCH_OUTCOME = record(
    run_id=BIGINT, extract_date=DATE, country_code=TEXT, outcome=TEXT
)


def start_fact_load_stream(
    raw_zone: RawZone, facts: FactTable, run: StreamRun
) -> StreamingQuery:
    """Start a stream that loads each new or rewritten snapshot into the fact table, including late arrivals."""

    def load_batch(batch: DataFrame, _: int) -> None:
        charts = materialize(batch.distinct())
        replace_charts(raw_zone.read(distinct_dates(charts)), facts, charts)

    return run.start(raw_zone.changes().writeStream.foreachBatch(load_batch))


def start_summary_refresh_stream(
    facts: DatedTable, summaries: RunningSummaries, run: StreamRun
) -> StreamingQuery:
    """Start a stream that syncs both summaries with the fact table, including overwritten or truncated dates."""

    def refresh_summaries(batch: DataFrame, _: int) -> None:
        summaries.refresh(facts.read(), distinct_dates(batch))

    return run.start(facts.changed_dates().writeStream.foreachBatch(refresh_summaries))


@dataclass(frozen=True)
class ChartStores:
    """Sinks for :func:`start_page_pipeline_stream`. ``outcomes`` records the result of every fetch."""

    raw_zone: RawZone
    facts: FactTable
    summaries: RunningSummaries
    outcomes: DatedTable

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "ChartStores":
        """Create file-backed stores under a single root folder."""
        summary_tables = (
            VersionedTable(spark, f"{folder}/{name}")
            for name in ("channels", "countries")
        )
        return cls(
            RawZone(spark, f"{folder}/raw"),
            DatedTable(spark, f"{folder}/facts"),
            RunningSummaries(PartedTable(spark, f"{folder}/sums"), *summary_tables),
            DatedTable(spark, f"{folder}/outcomes", FETCH_OUTCOME),
        )


def start_page_pipeline_stream(
    requests: DataFrame, stores: ChartStores, run: StreamRun
) -> StreamingQuery:
    """Start a stream that processes each micro-batch of responses into snapshots, facts and both summaries.

    Charts affected by a batch are recomputed from their full request history. A chart stays empty until
    one of its fetches is complete. Every step overwrites its output, so replaying a batch on restart is idempotent.
    """
    request_store = DistinctRowStore(
        PartedTable(requests.sparkSession, f"{run.folder}/seen"),
        "extract_date",
        "country_code",
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        affected = request_store.add(batch)
        traversed_pages = materialize(fetches.traverse_pages(affected.rows))
        changed_keys = batch.select(*CHART_KEY).distinct()
        charts = materialize(
            changed_keys.join(
                fetches.latest_complete_runs(traversed_pages), CHART_KEY, "left"
            )
        )
        write_snapshots(affected.rows, traversed_pages, charts, stores.raw_zone)
        replace_charts(
            stores.raw_zone.read(affected.dates), stores.facts, charts.drop("run_id")
        )
        stores.summaries.refresh(stores.facts.read(), affected.dates)

        outcomes = materialize(
            fetches.classify_fetches(affected.rows, traversed_pages).select(
                FETCH_OUTCOME.names
            )
        )
        affected.replace_results(stores.outcomes, outcomes)
        log_failures(
            fetches.filter_failed_fetches(outcomes).join(charts, CHART_KEY, "left_semi")
        )

    return run.start(requests.writeStream.foreachBatch(process_batch))


def stream_pages_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline from the request log to the summaries and return per-country statistics.

    Returns one row per country in the log, with its fact row count and published total views. ``failed_dates``
    lists the dates on which the country had no complete fetch.
    """
    folder = new_scratch_path(spark, "stream")
    stores = ChartStores.under(spark, folder)
    start_page_pipeline_stream(
        stream_table(spark, data_dir, "chart_pages"), stores, StreamRun(folder)
    ).awaitTermination()
    is_fetched = F.bool_or(F.col("outcome") == fetches.COMPLETE).alias("is_fetched")
    failed_dates = F.collect_list(
        F.when(~F.col("is_fetched"), F.col("extract_date").cast("string"))
    )
    fact_counts = (
        stores.facts.read().groupBy("country_code").agg(F.count("*").alias("fact_rows"))
    )
    return (
        stores.outcomes.read()
        .groupBy(*CHART_KEY)
        .agg(is_fetched)
        .groupBy("country_code")
        .agg(F.array_join(F.sort_array(failed_dates), ",").alias("failed_dates"))
        .join(fact_counts, "country_code", "left")
        .join(stores.summaries.countries.read(), "country_code", "left")
        .select("country_code", "fact_rows", "total_views", "failed_dates")
        .fillna(0)
    )
