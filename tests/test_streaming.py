"""Test streaming jobs with out-of-order data, multiple micro-batches and failures between write and commit."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import (
    append_parquet_file,
    day,
    make_fact,
    make_df,
    item,
    run_timestamp,
    page,
    request,
    make_snapshot,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.concurrency import submit_selected_cases
from tests.odd_tables import generate_edge_case_tables
from trendlens.plans.extract import ingest
from trendlens.plans.repair import replace_charts
from trendlens.schemas import COUNTRY_ENTRY, FACT, PAGE_REQUEST, SNAPSHOT
from trendlens.sources.dataset import stream_table
from trendlens.sources.parts import BucketedTable
from trendlens.sources.tables import DatedTable
from trendlens.statements import load_statement
from trendlens.streaming import daily, facts, request_log, snapshots
from trendlens.streaming.runs import StreamRun

# Reference SQL statement name -> (source table, stream start function, target table factory).
JOBS = {
    "stream_channel_stats": ("chart_facts", facts.track_channel_summary, BucketedTable),
    "stream_weekly_country_stats": (
        "chart_facts",
        facts.track_weekly_summary,
        facts.weekly_table,
    ),
    "stream_view_milestones": ("chart_facts", facts.track_milestones, BucketedTable),
    "stream_current_charts": (
        "chart_snapshots",
        snapshots.track_current_charts,
        BucketedTable,
    ),
    "stream_request_failures": (
        "chart_pages",
        request_log.track_failures,
        request_log.failure_table,
    ),
    "stream_assemble_charts": (
        "chart_pages",
        request_log.track_whole_charts,
        request_log.chart_table,
    ),
}


class FailAfterWriteTable:
    """Table wrapper that raises after a write, failing the micro-batch before it is committed."""

    def __init__(self, table):
        self.table = table

    def __getattr__(self, name):
        def write_and_fail(*args):
            getattr(self.table, name)(*args)
            raise RuntimeError("stopped on purpose")

        return (
            write_and_fail
            if name in ("upsert", "replace_dates")
            else getattr(self.table, name)
        )


def append_and_run_stream(
    spark, name: str, base_dir: Path, rows: list[dict], stop: bool = False
):
    """Append rows as a Parquet file, process all available input, and return the target table's rows."""
    source_name, start_stream, table_factory = JOBS[name]
    append_parquet_file(base_dir, source_name, rows)
    table = table_factory(spark, str(base_dir / "table"))
    target = FailAfterWriteTable(table) if stop else table
    stream_run = StreamRun(str(base_dir / "run"))
    start_stream(
        stream_table(spark, str(base_dir), source_name), target, stream_run
    ).awaitTermination()
    return table.read().drop("day")


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    def check_recovery(name: str) -> None:
        base_dir = tmp_path_factory.mktemp(name)
        rows = generate_edge_case_tables()[JOBS[name][0]]
        random.Random(0).shuffle(rows)
        assert_matches_sql(
            append_and_run_stream(spark, name, base_dir, rows[0::3]),
            str(base_dir),
            load_statement(name),
        )
        with pytest.raises(Exception, match="stopped on purpose"):
            append_and_run_stream(spark, name, base_dir, rows[1::3], stop=True)
        assert_matches_sql(
            append_and_run_stream(spark, name, base_dir, rows[2::3]),
            str(base_dir),
            load_statement(name),
        )

    yield from submit_selected_cases(
        request, test_a_job_survives_a_stop, check_recovery
    )


@pytest.mark.parametrize("name", JOBS)
def test_a_job_survives_a_stop(interrupted_runs, name):
    interrupted_runs[name,].result()


def test_loads_snapshots_exactly_once_including_late_arrivals(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path / "facts"))
    for snapshot_rows in (
        [make_snapshot(5, "IE", ["a", "a"])],
        [make_snapshot(0, "IE", ["late"])],
        [],
    ):
        append_parquet_file(tmp_path, "chart_snapshots", snapshot_rows)
        snapshot_stream = stream_table(spark, str(tmp_path), "chart_snapshots")
        snapshots.start_fact_stream(
            snapshot_stream, table, StreamRun(str(tmp_path / "run"))
        ).awaitTermination()
    assert_same_rows(table.read().select("video_id"), [("a",), ("a",), ("late",)])


def test_loads_failed_chart_after_refetch(spark, tmp_path):
    stores = daily.ChartStores.under(spark, str(tmp_path))
    countries_df = make_df(spark, COUNTRY_ENTRY, [(0, "IE")])
    for body, expected_rows in (("{}", []), (page(["a", "b"]), [("a",), ("b",)])):
        ingest(
            make_df(spark, PAGE_REQUEST, [request(1, "IE", body)]),
            countries_df,
            stores.raw_zone,
            [day(0)],
        )
        daily.start_fact_load_stream(
            stores.raw_zone, stores.facts, StreamRun(str(tmp_path / "run"))
        ).awaitTermination()
        assert_same_rows(stores.facts.read().select("video_id"), expected_rows)


def test_summaries_reflect_reloaded_and_emptied_date_partitions(spark, tmp_path):
    stores = daily.ChartStores.under(spark, str(tmp_path))
    stores.facts.append(make_df(spark, FACT, [make_fact(1, "NO", "b", views=1)]))
    chart = [{"channel_name": "Ana", "view": "100"}]
    unaffected_row = (None, 1, 1.0, 0, 0.0, 0)
    for videos in (chart, chart, []):
        replace_charts(
            make_df(spark, SNAPSHOT, [make_snapshot(0, "IE", videos)]), stores.facts
        )
        daily.start_summary_refresh_stream(
            stores.facts, stores.summaries, StreamRun(str(tmp_path / "run"))
        ).awaitTermination()
        assert_same_rows(
            stores.summaries.channels.read(),
            [unaffected_row, *[("Ana", 100, 100.0, 0, 0.0, 1)] * len(videos)],
        )


def test_page_pipeline_updates_summaries_after_refetches_and_failure(
    spark, tmp_path, caplog
):
    stores = daily.ChartStores.under(spark, str(tmp_path))

    def run_and_collect_views(*rows: dict, stop: bool = False) -> dict:
        append_parquet_file(tmp_path, "chart_pages", list(rows))
        targets = (
            replace(stores, facts=FailAfterWriteTable(stores.facts)) if stop else stores
        )
        request_stream = stream_table(spark, str(tmp_path), "chart_pages")
        daily.start_page_pipeline_stream(
            request_stream, targets, StreamRun(str(tmp_path / "run"))
        ).awaitTermination()
        return dict(
            stores.summaries.countries.read()
            .select("country_code", "total_views")
            .collect()
        )

    assert run_and_collect_views(
        request(5, "IE", page([item("a", "Ana", "7")])), request(6, "NO", "{}")
    ) == {"IE": 7}
    assert "NO on 2024-01-01 (bad_body)" in caplog.text
    with pytest.raises(Exception, match="stopped on purpose"):
        run_and_collect_views(
            request(7, "NO", page([item("b", "Bo", "2")] * 2), run_id=2), stop=True
        )
    assert run_and_collect_views(request(1, "IE", None, http_status=503)) == {"NO": 4}
    assert_same_rows(
        stores.raw_zone.read().select("country_code", "videos.view"),
        [("IE", []), ("NO", ["2", "2"])],
    )


def test_current_charts_uses_latest_snapshot_for_same_date(spark, tmp_path):
    snapshot_rows = [
        make_snapshot(0, "IE", ["z", "z"], object_key="z"),
        make_snapshot(0, "IE", ["y"], object_key="a", written_at=run_timestamp(1)),
        make_snapshot(0, "IE", ["x"], object_key="b", written_at=run_timestamp(1)),
    ]
    assert_same_rows(
        append_and_run_stream(
            spark, "stream_current_charts", tmp_path, snapshot_rows
        ).select("video_id"),
        [("x",)],
    )


def test_running_stream_processes_appends_to_initially_empty_fact_table(
    spark, tmp_path
):
    table = DatedTable(spark, str(tmp_path / "facts"))
    target = BucketedTable(spark, str(tmp_path / "out"))
    table.append(make_df(spark, FACT, []))
    query = facts.track_milestones(
        table.appended_rows(), target, StreamRun(str(tmp_path / "run"), "1 second")
    )
    try:
        for day_offset in (5, 2):
            table.append(
                make_df(spark, FACT, [make_fact(day_offset, "IE", "a", views=100_000)])
            )
            query.processAllAvailable()
            assert_same_rows(
                target.read(), [("a", 100_000, day(day_offset), 100_000, 0)]
            )
    finally:
        query.stop()


def test_late_pages_complete_update_and_delete_charts(spark, tmp_path):
    def run_and_collect_charts(*rows: dict) -> dict:
        charts_df = append_and_run_stream(
            spark, "stream_assemble_charts", tmp_path, list(rows)
        )
        return dict(charts_df.select("country_code", "video_ids").collect())

    first_page = request(10, "IE", page(["a", {}], "x"))
    second_page = request(11, "IE", page(["c"]), "x")
    assert run_and_collect_charts(second_page, request(20, "NO", page(["n"]))) == {
        "NO": "n"
    }
    earlier_request = request(19, "NO", page(["earlier"]))
    assert run_and_collect_charts(first_page, second_page, earlier_request) == {
        "IE": "a,,c",
        "NO": "earlier",
    }
    assert (
        run_and_collect_charts(
            request(1, "IE", "{}", "x"), request(2, "NO", None, http_status=503)
        )
        == {}
    )
