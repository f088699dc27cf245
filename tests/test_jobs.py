"""Tests of batch job output, recovery from interruption and rerun behaviour."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_country_entries,
    day,
    make_fact,
    make_df,
    item,
    run_timestamp,
    page,
    request,
    make_snapshot,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from trendlens import schemas
from trendlens.operators.snapshots import to_facts
from trendlens.plans import archive, export, load, repair, star
from trendlens.plans.daily import DailySettings, run_pipeline_for_dates
from trendlens.plans.extract import ingest
from trendlens.plans.resume import Ledger, LoadStopped, load_unfinished
from trendlens.sources.dataset import read_facts, read_snapshots
from trendlens.sources.parts import PartedTable
from trendlens.sources.raw_zone import RawZone, SnapshotArchive
from trendlens.sources.tables import (
    DatedTable,
    ParquetTable,
    VersionedTable,
    distinct_dates,
)


@pytest.fixture
def raw_zone(spark, tmp_path) -> RawZone:
    return RawZone(spark, str(tmp_path / "raw"))


@pytest.fixture
def facts(spark, tmp_path) -> DatedTable:
    return DatedTable(spark, str(tmp_path / "facts"))


@pytest.fixture
def settings(spark, tmp_path, raw_zone, facts) -> DailySettings:
    return DailySettings(
        make_df(
            spark, schemas.COUNTRY_ENTRY, make_country_entries("IE", "NO", "KE", " ")
        ),
        raw_zone,
        facts,
        VersionedTable(spark, str(tmp_path / "channels")),
        VersionedTable(spark, str(tmp_path / "countries")),
    )


def video_ids(table) -> list[str]:
    return sorted(row.video_id for row in table.read().collect())


def test_ingest_reports_errors_and_failed_rerun_preserves_chart(
    spark, settings, raw_zone
):
    def run_ingest(*requests):
        log_df = make_df(spark, schemas.PAGE_REQUEST, list(requests))
        report = ingest(log_df, settings.countries, raw_zone, [day(0)])
        return report, dict(
            raw_zone.read().select("country_code", "videos.video_id").collect()
        )

    ids = [f"v{i}" for i in range(120)]
    report, charts = run_ingest(
        request(1, "IE", page(ids[100:]), "b"),
        request(2, "IE", page(ids[:50], "z")),
        request(3, "IE", page(ids[50:100], "b"), "z"),
        request(4, "NO", page(["partial"], "z")),
        request(5, "NO", None, "z", http_status=None, error="Timeout"),
        request(6, "UY", page(["not configured"])),
        request(7, "KE", page(["another day"]), extract_date=day(1)),
    )
    assert charts == {"IE": ids, "NO": [], "KE": []}
    assert report.problem_counts() == {"request_failed": 1, "blank_country": 1}

    # A corrupt JSON file (synthetic) must not block the rerun that overwrites it.
    Path(raw_zone.path, "2024-01-01", "KE.json").write_text('{"country_co')
    _, charts = run_ingest(
        request(8, "IE", "{}", run_id=2), request(9, "NO", page(["n"]), run_id=2)
    )
    assert charts == {"IE": ids, "NO": ["n"], "KE": []}


def test_load_appends_only_requested_dates(spark, raw_zone, facts):
    snapshots = [
        make_snapshot(0, "IE", ["a", "a"]),
        make_snapshot(1, "IE", ["b"]),
        make_snapshot(2, "IE", []),
    ]
    raw_zone.write(make_df(spark, schemas.SNAPSHOT, snapshots))
    load.load(raw_zone, facts, [day(2)])
    assert facts.read().isEmpty() and facts.read().columns == schemas.FACT.names
    for offset in (0, 1, 1):
        load.load(raw_zone, facts, [day(offset)])
    assert video_ids(facts) == ["a", "a", "b", "b"]


def test_every_video_is_either_loaded_or_quarantined_once(
    spark, odd_dir, tmp_path, facts
):
    snapshots_df = read_snapshots(spark, odd_dir)
    quarantine = ParquetTable(spark, str(tmp_path / "quarantine"), load.QUARANTINE)
    load.load_checked(SnapshotArchive(snapshots_df), facts, quarantine, dates=None)
    quarantined_df = to_facts(quarantine.read().withColumn("videos", F.array("video")))
    assert not facts.read().isEmpty() and not quarantined_df.isEmpty()
    assert_same_rows(facts.read().union(quarantined_df), to_facts(snapshots_df))


def test_snapshot_overwrite_during_checked_load_loses_no_videos(
    spark, tmp_path, raw_zone, facts
):
    def write_snapshot(videos: list) -> None:
        raw_zone.write(
            make_df(spark, schemas.SNAPSHOT, [make_snapshot(0, "IE", videos)])
        )

    class SnapshotOverwritingTable:
        def append(self, df):
            facts.append(df)
            write_snapshot(["a", "b"])

    write_snapshot(["a", {"video_id": "b", "view": "n/a"}])
    quarantine = ParquetTable(spark, str(tmp_path / "quarantine"), load.QUARANTINE)
    load.load_checked(raw_zone, SnapshotOverwritingTable(), quarantine, [day(0)])
    assert video_ids(facts) == ["a"]
    assert quarantine.read().select("video.video_id", "reasons").collect() == [
        ("b", ["bad_view"])
    ]


def test_exported_records_decode_to_source_videos(spark, odd_dir, tmp_path):
    null_video = dict.fromkeys(schemas.VIDEO.names)
    expected = {
        (row["object_key"], position): {**null_video, **(video or {})}
        for row in generate_edge_case_tables()["chart_snapshots"]
        for position, video in enumerate(row["videos"] or [], start=1)
    }
    rows = export.export_records(
        read_snapshots(spark, odd_dir), str(tmp_path / "out")
    ).collect()
    assert len(rows) == len(expected)
    for row in rows:
        video = expected[row.object_key, row.position]
        assert list(json.loads(row.record).items()) == list(video.items())
        assert (row.video_id, row.null_fields) == (
            video["video_id"],
            list(video.values()).count(None),
        )
    lines = [
        line
        for path in tmp_path.glob("out/part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert sorted(lines) == sorted(row.record.encode() for row in rows)


@pytest.mark.parametrize("stop_on", [0, 2])
def test_interrupted_load_resumes_without_loss_or_duplication(
    spark, tmp_path, raw_zone, facts, stop_on
):
    snapshots = [
        make_snapshot(0, "IE", ["a", "a"]),
        make_snapshot(1, "IE", None),
        make_snapshot(2, "IE", ["c"]),
    ]
    raw_zone.write(make_df(spark, schemas.SNAPSHOT, snapshots))
    ledger = Ledger(spark, str(tmp_path / "ledger"))

    def interrupt_load(dates):
        if day(stop_on) in dates:
            raise LoadStopped

    with pytest.raises(LoadStopped):
        load_unfinished(
            raw_zone, facts, ledger, dates_per_step=1, after_write=interrupt_load
        )
    assert ledger.dates() == {day(offset) for offset in range(stop_on)}
    assert load_unfinished(raw_zone, facts, ledger) == [
        day(offset) for offset in range(stop_on, 3)
    ]
    assert load_unfinished(raw_zone, facts, ledger) == []
    assert video_ids(facts) == ["a", "a", "c"]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (repair.append_missing_charts, ["added", "emptied", "neighbour", "old", "old"]),
        (repair.replace_charts, ["added", "neighbour", "new"]),
    ],
)
def test_repair_jobs_are_idempotent(spark, facts, job, expected):
    existing_rows = [
        *[make_fact(0, "IE", "old")] * 2,
        make_fact(0, "NO", "neighbour"),
        make_fact(1, "IE", "emptied"),
    ]
    snapshots = [
        make_snapshot(0, "IE", ["new"]),
        make_snapshot(1, "IE", []),
        make_snapshot(0, "KE", ["added"]),
    ]
    facts.append(make_df(spark, schemas.FACT, existing_rows))
    for _ in range(2):
        job(make_df(spark, schemas.SNAPSHOT, snapshots), facts)
        assert video_ids(facts) == expected


def test_deduplication_keeps_rows_intact_and_quarantines_null_ids(
    spark, odd_dir, tmp_path
):
    source_df = read_facts(spark, odd_dir)
    repaired, quarantine = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("repaired", "aside")
    )
    repair.write_repaired(source_df, repaired, quarantine)
    assert repaired.read().exceptAll(source_df).isEmpty()
    assert_same_rows(quarantine.read(), source_df.where("video_id IS NULL"))
    assert_same_rows(repair.deduplicate_facts(repaired.read()), repaired.read())


def test_daily_pipeline_is_idempotent(spark, settings, facts):
    existing_rows = [
        make_fact(0, code, f"old {code}", channel_name="Old", views=1)
        for code in ("IE", "NO", "KE")
    ]
    facts.append(make_df(spark, schemas.FACT, existing_rows))
    requests = [
        request(1, "IE", page([item("new", "New", "12.7")])),
        request(2, "NO", None, http_status=500),
        request(3, "KE", page([])),
    ]
    for _ in range(2):
        run_pipeline_for_dates(
            make_df(spark, schemas.PAGE_REQUEST, requests), settings, [day(0)]
        )
        assert video_ids(facts) == ["new", "old NO"]
        assert_same_rows(
            settings.country_summary.read(),
            [("IE", 12, 12.0, 0, 0.0), ("NO", 1, 1.0, 0, 0.0)],
        )


def test_missing_settings_fail_before_anything_is_written(spark, settings, tmp_path):
    with pytest.raises(ValueError, match="facts, country_summary"):
        replace(settings, facts=None, country_summary=None)
    for codes in ([], ["", " "]):
        with pytest.raises(ValueError, match="No country"):
            replace(
                settings,
                countries=make_df(
                    spark, schemas.COUNTRY_ENTRY, make_country_entries(*codes)
                ),
            )
    for storage_cls in (RawZone, DatedTable, VersionedTable):
        with pytest.raises(ValueError, match="needs a path"):
            storage_cls(spark, " ")
    assert not list(tmp_path.iterdir())


def test_unquoted_decimal_counters_are_parsed_end_to_end(spark, settings):
    body = '{"items": [{"statistics": {"viewCount": 12345678.9, "likeCount": 20000000.0}}]}'
    run_pipeline_for_dates(
        make_df(spark, schemas.PAGE_REQUEST, [request(1, "IE", body)]),
        settings,
        [day(0)],
    )
    assert_same_rows(
        settings.country_summary.read(),
        [("IE", 12345678, 12345678.0, 20000000, 20000000.0)],
    )


def test_star_schema_reconstructs_facts_and_keeps_keys_stable(spark, odd_dir, tmp_path):
    near_duplicates = [
        make_fact(0, "IE", "a", publish_time=run_timestamp(0, seconds))
        for seconds in (0, 1e-6)
    ]
    source_df = read_facts(spark, odd_dir).union(
        make_df(spark, schemas.FACT, near_duplicates)
    )
    videos = ParquetTable(spark, str(tmp_path / "videos"), star.VIDEO_VERSION)
    appearances = DatedTable(spark, str(tmp_path / "appearances"), star.APPEARANCE)
    dates = distinct_dates(source_df)
    star.load_star(source_df, dates[::2], videos, appearances)
    initial_versions_df = videos.read()
    star.load_star(source_df, dates, videos, appearances)
    assert initial_versions_df.exceptAll(videos.read()).isEmpty()
    assert_same_rows(
        star.denormalize_facts(videos.read(), appearances.read()), source_df
    )


@pytest.mark.parametrize("days_cleared", [0, 1, 2])
def test_archive_recovers_from_interruption_and_handles_late_arriving_rows(
    spark, tmp_path, facts, days_cleared
):
    class FailingTable(DatedTable):
        def replace_dates(self, df, dates):
            super().replace_dates(df, dates[:days_cleared])
            raise LoadStopped

    archive_table = PartedTable(spark, str(tmp_path / "archive"))
    rows = [
        make_fact(offset, "IE", video_id)
        for offset, video_id in [(0, "a"), (0, "a"), (1, "b"), (2, "c"), (4, "d")]
    ]
    facts.append(make_df(spark, schemas.FACT, rows))
    with pytest.raises(LoadStopped):
        archive.archive_days(
            FailingTable(spark, facts.path), archive_table, keep_days=3
        )
    archive.archive_days(facts, archive_table, keep_days=3)
    assert (video_ids(archive_table), video_ids(facts)) == (["a", "a", "b"], ["c", "d"])
    facts.append(make_df(spark, schemas.FACT, rows[:2]))
    assert archive.archive_days(facts, archive_table, keep_days=3) == [day(0)]
    assert (video_ids(archive_table), video_ids(facts)) == (
        ["a", "a", "a", "a", "b"],
        ["c", "d"],
    )
