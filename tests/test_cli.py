"""End-to-end tests of the CLI commands on a small request log."""

import re
import uuid
from pathlib import Path

import pytest

from tests.builders import make_df, item, page, request
from tests.comparing import assert_same_rows
from trendlens import cli, schemas
from trendlens.catalog import named_queries
from trendlens.sources.tables import DatedTable, VersionedTable

EXPECTED_CHANNEL_SUMMARY = [("Ana", 30, 15.0, 0, 0.0, 2)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with the test's temporary directory."""
    body = page([item("a", "Ana", "10"), item("b", "Ana", "20")])
    log_table = DatedTable(spark, str(tmp_path / "log"), schemas.PAGE_REQUEST)
    log_table.append(make_df(spark, schemas.PAGE_REQUEST, [request(1, "IE", body)]))
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
    )


def test_pipeline_stages_run_individually(spark, tmp_path, run):
    run("ingest --log @/log --countries IE,NO --raw @/raw --dates 2024-01-01")
    run("load --raw @/raw --facts @/facts --dates 2024-01-01")
    run("load --raw @/raw --facts @/facts --dates 2024-01-01 --quarantine @/quarantine")
    run("backfill --raw @/raw --facts @/facts")
    run("reload --raw @/raw --facts @/facts --dates 2024-01-01")
    run("resume --raw @/raw --facts @/facts --ledger @/ledger")
    run(
        "publish --facts @/facts --channel-summary @/channels --country-summary @/countries"
    )
    assert_same_rows(
        VersionedTable(spark, str(tmp_path / "channels")).read(),
        EXPECTED_CHANNEL_SUMMARY,
    )
    run("merge --facts @/facts --warehouse @/videos --dates 2024-01-01")
    assert VersionedTable(spark, str(tmp_path / "videos")).read().count() == 2
    run(
        "split --facts @/facts --videos @/versions --appearances @/appearances --dates 2024-01-01"
    )
    assert spark.read.parquet(str(tmp_path / "appearances")).count() == 2
    run("archive --facts @/facts --archive @/archive --keep-days 1")
    run(
        "publish --facts @/facts --archive @/archive --channel-summary @/channels --country-summary @/countries"
    )
    assert_same_rows(
        VersionedTable(spark, str(tmp_path / "channels")).read(),
        EXPECTED_CHANNEL_SUMMARY,
    )


def test_publish_fails_without_writing_when_fact_table_is_missing(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(
            "publish --facts @/nowhere --channel-summary @/channels --country-summary @/countries"
        )
    assert not (tmp_path / "channels").exists()


def test_fetch_requires_api_key(run, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="API key"):
        run("fetch --url https://charts.example/videos --countries IE --log @/log")


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^### (\w+)$", query_docs, re.MULTILINE)) == sorted(
        named_queries()
    )
