"""Tests for the chart client using stub transports. The URL, API key and responses are fake."""

import io
import urllib.error
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.builders import (
    MONDAY,
    append_parquet_file,
    make_country_entries,
    make_df,
    page,
)
from tests.comparing import assert_same_rows
from trendlens.plans.extract import fetch_and_classify, fetch_live_charts
from trendlens.schemas import COUNTRY_ENTRY, PAGE_REQUEST
from trendlens.sources import chart_service
from trendlens.sources.chart_service import (
    ChartService,
    fetch_pages,
    http_get,
    session_service,
)

URL = "https://charts.example/videos"
KEY = "made-up-key"


def make_stub_service() -> ChartService:
    responses = {
        ("IE", None): (200, page(["a", "b"], "x y")),
        ("IE", "x y"): (200, page(["a"], "")),
        ("NO", None): (200, page(["c"], "x")),
        ("NO", "x"): (403, f"The key {KEY} is over its quota"),
        ("KE", None): (200, page(["d"], "x")),
        ("KE", "x"): (200, page(["e"], "x")),
        ("FI", None): (200, "<html>"),
        ("SE", None): (200, page([])),
    }

    def transport(url: str, timeout_seconds: float):
        query = dict(parse_qsl(urlsplit(url).query))
        if query["regionCode"] == "ZZ":
            raise urllib.error.URLError(TimeoutError(url))
        return responses[query["regionCode"], query.get("pageToken")]

    return ChartService(URL, KEY, transport=transport)


def test_request_includes_fixed_params_page_token_and_timeout():
    calls = []

    def transport(url: str, timeout_seconds: float):
        calls.append((dict(parse_qsl(urlsplit(url).query)), timeout_seconds))
        return 200, page([], "next" if len(calls) == 1 else None)

    assert len(list(ChartService(URL, KEY, transport=transport).pages("IE"))) == 2
    base_params = {
        "chart": "mostPopular",
        "part": "snippet,contentDetails,statistics",
        "maxResults": "50",
        "regionCode": "IE",
        "key": KEY,
    }
    assert calls == [(base_params, 10), ({**base_params, "pageToken": "next"}, 10)]


def test_failures_are_isolated_per_country(spark):
    entries = make_country_entries("IE", "IE", " ", "NO", "KE", "FI", "SE", "ZZ")
    outcomes_df = fetch_and_classify(
        make_df(spark, COUNTRY_ENTRY, entries), make_stub_service(), MONDAY, 7
    )
    assert_same_rows(
        outcomes_df.select("country_code", "outcome", "video_count", "requests"),
        [
            ("IE", "complete", 3, 2),
            ("NO", "request_failed", 0, 2),
            ("KE", "loop", 0, 2),
            ("FI", "bad_body", 0, 1),
            ("SE", "complete", 0, 1),
            ("ZZ", "request_failed", 0, 1),
        ],
    )


def test_fetch_live_charts_uses_configured_service_and_logs_failed_countries(
    spark, tmp_path, monkeypatch, caplog
):
    session = spark.newSession()
    append_parquet_file(tmp_path, "chart_countries", make_country_entries("IE", "NO"))
    with pytest.raises(ValueError, match=chart_service.URL_SETTING):
        fetch_live_charts(session, str(tmp_path))
    session.conf.set(chart_service.URL_SETTING, URL)
    monkeypatch.setenv(chart_service.API_KEY_VARIABLE, KEY)
    assert session_service(session) == ChartService(URL, KEY, transport=http_get)

    service = session_service(session, make_stub_service().transport)
    outcomes_df = fetch_live_charts(session, str(tmp_path), service, MONDAY)
    assert_same_rows(
        outcomes_df.select("country_code", "outcome"),
        [("IE", "complete"), ("NO", "request_failed")],
    )
    assert "NO on 2024-01-01 (request_failed)" in caplog.text and KEY not in caplog.text


def test_request_log_records_errors_without_leaking_api_key(spark):
    countries_df = make_df(spark, COUNTRY_ENTRY, make_country_entries("NO", "ZZ"))
    log_df = fetch_pages(countries_df, make_stub_service(), MONDAY, 7, tasks=2)
    rows = log_df.collect()
    assert log_df.schema.simpleString() == PAGE_REQUEST.simpleString()
    assert {(row.http_status, row.error) for row in rows} == {
        (200, None),
        (403, "HTTPError"),
        (None, "Timeout"),
    }
    assert KEY not in repr(rows) + repr(make_stub_service())


def test_collecting_log_twice_does_not_repeat_requests(spark, tmp_path):
    calls_path = tmp_path / "calls"

    def transport(url: str, timeout_seconds: float):
        with calls_path.open("a") as calls_file:
            calls_file.write("x")
        return 200, '{"items": []}'

    countries_df = make_df(spark, COUNTRY_ENTRY, make_country_entries("IE"))
    log_df = fetch_pages(
        countries_df, ChartService(URL, KEY, transport=transport), MONDAY, 7, tasks=2
    )
    assert log_df.collect() == log_df.collect() and calls_path.read_text() == "x"


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get(URL, 10) == (429, "slow down")


@pytest.mark.parametrize(("url", "key"), [("", KEY), (URL, " ")])
def test_rejects_blank_url_or_api_key(url, key):
    with pytest.raises(ValueError):
        ChartService(url, key)
