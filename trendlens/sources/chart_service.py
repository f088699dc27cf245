"""Fetch charts from the remote service and return the responses as request log rows."""

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import partial
from http.client import HTTPException
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlens.operators.countries import configured_countries
from trendlens.schemas import FETCH_KEY, PAGE_REQUEST
from trendlens.workspace import materialize

URL_SETTING = "spark.trendlens.service.url"
# Read the API key from the environment to keep it out of process lists and event logs.
API_KEY_VARIABLE = "TRENDLENS_API_KEY"

# Query parameters sent with every chart request.
CHART_PARAMETERS = {
    "chart": "mostPopular",
    "part": "snippet,contentDetails,statistics",
    "maxResults": 50,
}

_RESPONSE_COLUMNS = (
    "country_code",
    "page_token",
    "fetched_at",
    "http_status",
    "body",
    "error",
)

Transport = Callable[[str, float], tuple[int, str | None]]


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. Raises only if no response is received."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class ChartService:
    """Client for the chart service. ``transport`` is a pluggable callable that performs one request."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 10
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if not self.url.strip() or not self.api_key.strip():
            raise ValueError("The chart service needs a URL and an API key")

    def pages(self, country_code: str) -> Iterator[dict]:
        """Paginate through one chart, stopping at the last page, a failure or a repeated page token."""
        seen_tokens = set()
        token = None
        while True:
            seen_tokens.add(token)
            response = self._request(country_code, token)
            yield response
            token = None if response["error"] else _next_token(response["body"])
            if token is None or token in seen_tokens:
                return

    def _request(self, country_code: str, token: str | None) -> dict:
        page_params = {"pageToken": token} if token else {}
        query = {
            **CHART_PARAMETERS,
            "regionCode": country_code,
            "key": self.api_key,
            **page_params,
        }
        try:
            status, body = self.transport(
                f"{self.url}?{urlencode(query)}", self.timeout_seconds
            )
            error = None if status == 200 else "HTTPError"
        except (OSError, HTTPException) as exc:
            # Record only the error type: the message may include the URL, which contains the API key.
            status, body, error = None, None, _classify_failure(exc)
        return {
            "country_code": country_code,
            "page_token": token,
            "fetched_at": datetime.now(timezone.utc),
            "http_status": status,
            "body": body.replace(self.api_key, "<key>") if error and body else body,
            "error": error,
        }


def session_service(
    spark: SparkSession, transport: Transport = http_get
) -> ChartService | None:
    """Build a client from the Spark session config, or return None if no URL is configured."""
    url = spark.conf.get(URL_SETTING, None)
    return (
        ChartService(url, os.environ.get(API_KEY_VARIABLE, ""), transport=transport)
        if url
        else None
    )


def fetch_pages(
    countries: DataFrame,
    service: ChartService,
    run_date: date,
    run_id: int,
    tasks: int = 50,
) -> DataFrame:
    """Fetch each configured country's chart, returning one request log row per page or failure.

    Countries are split into ``tasks`` partitions, which caps concurrent requests to the service. Responses
    are materialized before returning, so reusing the DataFrame does not repeat the requests.
    """
    schema = StructType([PAGE_REQUEST[name] for name in _RESPONSE_COLUMNS])
    responses = (
        configured_countries(countries)
        .repartition(tasks, "country_code")
        .mapInArrow(partial(_download, service, to_arrow_schema(schema)), schema)
        .withColumns(
            {"run_id": F.lit(run_id).cast("bigint"), "extract_date": F.lit(run_date)}
        )
        .withColumn("request_id", F.xxhash64(*FETCH_KEY, "page_token"))
    )
    return materialize(responses.select(PAGE_REQUEST.names))


def _download(
    service: ChartService, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for country_code in batch["country_code"].to_pylist():
            for response in service.pages(country_code):
                yield pa.RecordBatch.from_pylist([response], schema)


def _next_token(body: str | None) -> str | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(page, dict) or not isinstance(page.get("items"), list):
        return None
    token = page.get("nextPageToken")
    return str(token) if token else None


def _classify_failure(exc: Exception) -> str:
    timed_out = isinstance(getattr(exc, "reason", exc), TimeoutError)
    return "Timeout" if timed_out else "ConnectionError"
