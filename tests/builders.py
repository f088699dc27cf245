"""Builders for small test inputs. All videos, channels and responses are synthetic."""

import json
import uuid
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlens.sources.dataset import TABLES

MONDAY = date(2024, 1, 1)


def day(day_offset: int) -> date:
    return MONDAY + timedelta(days=day_offset)


def run_timestamp(day_offset: int, seconds: float = 0) -> datetime:
    """Return the run timestamp for the given day, plus ``seconds``."""
    return datetime(2024, 1, 1, 20, tzinfo=timezone.utc) + timedelta(
        days=day_offset, seconds=seconds
    )


def make_fact(day_offset: int, country: str, video_id: str | None, **columns) -> dict:
    return {
        "extract_date": day(day_offset),
        "country_code": country,
        "video_id": video_id,
        **columns,
    }


def make_snapshot(
    day_offset: int, country: str, videos: list | None, **columns
) -> dict:
    """Build a snapshot row. A string in ``videos`` becomes a video with only that id."""
    return {
        "object_key": f"{day(day_offset)}/{country}.json",
        "written_at": run_timestamp(day_offset),
        "country_code": country,
        "extract_date": str(day(day_offset)),
        "videos": videos
        and [{"video_id": v} if isinstance(v, str) else v for v in videos],
        **columns,
    }


def item(video_id: str, channel: str | None = None, views: str | None = None) -> dict:
    return {
        "id": video_id,
        "snippet": {"channelTitle": channel},
        "statistics": {"viewCount": views},
    }


def page(items: list, next_token: str | None = None) -> str:
    """Build a JSON response body. A string in ``items`` becomes an item with only that id."""
    cursor = {} if next_token is None else {"nextPageToken": next_token}
    return json.dumps(
        {"items": [item(i) if isinstance(i, str) else i for i in items], **cursor}
    )


def request(
    request_id: int, country: str, body: str | None, token=None, **columns
) -> dict:
    return {
        "request_id": request_id,
        "run_id": 1,
        "extract_date": MONDAY,
        "country_code": country,
        "page_token": token,
        "fetched_at": run_timestamp(0, request_id),
        "http_status": 200,
        "body": body,
        **columns,
    }


def make_country_entries(*codes: str) -> list[dict]:
    return [
        {"entry_id": index, "country_code": code} for index, code in enumerate(codes)
    ]


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_parquet_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table in the data directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(TABLES[table], rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def _to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
