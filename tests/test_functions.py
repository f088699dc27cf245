"""Tests of column functions against hand-computed results. The malformed strings are synthetic."""

import json
import re
from datetime import date, datetime

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from tests.builders import make_df
from trendlens.functions import dates, json_text, measures, responses, text
from trendlens.schemas import TEXT_LIST, VIDEO

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    """Return a helper that applies a column function to values, with ANSI mode enabled or disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate(column_fn, values, data_type="string"):
        df = make_df(session, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def to_epoch_micros(timestamp: str) -> int:
    return round(datetime.fromisoformat(f"{timestamp}+00:00").timestamp() * 1e6)


DURATION_CASES = {
    "PT1H2M3S": ("01:02:03", 3723),
    "PT4M13S": ("04:13", 253),
    "PT45S": ("00:45", 45),
    "PT3M": ("00:03", 180),
    "PT2H": ("00:02", 7200),
    "PT1H5M": ("01:05", 3900),
    "PT1H5S": ("01:05", 3605),
    "PT1H2M0S": ("01:02", 3720),
    "PT100H1M1S": ("10:01:01", 360061),
    "P1DT2H3M4S": ("P1:03:04", 93784),
    "P0D": ("00:00:P0", 0),
    "P": ("00:00:0P", None),
    "PT": ("00:00", None),
    "P1DT": ("00:00:P1", None),
    "PT3S2M": ("03:02", None),
    "pt4m": ("00:00:pt", None),
    "4:13": ("00:04:13", None),
    "PT9223372036854775807S": ("00:92", 2**63 - 1),
    "PT1M9223372036854775807S": ("01:92", None),
    "": ("00:00", None),
    None: ("00:00", None),
}


def test_date_parts_use_utc(apply):
    def extract_date_parts(micros):
        timestamp = F.timestamp_micros(micros)
        day = dates.utc_date(timestamp)
        return F.struct(day, dates.utc_hour(timestamp), dates.week_start(day))

    timestamps = [
        to_epoch_micros("2024-01-07T23:59:59.999999"),
        to_epoch_micros("2024-01-08T00:00:00"),
        -1,
    ]
    assert list(map(tuple, apply(extract_date_parts, timestamps, "bigint"))) == [
        (date(2024, 1, 7), 23, date(2024, 1, 1)),
        (date(2024, 1, 8), 0, date(2024, 1, 8)),
        (date(1969, 12, 31), 23, date(1969, 12, 29)),
    ]


def test_mean_rounds_half_up(apply):
    pairs = [[201, 200], [-201, 200], [251, 3], [0, 0], [2**62, 1]]
    means = apply(
        lambda pair: measures.rounded_mean(pair[0], pair[1]), pairs, "array<bigint>"
    )
    assert means == [1.01, -1.01, 83.67, 0.0, float(2**62)]


def test_strict_json_requires_exactly_one_valid_value(apply):
    malformed = [
        '["a"] x',
        '["a"]]',
        '["a"]}',
        '["a"]["b"]',
        "['a']",
        '["a"',
        "[NaN]",
        "",
        None,
    ]
    decoded = apply(
        lambda value: json_text.from_strict_json(value, TEXT_LIST),
        [' ["a"] ', *malformed],
    )
    assert decoded == [["a"], *[None] * len(malformed)]


def test_type_mismatch_nulls_only_the_affected_field(apply):
    malformed_item = {
        "id": 7,
        "snippet": {"tags": "no list", "thumbnails": [1], "title": "kept"},
        "contentDetails": "no object",
        "statistics": {"viewCount": 10**20},
    }
    body = json.dumps({"items": [malformed_item, 5, None, {"id": "last"}]})
    [videos] = apply(
        lambda value: responses.items_to_videos(responses.decode_page(value)["items"]),
        [body],
    )
    null_video = dict.fromkeys(VIDEO.names)
    assert [video.asDict() for video in videos] == [
        {**null_video, "video_id": "7", "title": "kept", "view": str(10**20)},
        null_video,
        null_video,
        {**null_video, "video_id": "last"},
    ]


def test_normalizes_tags_and_tokenizes_text(apply):
    tags = [[" Cat ", "cat", None, "", "  ", "ЖУК", "\tdog"], [], None]
    assert apply(text.tag_set, tags, "array<string>") == [
        ["cat", "жук", "\tdog"],
        [],
        None,
    ]
    assert apply(text.words, ["A Big-DAY 4u ÉÉ2x"]) == [["big", "day", "éé"]]
