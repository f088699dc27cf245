"""Small edge-case tables with many nulls, ties, duplicates and malformed values.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import random
from pathlib import Path

from tests.builders import (
    append_parquet_file,
    make_country_entries,
    day,
    make_fact,
    run_timestamp,
    request,
    make_snapshot,
)

COUNTRIES = ["IE", "ie", "NO", "KE", "_x", "a/b: %*", "日本", "007"]
VIDEO_IDS = [None, "", "É", "～", "😀", *(f"v{i}" for i in range(70))]
NAMES = [None, "", "Ana", "ana", "Ana ", "Café", "Café", "～", "😀", "Bo", "Cy", "Di"]
TEXTS = [
    None,
    "",
    "Big DAY out",
    "big day",
    'a "b" \\ c\nd\r ',
    "Жук ЖУК x",
    "カタ 😀 ab1cd",
]
TAG_THEMES = [
    ["cat", "Pet ", "ЖУК"],
    ["car", "😀", "～"],
    ['q"t', "a\\b", "tab\t"],
    ["é", "x"],
]
COUNTERS = [
    None,
    "0",
    "7",
    "+8",
    "-1",
    " 42 ",
    "12.7",
    "1,234",
    "n/a",
    "",
    "9" * 20,
    "5\n",
    "٣",
]
DURATIONS = [
    None,
    "",
    "PT",
    "P0D",
    "P1DT",
    "PT3M",
    "PT60S",
    "PT20M1S",
    "P1DT2H3M4S",
    "pt4m",
    "4:13",
]
PUBLISH_TIMES = [
    None,
    "",
    "soon",
    "2024",
    "2024-01-01",
    "2024-01-01T10:00:00",
    "2024-01-01T10:00:00.25Z",
    "2024-01-01T01:00:00+05:30",
    "2024-01-01T23:00:00-02:00",
    "2024-02-30T10:00:00Z",
]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "<html>",
    '{"items": [{"id": "v1"}], "pageInfo": {',
    '{"items": {}}',
    '{"items": null, "nextPageToken": "a"}',
    '[{"items": []}]',
    '{"items": []} trailing',
    "{'items': []}",
]
JSON_LISTS = [
    None,
    "[]",
    "null",
    "{}",
    '""',
    "[1",
    '["a"] x',
    '[ "\\u00e9" ,null,"a","a"]',
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write each of the five tables as multiple Parquet files and return the data directory."""
    for table, rows in generate_edge_case_tables().items():
        for part in range(3):
            append_parquet_file(data_dir, table, rows[part::3])
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "chart_countries": make_country_entries(*COUNTRIES[:-1], "IE", "", "  ", "ZZ"),
        "chart_pages": _generate_requests(rng),
        "chart_snapshots": _generate_snapshots(rng),
        "chart_facts": _generate_facts(rng),
        "warehouse_videos": _generate_warehouse_rows(rng),
    }


def _generate_facts(rng: random.Random) -> list[dict]:
    choice = rng.choice
    regions = [None, None, None, [], [None], ["IE", None], ["NO", "KE"]]
    rows = []
    for i, video_id in enumerate(VIDEO_IDS):
        start_day = rng.randrange(34)
        views = 10 ** rng.randrange(2, 9)
        like_rate = 0.9 if i % 23 == 5 else rng.uniform(0.02, 0.03)
        tags = TAG_THEMES[i % len(TAG_THEMES)]
        for country in rng.sample(COUNTRIES, rng.randint(1, 6)):
            for day_offset in rng.sample(range(8), rng.randint(1, 4)):
                row = make_fact(
                    start_day + day_offset,
                    country,
                    video_id,
                    channel_id=choice([None, *[f"c{i % 17}"] * 9]),
                    channel_name=NAMES[(i % 17 + (rng.random() < 0.02)) % len(NAMES)],
                    category_id=choice([None, *[[None, "", "2", "10"][i % 4]] * 6]),
                    title=choice([*TEXTS, *[TEXTS[i % len(TEXTS)]] * 40]),
                    description=choice(TEXTS),
                    views=choice([None, 0, -5, views, views + day_offset, 2 * views]),
                    likes=choice([None, 0, int(views * like_rate)]),
                    comment=choice([None, 1, 2]),
                    publish_time=choice(
                        [None, run_timestamp(start_day, i * 977.5 - 40_000)]
                    ),
                    tags=choice(
                        [
                            None,
                            [],
                            [None, "", " "],
                            tags,
                            [*tags, "ALL", "all"],
                            tags[:1],
                        ]
                    ),
                    allowed_regions=choice(regions),
                    blocked_regions=choice(regions),
                    license_status=choice([None, True, False]),
                )
                rows += choice(
                    [
                        [row],
                        [row],
                        [row],
                        [row, row],
                        [row, {**row, "views": views + 1}],
                    ]
                )
    long_text_row = make_fact(-9, "NO", "long", description="é" * 40_000)
    return [
        *rows,
        make_fact(-2, "IE", None),
        make_fact(3, "UY", None),
        long_text_row,
        make_fact(-20, "KE", "v3"),
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    choice = rng.choice

    def generate_video() -> dict | None:
        fields = {
            "video_id": choice(VIDEO_IDS[:14]),
            "publish_time": choice(PUBLISH_TIMES),
            "title": choice(TEXTS),
            "channel_name": choice(NAMES),
            "category_id": choice([None, "2"]),
            "thumbnail_width": choice([None, 480, 480, 2**31]),
            "thumbnail_height": choice([None, 360, -(2**31), -(2**31) - 1]),
            "tags": choice([None, [], [None], *TAG_THEMES]),
            "duration": choice([*DURATIONS, f"PT{'9' * 18}H"]),
            "license_status": choice([None, True]),
            "allowed_region": choice([None, [], ["IE"]]),
            **{name: choice(COUNTERS) for name in ("view", "like", "comment")},
        }
        return None if rng.random() < 0.05 else fields

    def generate_videos() -> list | None:
        return choice(
            [
                None,
                [],
                *([generate_video() for _ in range(size)] for size in (1, 4, 6, 9)),
            ]
        )

    rows = [
        make_snapshot(
            day_offset,
            country,
            generate_videos(),
            written_at=run_timestamp(day_offset, choice([0, 14_399, 14_400, 3e5])),
        )
        for day_offset in (-9, 20, 21, 22, 70, 71)
        for country in COUNTRIES
        if (day_offset, country) != (-9, "NO")
    ]
    invalid_date_rows = [
        make_snapshot(
            0,
            "IE",
            [generate_video(), "v1"],
            extract_date=date_str,
            object_key=f"{date_str}/IE.json",
        )
        for date_str in ("2024-02-30", "2024-1-5", "", "..")
    ]
    return [*rows, *invalid_date_rows, make_snapshot(-9, "NO", [])]


def _generate_requests(rng: random.Random) -> list[dict]:
    choice = rng.choice

    def generate_item() -> object:
        fields = {
            "id": choice(VIDEO_IDS[:14]),
            "snippet": choice(
                [
                    None,
                    {
                        "channelTitle": choice(NAMES),
                        "title": choice(TEXTS),
                        "tags": choice(TAG_THEMES),
                    },
                    {
                        "thumbnails": {"high": {"width": 480}},
                        "localized": None,
                        "tags": [None],
                    },
                ]
            ),
            "contentDetails": {
                "licensedContent": choice([True, None]),
                "new": {"a": {"b": [{"c": 1.5}]}},
            },
            "statistics": {
                "viewCount": choice([*COUNTERS, 31]),
                "likeCount": choice(COUNTERS),
            },
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.9
        }
        return choice([None, 5, *[sampled_fields] * 20])

    def generate_body(next_token: str | None) -> str | None:
        if rng.random() < 0.12:
            return choice(MALFORMED_BODIES)
        content = {
            "items": [generate_item() for _ in range(rng.randrange(4))],
            "nextPageToken": next_token,
        }
        return json.dumps(
            content, ensure_ascii=choice([True, False]), indent=choice([None, 1])
        )

    pagination_cases = [
        [(None, None)],
        [(None, "")],
        [(None, "a"), ("a", "b"), ("b", None)],
        [("b", None), ("a", "b"), (None, "a"), ("stray", "a"), ("", None)],
        [(None, "a"), ("a", None), ("a", "b")],
        [(None, "a"), ("a", "b"), ("b", "a")],
        [(None, "a"), ("A", None)],
        [("a", None)],
    ]
    rows = []
    for day_offset, run_id in [(21, 1), (21, 2), (80, 3), (80, 4), (81, 5)]:
        for country in COUNTRIES:
            for token, next_token in choice(pagination_cases):
                row = request(
                    len(rows),
                    country,
                    generate_body(next_token),
                    token,
                    run_id=run_id,
                    extract_date=day(day_offset),
                    fetched_at=run_timestamp(
                        day_offset, choice([0, 299.999999, 300, 1000])
                    ),
                    http_status=choice([None, 403, 429, 500, *[200] * 40]),
                )
                rows += [row] * choice([1, 1, 2])
    return rows


def _generate_warehouse_rows(rng: random.Random) -> list[dict]:
    choice = rng.choice
    return [
        {
            "video_id": video_id,
            "title": choice(TEXTS),
            "views": choice([None, 5]),
            "country_code": choice([None, "IE"]),
            "extract_date": choice([None, day(-3), day(20), day(99)]),
            "dislikes": choice([None, 3]),
            "tags": choice([*JSON_LISTS, '[1, true, {"b": 1, "a": [2]}, [ ]]']),
            "allowed_regions": choice(JSON_LISTS),
            "blocked_regions": choice(JSON_LISTS),
        }
        for video_id in [*VIDEO_IDS[1:40], "stored only"]
    ]
