"""Tests that approximate results match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import MONDAY, make_df
from tests.comparing import assert_same_rows, fetch_sql_rows
from trendlens.sketches import distinct_counts, distributions, neighbours
from trendlens.sources.dataset import read_facts

CLEAN_TAGS_SQL = (
    "[tag FOR tag IN list_distinct([lower(trim(t, ' ')) FOR t IN tags]) IF tag <> '']"
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_near(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= (max(0.05 * truth, 2) if truth else 0)


def assert_estimates(actual_df, expected_rows: list[tuple]) -> None:
    """Assert that the first three columns match exactly and the remaining counts are within tolerance."""
    estimates = {tuple(row[:3]): row[3:] for row in actual_df.collect()}
    assert estimates.keys() == {row[:3] for row in expected_rows}
    assert all(all(map(is_near, estimates[row[:3]], row[3:])) for row in expected_rows)


def test_distinct_reach(spark, data_dir):
    query = """SELECT category_id, date_trunc('week', extract_date)::DATE, count(*),
                      count(DISTINCT video_id), count(DISTINCT channel_id)
               FROM chart_facts GROUP BY ALL"""
    assert_estimates(
        distinct_counts.approx_distinct_reach(spark, data_dir),
        fetch_sql_rows(data_dir, query),
    )


def test_distinct_reach_with_high_cardinality_group(spark):
    facts = spark.range(600_000).select(
        F.lit("10").alias("category_id"),
        F.lit(MONDAY).alias("extract_date"),
        (F.col("id") % 300_000).cast("string").alias("video_id"),
        F.lit("").alias("channel_id"),
    )
    row = distinct_counts.weekly_reach(facts).first()
    assert is_near(row.videos, 300_000) and row.channels == 1


def test_rolling_videos(spark, data_dir):
    query = """SELECT c.country_code, c.extract_date, count(DISTINCT f.extract_date),
                      count(DISTINCT video_id) FILTER (f.extract_date > c.extract_date - 7),
                      count(DISTINCT video_id)
               FROM (SELECT DISTINCT country_code, extract_date FROM chart_facts) c
               JOIN chart_facts f ON f.country_code = c.country_code
                AND f.extract_date BETWEEN c.extract_date - 27 AND c.extract_date
               GROUP BY ALL"""
    assert_estimates(
        distinct_counts.approx_rolling_videos(spark, data_dir),
        fetch_sql_rows(data_dir, query),
    )


def test_counter_quantiles(spark, data_dir):
    query = """SELECT category_id, measure, list(value ORDER BY value)
               FROM (UNPIVOT (SELECT category_id, views, likes, comment FROM chart_facts)
                     ON views, likes, comment INTO NAME measure VALUE value)
               GROUP BY ALL"""
    groups = {
        (category, measure): values
        for category, measure, values in fetch_sql_rows(data_dir, query)
    }
    rows = distributions.approx_counter_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.category_id, row.measure]
        n = len(values)
        assert (row.value_count, row.lowest, row.highest) == (n, values[0], values[-1])
        for name, fraction in distributions.QUANTILES.items():
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == row[name]
            ]
            assert min(abs(rank - fraction * n) for rank in ranks) <= 0.001 * n + 1


def test_heavy_tags(spark, data_dir):
    query = f"SELECT tag, count(*) FROM (SELECT unnest({CLEAN_TAGS_SQL}) AS tag FROM chart_facts) GROUP BY 1"
    counts = dict(fetch_sql_rows(data_dir, query))
    total = sum(counts.values())
    rows = distributions.approx_heavy_tags(spark, data_dir).collect()
    assert {tag for tag, count in counts.items() if count >= 0.005 * total} <= {
        row.tag for row in rows
    }
    for row in rows:
        assert row.total == total and counts[row.tag] >= 0.004 * total
        assert abs(row.estimate - counts[row.tag]) <= 0.001 * total


def test_heavy_tags_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    tag = (
        F.when(bucket < 50, "in")
        .when(bucket < 89, "out")
        .otherwise(F.col("id").cast("string"))
    )
    [row] = distributions.heavy_tags(
        spark.range(400_000).select(F.array(tag).alias("tags"))
    ).collect()
    assert row.tag == "in" and abs(row.estimate - 2000) <= 400


def test_stratified_sample_is_ten_percent_and_ignores_order_and_duplicates(
    spark, data_dir
):
    query = """SELECT video_id, min(category_id), max(views)
               FROM chart_facts WHERE video_id IS NOT NULL GROUP BY video_id"""
    videos = fetch_sql_rows(data_dir, query)
    category_sizes = Counter(category for _, category, _ in videos)
    rows = distributions.sample_videos_by_category(spark, data_dir).collect()
    sample_sizes = Counter(row.category_id for row in rows)
    assert sample_sizes == {
        category: math.ceil(size / 10) for category, size in category_sizes.items()
    }
    assert all(
        row.weight == category_sizes[row.category_id] / sample_sizes[row.category_id]
        for row in rows
    )
    assert {(row.video_id, row.category_id, row.peak_views) for row in rows} <= set(
        videos
    )

    facts = read_facts(spark, data_dir)
    assert_same_rows(
        distributions.stratified_sample(facts.union(facts).repartition(5)), rows
    )


def test_different_seeds_sample_different_videos(spark, medium_dir):
    first, second = (
        {
            row.video_id
            for row in distributions.sample_videos_by_category(
                spark, medium_dir, seed
            ).collect()
        }
        for seed in (1, 2)
    )
    assert len(first & second) < 0.25 * len(first)


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir", "empty_dir"])
def test_similar_channels(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    tags_sql = (
        f"SELECT DISTINCT channel_id, unnest({CLEAN_TAGS_SQL}) AS tag FROM chart_facts"
    )
    top_k_sql = f"""WITH uses AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM ({tags_sql}))
               SELECT count(*) / (a.size + b.size - count(*)) AS similarity
               FROM uses a JOIN uses b ON a.tag = b.tag AND a.channel_id <> b.channel_id
               GROUP BY a.channel_id, b.channel_id, a.size, b.size
               QUALIFY row_number() OVER (PARTITION BY a.channel_id ORDER BY similarity DESC) <= 5"""
    tags = defaultdict(set)
    matches_by_channel = defaultdict(list)
    for channel, tag in fetch_sql_rows(data_dir, tags_sql):
        tags[channel].add(tag)

    rows = neighbours.approx_similar_channels(spark, data_dir).collect()
    for channel, rank, other, similarity in rows:
        assert None not in (channel, other) and channel != other
        assert (
            0
            < similarity
            == len(tags[channel] & tags[other]) / len(tags[channel] | tags[other])
        )
        matches_by_channel[channel].append((-similarity, other, rank))
    for matches in matches_by_channel.values():
        assert [rank for *_, rank in sorted(matches)] == [1, 2, 3, 4, 5][: len(matches)]
    assert sum(row.similarity for row in rows) >= 0.9 * sum(
        row[0] for row in fetch_sql_rows(data_dir, top_k_sql)
    )


@pytest.mark.parametrize("channels", [2_000, 30_000])
def test_similar_channels_remain_accurate_when_all_tags_are_frequent(spark, channels):
    has_tag = np.random.default_rng(0).random((channels, 100)).argsort(axis=1) < 10
    rows = [
        (str(index), list(map(str, tags.nonzero()[0])))
        for index, tags in enumerate(has_tag)
    ]
    matches_df = neighbours.closest_channels(
        make_df(spark, "channel_id string, tags array<string>", rows)
    )
    top_overlaps = np.sort(has_tag[:300].astype(np.float32) @ has_tag.T)[:, -6:-1]
    total_similarity = (
        matches_df.where(F.col("channel_id").cast("int") < 300)
        .agg(F.sum("similarity"))
        .first()[0]
    )
    assert total_similarity >= 0.95 * (top_overlaps / (20 - top_overlaps)).sum()
