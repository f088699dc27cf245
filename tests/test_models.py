"""Model tests covering accuracy on held-out days, target leakage and edge-case input."""

import math
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import day, make_fact, make_df
from tests.comparing import assert_same_rows, fetch_sql_rows
from trendlens.catalog import named_queries
from trendlens.models import (
    arrivals,
    category,
    chart_exit,
    counters,
    segments,
    title_effect,
    topics,
)
from trendlens.reports.countries.influence import influence_scores
from trendlens.schemas import FACT
from trendlens.sources.dataset import read_facts
from trendlens.statements import load_statement

LATEST_DATE_SQL = "(SELECT max(extract_date) FROM chart_facts)"

# Reference SQL for the rows each model must return, excluding the prediction column.
POPULATION_QUERIES = {
    "predict_category": f"""
        SELECT video_id, min(category_id) AS category FROM chart_facts WHERE video_id IS NOT NULL
        GROUP BY video_id HAVING category IS NULL OR min(extract_date) > {LATEST_DATE_SQL} - 7""",
    "predict_chart_exit": f"""
        SELECT a.extract_date, a.country_code, a.video_id, count(*) FILTER (b.video_id = a.video_id) = 0
        FROM chart_facts a JOIN chart_facts b
          ON b.country_code = a.country_code AND b.extract_date = a.extract_date + 1
        WHERE a.video_id IS NOT NULL AND a.extract_date >= {LATEST_DATE_SQL} - 7 GROUP BY 1, 2, 3""",
    "forecast_next_day_views": f"""
        WITH days AS (SELECT video_id, extract_date, max(views) AS views FROM chart_facts
                      WHERE video_id IS NOT NULL AND views > 0 GROUP BY ALL)
        SELECT a.*, b.views FROM days a
        LEFT JOIN days b ON b.video_id = a.video_id AND b.extract_date = a.extract_date + 1
        WHERE a.extract_date >= {LATEST_DATE_SQL} - 7""",
    "estimate_hidden_likes": f"""
        SELECT video_id, max(views), max(likes) FILTER (likes >= 0) AS known FROM chart_facts
        WHERE video_id IS NOT NULL GROUP BY video_id
        HAVING max(views) > 0 AND (known IS NULL OR min(extract_date) > {LATEST_DATE_SQL} - 7)""",
}


@pytest.fixture(scope="module")
def result(spark, medium_dir, odd_dir, empty_dir):
    """Yield a cached lookup of query rows by name and data directory, precomputing common cases concurrently."""
    pool = ThreadPoolExecutor(max_workers=4)

    @cache
    def submit_query(name: str, data_dir: str):
        return pool.submit(lambda: named_queries()[name](spark, data_dir).collect())

    for directory in (medium_dir, odd_dir, empty_dir):
        for name, query in named_queries().items():
            if query.__module__.startswith("trendlens.models."):
                submit_query(name, directory)
    yield lambda name, data_dir: submit_query(name, data_dir).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def reshuffled(spark, medium_dir):
    """Return the medium dataset's facts, duplicated and repartitioned."""
    facts_df = read_facts(spark, medium_dir)
    return facts_df.union(facts_df).repartition(5)


def get_cutoff_date(data_dir: str, days_back: int):
    return fetch_sql_rows(data_dir, f"SELECT {LATEST_DATE_SQL} - {days_back}")[0][0]


@pytest.mark.parametrize("name", POPULATION_QUERIES)
def test_model_scores_exactly_the_expected_population(result, data_dir, name):
    rows = result(name, data_dir)
    assert_same_rows(
        [row[:-1] for row in rows], fetch_sql_rows(data_dir, POPULATION_QUERIES[name])
    )
    assert all(isinstance(row[-1], str) or 0 <= row[-1] < math.inf for row in rows)


def test_models_handle_empty_training_data(spark):
    facts_df = make_df(
        spark, FACT, [make_fact(n, "IE", "a", views=9, category_id="1") for n in (0, 1)]
    )
    assert_same_rows(category.predict_categories(facts_df), [("a", "1", None)])
    assert_same_rows(
        chart_exit.predict_exit_probabilities(facts_df),
        [(day(0), "IE", "a", False, 0.5)],
    )
    assert_same_rows(
        counters.forecast_views(facts_df).select("forecast"), [(9.0,), (9.0,)]
    )
    assert 0 <= counters.estimate_likes(facts_df).first().estimated_likes <= 9
    assert_same_rows(segments.country_segments(facts_df), [("IE", 1, 1, 0.0)])


def test_category_model_meets_accuracy_threshold_without_leakage(
    result, medium_dir, reshuffled
):
    rows = result("predict_category", medium_dir)
    assert (
        fmean(
            row.predicted_category == row.category_id for row in rows if row.category_id
        )
        > 0.8
    )
    is_held_out = F.col("video_id").isin([row.video_id for row in rows])
    masked_df = reshuffled.withColumn(
        "category_id", F.when(~is_held_out, F.col("category_id"))
    )
    assert_same_rows(
        category.predict_categories(masked_df),
        [(row.video_id, None, row.predicted_category) for row in rows],
    )


def test_exit_model_meets_auc_threshold_without_leakage(result, medium_dir, reshuffled):
    rows = result("predict_chart_exit", medium_dir)
    ranks = pd.Series([row.probability for row in rows]).rank()[
        [row.exited for row in rows]
    ]
    exit_count = len(ranks)
    assert (ranks.sum() - exit_count * (exit_count + 1) / 2) / exit_count / (
        len(rows) - exit_count
    ) > 0.7

    is_last_day = F.col("extract_date") == get_cutoff_date(medium_dir, 0)
    masked_df = reshuffled.withColumn(
        "video_id", F.when(~is_last_day, F.col("video_id"))
    )
    assert_same_rows(
        chart_exit.predict_exit_probabilities(masked_df).drop("exited"),
        [(*row[:3], row.probability) for row in rows],
    )


def test_view_forecast_beats_naive_baseline_without_leakage(
    result, medium_dir, reshuffled
):
    rows = [
        row for row in result("forecast_next_day_views", medium_dir) if row.next_views
    ]
    error = fmean(abs(math.log(row.forecast / row.next_views)) for row in rows)
    assert error < 0.4 * fmean(
        abs(math.log(row.views / row.next_views)) for row in rows
    )

    factor = F.when(
        F.col("extract_date") == get_cutoff_date(medium_dir, 0), 3
    ).otherwise(1)
    perturbed_df = counters.forecast_views(
        reshuffled.withColumn("views", F.col("views") * factor)
    )
    assert_same_rows(
        perturbed_df.where("next_views IS NOT NULL").drop("next_views"),
        [(*row[:3], row.forecast) for row in rows],
    )


def test_like_estimates_beat_median_rate_baseline_without_leakage(
    result, medium_dir, reshuffled
):
    rows = result("estimate_hidden_likes", medium_dir)
    rates_sql = f"""SELECT max(likes) / max(views) FROM chart_facts GROUP BY video_id
                HAVING max(views) > 0 AND max(likes) >= 0 AND min(extract_date) <= {LATEST_DATE_SQL} - 7"""
    median_rate = median(row[0] for row in fetch_sql_rows(medium_dir, rates_sql))

    def mean_abs_log_error(predict) -> float:
        labeled_rows = (row for row in rows if row.likes is not None)
        return fmean(
            abs(math.log1p(predict(row)) - math.log1p(row.likes))
            for row in labeled_rows
        )

    assert mean_abs_log_error(
        lambda row: row.estimated_likes
    ) < 0.7 * mean_abs_log_error(lambda row: row.views * median_rate)
    is_held_out = F.col("video_id").isin([row.video_id for row in rows])
    masked_df = reshuffled.withColumn("likes", F.when(~is_held_out, F.col("likes")))
    assert_same_rows(
        counters.estimate_likes(masked_df), [(*row[:2], None, row[3]) for row in rows]
    )


def test_segments_are_a_k_means_solution(result, data_dir):
    entries_sql = """SELECT DISTINCT country_code, category_id, video_id FROM chart_facts
               WHERE video_id IS NOT NULL AND category_id IS NOT NULL"""
    entries = pd.DataFrame(
        fetch_sql_rows(data_dir, entries_sql), columns=["country", "category", "video"]
    )
    counts = pd.crosstab(entries.country, entries.category)
    rows = sorted(result("cluster_countries", data_dir))
    assert [row[:2] for row in rows] == list(counts.sum(axis=1).items())

    profiles = counts.div(counts.sum(axis=1), axis=0)
    clusters = [row.cluster for row in rows]
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4, 5, 6][: len(set(clusters))]
    centroids = profiles.groupby(np.array(clusters)).mean()
    for row in rows:
        distances = ((centroids - profiles.loc[row.country_code]) ** 2).sum(axis=1)
        assert row.distance == pytest.approx(distances[row.cluster], abs=1e-12)
        assert row.distance == pytest.approx(distances.min(), abs=1e-12)
    assert (
        sum(row.distance for row in rows)
        <= 0.4 * ((profiles - profiles.mean()) ** 2).values.sum()
    )


def test_segments_handle_high_cardinality_categories(spark):
    rows = [
        make_fact(0, code, "a", category_id=f"{code == 'NO'} {n}")
        for code in ("IE", "KE", "NO")
        for n in range(6000)
    ]
    expected = [("IE", 6000, 1, 0.0), ("KE", 6000, 1, 0.0), ("NO", 6000, 2, 0.0)]
    assert_same_rows(segments.country_segments(make_df(spark, FACT, rows)), expected)


def test_segments_handle_fewer_distinct_profiles_than_clusters(spark):
    categories = {"NO": "1", "IE": "2", "KE": "1"}
    facts_df = make_df(
        spark,
        FACT,
        [
            make_fact(0, code, "a", category_id=category_id)
            for code, category_id in categories.items()
        ],
    )
    expected = [("IE", 1, 1, 0.0), ("KE", 1, 2, 0.0), ("NO", 1, 2, 0.0)]
    assert_same_rows(segments.country_segments(facts_df), expected)


def test_models_handle_zero_variance_training_data(spark):
    rows = [
        make_fact(n, "IE", f"v{n // 3}", views=9, likes=0, category_id="1")
        for n in range(12)
    ]
    facts_df = make_df(spark, FACT, rows)
    assert {
        row.predicted_category
        for row in category.predict_categories(facts_df).collect()
    } == {"1"}
    assert {row.forecast for row in counters.forecast_views(facts_df).collect()} == {
        9.0
    }
    assert all(
        row.estimated_likes < 0.001
        for row in counters.estimate_likes(facts_df).collect()
    )
    assert all(
        0 <= row.probability <= 1
        for row in chart_exit.predict_exit_probabilities(facts_df).collect()
    )


def test_segments_are_deterministic(result, medium_dir, reshuffled):
    rerun_rows = segments.country_segments(reshuffled).collect()
    assert sorted(rerun_rows) == sorted(result("cluster_countries", medium_dir))


def get_candidate_hits(data_dir: str) -> dict[str, dict[str, bool]]:
    """Return each country's candidate videos and whether they later charted there, by descending country count."""
    candidates_sql = f"""
        WITH stays AS (SELECT country_code, video_id, min(extract_date) > {LATEST_DATE_SQL} - 3 AS is_later
                       FROM chart_facts WHERE video_id IS NOT NULL GROUP BY 1, 2),
             live AS (SELECT video_id, count(DISTINCT country_code) AS width FROM chart_facts
                      WHERE video_id IS NOT NULL AND extract_date = {LATEST_DATE_SQL} - 3 GROUP BY 1)
        SELECT country_code, video_id, is_later IS NOT NULL
        FROM (SELECT DISTINCT country_code FROM stays WHERE NOT is_later) CROSS JOIN live
        LEFT JOIN stays USING (country_code, video_id)
        WHERE is_later IS NOT FALSE ORDER BY width DESC, video_id"""
    hits = defaultdict(dict)
    for country, video, hit in fetch_sql_rows(data_dir, candidates_sql):
        hits[country][video] = hit
    return hits


def test_recommends_up_to_ten_valid_candidates_per_country(result, data_dir):
    candidates = get_candidate_hits(data_dir)
    rows = result("recommend_next_arrivals", data_dir)
    assert all(candidates[row.country_code][row.video_id] == row.hit for row in rows)
    assert len({(row.country_code, row.video_id) for row in rows}) == len(rows)
    assert sorted(row[:2] for row in rows) == sorted(
        (country, i + 1)
        for country, videos in candidates.items()
        for i in range(min(len(videos), 10))
    )


def test_recommendations_beat_random_and_popularity_baselines(result, large_dir):
    candidate_labels = [
        list(hit_by_video.values())
        for hit_by_video in get_candidate_hits(large_dir).values()
    ]
    hits = sum(row.hit for row in result("recommend_next_arrivals", large_dir))
    assert hits > 10 * sum(10 * fmean(labels) for labels in candidate_labels)
    assert hits > 2 * sum(sum(labels[:10]) for labels in candidate_labels)


def test_recommendations_ignore_data_after_cutoff(result, medium_dir, reshuffled):
    is_training_period = F.col("extract_date") <= get_cutoff_date(medium_dir, 3)
    masked_df = reshuffled.withColumn(
        "video_id", F.when(is_training_period, F.col("video_id"))
    )
    rows = result("recommend_next_arrivals", medium_dir)
    assert_same_rows(
        arrivals.predict_arrivals(masked_df), [(*row[:3], False) for row in rows]
    )


def solve_influence(data_dir: str) -> dict[str, tuple]:
    edges_sql = f"""WITH {load_statement("video_arrivals")}
                  SELECT a.country_code, b.country_code, count(*) FROM arrivals a
                  JOIN arrivals b ON a.video_id = b.video_id AND b.arrival < a.arrival GROUP BY ALL"""
    codes = [
        row[0]
        for row in fetch_sql_rows(
            data_dir, "SELECT DISTINCT country_code FROM chart_facts"
        )
    ]
    n = len(codes)
    weights = np.zeros((n, n))
    for follower, leader, video_count in fetch_sql_rows(data_dir, edges_sql):
        weights[codes.index(follower), codes.index(leader)] = video_count
    adjacency = weights + (weights.sum(axis=1, keepdims=True) == 0)
    transition_matrix = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15) / max(n, 1)
    )
    return dict(zip(codes, zip(weights.sum(axis=0), weights.sum(axis=1), scores)))


@pytest.mark.parametrize(
    ("tables", "few_countries"),
    [("medium_dir", 100), ("odd_dir", 100), ("odd_dir", 0), ("empty_dir", 100)],
)
def test_influence_matches_exact_pagerank_solution(
    request, spark, tables, few_countries
):
    data_dir = request.getfixturevalue(tables)
    expected = solve_influence(data_dir)
    rows = influence_scores(
        read_facts(spark, data_dir), few_countries=few_countries
    ).collect()
    assert len(rows) == len(expected)
    assert all(
        row[1:] == pytest.approx(expected[row.country_code], rel=1e-8) for row in rows
    )


def test_topics_span_writing_systems_and_include_untagged_videos(spark):
    subjects = {
        "ball": (["ball", "goal"], ["match score", "матч счёт", "マッチ スコア"]),
        "cake": (["cake", "oven"], ["sweet recipe", "торт рецепт", "ケーキ レシピ"]),
    }
    boilerplate = ["watch this now", "смотри это", "ミテ コレ"]
    rows = [
        make_fact(
            0 if subject == "ball" or i % 2 else 7,
            "IE",
            f"{subject} {i}",
            title=titles[i % 3],
            description=boilerplate[i % 3],
            tags=tags if i < 12 else None,
        )
        for subject, (tags, titles) in subjects.items()
        for i in range(18)
    ]
    shares_df = topics.weekly_topic_shares(
        make_df(spark, FACT, [*rows, *rows, make_fact(7, "IE", "mute")])
    )
    actual = shares_df.collect()
    assert_same_rows(
        [(row.week, row.topic, row.videos, row.share) for row in actual],
        [
            (day(0), "ball", 18, 2 / 3),
            (day(0), "cake", 9, 1 / 3),
            (day(7), "cake", 9, 0.9),
            (day(7), None, 1, 0.1),
        ],
    )
    terms = next(row.terms for row in actual if row.topic == "ball").split(", ")
    assert {"#goal", "match", "матч", "マッチ"} <= set(terms[:8])


def test_recovers_all_synthetic_topics_including_untagged(spark):
    tagged = [
        make_fact(
            0, "IE", f"{topic} {i}", title="new video", tags=[f"a{topic}", f"b{topic}"]
        )
        for topic in range(45)
        for i in range(3)
    ]
    untagged = [
        make_fact(0, "IE", f"plain {i}", title="new comet orbit video")
        for i in range(5)
    ]
    shares_df = topics.weekly_topic_shares(make_df(spark, FACT, tagged + untagged))
    assert_same_rows(
        shares_df.select("topic", "videos"),
        [("comet", 5), *((f"a{topic}", 3) for topic in range(45))],
    )


def test_topic_shares_cover_every_appearance(result, data_dir):
    weekly_counts_sql = """SELECT date_trunc('week', extract_date)::DATE,
                       count(DISTINCT (extract_date, country_code, video_id))
                FROM chart_facts WHERE video_id IS NOT NULL GROUP BY 1"""
    weekly_counts = Counter()
    for row in result("discover_title_topics", data_dir):
        weekly_counts[row.week] += row.appearances
    assert weekly_counts == dict(fetch_sql_rows(data_dir, weekly_counts_sql))


@pytest.mark.parametrize("planted", [0.0, 0.05])
def test_recovers_true_title_effect_despite_selection_bias(spark, planted):
    rng = random.Random(6)
    rows = []
    retitled_count = 0
    for i in range(900):
        growth_rate, views = rng.uniform(0.1, 0.9), 1e6
        # Fast-growing videos are retitled far more often, which biases a naive comparison.
        retitle_day = rng.choice([2, 3]) if rng.random() < growth_rate**2 / 2 else 99
        retitled_count += retitle_day < 99
        for age in range(6):
            title = "new" if age >= retitle_day else "old"
            rows.append(make_fact(age, "IE", f"v{i}", views=int(views), title=title))
            views *= math.exp(
                growth_rate / (1 + age)
                + planted * (title == "new")
                + rng.gauss(0, 0.005)
            )
    overall = (
        title_effect.estimate_title_effects(make_df(spark, FACT, rows))
        .where("scope = 'all'")
        .first()
    )
    assert overall.retitled == overall.matched == retitled_count
    assert overall.effect == pytest.approx(planted, abs=0.01)
    assert overall.low_95 < planted < overall.high_95


def test_retitled_counts_per_category_sum_to_total(result, data_dir):
    retitled_by_scope = Counter()
    for row in result("title_change_effect", data_dir):
        retitled_by_scope[row.scope] += row.retitled
        assert row.matched <= row.retitled and (row.effect is None) == (
            row.matched == 0
        )
    assert retitled_by_scope["all"] == retitled_by_scope["category"]
