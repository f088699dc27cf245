"""Discover cross-lingual topics in trending videos and compute their weekly share of the charts.

A standard topic model clusters multilingual text by language. Tags are shared across languages, so
each tag community seeds a topic here, as does each community of words those topics do not cover.
Title and description words are then weighted per topic, normalized within their script, and every
video, tagged or not, is assigned to the topic for which its terms score highest.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import week_start
from trendlens.functions.measures import deterministic_max_by, total
from trendlens.models.terms import TAG_PREFIX, explode_terms, term_lists
from trendlens.operators.facts import appearances
from trendlens.operators.graphs import propagate_labels_until_stable
from trendlens.operators.joins import look_up
from trendlens.operators.overlaps import frequent_pairs
from trendlens.operators.ranking import top_k
from trendlens.reports.tags.combinations import MIN_VIDEOS
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize_as_table

# Term weights are normalized within the first kind that matches; unmatched terms fall under "other".
_TERM_KINDS = {
    "tag": f"^{TAG_PREFIX}",
    "plain latin": r"^[a-z]+\z",
    "accented latin": r"\p{IsLatin}",
    "cyrillic": r"\p{IsCyrillic}",
    "arabic": r"\p{IsArabic}",
    "hangul": r"\p{IsHangul}",
    "kana or han": r"[\p{IsHiragana}\p{IsKatakana}\p{IsHan}]",
}
# Two terms share an edge if their co-occurrence lift reaches _MIN_LIFT. Very common terms cannot
# reach it, so a Jaccard similarity of at least _MIN_OVERLAP also qualifies.
_MIN_LIFT = 3
_MIN_OVERLAP = 0.5
_NOVEL_SHARE = 0.25
# A term scores only for topics with at least this share of its occurrences, limiting stop word fan-out.
_DISTINCTIVE_TERM_SHARE = 0.05
# Terms with at least this share of all occurrences (50,000 at most) are broadcast. The rest use a regular join.
_COMMON_SHARE = 2e-5


def learn_topics(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``topic`` of every video with a distinctive term, and each topic's term weights.

    A topic is named after the community of tags or words that seeded it.
    """
    lists = materialize_as_table(term_lists(facts, "title", "description"))
    tags = materialize_as_table(
        explode_terms(lists).where(F.col("term").startswith(TAG_PREFIX))
    )
    tag_seeds = materialize_as_table(_assign_seed_topics(tags, tags))
    word_seeds = _assign_seed_topics(
        _novel_term_uses(lists, tag_seeds), lists.where(F.size("terms") > 0)
    )
    seed_topics = materialize_as_table(tag_seeds.unionByName(word_seeds))
    weights = materialize_as_table(
        _term_weights(explode_terms(look_up(lists, seed_topics, ["video_id"])))
    )
    return _assign_topics(explode_terms(lists), weights, seed_topics), weights


def weekly_topic_shares(facts: DataFrame, num_top_terms: int = 10) -> DataFrame:
    """Return the appearance count, share of appearances and most distinctive terms per week and topic.

    Videos with no distinctive term are grouped under a null topic, so each week's shares sum to 1.
    """
    video_topics, weights = learn_topics(facts)
    # ln 2 is the baseline weight of a term that is equally common inside and outside the topic.
    relevance_order = [
        (F.col("count") * (F.col("weight") - math.log(2))).desc(),
        "term",
    ]
    top_terms = (
        top_k(weights, ["topic"], relevance_order, num_top_terms)
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias(
                "terms"
            )
        )
        .withColumn("terms", F.array_join("terms", ", "))
    )
    weekly_counts = (
        appearances(facts)
        .groupBy("video_id", week_start("extract_date").alias("week"))
        .count()
    )
    share = F.col("appearances") / F.sum("appearances").over(Window.partitionBy("week"))
    return (
        weekly_counts.join(video_topics, "video_id", "left")
        .groupBy("week", "topic")
        .agg(F.count("*").alias("videos"), F.sum("count").alias("appearances"))
        .join(top_terms, "topic", "left")
        .select("week", "topic", "terms", "videos", "appearances", share.alias("share"))
    )


def _assign_seed_topics(occurrences: DataFrame, population: DataFrame) -> DataFrame:
    """Set each video's ``topic`` to the community containing the largest number of its terms.

    Co-occurrence lift is computed relative to the number of videos in ``population``.
    """
    counts = materialize_as_table(
        occurrences.groupBy("term").count().where(F.col("count") >= MIN_VIDEOS)
    )
    frequent_occurrences = look_up(occurrences, counts, ["term"]).select(
        "video_id", "term", "count"
    )
    pairs = frequent_pairs(
        frequent_occurrences.toDF("group", "member", "value"), MIN_VIDEOS
    )
    pairs = look_up(
        look_up(pairs, counts.toDF("a", "of_a"), ["a"]), counts.toDF("b", "of_b"), ["b"]
    )
    pair_count = F.col("shared")
    count_a = F.col("of_a")
    count_b = F.col("of_b")
    lift = (
        pair_count
        / count_a
        / count_b
        * population.select("video_id").distinct().count()
    )
    edges = pairs.where(
        (lift >= _MIN_LIFT)
        | (pair_count / (count_a + count_b - pair_count) >= _MIN_OVERLAP)
    )
    communities = propagate_labels_until_stable(
        edges.select("a", "b", pair_count.alias("weight"))
    ).select(
        F.col("node").alias("term"),
        F.regexp_replace("label", f"^{TAG_PREFIX}", "").alias("topic"),
    )
    topic_counts = (
        look_up(occurrences, communities, ["term"]).groupBy("video_id", "topic").count()
    )
    return topic_counts.groupBy("video_id").agg(deterministic_max_by("topic", "count"))


def _novel_term_uses(lists: DataFrame, seed_topics: DataFrame) -> DataFrame:
    """Return occurrences in unseeded videos of words that are strongly underrepresented in seeded videos."""
    words = explode_terms(look_up(lists, seed_topics, ["video_id"], "left")).where(
        ~F.col("term").startswith(TAG_PREFIX)
    )
    counts = materialize_as_table(
        words.groupBy("term").agg(
            F.count("topic").alias("seeded"), F.count("*").alias("uses")
        )
    )
    seeded_share = counts.agg(F.sum("seeded") / F.sum("uses")).first()[0] or 0
    novel_terms = counts.where(
        F.col("seeded") <= _NOVEL_SHARE * seeded_share * F.col("uses")
    ).select("term")
    return materialize_as_table(
        look_up(words.where(F.isnull("topic")).drop("topic"), novel_terms, ["term"])
    )


def _assign_topics(
    terms: DataFrame, weights: DataFrame, seed_topics: DataFrame
) -> DataFrame:
    """Assign each video the topic with the highest total weight, or its seed topic if no term is distinctive.

    Weights are scaled by 1e6 and summed as integers, so the result is independent of row order.
    """
    scaled_weight = (F.col("weight") * 1e6).cast("bigint").alias("votes")
    topic_weights = F.collect_list(
        F.when(
            F.col("of_term") >= _DISTINCTIVE_TERM_SHARE,
            F.struct("topic", scaled_weight),
        )
    )
    term_lookup = materialize_as_table(
        weights.groupBy("term").agg(
            F.sum("count").alias("uses"), topic_weights.alias("ballot")
        )
    )
    is_common = (
        F.col("uses") >= _COMMON_SHARE * term_lookup.agg(total("uses")).first()[0]
    )
    common_joined = look_up(
        terms, F.broadcast(term_lookup.where(is_common)), ["term"], "left"
    )
    rare_joined = look_up(
        common_joined.where(F.isnull("uses")).select(terms.columns),
        term_lookup.where(~is_common),
        ["term"],
    )
    scores = common_joined.unionByName(rare_joined).select(
        "video_id", F.inline("ballot")
    )
    scores = scores.unionByName(seed_topics.withColumn("votes", F.lit(0)))
    total_scores = scores.groupBy("video_id", "topic").agg(
        F.sum("votes").alias("votes")
    )
    return total_scores.groupBy("video_id").agg(deterministic_max_by("topic", "votes"))


def _term_weights(labelled_terms: DataFrame) -> DataFrame:
    """Weight each term by its lift: its share among terms of its kind in the topic versus overall."""
    count = F.col("count")
    counts = materialize_as_table(
        labelled_terms.groupBy("topic", "term")
        .count()
        .withColumn("kind", _term_kind(F.col("term")))
        .withColumn("of_term", count / F.sum(count).over(Window.partitionBy("term")))
    )
    kind_shares = (
        counts.groupBy("topic", "kind")
        .agg(F.sum(count).alias("count"))
        .select(
            "topic",
            "kind",
            (count / F.sum(count).over(Window.partitionBy("kind"))).alias("of_kind"),
        )
    )
    weight = F.log1p(F.col("of_term") / F.col("of_kind"))
    return look_up(counts, kind_shares, ["topic", "kind"]).select(
        "topic", "term", count, "of_term", weight.alias("weight")
    )


def _term_kind(term: Column) -> Column:
    matches = (
        F.when(term.rlike(pattern), kind) for kind, pattern in _TERM_KINDS.items()
    )
    return F.coalesce(*matches, F.lit("other"))


def discover_title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in titles, descriptions and tags, and track their share of the charts.

    Returns one row per week and topic; the number of topics is not fixed. ``terms`` lists the topic's
    most distinctive words and tags, with tags prefixed by ``#``.
    """
    return weekly_topic_shares(read_facts(spark, data_dir))
