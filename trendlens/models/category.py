"""Predict a video's category from its title and tags using multinomial naive Bayes.

The model is a table of term weights that is joined to the videos' terms. It is never collected to the
driver, so the vocabulary can be arbitrarily large and needs no feature hashing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.measures import deterministic_max_by
from trendlens.models.fitting import days_before_latest, deterministic_sum
from trendlens.models.terms import video_terms
from trendlens.operators.facts import filter_not_null
from trendlens.operators.joins import look_up
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize

_SMOOTHING = 0.5


def predict_categories(facts: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for videos that have no category or first charted in the last week."""
    is_training = F.min("category_id").isNotNull() & (
        F.min("extract_date") <= days_before_latest(facts)
    )
    videos = materialize(
        filter_not_null(facts, "video_id")
        .groupBy("video_id")
        .agg(
            F.min("category_id").alias("category_id"), is_training.alias("is_training")
        )
    )
    terms = materialize(look_up(video_terms(facts, "title"), videos, ["video_id"]))

    priors = (
        videos.where("is_training")
        .groupBy("category_id")
        .agg(F.count("*").alias("videos"))
    )
    term_counts = terms.where("is_training").groupBy("term", "category_id").count()
    unlabelled = terms.where("NOT is_training").select("video_id", "term")
    majority_category = priors.agg(
        deterministic_max_by("category_id", "videos")
    ).scalar()
    return (
        videos.where("NOT is_training")
        .join(
            _most_likely_category(unlabelled, materialize(term_counts), priors),
            "video_id",
            "left",
        )
        .select(
            "video_id",
            "category_id",
            F.coalesce("best", majority_category).alias("predicted_category"),
        )
    )


def _most_likely_category(
    terms: DataFrame, term_counts: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return each video's most likely category (``best``) among those trained on at least one of its terms.

    Every in-vocabulary term first gets the category's smoothed log-likelihood for an unseen term, and a
    correction is then added for terms seen in that category. This way only non-zero counts are joined.
    """
    vocabulary = term_counts.select("term").distinct()
    unseen_log_prob = F.ln(
        _SMOOTHING / (F.sum("count") + _SMOOTHING * vocabulary.count())
    )
    categories = (
        term_counts.groupBy("category_id")
        .agg(unseen_log_prob.alias("unseen"))
        .join(priors, "category_id")
    )
    in_vocab_counts = (
        look_up(terms, vocabulary, ["term"])
        .groupBy("video_id")
        .agg(F.count("*").alias("known"))
    )
    corrections = (
        terms.join(term_counts, "term")
        .groupBy("video_id", "category_id")
        .agg(deterministic_sum(F.log1p(F.col("count") / _SMOOTHING)).alias("credit"))
    )
    score = F.ln("videos") + F.col("known") * F.col("unseen") + F.col("credit")
    return (
        look_up(corrections, categories, ["category_id"])
        .join(in_vocab_counts, "video_id")
        .groupBy("video_id")
        .agg(deterministic_max_by("category_id", score).alias("best"))
    )


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories and check the categories of new videos.

    Returns one row per video outside the training set. Videos whose terms are all out of vocabulary
    fall back to the most frequent category.
    """
    return predict_categories(read_facts(spark, data_dir))
