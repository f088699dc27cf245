"""Regression models that forecast next-day views and estimate hidden like counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import hours_until_run
from trendlens.models.fitting import (
    clipped,
    days_before_latest,
    fit_linear,
    deterministic_sum,
)
from trendlens.operators.facts import filter_not_null
from trendlens.operators.joins import look_up
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize

# No counter is expected to change by more than a factor of e**5 in a day.
_MAX_LOG_GROWTH = 5.0
# The number of videos at which a group's mean residual gets a weight of 0.5.
_SHRINKAGE = 2


def forecast_views(facts: DataFrame) -> DataFrame:
    """Return a ``forecast`` of ``next_views`` for each video and day in the last week.

    Regresses next-day log growth on the latest growth and the video's age.
    """
    video_window = Window.partitionBy("video_id").orderBy("extract_date")
    extract_date = F.col("extract_date")
    views = F.col("views")
    has_next_day = F.lead(extract_date).over(video_window) == F.date_add(
        extract_date, 1
    )
    days_since_previous = F.datediff(
        extract_date, F.lag(extract_date).over(video_window)
    )
    daily_stats = materialize(
        filter_not_null(facts, "video_id")
        .where(views > 0)
        .groupBy("video_id", "extract_date")
        .agg(F.max(views).alias("views"), F.min("publish_time").alias("publish_time"))
        .withColumns(
            {
                "next_views": F.when(has_next_day, F.lead(views).over(video_window)),
                "growth": F.ln(views / F.lag(views).over(video_window))
                / days_since_previous,
                "days_charted": F.datediff(
                    extract_date, F.min(extract_date).over(video_window)
                ),
                "age": hours_until_run(
                    F.min("publish_time").over(video_window), extract_date
                )
                / 24,
            }
        )
    )
    is_training = extract_date < days_before_latest(facts)
    train_df = filter_not_null(daily_stats.where(is_training), "next_views")
    predicted_growth = fit_linear(
        train_df, _growth_features(), F.ln(F.col("next_views") / views)
    )
    forecast = views * F.exp(
        clipped(predicted_growth, -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH)
    )
    return daily_stats.where(~is_training).select(
        "video_id", "extract_date", "views", "next_views", forecast.alias("forecast")
    )


def _growth_features() -> list[Column]:
    growth = F.col("growth")
    has_growth = F.isnotnull("growth").cast("int")
    clipped_growth = clipped(growth, 0, 1)
    age = F.when(F.col("age") > 0, F.col("age")).otherwise(F.col("days_charted") + 1.5)
    # Expected log growth, assuming a constant view rate since publication.
    baseline_growth = F.log1p(1 / F.greatest(age, F.lit(0.05)))
    recency = 1 / (F.col("days_charted") + 1)
    return [
        has_growth,
        clipped_growth,
        clipped_growth * clipped_growth,
        clipped(growth, -_MAX_LOG_GROWTH, 0),
        clipped(growth - 1, 0, _MAX_LOG_GROWTH),
        baseline_growth,
        baseline_growth * clipped_growth,
        baseline_growth * has_growth,
        recency,
        recency * clipped_growth,
        recency * recency,
    ]


def estimate_likes(facts: DataFrame) -> DataFrame:
    """Return ``estimated_likes`` for videos that hide their likes or first charted in the last week.

    Regresses the log like rate on views and the comment rate, then fits category and channel effects
    to the residuals, in that order. Effects of groups with few videos are shrunk towards 0.
    """
    likes = F.max(F.when(F.col("likes") >= 0, F.col("likes")))
    is_training = likes.isNotNull() & (
        F.min("extract_date") <= days_before_latest(facts)
    )
    videos = materialize(
        filter_not_null(facts, "video_id")
        .groupBy("video_id")
        .agg(
            F.max("views").alias("views"),
            likes.alias("likes"),
            F.max("comment").alias("comment"),
            F.min("category_id").alias("category_id"),
            F.min("channel_id").alias("channel_id"),
            is_training.alias("is_training"),
        )
        .where(F.col("views") > 0)
    )
    log_views = F.ln("views")
    log_like_rate = F.log1p("likes") - log_views
    log_comment_rate = F.log1p("comment") - log_views
    features = [log_views, log_comment_rate, log_comment_rate.isNull()]
    videos = videos.withColumn(
        "rate", fit_linear(videos.where("is_training"), features, log_like_rate)
    )

    effect = deterministic_sum(log_like_rate - F.col("rate")) / (
        F.count("*") + _SHRINKAGE
    )
    for group_column in ("category_id", "channel_id"):
        group_effects = (
            videos.where("is_training")
            .groupBy(group_column)
            .agg(effect.alias("effect"))
        )
        videos = (
            look_up(videos, group_effects, [group_column], "left")
            .withColumn("rate", F.col("rate") + F.coalesce("effect", F.lit(0.0)))
            .drop("effect")
        )
    estimate = F.greatest(F.expm1(F.col("rate") + log_views), F.lit(0.0))
    return videos.where("NOT is_training").select(
        "video_id", "views", "likes", estimate.alias("estimated_likes")
    )


def forecast_next_day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each trending video's view count for the next day.

    Returns one row per video and date in the last week. A forecast uses no data after its own date;
    ``next_views`` holds the actual value.
    """
    return forecast_views(read_facts(spark, data_dir))


def estimate_hidden_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hidden like counts, which the summaries otherwise exclude.

    Returns one row per video outside the training set. Their actual ``likes`` are included for
    comparison only and are not a model input.
    """
    return estimate_likes(read_facts(spark, data_dir))
