"""Aggregate expressions, mainly the summaries' view and like measures. Nulls are ignored, not counted as zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ENGAGEMENT_SUMS = ("views_sum", "views_count", "likes_sum", "likes_count")


def total(column: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def deterministic_max_by(name: str, score: Column | str) -> Column:
    """Return column ``name`` of the highest-scoring row. Unlike ``max_by``, ties resolve to the smallest value."""
    return F.min(F.struct(F.negative(score), name))[name].alias(name)


def max_counters() -> list[Column]:
    """Return the independent maximums of ``views`` and ``likes``, keeping their column names."""
    return [F.max("views").alias("views"), F.max("likes").alias("likes")]


def rounded_mean(value_sum: Column, value_count: Column) -> Column:
    """Return the mean rounded half up to two places, or 0 for no values. Decimal division keeps ties exact."""
    mean = F.try_divide(
        value_sum.cast("decimal(20,0)"), value_count.cast("decimal(20,0)")
    )
    return F.coalesce(F.round(mean, 2).cast("double"), F.lit(0.0))


def engagement_measures() -> list[Column]:
    """Return aggregates for the total and mean views and likes over fact rows."""
    return _build_measures(*_sum_and_count_exprs())


def engagement_sums() -> list[Column]:
    """Return additive partial aggregates over fact rows, named as in ``ENGAGEMENT_SUMS``."""
    return [
        column.alias(name)
        for name, column in zip(ENGAGEMENT_SUMS, _sum_and_count_exprs())
    ]


def measures_from_sums() -> list[Column]:
    """Derive the engagement measures from a row's ``ENGAGEMENT_SUMS`` columns."""
    return _build_measures(*map(F.col, ENGAGEMENT_SUMS))


def _sum_and_count_exprs() -> list[Column]:
    return [total("views"), F.count("views"), total("likes"), F.count("likes")]


def _build_measures(
    views_sum: Column, views_count: Column, likes_sum: Column, likes_count: Column
) -> list[Column]:
    return [
        views_sum.alias("total_views"),
        rounded_mean(views_sum, views_count).alias("views_on_average"),
        likes_sum.alias("total_likes"),
        rounded_mean(likes_sum, likes_count).alias("likes_on_average"),
    ]
