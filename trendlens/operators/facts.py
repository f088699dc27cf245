"""Fact table aggregations shared by many reports. Duplicate rows do not affect their results."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import tag_set
from trendlens.operators.joins import look_up
from trendlens.schemas import CHART_KEY, STAY_KEY


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    for name in columns:
        df = df.where(F.col(name).isNotNull())
    return df


def first_date(facts: DataFrame) -> Column:
    """Return the earliest ``extract_date`` as a scalar subquery."""
    return facts.agg(F.min("extract_date")).scalar()


def last_date(facts: DataFrame) -> Column:
    """Return the latest ``extract_date`` as a scalar subquery."""
    return facts.agg(F.max("extract_date")).scalar()


def get_latest_date(facts: DataFrame) -> date | None:
    """Collect the latest ``extract_date`` to the driver, for jobs that use it in several steps."""
    return facts.agg(F.max("extract_date")).first()[0]


def appearances(facts: DataFrame) -> DataFrame:
    """Return the distinct (country, video, date) rows, excluding null video IDs.

    The dates of each ``STAY_KEY`` are shuffled as one row, and a window over that key needs no further shuffle.
    """
    dates_by_stay = (
        filter_not_null(facts, "video_id")
        .groupBy(*STAY_KEY)
        .agg(F.collect_set("extract_date").alias("dates"))
    )
    return dates_by_stay.select(*STAY_KEY, F.explode("dates").alias("extract_date"))


def chart_calendar(df: DataFrame) -> DataFrame:
    """Return each country's chart dates with a 1-based ``chart_no`` and an ``is_last`` flag."""
    country_window = Window.partitionBy("country_code").orderBy("extract_date")
    return (
        df.select(*CHART_KEY)
        .distinct()
        .withColumn("chart_no", F.row_number().over(country_window))
        .withColumn("is_last", F.lead("extract_date").over(country_window).isNull())
    )


def daily_views(facts: DataFrame) -> DataFrame:
    """Return the maximum ``views`` per video and date, since the count is global rather than per country."""
    valid_facts = filter_not_null(facts, "video_id", "views")
    return valid_facts.groupBy("video_id", "extract_date").agg(
        F.max("views").alias("views")
    )


def explode_distinct_tags(facts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per non-null combination of ``keys`` and distinct cleaned ``tag``.

    Most of a video's rows have the same tag list, so lists are deduplicated before cleaning.
    """
    tag_lists = filter_not_null(facts, *keys, "tags").select(*keys, "tags").distinct()
    return tag_lists.select(*keys, F.explode(tag_set("tags")).alias("tag")).distinct()


def first_chart_dates(facts: DataFrame) -> DataFrame:
    """Return the first chart date per video and country as ``arrival``.

    Excludes videos already charting on the table's first date, because their start date is unknown.
    """
    valid_facts = filter_not_null(facts, "video_id")
    preexisting_videos = valid_facts.where(
        F.col("extract_date") == first_date(facts)
    ).select("video_id")
    first_dates = valid_facts.groupBy("video_id", "country_code").agg(
        F.min("extract_date").alias("arrival")
    )
    return look_up(
        first_dates, preexisting_videos.distinct(), ["video_id"], "left_anti"
    )
