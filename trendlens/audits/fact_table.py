"""Data quality checks for the fact table: key violations, coverage gaps, column profiles and counter anomalies."""

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, TimestampType

from trendlens.functions.measures import total
from trendlens.operators.countries import configured_countries
from trendlens.operators.facts import first_date, filter_not_null, last_date
from trendlens.schemas import APPEARANCE_KEY, CHART_KEY
from trendlens.sources.dataset import read_countries, read_facts


def find_key_violations(facts: DataFrame) -> DataFrame:
    """Return ``'video'`` and ``'appearance'`` key values that are duplicated or have a null ``video_id``."""
    key_name = F.when(F.grouping("country_code") == 1, "video").otherwise("appearance")
    return (
        facts.groupingSets([["video_id"], APPEARANCE_KEY], *APPEARANCE_KEY)
        .agg(key_name.alias("key_name"), F.count("*").alias("row_count"))
        .where((F.col("row_count") > 1) | F.col("video_id").isNull())
        .select("key_name", "video_id", *CHART_KEY, "row_count")
    )


def find_coverage_gaps(countries: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the date ranges in which a configured country has no facts, within the table's date range.

    Each country gets a sentinel date just outside each end of the table's range, so every gap can
    be found by comparing a date with the next one.
    """
    country_codes = configured_countries(countries)
    sentinel_dates = F.array(
        F.date_sub(first_date(facts), 1), F.date_add(last_date(facts), 1)
    )
    sentinels = country_codes.withColumn("days", sentinel_dates).select(
        F.explode("days").alias("extract_date"), "country_code"
    )
    charts = facts.select(*CHART_KEY).distinct().join(country_codes, "country_code")
    next_date = F.lead("extract_date").over(
        Window.partitionBy("country_code").orderBy("extract_date")
    )
    return (
        sentinels.unionByName(charts)
        .select(
            "country_code",
            F.date_add("extract_date", 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .where(F.col("missing_days") > 0)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts per ``extract_date`` for all other columns.

    Text values are long and stay the same for days, while counters are short and change daily, so
    the two column groups are scanned and aggregated in separate tasks.
    """
    profiled_fields = [field for field in df.schema if field.name != "extract_date"]
    text_fields = [
        field
        for field in profiled_fields
        if isinstance(field.dataType, (StringType, ArrayType))
    ]
    other_fields = [field for field in profiled_fields if field not in text_fields]
    groups = [(text_fields, _count_by_week), (other_fields, _count_by_day)]
    return reduce(
        DataFrame.unionByName,
        (
            _profile_fields(df, fields, count_fn)
            for fields, count_fn in groups
            if fields
        ),
    )


def _profile_fields(
    df: DataFrame, fields: list[StructField], count_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    cells = df.select(
        "extract_date",
        F.posexplode(F.array(*map(_to_comparable_string, fields))).alias(
            "position", "value"
        ),
    )
    column_name = F.lit([field.name for field in fields])[F.col("position")]
    value, count = F.col("value"), F.col("count")
    return (
        count_fn(cells)
        .groupBy("extract_date", column_name.alias("column_name"))
        .agg(
            F.sum(count).alias("row_count"),
            total(F.when(value.isNull(), count)).alias("null_count"),
            total(F.when(value == "", count)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
        )
    )


def _count_by_day(cells: DataFrame) -> DataFrame:
    """Count the occurrences of each value per column and date."""
    return cells.groupBy("extract_date", "position", "value").count()


def _count_by_week(cells: DataFrame) -> DataFrame:
    """Return the same rows as :func:`_count_by_day`, but buffer and shuffle each value once per week with daily counts."""
    day_offset = F.coalesce(F.pmod(F.unix_date("extract_date"), F.lit(7)), F.lit(0))
    return (
        cells.withColumn("day", day_offset)
        .groupBy(F.date_sub("extract_date", "day").alias("week"), "position", "value")
        .agg(
            *(
                F.count_if(F.col("day") == offset).alias(str(offset))
                for offset in range(7)
            )
        )
        .unpivot(["week", "position", "value"], None, "day", "count")
        .where(F.col("count") > 0)
        .select(
            F.date_add("week", F.col("day").cast("int")).alias("extract_date"),
            "position",
            "value",
            "count",
        )
    )


def _to_comparable_string(field: StructField) -> Column:
    """Convert a column to strings that are equal exactly when the values are. Empty strings and arrays map to ``''``."""
    value = F.col(field.name)
    if isinstance(field.dataType, ArrayType):
        return F.when(F.array_size(value) == 0, "").otherwise(F.to_json(value))
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(value).cast("string")
    return value.cast("string")


def find_counter_anomalies(facts: DataFrame) -> DataFrame:
    """Return the dates on which a video's global view count is inconsistent, with the two conflicting values.

    ``finding`` is ``'disagrees'`` if that date's rows differ by more than 10%, ``'fell'`` if the count
    decreased since the video's previous date, or ``'below_likes'`` if it is lower than the like count.
    """
    views = F.col("views")
    video_window = Window.partitionBy("video_id").orderBy("extract_date")
    daily_counters = (
        filter_not_null(facts, "video_id", "views")
        .groupBy("video_id", "extract_date")
        .agg(
            F.max(views).alias("views"),
            F.min(views).alias("lowest"),
            F.max("likes").alias("likes"),
        )
        .withColumn("previous", F.lag(views).over(video_window))
    )
    findings = {
        "disagrees": F.when(F.col("lowest") < views * Decimal("0.9"), F.col("lowest")),
        "fell": F.when(F.col("previous") > views, F.col("previous")),
        "below_likes": F.when(F.col("likes") > views, F.col("likes")),
    }
    return (
        daily_counters.withColumns(findings)
        .unpivot(
            ["video_id", "extract_date", "views"],
            list(findings),
            "finding",
            "compared_with",
        )
        .where(F.col("compared_with").isNotNull())
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact keys that violate the warehouse's primary key or the fact table's grain.

    Returns one row per key value that is duplicated or has a null video ID. The ``'video'`` key is
    the ID alone; the ``'appearance'`` key adds date and country.
    """
    return find_key_violations(read_facts(spark, data_dir))


def chart_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges in which a configured country has no chart.

    Returns one row per country and gap, with inclusive start and end dates. A country without any
    facts has a single gap covering the table's full date range.
    """
    return find_coverage_gaps(
        read_countries(spark, data_dir), read_facts(spark, data_dir)
    )


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level data quality metrics for each daily load.

    Returns one row per date and column. Empty means a zero-length string or array. Distinct counts
    are exact and exclude nulls.
    """
    return profile_columns(read_facts(spark, data_dir))


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view counts that decreased, differ between countries or are lower than the like count.

    Returns one row per video, date and finding. ``views`` is the maximum count for that date, and
    ``compared_with`` is the conflicting value.
    """
    return find_counter_anomalies(read_facts(spark, data_dir))
