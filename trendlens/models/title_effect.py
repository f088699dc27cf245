"""Estimate the effect of a title change on a trending video's view growth.

A naive comparison is biased because title changes are not randomly timed and growth slows with age.
Each first change is therefore matched with days of never-retitled videos that have the same
category, chart age and prior growth (coarsened exact matching). The effect is the
difference-in-differences of log growth between the day before the change and the day after it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.facts import filter_not_null
from trendlens.sources.dataset import read_facts

_STRATUM = ["category_id", "age", "growth_band"]
_BANDS_PER_DOUBLING = 2
# The standard normal quantile for a two-sided 95% confidence interval.
_Z_95 = 1.96


def estimate_title_effects(facts: DataFrame) -> DataFrame:
    """Estimate the effect on daily log growth, overall (``scope`` ``'all'``) and per ``'category'``.

    ``retitled`` counts first changes with two days of views before and one after. ``matched`` counts
    those with at least two ``control_days`` in their stratum. The estimate uses only matched changes.
    """
    is_treated = F.col("is_change")
    growth_delta = F.col("shift")
    strata = (
        _treatment_and_control_days(facts)
        .groupBy(*_STRATUM)
        .agg(
            F.count_if(is_treated).alias("retitled"),
            F.count_if(~is_treated).alias("controls"),
            (
                F.avg(F.when(is_treated, growth_delta))
                - F.avg(F.when(~is_treated, growth_delta))
            ).alias("difference"),
            F.var_samp(F.when(~is_treated, growth_delta)).alias("variance"),
        )
        .where(F.col("retitled") > 0)
    )
    is_matched = F.col("controls") > 1
    matched_count = F.when(is_matched, F.col("retitled")).otherwise(0)
    variance = (
        F.col("variance")
        * matched_count
        * (1 + F.try_divide(matched_count, "controls"))
    )
    effect = F.col("effect")
    standard_error = F.col("standard_error")
    return (
        strata.rollup("category_id")
        .agg(
            F.when(F.grouping("category_id") == 1, "all")
            .otherwise("category")
            .alias("scope"),
            F.sum("retitled").alias("retitled"),
            F.sum(matched_count).alias("matched"),
            F.sum(F.when(is_matched, F.col("controls")).otherwise(0)).alias(
                "control_days"
            ),
            F.try_divide(
                F.sum(matched_count * F.col("difference")), F.sum(matched_count)
            ).alias("effect"),
            F.try_divide(F.sqrt(F.sum(variance)), F.sum(matched_count)).alias(
                "standard_error"
            ),
        )
        .select(
            "scope",
            "category_id",
            "retitled",
            "matched",
            "control_days",
            F.round(effect, 6).alias("effect"),
            F.round(standard_error, 6).alias("standard_error"),
            F.round(effect - _Z_95 * standard_error, 6).alias("low_95"),
            F.round(effect + _Z_95 * standard_error, 6).alias("high_95"),
        )
    )


def _treatment_and_control_days(facts: DataFrame) -> DataFrame:
    """Return first title changes and all days of never-retitled videos, with the growth delta as ``shift``."""
    video_window = Window.partitionBy("video_id")
    ordered_window = video_window.orderBy("extract_date")
    extract_date = F.col("extract_date")

    def get_log_views(day_offset: int) -> Column:
        has_target_date = F.lead(extract_date, day_offset).over(
            ordered_window
        ) == F.date_add(extract_date, day_offset)
        return F.when(
            has_target_date, F.ln(F.lead("views", day_offset).over(ordered_window))
        )

    previous_title = F.last("title", ignorenulls=True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    growth_before = F.col("growth_before")
    growth_band = F.floor(
        F.log2(F.greatest(growth_before, F.lit(1e-3))) * _BANDS_PER_DOUBLING
    )
    return (
        filter_not_null(facts, "video_id")
        .where(F.col("views") > 0)
        .groupBy("video_id", "extract_date")
        .agg(
            F.max("views").alias("views"),
            F.min("title").alias("title"),
            F.min("category_id").alias("category_id"),
        )
        .withColumns(
            {
                "age": F.datediff(
                    extract_date, F.min(extract_date).over(ordered_window)
                ),
                "changed_on": F.when(F.col("title") != previous_title, extract_date),
                "growth_before": get_log_views(-1) - get_log_views(-2),
                "growth_after": get_log_views(1) - F.ln("views"),
            }
        )
        .withColumn("first_change", F.min("changed_on").over(video_window))
        .where(F.col("first_change").isNull() | (F.col("first_change") == extract_date))
        .select(
            "category_id",
            "age",
            growth_band.alias("growth_band"),
            F.isnotnull("first_change").alias("is_change"),
            (F.col("growth_after") - growth_before).alias("shift"),
        )
        .where(F.col("shift").isNotNull())
    )


def title_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how a title change affects view growth, relative to matched videos that were never retitled.

    Returns one overall row and one per category with a change. An ``effect`` of 0.01 is about one
    percentage point of additional daily growth.
    """
    return estimate_title_effects(read_facts(spark, data_dir))
