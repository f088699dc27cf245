"""Logistic regression model for the probability that a video exits a country's chart the next day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.models.fitting import days_before_latest, fit_logistic
from trendlens.operators.facts import appearances
from trendlens.operators.joins import look_up
from trendlens.schemas import APPEARANCE_KEY, CHART_KEY, STAY_KEY
from trendlens.sources.dataset import read_facts
from trendlens.workspace import materialize


def predict_exit_probabilities(facts: DataFrame) -> DataFrame:
    """Return the last week's appearances with the predicted exit ``probability`` and the ``exited`` label."""
    examples = materialize(_build_examples(facts))
    is_training = F.col("extract_date") < days_before_latest(facts)
    probability = fit_logistic(
        examples.where(is_training), _features(), F.col("exited")
    )
    return examples.where(~is_training).select(
        *APPEARANCE_KEY, "exited", probability.alias("probability")
    )


def _features() -> list[Column]:
    return [
        F.ln("days_here"),
        F.col("days_here") == 1,
        F.col("days_away") > 1,
        F.log1p("video_age"),
        F.ln("width"),
        F.ln(F.col("width") / F.col("peak_width")),
        F.ln("chart_size"),
        F.ln("churn"),
    ]


def _build_examples(facts: DataFrame) -> DataFrame:
    """Build examples from appearances whose country has a next-day chart. Only ``exited`` uses future data."""
    extract_date = F.col("extract_date")
    stay_window = Window.partitionBy(*STAY_KEY).orderBy(extract_date)
    video_window = Window.partitionBy("video_id").orderBy(extract_date)
    country_window = Window.partitionBy("country_code").orderBy(extract_date)

    entries = materialize(
        appearances(facts).withColumns(
            {
                "days_here": F.row_number().over(stay_window),
                "days_away": F.datediff(
                    extract_date, F.lag(extract_date).over(stay_window)
                ),
                "exited": ~F.lead(extract_date)
                .over(stay_window)
                .eqNullSafe(F.date_add(extract_date, 1)),
            }
        )
    )
    video_stats = (
        entries.groupBy("video_id", "extract_date")
        .agg(F.count("*").alias("width"))
        .withColumn("peak_width", F.max("width").over(video_window))
        .withColumn(
            "video_age",
            F.datediff(extract_date, F.min(extract_date).over(video_window)),
        )
    )
    churn = (F.sum("newcomers").over(country_window) + 1) / (
        F.sum("chart_size").over(country_window) + 2
    )
    charts_with_next_day = facts.select(
        F.date_sub(extract_date, 1).alias("extract_date"), "country_code"
    ).distinct()
    chart_stats = (
        entries.groupBy(*CHART_KEY)
        .agg(
            F.count("*").alias("chart_size"),
            F.count_if(~F.col("days_away").eqNullSafe(1)).alias("newcomers"),
        )
        .withColumn("churn", churn)
        .join(charts_with_next_day, CHART_KEY)
    )
    return look_up(
        look_up(entries, chart_stats, CHART_KEY),
        video_stats,
        ["video_id", "extract_date"],
    )


def predict_chart_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which videos will exit each country's chart the next day.

    Returns one row per appearance in the last week whose country has a chart on the next day. The model
    is trained on the days before that week.
    """
    return predict_exit_probabilities(read_facts(spark, data_dir))
