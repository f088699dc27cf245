"""Shared model utilities: a time-based train/test split and linear models as column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.facts import get_latest_date

# The last week is held out from training and used for prediction.
HELD_OUT_DAYS = 7

_RIDGE_PENALTY = 1e-4
# Floating-point sums depend on task completion order. Rounding coefficients to this many
# decimal places removes that noise and makes the output reproducible.
_DECIMAL_PLACES = 5


def days_before_latest(facts: DataFrame, days: int = HELD_OUT_DAYS) -> Column:
    """Return the latest ``extract_date`` minus ``days`` as a literal."""
    return F.date_sub(F.lit(get_latest_date(facts)).cast("date"), days)


def deterministic_sum(values: Column) -> Column:
    """Sum doubles at a precision of nine decimal places, independently of row order."""
    return (
        F.sum(F.rint(values * 1e9).cast("bigint").cast("decimal(28,0)")).cast("double")
        / 1e9
    )


def fit_linear(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge regression in one pass and return its prediction column, or 0 if there are no examples."""
    train_df = _training_set(examples, features, label)
    if train_df.isEmpty():
        return F.lit(0.0)
    return _as_expression(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(train_df),
        features,
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability column.

    Falls back to the smoothed positive rate if either class has no examples.
    """
    train_df = _training_set(examples, features, label)
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=20, tol=1e-4).fit(
        train_df
    )
    return 1 / (1 + F.exp(-_as_expression(model, features)))


def clipped(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _as_number(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def _training_set(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*map(_as_number, features)))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _as_expression(model, features: Sequence[Column]) -> Column:
    terms = (
        _as_number(feature) * round(float(weight), _DECIMAL_PLACES)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, F.lit(round(model.intercept, _DECIMAL_PLACES)))
