"""Operations on the configured country list."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import is_blank


def configured_countries(entries: DataFrame) -> DataFrame:
    """Return the distinct non-blank country codes, without normalizing them."""
    return entries.where(~is_blank("country_code")).select("country_code").distinct()


def expected_charts(entries: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return one row per configured country and distinct ``extract_date`` in ``dates``."""
    date_array = F.lit(sorted(set(dates))).cast("array<date>")
    return configured_countries(entries).withColumn(
        "extract_date", F.explode(date_array)
    )


def blank_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with a blank ``country_code``."""
    return entries.where(is_blank("country_code"))
