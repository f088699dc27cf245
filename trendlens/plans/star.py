"""Star schema for the dashboard: a dimension of video versions and a narrow fact table of appearances."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.json_text import to_json_line
from trendlens.operators.joins import look_up
from trendlens.schemas import FACT, TEXT, TIMESTAMP, record
from trendlens.sources.dataset import read_facts
from trendlens.sources.tables import (
    AppendableTable,
    DatedTable,
    FactTable,
    ParquetTable,
    repartition_by_date,
    distinct_dates,
)
from trendlens.workspace import materialize, new_scratch_path

_PER_APPEARANCE = ["country_code", "extract_date", "views", "likes", "comment"]
_PER_VERSION = [name for name in FACT.names if name not in _PER_APPEARANCE]

VIDEO_VERSION = record(
    version_key=TEXT, **{name: FACT[name].dataType for name in _PER_VERSION}
)
APPEARANCE = record(
    version_key=TEXT, **{name: FACT[name].dataType for name in _PER_APPEARANCE}
)


def load_star(
    facts: DataFrame,
    dates: Collection[date],
    videos: AppendableTable,
    appearances: FactTable,
) -> None:
    """Append the new video versions for ``dates``, then overwrite those dates' appearances. Idempotent.

    The version key is a content hash, so existing keys never change and appearances can compute theirs
    without a join. Versions are written first, so an interrupted load never leaves orphaned keys.
    """
    facts = facts.where(F.col("extract_date").isin(list(dates)))
    versions = (
        facts.select(_PER_VERSION).distinct().withColumn("version_key", _version_key())
    )
    videos.append(versions.join(videos.read(), "version_key", "left_anti"))
    appearances.replace_dates(
        repartition_by_date(facts.select(_version_key(), *_PER_APPEARANCE), dates),
        dates,
    )


def denormalize_facts(videos: DataFrame, appearances: DataFrame) -> DataFrame:
    """Reconstruct the original facts by joining appearances to their video versions."""
    return look_up(appearances, videos, ["version_key"]).select(FACT.names)


def _version_key() -> Column:
    # Use epoch microseconds: JSON would truncate timestamps to milliseconds and use the session time zone.
    columns = (
        F.unix_micros(name).alias(name) if FACT[name].dataType == TIMESTAMP else name
        for name in _PER_VERSION
    )
    return F.substring(F.sha2(to_json_line(F.struct(*columns)), 256), 1, 32).alias(
        "version_key"
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical facts and then the latest day into the star schema, and summarize each version.

    Returns one row per distinct combination of the twenty video attribute columns, so two output rows may
    look identical. Every fact row counts as an appearance, including duplicates.
    """
    facts = read_facts(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "star")
    videos = ParquetTable(spark, f"{scratch_dir}/videos", VIDEO_VERSION)
    appearances = DatedTable(spark, f"{scratch_dir}/appearances", APPEARANCE)
    dates = distinct_dates(facts)
    historical_dates = dates[:-1]
    latest_dates = dates[-1:]
    load_star(facts, historical_dates, videos, appearances)
    # Materialize because load_star reads its input twice. If files mix dates, each read would scan the history.
    latest_facts = (
        materialize(facts.where(F.col("extract_date").isin(latest_dates)))
        if historical_dates
        else facts
    )
    load_star(latest_facts, latest_dates, videos, appearances)
    version_stats = (
        appearances.read()
        .groupBy("version_key")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("country_code").alias("countries"),
            F.min("extract_date").alias("first_date"),
            F.max("extract_date").alias("last_date"),
            F.max("views").alias("peak_views"),
        )
    )
    version_attributes = videos.read().select(
        "version_key", "video_id", "channel_name", "title"
    )
    return version_attributes.join(version_stats, "version_key").drop("version_key")
