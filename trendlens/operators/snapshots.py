"""Validate snapshots and convert them to typed facts. None of these transformations shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.durations import duration_label
from trendlens.functions.parsing import counter, iso_date, iso_timestamp
from trendlens.schemas import FACT


def with_valid_dates(snapshots: DataFrame) -> DataFrame:
    """Parse ``extract_date`` as a date and drop snapshots where it is missing or invalid."""
    parsed = snapshots.withColumn("extract_date", iso_date(F.col("extract_date")))
    return parsed.where(F.col("extract_date").isNotNull())


def chart_entries(snapshots: DataFrame) -> DataFrame:
    """Explode ``videos`` into one row per ``video``, with its 1-based ``position``."""
    return (
        snapshots.select("*", F.posexplode("videos").alias("position", "video"))
        .withColumn("position", F.col("position") + 1)
        .drop("videos")
    )


def fact_columns() -> list[Column]:
    """Build the fact table's column expressions from ``country_code``, ``extract_date`` and ``video``."""
    video = F.col("video")
    derived = {
        "country_code": F.col("country_code"),
        "extract_date": iso_date(F.col("extract_date").cast("string")),
        "allowed_regions": video["allowed_region"],
        "blocked_regions": video["blocked_region"],
        "comment": counter(video["comment"]),
        "image_dimension": video["dimension"],
        "video_duration": duration_label(video["duration"]),
        "likes": counter(video["like"]),
        "publish_time": iso_timestamp(video["publish_time"]),
        "thumbnail_height": video["thumbnail_height"].try_cast("int"),
        "thumbnail_width": video["thumbnail_width"].try_cast("int"),
        "views": counter(video["view"]),
    }
    return [
        (derived[name] if name in derived else video[name]).alias(name)
        for name in FACT.names
    ]


def to_facts(snapshots: DataFrame) -> DataFrame:
    """Return one fact row per video in each snapshot, keeping duplicates. Unparseable values become null."""
    entries = snapshots.select(
        "country_code", "extract_date", F.explode("videos").alias("video")
    )
    return entries.select(*fact_columns())


def validate_entries(snapshots: DataFrame) -> DataFrame:
    """Return chart entries with a ``reasons`` array of failed validation rules, empty for valid entries."""
    video = F.col("video")

    def is_unparseable(field: str, parse: Callable[[Column], Column]) -> Column:
        return video[field].isNotNull() & parse(video[field]).isNull()

    def parse_int(value: Column) -> Column:
        return value.try_cast("int")

    has_id = F.coalesce(video["video_id"], F.lit("")) != ""
    rules = {
        "missing_id": ~has_id,
        "repeated_id": has_id & F.col("is_repeat"),
        "bad_view": is_unparseable("view", counter),
        "bad_like": is_unparseable("like", counter),
        "bad_comment": is_unparseable("comment", counter),
        "bad_publish_time": is_unparseable("publish_time", iso_timestamp),
        "bad_thumbnail": is_unparseable("thumbnail_width", parse_int)
        | is_unparseable("thumbnail_height", parse_int),
        "bad_date": iso_date(F.col("extract_date")).isNull(),
    }
    violations = F.array(
        *(
            F.when(is_violated, rule).otherwise("")
            for rule, is_violated in rules.items()
        )
    )
    metadata_cols = ["object_key", "country_code", "extract_date"]
    return (
        snapshots.withColumn("repeats", _duplicate_flags(F.col("videos.video_id")))
        .select(
            *metadata_cols,
            F.posexplode(F.arrays_zip("videos", "repeats")).alias("index", "entry"),
        )
        .select(
            *metadata_cols,
            (F.col("index") + 1).alias("position"),
            F.col("entry.videos").alias("video"),
            F.col("entry.repeats").alias("is_repeat"),
        )
        .withColumn("reasons", F.array_remove(violations, ""))
        .drop("is_repeat")
    )


def _duplicate_flags(values: Column) -> Column:
    """Flag array elements that duplicate an earlier one, sorting to avoid a search per element."""

    def flag_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.transform(
            sorted_entries,
            lambda entry, i: F.struct(
                entry["index"].alias("index"),
                (entry["value"] == F.get(sorted_entries, i - 1)["value"]).alias(
                    "is_repeat"
                ),
            ),
        )

    indexed = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("index"))
    )
    # Pass the sorted array as a lambda argument so it is evaluated once rather than once per element.
    flagged = F.flatten(
        F.transform(F.array(F.sort_array(indexed)), flag_adjacent_duplicates)
    )
    return F.sort_array(flagged)["is_repeat"]
