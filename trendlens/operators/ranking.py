"""Ranks, row numbers and exact percentiles, computed without sorting a whole group in one task."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.joins import look_up
from trendlens.workspace import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows from
    each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_k(df, keys, order_by, 1).drop("place")


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort ``df`` and add a consecutive, 1-based row number as ``position``.

    Each range partition of the distributed sort numbers its own rows. The driver collects only one
    summary row per partition, to offset those numbers by the row count of the preceding partitions.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min("position"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_position = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_position - first_row_id
        next_position += row_count
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_range")
    )
    return numbered.withColumn("position", F.col("position") + offset).drop("_range")


def rank_in_groups(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``."""
    numbered = number_rows(df, [*keys, *order_by])
    return (
        look_up(numbered, _group_spans(numbered, keys), keys)
        .withColumn("rank", F.col("position") - F.col("_first") + 1)
        .drop("position", "_first")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles of the non-null values, one column per named fraction.

    Spark's built-in ``percentile`` buffers all of a group's values in one task. This uses a distributed
    sort instead and selects only the two values adjacent to each percentile.
    """
    values = df.where(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).alias("_value")
    )
    numbered = number_rows(values, [*keys, "_value"])

    def percentile_index(fraction: float) -> Column:
        return (F.col("group_size") - 1) * float(fraction)

    def value_at(offset: Column) -> Column:
        return F.max(F.when(F.col("_offset") == offset, F.col("_value").cast("double")))

    def interpolate(fraction: float) -> Column:
        lower = value_at(F.floor(percentile_index(fraction)))
        upper = value_at(F.ceil(percentile_index(fraction)))
        return lower + (upper - lower) * (
            percentile_index(fraction) - F.floor(percentile_index(fraction))
        )

    offsets = [
        round_fn(percentile_index(fraction))
        for fraction in fractions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_positions = (
        _group_spans(numbered, keys)
        .withColumn("_offset", F.explode(F.array_distinct(F.array(*offsets))))
        .withColumn("position", F.col("_first") + F.col("_offset"))
    )
    return (
        target_positions.join(numbered.select("position", "_value"), "position")
        .groupBy(*keys, "group_size")
        .agg(
            *(interpolate(fraction).alias(name) for name, fraction in fractions.items())
        )
        .drop("group_size")
    )


def _group_spans(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    return numbered.groupBy(*keys).agg(
        F.min("position").alias("_first"), F.count("*").alias("group_size")
    )
