"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup table if its runtime size allows, and
    otherwise splits skewed partitions. Skew handling only applies to joins that read directly from
    two shuffles, which is not the case if the lookup table was just aggregated on the join keys.
    Null-safe keys always get their own shuffles, so skew handling remains available.
    """
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
