"""Repartition full fact rows so that one shuffle serves both a window and a date-partitioned write."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The number of fact rows a task can sort in a few hundred megabytes of memory.
BATCH_ROWS = 250_000


def repartition_into_batches(
    df: DataFrame, keys: Sequence[str], together: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Repartition facts into single-week batches of about ``batch_rows`` rows, adding a ``batch`` ID column.

    ``keys`` must include ``extract_date`` and ``together``. Rows with equal keys share a batch, so a window over
    ``keys`` and ``batch`` needs no further shuffle. Rows with the same week and ``together`` value are also
    co-located, unless that value is skewed, so their repeated text is stored once per output file.
    """
    week = F.coalesce(F.floor(F.unix_date("extract_date") / 7), F.lit(0))
    group_sizes = df.groupBy(week.alias("week"), together).count()
    skewed_hashes_agg = F.collect_list(
        F.when(F.col("count") > batch_rows / 4, F.xxhash64(together))
    )
    range_entries = []
    skewed_hashes = set()
    num_batches = 0
    for week_id, row_count, hashes in sorted(
        group_sizes.groupBy("week").agg(F.sum("count"), skewed_hashes_agg).collect()
    ):
        batches_in_week = math.ceil(row_count / batch_rows)
        range_entries += [
            F.lit(week_id).cast("bigint"),
            F.lit([num_batches, batches_in_week]),
        ]
        skewed_hashes.update(hashes)
        num_batches += batches_in_week
    if not num_batches:
        return df.withColumn("batch", F.lit(0))
    batch_range = F.try_element_at(F.create_map(*range_entries), week)
    group_hash = F.xxhash64(together)
    partition_hash = F.when(
        group_hash.isin(sorted(skewed_hashes)), F.xxhash64(*keys)
    ).otherwise(group_hash)
    batch_id = F.coalesce(
        batch_range[0] + F.pmod(partition_hash, batch_range[1]), F.lit(0)
    ).cast("int")
    # Sort by video first, because shuffle compression only exploits repetition within a few dozen rows.
    return (
        df.withColumn("batch", batch_id)
        .sortWithinPartitions("video_id")
        .repartitionById(num_batches, "batch")
    )
