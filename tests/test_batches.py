"""Tests that full fact rows are shuffled once, into batches small enough for a task to sort in memory."""

from collections import Counter

from pyspark.sql import functions as F

from tests.builders import day, make_fact, make_df
from tests.comparing import assert_same_rows
from tests.plans import RecordingTable, find_shuffles
from trendlens.operators.batches import repartition_into_batches
from trendlens.plans import repair
from trendlens.schemas import APPEARANCE_KEY, FACT


def test_batches_are_bounded_and_colocate_keys_with_skewed_video_id(spark):
    rows = [
        make_fact(day_offset, f"C{country}", "everywhere")
        for day_offset in range(14)
        for country in range(40)
    ]
    rows += [
        make_fact(day_offset, "IE", f"v{video}")
        for day_offset in range(14)
        for video in range(40)
    ]
    batched_df = repartition_into_batches(
        make_df(spark, FACT, rows * 2), APPEARANCE_KEY, "video_id", batch_rows=150
    )
    partition_assignments = batched_df.select(
        F.spark_partition_id(), *APPEARANCE_KEY
    ).collect()
    assert (
        len(partition_assignments)
        == 2 * len(set(partition_assignments))
        == 2 * len(rows)
    )
    assert max(Counter(row[0] for row in partition_assignments).values()) < 300


def test_deduplication_shuffles_facts_once(spark):
    rows = [
        make_fact(day_offset, "IE", "a", views=views, title=f"at {views}")
        for day_offset in (0, 20)
        for views in (1, None, 2, 2)
    ]
    repaired_table = RecordingTable()
    repair.write_repaired(make_df(spark, FACT, rows), repaired_table, RecordingTable())
    assert len(find_shuffles(repaired_table.written)) == 1
    assert_same_rows(
        repaired_table.written.select("extract_date", "title"),
        [(day(0), "at 2"), (day(20), "at 2")],
    )
