"""Fact table repair jobs: backfill missing charts, reload idempotently and deduplicate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.measures import total
from trendlens.operators.batches import repartition_into_batches
from trendlens.operators.facts import filter_not_null
from trendlens.operators.ranking import first_per_key
from trendlens.operators.snapshots import to_facts, with_valid_dates
from trendlens.schemas import APPEARANCE_KEY, CHART_KEY
from trendlens.sources.dataset import read_facts, read_snapshots
from trendlens.sources.tables import (
    AppendableTable,
    DatedTable,
    FactTable,
    LayeredTable,
    ParquetTable,
    repartition_by_date,
    distinct_dates,
)
from trendlens.workspace import materialize, new_scratch_path


def create_working_copy(facts: DataFrame) -> LayeredTable:
    """Create a fact table in the shared directory, layered on top of ``facts`` without copying the data."""
    return LayeredTable(
        facts,
        DatedTable(facts.sparkSession, new_scratch_path(facts.sparkSession, "facts")),
    )


def append_missing_charts(snapshots: DataFrame, facts: AppendableTable) -> None:
    """Load the snapshots of charts that have no fact rows yet. Existing rows are never modified."""
    loaded_charts = facts.read().select(*CHART_KEY).distinct()
    missing_snapshots = with_valid_dates(snapshots).join(
        loaded_charts, CHART_KEY, "left_anti"
    )
    facts.append(repartition_by_date(to_facts(missing_snapshots)))


def replace_charts(
    snapshots: DataFrame, facts: FactTable, charts: DataFrame | None = None
) -> None:
    """Overwrite each chart's facts from its snapshot. An empty snapshot deletes the chart's rows.

    If ``charts`` (distinct chart keys) is given, only those charts are replaced. In both cases, only
    the affected dates are read or rewritten.
    """
    snapshots = with_valid_dates(snapshots)
    if charts is None:
        charts = materialize(snapshots.select(*CHART_KEY).distinct())
    else:
        # Repartition to avoid skew: files are read largest first, so the join's first task would get all the
        # largest snapshots. A semi join would still be skewed, because Spark pushes it below the repartition.
        snapshots = snapshots.repartition(*CHART_KEY).join(
            charts.select(*CHART_KEY).distinct(), CHART_KEY
        )
    dates = distinct_dates(charts)
    retained_facts = exclude_charts(
        facts.read().where(F.col("extract_date").isin(dates)), charts
    )
    facts.replace_dates(
        retained_facts.unionByName(repartition_by_date(to_facts(snapshots), dates)),
        dates,
    )


def exclude_charts(facts: DataFrame, charts: DataFrame) -> DataFrame:
    """Return the facts that belong to none of ``charts``, repartitioned for a date-partitioned write.

    Unions in a marker row per chart instead of using an anti join, whose shuffle would scatter a country's
    dates across partitions. They repeat the same strings, so they should stay co-located.
    """
    markers = charts.select(*CHART_KEY, F.lit(True).alias("marker"))
    rows = repartition_into_batches(
        facts.unionByName(markers, allowMissingColumns=True),
        CHART_KEY,
        together="country_code",
    )
    window = Window.partitionBy(*CHART_KEY, "batch")
    return (
        rows.withColumn("marker", F.max("marker").over(window))
        .where(F.isnull("marker"))
        .select(facts.columns)
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate by date, country and non-null video id, keeping the entire row with the highest counters.

    The result is repartitioned for a date-partitioned write.
    """
    sort_order = [F.desc_nulls_last(name) for name in ("views", "likes", "comment")]
    dedup_key = ["extract_date", "video_id", "country_code"]
    rows = repartition_into_batches(
        filter_not_null(facts, "video_id"), dedup_key, together="video_id"
    )
    return first_per_key(rows, [*dedup_key, "batch"], sort_order).drop("batch")


def write_repaired(
    facts: DataFrame, repaired_table: AppendableTable, quarantine: AppendableTable
) -> None:
    """Write the deduplicated facts to a new table and quarantine rows with a null ``video_id``."""
    repaired_table.append(deduplicate_facts(facts))
    quarantine.append(facts.where(F.col("video_id").isNull()).hint("rebalance"))


def chart_totals(facts: DataFrame) -> DataFrame:
    """Compute ``fact_rows`` and ``total_views`` for each chart."""
    return facts.groupBy(*CHART_KEY).agg(
        F.count("*").alias("fact_rows"), total("views").alias("total_views")
    )


def backfill_missing_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the fact table and label each chart as stored or backfilled.

    Returns one row per chart that has facts after the backfill. This picks up late-arriving snapshots
    that missed their daily load.
    """
    existing_facts = read_facts(spark, data_dir)
    table = create_working_copy(existing_facts)
    append_missing_charts(read_snapshots(spark, data_dir), table)
    existing_charts = existing_facts.select(
        *CHART_KEY, F.lit("stored").alias("origin")
    ).distinct()
    return (
        chart_totals(table.read())
        .join(existing_charts, CHART_KEY, "left")
        .fillna({"origin": "backfilled"})
        .select(*CHART_KEY, "origin", "fact_rows", "total_views")
    )


def reload_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all snapshots into a copy of the fact table and report the action taken for each chart.

    Returns one row per chart with facts or a snapshot. ``action`` is ``'replaced'`` if the chart has both,
    ``'added'`` if it has only a snapshot and ``'kept'`` if it has only facts.
    """
    existing_facts = read_facts(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    table = create_working_copy(existing_facts)
    replace_charts(snapshots, table)

    counts_before = existing_facts.groupBy(*CHART_KEY).agg(
        F.count("*").alias("rows_before")
    )
    reloaded_charts = with_valid_dates(snapshots).select(
        *CHART_KEY, F.lit(True).alias("is_reloaded")
    )
    action = (
        F.when(F.col("is_reloaded").isNull(), "kept")
        .when(F.col("rows_before").isNull(), "added")
        .otherwise("replaced")
    )
    return (
        counts_before.join(reloaded_charts.distinct(), CHART_KEY, "full")
        .join(chart_totals(table.read()), CHART_KEY, "left")
        .withColumnRenamed("fact_rows", "rows_after")
        .select(
            *CHART_KEY,
            action.alias("action"),
            "rows_before",
            "rows_after",
            "total_views",
        )
        .fillna({"rows_before": 0, "rows_after": 0, "total_views": 0})
    )


def dedupe_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated fact table and return its counters, with each key's original row count as ``copies``.

    Returns one row per date, country and video. For each key, the row with the most views is kept, with
    ties broken by most likes, then most comments. Counters from different rows are never mixed.
    """
    facts = read_facts(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "dedupe")
    repaired_table = DatedTable(spark, f"{scratch_dir}/facts")
    write_repaired(
        facts, repaired_table, ParquetTable(spark, f"{scratch_dir}/without-video")
    )
    key_counts = facts.groupBy(*APPEARANCE_KEY).agg(F.count("*").alias("copies"))
    return (
        repaired_table.read()
        .join(key_counts.where(F.col("copies") > 1), APPEARANCE_KEY, "left")
        .select(*APPEARANCE_KEY, "views", "likes", "comment", "copies")
        .fillna({"copies": 1})
    )
