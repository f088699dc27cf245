"""Archive old dates from the live fact table without losing or duplicating rows if interrupted."""

import uuid
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.measures import total
from trendlens.plans.repair import create_working_copy
from trendlens.schemas import FACT
from trendlens.sources.dataset import read_facts
from trendlens.sources.parts import PartedTable
from trendlens.sources.tables import FactTable, distinct_dates, empty_dataframe
from trendlens.workspace import new_scratch_path

LIVE_DAYS = 30


def archive_days(
    live: FactTable, archive: PartedTable, keep_days: int = LIVE_DAYS
) -> list[date]:
    """Move facts outside the retention window to the archive and return the archived dates.

    The window is the ``keep_days`` calendar days ending on the latest date. Each run writes its own archive
    partitions, so late-arriving rows are appended to those already archived for their date. The archive
    metadata marks a run as unfinished until its rows are verified and deleted from the live table. After an
    interruption, rerun this before anything else modifies the affected dates.
    """
    if keep_days < 1:
        raise ValueError("At least the latest day has to stay")
    facts = live.read()
    dates = distinct_dates(facts)
    expired_dates = [
        day for day in dates if day <= dates[-1] - timedelta(days=keep_days)
    ]
    pending = archive.note().get("unfinished", {}) if archive.exists() else {}

    run_id = uuid.uuid4().hex[:8]
    partitions = {str(day): f"{day}-{run_id}" for day in expired_dates}
    expired_facts = _filter_by_dates(facts, expired_dates)
    partition_key = F.concat_ws("-", "extract_date", F.lit(run_id))
    archive.replace_parts(
        expired_facts,
        partition_key,
        _parts_to_roll_back(facts, archive, pending),
        {"unfinished": partitions},
    )
    if expired_dates:
        if _checksums(archive.read(partitions.values())) != _checksums(expired_facts):
            raise RuntimeError(
                "The archived rows differ from the live ones, which were left as they are"
            )
        live.replace_dates(empty_dataframe(facts.sparkSession, FACT), expired_dates)
        archive.set_note({})
    return expired_dates


def _filter_by_dates(facts: DataFrame, dates: Collection[date]) -> DataFrame:
    return facts.where(F.col("extract_date").isin(list(dates))).select(FACT.names)


def _parts_to_roll_back(
    facts: DataFrame, archive: PartedTable, pending: dict[str, str]
) -> list[str]:
    """Return an unfinished run's partitions that need rolling back because their rows are still in the live table."""
    if not pending:
        return []
    archived_facts = archive.read(pending.values())
    deleted_dates = distinct_dates(
        archived_facts.exceptAll(
            _filter_by_dates(facts, [date.fromisoformat(day) for day in pending])
        )
    )
    return [
        partition
        for day, partition in pending.items()
        if date.fromisoformat(day) not in deleted_dates
    ]


def _checksums(facts: DataFrame) -> list:
    """Return the row count and the sum of full-row hashes for each date."""
    checksum = F.sum(F.xxhash64(*FACT.names).cast("decimal(28,0)"))
    return sorted(facts.groupBy("extract_date").agg(F.count("*"), checksum).collect())


def archive_old_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but the last 30 days from a copy of the facts and return a summary of both stores.

    Returns one row per ``store`` (``'live'`` or ``'archive'``) and country with rows in that store. Every
    fact ends up in exactly one store.
    """
    live = create_working_copy(read_facts(spark, data_dir))
    archive = PartedTable(spark, new_scratch_path(spark, "archive"))
    archive_days(live, archive)
    all_facts = live.read().withColumn("store", F.lit("live"))
    all_facts = all_facts.unionByName(
        archive.read().withColumn("store", F.lit("archive"))
    )
    return all_facts.groupBy("store", "country_code").agg(
        F.min("extract_date").alias("first_date"),
        F.max("extract_date").alias("last_date"),
        F.count("*").alias("fact_rows"),
        total("views").alias("total_views"),
        total("likes").alias("total_likes"),
    )
