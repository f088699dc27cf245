"""A checkpointed multi-date load that can be interrupted at any point and resumed."""

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.snapshots import to_facts, with_valid_dates
from trendlens.sources import files
from trendlens.sources.dataset import read_snapshots
from trendlens.sources.raw_zone import SnapshotArchive, SnapshotSource
from trendlens.sources.tables import DatedTable, FactTable, repartition_by_date
from trendlens.workspace import new_scratch_path


class LoadStopped(Exception):
    """Raised by an ``after_write`` hook to stop a load."""


@dataclass(frozen=True)
class Ledger:
    """Durable checkpoint of loaded dates, stored as a directory with one small file per completed batch."""

    spark: SparkSession
    path: str

    def dates(self) -> set[date]:
        """Return all dates recorded as completed."""
        batches = (
            json.loads(files.read_text(self.spark, f"{self.path}/{file_name}"))
            for file_name in files.list_names(self.spark, self.path)
        )
        return {date.fromisoformat(day) for batch in batches for day in batch}

    def record(self, dates: Sequence[date]) -> None:
        """Record ``dates`` as one completed batch."""
        file_name = f"{dates[0]}-{uuid.uuid4().hex[:8]}.json"
        files.create_text(
            self.spark, f"{self.path}/{file_name}", json.dumps(dates, default=str)
        )


def load_unfinished(
    source: SnapshotSource,
    facts: FactTable,
    ledger: Ledger,
    dates_per_step: int = 7,
    after_write: Callable[[Sequence[date]], None] = lambda dates: None,
) -> list[date]:
    """Load the dates missing from the ledger, oldest first, and return them.

    Each batch overwrites its dates and is then recorded in the ledger. If the load stops in between, only
    that batch is rerun, which is safe because the write is idempotent.
    """
    pending_dates = sorted(set(source.dates()) - ledger.dates())
    for start in range(0, len(pending_dates), dates_per_step):
        batch_dates = pending_dates[start : start + dates_per_step]
        facts.replace_dates(
            repartition_by_date(to_facts(source.read(batch_dates)), batch_dates),
            batch_dates,
        )
        after_write(batch_dates)
        ledger.record(batch_dates)
    return pending_dates


def daily_load_totals(snapshots: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the snapshot count, fact row count and total views for each snapshot date."""
    snapshot_counts = (
        with_valid_dates(snapshots)
        .groupBy("extract_date")
        .agg(F.count("*").alias("snapshots"))
    )
    fact_totals = facts.groupBy("extract_date").agg(
        F.count("*").alias("fact_rows"), F.sum("views").alias("total_views")
    )
    return snapshot_counts.join(fact_totals, "extract_date", "left").fillna(
        {"fact_rows": 0, "total_views": 0}
    )


def resume_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a full load before it records its last date, resume it and return the totals.

    Returns one row per valid snapshot date, even if all of its charts are empty. The totals match those
    of an uninterrupted load.
    """
    scratch_dir = new_scratch_path(spark, "resume")
    archive = SnapshotArchive(read_snapshots(spark, data_dir))
    facts = DatedTable(spark, f"{scratch_dir}/facts")
    ledger = Ledger(spark, f"{scratch_dir}/ledger")
    dates = archive.dates()

    def stop_at_last_batch(batch_dates: Sequence[date]) -> None:
        if dates[-1] in batch_dates:
            raise LoadStopped

    with suppress(LoadStopped):
        load_unfinished(
            archive, facts, ledger, max(len(dates) - 1, 1), stop_at_last_batch
        )
    load_unfinished(archive, facts, ledger)
    return daily_load_totals(archive.read(), facts.read())
