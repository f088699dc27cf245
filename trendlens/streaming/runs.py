"""Helpers for starting and resuming streaming jobs and updating their target tables.

Rows can arrive arbitrarily late and must not be dropped, so no job uses a watermark. Two
strategies limit state size without one:

* :func:`upsert_stream` is for aggregations, whose state is one small row per key.
* :func:`recompute_affected_keys` is for results that need the full row history, such as deduplication.
  Rows are stored in a table instead of the state store, and only affected partitions are read back.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendlens.sources.parts import (
    BucketedTable,
    PartedTable,
    bucket_name,
    distinct_partitions,
)
from trendlens.sources.tables import DatedTable


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's checkpoint and state directory, and its trigger interval.

    Without an ``interval`` such as ``"5 minutes"``, the job processes all available input and stops.
    Restarting with the same ``folder`` resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query with the configured checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**trigger).start()


def upsert_stream(
    updates: DataFrame, keys: Sequence[str], target: BucketedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each micro-batch into ``target``, replacing all rows for each updated key.

    ``updates`` must emit the full set of new rows for a key, as an aggregation does. This makes
    the write idempotent when a batch is replayed after a restart.
    """

    def upsert_batch(batch: DataFrame, _: int) -> None:
        with _cached(batch):
            target.upsert(batch, keys)

    return run.start(
        updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )


@dataclass(frozen=True)
class DistinctRowStore:
    """A stream's deduplicated row history, partitioned by date and a hash bucket of ``key``."""

    table: PartedTable
    date_column: str
    key: str
    buckets: int = 8

    @property
    def part(self) -> Column:
        """Column expression for a row's partition name."""
        return F.concat_ws("-", self.date_column, bucket_name([self.key], self.buckets))

    def add(self, batch: DataFrame) -> "Touched":
        """Merge ``batch`` idempotently, rewriting the affected partitions to keep them compacted."""
        with _cached(batch):
            partitions = distinct_partitions(batch, self.part)
            combined = (
                batch.unionByName(self.table.read(partitions))
                if self.table.exists()
                else batch
            )
            self.table.replace_parts(combined.distinct(), self.part, partitions)
        dates = sorted(
            {date.fromisoformat(name.rpartition("-")[0]) for name in partitions}
        )
        return Touched(self.table.read(partitions), dates, self.part.isin(partitions))


class Touched(NamedTuple):
    """The partitions affected by a batch: all their ``rows``, their ``dates``, and a predicate matching them."""

    rows: DataFrame
    dates: list[date]
    is_inside: Column

    def replace_results(self, target: DatedTable, results: DataFrame) -> None:
        """Replace the target's rows for the affected partitions with ``results``."""
        unaffected = target.read().where(~self.is_inside)
        target.replace_dates(
            unaffected.unionByName(results.select(unaffected.columns)).hint(
                "rebalance"
            ),
            self.dates,
        )


def recompute_affected_keys(
    df: DataFrame,
    key: str,
    summarize: Callable[[DataFrame], DataFrame],
    target: DatedTable,
    run: StreamRun,
) -> StreamingQuery:
    """For each micro-batch, rerun ``summarize`` over all distinct rows for the affected dates and keys.

    Each output row must depend only on input rows with the same date and ``key``.
    """
    row_store = DistinctRowStore(
        PartedTable(target.spark, f"{run.folder}/seen"), target.date_column, key
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        affected = row_store.add(batch)
        affected.replace_results(target, summarize(affected.rows))

    return run.start(df.writeStream.foreachBatch(process_batch))


@contextmanager
def _cached(batch: DataFrame) -> Iterator[None]:
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
