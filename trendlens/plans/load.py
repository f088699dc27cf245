"""Transform job: flatten snapshots, cast their fields and append them to the fact table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.json_text import arrays_to_json
from trendlens.operators.snapshots import validate_entries, fact_columns, to_facts
from trendlens.schemas import INT, TEXT, TEXT_LIST, VIDEO, record
from trendlens.sources.dataset import read_snapshots
from trendlens.sources.raw_zone import RawZone, SnapshotArchive, SnapshotSource
from trendlens.sources.tables import (
    AppendableTable,
    DatedTable,
    ParquetTable,
    repartition_by_date,
)
from trendlens.workspace import materialize_as_table, new_scratch_path

QUARANTINE = record(
    object_key=TEXT,
    country_code=TEXT,
    extract_date=TEXT,
    position=INT,
    video=VIDEO,
    reasons=TEXT_LIST,
)


def load(
    source: SnapshotSource, facts: AppendableTable, dates: Collection[date] | None
) -> None:
    """Append the snapshots for ``dates``, or for all dates if None. A single date needs no shuffle.

    Loading a date twice duplicates its rows; use :func:`trendlens.plans.repair.replace_charts` to avoid that.
    """
    facts.append(repartition_by_date(to_facts(source.read(dates)), dates))


def load_checked(
    source: SnapshotSource,
    facts: AppendableTable,
    quarantine: AppendableTable,
    dates: Collection[date] | None,
) -> None:
    """Append the videos that pass validation and quarantine the rest as raw records with failure reasons.

    Snapshots are read and validated once, so each video lands in exactly one table even if a concurrent
    rerun overwrites its snapshot.
    """
    entries = materialize_as_table(validate_entries(source.read(dates)))
    is_valid = F.size("reasons") == 0
    facts.append(
        repartition_by_date(entries.where(is_valid).select(*fact_columns()), dates)
    )
    quarantine.append(entries.where(~is_valid))


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived snapshots to a raw zone, load it, and return the new fact table.

    Returns one row per video in each snapshot, with the three array columns as JSON strings. Counters,
    timestamps and sizes that are unparseable or out of range become null.
    """
    scratch_dir = new_scratch_path(spark, "load")
    raw_zone = RawZone(spark, f"{scratch_dir}/raw")
    facts = DatedTable(spark, f"{scratch_dir}/facts")
    raw_zone.write(read_snapshots(spark, data_dir))
    load(raw_zone, facts, dates=None)
    return arrays_to_json(facts.read())


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots with validation and list the rule violations of the quarantined videos.

    Returns one row per video and violated rule: a missing or duplicate id, or a counter, publish time,
    thumbnail size or snapshot date that an unvalidated load would silently convert to null.
    """
    scratch_dir = new_scratch_path(spark, "checked-load")
    quarantine = ParquetTable(spark, f"{scratch_dir}/quarantine", QUARANTINE)
    archive = SnapshotArchive(read_snapshots(spark, data_dir))
    load_checked(
        archive, DatedTable(spark, f"{scratch_dir}/facts"), quarantine, dates=None
    )
    return quarantine.read().select(
        "object_key", "position", F.explode("reasons").alias("rule"), "video.video_id"
    )
