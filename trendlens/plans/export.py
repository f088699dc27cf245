"""Export the raw video records as JSON Lines, for consumers that don't read nested documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.json_text import to_json_line
from trendlens.operators.snapshots import chart_entries
from trendlens.schemas import VIDEO
from trendlens.sources.dataset import read_snapshots
from trendlens.workspace import new_scratch_path


def video_records(snapshots: DataFrame) -> DataFrame:
    """Serialize all fields of each video to a single JSON line and count its null fields."""
    fields = [F.col("video")[name].alias(name) for name in VIDEO.names]
    return chart_entries(snapshots).select(
        "object_key",
        "position",
        "video.video_id",
        to_json_line(F.struct(*fields)).alias("record"),
        sum(field.isNull().cast("int") for field in fields).alias("null_fields"),
    )


def export_records(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Write the records to a new directory as JSON Lines and return them with their object key and position."""
    records = video_records(snapshots)
    records.select("record").write.text(output_dir)
    return records


def export_video_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the videos from all snapshots.

    Returns one row per array element, including duplicates. Each record has all 26 fields in schema order
    and deserializes to exactly the original element.
    """
    return export_records(
        read_snapshots(spark, data_dir), new_scratch_path(spark, "video-records")
    )
