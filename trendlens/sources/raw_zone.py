"""Raw zone storage: one single-line JSON document per chart, at ``<date>/<country>.json``."""

import re
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.json_text import to_json_line
from trendlens.functions.parsing import iso_date
from trendlens.operators.snapshots import with_valid_dates
from trendlens.schemas import CHART_KEY, SNAPSHOT, SNAPSHOT_DOCUMENT
from trendlens.sources import files
from trendlens.sources.tables import distinct_dates, empty_dataframe

_PARTITION_PREFIX = "extract_date="


class SnapshotSource(Protocol):
    """A source of snapshots that can be read by date."""

    def dates(self) -> list[date]: ...

    def read(self, dates: Collection[date] | None = None) -> DataFrame: ...


def object_key() -> Column:
    """Build a chart's object key from its ``extract_date`` and ``country_code``."""
    date_str = F.col("extract_date").cast("string")
    return F.concat(date_str, F.lit("/"), F.col("country_code"), F.lit(".json"))


@dataclass(frozen=True)
class RawZone:
    """A store of snapshot documents with one folder per date."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if not self.path.strip():
            raise ValueError("The raw zone needs a path")

    def dates(self) -> list[date]:
        """Return the sorted dates that have a folder."""
        folder_dates = {
            _folder_date(name) for name in files.list_names(self.spark, self.path)
        }
        return sorted(folder_dates - {None})

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the snapshots for ``dates``, or all by default. Only matching folders are listed and scanned.

        A document that cannot be parsed as a snapshot fails the read instead of being silently dropped.
        """
        documents = self._documents(dates)
        return (
            empty_dataframe(self.spark, SNAPSHOT)
            if documents is None
            else _as_snapshots(documents)
        )

    def keys(self, dates: Collection[date]) -> DataFrame:
        """Return the ``object_key`` of each readable snapshot for ``dates``."""
        documents = self._documents(dates)
        if documents is None:
            documents = empty_dataframe(self.spark, SNAPSHOT_DOCUMENT)
        return documents.select(object_key().alias("object_key")).dropna().distinct()

    def changes(self) -> DataFrame:
        """Return a stream that emits a chart's key each time :meth:`write` writes it, including reruns."""
        files.make_folder(self.spark, self._log_folder)
        reader = self.spark.readStream.schema("object_key string").options(
            **files.STREAM_OPTIONS
        )
        return with_valid_dates(
            reader.parquet(self._log_folder).select(*_parse_object_key())
        )

    def write(self, snapshots: DataFrame) -> None:
        """Write each snapshot to its ``object_key``, overwriting only that document.

        Tasks write their documents directly, which is idempotent and avoids a serial
        commit of one folder per chart. If Arrow does not support the file system, Spark
        writes one partition folder per document instead; :meth:`read` accepts both layouts.
        """
        document = to_json_line(F.struct(*SNAPSHOT_DOCUMENT.names))
        documents = snapshots.select("object_key", document.alias("document"))
        if root_uri := files.arrow_uri(files.qualify_path(self.spark, self.path)):
            written_keys = documents.mapInArrow(
                partial(_put_documents, root_uri), "object_key string"
            )
        else:
            writer = documents.select(
                *_parse_object_key(), "document"
            ).write.partitionBy(*CHART_KEY)
            writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(
                self.path
            )
            written_keys = documents.select("object_key")
        written_keys.write.mode("append").parquet(self._log_folder)

    @property
    def _log_folder(self) -> str:
        return f"{self.path}/_written/keys"

    def _documents(self, dates: Collection[date] | None) -> DataFrame | None:
        folders = [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if dates is None or _folder_date(name) in dates
        ]
        reader = self.spark.read.schema(SNAPSHOT_DOCUMENT)
        return reader.json(folders, recursiveFileLookup=True) if folders else None


@dataclass(frozen=True)
class SnapshotArchive:
    """A table-backed snapshot source with the same read interface as the raw zone."""

    snapshots: DataFrame

    def dates(self) -> list[date]:
        """Return the sorted, valid dates that have a snapshot."""
        parsed_date = iso_date(F.col("extract_date"))
        return distinct_dates(self.snapshots.select(parsed_date.alias("extract_date")))

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the snapshots for ``dates``, or all by default. The filter is pushed down to the scan."""
        if dates is None:
            return self.snapshots
        return self.snapshots.where(
            F.col("extract_date").isin([str(day) for day in dates])
        )


def _parse_object_key() -> list[Column]:
    return [
        F.substring_index("object_key", "/", 1).alias("extract_date"),
        F.regexp_replace("object_key", r"^[^/]*/|\.json\z", "").alias("country_code"),
    ]


def _as_snapshots(documents: DataFrame) -> DataFrame:
    error_message = F.concat(
        F.lit("Unreadable snapshot: "), F.col("_metadata.file_path")
    )
    is_readable = F.assert_true(
        F.col("country_code").isNotNull(), error_message
    ).isNull()
    return documents.where(is_readable).select(
        object_key().alias("object_key"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        *SNAPSHOT_DOCUMENT.names,
    )


def _folder_date(name: str) -> date | None:
    date_str = name.removeprefix(_PARTITION_PREFIX)
    try:
        parsed_date = date.fromisoformat(date_str)
    except ValueError:
        return None
    return parsed_date if str(parsed_date) == date_str else None


def _escape_name(name: str) -> str:
    """Percent-encode a path segment to prevent path traversal and keep Spark from treating it as hidden."""
    return (
        re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=""))
        or "%"
    )


def _put_documents(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for key, document in zip(batch["object_key"].to_pylist(), batch["document"]):
            date_str, _, name = key.partition("/")
            folder = f"{root}/{_escape_name(date_str)}"
            target_path = write_path = f"{folder}/{_escape_name(name)}"
            # Object store writes are atomic; a local file system needs a temp file and a rename.
            if fs.type_name == "local":
                fs.create_dir(folder)
                write_path = f"{folder}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(write_path, compression=None) as stream:
                stream.write(document.as_buffer())
            if write_path != target_path:
                fs.move(write_path, target_path)
        yield batch.select(["object_key"])
