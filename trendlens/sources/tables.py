"""Parquet output tables that jobs append to or overwrite."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlens.schemas import FACT
from trendlens.sources import files
from trendlens.sources.commits import CommittedFolder


class AppendableTable(Protocol):
    """A table that supports appends."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...


class FactTable(AppendableTable, Protocol):
    """An appendable table that also supports overwriting individual dates."""

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None: ...


class ReplaceableTable(Protocol):
    """A table that supports an atomic full overwrite."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def replace(self, df: DataFrame) -> None: ...


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def distinct_dates(df: DataFrame, column: str = "extract_date") -> list[date]:
    """Collect the sorted, distinct non-null values of a date column (at most one per calendar day)."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


@dataclass(frozen=True)
class ParquetTable:
    """An appendable table stored as a plain Parquet folder. Uses the fact schema by default."""

    spark: SparkSession
    path: str
    schema: StructType = FACT

    def __post_init__(self) -> None:
        if not self.path.strip():
            raise ValueError("A table needs a path")

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without a shuffle."""
        self._writer(df).mode("append").parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(self.schema.names).write


@dataclass(frozen=True)
class DatedTable(ParquetTable):
    """A Parquet table partitioned by a date column, such as the fact table.

    Pass data that spans many dates through :func:`repartition_by_date` before writing.
    """

    date_column: str = "extract_date"

    def appended_rows(self) -> DataFrame:
        """Stream the rows of an append-only table. An overwritten date would be emitted again."""
        # Spark puts partition columns last, and a stream's schema cannot change after it starts.
        schema = StructType(
            sorted(self.schema, key=lambda field: field.name == self.date_column)
        )
        reader = self.spark.readStream.schema(schema).options(**files.STREAM_OPTIONS)
        return reader.parquet(self.path).select(self.schema.names)

    def changed_dates(self) -> DataFrame:
        """Return a stream that emits a date whenever its partition is appended to, overwritten or truncated."""
        partition_date = F.regexp_extract(
            "path", rf"/{self.date_column}=([^/]*)/[^/]*\z", 1
        ).try_cast("date")
        return files.stream_paths(self.spark, self.path).select(
            partition_date.alias(self.date_column)
        )

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite only the partitions for ``dates`` with their rows in ``df``, truncating those with none."""
        folders = [f"{self.path}/{self.date_column}={day}" for day in dates]
        previous_files = {
            folder: files.list_names(self.spark, folder) for folder in folders
        }
        writer = self._writer(df.where(F.col(self.date_column).isin(list(dates))))
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        # Dynamic partition overwrite skips dates with no incoming rows, so truncate those explicitly.
        for folder, names in previous_files.items():
            if names and names == files.list_names(self.spark, folder):
                empty_dataframe(self.spark, self.schema).drop(
                    self.date_column
                ).write.mode("overwrite").parquet(folder)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            super()
            ._writer(df)
            .option("compression", "zstd")
            .partitionBy(self.date_column)
        )


@dataclass(frozen=True)
class LayeredTable:
    """A fact table that overlays a read-only ``base`` and stores only subsequent changes."""

    base: DataFrame
    changes: DatedTable

    def exists(self) -> bool:
        """Return True, since the base always exists."""
        return True

    def read(self) -> DataFrame:
        """Return the union of the overlay rows and the base rows whose dates have not been overwritten."""
        names = files.list_names(self.changes.spark, self._replaced_folder)
        is_replaced = F.col("extract_date").isin(
            [date.fromisoformat(name) for name in names]
        )
        return self.base.where(~is_replaced | F.isnull("extract_date")).unionByName(
            self.changes.read()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the overlay."""
        self.changes.append(df)

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite only the partitions for ``dates`` with their rows in ``df``, truncating those with none."""
        self.changes.replace_dates(df, dates)
        for name in set(map(str, dates)) - set(
            files.list_names(self.changes.spark, self._replaced_folder)
        ):
            files.create_text(self.changes.spark, f"{self._replaced_folder}/{name}", "")

    @property
    def _replaced_folder(self) -> str:
        return f"{self.changes.path}/_replaced"


def repartition_by_date(
    df: DataFrame, dates: Collection[date] | None = None
) -> DataFrame:
    """Rebalance by date so a partitioned write produces few, evenly sized files; Spark splits skewed dates.

    Skips the shuffle if ``dates`` contains exactly one date.
    """
    return (
        df
        if dates is not None and len(dates) == 1
        else df.hint("rebalance", "extract_date")
    )


class VersionedTable(CommittedFolder):
    """A table that is overwritten atomically, even with data derived from the table itself.

    Each version is written to a new Parquet folder. A failed write leaves the previous version readable.
    """

    def current_folder(self) -> str:
        """Return the plain Parquet folder of the current version, for non-Spark readers."""
        return f"{self.path}/{self._last_commit()['folder']}"

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame remains valid after later overwrites."""
        commit = self._last_commit()
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(f"{self.path}/{commit['folder']}")

    def replace(self, df: DataFrame, metadata: dict | None = None) -> None:
        """Atomically commit ``df`` as a new version, along with a small JSON-serializable ``metadata`` dict."""
        folder = self._next_folder()
        df.write.parquet(f"{self.path}/{folder}")
        self._commit(folder, schema=df.schema.jsonValue(), note=metadata or {})
