"""Tables with partition-level overwrites, so write cost does not grow with table size."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlens.operators.joins import look_up
from trendlens.sources import files
from trendlens.sources.commits import CommittedFolder
from trendlens.sources.tables import empty_dataframe


def bucket_name(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the name of the bucket that a row's keys hash to."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("string")


def distinct_partitions(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the sorted, distinct partition names in ``df``: buckets, dates or pairs of both."""
    return sorted(row[0] for row in df.select(partition_col).distinct().collect())


class PartedTable(CommittedFolder):
    """A table of named partitions. Commits map each partition to its folder, so reads skip partition discovery."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The DataFrame remains valid after later writes."""
        commit = self._last_commit()
        schema = StructType.fromJson(commit["schema"])
        manifest = commit["parts"]
        names = (
            manifest.keys() if partitions is None else manifest.keys() & set(partitions)
        )
        folders = [
            f"{self.path}/{manifest[name]}/part={name}" for name in sorted(names)
        ]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_dataframe(self.spark, schema)
        )

    def replace_parts(
        self,
        df: DataFrame,
        partition_col: Column,
        partitions: Collection[str],
        metadata: dict | None = None,
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``, partitioned by ``partition_col``.

        Partition names consist of letters, digits and hyphens. Each partition gets as few files as its size allows.
        """
        folder = self._next_folder()
        rebalanced = df.withColumn("part", partition_col).hint("rebalance", "part")
        rebalanced.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        old_manifest = self._last_commit()["parts"] if self.exists() else {}
        new_manifest = {
            name: old_manifest[name] for name in old_manifest.keys() - set(partitions)
        }
        for name in files.list_names(self.spark, f"{self.path}/{folder}"):
            new_manifest[name.removeprefix("part=")] = folder
        self._commit(
            folder,
            schema=df.schema.jsonValue(),
            note=metadata or {},
            parts=new_manifest,
        )

    def set_note(self, metadata: dict) -> None:
        """Commit new metadata without changing the data."""
        commit = self._last_commit()
        self._commit(
            self._next_folder(),
            schema=commit["schema"],
            note=metadata,
            parts=commit["parts"],
        )


@dataclass(frozen=True)
class BucketedTable(PartedTable):
    """A table hash-partitioned by key into ``buckets`` buckets. The bucket count is fixed by the first write."""

    buckets: int = 16

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently upsert ``df``, replacing all rows with matching keys and rewriting only affected buckets."""
        bucket_spec = self.note() if self.exists() else {"buckets": self.buckets}
        bucket_col = bucket_name(keys, bucket_spec["buckets"])
        affected_buckets = distinct_partitions(df, bucket_col) if self.exists() else []
        if affected_buckets:
            unchanged_rows = look_up(
                self.read(affected_buckets),
                df.select(*keys).distinct(),
                keys,
                "left_anti",
            )
            df = df.unionByName(unchanged_rows)
        self.replace_parts(df, bucket_col, affected_buckets, bucket_spec)
