"""Corpus table access and helpers shared by the corpus operators."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.workspace import materialize_as_table

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def corpus_table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(corpus_table_path(data_dir, table))


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``folds`` is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def lot(*columns: str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**40)) / 2**40


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definitions, which may be missing on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each write in this context finishes."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize_as_table(df)
