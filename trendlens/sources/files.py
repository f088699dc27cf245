"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# File streams process a backlog in bounded micro-batches and never skip a file because of its age.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30), "maxFileAge": "36500d"}
# Maps Spark URI schemes to Arrow schemes, for file systems that Arrow supports natively.
_ARROW_SCHEMES = {"file": "file", "s3": "s3", "s3a": "s3", "gs": "gs"}


def stream_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each file under ``folder`` when it first appears, without opening the file."""
    reader = spark.readStream.format("binaryFile").options(**STREAM_OPTIONS)
    reader = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return (
        reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        .load(folder)
        .select("path")
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def arrow_uri(qualified_path: str) -> str | None:
    """Return a URI that tasks can open with Arrow, or None if the scheme is unsupported."""
    scheme, _, location = qualified_path.partition(":")
    return (
        f"{_ARROW_SCHEMES[scheme]}:{quote(location)}"
        if scheme in _ARROW_SCHEMES
        else None
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those hidden from Spark; empty if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
