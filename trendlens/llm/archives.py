"""Split plain or gzipped WARC files (ISO 28500) into records, tolerating corrupt data."""

import io
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from trendlens.sources.files import arrow_uri, qualify_path

_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 16 << 10
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path`` as one binary ``record`` per row; see :func:`split_archive`.

    Files on local disk, S3 and GCS are streamed, so they can be any size, and each task buffers one batch
    of records. On other file systems Spark loads each file in full, so it must be smaller than 2 GB.
    """
    archives = spark.read.format("binaryFile").load(path)
    source_col = "path" if arrow_uri(qualify_path(spark, path)) else "content"
    return archives.select(source_col).mapInArrow(_read_record_batches, "record binary")


def split_archive(archive: BinaryIO) -> Iterator[bytes]:
    """Yield the records of a seekable WARC file, skipping any bytes between records.

    A record interrupted by corruption or EOF is truncated, or dropped if its header is incomplete.
    Reading resumes at the next gzip member, since crawlers write one member per record.
    """
    is_gzipped = archive.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    archive.seek(0)
    if not is_gzipped:
        yield from _iter_records(archive)
        return
    for is_corrupt, chunks in groupby(
        _decompress_members(archive), lambda chunk: chunk is None
    ):
        if not is_corrupt:
            yield from _iter_records(io.BufferedReader(_ChunkStream(chunks)))


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for source in (source for batch in batches for source in batch[0]):
        with _open_archive(source.as_py()) as archive:
            for record in split_archive(archive):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _open_archive(path_or_content: str | bytes) -> BinaryIO:
    if isinstance(path_or_content, bytes):
        return io.BytesIO(path_or_content)
    filesystem, path = FileSystem.from_uri(arrow_uri(path_or_content))
    return io.BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES)


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while line := stream.readline(_CHUNK_BYTES):
        if not line.startswith(b"WARC/"):
            continue
        record = bytearray(line)
        while not record.endswith(b"\r\n\r\n"):
            if not (line := stream.readline(_CHUNK_BYTES)):
                return
            record += line
        length_match = re.search(rb"(?im)^content-length:[ \t]*(\d{1,10})", record)
        record_size = len(record) + (int(length_match[1]) if length_match else 0)
        # Read in chunks so that an invalid Content-Length can't allocate more memory than the file can fill.
        while chunk := stream.read(min(record_size - len(record), _CHUNK_BYTES)):
            record += chunk
        yield bytes(record)


def _decompress_members(archive: BinaryIO) -> Iterator[bytes | None]:
    """Decompress all gzip members in bounded chunks, yielding None where one is corrupt or truncated."""
    offset = 0
    while (offset := _find_next_member(archive, offset)) is not None:
        archive.seek(offset)
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            while not decompressor.eof and (
                compressed := decompressor.unconsumed_tail or archive.read(_READ_BYTES)
            ):
                yield decompressor.decompress(compressed, _CHUNK_BYTES)
        except zlib.error:
            pass
        if decompressor.eof:
            offset = archive.tell() - len(decompressor.unused_data)
        else:
            offset += 1
            yield None


def _find_next_member(archive: BinaryIO, offset: int) -> int | None:
    """Return the position of the next candidate gzip header at or after ``offset``, or None."""
    while True:
        archive.seek(offset)
        buffer = archive.read(_READ_BYTES + len(_GZIP_MAGIC))
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index
        if len(buffer) <= _READ_BYTES:
            return None
        offset += _READ_BYTES


class _ChunkStream(io.RawIOBase):
    """A readable stream backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(chunk), len(buffer))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size
