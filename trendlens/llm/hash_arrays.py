"""Read-only key-to-integer lookup tables, stored as sorted arrays in files that workers memory-map.

Each table is range-partitioned by key, with one Arrow stream per range. Within a range, a directory
indexes small groups of keys by their leading bits, and only the next 32 bits are stored as a fingerprint.
The false positive rate is about one in 200 million lookups. Value rows are dictionary-encoded.
"""

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.arrays import (
    Records,
    factorize,
    hash_rows,
    assign_key_ranges,
    find_run_starts,
)
from trendlens.llm.corpus import releasing_shuffles
from trendlens.sources.files import qualify_path

KEY_RANGE_SCHEMA = "content binary"

_KEYS_PER_SLOT = 16
_ALIGNMENT = 64


def encode_range(
    table: str, n_ranges: int, keys: np.ndarray, values: Records, summary: np.ndarray
) -> pa.Table:
    """Serialize one of a table's ``n_ranges`` key ranges as a single row. Keys must be ascending and non-empty.

    Values must be non-negative. Readers get the sum of the ``summary`` vectors across all ranges.
    """
    offsets = keys - keys[0]
    slot_shift = max(
        32, (int(offsets[-1]) // max(1, len(keys) // _KEYS_PER_SLOT)).bit_length()
    )
    slots = offsets >> slot_shift
    unique_indexes, codes = factorize(hash_rows(list(values.values())))
    arrays = {
        "layout": np.array(
            [assign_key_ranges(keys[:1], n_ranges)[0], n_ranges, keys[0], slot_shift]
        ),
        "summary": summary.astype(np.int64),
        "directory": _downcast(np.searchsorted(slots, np.arange(slots[-1] + 2))),
        "tails": (offsets >> (slot_shift - 32)).astype(np.uint32),
        "codes": _downcast(codes),
        **{name: _downcast(column[unique_indexes]) for name, column in values.items()},
    }
    list_arrays = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(list_arrays, metadata={"table": table})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    # Pad to the alignment boundary, allowing for the newline that the text writer appends.
    sink.write(bytes(-(sink.tell() + 1) % _ALIGNMENT))
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def write_ranges(ranges_df: DataFrame, folder: str) -> None:
    """Write encoded ranges as raw bytes, using Spark's commit protocol so task retries are safe."""
    with releasing_shuffles(ranges_df.sparkSession):
        ranges_df.select(F.col("content").cast("string")).write.text(
            folder, compression="none"
        )


def make_local_folder_resolver(spark: SparkSession, folder: str) -> Callable[[], str]:
    """Return a function that tasks call to resolve ``folder`` to a local path for memory mapping.

    A mounted folder is mapped in place. For any other storage, Spark downloads a copy to each executor,
    which requires the folder's base name to be unique within the application.
    """
    uri = qualify_path(spark, folder)
    if uri.startswith("file:"):
        return lambda: uri.removeprefix("file:")
    spark.sparkContext.addFile(uri, recursive=True)
    return lambda: SparkFiles.get(os.path.basename(urlsplit(uri).path))


class MappedTables:
    """Memory-mapped lookup tables in a local folder. Only the pages that lookups access are read."""

    def __init__(self, folder: str):
        self._tables: dict[str, dict[int, Records]] = defaultdict(dict)
        for path in Path(folder).glob("part-*"):
            for table, arrays in _iter_mapped_ranges(path):
                self._tables[table][int(arrays["layout"][0])] = arrays

    def summary(self, table: str, size: int) -> np.ndarray:
        """Sum the table's summary vectors, each of length ``size``."""
        return sum(
            (arrays["summary"] for arrays in self._tables[table].values()),
            np.zeros(size, np.int64),
        )

    def look_up(self, table: str, keys: np.ndarray, column_names: list[str]) -> Records:
        """Return the requested columns for each key, with zeros for missing keys."""
        unique_indexes, inverse_indexes = factorize(keys)
        keys, table_ranges = keys[unique_indexes], self._tables[table]
        values = {name: np.zeros(len(keys), np.int64) for name in column_names}
        range_ids = assign_key_ranges(
            keys,
            next((int(arrays["layout"][1]) for arrays in table_ranges.values()), 1),
        )
        bounds = np.append(find_run_starts(range_ids), len(keys)).tolist()
        for start, end in zip(bounds, bounds[1:]):
            if arrays := table_ranges.get(int(range_ids[start])):
                matches, positions = _search_range(arrays, keys[start:end])
                matches = matches + start
                codes = arrays["codes"].take(positions).astype(np.int64)
                for name in column_names:
                    values[name][matches] = arrays[name].take(codes)
        return {name: column[inverse_indexes] for name, column in values.items()}


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _iter_mapped_ranges(path: Path) -> Iterator[tuple[str, Records]]:
    with pa.memory_map(str(path)) as source:
        while source.tell() < source.size():
            (batch,) = pa.ipc.open_stream(source)
            arrays = {
                name: batch[name].values.to_numpy() for name in batch.schema.names
            }
            yield batch.schema.metadata[b"table"].decode(), arrays
            source.seek(source.tell() + _ALIGNMENT - source.tell() % _ALIGNMENT)


def _search_range(arrays: Records, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search each key's slot and return the indexes of matched keys and their positions in the range."""
    directory = arrays["directory"]
    fingerprints = arrays["tails"]
    _, _, first_key, slot_shift = arrays["layout"].tolist()
    offsets = keys - first_key
    slots = offsets >> slot_shift
    query_fingerprints = (offsets >> (slot_shift - 32)).astype(np.uint32)
    positions = directory.take(slots, mode="clip").astype(np.int64)
    last_positions = directory.take(slots + 1, mode="clip").astype(np.int64) - 1
    has_entries = positions <= last_positions
    for bit in reversed(
        range(int((last_positions - positions).max(initial=0)).bit_length())
    ):
        probes = np.minimum(positions + (1 << bit), last_positions)
        positions += (probes - positions) * (
            fingerprints.take(probes) <= query_fingerprints
        )
    matches = np.flatnonzero(
        has_entries & (fingerprints.take(positions, mode="clip") == query_fingerprints)
    )
    return matches, positions[matches]
