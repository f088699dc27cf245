"""Batch many small records into each row, for aggregations with a key for every word in a corpus.

One Spark row per n-gram would shuffle about ten times the corpus size. Instead, each task pre-aggregates
its records and emits one compressed *packet* row per ``target`` group for a regular ``groupBy``.
A hot key is therefore shuffled once per map task rather than once per occurrence.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trendlens.llm.arrays import (
    Records,
    assign_key_ranges,
    find_run_starts,
    stable_argsort,
)

PACKET_SCHEMA = "target long, size long, layout binary, records binary"
# If a map task emitted more packets than this, each would hold only a few records.
FAN_OUT = 1 << 14

_MIN_GROUP_BYTES = 256 << 10
# Minimum record count at which it is worth compressing each byte plane separately.
_MANY_RECORDS = 1024


def estimate_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so that empty texts also count."""
    row_bytes = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 16
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


@dataclass(frozen=True)
class Groups:
    """Partitions packets into ``count`` aggregation groups.

    With more than ``fan_out`` groups, a packet targets a range of groups, and an extra ``groupBy`` splits
    that range. This keeps packets well filled at any corpus size: two stages are enough for a petabyte.
    """

    count: int
    fan_out: int = FAN_OUT

    @classmethod
    def for_text(cls, docs: DataFrame, total_bytes: int, group_bytes: int) -> "Groups":
        """Choose enough groups that each covers at most ``group_bytes`` of text and all tasks have work."""
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            max(
                1,
                math.ceil(total_bytes / group_bytes),
                min(n_partitions, total_bytes // _MIN_GROUP_BYTES),
            ),
            FAN_OUT,
        )

    def of_keys(self, keys: np.ndarray) -> np.ndarray:
        """Return the group of each key. Keys are range-partitioned in ascending order."""
        return assign_key_ranges(keys, self.count)

    def pack(self, records: Records, targets: np.ndarray) -> pa.Table:
        """Encode records into packets by target group. The first column must be non-negative."""
        return _pack(list(records.values()), targets, self._range_sizes()[0])

    def gather(self, packets: DataFrame) -> GroupedData:
        """Group packets by their records' final ``target``, repacking in intermediate shuffles if needed."""
        range_sizes = self._range_sizes()
        for range_size, next_range_size in zip(range_sizes, range_sizes[1:]):
            salted_groups = packets.groupBy(
                "target", F.pmod(F.xxhash64("records"), F.lit(range_size))
            )
            packets = salted_groups.applyInArrow(
                _make_repacker(next_range_size), PACKET_SCHEMA
            )
        return packets.groupBy("target")

    def apply(
        self, packets: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the packets of each group."""
        return self.gather(packets).applyInArrow(
            lambda group_packets: func(group_packets), schema
        )

    def _range_sizes(self) -> list[int]:
        n_stages = max(1, math.ceil(math.log(self.count, self.fan_out)))
        return [
            math.ceil(self.count ** (1 / n_stages)) ** stage
            for stage in reversed(range(n_stages))
        ]


def unpack(packets: pa.Table, column_names: Sequence[str]) -> Records:
    """Decode all ``packets`` into records, assigning ``column_names`` to the packed columns in order."""
    return dict(
        zip(
            column_names,
            (
                _unpack(packets)
                if packets.num_rows
                else np.zeros((len(column_names), 0), np.int64)
            ),
        )
    )


def _make_repacker(range_size: int) -> Callable[[pa.Table], pa.Table]:
    def repack(packets: pa.Table) -> pa.Table:
        *columns, offsets = _unpack(packets)
        return _pack(columns, packets["target"][0].as_py() + offsets, range_size)

    return repack


def _pack(columns: list[np.ndarray], targets: np.ndarray, range_size: int) -> pa.Table:
    """Encode each target range's records as compressed byte planes, sorted by the first column.

    All-zero planes are omitted, and ``layout`` is a bitmask of the planes that are stored.
    An extra final column holds each record's group offset within the range.
    """
    offsets = targets % range_size
    columns, targets = [*columns, offsets], targets - offsets
    order = stable_argsort(columns[0])
    order = order[stable_argsort(targets[order])]
    plane_mask = (
        _to_byte_matrix(np.array([np.bitwise_or.reduce(column) for column in columns]))
        > 0
    )
    planes = [
        _to_byte_matrix(column[order]).T[mask]
        for column, mask in zip(columns, plane_mask)
        if mask.any()
    ]
    planes = np.concatenate([np.empty((0, len(order)), np.uint8), *planes])
    targets = targets[order]
    bounds = [*find_run_starts(targets).tolist(), len(targets)]
    codec = pa.Codec("zstd", 1)
    blobs = []
    for start, end in zip(bounds, bounds[1:]):
        block = np.ascontiguousarray(planes[:, start:end])
        parts = (
            block if end - start >= _MANY_RECORDS and block.size else [block.ravel()]
        )
        blobs.append(b"".join(map(codec.compress, parts)))
    return pa.table(
        {
            "target": targets[bounds[:-1]],
            "size": np.diff(bounds),
            "layout": pa.repeat(np.packbits(plane_mask).tobytes(), len(blobs)),
            "records": pa.array(blobs, pa.binary()),
        }
    )


def _unpack(packets: pa.Table) -> np.ndarray:
    codec, blocks_by_layout = pa.Codec("zstd"), {}
    for size, layout, blob in zip(
        *(packets[name].to_pylist() for name in ("size", "layout", "records"))
    ):
        planes = codec.decompress(
            blob, size * int.from_bytes(layout, "big").bit_count()
        )
        blocks_by_layout.setdefault(layout, []).append(
            np.frombuffer(planes, np.uint8).reshape(-1, size)
        )
    columns = np.zeros((len(layout), packets["size"].to_numpy().sum()), "<i8")
    start = 0
    for layout, blocks in blocks_by_layout.items():
        planes = np.concatenate(blocks, axis=1)
        for position, plane in zip(
            np.flatnonzero(np.unpackbits(np.frombuffer(layout, np.uint8))), planes
        ):
            _to_byte_matrix(columns[position // 8])[
                start : start + len(plane), position % 8
            ] = plane
        start += planes.shape[1]
    return columns


def _to_byte_matrix(column: np.ndarray) -> np.ndarray:
    return column.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
