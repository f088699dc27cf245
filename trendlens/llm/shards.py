"""Partition documents into size-bounded shards and compute corpus-wide aggregates for each shard's keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trendlens.llm.arrays import Records, reduce_by_key, stable_argsort
from trendlens.llm.packets import PACKET_SCHEMA, Groups, estimate_text_bytes, unpack

SHARD_BYTES = 6 << 20


@dataclass(frozen=True)
class ShardTotals:
    """Packets of global aggregates, grouped by shard. ``names`` lists the columns of the packed records."""

    packets: GroupedData
    names: Sequence[str]


class Shards:
    """Documents hash-partitioned by ``doc_id`` and ``text`` to avoid skew from any source or duplicate group.

    All steps in a query plan reuse the same shuffle of the texts.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        total_bytes = estimate_text_bytes(docs)
        self._groups = Groups.for_text(docs, total_bytes, shard_bytes)
        self._rows = docs.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(self._groups.count))
        )
        # Mask for truncating keys where a rare collision adds work but does not affect correctness.
        self.short_key_mask = -1 << max(0, 63 - total_bytes.bit_length() - 8)

    def apply(
        self,
        func: Callable[[pa.Table, Records], pa.Table],
        schema: str,
        known: ShardTotals | None = None,
    ) -> DataFrame:
        """Call ``func`` with each shard's rows and its ``known`` totals. Totals are sorted by ascending key."""
        shards = self._rows.groupBy("shard")
        if known is None:
            return shards.applyInArrow(lambda docs: func(docs, {}), schema)
        names = known.names

        def apply_with_totals(docs: pa.Table, packets: pa.Table) -> pa.Table:
            records = unpack(packets, names)
            order = stable_argsort(records["key"])
            return func(docs, {name: column[order] for name, column in records.items()})

        return shards.cogroup(known.packets).applyInArrow(apply_with_totals, schema)

    def totals(
        self,
        mapper: Callable[[pa.Table, Records], Records],
        key_columns: Sequence[str],
        reducers: Mapping[str, np.ufunc],
        predicate: Callable[[Records, Records], np.ndarray],
        known: ShardTotals | None = None,
    ) -> ShardTotals:
        """Aggregate the records emitted by ``mapper`` and route the totals back to the contributing shards.

        ``key_columns`` lists the grouping columns and must include ``key``. ``reducers`` maps each value
        column to its aggregate function. ``predicate`` receives the per-shard and global aggregates and
        returns a mask of the totals to send back.
        """
        groups = self._groups
        names = [*key_columns, *reducers]

        def combine(docs: pa.Table, known_records: Records) -> pa.Table:
            partials, _ = reduce_by_key(mapper(docs, known_records), reducers)
            shard_ids = np.full(len(partials["key"]), docs["shard"][0].as_py())
            return groups.pack(
                {**{name: partials[name] for name in names}, "shard": shard_ids},
                groups.of_keys(partials["key"]),
            )

        def merge(packets: pa.Table) -> pa.Table:
            partials = unpack(packets, [*names, "shard"])
            shard_ids = partials.pop("shard")
            global_totals, group_indices = reduce_by_key(partials, reducers)
            global_totals = {
                name: column[group_indices] for name, column in global_totals.items()
            }
            selected = np.flatnonzero(predicate(partials, global_totals))
            return groups.pack(
                {name: column[selected] for name, column in global_totals.items()},
                shard_ids[selected],
            )

        return ShardTotals(
            groups.gather(
                groups.apply(
                    self.apply(combine, PACKET_SCHEMA, known), merge, PACKET_SCHEMA
                )
            ),
            names,
        )
