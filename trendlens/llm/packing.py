"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

One packing plan is computed for the whole corpus from a histogram of piece lengths. Spark then numbers
the pieces and assigns each to a slot, so the documents are never collected to the driver.
"""

from collections import defaultdict
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.bin_plans import BinGroup, plan_bins
from trendlens.llm.corpus import stored
from trendlens.operators.ranking import number_rows

_SLOT_RUN_COLUMNS = [
    "length",
    "first",
    "slots",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, are filled without gaps and hold at most ``capacity`` tokens. Ties in
    length are broken by id. Each row gets its own slot, including duplicates. Rows whose length is null,
    below 1 or above the capacity get nulls. Existing columns with either output name are overwritten.
    """
    rows = stored(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")
        )
    )
    lengths = rows.select("row_id", "row.length", "row.doc_id", "row.piece")
    numbered = number_rows(
        lengths.where(F.col("length").between(1, capacity)),
        ["length", "doc_id", "piece", "row_id"],
    )
    plan = plan_bins(dict(numbered.groupBy("length").count().collect()), capacity)

    slot_runs = F.broadcast(pieces.sparkSession.createDataFrame(_build_slot_runs(plan)))
    assignments = (
        numbered.join(slot_runs, "length")
        .withColumn("slot", F.col("position") - F.col("first"))
        .where("slot >= 0 AND slot < slots")
        .selectExpr(
            "row_id",
            "first_sequence + slot DIV per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )
    return rows.join(assignments, "row_id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    Pieces with a null ``sequence_id`` are dropped.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.aggregate(
                pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["length"].alias("lengths"),
        )
    )


def _build_slot_runs(plan: list[BinGroup]) -> pa.Table:
    """Build a lookup table from position ranges of length-sorted pieces to sequence slots.

    A plan has only a few bin patterns per length, so the table size is bounded by the sequence
    capacity regardless of corpus size.
    """
    runs_by_length, sequence_id = defaultdict(list), 0
    for bin_group in plan:
        offset = 0
        for length, equal_lengths in groupby(bin_group.lengths):
            per_sequence = len(list(equal_lengths))
            runs_by_length[length].append(
                (bin_group.count * per_sequence, sequence_id, per_sequence, offset)
            )
            offset += per_sequence * length
        sequence_id += bin_group.count
    rows, position = [], 1
    for length, runs in sorted(runs_by_length.items()):
        for run in runs:
            rows.append(dict(zip(_SLOT_RUN_COLUMNS, (length, position, *run))))
            position += run[0]
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_SLOT_RUN_COLUMNS, pa.int64()))
    )
