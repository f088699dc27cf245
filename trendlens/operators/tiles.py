"""Executor-side kernels for :mod:`trendlens.operators.overlaps`, each processing one tile.

A tile has one row per pair of slices of a group, with the ``left`` and ``right`` entry lists and the
pair's ``weight``. Each entry has a ``member``, its ``value`` and a ``meets`` flag that controls whether
it generates candidate pairs. A row with any unflagged entry is *deferred*: all of its entries are
counted, but only towards candidate pairs generated somewhere in the tile.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps a value difference (b minus a) to a shared group's contribution to a sum.
Term = Callable[[np.ndarray], np.ndarray]


class _TileProduct(NamedTuple):
    """A tile's distinct pairs a < b as indexes into its sorted ``names``, and their sums."""

    names: pa.Array
    member_values: np.ndarray
    a: np.ndarray
    b: np.ndarray
    sums: dict[str, np.ndarray]


def frequent_pairs_kernel(tile: pa.Table, min_shared: int) -> pa.Table:
    """Return the tile's pairs that co-occur in at least ``min_shared`` groups."""
    terms = {
        "shared": np.ones_like,
        "a_lower": lambda diffs: diffs > 0,
        "b_lower": lambda diffs: diffs < 0,
        "value_gap": lambda diffs: diffs,
    }
    product = _multiply(tile, terms)
    is_frequent = product.sums["shared"] >= min_shared
    return pa.table(
        {
            "a": product.names.take(product.a[is_frequent]),
            "b": product.names.take(product.b[is_frequent]),
            **{name: total[is_frequent] for name, total in product.sums.items()},
        }
    )


def nearest_members_kernel(tile: pa.Table, k: int) -> pa.Table:
    """Return each member's ``k`` nearest neighbours in the tile. An entry's value is its member's size."""
    names, sizes, member, other, shared = _symmetric_pairs(tile)
    similarity = shared / (sizes[member] + sizes[other] - shared)
    top_idx = _top_k_indexes(np.lexsort((other, -similarity, member)), member, k)
    pair_columns = {
        "member": names.take(member[top_idx]),
        "other": names.take(other[top_idx]),
    }
    return pa.table(
        {**pair_columns, "shared": shared[top_idx], "similarity": similarity[top_idx]}
    )


def smallest(tile: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` neighbours with the smallest values for each member and shared-group count."""
    names, values, member, other, shared = _symmetric_pairs(tile)
    top_idx = _top_k_indexes(
        np.lexsort((other, values[other], member, shared)),
        shared * len(names) + member,
        k,
    )
    return pa.table(
        {
            "member": names.take(member[top_idx]),
            "other": names.take(other[top_idx]),
            "shared": shared[top_idx],
        }
    )


def _symmetric_pairs(tile: pa.Table) -> tuple:
    """Return member names and values, and every pair in both directions with its shared-group count."""
    names, values, a, b, sums = _multiply(tile, {"shared": np.ones_like})
    return (
        names,
        values,
        np.concatenate([a, b]),
        np.concatenate([b, a]),
        np.tile(sums["shared"], 2),
    )


def _top_k_indexes(sort_idx: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` indexes per key. ``sort_idx`` must sort ``keys`` in ascending order."""
    return sort_idx[
        np.arange(len(sort_idx)) - np.searchsorted(keys[sort_idx], keys[sort_idx]) < k
    ]


def _multiply(tile: pa.Table, terms: Mapping[str, Term]) -> _TileProduct:
    slices = pa.concat_arrays(
        [tile[side].combine_chunks() for side in ("left", "right")]
    )
    members, values, is_candidate = slices.flatten().flatten()
    names = pc.unique(members).sort()
    codes = pc.index_in(members, names).to_numpy().astype(np.int64)
    values = values.to_numpy()
    offsets = slices.offsets.to_numpy()
    weights = tile["weight"].to_numpy()
    candidate_idx = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))
    candidate_counts = np.diff(np.searchsorted(candidate_idx, offsets))
    is_deferred = (candidate_counts < np.diff(offsets)).reshape(2, -1).any(axis=0)

    row, i, j = _pair_indexes(*candidate_counts.reshape(2, -1))
    i, j = candidate_idx[i], candidate_idx[j]
    if tile["left_block"][0] == tile["right_block"][0]:
        upper_triangle = codes[i] < codes[j]
        row = row[upper_triangle]
        i = i[upper_triangle]
        j = j[upper_triangle]
    needs_swap = codes[i] > codes[j]
    i, j = np.where(needs_swap, j, i), np.where(needs_swap, i, j)

    pair_keys, pair_idx = np.unique(
        codes[i] * len(names) + codes[j], return_inverse=True
    )
    a, b = np.divmod(pair_keys, len(names))
    pair_weights = (weights * ~is_deferred)[row]
    diffs = values[j] - values[i]
    sums = {
        name: np.bincount(pair_idx, pair_weights * term(diffs)).astype(np.int64)
        for name, term in terms.items()
    }

    for deferred_row in np.flatnonzero(is_deferred):
        entry_idx = np.full(len(names), -1)
        for slice_idx in (deferred_row, deferred_row + len(weights)):
            entry_idx[codes[offsets[slice_idx] : offsets[slice_idx + 1]]] = np.arange(
                offsets[slice_idx], offsets[slice_idx + 1]
            )
        matched = np.flatnonzero((entry_idx[a] >= 0) & (entry_idx[b] >= 0))
        for name, term in terms.items():
            sums[name][matched] += weights[deferred_row] * term(
                values[entry_idx[b[matched]]] - values[entry_idx[a[matched]]]
            )

    member_values = np.empty(len(names), np.int64)
    member_values[codes] = values
    return _TileProduct(names, member_values, a, b, sums)


def _pair_indexes(
    left_lengths: np.ndarray, right_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, left and right indexes for the Cartesian product of each row's two entry lists.

    Entry indexes refer to the concatenation of all left entries followed by all right entries.
    """
    left_rows = np.repeat(np.arange(len(left_lengths)), left_lengths)
    pair_counts = right_lengths[left_rows]
    left_idx = np.repeat(np.arange(len(left_rows)), pair_counts)
    right_offsets = (
        np.arange(len(left_idx)) - (np.cumsum(pair_counts) - pair_counts)[left_idx]
    )
    row = left_rows[left_idx]
    right_starts = len(left_rows) + np.cumsum(right_lengths) - right_lengths
    return row, left_idx, right_starts[row] + right_offsets
