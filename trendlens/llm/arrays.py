"""NumPy helpers for the integer arrays that tasks work on."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

# Records as equally long int64 columns, by name.
Records = dict[str, np.ndarray]

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    """Unsigned hashes as *keys*: non-negative int64 values with 63 random bits."""
    return (hashes >> np.uint64(1)).view(np.int64)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One key for each row of the int64 columns."""
    hashes = GOLDEN_RATIO
    for column in columns:
        hashes = mix64(column.view(np.uint64) + hashes)
    return hashes_to_keys(hashes)


def assign_key_ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Which of so many equal, ascending ranges each key lies in."""
    return ((keys >> 32) * ranges) >> 31


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """The stable ``argsort`` of non-negative integers, several times faster than NumPy's own.

    Each value's leading bits and its index share one integer, which a plain sort puts in order.
    The few ties between leading bits are then settled by a merge of nearly sorted runs.
    """
    index_bits = len(values).bit_length()
    lost_bits = max(0, int(values.max(initial=0)).bit_length() + index_bits - 63)
    order = (values >> lost_bits << index_bits) | np.arange(len(values))
    order.sort()
    order &= (1 << index_bits) - 1
    return order[np.argsort(values[order], kind="stable")] if lost_bits else order


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indexes at which a run of equal rows begins."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key first stands, in key order, and each row's place in that list."""
    order = stable_argsort(keys)
    starts = find_run_starts(keys[order])
    codes = np.empty(len(keys), np.int64)
    codes[order] = offsets_to_parent_indices(np.append(starts, len(keys)))
    return order[starts], codes


def reduce_by_key(
    records: Records, folds: Mapping[str, np.ufunc]
) -> tuple[Records, np.ndarray]:
    """One record for each group of equal records, by ascending ``key``, and each record's group.

    The columns in ``folds`` are reduced by their functions. All other columns identify a group.
    """
    firsts, groups = factorize(records["key"])
    identity = [
        column
        for name, column in records.items()
        if name not in folds and name != "key"
    ]
    if any((column[firsts][groups] != column).any() for column in identity):
        rows = np.column_stack([records["key"], *identity])
        _, firsts, groups = np.unique(
            rows, axis=0, return_index=True, return_inverse=True
        )
    totals = {}
    for name, column in records.items():
        totals[name] = (
            np.zeros(len(firsts), np.int64)
            if folds.get(name) is np.add
            else column[firsts]
        )
        if name in folds:
            folds[name].at(totals[name], groups, column)
    return totals, groups


class KeySet:
    """Ascending keys, with a table of leading bits that turns most absent keys away unsearched."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._shift = 63 - min(len(keys).bit_length() + 6, 24)
        self._taken = np.zeros(1 << (63 - self._shift), bool)
        self._taken[keys >> self._shift] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The indexes of the wanted keys that are present, and the first place of each in the set."""
        likely = np.flatnonzero(self._taken[wanted >> self._shift])
        places = np.minimum(
            np.searchsorted(self._keys, wanted[likely]), len(self._keys) - 1
        )
        present = self._keys[places] == wanted[likely]
        return likely[present], places[present]


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of consecutive runs of these sizes begins, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow list for each run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow struct for each row of the named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
