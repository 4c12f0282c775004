"""NumPy and Arrow helpers for the work inside a task.

Many short lists are held as one flat array plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    mixed = values + _SPLITMIX_GAMMA
    mixed ^= mixed >> 30
    mixed *= _SPLITMIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of a hash and an unsigned 64-bit value."""
    return hash_uint64(hashes * _SPLITMIX_GAMMA + values)


def rolling_reduce(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Fold every ``width`` consecutive values into one, in about ``log2(width)`` passes.

    Parts may overlap, which suits hashing (the default), minima and maxima.
    """
    if len(values) < width:
        return values[:0]
    folded = 1
    while folded < width:
        step = min(folded, width - folded)
        values = merge(values[:-step], values[step:])
        folded += step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from ``starts[i]``, for every ``i`` in turn."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 for an empty one. Booleans are counted."""
    kind = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros(len(offsets) - 1, kind)
    filled = offsets[:-1] < offsets[1:]
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of neighbours that are equal in all columns."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[[0, -1]] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_edge)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_lists(
    owners: np.ndarray, n_lists: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """An Arrow column of ``n_lists`` lists of structs; record ``i`` goes to list ``owners[i]``."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    in_order = records.take(np.argsort(owners, kind="stable"))
    return to_list_array(
        in_order, counts_to_offsets(np.bincount(owners, minlength=n_lists))
    )


def flatten_struct_lists(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """The reverse of :func:`as_records`: the owners, then each field. A null list is empty."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    records = lists.flatten()
    return [
        offsets_to_parent_indices(counts_to_offsets(counts)),
        *(records.field(name).to_numpy() for name in fields),
    ]
