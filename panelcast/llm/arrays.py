"""NumPy and Arrow helpers for the work inside one task."""

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def release_free_memory() -> None:
    """Hand freed memory back to the system. Arrow's allocator and the C library's would each keep their peak."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(ctypes.c_size_t(0))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a series of runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of a series of runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + length - 1`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the one before in any column."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to `limit` at most; a larger element stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of `wanted` are among the sorted `keys`, and where those are."""
    places = np.searchsorted(keys, wanted)
    found = (
        keys.take(places, mode="clip") == wanted
        if len(keys)
        else np.zeros(len(wanted), bool)
    )
    return found, places[found]


class HashIndex:
    """Finds sorted 64-bit hashes among far more others: a table of their last bits rules most out without a search."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._screen = np.zeros(8 << max(len(keys).bit_length(), 15), bool)
        self._screen[self._slots(keys)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._screen) - 1)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in `wanted` and in `keys` of the hashes that both have."""
        likely = np.flatnonzero(self._screen[self._slots(wanted)])
        found, places = find(self.keys, wanted[likely])
        return likely[found], places


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = first * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def sliding_reduce(values: np.ndarray, width: int, join=combine_hashes) -> np.ndarray:
    """Fold every `width` consecutive values into one, by doubling. `join` must allow its operands to overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = join(values[:-step], values[step:])
        covered = covered + step
    return values


def factorize_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Number the windows of `width` values at `starts`, so that exactly the equal ones share a number."""
    if not len(starts):
        return np.zeros(0, np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(values, width)[starts]
    as_bytes = pa.Array.from_buffers(
        pa.binary(width * values.itemsize), len(starts), [None, pa.py_buffer(windows)]
    )
    return as_bytes.dictionary_encode().indices.to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def columns_to_numpy(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut batches that are sorted by `key` so that no group is divided. Groups must be of bounded size."""
    held = []
    for batch in batches:
        (keys,) = columns_to_numpy(batch, key)
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield pa.Table.from_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.Table.from_batches(held)
