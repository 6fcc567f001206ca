"""Vectorized hashing, range and list utilities on flat NumPy arrays, for use within a single task."""

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Two unrelated odd multipliers, each the base of one rolling hash.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class RollingHash:
    """Rabin-Karp hashes modulo 2**64. After one pass over the values, any range can be hashed in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        powers = np.cumprod(np.full(len(values), base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(values), pow(base, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each range. Ranges must be non-empty."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by their total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def get_run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the index at which each row's run starts."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans per group and return them sorted. All values must be below 2**31."""
    start_keys = np.sort(group_ids << 32 | starts)
    end_keys = np.sort(group_ids << 32 | ends)
    is_span_start = np.ones(len(start_keys), bool)
    is_span_start[1:] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_span_start]
    end_keys = end_keys[np.roll(is_span_start, -1)]
    return start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray | None, num_groups: int
) -> np.ndarray:
    """Sum the integer ``values`` per group, or count the elements per group if ``values`` is None."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(
    group_ids: np.ndarray, values: np.ndarray | pa.Array, num_groups: int
) -> pa.ListArray:
    """Build an Arrow list array with one list per group. ``values`` must be sorted by group."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sum_by_group(group_ids, None, num_groups)).astype(np.int32),
        values,
    )


def flatten(column: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into their parent indices and one array per field. Null lists are treated as empty."""
    parent_indices = lengths_to_parent_indices(
        column.value_lengths().fill_null(0).to_numpy()
    )
    return parent_indices, *(field.to_numpy() for field in column.flatten().flatten())
