"""NumPy utilities shared by the executor-side code of several operators."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# An odd multiplier near 2^64 / phi. It permutes 64-bit integers and mixes them into the high bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a well-distributed permutation of 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def fixed_size_slices(length: int, size: int) -> Iterator[slice]:
    """Yield fixed-size slices covering an array of the given length."""
    return (slice(start, start + size) for start in range(0, length, size))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Encode each sliding window of ``width`` bytes (at most 8) as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(max(len(data) - width + 1, 0), "<u8", padded, strides=(1,))
    return windows & np.uint64(256**width - 1)


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]``. ``roots`` maps each item to its set's minimum."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


class SortedHashes(NamedTuple):
    """A lookup table from 64-bit hashes to numbers, stored as parallel arrays sorted by hash.

    ``directory`` maps each hash prefix to its start offset, which avoids a binary search.
    """

    hashes: np.ndarray
    values: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> "SortedHashes":
        """Build a table from distinct hashes and values. A max-hash sentinel ends every probe."""
        order = np.argsort(hashes, kind="stable")
        prefix_bits = (2 * len(hashes) + 1).bit_length()
        directory = np.zeros(2**prefix_bits + 1, np.int32)
        np.add.at(
            directory,
            (hashes[order] >> 64 - prefix_bits).view(np.int64) + 1,
            np.int32(1),
        )
        return cls(
            np.append(hashes[order], np.uint64(2**64 - 1)),
            np.append(values[order], values.dtype.type(0)),
            np.cumsum(directory[:-1], dtype=np.int32),
        )

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash in ``keys``, returning ``default`` for missing ones."""
        slots = keys >> 65 - len(self.directory).bit_length()
        positions = self.directory.take(slots.view(np.int64)).astype(np.int64)
        found = self.hashes.take(positions)
        pending = np.flatnonzero(found < keys)
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            found[pending] = next_hashes = self.hashes.take(next_positions)
            pending = pending[next_hashes < keys[pending]]
        return np.where(found == keys, self.values.take(positions), default)
