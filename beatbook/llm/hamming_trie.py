"""Clustering of 64-bit keys by Hamming distance, using a self-join over binary tries."""

from typing import NamedTuple

import numpy as np

from beatbook.llm.arrays import union_sets

_PAIR_BATCH_SIZE = 2**15


class _Tries(NamedTuple):
    """Nodes of path-compressed tries over sorted keys, stored as parallel arrays.

    Each node covers key indices ``first`` to ``last`` inclusive. Its children are at ``child`` and
    ``child + 1``, and ``child`` is -1 for a leaf. ``ones`` and ``zeros`` are masks of the bits that
    are set and clear in all its keys, including any shared bits beyond the common prefix.
    """

    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray


def cluster_by_hamming_distance(
    keys: np.ndarray, offsets: np.ndarray, budget: int
) -> np.ndarray:
    """Return the lowest index in each key's cluster, linking keys at most ``budget`` bits apart.

    Keys between consecutive offsets must be sorted and form one trie. Nodes are traversed in pairs,
    tracking a lower bound on their Hamming distance. A pair is pruned once that bound exceeds
    ``budget`` or all its keys are already connected, which avoids comparing every pair in a dense
    cluster.
    """
    first, last, child, ones, zeros = _build_tries(keys, offsets)
    span = np.where(child < 0, 0, last - first)
    roots = run_ids = np.arange(len(keys))
    left_children = child[child >= 0]
    stack = [(left_children, left_children + 1)]
    while stack:
        a, b = stack.pop()
        if len(a) > _PAIR_BATCH_SIZE:
            stack.append((a[:-_PAIR_BATCH_SIZE], b[:-_PAIR_BATCH_SIZE]))
            a = a[-_PAIR_BATCH_SIZE:]
            b = b[-_PAIR_BATCH_SIZE:]
        is_candidate = (
            np.bitwise_count(ones[a] & zeros[b] | zeros[a] & ones[b]) <= budget
        )
        a, b = a[is_candidate], b[is_candidate]
        is_disconnected = (
            (roots[first[a]] != roots[first[b]])
            | (run_ids[first[a]] != run_ids[last[a]])
            | (run_ids[first[b]] != run_ids[last[b]])
        )
        a, b = a[is_disconnected], b[is_disconnected]
        a, b = np.where(span[a] >= span[b], (a, b), (b, a))
        is_leaf_pair = child[a] < 0
        if is_leaf_pair.any():
            roots = union_sets(roots, first[a[is_leaf_pair]], first[b[is_leaf_pair]])
            run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        a, b = child[a[~is_leaf_pair]], b[~is_leaf_pair]
        if len(a):
            stack.append((np.concatenate([a, a + 1]), np.concatenate([b, b])))
    return roots


def _build_tries(keys: np.ndarray, offsets: np.ndarray) -> _Tries:
    first, last = offsets[:-1], offsets[1:] - 1
    levels = []
    internal_nodes_by_level = []
    num_nodes = 0
    while len(first):
        internal_nodes = np.flatnonzero(keys[first] != keys[last])
        child = np.full(len(first), -1)
        child[internal_nodes] = (
            num_nodes + len(first) + 2 * np.arange(len(internal_nodes))
        )
        levels.append((first, last, child))
        internal_nodes_by_level.append(num_nodes + internal_nodes)
        num_nodes += len(first)
        split_indices = _find_split_indices(
            keys, first[internal_nodes], last[internal_nodes]
        )
        first = np.column_stack([first[internal_nodes], split_indices]).ravel()
        last = np.column_stack([split_indices - 1, last[internal_nodes]]).ravel()

    first, last, child = map(np.concatenate, zip(*levels))
    ones, zeros = keys[first], ~keys[first]
    for internal_nodes in reversed(internal_nodes_by_level):
        for masks in (ones, zeros):
            masks[internal_nodes] = (
                masks[child[internal_nodes]] & masks[child[internal_nodes] + 1]
            )
    return _Tries(first, last, child, ones, zeros)


def _find_split_indices(
    keys: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Binary-search each range for the first key with the range's highest differing bit set."""
    low, high = first, last
    while (high - low > 1).any():
        middle = (low + high) // 2
        has_bit = keys[middle] ^ keys[last] < keys[middle] ^ keys[first]
        low, high = np.where(has_bit, (low, middle), (middle, high))
    return high
