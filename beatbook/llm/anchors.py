"""Partition candidate duplicate spans of a corpus into groups that can be searched independently.

A window's *anchor* is the minimum hash of its k-grams (a minimiser; Roberts et al., 2004), so
identical windows always share an anchor and adjacent ones usually do. Windows whose anchor occurs
in no other text are pruned. The rest are grouped by the page where the anchor first occurs, which
keeps a duplicated passage together. Hash collisions add work but never cause false negatives.

Each run of windows with the same anchor is encoded as a compact record. Records are packed by
bucket for the shuffle, since one row per record would be several times the size of the text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import (
    GOLDEN_GAMMA,
    byte_windows,
    mix64,
    concat_ranges,
    run_offsets,
)
from beatbook.llm.batches import split_text_batches, flatten_text_bytes
from beatbook.operators.skew import shuffle_partitions

WINDOWS_PER_PAGE = 8192

_TEXT_BYTES_PER_BUCKET = 2**22
_BUCKETS_PER_PARTITION = 4
_MIN_TEXT_BYTES_PER_TASK = 2**18
_RUN_BATCH_SIZE = 2**19
_MAX_BUFFERED_RUNS = 2**21
_MIN_SALTING_THRESHOLD = 16

# A run with zero windows is a marker for an anchor whose runs are split across buckets.
_RUN_DTYPE = np.dtype(
    [("tag", "u4"), ("row", "i8"), ("start", "i4"), ("windows", "i2")]
)
_SHARED_RUN_DTYPE = np.dtype(
    [
        ("group", "i8"),
        ("row", "i8"),
        ("start", "i4"),
        ("windows", "i2"),
        ("is_split", "?"),
    ]
)
_PACKED_SCHEMA = "bucket long, records binary"


def find_candidate_spans(
    pages_df: DataFrame, width: int, total_bytes: int
) -> DataFrame:
    """Return spans covering every window of ``width`` bytes that occurs in multiple rows.

    ``pages_df`` has each page's source ``row``, ``start`` offset and ``text``. Each output span has
    a ``row``, a ``start``, a ``windows`` count and a ``group``, and lies within a single page.
    Identical windows share a group, unless all their spans are flagged ``is_split``.
    """
    num_partitions = shuffle_partitions(pages_df.sparkSession)
    buckets = max(
        total_bytes // _TEXT_BYTES_PER_BUCKET, _BUCKETS_PER_PARTITION * num_partitions
    )
    num_tasks = min(total_bytes // _MIN_TEXT_BYTES_PER_TASK + 1, num_partitions)

    def partition_by_bucket(packed_df: DataFrame) -> DataFrame:
        """Assign buckets round-robin, which balances similar-sized buckets better than hashing."""
        partition_id = (F.col("bucket") % num_tasks).cast("int")
        return packed_df.repartitionById(num_tasks, partition_id).sortWithinPartitions(
            "bucket"
        )

    runs_df = pages_df.mapInArrow(
        partial(_partition_runs, width=width, buckets=buckets), _PACKED_SCHEMA
    )
    shared_df = partition_by_bucket(runs_df).mapInArrow(
        partial(_partition_shared_runs, buckets=buckets), _PACKED_SCHEMA
    )
    return partition_by_bucket(shared_df).mapInArrow(
        _merge_shared_runs,
        "group long, row long, start int, is_split boolean, windows int",
    )


def compute_window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's anchor from k-grams of up to two thirds of the window width."""
    kgram_size = 1 << max(2 * width // 3, 1).bit_length() - 1
    covered = min(kgram_size, 8)
    hashes = byte_windows(data, covered)
    while covered < kgram_size:
        head = hashes[:-covered] * GOLDEN_GAMMA
        hashes = (head ^ head >> 29) + hashes[covered:]
        covered = 2 * covered
    hashes = (hashes * GOLDEN_GAMMA).view(np.int64)
    while covered < width:
        step = min(covered - kgram_size + 1, width - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _pack_buckets(
    records: np.ndarray, hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack records into one row per bucket, transposing their bytes for better compression."""
    bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    record_bytes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    bounds = run_offsets(bucket_ids[order])
    packed = pa.array(
        [record_bytes[a:b].T.tobytes() for a, b in pairwise(bounds)], pa.binary()
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype("i8"), "records": packed}
    )


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[Iterator[np.ndarray]]:
    """Yield an iterator of one or more record arrays for each bucket."""

    def unpack_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        bucket_ids, (data, offsets) = batch["bucket"].to_numpy(), flatten_text_bytes(
            batch["records"]
        )
        byte_planes = [
            data[a:b].reshape(dtype.itemsize, -1) for a, b in pairwise(offsets)
        ]
        for start, end in pairwise(run_offsets(bucket_ids)):
            yield bucket_ids[start], np.hstack(byte_planes[start:end]).T.copy().view(
                dtype
            ).ravel()

    for _, bucket_parts in groupby(
        chain.from_iterable(map(unpack_batch, batches)), itemgetter(0)
    ):
        yield map(itemgetter(1), bucket_parts)


def _coalesce_parts(parts: Iterator[tuple]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Coalesce ``(records, hashes)`` pairs into fewer, larger pairs."""
    buffer, size = [], 0
    for records, hashes in parts:
        buffer.append((records, hashes))
        size += len(records)
        if size >= _RUN_BATCH_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _partition_runs(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for runs, anchors in _coalesce_parts(
        _extract_runs(block, width) for block in split_text_batches(batches, 2**16)
    ):
        runs, anchors = _salt_hot_anchors(runs, anchors, buckets)
        runs["tag"] = anchors.astype(np.uint32)
        yield _pack_buckets(runs, anchors, buckets)


def _extract_runs(pages: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_text_bytes(pages["text"])
    anchors = compute_window_anchors(data, width)
    page_ends = offsets[1:] - width + 1
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets[:-1]] = is_boundary[page_ends] = True
    bounds = np.flatnonzero(is_boundary)
    first_run_idx = np.searchsorted(bounds, offsets[:-1])
    counts = np.searchsorted(bounds, page_ends) - first_run_idx
    run_idx = concat_ranges(first_run_idx, counts)
    runs = np.zeros(len(run_idx), _RUN_DTYPE)
    runs["row"] = np.repeat(pages["row"].to_numpy(), counts)
    runs["start"] = bounds[run_idx] + np.repeat(
        pages["start"].to_numpy() - offsets[:-1], counts
    )
    runs["windows"] = np.diff(bounds)[run_idx]
    return runs, mix64(anchors[bounds[run_idx]])


def _salt_hot_anchors(
    runs: np.ndarray, anchors: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Salt anchors exceeding a bucket's share of runs; mark original and salted keys as split."""
    threshold = max(len(runs) // buckets, _MIN_SALTING_THRESHOLD)
    slots = (anchors >> 64 - len(runs).bit_length()).view(np.int64)
    candidates = np.flatnonzero(np.bincount(slots)[slots] > threshold)
    keys, inverse, counts = np.unique(
        anchors[candidates], return_inverse=True, return_counts=True
    )
    hot_keys = keys[counts > threshold]
    salt = mix64(mix64(runs["row"][:1]) + anchors.sum(keepdims=True))
    anchors[candidates[counts[inverse] > threshold]] ^= salt
    markers = np.zeros(2 * len(hot_keys), _RUN_DTYPE)
    return np.concatenate([runs, markers]), np.concatenate(
        [anchors, hot_keys, hot_keys ^ salt]
    )


def _partition_shared_runs(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    shared = chain.from_iterable(
        map(_search_bucket, _unpack_buckets(batches, _RUN_DTYPE))
    )
    for runs, page_hashes in _coalesce_parts(
        (runs, _page_hashes(runs)) for runs in shared
    ):
        yield _pack_buckets(runs, page_hashes, buckets)


def _search_bucket(
    parts: Iterator[np.ndarray], most_held: int = _MAX_BUFFERED_RUNS
) -> Iterator[np.ndarray]:
    """Yield a bucket's shared runs. If the buffer fills, mark hot anchors and flush them early."""
    buffer = np.zeros(0, _RUN_DTYPE)
    for part in parts:
        buffer = np.concatenate([buffer, part])
        if len(buffer) > most_held:
            tags, counts = np.unique(buffer["tag"], return_counts=True)
            markers = np.zeros(
                np.count_nonzero(counts > _MIN_SALTING_THRESHOLD), _RUN_DTYPE
            )
            markers["tag"] = tags[counts > _MIN_SALTING_THRESHOLD]
            is_hot = np.isin(buffer["tag"], markers["tag"])
            yield _find_shared_runs(np.concatenate([buffer[is_hot], markers]))
            buffer = np.concatenate([buffer[~is_hot], markers])
    yield _find_shared_runs(buffer)


def _find_shared_runs(runs: np.ndarray) -> np.ndarray:
    """Return a bucket's runs whose anchor is split or occurs in multiple rows, with group IDs."""
    split_tags = runs["tag"][runs["windows"] == 0]
    non_marker_idx = np.flatnonzero(runs["windows"])
    keys = np.sort(runs["tag"][non_marker_idx].astype(np.int64) << 31 | non_marker_idx)
    sizes = np.diff(run_offsets(keys >> 31))
    runs = runs.take(
        keys[np.repeat(sizes > 1, sizes) | np.isin(keys >> 31, split_tags)] & 2**31 - 1
    )

    runs = runs.take(np.lexsort((runs["start"], runs["row"], runs["tag"])))
    bounds = run_offsets(runs["tag"])
    first_runs = runs.take(bounds[:-1])
    sizes = np.diff(bounds)
    is_split = np.isin(first_runs["tag"], split_tags)
    shared = np.zeros(len(runs), _SHARED_RUN_DTYPE)
    for field in ("row", "start", "windows"):
        shared[field] = runs[field]
    shared["group"] = np.repeat(_page_hashes(first_runs).view(np.int64), sizes)
    shared["is_split"] = np.repeat(is_split, sizes)
    return shared[
        np.repeat(is_split | (first_runs["row"] != runs["row"][bounds[1:] - 1]), sizes)
    ]


def _page_hashes(runs: np.ndarray) -> np.ndarray:
    return mix64(mix64(runs["row"]).view(np.int64) + runs["start"] // WINDOWS_PER_PAGE)


def _merge_shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parts in _unpack_buckets(batches, _SHARED_RUN_DTYPE):
        runs = np.concatenate(list(parts))
        runs = runs.take(np.lexsort((runs["start"], runs["row"])))
        windows = runs["windows"].astype(np.int32)
        # Gaps and islands: this key is constant while each run starts where the previous one ends.
        island_key = runs["start"] + windows - np.cumsum(windows)
        page = runs["start"] // WINDOWS_PER_PAGE
        first_run_idx = run_offsets(
            runs["row"], page, runs["group"], runs["is_split"], island_key
        )[:-1]
        columns = {
            field: runs[field][first_run_idx]
            for field in ("group", "row", "start", "is_split")
        }
        yield pa.record_batch(
            columns | {"windows": np.add.reduceat(windows, first_run_idx, dtype="i4")}
        )
