"""Utilities for processing a task's Arrow batches in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatbook.llm.arrays import lengths_to_offsets, run_offsets

# Text bytes per block, chosen to keep NumPy's temporary arrays CPU cache-friendly.
BLOCK_BYTES = 2**18


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the bytes of ``values``, split at the element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists in ``lists.flatten()``. Null lists are treated as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_offsets(word_lists)


def block_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of items with total size up to ``limit``. Oversized items are yielded alone."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of texts totalling up to ``limit`` bytes. Oversized texts are yielded alone."""
    return block_slices(lengths_to_offsets(pc.binary_length(texts).to_numpy()), limit)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`text_slices` to its ``text`` column."""
    for batch in batches:
        for rows in text_slices(batch["text"], limit):
            yield batch[rows]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    limit: int,
    size_fn: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that rows with the same key stay in one batch.

    Small groups share a batch up to ``limit``, measured in rows or by ``size_fn`` if given.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = run_offsets(batch[key].to_numpy())
        for groups in block_slices(
            lengths_to_offsets(size_fn(batch))[bounds] if size_fn else bounds, limit
        ):
            yield batch[bounds[groups.start] : bounds[groups.stop]]

    pending = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield from split_batch(
                pa.concat_batches([*pending, batch[:last_group_start]])
            )
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield from split_batch(pa.concat_batches(pending))
