"""Extract byte n-grams and look them up in a language model's sorted hash arrays.

An n-gram is packed into a long in little-endian order: a mask gives its context, and a shift gives
the lower-order n-gram used for backoff.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from beatbook.llm.arrays import GOLDEN_GAMMA, SortedHashes, byte_windows, mix64
from beatbook.llm.batches import flatten_text_bytes

ALPHABET_SIZE = 256

# These bytes never occur in valid UTF-8, so they are safe to use as start and end markers.
_START, _END = b"\xff", b"\xfe"


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, and the n-gram count per text."""
    padded = pc.binary_join_element_wise(
        _START * (order - 1), texts.cast(pa.binary()), _END, b""
    )
    data, offsets = flatten_text_bytes(padded)
    cross_text_idx = (offsets[1:-1, None] - np.arange(1, order)).ravel()
    return (
        np.delete(byte_windows(data, order), cross_text_idx),
        np.diff(offsets) - order + 1,
    )


def entry_hashes(
    languages: np.ndarray, ngrams: np.ndarray, length: ArrayLike, is_context: ArrayLike
) -> np.ndarray:
    """Hash n-grams of the given length, or their contexts, to keys unique within a language."""
    tag = np.asarray(2 * length + is_context).astype(np.uint64) << np.uint64(56)
    return ((ngrams | tag) ^ languages.view(np.uint64)) * GOLDEN_GAMMA


def assign_shards(
    ngrams: np.ndarray, length: ArrayLike, num_shards: np.ndarray
) -> np.ndarray:
    """Shard n-grams of three or more bytes by hashing the two bytes before the last."""
    shard_keys = ngrams.view(np.int64) >> 8 * np.maximum(length - 3, 0) & 0xFFFF
    return mix64(shard_keys).view(np.int64) % num_shards


def merge_runs(batches: list[pa.RecordBatch]) -> SortedHashes:
    """Merge stored runs of ``hashes`` and ``values`` into a single lookup table."""

    def concat_column(column: str, dtype: type) -> np.ndarray:
        runs = [flatten_text_bytes(batch[column])[0] for batch in batches]
        return np.concatenate([np.empty(0, np.uint8), *runs]).view(dtype)

    return SortedHashes.of(
        concat_column("hashes", np.uint64), concat_column("values", np.float32)
    )


def log_probabilities(
    table: SortedHashes, languages: np.ndarray, ngrams: np.ndarray, length: int
) -> np.ndarray:
    """Look up the log probability of each n-gram.

    An unseen n-gram's probability is its context's backoff weight times the lower-order estimate.
    """
    if not length or not len(ngrams):
        return np.full(len(ngrams), -math.log(ALPHABET_SIZE))
    log_probs = table.get(
        entry_hashes(languages, ngrams, length, False), np.nan
    ).astype(np.float64)
    unseen = np.flatnonzero(np.isnan(log_probs))
    languages = languages[unseen]
    ngrams = ngrams[unseen]
    contexts = ngrams & np.uint64(ALPHABET_SIZE ** (length - 1) - 1)
    backoffs = table.get(entry_hashes(languages, contexts, length, True), 0)
    log_probs[unseen] = backoffs + log_probabilities(
        table, languages, ngrams >> 8, length - 1
    )
    return log_probs
