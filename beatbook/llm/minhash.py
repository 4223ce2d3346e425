"""Cluster exact and near-duplicate texts with MinHash LSH (Broder, 1997).

Changing a few words flips many bits of a short text's SimHash but preserves most of its three-word
shingles. Two texts share a band key with 96% probability at a Jaccard similarity of 0.75, and with
1% probability at 0.25.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from beatbook.llm.batches import list_array, split_words, text_slices
from beatbook.llm.grouping import settle
from beatbook.operators.components import label_components
from beatbook.operators.joins import join_with

_SHINGLE_WORDS = 3
_NUM_BANDS = 12
_ROWS_PER_BAND = 5


def copy_keys(text: Column) -> Column:
    """Return the LSH band keys of a non-null text. Near duplicates are likely to share a key."""

    @F.arrow_udf("array<long>")
    def band_keys_udf(texts: pa.Array) -> pa.Array:
        band_keys = np.vstack(
            [_compute_band_keys(texts[rows]) for rows in text_slices(texts)]
        )
        return list_array(band_keys.ravel(), np.arange(len(texts) + 1) * _NUM_BANDS)

    return band_keys_udf(text)


def cluster_near_duplicates(nodes: DataFrame, group_col: str) -> DataFrame:
    """Label each ``node`` with its connected ``component``, linking nodes by shared ``copy_keys``.

    The input must be materialised and have one row per node. Only nodes with the same
    ``group_col`` value are linked.
    """
    node_buckets = nodes.select(
        "node", group_col, F.explode("copy_keys").alias("key")
    ).select("node", F.xxhash64(group_col, "key").alias("key"))
    shared_keys = settle(
        node_buckets.groupBy("key")
        .agg(F.min("node").alias("first"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    edges = settle(
        join_with(node_buckets, shared_keys, ["key"], "broadcast").select(
            "node", "first"
        )
    )
    return label_components(nodes.drop("copy_keys"), edges)


def _compute_band_keys(texts: pa.Array) -> np.ndarray:
    """Compute each text's band keys. An empty text, or one too short to shingle, is one shingle."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    digests = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = np.pad(digests[encoded.indices.to_numpy()], (0, _SHINGLE_WORDS))
    counts = np.maximum(np.diff(offsets) - _SHINGLE_WORDS + 1, 1)
    shingle_starts = concat_ranges(offsets[:-1], counts)
    text_ends = np.repeat(offsets[1:], counts)
    shingles = np.ones(len(shingle_starts), np.uint64)
    for i in range(_SHINGLE_WORDS):
        shingles = mix64(
            shingles
            + word_hashes[shingle_starts + i] * (shingle_starts + i < text_ends)
        )

    shingles, starts = shingles.astype(np.uint32), lengths_to_offsets(counts)[:-1]
    factors = mix64(np.arange(_NUM_BANDS * _ROWS_PER_BAND) + 1).astype(np.uint32) | 1
    signatures = np.array(
        [np.minimum.reduceat(shingles * factor, starts) for factor in factors]
    )
    band_keys = np.zeros((_NUM_BANDS, len(texts)), np.uint64)
    for signature_rows in np.split(signatures, _ROWS_PER_BAND):
        band_keys = mix64(band_keys + signature_rows)
    return band_keys.view(np.int64).T
