"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and a self-join of binary tries.

The 64 bits are split into a few more blocks than the maximum Hamming distance, so two matching
fingerprints are identical on some of the blocks (Manku, Jain and Das Sarma, WWW 2007). Each
combination of blocks forms the exact-match prefix of one trie. Spark matches prefixes by shuffling
on those bits, and tasks self-join the subtries below them. Each task returns only a spanning forest
of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.llm.arrays import fixed_size_slices, concat_ranges, run_offsets
from beatbook.llm.batches import (
    split_words,
    flatten_text_bytes,
    text_slices,
    rebatch_by_key,
)
from beatbook.llm.columns import doc_id, text_or_empty
from beatbook.llm.grouping import settle, with_component_ids, with_slice_counts
from beatbook.llm.hamming_trie import cluster_by_hamming_distance
from beatbook.operators.joins import join_with
from beatbook.operators.reshape import unused_name

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SLICE_KEYS = 2**16

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_TARGET_SUBTRIE_KEYS = 64
_MAX_MATCHING_BLOCKS = 4


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text as a long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    A shingle is ``shingle_words`` consecutive words joined by spaces, with ASCII letters lowercased.
    A shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        blocks = [
            _compute_fingerprints(texts[rows], shingle_words)
            for rows in text_slices(texts)
        ]
        return pa.array(np.concatenate(blocks))

    return simhash(text)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_keys: int = SLICE_KEYS,
) -> DataFrame:
    """Group near-duplicates, returning each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest document id in the row's connected component. Fingerprints
    match if their Hamming distance is at most ``max_distance``, and no match is missed. A subtrie
    with more than ``slice_keys`` fingerprints is split across tasks.

    Null texts and texts with no words have fingerprint 0 and are matched normally. Duplicate rows
    are preserved. Rows with a null id are matched too, but ``component_id`` is null only if every
    id in the component is. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_components(
        documents, shingle_words, max_distance, slice_keys
    ).select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`group_near_duplicates`.

    The row with the smallest id is kept, nulls last. Ties are broken by content hashes.

    Only the keys of duplicated rows are joined back to the documents. If a size check finds them
    small enough to broadcast, the join avoids shuffling the texts; otherwise they are shuffled.
    """
    key_col = unused_name("key", documents)
    rank_col = unused_name("place", documents)
    key_counts = settle(
        _assign_components(documents, shingle_words, max_distance, SLICE_KEYS)
        .groupBy("component", F.struct("doc_id", "text_hash").alias(key_col))
        .agg(F.count("*").alias("copies"))
    )
    min_key = F.min_by(key_col, F.struct(F.isnull(F.col(key_col)["doc_id"]), key_col))
    canonical_keys = (
        key_counts.groupBy("component")
        .agg(min_key.alias(key_col))
        .select(key_col, F.lit(True).alias("stays"))
    )
    duplicate_keys = settle(
        key_counts.join(canonical_keys, key_col, "left").filter(
            "stays IS NULL OR copies > 1"
        )
    )
    tied_keys = settle(duplicate_keys.filter("stays").select(key_col))

    keyed_docs = documents.withColumn(key_col, F.struct(doc_id(), _text_hash()))
    unique_docs = join_with(
        keyed_docs, duplicate_keys.select(key_col), [key_col], "broadcast", "left_anti"
    )
    deduplicated_ties = (
        join_with(keyed_docs, tied_keys, [key_col], "broadcast", "left_semi")
        .withColumn(rank_col, F.xxhash64(F.to_json(F.struct("*").dropFields("text"))))
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return unique_docs.union(deduplicated_ties).drop(key_col)


def link_fingerprints(
    nodes: DataFrame, max_distance: int, slice_keys: int
) -> DataFrame:
    """Return enough edges ``a``, ``b`` to preserve the components of the distinct ``node`` values."""
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in _prefix_masks(nodes.count(), max_distance)
        )
    )
    subtrie_nodes = nodes.select("node", F.explode(masks).alias("mask")).select(
        "node",
        F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("subtrie"),
    )
    # Split oversized subtries into slices, and build a separate trie for each pair of slices.
    slice_id = F.pmod(F.xxhash64("node"), F.col("slices"))
    return (
        with_slice_counts(subtrie_nodes, "subtrie", slice_keys, slices=F.lit(1))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn(
            "trie",
            F.xxhash64(
                "subtrie", F.least(slice_id, "other"), F.greatest(slice_id, "other")
            ),
        )
        .select("trie", "node")
        .repartition("trie")
        .sortWithinPartitions("trie", F.col("node") < 0, "node")
        .mapInArrow(partial(_join_tries, budget=max_distance), "a long, b long")
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, slice_keys: int
) -> DataFrame:
    """Assign each document to a connected component, using its fingerprint as the graph ``node``."""
    if not 0 <= max_distance < 32:
        raise ValueError(
            "Unrelated texts differ in about 32 bits, so the distance must be less"
        )
    node = fingerprint(text_or_empty(), shingle_words).alias("node")
    fingerprints = settle(documents.select(doc_id(), _text_hash(), node))
    nodes = settle(fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    edges = settle(link_fingerprints(nodes, max_distance, slice_keys))
    return join_with(fingerprints, with_component_ids(nodes, edges), ["node"], "salted")


def _prefix_masks(num_keys: int, max_distance: int) -> list[int]:
    """Return bitmasks, as signed longs, such that matching fingerprints agree under at least one.

    The number and width of the masks grow with the number of keys, to keep the subtries small.
    """
    matching_blocks = 1
    while (
        matching_blocks < _MAX_MATCHING_BLOCKS
        and num_keys
        > _TARGET_SUBTRIE_KEYS
        << 64 * matching_blocks // (max_distance + matching_blocks)
    ):
        matching_blocks += 1
    num_blocks = max_distance + matching_blocks
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return [
        (sum(subset) ^ 2**63) - 2**63
        for subset in combinations(block_masks, matching_blocks)
    ]


def _join_tries(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "trie", SLICE_KEYS):
        keys = batch["node"].to_numpy()
        offsets = run_offsets(batch["trie"].to_numpy())
        root_keys = keys[
            cluster_by_hamming_distance(keys.view(np.uint64), offsets, budget)
        ]
        yield pa.record_batch({"a": keys, "b": root_keys}).filter(keys != root_keys)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts))
    text_bytes, word_starts = flatten_text_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    shingle_starts = concat_ranges(offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(shingle_starts + shingle_words, offsets[1:][text_indices])

    text_bytes, digest = text_bytes.tobytes(), xxhash.xxh64_digest
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = np.zeros((len(texts), 8, 8))
    for chunk in fixed_size_slices(len(text_indices), _SHINGLE_BATCH_SIZE):
        bounds = zip(
            word_starts[shingle_starts[chunk]].tolist(),
            (word_starts[shingle_ends[chunk]] - 1).tolist(),
        )
        digests = b"".join(
            [digest(text_bytes[start:end], _HASH_SEED) for start, end in bounds]
        )
        for byte_index, byte_values in enumerate(
            np.frombuffer(digests, np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                text_indices[chunk] * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ byte_to_bits
    packed = np.packbits(
        2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None], axis=1
    )
    return packed.view(">i8").ravel().astype(np.int64)
