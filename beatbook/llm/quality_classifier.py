"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import lengths_to_offsets, concat_ranges
from beatbook.llm.batches import (
    binary_array,
    split_text_batches,
    flatten_text_bytes,
    text_slices,
)
from beatbook.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    sample_training_batches,
    train,
)
from beatbook.llm.columns import doc_id, text_or_empty
from beatbook.llm.grouping import seeded_sample, settle

MAX_EXAMPLES = 8192
TRAINING_STEPS = 500
MIN_QUALITY_SCORE = 0.3

_NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test fold (one of five). False for null ids."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS
    return fold.eqNullSafe(0)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Training uses a seeded sample of up to ``max_examples`` documents. Each step samples chunks from
    anywhere in their texts. Chunk positions are sampled up front and only those chunks are
    collected, so memory use scales with ``steps`` rather than text length.

    Null ids, other label values and ids with conflicting labels are ignored, and duplicate ids
    count once. With no training examples, the network scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(documents.select(doc_id()).distinct(), "doc_id", "left_semi")
    )
    sample = settle(seeded_sample(settle(valid_labels), "doc_id", max_examples, seed))
    sample_table = sample.toArrow().sort_by("doc_id")
    if not len(sample_table):
        return ByteNetwork.untrained(np.random.default_rng(seed))
    ids = sample_table["doc_id"].to_numpy()
    labels = sample_table["label"].to_numpy()
    doc_indices, positions = sample_training_batches(len(ids), steps, seed)
    chunk_to_doc = doc_indices.repeat(positions.shape[-1])
    sort_order = np.argsort(chunk_to_doc, kind="stable")
    samples_per_doc = np.bincount(chunk_to_doc, minlength=len(ids))
    positions_by_doc = positions.ravel()[sort_order]
    doc_offsets = lengths_to_offsets(samples_per_doc)

    def extract_sampled_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            chunks, n_chunks = split_into_chunks(batch["text"])
            id_indices = np.searchsorted(ids, batch["doc_id"].to_numpy())
            n_samples = samples_per_doc[id_indices]
            chunk_positions = positions_by_doc[
                concat_ranges(doc_offsets[id_indices], n_samples)
            ] * np.repeat(n_chunks, n_samples)
            sampled_chunks = chunks[
                np.repeat(lengths_to_offsets(n_chunks)[:-1], n_samples)
                + chunk_positions.astype(np.int64)
            ]
            packed_chunks = binary_array(
                sampled_chunks.ravel(), lengths_to_offsets(n_samples) * CHUNK_BYTES
            )
            yield batch.drop_columns("text").append_column("chunks", packed_chunks)

    examples = (
        documents.select(doc_id(), "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", text_or_empty())
        .mapInArrow(extract_sampled_chunks, "doc_id long, chunks binary")
        .groupBy("doc_id")
        .agg(F.max("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    training_chunks = flatten_text_bytes(examples["chunks"].combine_chunks())[
        0
    ].reshape(-1, CHUNK_BYTES)
    return train(
        training_chunks[np.argsort(sort_order).reshape(positions.shape)],
        labels[doc_indices],
        seed,
    )


def quality_score(network: ByteNetwork) -> Column:
    """Return the probability that a document is high quality, based only on its full ``text``.

    Null text is scored as empty, and long texts are not truncated. Identical texts, including
    duplicate rows, get the same score. No other column is read, and empty input gives empty output.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch_scores = [
            network.probabilities(texts[rows]) for rows in text_slices(texts, 2**20)
        ]
        return pa.array(np.concatenate(batch_scores).round(12))

    return score(text_or_empty())
