"""Encode documents as SentencePiece token ids with BPE-dropout, and decode them back to text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import mix64, concat_ranges, run_offsets
from beatbook.llm.batches import (
    BLOCK_BYTES,
    block_slices,
    list_array,
    list_offsets,
    split_text_batches,
)
from beatbook.llm.columns import doc_id, text_or_empty
from beatbook.llm.merge_dropout import Vocabulary, decode, encode

DROPOUT = 0.1


def encode_documents(
    documents: DataFrame,
    model_file: str,
    dropout: float = DROPOUT,
    seed: int | Column = 0,
    vary_repeats: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the token ids decode back to the original text.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, the
    document id and the merge. Task retries are therefore deterministic, while a different seed
    gives a different segmentation. The seed may be a column, such as an epoch number. With zero
    dropout the output matches SentencePiece, except that U+2581 is encoded as byte tokens instead
    of being treated as a space.

    Null and empty texts produce no tokens, and long texts are never truncated. Ties in merge score
    go to the leftmost merge. Null document ids share one hash key, and rows with the same id, seed
    and text are encoded identically. With ``vary_repeats``, consecutive duplicates in a partition
    each get their own key, without a shuffle. Other columns are ignored, and empty input gives an
    empty result.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout is a probability")
    vocabulary = Vocabulary.load(model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, repeat_counts in _with_repeat_counts(
            split_text_batches(batches, 2 * BLOCK_BYTES)
        ):
            texts = batch["text"]
            keys = batch["key"].to_numpy()
            if vary_repeats:
                keys = keys ^ mix64(repeat_counts).view(np.int64)
            flat_ids, offsets = encode(vocabulary, texts.to_pylist(), keys, dropout)
            ids = list_array(flat_ids, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": np.diff(offsets),
                    "lossless": pc.equal(
                        decode(vocabulary, ids), texts.cast(pa.binary())
                    ),
                }
            )

    key = F.xxhash64(F.lit(seed).cast("long"), doc_id()).alias("key")
    return documents.select(doc_id(), key, text_or_empty()).mapInArrow(
        encode_batches, "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    )


def _with_repeat_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with each row's count of immediately preceding rows with the same ``key``."""
    last_key, last_run_length = None, 0
    for batch in batches:
        keys = batch["key"].to_numpy()
        run_lengths = np.diff(run_offsets(keys))
        repeat_counts = concat_ranges(0, run_lengths)
        if keys[0] == last_key:
            repeat_counts[: run_lengths[0]] += last_run_length
        last_key = keys[-1]
        last_run_length = repeat_counts[-1] + 1
        yield batch, repeat_counts


def decode_ids(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids to text, regardless of how it was segmented.

    A null array decodes to an empty string, null and control ids are skipped, and invalid UTF-8
    becomes U+FFFD. An out-of-vocabulary id raises an error.
    """
    vocabulary = Vocabulary.load(model_file)

    @F.arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        blocks = block_slices(list_offsets(id_lists), BLOCK_BYTES)
        return pa.concat_arrays([decode(vocabulary, id_lists[rows]) for rows in blocks])

    return F.make_valid_utf8(decode_to_bytes(ids).cast("string"))
