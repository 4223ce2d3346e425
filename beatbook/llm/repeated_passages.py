"""Exact substring deduplication against earlier documents (Lee et al., ACL 2022).

A suffix array of the whole corpus would not fit on one machine. Candidate spans are instead grouped
so that identical windows share a group, and each task applies the Burrows-Wheeler transform to a
few groups at a time. Expanding intervals up to the minimum length then identifies the suffixes that
start with the same window.

Oversized groups are split into slices. Duplicates found within a slice are final, and each slice's
first occurrences are compared across slices in a single aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.anchors import WINDOWS_PER_PAGE, find_candidate_spans
from beatbook.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from beatbook.llm.batches import (
    binary_array,
    split_text_batches,
    flatten_text_bytes,
    rebatch_by_key,
)
from beatbook.llm.burrows_wheeler import MAX_BYTES, bounded_lcp_lengths, transform
from beatbook.llm.columns import doc_id, gaps_between, concat_spans, split_into_pages
from beatbook.llm.grouping import settle, with_slice_counts
from beatbook.operators.joins import join_with

MIN_BYTES = 50
SLICE_BYTES = 2**18

_TARGET_BWT_BYTES = 2**16 - 1
_SETTLED, _REPEATED, _FIRST_IN_SLICE = range(3)


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_BYTES, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Remove from ``text`` every ``min_bytes`` window that also occurs under a smaller ``doc_id``.

    Windows slide over the input's UTF-8 bytes, may overlap and never span texts. Each output row
    has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start`` and exclusive ``end``) and
    the ``kept`` bytes. ``kept`` is binary because a span boundary can fall inside a multi-byte
    character. Groups larger than ``slice_bytes`` are split across tasks. The input is scanned four
    times, so it should be persisted.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    whether or not they are identical, and neither is a text against itself. Rows with a null id are
    left intact and do not affect other rows. Long texts are searched in full, page by page. Other
    columns are ignored, and empty input gives empty output.
    """
    if not 1 <= min_bytes <= WINDOWS_PER_PAGE:
        raise ValueError(f"The least length must be from 1 to {WINDOWS_PER_PAGE} bytes")
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = documents.select(doc_id(), text_bytes.alias("data"))
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    total_bytes, has_duplicate_ids = texts_with_id.agg(
        F.zeroifnull(F.sum(F.octet_length("data"))),
        F.count("*") > F.count_distinct("doc_id"),
    ).first()
    # Use the id as the row key when it is unique, since ids compress far better than hashes.
    row_key = F.xxhash64("doc_id", "data") if has_duplicate_ids else F.col("doc_id")
    pages = (
        settle(texts_with_id.distinct()) if has_duplicate_ids else texts_with_id
    ).select(
        "doc_id",
        row_key.alias("row"),
        F.inline(split_into_pages(F.col("data"), WINDOWS_PER_PAGE, min_bytes)),
    )
    spans = settle(_find_repeated_spans(pages, min_bytes, slice_bytes, total_bytes))

    empty_array = F.array().cast("array<int>")
    gaps = gaps_between(F.col("starts"), F.col("ends"), F.octet_length("data"))
    return (
        join_with(
            texts.withColumn("row", row_key), spans, ["doc_id", "row"], how="left"
        )
        .withColumns(
            {
                col_name: F.coalesce(col_name, empty_array)
                for col_name in ("starts", "ends")
            }
        )
        .withColumn("gaps", gaps)
        .select(
            "doc_id",
            F.octet_length("data").cast("long").alias("n_bytes"),
            _spans_between_gaps(F.col("gaps")).alias("removed"),
            concat_spans(F.col("data"), F.col("gaps")).alias("kept"),
        )
    )


def _spans_between_gaps(gaps: Column) -> Column:
    return F.transform(
        F.slice(gaps, 2, F.size(gaps)),
        lambda gap, i: F.struct(
            gaps[i]["end"].alias("start"), gap["start"].alias("end")
        ),
    )


def _find_repeated_spans(
    pages: DataFrame, width: int, slice_bytes: int, total_bytes: int
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of the spans to remove, with one row per affected text."""
    candidates = settle(find_candidate_spans(pages.drop("doc_id"), width, total_bytes))
    span_length = F.col("windows") + width - 1
    offset_in_page = F.col("start") % WINDOWS_PER_PAGE
    salt = F.pmod(F.xxhash64("row", "page"), F.col("slices"))
    slice_results = settle(
        with_slice_counts(candidates, "group", slice_bytes, slices=span_length)
        .withColumn("page", F.col("start") - offset_in_page)
        .join(pages.withColumnRenamed("start", "page"), ["row", "page"])
        .select(
            F.xxhash64("group", salt).alias("slice"),
            "doc_id",
            "row",
            "start",
            (F.col("is_split") | (F.col("slices") > 1)).alias("is_split"),
            F.substring("text", offset_in_page + 1, span_length).alias("text"),
        )
        .repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(
            partial(_find_repeats_in_slices, width=width),
            "doc_id long, row long, start int, end int, is_repeated boolean, text binary",
        )
    )
    cross_slice_repeats = _find_cross_slice_repeats(
        slice_results.filter("NOT is_repeated"), width
    )
    return (
        cross_slice_repeats.union(
            slice_results.filter("is_repeated").select(*cross_slice_repeats.columns)
        )
        .groupBy("doc_id", "row")
        .agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
    )


def _find_cross_slice_repeats(first_occurrences: DataFrame, width: int) -> DataFrame:
    window_starts = F.explode(F.sequence("start", F.col("end") - width))
    windows = first_occurrences.withColumn("at", window_starts).select(
        "doc_id",
        "row",
        "at",
        F.substring("text", F.col("at") - F.col("start") + 1, width).alias("window"),
    )
    duplicate_windows = (
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    return (
        join_with(windows, settle(duplicate_windows), ["window"])
        .filter("doc_id > first_id")
        .select(
            "doc_id",
            "row",
            F.col("at").alias("start"),
            (F.col("at") + width).alias("end"),
        )
    )


def _find_repeats_in_slices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    def get_byte_lengths(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch["text"]).to_numpy()

    for slice_batch in rebatch_by_key(
        batches, "slice", _TARGET_BWT_BYTES, get_byte_lengths
    ):
        for candidates in split_text_batches([slice_batch], MAX_BYTES):
            is_split = np.asarray(candidates["is_split"]) | (
                len(candidates) < len(slice_batch)
            )
            yield _search(candidates, is_split, width)


def _search(
    candidates: pa.RecordBatch, is_split: np.ndarray, width: int
) -> pa.RecordBatch:
    """Return spans of repeated windows and spans that may occur earlier in another slice.

    Only the latter include their text, which the cross-slice comparison needs.
    """
    data, offsets = flatten_text_bytes(candidates["text"])
    suffix_array, bwt = transform(data, width)
    interval_starts = np.flatnonzero(bounded_lcp_lengths(bwt, width) < width)

    # Windows that extend past the end of their span get a sentinel rank, after every document.
    sizes = np.diff(offsets)
    sentinel_rank = len(candidates)
    doc_ranks = np.unique(candidates["doc_id"].to_numpy(), return_inverse=True)[
        1
    ].astype(np.int32)
    window_ranks = np.append(np.repeat(doc_ranks, sizes), np.int32(sentinel_rank))
    window_ranks[offsets[1:, None] - np.arange(1, width)] = sentinel_rank
    min_ranks = np.empty_like(window_ranks)
    min_ranks[suffix_array] = np.repeat(
        np.minimum.reduceat(window_ranks[suffix_array], interval_starts),
        np.diff(interval_starts, append=len(window_ranks)),
    )
    status = np.repeat(
        np.where(is_split, _FIRST_IN_SLICE, _SETTLED).astype(np.int8), sizes
    )
    status[(min_ranks < window_ranks)[:-1]] = _REPEATED
    status[window_ranks[:-1] == sentinel_rank] = _SETTLED

    boundaries = np.union1d(run_offsets(status), offsets)
    output_runs = np.flatnonzero(status[boundaries[:-1]] != _SETTLED)
    run_starts = boundaries[output_runs]
    lengths = np.diff(boundaries)[output_runs] + width - 1
    row_indices = np.searchsorted(offsets, run_starts, "right") - 1
    starts = (
        candidates["start"].to_numpy()[row_indices] + run_starts - offsets[row_indices]
    )
    is_repeated = status[run_starts] == _REPEATED
    text_lengths = np.where(is_repeated, 0, lengths)
    return pa.record_batch(
        {
            "doc_id": candidates["doc_id"].take(row_indices),
            "row": candidates["row"].take(row_indices),
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
            "is_repeated": is_repeated,
            "text": binary_array(
                data[concat_ranges(run_starts, text_lengths)],
                lengths_to_offsets(text_lengths),
            ),
        }
    )
