"""Per-language n-gram models with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The models operate on UTF-8 bytes, so they need no vocabulary and support scripts without spaces.
All n-grams in all documents are counted, with no pruning.

Each model is stored as sorted arrays of hashes and log values, in shards of bounded size. N-grams
are sharded by the last two bytes of their context. Shorter n-grams are replicated to every shard,
so back-off needs no cross-shard lookups (Brants et al., EMNLP 2007). An additional shard holds a
copy of the most frequently queried n-grams.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.llm.arrays import fixed_size_slices, run_offsets
from beatbook.llm.batches import binary_array, text_slices
from beatbook.llm.columns import text_or_empty
from beatbook.llm.grouping import settle
from beatbook.llm.ngram_arrays import (
    ALPHABET_SIZE,
    entry_hashes,
    assign_shards,
    extract_ngrams,
)
from beatbook.operators.joins import join_with
from beatbook.operators.skew import shuffle_partitions

ORDER = 5
ENTRIES_PER_SHARD = 2**18
MAX_COMMON_ENTRIES = 2**20
COMMON_SHARD = -1

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_COUNT_FLUSH_THRESHOLD = 2**21
_OUTPUT_BATCH_SIZE = 2**16
# N-grams differing only in their first and last byte must share a task. This is their maximum count.
_NGRAMS_PER_TASK = ALPHABET_SIZE**2


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose tables are materialised in shared scratch storage.

    ``arrays`` holds sorted runs of ``hashes`` and ``values`` per ``language`` and ``shard``.
    ``languages`` holds the number of ``shards`` per language. ``unseen`` holds the back-off log
    probability (``log``) of each frequently queried ``gram`` not observed in a ``language``.
    """

    order: int
    arrays: DataFrame
    languages: DataFrame
    unseen: DataFrame


def fit_language_model(
    documents: DataFrame,
    order: int = ORDER,
    language: Column | str = "lang",
    shard_entries: int = ENTRIES_PER_SHARD,
    common_entries: int = MAX_COMMON_ENTRIES,
    judge: Column | str | None = None,
) -> LanguageModel:
    """Fit one model per ``language`` value, including null, on each document's full ``text``.

    Up to ``common_entries`` n-grams will be broadcast, which affects performance but not scores.
    These are the n-grams queried most often when scoring these documents, either in their own
    language or in the one given by the optional ``judge`` column.

    Null text is treated as empty, and duplicate rows are counted once per occurrence.
    """
    if not 2 <= order <= 7:
        raise ValueError("An n-gram must have from 2 to 7 bytes")
    keys = language_key(language), language_key(
        language if judge is None else judge
    ).alias("judge")
    partial_counts = documents.select(*keys, text_or_empty()).mapInArrow(
        partial(_count_ngrams, order=order),
        "language long, judge long, gram long, count long",
    )
    counts = settle(_sum_partial_counts(partial_counts))
    # Lower-order n-grams and contexts add about as many entries as the highest-order n-grams.
    num_shards = F.ceil(2 * F.count("*") / shard_entries).alias("shards")
    languages = settle(counts.filter("count > 0").groupBy("language").agg(num_shards))
    is_common = F.col("lookups") >= _common_lookup_threshold(counts, common_entries)
    highest_order_df = counts.select(
        "language", "gram", "count", is_common.alias("is_common")
    )
    estimates = _estimate_probabilities(
        highest_order_df.filter("count > 0 OR is_common"), order
    )
    arrays = join_with(
        _build_model_entries(estimates), languages, ["language"]
    ).mapInArrow(
        _sort_entries, "language long, shard long, hashes binary, values binary"
    )
    unseen_df = estimates.filter("is_common AND count = 0").select(
        "language", "gram", "log"
    )
    return LanguageModel(order, settle(arrays), languages, unseen_df)


def language_key(language: Column | str) -> Column:
    """Hash the language to a key that is non-null even when the language is null."""
    return F.xxhash64(language).alias("language")


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Aggregate each n-gram's training ``count`` and scoring ``lookups`` per language.

    The input is already pre-aggregated within each task, so it is shuffled directly. N-grams with
    the same back-off suffix are co-located, which improves compression and makes counting cheap.
    """
    suffix = F.shiftright("gram", 8)
    unpivot_expr = (
        "stack(2, language, count, 0L, judge, 0L, count) AS (language, count, lookups)"
    )
    # Each row contributes to two groups, so double the partitions to keep groups per task constant.
    num_partitions = 2 * shuffle_partitions(partial_counts.sparkSession)
    return (
        partial_counts.repartition(num_partitions, suffix)
        .selectExpr("gram", unpivot_expr)
        .groupBy(suffix.alias("shorter"), "language", "gram")
        .agg(F.sum("count").alias("count"), F.sum("lookups").alias("lookups"))
        .drop("shorter")
    )


def _estimate_probabilities(highest_order_df: DataFrame, order: int) -> DataFrame:
    """Estimate probabilities for n-grams of every ``length`` using :func:`_interpolate`."""
    suffix = F.shiftright("gram", 8).alias("gram")
    counts_by_order = [highest_order_df.withColumn("length", F.lit(order))]
    for length in range(order - 1, 0, -1):
        continuations = counts_by_order[-1].groupBy("language", suffix)
        counts = settle(continuations.agg(F.expr("count_if(count > 0) AS count")))
        counts_by_order.append(
            counts.withColumns({"is_common": F.lit(False), "length": F.lit(length)})
        )
    discounts = settle(_estimate_discounts(reduce(DataFrame.union, counts_by_order)))

    uniform = {
        "value": F.lit(1 / ALPHABET_SIZE),
        "log": F.lit(-math.log(ALPHABET_SIZE)),
    }
    probs = (
        discounts.filter("length = 1")
        .selectExpr("language", "0L AS gram")
        .withColumns(uniform)
    )
    probs_by_order = []
    for length, ngrams in enumerate(reversed(counts_by_order), start=1):
        joined_df = join_with(
            _with_lower_order_probabilities(ngrams, probs, length),
            discounts,
            ["language", "length"],
        )
        probs = settle(_interpolate(joined_df, length))
        probs_by_order.append(probs)
    return reduce(DataFrame.union, probs_by_order)


def _ngram_context(ngram: Column, length: int) -> Column:
    """Return the context (all but the last byte) of an n-gram of the given length."""
    return ngram.bitwiseAND(ALPHABET_SIZE ** max(length - 1, 0) - 1)


def _with_lower_order_probabilities(
    ngrams: DataFrame, lower_probs: DataFrame, length: int
) -> DataFrame:
    """Join each n-gram to its back-off suffix's probability, as ``lower`` and ``lower_log``.

    The ``task`` partition key hashes the n-gram without its first and last byte. Its suffix and all
    n-grams with the same context share those bytes, so one shuffle serves both this join and the
    window over contexts.
    """
    num_partitions = ngrams.count() // _NGRAMS_PER_TASK + 1

    def co_partition(df: DataFrame, suffix: Column) -> DataFrame:
        partition_id = F.pmod(
            F.hash("language", _ngram_context(suffix, length - 1)),
            F.lit(num_partitions),
        )
        partitioned_df = df.withColumn("task", partition_id).repartitionById(
            num_partitions, "task"
        )
        return partitioned_df.withColumn("shorter", suffix)

    join_keys = ["shorter", "language", "task"]
    lower_df = co_partition(lower_probs, F.col("gram")).selectExpr(
        *join_keys, "value AS lower", "log AS lower_log"
    )
    return co_partition(ngrams, F.shiftright("gram", 8)).join(
        lower_df.hint("merge"), join_keys
    )


def _interpolate(ngrams: DataFrame, length: int) -> DataFrame:
    """Compute each n-gram's probability (``value``, ``log``) and its context's back-off ``weight``.

    ``leads`` flags one representative n-gram per ``context``. Unseen n-grams only get ``log``,
    summed from the stored log values as it would be at lookup time. Unseen contexts have a null
    weight.
    """
    count = F.col("count")
    is_seen = F.col("count") > 0
    discount = F.when(
        is_seen, F.col("discounts")[(F.least(count, F.lit(3)) - 1).cast("int")]
    )
    context_window = Window.partitionBy("context", "language", "task")
    context_total = F.sum(count).over(context_window)
    interpolation_cols = {
        "own": F.try_divide(count - discount, context_total),
        "weight": F.try_divide(F.sum(discount).over(context_window), context_total),
        "leads": F.col("gram") == F.min("gram").over(context_window),
    }
    backoff_log_prob = F.zeroifnull(_log_as_float("weight")) + F.col("lower_log")
    return (
        ngrams.withColumn("context", _ngram_context(F.col("gram"), length))
        .withColumns(interpolation_cols)
        .withColumn("value", F.expr("own + weight * lower"))
        .withColumn(
            "log", F.when(is_seen, _log_as_float("value")).otherwise(backoff_log_prob)
        )
        .drop("shorter", "task", "lower", "lower_log", "discounts", "own")
    )


def _log_as_float(col_name: str) -> Column:
    return F.log(col_name).cast("float")


def _build_model_entries(estimates: DataFrame) -> DataFrame:
    """Return each n-gram's log probability and each context's log back-off weight."""
    ngrams = estimates.filter("count > 0").selectExpr(
        "language", "length", "gram", "value", "false AS is_context", "is_common"
    )
    contexts = estimates.filter("leads AND weight IS NOT NULL").selectExpr(
        "language", "length", "context", "weight", "true", "false"
    )
    return ngrams.union(contexts).withColumn("value", _log_as_float("value"))


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts 1 to 4."""
    count_of_counts = {
        count: F.count_if(F.col("count") == count) for count in range(1, 5)
    }
    base_discount = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = []
    for count, fallback in enumerate(_FALLBACK_DISCOUNTS, start=1):
        estimate = count - (count + 1) * base_discount * F.try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < count), estimate).otherwise(fallback)
        )
    return ngrams.groupBy("language", "length").agg(
        F.array(*discounts).alias("discounts")
    )


def _common_lookup_threshold(counts: DataFrame, capacity: int) -> int:
    """Return the lowest power-of-two lookup threshold that selects at most ``capacity`` n-grams."""
    queried_df = counts.filter("lookups > 0")
    histogram = (
        queried_df.groupBy(F.length(F.bin("lookups"))).agg(F.count("*")).collect()
    )
    for bit_length, num_ngrams in sorted(histogram, reverse=True):
        if (capacity := capacity - num_ngrams) < 0:
            return 2**bit_length
    return 1


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams, flushing partial counts when the buffer exceeds its limit."""
    buffer = defaultdict(lambda: (np.empty(0, np.int64), np.empty(0, np.int64)))

    def update_counts(key: tuple[int, int], texts: pa.Array) -> None:
        new_counts = np.unique(
            extract_ngrams(texts, order)[0].view(np.int64), return_counts=True
        )
        ngrams, counts = map(np.concatenate, zip(buffer[key], new_counts))
        sort_idx = np.argsort(ngrams, kind="stable")
        run_starts = run_offsets(ngrams[sort_idx])[:-1]
        buffer[key] = ngrams[sort_idx[run_starts]], np.add.reduceat(
            counts[sort_idx], run_starts
        )

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffer:
            key, (ngrams, counts) = buffer.popitem()
            for rows in fixed_size_slices(len(ngrams), _OUTPUT_BATCH_SIZE):
                language, judge = (np.full(len(ngrams[rows]), part) for part in key)
                yield pa.record_batch(
                    {
                        "language": language,
                        "judge": judge,
                        "gram": ngrams[rows],
                        "count": counts[rows],
                    }
                )

    for batch in batches:
        languages = batch["language"].to_numpy()
        scoring_languages = batch["judge"].to_numpy()
        for language, judge in set(zip(languages, scoring_languages)):
            texts = batch["text"].filter(
                (languages == language) & (scoring_languages == judge)
            )
            for rows in text_slices(texts, _COUNT_FLUSH_THRESHOLD):
                update_counts((language, judge), texts[rows])
                if (
                    sum(len(ngrams) for ngrams, _ in buffer.values())
                    > _COUNT_FLUSH_THRESHOLD
                ):
                    yield from flush_counts()
    yield from flush_counts()


def _sort_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        num_replicas = np.where(
            batch["length"].to_numpy() < 3, batch["shards"].to_numpy(), 1
        )
        sharded_indices = np.repeat(np.arange(len(batch)), num_replicas)
        row_indices = np.concatenate(
            [sharded_indices, np.flatnonzero(batch["is_common"])]
        )
        col_names = "language", "gram", "length", "is_context", "value", "shards"
        languages, ngrams, lengths, is_context, values, num_shards = (
            np.asarray(batch[name])[row_indices] for name in col_names
        )
        hashes = entry_hashes(languages, ngrams.view(np.uint64), lengths, is_context)
        replica_shards = np.arange(len(row_indices)) % num_shards
        shard_ids = np.where(
            lengths < 3, replica_shards, assign_shards(ngrams, lengths, num_shards)
        )
        shard_ids[len(sharded_indices) :] = COMMON_SHARD
        sort_idx = np.lexsort((hashes, shard_ids, languages))
        offsets = run_offsets(languages[sort_idx], shard_ids[sort_idx])
        yield pa.record_batch(
            {
                "language": languages[sort_idx[offsets[:-1]]],
                "shard": shard_ids[sort_idx[offsets[:-1]]],
                "hashes": binary_array(hashes[sort_idx], offsets),
                "values": binary_array(values[sort_idx], offsets),
            }
        )
