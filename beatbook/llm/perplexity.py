"""Compute text perplexity with a sharded language model of any size.

A bounded set of the most frequent n-grams, whether or not the model has seen them, is broadcast so
that most lookups are local. The rest are shuffled to their shards, so every score is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import (
    SortedHashes,
    fixed_size_slices,
    lengths_to_offsets,
    run_offsets,
)
from beatbook.llm.batches import binary_array, flatten_text_bytes, text_slices
from beatbook.llm.columns import text_or_empty
from beatbook.llm.grouping import settle
from beatbook.llm.kneser_ney import COMMON_SHARD, LanguageModel, language_key
from beatbook.llm.ngram_arrays import (
    entry_hashes,
    log_probabilities,
    merge_runs,
    assign_shards,
    extract_ngrams,
)
from beatbook.operators.joins import join_with

_LOOKUP_BATCH_SIZE = 2**15
_REQUEST_BYTES_PER_LANE = 2**24


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    *columns: Column | str,
    language: Column | str = "lang",
) -> DataFrame:
    """Select ``columns`` and add the per-byte ``perplexity`` of each ``text`` in its language.

    The end marker counts as an extra byte, so null and empty texts are scored too. Texts in a
    language missing from the model score 256.
    """
    partial_score = _score_common_ngrams(model, language_key(language)).alias("begun")
    # The join key is a 128-bit hash of the rare n-grams. Duplicates share it and have equal means.
    key = F.struct(
        *(F.xxhash64(F.lit(salt), "language", "rare").alias(salt) for salt in "ab")
    )
    scored = settle(
        documents.select(F.struct(*columns).alias("row"), partial_score)
        .select("row", "begun.*")
        .withColumn("key", key)
    )
    rare_df = scored.filter("n_rare > 0").select("key", "language", "rare")
    log_likelihood = F.col("log") + F.col("n_rare") * F.zeroifnull("mean_log")
    return join_with(
        scored, _score_rare_ngrams(rare_df, model), ["key"], "salted", "left"
    ).select("row.*", F.exp(-log_likelihood / F.col("n_grams")).alias("perplexity"))


def _score_common_ngrams(model: LanguageModel, language: Column) -> Column:
    """Sum the log probabilities of common n-grams as ``log``, and return the rest as ``rare``."""
    common_batches = (
        model.arrays.filter(F.col("shard") == COMMON_SHARD).toArrow().to_batches()
    )
    tables = tuple(merge_runs(common_batches)), tuple(_build_unseen_ngram_table(model))
    broadcast_tables = model.arrays.sparkSession.sparkContext.broadcast(tables)
    order = model.order

    def score_block(languages: np.ndarray, texts: pa.Array) -> pa.StructArray:
        ngrams, counts = extract_ngrams(texts, order)
        seen, unseen = map(SortedHashes._make, broadcast_tables.value)
        keys = np.repeat(languages, counts)
        log_probs = np.empty(len(ngrams))
        offsets = lengths_to_offsets(counts)
        for chunk in fixed_size_slices(len(ngrams), _LOOKUP_BATCH_SIZE):
            hashes = entry_hashes(keys[chunk], ngrams[chunk], order, False)
            log_probs[chunk] = seen.get(hashes, np.nan)
            misses = np.flatnonzero(np.isnan(log_probs[chunk]))
            log_probs[chunk.start + misses] = unseen.get(hashes[misses], np.nan)
        rare_idx = np.flatnonzero(np.isnan(log_probs))
        log_probs[rare_idx], rare_offsets = 0, np.searchsorted(rare_idx, offsets)
        columns = {
            "language": languages,
            "log": np.add.reduceat(log_probs, offsets[:-1], dtype=np.float64),
            "n_grams": counts,
            "n_rare": np.diff(rare_offsets),
            "rare": binary_array(ngrams[rare_idx], rare_offsets),
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf("language long, log double, n_grams long, n_rare long, rare binary")
    def score(languages: pa.Array, texts: pa.Array) -> pa.Array:
        keys = languages.to_numpy()
        return pa.concat_arrays(
            [score_block(keys[s], texts[s]) for s in text_slices(texts)]
        )

    return score(language, text_or_empty())


def _build_unseen_ngram_table(model: LanguageModel) -> SortedHashes:
    rows = model.unseen.toArrow()
    languages, ngrams, log_probs = (
        rows[name].to_numpy() for name in ("language", "gram", "log")
    )
    return SortedHashes.of(
        entry_hashes(languages, ngrams.view(np.uint64), model.order, False), log_probs
    )


def _score_rare_ngrams(rare_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``mean_log``, the mean log probability of each key's rare n-grams.

    Hot shards are replicated across salt buckets (lanes), so that no language overloads a task.
    """
    num_shards = F.coalesce("shards", F.lit(1)).alias("shards")
    num_lanes = F.ceil(F.col("bytes") / num_shards / _REQUEST_BYTES_PER_LANE).alias(
        "lanes"
    )
    routes = settle(
        rare_df.groupBy("language")
        .agg(F.sum(F.octet_length("rare")).alias("bytes"))
        .join(model.languages, "language", "left")
        .select("language", num_shards, num_lanes)
    )
    requests = (
        join_with(rare_df, routes, ["language"])
        .withColumn(
            "lane", F.pmod(F.xxhash64("key", F.spark_partition_id()), F.col("lanes"))
        )
        .mapInArrow(
            partial(_route_ngrams_to_shards, order=model.order),
            "language long, shard long, lane long, key struct<a: long, b: long>, grams binary",
        )
    )
    shard_replicas = (
        join_with(
            model.arrays.filter(F.col("shard") != COMMON_SHARD), routes, ["language"]
        )
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .drop("shards", "lanes")
    )
    return (
        shard_replicas.unionByName(requests, allowMissingColumns=True)
        .withColumn("lane", F.xxhash64("language", "shard", "lane"))
        .withColumn("is_request", F.isnotnull("grams"))
        .repartition("lane")
        .sortWithinPartitions("lane", "is_request")
        .mapInArrow(
            partial(_process_lookup_requests, order=model.order),
            "key struct<a: long, b: long>, log double, grams long",
        )
        .groupBy("key")
        .agg((F.sum("log") / F.sum("grams")).alias("mean_log"))
    )


def _route_ngrams_to_shards(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[rows] for batch in batches for rows in text_slices(batch["rare"])
    ):
        ngrams, offsets = _unpack_ngrams(block["rare"])
        row_idx = np.repeat(np.arange(len(block)), np.diff(offsets))
        shard_ids = assign_shards(ngrams, order, block["shards"].to_numpy()[row_idx])
        sort_idx = np.lexsort((shard_ids, row_idx))
        request_offsets = run_offsets(row_idx, shard_ids[sort_idx])
        request_rows = block.drop_columns("rare").take(row_idx[request_offsets[:-1]])
        yield pa.record_batch(
            {
                "language": request_rows["language"],
                "shard": shard_ids[sort_idx[request_offsets[:-1]]],
                "lane": request_rows["lane"],
                "key": request_rows["key"],
                "grams": binary_array(ngrams[sort_idx], request_offsets),
            }
        )


def _unpack_ngrams(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_text_bytes(packed)
    return data.view(np.uint64), offsets // 8


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Build each lane's lookup table from its shard's arrays, then stream its requests against it.

    The input must be sorted by lane, with the shard's arrays before the requests.
    """
    current_lane = None
    for batch in batches:
        for start, end in pairwise(
            run_offsets(batch["lane"].to_numpy(), np.asarray(batch["is_request"]))
        ):
            group = batch[start:end]
            if group["lane"][0] != current_lane:
                current_lane = group["lane"][0]
                runs = []
                table = None
            if not group["is_request"][0].as_py():
                runs.append(group)
                continue
            table = table or merge_runs(runs)
            for rows in text_slices(group["grams"]):
                ngrams, offsets = _unpack_ngrams(group["grams"][rows])
                languages = np.full(len(ngrams), group["language"][0].as_py())
                log_probs = log_probabilities(table, languages, ngrams, order)
                log_prob_sums = np.add.reduceat(log_probs, offsets[:-1])
                yield pa.record_batch(
                    {
                        "key": group["key"][rows],
                        "log": log_prob_sums,
                        "grams": np.diff(offsets),
                    }
                )
