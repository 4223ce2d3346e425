"""Quality rules: minimum length, maximum repetition and a per-language perplexity band.

High perplexity indicates gibberish, markup or another language. Low perplexity indicates
boilerplate.

A model underestimates the perplexity of its own training data. To avoid this leakage, each
language's documents are split into two folds, and each is scored by the model fitted on the other.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import count_per_segment
from beatbook.llm.batches import split_words, flatten_text_bytes, text_slices
from beatbook.llm.columns import doc_id, text_or_empty
from beatbook.llm.grouping import settle
from beatbook.llm.kneser_ney import LanguageModel, fit_language_model, language_key
from beatbook.llm.minhash import copy_keys, cluster_near_duplicates
from beatbook.llm.perplexity import score_documents
from beatbook.operators.joins import join_with

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BAND_IQR_MULTIPLIER = 4.0
MIN_BAND_RATIO = 1.5

SYMBOLS = b"#*$%&|<>"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_LOG_DECIMALS = 3
_MAX_PROSE_SYMBOL_RATIO = 0.005
_MIN_FOLD_FRACTION = 0.1


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    - ``n_words``: words in the text.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: characters that are in :data:`SYMBOLS`.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a word trigram that occurs more than once in the text.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTIC_COLUMNS))
    def statistics(texts: pa.Array) -> pa.Array:
        counts = np.hstack(
            [_compute_statistics(texts[rows]) for rows in text_slices(texts)]
        )
        return pa.StructArray.from_arrays(list(counts), STATISTIC_COLUMNS)

    return statistics(text)


def apply_quality_rules(
    documents: DataFrame,
    model: LanguageModel | None = None,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    iqr_multiplier: float = BAND_IQR_MULTIPLIER,
    min_band_ratio: float = MIN_BAND_RATIO,
) -> DataFrame:
    """Evaluate each ``text`` on its statistics and its perplexity relative to others in its ``lang``.

    Each output row has the ``doc_id`` and :func:`text_statistics`. ``base_failed`` flags texts with
    too few words or too many repeated words. ``kept`` is true if both checks pass and
    ``perplexity`` is between ``band_low`` and ``band_high``, inclusive. If no ``model`` from a
    trusted corpus is given, one is fitted on all the documents. Every row is scored, but each
    cluster of exact or near duplicates contributes only once to its band.

    Null text is treated as empty and fails. A null language forms its own group. Duplicate rows
    each count and get the same result. Ids, including nulls, are only passed through. Long texts
    are read in full, other columns are ignored, and empty input gives empty output.
    """
    scoring_key = F.col("lang")
    if model is None:
        documents = _assign_folds(documents)
        scoring_key = F.struct("lang", ~F.col("half"))
        model = fit_language_model(
            documents, language=F.struct("lang", "half"), judge=scoring_key
        )
    counts = text_statistics(text_or_empty()).alias("counts")
    dedup_keys = copy_keys(text_or_empty()).alias("copy_keys")
    columns = doc_id(), language_key("lang"), counts, dedup_keys
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    scored = settle(
        score_documents(documents, model, *columns, language=scoring_key)
        .select("doc_id", "language", "counts.*", "copy_keys", "perplexity")
        .withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
    )
    clusters = _collapse_near_duplicates(scored.filter("NOT base_failed"))
    bands = settle(compute_perplexity_bands(clusters, iqr_multiplier, min_band_ratio))
    is_in_band = F.col("perplexity").between(F.col("band_low"), F.col("band_high"))
    return (
        join_with(scored, bands, ["language"], how="left")
        .withColumn("kept", ~F.col("base_failed") & is_in_band)
        .select(
            "doc_id",
            *STATISTIC_COLUMNS,
            "base_failed",
            "kept",
            "perplexity",
            "band_low",
            "band_high",
        )
    )


def compute_perplexity_bands(
    scored: DataFrame, iqr_multiplier: float, min_band_ratio: float
) -> DataFrame:
    """Compute ``band_low`` and ``band_high`` per ``language`` from all its ``perplexity`` values.

    On a log scale, the band extends ``iqr_multiplier`` interquartile ranges either side of the
    median, and by at least a factor of ``min_band_ratio``. This avoids dropping a fixed fraction of
    a clean corpus. Log values are rounded to bound the histogram Spark builds for exact quartiles.
    """
    log_perplexity = F.round(F.log("perplexity"), _LOG_DECIMALS)
    q1, median, q3 = (
        F.percentile(log_perplexity, [0.25, 0.5, 0.75])[i] for i in range(3)
    )
    half_width = F.greatest(iqr_multiplier * (q3 - q1), F.lit(math.log(min_band_ratio)))
    return scored.groupBy("language").agg(
        F.exp(median - half_width).alias("band_low"),
        F.exp(median + half_width).alias("band_high"),
    )


def _collapse_near_duplicates(scored: DataFrame) -> DataFrame:
    """Return one row per ``language`` and duplicate cluster, with its variants' median ``perplexity``.

    Otherwise a large cluster could determine a quartile and widen the band until it rejects nothing.
    """
    variants = settle(
        scored.groupBy("language", "copy_keys")
        .agg(F.min("perplexity").alias("perplexity"))
        .withColumn("node", F.xxhash64("language", "copy_keys"))
    )
    median = F.exp(F.median(F.round(F.log("perplexity"), _LOG_DECIMALS))).alias(
        "perplexity"
    )
    return (
        cluster_near_duplicates(variants, "language")
        .groupBy("language", "component")
        .agg(median)
    )


def _assign_folds(documents: DataFrame) -> DataFrame:
    """Assign each row to one of two folds, returning ``doc_id``, ``lang``, ``text`` and ``half``.

    Duplicates share a fold, as do all symbol-heavy texts, so they cannot lower each other's
    perplexity. If that leaves the other fold with under 10% of a language's distinct text, too
    little for a reliable model, folds are assigned by hash alone. A fold is therefore empty only
    when a language has a single distinct text.
    """
    text = text_or_empty()
    text_hash = F.xxhash64(text)
    n_bytes = F.octet_length(text)
    n_symbols = F.regexp_count(text, F.lit(f"[{SYMBOLS.decode()}]"))
    is_prose = n_symbols <= _MAX_PROSE_SYMBOL_RATIO * n_bytes
    imbalanced_languages = settle(
        documents.select(language_key("lang"), text_hash, n_bytes, is_prose)
        .toDF("language", "draw", "size", "is_prose")
        .distinct()
        .groupBy("language")
        .agg(
            F.expr(
                "try_divide(sum(if(is_prose AND draw < 0, size, 0)), sum(size)) AS share"
            ),
            F.expr("if(min(draw) < 0 AND max(draw) >= 0, 0, max(draw)) AS pivot"),
        )
        .filter((F.col("share") < _MIN_FOLD_FRACTION) | (F.col("share") == 1))
        .select("language", "pivot")
    )
    fold = F.coalesce(text_hash < F.col("pivot"), is_prose & (text_hash < 0)).alias(
        "half"
    )
    keyed = documents.select("doc_id", "lang", "text", language_key("lang"))
    joined = join_with(keyed, imbalanced_languages, ["language"], "broadcast", "left")
    return joined.select("doc_id", "lang", "text", fold)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words, offsets = split_words(texts)
    data, word_offsets = flatten_text_bytes(words)
    byte_offsets = word_offsets[offsets]
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.array(
        [
            np.diff(offsets),
            np.diff(byte_offsets)
            - count_per_segment(data & 0xC0 == 0x80, byte_offsets),
            count_per_segment(is_symbol.take(data), byte_offsets),
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            count_per_segment(_repeated_trigram_mask(words, offsets), offsets),
        ]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_trigram_mask(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text.

    Trigrams are dictionary-encoded one word at a time, which avoids collisions and overflow.
    """

    def dictionary_encode(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode().indices.to_numpy().astype(np.int64)

    doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(doc_indices[2:] == doc_indices[:-2])
    word_ids = dictionary_encode(words)
    trigram_ids = doc_indices[starts]
    for i in range(3):
        trigram_ids = dictionary_encode(
            pa.array(trigram_ids * len(words) + word_ids[starts + i])
        )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(words), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return is_covered
