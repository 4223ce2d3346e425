import math
import random
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from beatbook.llm import jobs, kneser_ney, perplexity, quality_rules
from tests.comparison import measure_shuffle_writes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    canonicalize_rows,
    prose,
    corrupt_text,
    with_conflicting_columns,
    split_words,
)


def ngrams(text, order):
    padded = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [padded[n : n + order] for n in range(len(padded) - order + 1)]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for length in range(order, 0, -1):
            count_freqs, self.discounts[length] = Counter(counts.values()), [
                0,
                0.5,
                1.0,
                1.5,
            ]
            for k in (k for k in (1, 2, 3) if count_freqs[k] and count_freqs[1]):
                discount = (
                    k
                    - (k + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[k + 1]
                    / count_freqs[k]
                )
                if 0 < discount < k:
                    self.discounts[length][k] = discount
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        context_counts = self.after[ngram[:-1]]
        if not context_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = context_counts.get(ngram, 0)
        backoff_mass = sum(
            discounts[min(other_count, 3)] for other_count in context_counts.values()
        )
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            context_counts.values()
        )

    def perplexity(self, text):
        log_probs = [
            math.log(self.probability(ngram)) for ngram in ngrams(text, self.order)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


def reference_statistics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(count - 1 for line, count in Counter(lines).items() if split_words(line)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey([prose(seed) for seed in range(5)], 4)
    for context in (b"sha", b"zzz", b"\xff\xff\xff"):
        assert sum(
            model.probability(context + bytes([n])) for n in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, common", [(2, 0), (5, 500)])
def test_scores_match_reference_for_common_and_sharded_ngrams(spark, order, common):
    training = {
        "en": [*map(prose, range(12)), *EDGE_CASE_TEXTS],
        None: ["abab abab cd", "abc"],
        "xx": [],
    }
    rows = [(0, text, lang) for lang, texts in training.items() for text in texts]
    size_options = {"shard_entries": 150, "common_entries": common}
    model = kneser_ney.fit_language_model(documents(spark, rows), order, **size_options)
    entries_by_shard = Counter()
    for model_row in model.arrays.collect():
        entries_by_shard[model_row.shard] += len(model_row.hashes) // 8
    assert len(entries_by_shard) > 3 and common // 4 <= entries_by_shard[-1] <= common

    texts = [prose(0), prose(77), "never seen before!", *EDGE_CASE_TEXTS]
    cases = list(enumerate((text, lang) for lang in training for text in texts))
    df = documents(spark, [(n, *case) for n, case in cases * 2])
    reference_models = {
        lang: ReferenceKneserNey(corpus, order) for lang, corpus in training.items()
    }
    expected = [
        reference_models[lang].perplexity(text)
        for _, (text, lang) in cases
        for _ in range(2)
    ]
    scored = perplexity.score_documents(df, model, "doc_id").collect()
    assert [row.perplexity for row in sorted(scored)] == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("order, common", [(2, 10**6), (5, 500), (7, 10**6)])
def test_passing_scoring_language_at_fit_time_does_not_change_scores(
    spark, order, common
):
    training = {
        "en": [*map(prose, range(12)), *EDGE_CASE_TEXTS],
        None: ["<ab> abab cd"] * 9,
        "xx": ["z"],
    }
    scoring_langs = {"en": None, None: "en", "xx": "absent"}
    cases = list(
        enumerate((text, lang) for lang, texts in training.items() for text in texts)
    )
    df = documents(spark, [(n, *case) for n, case in cases])
    scoring_lang = F.expr(
        "CASE WHEN lang IS NULL THEN 'en' WHEN lang = 'xx' THEN 'absent' END"
    )

    def fit_and_score(**options):
        model = kneser_ney.fit_language_model(df, order, shard_entries=150, **options)
        scored = perplexity.score_documents(
            df, model, "doc_id", language=scoring_lang
        ).collect()
        return [row.perplexity for row in sorted(scored)], model

    actual, model = fit_and_score(common_entries=common, judge=scoring_lang)
    seen_entries = sum(
        len(model_row.hashes) // 8
        for model_row in model.arrays.filter("shard = -1").collect()
    )
    assert 0 < model.unseen.count() <= common - seen_entries
    assert actual == pytest.approx(fit_and_score(common_entries=0)[0], rel=1e-12)
    reference_models = {
        lang: ReferenceKneserNey(training.get(scoring_langs[lang], []), order)
        for lang in training
    }
    expected = [reference_models[lang].perplexity(text) for _, (text, lang) in cases]
    assert actual == pytest.approx(expected, rel=1e-5)


def test_markup_unseen_by_scoring_fold_is_not_shuffled_per_document(spark, stored):
    # Synthetic markup.
    banner = "".join(random.Random(0).choices("<>|#abcdef ", k=5000))
    texts = [*map(prose, range(20)), *(f"{banner} {n}" for n in range(1000))]
    df = documents(
        spark, [*enumerate(texts), *((n, prose(n, 8000)) for n in range(60))]
    )
    data_dir = stored(documents=df)
    shuffle_metrics = measure_shuffle_writes(
        spark, lambda: jobs.quality_verdicts(spark, data_dir).collect()
    )
    assert 0 < shuffle_metrics.size < 2 * sum(map(len, texts))


def test_fit_shuffles_a_bounded_number_of_rows_per_ngram(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    # Synthetic gibberish with more n-grams than a single task handles.
    text = "".join(random.Random(0).choices("abcdefghijkl", k=100_000))
    df, models = documents(spark, [(0, text)]), []
    shuffle_metrics = measure_shuffle_writes(
        spark, lambda: models.append(kneser_ney.fit_language_model(df))
    )
    assert 0 < shuffle_metrics.rows < 4.5 * len(set(ngrams(text, 5)))
    scored = perplexity.score_documents(df, *models, "doc_id").first()
    assert scored.perplexity == pytest.approx(
        ReferenceKneserNey([text], 5).perplexity(text), rel=1e-5
    )


def test_counts_match_brute_force(spark, stored):
    numbers = [str(n) for n in range(100)]
    boundary_cases = [
        numbers[:49],
        numbers[:50],
        numbers[:75] + numbers[:25],
        numbers[:74] + numbers[:25],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "a a a a",
        "a b",
        "c a b c",
        "<#$%&|*>~",
        prose(1),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "x")]
    rows += [(50, prose(2, 70_000)), (50, prose(3), None)]
    data_dir = stored(documents=with_conflicting_columns(documents(spark, rows)))
    actual = jobs.quality_verdicts(spark, data_dir).collect()
    expected = [(row[0], *reference_statistics(row[1])) for row in rows]
    assert canonicalize_rows(row[:7] for row in actual) == canonicalize_rows(expected)
    assert all(row.kept is False for row in actual if row.base_failed)
    assert all(row.kept is not None for row in actual)


def test_rejects_documents_above_and_below_per_language_perplexity_band(spark):
    rng = random.Random(0)
    xx_syllables = ["bo", "gu", "nex"]
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_letters, k=6)) for _ in range(80)
    )
    boilerplate = " ".join("".join(rng.choices("bcgjx-", k=6)) for _ in range(50))
    rows = [(n, prose(n, 300) + boilerplate, "en") for n in range(100)]
    rows += [(n, prose(n, 150, xx_syllables), "xx") for n in range(100, 200)]
    rows += [
        (200, gibberish, "en"),
        (201, boilerplate, "en"),
        (202, prose(1, 150), "xx"),
    ]
    rows += [(n, corrupt_text(prose(n), 2 * n), "en") for n in range(300, 330)]
    results = quality_rules.apply_quality_rules(documents(spark, rows)).collect()
    assert not any(row.base_failed for row in results)
    is_above_band = {
        row.doc_id: row.perplexity > row.band_high for row in results if not row.kept
    }
    assert is_above_band == {200: True, 201: False, 202: True} | dict.fromkeys(
        range(300, 330), True
    )


def random_letters(seed):
    # Synthetic gibberish.
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(string.ascii_letters, k=6)) for _ in range(80))


def near_copy(seed):
    rng = random.Random(seed)
    words = prose(9999, 100).split()
    for index in rng.sample(range(100), 3):
        words[index] = prose(rng.random(), 1).strip()
    return " ".join(words)


def test_heavy_duplication_does_not_widen_perplexity_band(spark):
    cases = []
    for size in (40, 600):
        for name, make_duplicate in {
            "near": near_copy,
            "junk": lambda _: random_letters(9999),
        }.items():
            texts = [(prose(n, 150), "good") for n in range(size - 4)]
            texts += [(random_letters(n), "bad") for n in range(4)]
            texts += [(make_duplicate(n), name) for n in range(size // 2)]
            cases += [(text, f"{name}-{size}", kind) for text, kind in texts]
    df = documents(spark, [(n, *case) for n, case in enumerate(cases)])
    kept_counts, bands = Counter(), {}
    results = sorted(quality_rules.apply_quality_rules(df).collect())
    for (_, lang, kind), row in zip(cases, results, strict=True):
        assert not row.base_failed
        kept_counts[kind] += row.kept
        bands[lang] = row.band_low, row.band_high
    assert kept_counts["bad"] == kept_counts["junk"] == 0
    assert kept_counts["good"] == sum(kind == "good" for *_, kind in cases)
    assert all(high < 3 * low for low, high in bands.values())


def test_symbol_heavy_language_is_scored_against_its_own_texts(spark):
    def add_markup(text):
        return "".join(
            f"<{word}> " if n % 5 else f"{word} " for n, word in enumerate(text.split())
        )

    texts = [
        add_markup(random_letters(n) if n < 3 else prose(n, 150)) for n in range(80)
    ]
    rows = [
        (n, text, lang)
        for lang in ("all", "nearly all")
        for n, text in enumerate(texts)
    ]
    rows += [(n, f"note {n}", "nearly all") for n in range(100, 110)]
    rows += [(n, prose(n), f"pair {n // 2}") for n in range(200, 216)]
    results = quality_rules.apply_quality_rules(documents(spark, rows)).collect()
    uniform_fallback_count = sum(
        row.perplexity == pytest.approx(256) for row in results
    )
    kept_counts = Counter(
        row.doc_id < 3 for row in results if row.kept and row.doc_id < 80
    )
    assert (uniform_fallback_count, kept_counts) == (0, {False: 2 * 77})


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.apply_quality_rules(documents(spark, [])).collect() == []
