import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from beatbook.llm import jobs, mixing
from beatbook.llm.grouping import settle
from beatbook.llm.mixing import plan_mix
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)


def reference_targets(source_sizes):
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets, budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def make_sized_documents(spark, num_partitions=3):
    rng = random.Random(0)
    rows = [(n, rng.choice("aaabcd"), rng.randrange(200)) for n in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    return df.repartition(num_partitions)


def test_targets_are_capped_redistributed_and_met_within_tolerance(spark, stored):
    rng = random.Random(0)
    doc_counts = {"b": 200, "a": 3, "B": 30, "": 9, "null": 60, None: 40}
    doc_counts |= {"\uffff": 80, "\U00010000": 5}
    rows = [
        ("w " * rng.randrange(300), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    rows += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "void"),
        ("w " * 90_000, "b"),
    ]
    rows = [(n, text, None, source) for n, (text, source) in enumerate(rows)]
    rows += [rows[0], (None, "no id", None, "B")]
    mix_df = jobs.source_mix(
        spark, stored(documents=with_conflicting_columns(documents(spark, rows)))
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(mix_df)
    )

    source_sizes = Counter()
    sampled_tokens = Counter()
    rows_by_id = {row[0]: row for row in rows}
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    actual = mix_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        _, text, _, source = rows_by_id[row.doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert row.target == pytest.approx(float(targets[source]), rel=1e-12)
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[source] += row.taken
    assert all(
        abs(sampled_tokens[source] - target) <= 60 for source, target in targets.items()
    )


def test_blocks_are_allocated_by_highest_quotient_and_filled_exactly(
    spark, as_on_a_cluster
):
    weights = {"a": 5, "b": 2, "c": 2}
    layout = {"block_tokens": 32, "blocks_per_shard": 90}
    mix = plan_mix(
        make_sized_documents(spark), F.col("tokens"), weights, share=1.1, **layout
    )
    block_counts = Counter()
    expected_sources = []
    blocks = sorted(mix.blocks.select("block", "source").collect())
    for _ in blocks:
        expected_sources.append(
            max(
                weights,
                key=lambda source: Fraction(
                    weights[source], 2 * block_counts[source] + 1
                ),
            )
        )
        block_counts[expected_sources[-1]] += 1
    assert blocks == list(enumerate(expected_sources))
    quotas = Counter((block // 90, source) for block, source in blocks)
    assert {row[:2]: row.blocks for row in mix.quotas.collect()} == quotas
    assert [quotas[3, source] for source in weights] == [50, 20, 20]

    positions_by_block = defaultdict(list)
    token_counts = Counter()
    for piece in mix.pieces().collect():
        positions_by_block[piece.block] += range(
            piece.position, piece.position + piece.n_tokens
        )
        token_counts.update(
            (piece.doc_id, piece.first_token + n) for n in range(piece.n_tokens)
        )
    assert [sorted(positions_by_block[block]) for block, _ in blocks] == [
        list(range(32))
    ] * len(blocks)
    assert max(token_counts.values()) == 2
    sampled_tokens = (
        mix.documents.filter("taken > 0").select("document.doc_id", "taken").collect()
    )
    assert dict(sampled_tokens) == Counter(
        doc_id for doc_id, _ in token_counts.elements()
    )


def test_source_target_smaller_than_one_block_is_met(spark):
    rows = [(n, "large", 100_000) for n in range(40)]
    rows += [
        (40, "tiny", 30),
        (41, "tiny", 70),
        (42, "faint", 5000),
        (43, "unwanted", 10),
    ]
    df = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    mix = plan_mix(df, F.col("tokens"), {"large": 1, "tiny": 1, "faint": 1e-5})
    sampled_tokens = dict(
        mix.documents.groupBy("document.source").sum("taken").collect()
    )
    assert mix.block_tokens == 1024
    assert (
        sampled_tokens["tiny"],
        sampled_tokens["faint"],
        sampled_tokens["unwanted"],
    ) == (200, 60, 0)
    assert abs(sum(sampled_tokens.values()) - 1.5 * sum(row[2] for row in rows)) <= 512
    block_sizes = sorted(mix.pieces().groupBy("block").sum("n_tokens").collect())
    assert block_sizes == list(
        enumerate([1024] * (sampled_tokens["large"] // 1024) + [200, 60])
    )
    assert mix.whole_documents().filter("source = 'tiny'").count() == 4


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    def collect_mix(num_partitions, seed):
        configure("spark.sql.shuffle.partitions", num_partitions)
        mix = plan_mix(
            make_sized_documents(spark, num_partitions), F.col("tokens"), seed=seed
        )
        return sorted(
            mix.documents.select("document.doc_id", "size", "taken").collect()
        )

    baseline = collect_mix(2, seed=0)
    assert baseline == collect_mix(9, seed=0) != collect_mix(2, seed=1)
    assert (
        sum(row.taken not in (0, row.size, 2 * row.size) for row in baseline) <= 2 * 4
    )


@pytest.mark.parametrize("share", [0.002, 0.6, 1.5])
def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(
    spark, monkeypatch, share
):
    def collect_mix():
        mix = plan_mix(
            make_sized_documents(spark).union(make_sized_documents(spark)),
            F.col("tokens"),
            share=share,
        )
        return sorted(mix.documents.collect())

    broadcast_result = collect_mix()
    monkeypatch.setattr(mixing, "REPLICATION_LIMIT_BYTES", 1)
    assert collect_mix() == broadcast_result and any(
        row.taken for row in broadcast_result
    )


def test_most_documents_stay_in_their_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 16)
    df = settle(make_sized_documents(spark, 7)).withColumn(
        "home", F.spark_partition_id()
    )
    mixed_df = plan_mix(df, F.col("tokens")).whole_documents()
    rows = mixed_df.select("home", F.spark_partition_id()).collect()
    assert sum(
        old_partition == new_partition for old_partition, new_partition in rows
    ) > 0.9 * len(rows)


def test_whole_documents_preserves_input_columns(spark):
    df = with_conflicting_columns(documents(spark, [(1, "a b"), (2, "c"), (3, None)]))
    mixed_df = plan_mix(df, F.col("n_chars"), share=9).whole_documents()
    assert mixed_df.columns == df.columns
    assert sorted(mixed_df.collect()) == sorted(df.filter("doc_id < 3").collect() * 2)
