import random

import numpy as np
import pytest
import xxhash

from beatbook.llm import jobs, simhash
from beatbook.llm.hamming_trie import cluster_by_hamming_distance
from beatbook.operators import joins
from tests.comparison import get_physical_plan
from tests.llm.brute_force import label_connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    canonicalize_rows,
    prose,
    with_conflicting_columns,
)


def plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + size]), 42) for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(keys, budget):
    keys = np.array(keys, np.uint64)
    return np.bitwise_count(keys[:, None] ^ keys) <= budget


def clustered_keys(seed, count, bit_flips=7):
    rng = random.Random(seed)
    keys = [rng.getrandbits(64) for _ in range(count // 40 + 1)]
    while len(keys) < count:
        keys.append(
            rng.choice(keys) ^ sum({1 << rng.randrange(64) for _ in range(bit_flips)})
        )
        bit_flips = bit_flips % 7 + 1
    return sorted(set(keys))


@pytest.mark.parametrize("budget", [0, 1, 4, 6])
def test_trie_join_matches_all_pairs_comparison(budget):
    keys = clustered_keys(budget, 1500)
    roots = cluster_by_hamming_distance(
        np.array(keys, np.uint64), np.array([0, len(keys)]), budget
    )
    assert roots.tolist() == label_connected_components(
        within_hamming_distance(keys, budget)
    )


def test_tries_are_clustered_independently():
    keys = np.array([0, 1, 255, 0, 254], np.uint64)
    assert cluster_by_hamming_distance(keys, np.array([0, 3, 5]), 1).tolist() == [
        0,
        0,
        2,
        3,
        4,
    ]


def test_dense_cluster_avoids_pairwise_comparison():
    keys = np.arange(2**17, dtype=np.uint64)
    assert not cluster_by_hamming_distance(keys, np.array([0, len(keys)]), 8).any()


@pytest.mark.parametrize("keys", [10, 10**7, 10**9, 10**12])
def test_similar_fingerprints_share_at_least_one_trie_prefix(keys):
    masks = simhash._prefix_masks(keys, 4)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_groups_match_brute_force(spark, stored):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed) for seed in range(20)),
        prose(99, 60_000),
        prose(3).upper(),
    ]
    texts += [prose(50, 900) + prose(seed, 3 * seed) for seed in range(40)]
    df = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = sorted(jobs.similar_documents(spark, stored(documents=df)).collect())
    fingerprints = list(map(plain_fingerprint, texts))
    groups = label_connected_components(within_hamming_distance(fingerprints, 4))
    assert actual == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in range(len(texts))
    ]
    assert any(fingerprints[n] != fingerprints[group] for n, group in enumerate(groups))


def test_skewed_subtries_preserve_connected_components(spark, as_on_a_cluster):
    texts = [prose(0, 400) + prose(seed, seed % 25) for seed in range(300)]
    groups_df = simhash.group_near_duplicates(
        documents(spark, enumerate(texts)), slice_keys=16
    )
    expected = label_connected_components(
        within_hamming_distance(list(map(plain_fingerprint, texts)), 4)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == expected
    assert 1 < len(set(expected)) < 200


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [joins.REPLICATION_LIMIT_BYTES, 1])
def test_dedup_keeps_one_full_row_per_group(
    spark, as_on_a_cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "REPLICATION_LIMIT_BYTES", broadcast_bytes)
    a, b, c, d = map(prose, range(4))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (9, a),
        (5, b),
        (None, c),
        (None, c),
        (2, None),
        (1, " "),
    ]
    df = with_conflicting_columns(documents(spark, [*rows, (7, d, None, None)]))
    deduplicated = simhash.drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    deduplicated = deduplicated.collect()
    assert set(deduplicated) <= set(df.collect())
    expected = [(5, a), (5, b), (None, c), (1, " "), (7, d)]
    assert canonicalize_rows(row[:2] for row in deduplicated) == canonicalize_rows(
        expected
    )


def test_dedup_shuffles_only_duplicates_when_there_are_few(
    spark, stored, as_on_a_cluster
):
    folder = stored(documents=documents(spark, [(n, prose(n % 7)) for n in range(10)]))
    deduplicated_df = simhash.drop_near_duplicates(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    plan = get_physical_plan(deduplicated_df)
    assert "BroadcastHashJoin LeftAnti" in plan and plan.count("hashpartitioning") == 1
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(7))
