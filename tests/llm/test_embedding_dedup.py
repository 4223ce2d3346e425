import math

import numpy as np
import pyarrow as pa
import pytest

from beatbook.llm import jobs
from beatbook.llm.embedding_dedup import VECTORS_PER_PASS, group_similar_vectors
from beatbook.llm.quantiser import Quantiser, l2_normalise
from tests.llm.brute_force import label_connected_components
from tests.llm.corpora import canonicalize_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(vectors, cosines, rng):
    directions = rng.normal(size=vectors.shape)
    directions = l2_normalise(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * directions


def make_embeddings_df(spark, vectors, labels):
    columns = {
        "vec_id": range(len(labels)),
        "embedding": list(vectors),
        "label": labels,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def brute_force_adjacency(vectors, labels):
    unit_vectors = l2_normalise(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return adjacency & ~np.eye(len(labels), dtype=bool)


def test_high_recall_just_above_threshold_with_no_false_positives(spark, stored):
    rng = np.random.default_rng(0)
    originals = l2_normalise(rng.normal(size=(2000, 64)))
    near_duplicates = rotate_vectors(
        originals, rng.uniform(0.925, 0.94, 2000), rng
    ) * rng.uniform(0.1, 9, (2000, 1))
    vectors = np.vstack([originals, near_duplicates]).astype(np.float32)
    labels = np.arange(4000) % 2
    data_dir = stored(embeddings=make_embeddings_df(spark, vectors, labels))
    rows = sorted(jobs.similar_embeddings(spark, data_dir).collect())
    actual = np.array([row.n_links for row in rows])
    expected = brute_force_adjacency(vectors, labels).sum(1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum() > 2000
    assert all(row.kept == (row.vec_id < 2000 or row.n_links == 0) for row in rows)


@pytest.mark.parametrize("pass_vectors", [VECTORS_PER_PASS, 1])
def test_skewed_inverted_list_counts_each_link_once(
    spark, as_on_a_cluster, pass_vectors
):
    rng = np.random.default_rng(1)
    background = l2_normalise(rng.normal(size=(300, 20)))
    cluster = rotate_vectors(
        np.tile(background[0], (300, 1)), rng.uniform(0.95, 0.995, 300), rng
    )
    vectors = np.vstack([background, cluster, cluster[:40], cluster[:10]])
    labels = np.zeros(len(vectors), int)
    df = make_embeddings_df(spark, vectors, labels)
    result_df = group_similar_vectors(
        df, recall=1, slice_vectors=16, pass_vectors=pass_vectors
    )
    rows = sorted(result_df.collect())
    adjacency = brute_force_adjacency(vectors, labels)
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == label_connected_components(adjacency)


def test_large_cluster_is_assigned_to_one_inverted_list():
    rng = np.random.default_rng(3)
    vectors = l2_normalise(rng.normal(size=(6000, 64)))
    vectors[::3] = rotate_vectors(
        np.tile(vectors[0], (2000, 1)), np.full(2000, 0.99), rng
    )
    quantiser = Quantiser.fit(vectors, lists=90, threshold=0.93, recall=0.99)
    assigned_lists = quantiser.encode(vectors[::3])[0][:, 0]
    assert len(set(assigned_lists)) == 1 and quantiser.probes < 20
    assert quantiser.centre_cosines(vectors[::3], assigned_lists).min() > 0.985


def test_unseen_high_dimensional_vectors_probe_enough_lists():
    rng = np.random.default_rng(4)
    sample, unseen = np.split(l2_normalise(rng.normal(size=(3024, 768))), [1024])
    quantiser = Quantiser.fit(sample, lists=256, threshold=0.93, recall=0.998)
    assigned_lists = quantiser.encode(unseen)[0][:, :1]
    probed_lists = quantiser.encode(
        rotate_vectors(unseen, np.full(len(unseen), 0.93), rng)
    )[0]
    recall = (probed_lists == assigned_lists).any(axis=1).mean()
    probes = quantiser.probes
    assert recall >= 0.99 and probes < 64


def test_handles_edge_case_vectors_and_transitive_links(spark):
    def from_polar(degrees, norm=1.0):
        return [
            norm * math.cos(math.radians(degrees)),
            norm * math.sin(math.radians(degrees)),
        ]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, from_polar(0), None),
        (21, from_polar(0), None),
        (22, from_polar(0), 2),
        (23, [*from_polar(0), 0.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (32, from_polar(0, 1e300), 1),
        (31, from_polar(20, 1e-300), 1),
        (30, from_polar(40), 1),
        (30, from_polar(40), 1),
    ]
    rows += [
        (None, from_polar(180), 1),
        (40, from_polar(181), 1),
        (None, from_polar(90), 1),
    ]
    linked = [
        (32, 1, 30, False),
        (31, 3, 30, False),
        (30, 2, 30, True),
        (30, 2, 30, True),
    ]
    linked += [(None, 1, 40, False), (40, 1, 40, True), (None, 0, None, False)]
    result_df = group_similar_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert canonicalize_rows(result_df.collect()) == canonicalize_rows(
        singletons + linked
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_approximate_distances_are_within_quantisation_error():
    vectors = l2_normalise(np.random.default_rng(2).normal(size=(3000, 30)))
    quantiser = Quantiser.fit(vectors, lists=12, threshold=0.93, recall=0.99)
    list_ids, codes, errors = quantiser.encode(vectors)
    in_list = list_ids[:, 0] == 5
    approximate = np.sqrt(quantiser.distances(vectors[:100], 5, codes[in_list]))
    exact = np.linalg.norm(vectors[in_list, None] - vectors[:100], axis=2)
    assert (abs(approximate - exact) <= errors[in_list, None] + 1e-4).all()
    assert codes.shape == (3000, 4) and errors.mean() < 0.6 and quantiser.probes < 12
