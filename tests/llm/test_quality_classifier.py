import zlib

import numpy as np
import pyarrow as pa
import pytest

from beatbook.llm import byte_network, jobs
from beatbook.llm.quality_classifier import fit_classifier, quality_score
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    corrupt_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def random_network():
    rng = np.random.default_rng(0)
    template = byte_network.ByteNetwork.untrained(rng)
    return template._make(rng.normal(0, 0.2, weights.shape) for weights in template)


def test_gradients_match_finite_differences():
    network = random_network()
    texts = pa.array(["a cat", "dogs!!"])
    labels = np.array([1.0, 0.0])

    def compute_loss():
        return -np.log(abs(1 - labels - network.probabilities(texts))).mean()

    gradients = network.gradients(
        byte_network.split_into_chunks(texts)[0][:, None], labels
    )
    for weights, gradient in zip(network, gradients):
        for index in np.argsort(-abs(gradient), axis=None)[:3]:
            base_loss = compute_loss()
            weights.flat[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], rel=1e-3
            )


@pytest.mark.parametrize("length", [4, 95, 96, 97, 189, 190, 1000])
def test_chunks_cover_every_filter_window(length):
    text = (
        np.random.default_rng(length)
        .integers(255, size=length, dtype=np.uint8)
        .tobytes()
    )
    chunks = [
        chunk.tobytes() for chunk in byte_network.split_into_chunks(pa.array([text]))[0]
    ]
    for start in range(length):
        assert any(
            text[start : start + byte_network.FILTER_BYTES] in chunk for chunk in chunks
        )


def test_score_depends_on_end_of_long_text_but_not_on_rest_of_batch():
    network = random_network()
    long_text = prose(0, 50_000)
    batch_scores = network.probabilities(
        pa.array(["", "hi", long_text, long_text + "$$$$"])
    )
    assert batch_scores[2] != batch_scores[3]
    assert network.probabilities(pa.array(["hi"]))[0] == pytest.approx(
        batch_scores[1], rel=1e-12
    )


def test_held_out_documents_are_classified_correctly_despite_flipped_labels(
    spark, stored
):
    is_good = {n: n % 4 > 0 for n in range(600)}
    rows = [
        (n, prose(n) if good else corrupt_text(prose(n), n // 4))
        for n, good in is_good.items()
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 1000), (None, prose(1), None, None), rows[2]]
    labels = [(n, int(good != is_held_out(n))) for n, good in is_good.items()]
    labels += [(None, 1), (1000, None), (1001, 7), (5000, 0), labels[1]]
    data_dir = stored(
        documents=with_conflicting_columns(documents(spark, rows)),
        labels=spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    actual = jobs.quality_scores(spark, data_dir).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out is is_held_out(row.doc_id)
    held_out_rows = [row for row in actual if row.held_out and row.doc_id in is_good]
    assert (
        np.mean([row.predicted == is_good[row.doc_id] for row in held_out_rows]) >= 0.97
    )
    scores = {row.doc_id: row.score for row in actual}
    assert scores[None] == scores[1] and scores[1000] == scores[1001]


def test_learns_to_detect_short_defect_in_long_texts(spark):
    # Synthetic spam appended to each negative example, making up about 2% of its length.
    spam = "$$$ WIN!!! " * 7
    clean_texts = [prose(n, 600) for n in range(60)]
    rows = list(
        enumerate(text + suffix for text in clean_texts[:40] for suffix in (spam, ""))
    )
    labels_df = spark.createDataFrame([(n, n % 2) for n, _ in rows], LABELS_SCHEMA)
    network = fit_classifier(documents(spark, rows), labels_df)
    clean_scores, spam_scores = (
        network.probabilities(pa.array([text + suffix for text in clean_texts[40:]]))
        for suffix in ("", spam)
    )
    margin = clean_scores.min() - spam_scores.max()
    assert margin > 0


def test_training_is_independent_of_partitioning(spark):
    rows = [(n, prose(n) if n % 2 else corrupt_text(prose(n), n)) for n in range(60)]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    first, second = (
        fit_classifier(
            documents(spark, rows, num_partitions), labels_df, max_examples=30, steps=5
        )
        for num_partitions in (1, 5)
    )
    assert all(map(np.array_equal, first, second))


def test_scores_default_to_one_half_without_labels(spark):
    df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    score = quality_score(fit_classifier(df, spark.createDataFrame([], LABELS_SCHEMA)))
    assert set(df.select(score).collect()) == {(0.5,)}
