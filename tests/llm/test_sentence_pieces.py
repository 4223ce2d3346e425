import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from beatbook.llm import jobs, merge_dropout
from beatbook.llm.sentence_pieces import decode_ids, encode_documents
from beatbook.llm.tables import PIECE_MODEL, tokenizer_path
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    canonicalize_rows,
    prose,
    with_conflicting_columns,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def encode(model_file):
    vocabulary = merge_dropout.Vocabulary.load(model_file)

    def encode_all(texts, dropout):
        ids, offsets = merge_dropout.encode(
            vocabulary, texts, np.arange(len(texts)), dropout
        )
        return [part.tolist() for part in np.split(ids, offsets[1:-1])]

    return encode_all


def varied_texts():
    rng = random.Random(0)
    parts = [*"  aeéß漢\n\r;)7", "the", "ing", "information"]
    parts += ["<s>", "<0x41>", "\U0010fffd", "Привет"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    long_words = ["a" * 64, "a" * 131, " " * 150, "=" * 99, "understanding" * 12]
    return [*texts, *long_words, *EDGE_CASE_TEXTS[1:], prose(0)]


def reference_bpe_dropout(processor, text, key, dropout):
    """Encode text by repeatedly applying the highest-scoring merge that has not been dropped."""
    symbols = list(
        text and WORD_BOUNDARY_MARKER + text.replace(" ", WORD_BOUNDARY_MARKER)
    )
    dropped = set()
    while True:
        candidates, offset = [], 0
        for n, (left, right) in enumerate(zip(symbols, symbols[1:])):
            piece_id = processor.piece_to_id(left + right)
            if (
                processor.get_score(piece_id) < 0
                and (offset, left, right) not in dropped
            ):
                candidates.append(
                    (-processor.get_score(piece_id), offset, left, right, n, piece_id)
                )
            offset += len(left)
        if not candidates:
            break
        _, offset, left, right, n, piece_id = min(candidates)
        merge = np.array([[key], [offset], [processor.piece_to_id(left)], [piece_id]])
        if merge_dropout.is_merge_dropped(*merge, dropout)[0]:
            dropped.add((offset, left, right))
        else:
            symbols[n : n + 2] = [left + right]
    symbol_pieces = (
        [s] if processor[s] else [f"<0x{byte:02X}>" for byte in s.encode()]
        for s in symbols
    )
    return [processor[piece] for pieces in symbol_pieces for piece in pieces]


def test_ids_match_sentencepiece_without_dropout(encode, library):
    texts = [*varied_texts(), prose(1, 100_000), "ab" * 20_000]
    assert encode(texts, 0) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_reference_and_decodes_losslessly(encode, library, dropout):
    texts = varied_texts()
    actual = encode(texts, dropout)
    assert actual == [
        reference_bpe_dropout(library, text, key, dropout)
        for key, text in enumerate(texts)
    ]
    assert [library.decode(ids) for ids in actual] == texts


def test_merges_are_dropped_at_configured_rate(encode):
    (ids,) = encode([" ".join(["a"] * 20_000)], 0.1)
    assert len(ids) == pytest.approx(22_000, abs=200)


def test_encoded_documents_round_trip(spark, stored, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{WORD_BOUNDARY_MARKER}a {WORD_BOUNDARY_MARKER} b{WORD_BOUNDARY_MARKER}",
        prose(0, 100_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    folder = stored(documents=with_conflicting_columns(documents(spark, rows)))
    encoded_df = jobs.piece_encodings(spark, folder)
    actual = encoded_df.withColumn("text", decode_ids("ids", model_file)).collect()
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in actual)
    expected = [(doc_id, text or "") for doc_id, text in rows]
    assert canonicalize_rows(
        (row.doc_id, row.text) for row in actual
    ) == canonicalize_rows(expected)


def test_decode_ids_handles_edge_cases(spark, library, model_file):
    id_lists = [None, [], [1, *library.encode("Hi"), None, 2], [library["<0xC3>"]]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    actual = df.select(decode_ids("ids", model_file)).collect()
    assert [text for (text,) in actual] == ["", "", "Hi", "\N{REPLACEMENT CHARACTER}"]


def test_segmentations_vary_by_seed_and_document_but_not_by_partition(
    spark, model_file
):
    def get_segmentations(num_partitions, seed):
        df = documents(spark, [(n, prose(0)) for n in range(6)], num_partitions)
        encoded_rows = encode_documents(df, model_file, seed=seed).collect()
        return [tuple(row.ids) for row in sorted(encoded_rows)]

    baseline = get_segmentations(1, seed=0)
    assert baseline == get_segmentations(4, seed=0)
    assert len({*baseline, *get_segmentations(1, seed=1)}) == 12


def test_vary_repeats_works_across_batches_without_shuffle(
    spark, configure, model_file
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    df = spark.range(10, numPartitions=1).select(
        F.expr("id div 5 AS doc_id"), F.lit(prose(0)).alias("text")
    )
    varied_df = encode_documents(df, model_file, vary_repeats=True)
    assert "Exchange" not in get_physical_plan(varied_df)
    actual = varied_df.collect()
    baseline = encode_documents(df, model_file).collect()
    assert len({tuple(row.ids) for row in actual}) == 10 and all(
        row.lossless for row in actual
    )
    assert baseline == [actual[0]] * 5 + [actual[5]] * 5
