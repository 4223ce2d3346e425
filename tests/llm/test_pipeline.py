from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatbook.llm.grouping import settle
from beatbook.llm.sentence_pieces import decode_ids
from beatbook.llm.tables import PIECE_MODEL, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    corrupt_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_pipeline_applies_every_stage(spark, stored):
    # The password is a dummy test value.
    texts = {n: prose(n) for n in range(200)} | {
        0: f"{prose(0, 300)}password=madeupmadeup end"
    }
    rows = [(n, text, "en", "a" if n < 50 else "b") for n, text in texts.items()]
    rows += [(n, corrupt_text(prose(n), n), "en", "a") for n in range(200, 300)]
    rows += [(300, texts[1], "en", "a"), (301, texts[2].replace("\n", " "), "en", "a")]
    labels_df = spark.createDataFrame(
        [(n, int(n < 200)) for n in range(300)], LABELS_SCHEMA
    )
    encoded_df = corpus_pipeline.run(
        spark, stored(documents=documents(spark, rows), labels=labels_df)
    )
    actual = encoded_df.withColumn(
        "text", decode_ids("ids", tokenizer_path(PIECE_MODEL))
    ).collect()

    texts[0] = f"{prose(0, 300)}[SECRET] end"
    assert {(row.doc_id, row.text) for row in actual} == set(texts.items())
    copy_counts = Counter(row.doc_id for row in actual)
    assert all(copy_counts[n] == 2 for n in range(50))
    assert sum(copy_counts[n] for n in range(50, 200)) == pytest.approx(199, abs=2)
    assert len({tuple(row.ids) for row in actual}) == len(actual)


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("quality_classifier", [12]),
        ("simhash_near_dedup", [9]),
        ("secret_scan", [12]),
        ("source_mixing", range(9, 19)),
        ("sentencepiece_encoding", [12]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, stored, name, rows_out):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(0)),
        (20, prose(0)),
        (20, prose(1, 60_000)),
    ]
    rows += [(None, prose(2), None, None), (21, prose(3), None, None)]
    df = with_conflicting_columns(documents(spark, rows))
    data_dir = stored(labels=spark.createDataFrame([], LABELS_SCHEMA))
    result_df = settle(stage(spark, df, data_dir))
    assert result_df.count() in rows_out
    if name != "sentencepiece_encoding":
        assert result_df.dtypes == df.dtypes
        assert set(result_df.collect()) <= set(df.collect())
    assert stage(spark, documents(spark, []), data_dir).collect() == []


def test_masking_updates_n_chars_only_for_changed_texts(spark):
    df = documents(spark, [(1, "é " + "a" * 30), (2, "clean")])
    masked_df = corpus_pipeline.mask_secrets(
        spark, df.withColumn("n_chars", F.lit(-1)), ""
    )
    assert [(row.text, row.n_chars) for row in sorted(masked_df.collect())] == [
        ("é [SECRET]", 10),
        ("clean", -1),
    ]
