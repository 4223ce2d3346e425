import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from beatbook.llm import jobs, token_store, word_ids
from beatbook.llm.tables import WORD_TOKENIZER, tokenizer_path
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a token store as one ORC file with many small stripes and even doc IDs below 12,000."""
    folder = f"{tmp_path_factory.mktemp('tokens')}/store"
    df = documents(spark, [(2 * n, prose(n, 40)) for n in range(6000)])
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    token_store.write_tokens(df, tokenizer_file, folder, shards=1, stripe_bytes=2**16)
    return folder


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_encode_by_word_matches_full_text_encoding(tokenizer):
    assert word_ids.select_encoder(tokenizer) is word_ids.encode_by_word
    rng = random.Random(0)
    parts = [*"aZéßÀíİΣ漢7.,!'$ \t\n\x1c\x85\xa0\u2003\u0301\u200b\N{GRINNING FACE}"]
    parts += ["'s", "'LL", "the", "Word", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(5000)]
    for batch in (texts, [" "], ["one", " " * 300_000, "two"]):
        actual = word_ids.encode_by_word(tokenizer, pa.array(batch)).to_pylist()
        assert actual == [
            pack_token_ids(reference_token_ids(tokenizer, text)) for text in batch
        ]


def test_offsets_and_checksums_match_reference_tokenizer(
    spark, stored, tokenizer, as_on_a_cluster
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed) for seed in range(60)),
        prose(0, 60_000),
    ]
    rows = [(n * n - 50, text) for n, text in enumerate(texts)]
    rows = [(None, "no id"), *rows, rows[-1]]
    expected, offset = [], 0
    for doc_id, text in rows:
        ids = [*reference_token_ids(tokenizer, text), 1]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
        offset += len(ids)
    folder = stored(documents=with_conflicting_columns(documents(spark, rows[::-1])))
    assert (
        sorted(jobs.export_tokens(spark, folder).collect(), key=lambda r: r.start)
        == expected
    )


def test_whitespace_preserving_tokenizer_encodes_full_text(spark, tmp_path):
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\nand Ünicode"
    token_store.write_tokens(
        documents(spark, [(1, text)]), tokenizer_file, f"{tmp_path}/s", end_id=50256
    )
    *ids, eos_id = token_store.read_tokens(spark, f"{tmp_path}/s").first().ids
    assert (Tokenizer.from_file(tokenizer_file).decode(ids), eos_id) == (text, 50256)


def test_stripes_of_single_file_are_read_in_parallel(spark, store, configure):
    (orc_path,) = Path(store, "tokens").glob("*.orc")
    reader = orc.ORCFile(orc_path)
    assert (
        reader.nstripes > 4
        and reader.row_index_stride == 1000
        and reader.file_version == "0.12"
    )
    configure("spark.sql.files.maxPartitionBytes", "64k")
    partition_ids = (
        token_store.read_tokens(spark, store)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 6000 and len(set(partition_ids)) > 4
    assert token_store.read_manifest(spark, store).first()[1:4] == (0, 11_998, 6000)


def test_indexes_and_bloom_filters_enable_data_skipping(spark, store):
    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{store}/tokens").filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    assert count_scanned_rows(5001) == 0
    lookup_df = token_store.read_tokens(spark, store).filter("doc_id = 5000")
    assert "EqualTo(doc_id,5000)" in get_physical_plan(lookup_df)


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_args = (
        documents(spark, []),
        tokenizer_path(WORD_TOKENIZER),
        f"{tmp_path}/store",
    )
    token_store.write_tokens(*write_args)
    assert token_store.read_tokens(spark, f"{tmp_path}/store").collect() == []
    with pytest.raises(FileExistsError):
        token_store.write_tokens(*write_args)
