"""Store a tokenized corpus in ORC files, sorted by document id.

``tokens/`` holds one file per id range, with one row per document. ORC run-length encodes the
integers and splits each file into stripes that tasks read in parallel. A row index and a Bloom
filter on ``doc_id`` let readers skip irrelevant files, stripes and row groups.

Each row stores its token offset within its shard. ``manifest/``, which is written last, records
each shard's start offset in the global token stream.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatbook.llm.batches import (
    list_array,
    list_offsets,
    split_text_batches,
    flatten_text_bytes,
)
from beatbook.llm.columns import doc_id, text_or_empty
from beatbook.llm.word_ids import select_encoder
from beatbook.operators.joins import join_with
from beatbook.sources import filesystem

END_ID = 1
STRIPE_BYTES = 16 * 2**20
INDEX_STRIDE = 1000

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
# Larger batches have a higher share of duplicate words, which need encoding only once.
_TEXT_BATCH_BYTES = 24 * 2**20
_BLOOM_FILTER_FPP = 0.01
# Rows between ORC stripe size checks. The default is tuned for much narrower rows.
_ROWS_BETWEEN_CHECKS = 256


def write_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    output_path: str,
    end_id: int = END_ID,
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each ``text``, append the EOS token ``end_id``, and write a token store.

    ``output_path`` must not exist. If ``shards`` is omitted, the session's shuffle settings
    determine the shard count.

    A null or empty text produces only the EOS token. Null document ids sort first, rows with the
    same id are ordered by text hash, and duplicate rows are preserved. Each text is stored as one
    row regardless of length. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, output_path):
        raise FileExistsError(output_path)
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = select_encoder(tokenizer)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos_bytes = np.int32(end_id).tobytes()
        tokens_written = 0
        for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
            ids_with_eos = pc.binary_join_element_wise(
                encode(tokenizer_bc.value, batch["text"]), eos_bytes, b""
            )
            data, offsets = flatten_text_bytes(ids_with_eos)
            offsets //= len(eos_bytes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": list_array(data.view(np.int32), offsets),
                }
            )
            tokens_written += offsets[-1]

    # The input partition id is the last sort key, so even identical rows can span shards.
    sort_keys = ["doc_id", "text_hash", "shard"]
    (
        documents.select(doc_id(), text_or_empty())
        .withColumns({"text_hash": F.xxhash64("text"), "shard": F.spark_partition_id()})
        .repartitionByRange(*([shards] if shards else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
        .mapInArrow(encode_shard, _TOKENS_SCHEMA)
        .write.options(**_orc_options(stripe_bytes))
        .orc(filesystem.join(output_path, "tokens"))
    )
    _build_manifest(_read_token_rows(spark, output_path)).write.orc(
        filesystem.join(output_path, "manifest")
    )


def read_manifest(spark: SparkSession, store_path: str) -> DataFrame:
    """Read each ``shard``'s document id range, document and token counts, and ``start`` offset."""
    return spark.read.orc(filesystem.join_glob_escaped(store_path, "manifest"))


def read_tokens(spark: SparkSession, store_path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. A partially written store has no
    manifest and cannot be read.
    """
    shard_starts = read_manifest(spark, store_path).select("shard", "start")
    return join_with(
        _read_token_rows(spark, store_path), shard_starts, ["shard"], "broadcast"
    ).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of an array of ids, serialized as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(values[start:end])
            for start, end in pairwise(list_offsets(id_lists))
        ]
        return pa.array(checksums, pa.int64())

    return checksum(ids)


def _orc_options(stripe_bytes: int) -> dict:
    return {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": _ROWS_BETWEEN_CHECKS,
        "orc.create.index": True,
        "orc.row.index.stride": INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": _BLOOM_FILTER_FPP,
    }


def _read_token_rows(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(
        filesystem.join_glob_escaped(store_path, "tokens")
    )


def _build_manifest(token_rows: DataFrame) -> DataFrame:
    """Aggregate per-shard statistics. The unpartitioned window processes only one row per shard."""
    return (
        token_rows.groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .withColumn(
            "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        )
    )
