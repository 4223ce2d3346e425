"""Read corpus tables and locate tokenizer files."""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources.tables import Source, read_parquet, resolve_table_paths

TABLES = ("documents", "embeddings", "labels")

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one of the :data:`TABLES` from Parquet, resolving columns by name."""
    parts = [read_parquet(spark, path) for path in resolve_table_paths(source, name)]
    return reduce(DataFrame.unionByName, parts)


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer's file, or set TOKENIZER_DIR to the folder of {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
