"""Builders for small test corpora. All words and texts here are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords ",
    "Ünï ÇÖDE\N{NO-BREAK SPACE}stays \N{GRINNING FACE} 漢字 İß \x00 \x1c\x85 end",
    "line\nline\n\n\n \n \nline\r\nLINE\nline",
]

_SYLLABLES = "ka lo mi ren tu sha vel or is an po qui ze dar fen wy".split()
# Output and intermediate column names used by the operators, plus names that need quoting.
_CONFLICTING_COLUMN_NAMES = (
    "key PLACE node row size taken target score kept fingerprint component_id language secrets "
    "secrets_block block changed document offset ids shard repeat length_before _salt _slices"
).split() + ["with.dot", "with space"]


def prose(seed: int, words: int = 80, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for word in random_words
    )


def corrupt_text(text: str, variant: int) -> str:
    """Corrupt a text in one of four ways, selected by `variant` modulo 4."""
    words = text.split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        "".join(f"{word} " * 20 for word in words[:6]),
    ][variant % 4]


def split_words(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in full_rows], pa.schema(COLUMNS)
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or could collide with an operator's own columns."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    )


def canonicalize_rows(rows: Iterable[tuple]) -> list[str]:
    """Convert rows to sorted strings for order-independent, null-safe comparison."""
    return sorted(repr(tuple(row)) for row in rows)
