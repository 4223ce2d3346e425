"""Readers that load raw CSV files as lines, string fields or typed DataFrames.

Input files can contain blank lines, repeated headers, and lines with too few or too many fields.
Blank lines and headers are dropped; all remaining lines produce exactly one row each.
"""

import csv
from collections import Counter
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from beatbook.functions.csv_fields import FIELD_PATTERN, get_field, split_fields
from beatbook.functions.once import evaluate_once
from beatbook.functions.text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    try_cast_text,
    is_blank,
)
from beatbook.operators.joins import join_with
from beatbook.operators.reshape import from_rows
from beatbook.sources import filesystem

Paths = str | Sequence[str]

FEW_FILES = 32
# Each header row is 16 bytes (two 64-bit hashes).
MAX_BROADCAST_HEADERS = 2_000_000

_INFERENCE_SAMPLE_LINES = 2000
_TYPE_WIDENING_ORDER = ("void", "bigint", "double", "string")
# A raw field that matches is guaranteed to be valid for the type. Others may also be valid.
_FAST_PATH_TYPE_PATTERNS = {
    "void": "",
    "bigint": "(?:-?[0-9]{1,18}+)?+",
    "double": r"(?:-?[0-9]++\.?[0-9]*+)?+",
    "string": FIELD_PATTERN,
}


def to_path_list(paths: Paths) -> list[str]:
    """Convert a single path or a sequence of paths to a list of strings."""
    is_sequence = isinstance(paths, Sequence) and not isinstance(paths, str)
    return [str(path) for path in paths] if is_sequence else [str(paths)]


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: list[str] | str
) -> DataFrame:
    """Read each line as ``line_text``, with its ``file_path`` and an ``in_first_block`` flag.

    Each path may be a file, a directory or a glob pattern.
    """
    return reader.text(paths, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path",
        "value AS line_text",
        "_metadata.file_block_start = 0 AS in_first_block",
    )


def drop_headers(raw_lines: DataFrame, file_count: int) -> DataFrame:
    """Drop blank lines and lines equal to their file's header from :func:`scan_lines` output.

    A single task reads each file's first block in order, so the header can be found without
    parsing. Paths and lines are hashed to keep the header aggregate narrow. It is broadcast when
    ``file_count``, an upper bound on the number of files, is small enough.
    """
    keyed = raw_lines.withColumn("file", F.xxhash64("file_path"))
    line_hash = F.xxhash64("line_text")
    headers = (
        keyed.filter("in_first_block")
        .groupBy("file")
        .agg(F.first(line_hash).alias("header"))
    )
    if file_count <= MAX_BROADCAST_HEADERS:
        joined = keyed.join(F.broadcast(headers), "file")
    else:
        joined = join_with(keyed, headers, ["file"], "salted")
    return _filter_data_lines(joined, line_hash == F.col("header"))


def read_data_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ``file_path`` and ``line_text`` for each line, skipping blank lines and headers.

    Headers are found on the executors, unless there are so few files that the driver is faster.
    """
    raw_lines = scan_lines(spark.read, to_path_list(paths))
    # The input file list can be large, so keep it in the JVM.
    files = raw_lines._jdf.inputFiles()
    if not 0 < len(files) <= FEW_FILES:
        return drop_headers(raw_lines, len(files))

    def normalize_path(path: Column) -> Column:
        return F.regexp_replace(path, "/+", "/")

    headers = [filesystem.first_line(spark, unquote(file)) for file in files]
    header_by_path = F.map_from_arrays(
        F.transform(F.lit(list(files)), normalize_path), F.lit(headers)
    )
    line = F.col("line_text")
    file_header = header_by_path[normalize_path(F.col("file_path"))]
    return _filter_data_lines(
        raw_lines, line.isin(set(headers)) & (line == file_header)
    )


def _filter_data_lines(lines: DataFrame, is_header: Column) -> DataFrame:
    return lines.filter(~is_header & ~is_blank("line_text")).select(
        "file_path", "line_text"
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into a new ``fields`` array column."""
    return lines.withColumn("fields", evaluate_once(split_fields()))


def parse_lines(
    lines: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``line_text`` by position into typed columns, placed after the ``keep`` columns.

    Missing, empty and uncastable fields become null. Extra fields are dropped, and strings are not
    trimmed.
    """
    typed_columns = [
        try_cast_text(get_field("fields", position), data_type).alias(name)
        for position, (name, data_type) in enumerate(columns.items())
    ]
    return with_fields(lines).select(*keep, *typed_columns)


def read_header_names(spark: SparkSession, paths: Paths) -> list[str]:
    """Read the raw column names from the header of the first file under the first path."""
    files = spark.read.load(
        to_path_list(paths)[0], "binaryFile", recursiveFileLookup=True
    )
    first_file = files.select("_metadata.file_path").orderBy("file_path").first()
    if not first_file:
        raise FileNotFoundError(f"No file in {paths} has a header")
    return next(
        csv.reader([filesystem.first_line(spark, unquote(first_file.file_path))])
    ) or [""]


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add a position suffix to empty and duplicate (case-insensitive) column names."""
    name_counts = Counter(name.lower() for name in names)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name}_c{position}"
        for position, name in enumerate(names)
    ]


def infer_types(lines: DataFrame, width: int) -> list[str]:
    """Infer the narrowest type that fits all values for each of the first ``width`` fields.

    Only unpadded integers are inferred as ``bigint``. Fields with no values default to ``string``.

    Initial types are inferred from a sample of the first lines. A single regex then filters out
    lines that match those types, so only the few that might widen a type need to be split.
    """
    texts = lines.select("line_text")
    sample = from_rows(
        lines.sparkSession, texts.take(_INFERENCE_SAMPLE_LINES), "line_text string"
    )
    sample_types = _widen_types(["void"] * width, sample)
    line_pattern = (
        "^"
        + ",".join(_FAST_PATH_TYPE_PATTERNS[data_type] for data_type in sample_types)
        + r"(?:,|\z)"
    )
    types = _widen_types(
        sample_types, texts.filter(~F.col("line_text").rlike(line_pattern))
    )
    return ["string" if data_type == "void" else data_type for data_type in types]


def _widen_types(types: Sequence[str], lines: DataFrame) -> list[str]:
    rank = _TYPE_WIDENING_ORDER.index
    value = F.col("value")
    narrowest_rank = (
        F.when(~value.rlike(NUMBER_PATTERN), rank("string"))
        .when(
            value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull(),
            rank("bigint"),
        )
        .otherwise(rank("double"))
    )
    required_ranks = dict(
        lines.select(F.posexplode(split_fields()).alias("position", "value"))
        .filter((F.col("position") < len(types)) & (value != ""))
        .groupBy("position")
        .agg(F.max(narrowest_rank))
        .collect()
    )
    return [
        _TYPE_WIDENING_ORDER[max(rank(data_type), required_ranks.get(position, 0))]
        for position, data_type in enumerate(types)
    ]


def parse_with_inferred_schema(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse lines using the given column names, inferring types with an extra scan."""
    return parse_lines(
        lines,
        dict(zip(_deduplicate_column_names(names), infer_types(lines, len(names)))),
    )


def read_csv(
    spark: SparkSession, paths: Paths, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files into one DataFrame, matching columns by position rather than header name.

    If ``columns`` is omitted, names come from the first header and an extra scan infers the types.
    """
    lines = read_data_lines(spark, paths)
    if columns is None:
        return parse_with_inferred_schema(lines, read_header_names(spark, paths))
    return parse_lines(lines, columns)
