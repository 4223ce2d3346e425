"""Line archives: raw files stored as tables of ``file_name``, ``line_no`` and ``line_text``."""

import re
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.concurrency import map_concurrently
from beatbook.functions.text import is_blank
from beatbook.operators.joins import join_with
from beatbook.operators.ranking import rank_within
from beatbook.sources import filesystem, scratch
from beatbook.sources.tables import Source, read_table

LINES_PER_PART = 200_000


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as ``header``.

    Scanning only ``line_no`` first gives a filter that skips nearly all of the ``line_text`` data.
    """
    min_line_nos = lines.groupBy("file_name").agg(F.min("line_no").alias("first"))
    candidates = lines.filter(
        F.col("line_no") <= min_line_nos.agg(F.max("first")).scalar()
    )
    return candidates.groupBy("file_name").agg(
        F.min_by("line_text", "line_no").alias("header")
    )


def with_header(lines: DataFrame) -> DataFrame:
    """Add a ``header`` column containing the header of each line's file."""
    return join_with(
        lines, scratch.materialize(get_file_headers(lines)), ["file_name"], "broadcast"
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop archived lines that are blank or equal to their file's header."""
    is_data = (F.col("line_text") != F.col("header")) & ~is_blank("line_text")
    return with_header(lines).filter(is_data).drop("header")


def restore_files(
    lines: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> list[str]:
    """Restore archived files to a new directory and return their sorted names.

    Each file becomes a directory of part files with the original name, so no single task has to
    write a whole file. As in Spark's CSV output, every part file starts with the header.
    """
    spark = lines.sparkSession
    lines_with_part = lines.withColumn(
        "part", F.expr(f"lpad(line_no div {lines_per_part}, 19, '0')")
    )
    parts = lines_with_part.select("file_name", "part").distinct()
    repeated_headers = (
        rank_within(parts, ["file_name"], ["part"])
        .filter("ranking > 1")
        .join(get_file_headers(lines), "file_name")
        .selectExpr("file_name", "part", "header AS line_text")
    )
    (
        lines_with_part.unionByName(repeated_headers, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(output_dir)
    )
    names = []
    for partition_dir in filesystem.list_names(spark, output_dir):
        name = unquote(partition_dir.removeprefix("file_name="))
        if "/" in name or name.startswith((".", "_")):
            raise ValueError(f"{name!r} can't be the name of a delivered file")
        filesystem.move(
            spark,
            filesystem.join(output_dir, partition_dir),
            filesystem.join(output_dir, name),
        )
        names.append(name)
    return sorted(names)


def restore_delivery(spark: SparkSession, source: Source, *archives: str) -> str:
    """Restore the given archives to a single scratch directory and return its path."""
    lines = reduce(
        DataFrame.union, [read_table(spark, source, name) for name in archives]
    )
    output_dir = scratch.resolve_output_path(spark)
    restore_files(lines, output_dir)
    return output_dir


def restore_archives(spark: SparkSession, source: Source, *archives: str) -> list[str]:
    """Restore each archive to its own scratch directory and return the paths."""
    return map_concurrently(spark, partial(restore_delivery, spark, source), archives)


def top_level_entry_name(
    spark: SparkSession, base_dir: str, path_col: str = "file_path"
) -> Column:
    """Extract the first path component below ``base_dir`` from a scanned file's path."""
    depth = len(re.split("/+", filesystem.qualify_path(spark, base_dir).rstrip("/")))
    encoded_name = F.regexp_extract(path_col, f"^(?:[^/]+/+){{{depth}}}([^/]+)", 1)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a line archive from a directory, numbering the lines within each file.

    This is the inverse of :func:`restore_files`: a directory of part files is treated as one file
    with a single header. Files are read in blocks, and only the per-block metadata is sorted.
    """
    block_keys = ["file_path", "file_block_start"]
    raw_lines = scratch.materialize(
        spark.read.text(
            filesystem.join_glob_escaped(input_dir), recursiveFileLookup=True
        ).select(
            *(f"_metadata.{name}" for name in block_keys),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy(*block_keys)
    has_repeated_header = (F.col("file_block_start") == 0) & (
        F.row_number().over(file_window) > 1
    )
    blocks = (
        raw_lines.groupBy(*block_keys)
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .withColumn("file_name", top_level_entry_name(spark, input_dir))
        .withColumn("first", F.col("first") + has_repeated_header.cast("int"))
        .withColumn("last_line_no", F.sum(F.expr("last - first + 1")).over(file_window))
    )
    return (
        join_with(raw_lines, scratch.materialize(blocks), block_keys, "broadcast")
        .filter("place >= first")
        .selectExpr(
            "file_name", "last_line_no - (last - place) AS line_no", "line_text"
        )
    )
