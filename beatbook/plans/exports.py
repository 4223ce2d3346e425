"""Sorted, partitioned and deduplicated exports of the incident shards for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.functions.dates import parse_date, extract_year
from beatbook.operators.aggregates import count_as, latest_per_key
from beatbook.operators.numbering import number_rows
from beatbook.operators.repeated_keys import split_by_key_uniqueness
from beatbook.sources import filesystem, scratch
from beatbook.sources.tables import Source, read_incidents

_UNIFIED_COLUMNS = {**schemas.INCIDENTS, "shard": "string", "year": "int"}


def incidents_sorted_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write all incidents with row numbers, globally sorted by area and then newest first.

    Each Parquet file contains all columns for a contiguous range of ``row_no``.
    """
    incidents = read_incidents(spark, source).withColumn("occ_day", parse_date())
    sort_order = [F.asc("area"), F.desc("occ_day"), F.desc("time_occ"), F.asc("dr_no")]
    materialized = scratch.materialize(number_rows(incidents, sort_order), target)
    return materialized.select("row_no", "area", "occ_day", "time_occ", "dr_no")


def read_unified(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`unify_shards_by_year`. Filtering on ``year`` prunes partitions."""
    return spark.read.schema(schemas.to_ddl(_UNIFIED_COLUMNS)).parquet(
        filesystem.join_glob_escaped(path)
    )


def unify_shards_by_year(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    replace: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Write both shards as one Parquet table partitioned by year, and return summary counts.

    Raises ``FileExistsError`` if the target exists, unless ``replace`` is set. The table is staged
    next to the target and then renamed, so Parquet readers only see a single complete table. The
    previous table is kept next to it under a hidden name.

    Shards are roughly chronological, so rows are written without a shuffle. Late and misdated
    reports then produce small files, which ``compact`` avoids at the cost of a full shuffle.
    """
    target = scratch.resolve_output_path(spark, target)
    if filesystem.exists(spark, target) and not replace:
        raise FileExistsError(target)
    incidents = read_incidents(spark, source, with_shard=True).withColumn(
        "year", extract_year()
    )
    if compact:
        incidents = incidents.hint("rebalance", "year")
    with filesystem.replacing(spark, target) as staging_dir:
        incidents.write.partitionBy("year").parquet(staging_dir)
    return (
        read_unified(spark, target)
        .groupBy("year", "shard")
        .agg(
            count_as("row_count"),
            F.count_distinct("dr_no").alias("record_count"),
            F.min("dr_no").alias("min_dr_no"),
            F.max("dr_no").alias("max_dr_no"),
        )
    )


def dedup_incident_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate incidents by record number and write the most recently reported row in full.

    Ties go to the newer shard. Most records have a single row, which is written without a shuffle.
    """
    incidents = read_incidents(spark, source, with_shard=True).withColumns(
        {
            "report_day": parse_date("date_rptd"),
            "is_newer_shard": F.col("shard") == "new",
        }
    )
    unique_rows, duplicate_rows = split_by_key_uniqueness(incidents, ["dr_no"])
    latest = latest_per_key(
        duplicate_rows, ["dr_no"], ["report_day", "is_newer_shard"], count_as("copies")
    )
    deduplicated = unique_rows.withColumn("copies", F.lit(1).cast("long")).unionByName(
        latest
    )
    materialized = scratch.materialize(deduplicated.drop("is_newer_shard"), target)
    return materialized.select("dr_no", "shard", "report_day", "status_cd", "copies")
