"""Extracts for each stage of CSV ingestion, from raw lines to typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.functions.csv_fields import split_stripped_fields
from beatbook.functions.points import POINT_COLUMNS
from beatbook.plans.station_distance import parse_areas_and_points, is_gun_line
from beatbook.sources.csv_files import parse_lines, read_csv, read_data_lines
from beatbook.sources.line_archive import (
    archive_files,
    filter_data_lines,
    top_level_entry_name,
    restore_delivery,
)
from beatbook.sources.tables import Source, read_table

_LINE_KEY = ("file_name", "line_no")


def _read_incident_records(spark: SparkSession, source: Source) -> DataFrame:
    return filter_data_lines(read_table(spark, source, "incident_lines"))


def rearchived_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Restore the incident files and reread them as numbered lines, for a round-trip check."""
    return archive_files(spark, restore_delivery(spark, source, "incident_lines"))


def record_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines of the incident files, excluding headers and blank lines."""
    folder = restore_delivery(spark, source, "incident_lines")
    file_name = top_level_entry_name(spark, folder).alias("file_name")
    return read_data_lines(spark, folder).select(file_name, "line_text")


def gun_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Filter to incident lines with a gun weapon code (three digits starting with 1)."""
    return _read_incident_records(spark, source).filter(is_gun_line())


def text_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each incident line into its 28 named columns as untrimmed strings."""
    string_schema = dict.fromkeys(schemas.INCIDENTS, "string")
    return parse_lines(
        _read_incident_records(spark, source), string_schema, keep=_LINE_KEY
    )


def trimmed_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Split each incident line into an array of trimmed fields."""
    fields = split_stripped_fields().alias("fields")
    return _read_incident_records(spark, source).select(*_LINE_KEY, fields)


def typed_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each incident line's fields to their schema types. Invalid values become null."""
    return parse_lines(
        _read_incident_records(spark, source), schemas.INCIDENTS, keep=_LINE_KEY
    )


def points_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Extract an area key and a point struct from each incident line by field position."""
    area_points = parse_areas_and_points(_read_incident_records(spark, source))
    return area_points.select("area", F.struct(*POINT_COLUMNS).alias("point"))


def delivered_geocode(spark: SparkSession, source: Source) -> DataFrame:
    """Read the geocoding files using header column names and a schema inferred from all rows."""
    return read_csv(spark, restore_delivery(spark, source, "geocode_lines"))
