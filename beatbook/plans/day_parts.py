"""Incident counts by time of day and day of week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.codes import STREET, is_gun
from beatbook.functions.csv_fields import extract_field
from beatbook.functions.dates import (
    ENGLISH_DAY_PARTS,
    GREEK_DAY_PARTS,
    parse_date,
    get_day_part,
    extract_hour,
    extract_year,
)
from beatbook.operators.aggregates import count_as, sum_of
from beatbook.operators.ranking import group_total
from beatbook.operators.reshape import with_non_null_columns
from beatbook.schemas import INCIDENT_FIELD_INDEX
from beatbook.sources.csv_files import Paths, read_data_lines
from beatbook.sources.line_archive import restore_delivery
from beatbook.sources.tables import Source, read_incidents, read_table


def day_part_counts(
    incidents: DataFrame, labels: Sequence[str] = GREEK_DAY_PARTS
) -> DataFrame:
    """Return ``crime_total`` per observed ``day_part``, including rows without a time."""
    return incidents.groupBy(get_day_part(labels=labels).alias("day_part")).agg(
        count_as("crime_total")
    )


def sort_by_crime_total(counts: DataFrame) -> DataFrame:
    """Sort day-part counts by ``crime_total`` descending, then by ``day_part``."""
    return counts.orderBy(F.desc("crime_total"), "day_part")


def parse_times_at_premise(lines: DataFrame, premise: str = STREET) -> DataFrame:
    """Parse ``time_occ`` from raw incident lines whose ``premis_desc`` equals ``premise``."""
    # Prefilter by substring to skip parsing most lines. Stop at the first quote, as CSV doubles it.
    may_match = F.col("line_text").contains(premise.split('"')[0])
    matches = extract_field("line_text", INCIDENT_FIELD_INDEX["premis_desc"]) == premise
    time_occ = extract_field("line_text", INCIDENT_FIELD_INDEX["time_occ"]).try_cast(
        "int"
    )
    return lines.filter(may_match & matches).select(time_occ.alias("time_occ"))


def street_incidents_by_day_part(
    spark: SparkSession,
    source: Source,
    premise: str = STREET,
    labels: Sequence[str] = GREEK_DAY_PARTS,
) -> DataFrame:
    """Count street incidents in the morning, afternoon, evening and night, largest count first."""
    incidents = read_incidents(spark, source).filter(F.col("premis_desc") == premise)
    return sort_by_crime_total(day_part_counts(incidents, labels))


def street_day_parts_in_files(
    spark: SparkSession,
    incident_files: Paths,
    premise: str = STREET,
    labels: Sequence[str] = GREEK_DAY_PARTS,
) -> DataFrame:
    """Count street incidents per day part from raw CSV lines, without applying a schema."""
    times = parse_times_at_premise(read_data_lines(spark, incident_files), premise)
    return sort_by_crime_total(day_part_counts(times, labels))


def street_incidents_by_day_part_raw(spark: SparkSession, source: Source) -> DataFrame:
    """Count street incidents per day part in the archived CSV delivery."""
    return street_day_parts_in_files(
        spark, restore_delivery(spark, source, "incident_lines")
    )


def day_part_by_premise(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate incidents by premise type and day part."""
    day_part = F.col("part")
    return (
        read_incidents(spark, source)
        .withColumn("part", get_day_part(labels=ENGLISH_DAY_PARTS))
        .groupBy("premis_desc")
        .agg(
            *(
                F.count_if(day_part == label).alias(label)
                for label in ENGLISH_DAY_PARTS
            ),
            F.count_if(day_part.isNull()).alias("no_time"),
            count_as("crime_total"),
        )
    )


def weekday_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Build a dense weekday-by-hour grid of incident counts per station, for shift planning.

    Weekdays run from 1 (Monday) to 7. ``share`` is null for a station without incidents.
    """
    join_keys = ["prec", "weekday_no", "hour_no"]
    counts = (
        with_non_null_columns(
            read_incidents(spark, source), weekday_no=F.weekday(parse_date()) + 1
        )
        .filter(F.col("time_occ").between(0, 2359))
        .groupBy(
            F.col("area").alias("prec"), "weekday_no", extract_hour().alias("hour_no")
        )
        .agg(count_as("crime_total"))
    )
    grid = (
        read_table(spark, source, "stations")
        .selectExpr("prec", "explode(sequence(1, 7)) AS weekday_no")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_no")
    )
    return (
        grid.join(counts, join_keys, "left")
        .fillna({"crime_total": 0})
        .withColumn(
            "share", F.try_divide("crime_total", group_total("crime_total", "prec"))
        )
    )


def incident_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Count incidents by year, area and day part, with subtotals and a grand total.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null key.
    Distinct records are counted with bitmaps (64 consecutive record numbers per word) to keep the
    shuffle small.
    """
    keys = ["year", "area", "day_part"]
    grouping_sets = [["word_no", *keys[:depth]] for depth in range(len(keys) + 1)]
    return (
        read_incidents(spark, source)
        .withColumns(
            {"year": extract_year(), "day_part": get_day_part(), "is_gun": is_gun()}
        )
        .selectExpr(
            "*",
            "shiftright(dr_no, 6) AS word_no",
            "shiftleft(1L, int(dr_no & 63)) AS bit",
        )
        .groupingSets(grouping_sets, "word_no", *keys)
        .agg(
            (len(keys) - F.bit_count(F.grouping_id())).alias("depth"),
            count_as("crime_total"),
            F.count_if("is_gun").alias("gun_total"),
            F.bit_count(F.bit_or("bit")).alias("record_count"),
        )
        .groupBy("depth", *keys)
        .agg(*map(sum_of, ["crime_total", "gun_total", "record_count"]))
    )
