"""Reads, filters and projections of the stored incident rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.codes import STREET, UNKNOWN_DESCENT
from beatbook.functions.dates import is_in_year
from beatbook.functions.points import is_null_island
from beatbook.operators.reshape import move_to_front
from beatbook.plans.descent import INCOME_YEAR
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents, read_table

PERSONAL_COLUMNS = ("vict_age", "vict_sex", "vict_descent", "address", "cross_street")

READABLE_NAMES = {
    "dr_no": "record_number",
    "rpt_dist_no": "reporting_district",
    "crm_cd": "offence_code",
    "crm_cd_desc": "offence",
    "mocodes": "method_codes",
    "premis_desc": "premise",
}


def older_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Read the older shard, which is not affected by updates."""
    return read_table(spark, source, "incidents_old")


def all_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Union both shards by column position, keeping duplicates, and tag each row with its shard."""
    return read_incidents(spark, source, with_shard=True)


def copy_incidents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write both shards as one flat Parquet table. The target must not exist."""
    return scratch.materialize(read_incidents(spark, source), target)


def street_incidents(
    spark: SparkSession, source: Source, premise: str = STREET
) -> DataFrame:
    """Filter to incidents with exactly the given premise description (street by default)."""
    return read_incidents(spark, source).filter(F.col("premis_desc") == premise)


def incidents_of_year(
    spark: SparkSession, source: Source, year: int = INCOME_YEAR
) -> DataFrame:
    """Filter to incidents that occurred in the given year."""
    return read_incidents(spark, source).filter(is_in_year(year))


def incidents_with_descent(spark: SparkSession, source: Source) -> DataFrame:
    """Filter to incidents with a non-null victim descent code."""
    return read_incidents(spark, source).filter(F.col("vict_descent").isNotNull())


def incidents_with_known_descent(spark: SparkSession, source: Source) -> DataFrame:
    """Filter to incidents whose victim descent is neither null nor coded as unknown."""
    return read_incidents(spark, source).filter(
        F.col("vict_descent") != UNKNOWN_DESCENT
    )


def incidents_off_null_island(spark: SparkSession, source: Source) -> DataFrame:
    """Filter to incidents with a non-zero coordinate, since (0, 0) marks a missing location."""
    return read_incidents(spark, source).filter(~is_null_island())


def incidents_where(
    spark: SparkSession, source: Source, condition: str = "crm_cd_2 IS NOT NULL"
) -> DataFrame:
    """Filter incidents by a SQL predicate. The default selects those with a second offence."""
    return read_incidents(spark, source).filter(condition)


def times_and_premises(spark: SparkSession, source: Source) -> DataFrame:
    """Select each incident's occurrence date, time and premise description."""
    return read_incidents(spark, source).select(
        "dr_no", "date_occ", "time_occ", "premis_desc"
    )


def without_personal_details(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the victim demographic and address columns."""
    return read_incidents(spark, source).drop(*PERSONAL_COLUMNS)


def with_readable_names(spark: SparkSession, source: Source) -> DataFrame:
    """Rename the most cryptic columns for users unfamiliar with the source system."""
    return read_incidents(spark, source).withColumnsRenamed(READABLE_NAMES)


def with_area_first(spark: SparkSession, source: Source) -> DataFrame:
    """Move the area columns to the front for per-precinct reports."""
    return move_to_front(read_incidents(spark, source), "area", "area_name")
