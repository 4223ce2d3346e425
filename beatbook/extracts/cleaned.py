"""Extracts that pair raw and cleaned values, with one row per incident or geocode row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.codes import descent_label, method_codes
from beatbook.functions.dates import parse_date, get_day_part, extract_hour
from beatbook.functions.text import extract_first_integer
from beatbook.plans.months import year_and_month
from beatbook.sources.tables import Source, read_incidents, read_table


def years_and_months(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the year and month from each incident's occurrence date."""
    return read_incidents(spark, source).select("dr_no", "date_occ", *year_and_month())


def report_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each incident's occurrence and report dates, and add the reporting delay in days."""
    return (
        read_incidents(spark, source)
        .select("dr_no", "date_occ", "date_rptd")
        .withColumns({name: parse_date(name) for name in ("date_occ", "date_rptd")})
        .withColumn("delay_days", F.datediff("date_rptd", "date_occ"))
    )


def hours(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the hour from each incident's HHMM time."""
    return read_incidents(spark, source).select(
        "dr_no", "time_occ", extract_hour().alias("hour_no")
    )


def day_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Map each incident's HHMM time to a day part."""
    incidents = read_incidents(spark, source)
    return incidents.select("dr_no", "time_occ", get_day_part().alias("day_part"))


def descent_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Map each victim's descent code to its label."""
    label = descent_label("vict_descent").alias("victim_descent")
    return read_incidents(spark, source).select("dr_no", "vict_descent", label)


def method_code_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Split each incident's method codes into a sorted, deduplicated array."""
    return read_incidents(spark, source).select(
        "dr_no", "mocodes", method_codes().alias("codes")
    )


def leading_method_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each incident's first listed method code, or null if it has none."""
    first_code = F.get(F.array_remove(F.split("mocodes", " "), ""), 0)
    return read_incidents(spark, source).select(
        "dr_no", "mocodes", first_code.alias("leading_code")
    )


def zip_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the numeric ZIP code from each geocode row's raw string."""
    return read_table(spark, source, "geocode").withColumn(
        "zip_code", extract_first_integer("zipcode")
    )
