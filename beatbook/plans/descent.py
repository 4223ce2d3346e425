"""Victim counts by descent, citywide and by ZIP code income."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.functions.codes import UNKNOWN_DESCENT, descent_label
from beatbook.functions.dates import is_in_year, extract_year
from beatbook.functions.points import POINT_COLUMNS
from beatbook.functions.text import amount
from beatbook.operators.aggregates import count_as, sum_of
from beatbook.operators.joins import check_join_method, join_with
from beatbook.operators.ranking import bottom_k, group_total, top_k
from beatbook.operators.reshape import with_non_null_columns
from beatbook.plans.zip_codes import CITY_PREFIX, is_in_city, point_zips, zip_incomes
from beatbook.sources import filesystem
from beatbook.sources.csv_files import Paths, parse_lines, read_csv, read_data_lines
from beatbook.sources.line_archive import restore_archives
from beatbook.sources.tables import Source, read_incidents, read_table

# Reference year of the income table.
INCOME_YEAR = 2015
ZIPS_PER_BAND = 3

_BAND_SELECTORS = {"low": bottom_k, "high": top_k}
_OLD_REPORT_FILES = "reports_old"


def _descent_code() -> Column:
    return F.col("vict_descent").alias("descent_code")


def select_income_band(
    income: DataFrame, band: str, k: int = ZIPS_PER_BAND, city: str = CITY_PREFIX
) -> DataFrame:
    """Return ``zip_code`` and ``amount`` for the city's ``k`` lowest or highest income rows.

    ``band`` is ``low`` or ``high``. A null amount sorts lowest. Rows are selected before any join,
    so a ZIP code without incidents still counts towards ``k``, and a duplicate can count twice.
    """
    amounts = income.filter(is_in_city(city)).select(
        "zip_code", amount("estimated_median_income").alias("amount")
    )
    return _BAND_SELECTORS[band](amounts, "amount", k, ties=["zip_code"])


def count_victims_by_band(
    incidents: DataFrame,
    geocode: DataFrame,
    income: DataFrame,
    bands: Sequence[str] = tuple(_BAND_SELECTORS),
    method: str = "default",
    year: int = INCOME_YEAR,
    k: int = ZIPS_PER_BAND,
    city: str = CITY_PREFIX,
    partitions: int | None = None,
) -> DataFrame:
    """Count a year's victims per ``band`` and ``descent_code``, largest count first in each band.

    Victims are pre-aggregated per point so that no point becomes a hot key in the join.
    """
    band_zips = reduce(
        DataFrame.union,
        [
            select_income_band(income, band, k, city).withColumn("band", F.lit(band))
            for band in bands
        ],
    )
    band_points = join_with(point_zips(geocode), band_zips, ["zip_code"], "broadcast")
    band_lookup = band_points.drop("zip_code", "amount")
    victims = (
        incidents.filter(F.col("vict_descent").isNotNull() & is_in_year(year))
        .groupBy(*POINT_COLUMNS, _descent_code())
        .agg(count_as("total_victims"))
    )
    return (
        join_with(victims, band_lookup, POINT_COLUMNS, method, partitions=partitions)
        .groupBy("band", "descent_code")
        .agg(
            descent_label("descent_code").alias("victim_descent"),
            sum_of("total_victims"),
        )
        .orderBy(F.desc("band"), F.desc("total_victims"), "descent_code")
    )


def _read_inputs(spark: SparkSession, source: Source) -> list[DataFrame]:
    return [
        read_table(spark, source, name)
        for name in ("incidents_old", "geocode", "income")
    ]


def descent_in_low_income(
    spark: SparkSession,
    source: Source,
    method: str = "default",
    year: int = INCOME_YEAR,
    k: int = ZIPS_PER_BAND,
    partitions: int | None = None,
) -> DataFrame:
    """Count a year's victims by descent in the lowest-income city ZIP codes, from the older shard.

    Returns one row per descent code, so the label for unmapped codes can appear more than once.
    """
    inputs = _read_inputs(spark, source)
    victims = count_victims_by_band(
        *inputs, ["low"], method, year, k, partitions=partitions
    )
    return victims.select("victim_descent", "total_victims")


def descent_in_high_income(
    spark: SparkSession,
    source: Source,
    method: str = "default",
    year: int = INCOME_YEAR,
    k: int = ZIPS_PER_BAND,
    partitions: int | None = None,
) -> DataFrame:
    """Count a year's victims by descent in the highest-income city ZIP codes, from the older shard."""
    inputs = _read_inputs(spark, source)
    victims = count_victims_by_band(
        *inputs, ["high"], method, year, k, partitions=partitions
    )
    return victims.select("victim_descent", "total_victims")


def descent_in_both_bands(
    spark: SparkSession,
    source: Source,
    method: str = "default",
    year: int = INCOME_YEAR,
    k: int = ZIPS_PER_BAND,
    partitions: int | None = None,
) -> DataFrame:
    """Count a year's victims by descent in the lowest- and highest-income ZIP codes, in one pass."""
    inputs = _read_inputs(spark, source)
    return count_victims_by_band(
        *inputs, method=method, year=year, k=k, partitions=partitions
    )


def descent_bands_in_files(
    spark: SparkSession,
    incident_files: Paths,
    geocode_files: Paths,
    income_files: Paths,
    method: str = "default",
    year: int = INCOME_YEAR,
    partitions: int | None = None,
) -> DataFrame:
    """Count a year's victims by descent in both income bands, in one pass over CSV files."""
    may_be_in_year = F.col("line_text").contains(str(abs(year)))
    lines = read_data_lines(spark, incident_files).filter(may_be_in_year)
    return count_victims_by_band(
        parse_lines(lines, schemas.INCIDENTS),
        read_csv(spark, geocode_files, schemas.GEOCODE),
        read_csv(spark, income_files, schemas.INCOME),
        method=method,
        year=year,
        partitions=partitions,
    )


def descent_by_income_band_csv(
    spark: SparkSession,
    source: Source,
    method: str = "default",
    partitions: int | None = None,
) -> DataFrame:
    """Count victims by descent in both income bands, from the archived delivery's older files."""
    check_join_method(method)
    incidents_dir, geocode_dir, income_dir = restore_archives(
        spark, source, "incident_lines", "geocode_lines", "income_lines"
    )
    old_files = [
        filesystem.join_glob_escaped(incidents_dir, name)
        for name in filesystem.list_names(spark, incidents_dir)
        if name.startswith(_OLD_REPORT_FILES)
    ]
    return descent_bands_in_files(
        spark, old_files, geocode_dir, income_dir, method, partitions=partitions
    )


def known_descent_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count victims of known descent per year, with each code's share of the yearly total."""
    return (
        read_incidents(spark, source)
        .filter(F.col("vict_descent") != UNKNOWN_DESCENT)
        .groupBy(extract_year().alias("year"), _descent_code())
        .agg(count_as("total_victims"))
        .select(
            "year",
            "descent_code",
            descent_label("descent_code").alias("victim_descent"),
            "total_victims",
            group_total("total_victims", "year").alias("year_total"),
        )
        .withColumn("share", F.expr("total_victims / year_total"))
    )


def income_quintiles(income: DataFrame, city: str = CITY_PREFIX) -> DataFrame:
    """Assign a ``quintile`` from 1 (lowest) to 5 to each city ``zip_code`` with a known income.

    The window sorts in a single partition, which is acceptable because there are few ZIP codes.
    """
    income_window = Window.orderBy("median_income", "zip_code")
    unbounded_window = income_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(income_window) - 1
    zip_count = F.count("*").over(unbounded_window)
    return (
        zip_incomes(income.filter(is_in_city(city)))
        .filter("median_income IS NOT NULL")
        .select(
            "zip_code",
            (F.floor(5 * position / zip_count) + 1).cast("int").alias("quintile"),
        )
    )


def descent_by_income_quintile(
    spark: SparkSession, source: Source, city: str = CITY_PREFIX
) -> DataFrame:
    """Count victims by descent for each year and income quintile of the city's ZIP codes."""
    point_quintiles = join_with(
        point_zips(read_table(spark, source, "geocode")),
        income_quintiles(read_table(spark, source, "income"), city),
        ["zip_code"],
        "broadcast",
    )
    share = F.col("total_victims") / group_total("total_victims", "year", "quintile")
    return (
        with_non_null_columns(read_incidents(spark, source), year=extract_year())
        .filter("vict_descent IS NOT NULL")
        .groupBy(*POINT_COLUMNS, "year", _descent_code())
        .agg(count_as("total_victims"))
        .join(point_quintiles, list(POINT_COLUMNS))
        .groupBy("year", "quintile", "descent_code")
        .agg(sum_of("total_victims"))
        .withColumn("share", share)
    )
