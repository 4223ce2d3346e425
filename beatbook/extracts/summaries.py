"""Basic aggregations: counts, means and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.codes import ARREST_STATUS
from beatbook.functions.dates import parse_date
from beatbook.functions.points import POINT_COLUMNS
from beatbook.operators.aggregates import count_as, merged_mean, sum_of
from beatbook.operators.ranking import bottom_k, rank_within, top_k, top_n_per_group
from beatbook.operators.statements import run_sql
from beatbook.plans.day_parts import street_incidents_by_day_part
from beatbook.plans.months import monthly_counts
from beatbook.plans.station_distance import gun_distance_by_division_year
from beatbook.plans.zip_codes import zip_year_profile
from beatbook.sources.reports import publish_report, report_line
from beatbook.sources.tables import Source, read_incidents, read_table

ARREST_RATES_STATEMENT = """
    SELECT division, sum(cases) AS crime_total, sum(arrests) / sum(cases) AS arrest_rate
    FROM (SELECT area, count(*) AS cases, count_if(status_cd = :arrest) AS arrests
          FROM {incidents} GROUP BY area)
    JOIN {stations} ON area = prec
    GROUP BY division
"""

_OFFENCE_COLUMNS = ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")


def incident_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows across both shards."""
    return read_incidents(spark, source).agg(count_as("crime_total"))


def distinct_premises(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct raw premise descriptions."""
    return read_incidents(spark, source).select("premis_desc").distinct()


def distinct_geocoded_points(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate geocode rows by point, keeping the minimum ZIP code string for determinism."""
    geocode = read_table(spark, source, "geocode")
    return geocode.groupBy(*POINT_COLUMNS).agg(F.min("zipcode").alias("zipcode"))


def incidents_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count incidents by year and month."""
    return monthly_counts(read_incidents(spark, source))


def months_by_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly incident counts sorted by year, then by descending count."""
    return incidents_per_month(spark, source).orderBy(
        "year", F.desc("crime_total"), "month"
    )


def ranked_months(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the months within each year by descending incident count."""
    order_by = [F.desc("crime_total"), "month"]
    return rank_within(incidents_per_month(spark, source), ["year"], order_by)


def points_by_load(spark: SparkSession, source: Source) -> DataFrame:
    """Count incidents per point, sorted by descending count."""
    counts = (
        read_incidents(spark, source)
        .groupBy(*POINT_COLUMNS)
        .agg(count_as("crime_total"))
    )
    return counts.orderBy(F.desc("crime_total"), *POINT_COLUMNS)


def offences_per_area(spark: SparkSession, source: Source) -> DataFrame:
    """Count offences per area. Each incident can list up to four."""
    offence_count = F.array_size(F.array_compact(F.array(*_OFFENCE_COLUMNS)))
    return (
        read_incidents(spark, source)
        .groupBy("area")
        .agg(F.sum(offence_count).alias("offence_total"))
    )


def victim_age_by_offence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and count of known (positive) victim ages per offence."""
    age = F.when(F.col("vict_age") > 0, F.col("vict_age"))
    return (
        read_incidents(spark, source)
        .groupBy("crm_cd")
        .agg(F.avg(age).alias("mean_age"), F.count(age).alias("known_ages"))
    )


def citywide_gun_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up division sums and counts into gun incidents' mean station distance per year."""
    mean = merged_mean("distance_sum", "crime_total").alias("average_distance")
    partials = gun_distance_by_division_year(spark, source)
    return partials.groupBy("year").agg(mean, sum_of("crime_total"))


def latest_incidents_per_area(
    spark: SparkSession, source: Source, n: int = 3
) -> DataFrame:
    """Return the n most recent incidents per area."""
    incidents = read_incidents(spark, source)
    with_dates = incidents.select(
        "area", parse_date().alias("occ_day"), "time_occ", "dr_no"
    )
    return top_n_per_group(
        with_dates, ["area"], [F.desc("occ_day"), F.desc("time_occ"), "dr_no"], n
    )


def _aggregate_zip_totals(spark: SparkSession, source: Source) -> DataFrame:
    yearly_profile = zip_year_profile(spark, source)
    return yearly_profile.groupBy("zip_code", "median_income").agg(
        sum_of("crime_total")
    )


def poorest_zips(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the k lowest-income ZIP codes that have incidents. Null incomes sort first."""
    return bottom_k(
        _aggregate_zip_totals(spark, source), "median_income", k, ties=["zip_code"]
    )


def richest_zips(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the k highest-income ZIP codes that have incidents."""
    return top_k(
        _aggregate_zip_totals(spark, source), "median_income", k, ties=["zip_code"]
    )


def arrest_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the arrest rate per division with parameterised SQL over incidents and stations."""
    tables = {
        "incidents": read_incidents(spark, source),
        "stations": read_table(spark, source, "stations"),
    }
    return run_sql(spark, ARREST_RATES_STATEMENT, tables, {"arrest": ARREST_STATUS})


def day_part_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write street incident counts per day part as a text report, and return its lines."""
    return publish_report(
        street_incidents_by_day_part(spark, source),
        [F.desc("crime_total"), "day_part"],
        report_line("day_part", "crime_total"),
        target,
    )
