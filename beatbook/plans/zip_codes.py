"""Jobs that map incidents to ZIP codes and relate them to household income.

The geocode table grows with the incident data, so it is never assumed to be small. Aggregating jobs
pre-aggregate incidents per point before joining to it; the others salt the skewed join keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.codes import STREET, is_gun
from beatbook.functions.dates import extract_year
from beatbook.functions.points import POINT_COLUMNS, is_usable
from beatbook.functions.text import amount, extract_first_integer
from beatbook.operators.aggregates import count_as, sum_of
from beatbook.operators.joins import join_with
from beatbook.operators.reshape import with_non_null_columns
from beatbook.operators.spatial import nearest_site
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents, read_table

# Name prefix shared by all communities in the city.
CITY_PREFIX = "Los Angeles"

_ONE_MILLIMETRE_KM = 1e-6
_INCOME_BIN_WIDTH = 10_000


def is_in_city(city: str = CITY_PREFIX) -> Column:
    """Return whether an income row's ``community`` starts with ``city`` (case-sensitive)."""
    return F.col("community").startswith(city)


def point_zips(geocode: DataFrame) -> DataFrame:
    """Return one ``zip_code`` per point.

    Uses the first integer in the point's minimum ``zipcode`` string, so results are deterministic.
    """
    return geocode.groupBy(*POINT_COLUMNS).agg(
        extract_first_integer(F.min("zipcode")).alias("zip_code")
    )


def zip_incomes(income: DataFrame) -> DataFrame:
    """Return one ``median_income`` per ZIP code, taking the maximum if there are several."""
    return income.groupBy("zip_code").agg(
        F.max(amount("estimated_median_income")).alias("median_income")
    )


def geocode_one_zip_per_point(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate geocode rows to one numeric ZIP code per point, with counts to show conflicts."""
    return (
        read_table(spark, source, "geocode")
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.min("zipcode").alias("zipcode"),
            extract_first_integer(F.min("zipcode")).alias("zip_code"),
            count_as("source_rows"),
            F.count_distinct(extract_first_integer("zipcode")).alias("distinct_zips"),
        )
    )


def distinct_city_communities(
    spark: SparkSession, source: Source, city: str = CITY_PREFIX
) -> DataFrame:
    """Return the distinct communities in the income table that belong to the city."""
    income = read_table(spark, source, "income")
    return income.filter(is_in_city(city)).select("community").distinct()


def coordinate_join_all_matches(
    spark: SparkSession,
    source: Source,
    method: str = "auto",
    partitions: int | None = None,
) -> DataFrame:
    """Inner join incidents to geocode rows on exact coordinates (many-to-many)."""
    incidents = read_incidents(spark, source).select("dr_no", *POINT_COLUMNS)
    geocode = read_table(spark, source, "geocode")
    matches = join_with(
        incidents,
        geocode,
        POINT_COLUMNS,
        method,
        "inner",
        partitions,
        many_to_many=True,
    )
    return matches.select("dr_no", *POINT_COLUMNS, "zipcode")


def with_zip_income(
    incidents: DataFrame,
    geocode: DataFrame,
    income: DataFrame,
    method: str = "auto",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``zip_code`` and ``median_income`` (null if unmatched), keeping each row exactly once."""
    lookup = join_with(
        point_zips(geocode), zip_incomes(income), ["zip_code"], "broadcast", "left"
    )
    enriched = join_with(
        incidents,
        scratch.materialize(lookup),
        POINT_COLUMNS,
        method,
        "left",
        partitions,
    )
    return enriched.select(*incidents.columns, "zip_code", "median_income")


def incidents_with_zip_income(
    spark: SparkSession,
    source: Source,
    method: str = "auto",
    partitions: int | None = None,
) -> DataFrame:
    """Enrich each incident with its ZIP code and that ZIP code's median income."""
    return with_zip_income(
        read_incidents(spark, source).select("dr_no", *POINT_COLUMNS),
        read_table(spark, source, "geocode"),
        read_table(spark, source, "income"),
        method,
        partitions,
    )


def zip_year_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, street and gun incidents per ZIP code and year, and add the median income."""
    point_counts = (
        with_non_null_columns(read_incidents(spark, source), year=extract_year())
        .groupBy(*POINT_COLUMNS, "year")
        .agg(
            count_as("crime_total"),
            F.count_if(F.col("premis_desc") == STREET).alias("street_total"),
            F.count_if(is_gun()).alias("gun_total"),
        )
    )
    zip_counts = (
        point_counts.join(
            point_zips(read_table(spark, source, "geocode")), list(POINT_COLUMNS)
        )
        .groupBy("zip_code", "year")
        .agg(
            *map(sum_of, ["crime_total", "street_total", "gun_total"]),
            count_as("point_count"),
        )
        .filter("zip_code IS NOT NULL")
    )
    return zip_counts.join(
        zip_incomes(read_table(spark, source, "income")), "zip_code", "left"
    )


def income_incident_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate incident counts with median income across ZIP codes, for each year.

    ``correlation`` is the Pearson coefficient, and ``slope`` is the regression slope in incidents
    per 10,000 of income.
    """
    x, y = "median_income", "crime_total"
    x_varies, y_varies = (F.min(col_name) < F.max(col_name) for col_name in (x, y))
    covariance = F.covar_pop(x, y)
    correlation = covariance / (F.stddev_pop(x) * F.stddev_pop(y))
    slope = F.when(y_varies, covariance / F.var_pop(x) * _INCOME_BIN_WIDTH).otherwise(
        0.0
    )
    return (
        zip_year_profile(spark, source)
        .filter(F.col(x).isNotNull())
        .groupBy("year")
        .agg(
            count_as("zip_count"),
            F.when(x_varies & y_varies, correlation).alias("correlation"),
            F.when(x_varies, slope).alias("slope"),
        )
    )


def nearest_zip_for_unmatched_points(
    spark: SparkSession, source: Source, max_km: float = 1.0
) -> DataFrame:
    """Impute ZIP codes for points with no exact match, using the nearest geocoded point.

    Candidates within a millimetre of the minimum distance are tied; the lowest ZIP code is chosen.
    """
    geocoded_points = scratch.materialize(
        point_zips(read_table(spark, source, "geocode").filter(is_usable()))
        .filter("zip_code IS NOT NULL")
        .withColumnRenamed("zip_code", "site")
    )
    unmatched = (
        read_incidents(spark, source)
        .filter(is_usable())
        .groupBy(*POINT_COLUMNS)
        .agg(count_as("crime_total"))
        .join(geocoded_points, list(POINT_COLUMNS), "left")
        .filter("site IS NULL")
        .drop("site")
    )
    return nearest_site(
        unmatched, geocoded_points, max_km, _ONE_MILLIMETRE_KM
    ).withColumnRenamed("site", "zip_code")
