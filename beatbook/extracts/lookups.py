"""Extracts that enrich one table by joining it to a related table."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.points import POINT_COLUMNS, is_usable
from beatbook.functions.text import amount
from beatbook.operators.joins import join_with
from beatbook.operators.spatial import with_distance
from beatbook.plans.updates import UPDATE_ORDER_COLUMNS, get_latest_updates
from beatbook.plans.zip_codes import CITY_PREFIX, is_in_city, point_zips
from beatbook.sources.tables import Source, read_incidents, read_table

_REVISED_POINT_COLUMNS = ("new_lat", "new_lon")


def point_communities(
    spark: SparkSession,
    source: Source,
    method: str = "auto",
    partitions: int | None = None,
) -> DataFrame:
    """Join geocoded points to the income table on ZIP code."""
    points = point_zips(read_table(spark, source, "geocode"))
    income = read_table(spark, source, "income")
    return join_with(points, income, ["zip_code"], method, partitions=partitions)


def city_points(
    spark: SparkSession, source: Source, city: str = CITY_PREFIX
) -> DataFrame:
    """Join geocoded points to the income table and filter to communities in the given city."""
    return point_communities(spark, source).filter(is_in_city(city))


def point_incomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and parsed median incomes for each geocoded point's ZIP code."""
    income_col = "estimated_median_income"
    return point_communities(spark, source).select(
        *POINT_COLUMNS, income_col, amount(income_col).alias("amount")
    )


def incident_zips(
    spark: SparkSession,
    source: Source,
    method: str = "auto",
    partitions: int | None = None,
) -> DataFrame:
    """Look up incident ZIP codes by joining to geocoded points on exact coordinates."""
    incidents = read_incidents(spark, source).select(*POINT_COLUMNS, "dr_no")
    points = point_zips(read_table(spark, source, "geocode"))
    return join_with(incidents, points, POINT_COLUMNS, method, partitions=partitions)


def incident_stations(
    spark: SparkSession,
    source: Source,
    method: str = "auto",
    partitions: int | None = None,
) -> DataFrame:
    """Join incidents to stations on area = precinct, keeping all station columns."""
    incidents = read_incidents(spark, source).select("dr_no", "area")
    stations = read_table(spark, source, "stations")
    return join_with(
        incidents, stations, {"area": "prec"}, method, partitions=partitions
    )


def incident_station_pairs(
    spark: SparkSession,
    source: Source,
    method: str = "auto",
    partitions: int | None = None,
) -> DataFrame:
    """Join incidents to stations on precinct, returning each side as a struct column."""
    incidents = read_incidents(spark, source).selectExpr(
        "area AS prec", "struct(dr_no, lat, lon) AS incident"
    )
    stations = read_table(spark, source, "stations").selectExpr(
        "prec", "struct(division, station_lat, station_lon) AS station"
    )
    return join_with(incidents, stations, ["prec"], method, partitions=partitions)


def point_corrections(
    spark: SparkSession,
    source: Source,
    method: str = "auto",
    partitions: int | None = None,
) -> DataFrame:
    """Compute the distance from each newer-shard point to its latest update, if both are usable."""
    updates = read_table(spark, source, "incident_updates").select(
        "dr_no", *UPDATE_ORDER_COLUMNS, *POINT_COLUMNS
    )
    latest_updates = (
        get_latest_updates(updates).filter(is_usable()).select("dr_no", *POINT_COLUMNS)
    )
    original_points = (
        read_table(spark, source, "incidents_new")
        .filter(is_usable())
        .select("dr_no", *POINT_COLUMNS)
    )
    revised_points = latest_updates.toDF("dr_no", *_REVISED_POINT_COLUMNS)
    joined = join_with(
        original_points, revised_points, ["dr_no"], method, partitions=partitions
    )
    return with_distance(joined, POINT_COLUMNS, _REVISED_POINT_COLUMNS)
