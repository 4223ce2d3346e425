"""Nearest-station and radius coverage analysis, regardless of an incident's assigned area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions import geodesy
from beatbook.functions.codes import is_gun
from beatbook.functions.points import POINT_COLUMNS, is_usable
from beatbook.operators.aggregates import count_as, sum_of
from beatbook.operators.grids import explode_neighbour_cubes, cube_join_key
from beatbook.operators.joins import join_with
from beatbook.operators.spatial import nearest_site
from beatbook.plans.station_distance import (
    STATION_POINT,
    area_point_counts,
    busiest_first,
    with_station_distance,
)
from beatbook.sources.tables import Source, read_incidents, read_table

COVERAGE_RADII_KM = (1, 2, 5, 10)


def with_nearest_station(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``nearest_prec``, ``nearest_division`` and ``nearest_km`` to distinct, usable points.

    Ties are broken by the lowest precinct number.
    """
    sites = stations.selectExpr(
        "station_lat AS lat", "station_lon AS lon", "struct(prec, division) AS site"
    )
    return nearest_site(points, sites).selectExpr(
        *points.columns,
        "site.prec AS nearest_prec",
        "site.division AS nearest_division",
        "distance_km AS nearest_km",
    )


def _incident_weighted_mean(distance_col: str) -> Column:
    return F.sum(F.col(distance_col) * F.col("crime_total")) / F.sum("crime_total")


def gun_distance_to_nearest_station(spark: SparkSession, source: Source) -> DataFrame:
    """Count the gun incidents nearest to each division's station and compute the mean distance."""
    points = (
        read_incidents(spark, source)
        .filter(is_gun() & is_usable())
        .groupBy(*POINT_COLUMNS)
        .agg(count_as("crime_total"))
    )
    return busiest_first(
        with_nearest_station(points, read_table(spark, source, "stations"))
        .groupBy(F.col("nearest_division").alias("division"))
        .agg(
            _incident_weighted_mean("nearest_km").alias("average_distance"),
            sum_of("crime_total"),
        )
    )


def assigned_versus_nearest_station(spark: SparkSession, source: Source) -> DataFrame:
    """Compute incident counts and mean distances for each pair of assigned and nearest stations."""
    stations = read_table(spark, source, "stations")
    points = with_nearest_station(
        area_point_counts(read_incidents(spark, source)), stations
    )
    return (
        with_station_distance(points, stations)
        .groupBy(F.col("prec").alias("assigned_prec"), "nearest_prec")
        .agg(
            sum_of("crime_total"),
            _incident_weighted_mean("distance_km").alias("assigned_km"),
            _incident_weighted_mean("nearest_km").alias("nearest_km"),
        )
    )


def station_radius_coverage(
    spark: SparkSession, source: Source, radii_km: Sequence[int] = COVERAGE_RADII_KM
) -> DataFrame:
    """Count total, gun and own-area incidents within each radius of each station."""
    stations = read_table(spark, source, "stations")
    max_radius_km = max(radii_km)
    radii = F.lit(sorted(set(radii_km)))
    points = (
        read_incidents(spark, source)
        .filter(is_usable())
        .groupBy("area", *POINT_COLUMNS)
        .agg(count_as("crime_total"), F.count_if(is_gun()).alias("gun_total"))
        .withColumn("here", geodesy.position(*POINT_COLUMNS))
        .withColumn("cube", cube_join_key("here", max_radius_km))
    )
    station_cubes = stations.select(
        "prec", geodesy.position(*STATION_POINT).alias("station")
    ).withColumn("cube", explode_neighbour_cubes("station", max_radius_km))
    coverage_counts = (
        join_with(points, station_cubes, ["cube"], "broadcast")
        .filter(geodesy.is_chord_within_radius("here", "station", max_radius_km))
        .withColumn(
            "km", geodesy.geodesic_km("here", "station", chord_at_most_km=max_radius_km)
        )
        .withColumn("radius_km", F.explode(radii))
        .filter("km <= radius_km")
        .groupBy("prec", "radius_km")
        .agg(
            sum_of("crime_total"),
            sum_of("gun_total"),
            F.expr("sum(crime_total) FILTER (WHERE area = prec) AS own_area_total"),
        )
    )
    station_radii = stations.select("prec", F.explode(radii).alias("radius_km"))
    return station_radii.join(coverage_counts, ["prec", "radius_km"], "left").fillna(0)
