"""Distances from incidents to their area's assigned station, which may not be the nearest one."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.functions.codes import GUN_CODE_PATTERN, is_gun
from beatbook.functions.csv_fields import extract_field, get_field, get_stripped_field
from beatbook.functions.dates import extract_year
from beatbook.functions.geodesy import geodesic_km, position
from beatbook.functions.points import POINT_COLUMNS, is_usable
from beatbook.functions.text import parse_number, strip
from beatbook.operators.aggregates import count_as, weighted_median
from beatbook.operators.joins import check_join_method, join_with
from beatbook.schemas import INCIDENT_FIELD_INDEX, STATION_FIELD_INDEX
from beatbook.sources import scratch
from beatbook.sources.csv_files import Paths, read_data_lines, with_fields
from beatbook.sources.line_archive import restore_archives
from beatbook.sources.reports import publish_report, report_line
from beatbook.sources.tables import Source, read_incidents, read_table

STATION_POINT = ("station_lat", "station_lon")


def with_station_distance(
    incidents: DataFrame,
    stations: DataFrame,
    method: str = "broadcast",
    partitions: int | None = None,
) -> DataFrame:
    """Join incidents to their assigned station, adding ``prec``, ``division`` and ``distance_km``.

    Rows with no matching station are dropped. The distance is null for unusable coordinates.
    """
    station_positions = stations.select(
        "prec", "division", position(*STATION_POINT).alias("_station")
    )
    return (
        join_with(
            incidents,
            station_positions,
            {"area": "prec"},
            method,
            partitions=partitions,
        )
        .withColumn("_here", position(*POINT_COLUMNS))
        .withColumn(
            "distance_km", F.when(is_usable(), geodesic_km("_here", "_station"))
        )
        .drop("_here", "_station")
    )


def area_point_counts(incidents: DataFrame) -> DataFrame:
    """Pre-aggregate ``crime_total`` by area and usable point, so each distance is computed once."""
    return (
        incidents.filter(is_usable())
        .groupBy("area", *POINT_COLUMNS)
        .agg(count_as("crime_total"))
    )


def mean_distance_by_division(
    incidents: DataFrame,
    stations: DataFrame,
    method: str = "broadcast",
    partitions: int | None = None,
) -> DataFrame:
    """Compute ``average_distance`` and ``crime_total`` per division, ignoring unusable points."""
    usable_incidents = incidents.filter(is_usable()).select("area", *POINT_COLUMNS)
    return (
        with_station_distance(usable_incidents, stations, method, partitions)
        .groupBy("division")
        .agg(F.avg("distance_km").alias("average_distance"), count_as("crime_total"))
    )


def busiest_first(division_stats: DataFrame) -> DataFrame:
    """Sort division statistics in report order: ``crime_total`` descending, then ``division``."""
    return division_stats.orderBy(F.desc("crime_total"), "division")


def publish_distances(
    division_stats: DataFrame, target: str | None = None
) -> DataFrame:
    """Write division statistics as a text report, by descending count, and return its lines."""
    line = report_line(
        "division", F.format_string("%.6f", "average_distance"), "crime_total"
    )
    return publish_report(
        division_stats, [F.desc("crime_total"), "division"], line, target
    )


def gun_distance_by_division(
    spark: SparkSession,
    source: Source,
    method: str = "broadcast",
    partitions: int | None = None,
) -> DataFrame:
    """Count each division's gun incidents and compute their mean distance from its station."""
    gun_incidents = read_incidents(spark, source).filter(is_gun())
    stations = read_table(spark, source, "stations")
    return busiest_first(
        mean_distance_by_division(gun_incidents, stations, method, partitions)
    )


def division_distance_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write gun incident distances as a padded, tab-separated text report and return its lines."""
    return publish_distances(gun_distance_by_division(spark, source), target)


def is_gun_line() -> Column:
    """Return a predicate matching raw incident lines whose trimmed weapon code is a gun code."""
    weapon_code = strip(
        extract_field("line_text", INCIDENT_FIELD_INDEX["weapon_used_cd"])
    )
    return weapon_code.rlike(GUN_CODE_PATTERN)


def parse_areas_and_points(lines: DataFrame) -> DataFrame:
    """Parse each raw incident line's ``area``, and its last two fields as ``lat`` and ``lon``."""
    return with_fields(lines).select(
        get_field("fields", INCIDENT_FIELD_INDEX["area"])
        .try_cast("bigint")
        .alias("area"),
        parse_number(get_field("fields", -2)).alias("lat"),
        parse_number(get_field("fields", -1)).alias("lon"),
    )


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Parse coordinates, ``division`` and ``prec`` (the last field), dropping unusable points."""
    stations = with_fields(lines).select(
        *(
            parse_number(get_field("fields", STATION_FIELD_INDEX[name])).alias(name)
            for name in STATION_POINT
        ),
        get_stripped_field("fields", STATION_FIELD_INDEX["division"]).alias("division"),
        get_field("fields", -1).try_cast("bigint").alias("prec"),
    )
    return stations.filter(is_usable(*STATION_POINT))


def gun_distance_in_files(
    spark: SparkSession,
    incident_files: Paths,
    station_files: Paths,
    method: str = "broadcast",
    partitions: int | None = None,
) -> DataFrame:
    """Compute gun incident distances per division from raw CSV lines, without a schema.

    Fields may be padded. If a precinct has several station lines, its incidents join to each one.
    """
    gun_incidents = parse_areas_and_points(
        read_data_lines(spark, incident_files).filter(is_gun_line())
    )
    stations = parse_station_lines(read_data_lines(spark, station_files))
    return busiest_first(
        mean_distance_by_division(gun_incidents, stations, method, partitions)
    )


def gun_distance_by_division_raw(
    spark: SparkSession,
    source: Source,
    method: str = "broadcast",
    target: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Return gun incident distances per division from archived lines and write a text report."""
    check_join_method(method)
    restored_dirs = restore_archives(spark, source, "incident_lines", "station_lines")
    # Cache the small result instead of writing it to storage, so its query plan still shows the join.
    division_stats = (
        gun_distance_in_files(spark, *restored_dirs, method, partitions)
        .coalesce(1)
        .cache()
    )
    publish_distances(division_stats, target)
    return division_stats


def incident_station_distances(
    spark: SparkSession,
    source: Source,
    method: str = "broadcast",
    partitions: int | None = None,
) -> DataFrame:
    """Enrich each incident with its assigned station and the distance to it."""
    incidents = read_incidents(spark, source).select("dr_no", "area", *POINT_COLUMNS)
    stations = read_table(spark, source, "stations")
    return with_station_distance(incidents, stations, method, partitions).drop("area")


def gun_distance_by_division_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mergeable gun distance sums per division and year, with yearly and running means."""
    gun_incidents = read_incidents(spark, source).filter(is_gun() & is_usable())
    running_window = Window.partitionBy("division").orderBy("year")
    return (
        with_station_distance(gun_incidents, read_table(spark, source, "stations"))
        .groupBy("division", extract_year().alias("year"))
        .agg(count_as("crime_total"), F.sum("distance_km").alias("distance_sum"))
        .filter("year IS NOT NULL")
        .withColumn("average_distance", F.expr("distance_sum / crime_total"))
        .withColumn("running_total", F.sum("crime_total").over(running_window))
        .withColumn(
            "running_average",
            F.sum("distance_sum").over(running_window) / F.col("running_total"),
        )
    )


def misplaced_incident_points(
    spark: SparkSession, source: Source, factor: float = 5.0
) -> DataFrame:
    """Find outlier points far from their station, since even a few skew its mean distance.

    A point is an outlier if its distance exceeds ``factor`` times the station's exact median.
    """
    points = area_point_counts(read_incidents(spark, source))
    point_distances = scratch.materialize(
        with_station_distance(points, read_table(spark, source, "stations")).select(
            "prec", *POINT_COLUMNS, "crime_total", "distance_km"
        )
    )
    medians = scratch.materialize(
        weighted_median(
            point_distances, ["prec"], "distance_km", "crime_total", "median_km"
        )
    )
    return join_with(point_distances, medians, ["prec"], "broadcast").filter(
        F.col("distance_km") > factor * F.col("median_km")
    )
