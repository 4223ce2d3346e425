"""Station location optimization and district-to-station assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.points import (
    CELL_COLUMNS,
    FLAT_KM_PER_DEGREE,
    POINT_COLUMNS,
    is_located,
    is_usable,
    grid_cell_columns,
)
from beatbook.operators.aggregates import count_as, merged_mean, sum_of
from beatbook.operators.centres import (
    Centre,
    fit_balancing_prices,
    flat_distance,
    geometric_medians,
    compute_imbalance,
    kmeans,
    assign_centres,
)
from beatbook.operators.grids import explode_neighbour_cells
from beatbook.operators.joins import join_with
from beatbook.operators.regions import make_regions_contiguous
from beatbook.operators.reshape import from_rows
from beatbook.operators.spatial import with_distance
from beatbook.plans.station_distance import STATION_POINT
from beatbook.plans.station_reach import with_nearest_station
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents, read_table

# Centres are model parameters that every task holds in memory, so their number is capped.
MAX_CENTRES = 100_000

_CENTRE_SCHEMA = "prec bigint, centre_lat double, centre_lon double, crime_total bigint"
_SELECTED_SITE_SCHEMA = (
    "pick_no int, cell_y int, cell_x int, newly_covered bigint, still_uncovered bigint"
)


def _station_centres(stations: DataFrame) -> tuple[list[int], list[Centre]]:
    """Collect the sorted precinct numbers and their station coordinates to the driver."""
    rows = sorted(stations.select("prec", *STATION_POINT).take(MAX_CENTRES + 1))
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"There are more than {MAX_CENTRES} stations")
    return [row.prec for row in rows], [
        Centre(row.station_lat, row.station_lon) for row in rows
    ]


def relocate_stations_kmeans(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Propose station locations with k-means on incidents, initialized at the current stations."""
    precincts, initial_centres = _station_centres(read_table(spark, source, "stations"))
    if not initial_centres:
        return from_rows(spark, [], _CENTRE_SCHEMA)
    located_incidents = read_incidents(spark, source).filter(is_located())
    points = scratch.materialize(
        located_incidents.groupBy(*POINT_COLUMNS).agg(count_as("weight"))
    )
    centres, totals = kmeans(points, initial_centres, iterations)
    rows = [
        (prec, centre.lat, centre.lon, total)
        for prec, centre, total in zip(precincts, centres, totals)
    ]
    return from_rows(spark, rows, _CENTRE_SCHEMA)


def area_median_centres(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each area's geometric median, which minimizes the mean distance to its incidents."""
    points = scratch.materialize(
        read_incidents(spark, source)
        .filter(F.col("area").isNotNull() & is_located())
        .groupBy("area", *POINT_COLUMNS)
        .agg(count_as("weight"))
    )
    distance_km = FLAT_KM_PER_DEGREE * flat_distance("centre_lat", "centre_lon")
    return (
        join_with(points, geometric_medians(points, "area"), ["area"], "broadcast")
        .groupBy("area", "centre_lat", "centre_lon")
        .agg(
            F.sum("weight").alias("crime_total"),
            (F.sum(distance_km * F.col("weight")) / F.sum("weight")).alias(
                "best_mean_km"
            ),
        )
        .select("area", "crime_total", "centre_lat", "centre_lon", "best_mean_km")
    )


def new_site_greedy_coverage(
    spark: SparkSession,
    source: Source,
    max_sites: int = 5,
    threshold_km: float = 5.0,
    radius_cells: int = 3,
) -> DataFrame:
    """Greedily select grid cells for new stations to cover the most incidents far from any station.

    A site covers cells up to ``radius_cells`` away along both axes. Each candidate row stores the
    counts of the cells it covers, so each selection takes a single scan with no shuffle.
    """
    usable_incidents = read_incidents(spark, source).filter(is_usable())
    points = usable_incidents.groupBy(*POINT_COLUMNS).agg(count_as("crime_total"))
    candidates = scratch.materialize(
        with_nearest_station(points, read_table(spark, source, "stations"))
        .filter(F.coalesce(F.col("nearest_km") > threshold_km, F.lit(True)))
        .groupBy(*grid_cell_columns())
        .agg(sum_of("crime_total"))
        .select(
            F.struct(*CELL_COLUMNS, "crime_total").alias("other"),
            explode_neighbour_cells(radius_cells),
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.collect_list("other").alias("in_reach"),
            F.expr("sum(other.crime_total) FILTER (WHERE is_own) AS crime_total"),
        )
        .filter("crime_total IS NOT NULL")
    )
    gain = F.expr(
        "aggregate(in_reach.crime_total, 0L, (total, more) -> total + more) AS gain"
    )
    selected_sites = []
    uncovered_count = candidates.agg(F.sum("crime_total")).first()[0]
    while uncovered_count and len(selected_sites) < max_sites:
        y, x, covered_count = (
            candidates.select(*CELL_COLUMNS, gain)
            .orderBy(F.desc("gain"), *CELL_COLUMNS)
            .first()
        )
        uncovered_count -= covered_count
        selected_sites.append(
            (len(selected_sites) + 1, y, x, covered_count, uncovered_count)
        )
        candidates = _drop_covered_cells(candidates, y, x, radius_cells)
    return from_rows(spark, selected_sites, _SELECTED_SITE_SCHEMA)


def _drop_covered_cells(
    candidates: DataFrame, y: int, x: int, radius_cells: int
) -> DataFrame:
    def is_outside_radius(prefix: str) -> str:
        return f"greatest(abs({prefix}cell_y - {y}), abs({prefix}cell_x - {x})) > {radius_cells}"

    return candidates.filter(is_outside_radius("")).withColumn(
        "in_reach", F.expr(f"filter(in_reach, other -> {is_outside_radius('other.')})")
    )


def district_loads(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each district's row count (``weight``), centroid and most common ``current_prec``."""
    masked_coordinates = {
        name: F.when(is_located(), F.col(name)) for name in POINT_COLUMNS
    }
    return (
        incidents.filter("rpt_dist_no IS NOT NULL")
        .withColumns(masked_coordinates)
        .groupBy("rpt_dist_no", "area")
        .agg(
            count_as("weight"),
            F.count("lat").alias("located"),
            *map(sum_of, POINT_COLUMNS),
        )
        .join(stations.select("prec"), F.col("area") == F.col("prec"), "left")
        .groupBy("rpt_dist_no")
        .agg(
            sum_of("weight"),
            *(merged_mean(name, "located").alias(name) for name in POINT_COLUMNS),
            F.expr(
                "min_by(prec, struct(-weight, prec)) FILTER (WHERE prec IS NOT NULL)"
            ).alias("current_prec"),
        )
    )


def rebalance_precinct_boundaries(
    spark: SparkSession, source: Source, tolerance: float = 0.1, max_steps: int = 30
) -> DataFrame:
    """Reassign reporting districts to stations to balance workloads while keeping distances short.

    Each district is assigned to the station that minimizes squared distance plus a price (an
    additive penalty). Prices of overloaded stations rise until loads are within about ``tolerance``
    of each other. Each station's districts therefore form one convex region. A district that
    exceeds a station's target load counts as one full load, and a district with no located incident
    keeps its current station. ``station_total`` is the proposed station's new load.

    Districts are indivisible, so an even split isn't always possible. ``imbalance`` reports the
    remaining load imbalance, and ``is_balanced`` is false if it exceeds the tolerance.
    """
    stations = read_table(spark, source, "stations")
    precincts, centres = _station_centres(stations)
    if not centres:
        raise ValueError("There is no station to assign districts to")
    districts = scratch.materialize(
        district_loads(read_incidents(spark, source), stations)
    )
    located_districts = districts.dropna(subset=POINT_COLUMNS)
    priced_centres, imbalance = fit_balancing_prices(
        located_districts, centres, tolerance, max_steps
    )
    proposed_prec = F.when(
        F.col("lat").isNotNull(), F.get(F.lit(precincts), "centre_no")
    )
    assignments = (
        assign_centres(districts, priced_centres)
        .withColumn("prec", F.coalesce(proposed_prec, "current_prec"))
        .join(stations, "prec", "left")
    )
    return with_distance(assignments, POINT_COLUMNS, STATION_POINT).selectExpr(
        "rpt_dist_no",
        "weight AS crime_total",
        "lat AS centre_lat",
        "lon AS centre_lon",
        "current_prec",
        "prec AS proposed_prec",
        "distance_km",
        "sum(weight) OVER (PARTITION BY prec) AS station_total",
        f"{imbalance}D AS imbalance",
        f"{imbalance <= tolerance} AS is_balanced",
    )


def connected_precinct_plan(
    spark: SparkSession, source: Source, tolerance: float = 0.1, max_steps: int = 30
) -> DataFrame:
    """Assign districts to stations to balance workloads while keeping each precinct contiguous.

    Districts are assigned as in :func:`rebalance_precinct_boundaries`, but using their surveyed
    centres and including those without incidents. A river or an irregular border can still
    disconnect a precinct; its lower-weight components are then reassigned to adjacent precincts.

    ``is_connected`` is false only for components unreachable from any precinct. ``imbalance`` and
    ``is_balanced`` are computed after enforcing contiguity. Incidents in districts missing from the
    ``districts`` table don't count towards any load.
    """
    stations = read_table(spark, source, "stations")
    precincts, centres = _station_centres(stations)
    if not centres:
        raise ValueError("There is no station to assign districts to")
    loads = district_loads(read_incidents(spark, source), stations).drop(*POINT_COLUMNS)
    district_centres = read_table(spark, source, "districts").toDF(
        "rpt_dist_no", *POINT_COLUMNS
    )
    districts = scratch.materialize(
        district_centres.join(loads, "rpt_dist_no", "left").fillna(0, ["weight"])
    )
    priced_centres, _ = fit_balancing_prices(
        districts.filter("weight > 0"), centres, tolerance, max_steps
    )
    initial_regions = assign_centres(districts, priced_centres).withColumnsRenamed(
        {"rpt_dist_no": "node", "centre_no": "region"}
    )
    borders = read_table(spark, source, "district_borders")
    contiguous_regions = make_regions_contiguous(
        scratch.materialize(initial_regions), borders
    )
    plan = scratch.materialize(
        contiguous_regions.withColumnRenamed("region", "centre_no")
    )
    imbalance = compute_imbalance(plan.filter("weight > 0"), len(centres))
    assignments = plan.withColumn("prec", F.get(F.lit(precincts), "centre_no")).join(
        stations, "prec"
    )
    return with_distance(assignments, POINT_COLUMNS, STATION_POINT).selectExpr(
        "node AS rpt_dist_no",
        "weight AS crime_total",
        "current_prec",
        "prec AS proposed_prec",
        "distance_km",
        "sum(weight) OVER (PARTITION BY prec) AS station_total",
        "is_connected",
        f"{imbalance}D AS imbalance",
        f"{imbalance <= tolerance} AS is_balanced",
    )
