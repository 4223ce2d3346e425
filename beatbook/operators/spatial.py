"""Distances and nearest neighbours for tables of points."""

import json
import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from beatbook.functions import geodesy
from beatbook.functions.once import bind_sql, evaluate_once
from beatbook.functions.points import POINT_COLUMNS, is_valid_coordinate
from beatbook.operators.grids import (
    bounding_ball,
    explode_neighbour_cubes,
    cube_join_key,
)
from beatbook.sources import scratch

MAX_BRUTE_FORCE_SITES = 256

_MAX_SITES_PER_CUBE = 256
_REFINEMENT_FACTOR = 4
_MIN_SEARCH_RADIUS_KM = 1e-4


def with_distance(
    df: DataFrame,
    start_cols: Sequence[str],
    end_cols: Sequence[str],
    output_col: str = "distance_km",
) -> DataFrame:
    """Add the geodesic distance between two points, each given as latitude and longitude columns.

    The distance is null if any coordinate is missing or out of range.
    """
    distance = F.when(
        is_valid_coordinate(*start_cols) & is_valid_coordinate(*end_cols),
        geodesy.geodesic_km("_from", "_to"),
    )
    return (
        df.withColumns(
            {"_from": geodesy.position(*start_cols), "_to": geodesy.position(*end_cols)}
        )
        .withColumn(output_col, distance)
        .drop("_from", "_to")
    )


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    max_km: float = geodesy.MAX_GEODESIC_KM,
    tie_km: float = 0.0,
    few_sites: int = MAX_BRUTE_FORCE_SITES,
) -> DataFrame:
    """Add the nearest ``site`` and its ``distance_km`` to each point.

    Both inputs must have valid ``lat`` and ``lon``, and ``points`` must have distinct rows. Among
    sites within ``tie_km`` of the minimum distance, the smallest ``site`` is chosen. Both new
    columns are null if no site is within ``max_km``.

    Up to ``few_sites`` sites are sent to every task as a literal, which avoids shuffling the
    points. Larger site tables use a spatial grid.
    """
    sites = sites.select("site", geodesy.position(*POINT_COLUMNS).alias("_there"))
    site_rows = sites.take(few_sites + 1)
    if len(site_rows) <= few_sites:
        return _nearest_by_brute_force(points, site_rows, sites.schema, max_km, tie_km)
    return _nearest_on_grid(points, sites, max_km, tie_km)


def _nearest_by_brute_force(
    points: DataFrame,
    sites: list[Row],
    schema: StructType,
    max_km: float,
    tie_km: float,
) -> DataFrame:
    """Scan all sites, prefiltering by chord length so only one or two need a geodesic distance."""
    sites_json = json.dumps([site.asDict(recursive=True) for site in sites])
    chords_sql = (
        f"transform(_sites, _s -> {geodesy.squared_chord_sql('_here', '_s._there')})"
    )
    chord_cutoff_sql = f"pow((sqrt(array_min(_chords)) + {tie_km}D) * {geodesy.CHORD_TOLERANCE_FACTOR}D, 2)"
    candidates_sql = f"""transform(
        filter(_sites, (_s, _i) -> _chords[_i] <= _longest),
        _s -> struct({geodesy.geodesic_km_sql("_here", "_s._there")} AS km, _s.site AS site))"""
    nearest_sql = f"""if(_km > {max_km}D, NULL, struct(
        array_min(filter(_contenders, _c -> _c.km <= _km + {tie_km}D).site) AS site,
        _km AS distance_km))"""
    selection_sql = bind_sql(
        "_contenders",
        candidates_sql,
        bind_sql("_km", "array_min(_contenders.km)", nearest_sql),
    )
    search_sql = bind_sql(
        "_chords", chords_sql, bind_sql("_longest", chord_cutoff_sql, selection_sql)
    )
    return (
        points.withColumn("_here", geodesy.position(*POINT_COLUMNS))
        .withColumn("_sites", F.from_json(F.lit(sites_json), ArrayType(schema)))
        .withColumn("_found", evaluate_once(F.expr(search_sql)))
        .select(*points.columns, "_found.*")
    )


def _nearest_on_grid(
    points: DataFrame, sites: DataFrame, max_km: float, tie_km: float
) -> DataFrame:
    """Join points to sites on a grid fine enough to limit the number of sites per cube.

    Most points match in a neighbouring cube. The rest use a coarse-to-fine search from ``max_km``.
    """
    radii_km = [max_km + tie_km]
    min_radius_km = _choose_search_radius(sites, radii_km[0])
    while radii_km[-1] > min_radius_km:
        radii_km.append(max(radii_km[-1] / _REFINEMENT_FACTOR, min_radius_km))
    first_pass = _search_grids(points, sites, radii_km[-1:], tie_km)
    if len(radii_km) == 1:
        return first_pass
    first_pass = scratch.materialize(first_pass)
    unmatched = first_pass.filter("distance_km IS NULL").select(*points.columns)
    return first_pass.filter("distance_km IS NOT NULL").union(
        _search_grids(unmatched, sites, radii_km, tie_km)
    )


def _choose_search_radius(sites: DataFrame, radius_km: float) -> float:
    """Halve the radius until no cube has too many sites. Halving roughly quarters the count."""
    while radius_km > _MIN_SEARCH_RADIUS_KM:
        site_counts = sites.groupBy(cube_join_key("_there", radius_km)).count()
        max_count = site_counts.agg(F.max("count")).first()[0]
        if max_count <= _MAX_SITES_PER_CUBE:
            break
        radius_km /= 2 ** math.ceil(math.log(max_count / _MAX_SITES_PER_CUBE, 4))
    return radius_km


def _search_grids(
    points: DataFrame, sites: DataFrame, radii_km: Sequence[float], tie_km: float
) -> DataFrame:
    """Find the nearest site within the first radius, pruning on a finer grid for each later one."""
    point_window = Window.partitionBy(*points.columns)
    positions = points.withColumn("_here", geodesy.position(*POINT_COLUMNS))
    candidate_cubes = positions.withColumn(
        "_cube", explode_neighbour_cubes("_here", radii_km[0])
    )
    for coarse_km, fine_km in pairwise(radii_km):
        subcubes = sites.groupBy(
            cube_join_key("_there", coarse_km).alias("_cube"),
            cube_join_key("_there", fine_km).alias("_part"),
        ).agg(*bounding_ball("_there", "_middle", "_spread"))
        centre_distance = F.sqrt(F.expr(geodesy.squared_chord_sql("_here", "_middle")))
        lower_bound = centre_distance - F.col("_spread")
        upper_bound = centre_distance + F.col("_spread")
        candidate_cubes = (
            candidate_cubes.join(subcubes, "_cube")
            .filter(lower_bound <= radii_km[0])
            .withColumn(
                "_bound",
                (F.min(upper_bound).over(point_window) + tie_km)
                * geodesy.CHORD_TOLERANCE_FACTOR,
            )
            .filter(lower_bound <= F.col("_bound"))
            .select(*positions.columns, F.col("_part").alias("_cube"))
        )
    distance_km = geodesy.geodesic_km("_here", "_there", chord_at_most_km=radii_km[0])
    nearest_km = F.min("_km").over(point_window)
    return (
        candidate_cubes.join(
            sites.withColumn("_cube", cube_join_key("_there", radii_km[-1])), "_cube"
        )
        .filter(geodesy.is_chord_within_radius("_here", "_there", radii_km[0]))
        .select(*points.columns, "site", distance_km.alias("_km"))
        .unionByName(points, allowMissingColumns=True)
        .groupBy(*points.columns, "site")
        .agg(F.min("_km").alias("_km"))
        .withColumn("_nearest", F.when(nearest_km + tie_km <= radii_km[0], nearest_km))
        .groupBy(*points.columns)
        .agg(
            F.expr(f"min(site) FILTER (WHERE _km <= _nearest + {tie_km}D) AS site"),
            F.min("_nearest").alias("distance_km"),
        )
    )
