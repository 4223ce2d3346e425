"""Spatiotemporal proximity search that avoids comparing all pairs of events.

An event table has distinct rows of ``lat``, ``lon`` and ``day``. Events on the same day in the same
grid cube form a *patch*. The number of patches near any patch is bounded regardless of event
density, and most patch pairs are entirely inside or entirely outside the radius. Pairs that
straddle it are refined on a finer grid, down to single events once few event pairs remain.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions import geodesy
from beatbook.operators.aggregates import count_as, sum_of
from beatbook.operators.components import label_components
from beatbook.operators.grids import (
    ROUNDING_TOLERANCE_KM,
    bounding_ball,
    cube_indexes,
    explode_neighbour_cubes,
    cube_join_key,
)
from beatbook.sources import scratch

EVENT_COLUMNS = ("lat", "lon", "day")

_PATCHES_PER_RADIUS = 8
_REFINEMENT_FACTOR = 4
_MAX_BRUTE_FORCE_PAIRS = 1024
# This cube size is below coordinate precision, so each patch holds a single event.
_POINT_SIDE_KM = 1e-13


def count_prior_events(
    events: DataFrame, weight_col: str, radius_km: float, days: int
) -> DataFrame:
    """For each event, aggregate the events within the radius and 1 to ``days`` days earlier.

    Returns ``lat``, ``lon`` and ``day``, with the prior events' total weight as ``prior_count``
    and their ``latest_day``. Events with no prior events are omitted.
    """
    positions = _materialize_positions(events, F.col(weight_col))
    agg_exprs = [
        F.expr("sum(other_weight) FILTER (WHERE is_close) AS prior_count"),
        F.expr("max(other_patch.day) FILTER (WHERE is_close) AS latest_day"),
    ]
    counts_per_level = [
        positions.withColumn("patch", _patch_key(side_km))
        .join(neighbourhoods.filter("prior_count IS NOT NULL"), "patch")
        .select(*EVENT_COLUMNS, "prior_count", "latest_day")
        for side_km, neighbourhoods in _iter_neighbourhoods(
            positions, radius_km, 1, days, agg_exprs
        )
    ]
    return (
        reduce(DataFrame.union, counts_per_level)
        .groupBy(*EVENT_COLUMNS)
        .agg(sum_of("prior_count"), F.max("latest_day").alias("latest_day"))
    )


def label_chains(events: DataFrame, radius_km: float, days: int) -> DataFrame:
    """Return ``lat``, ``lon``, ``day`` and a ``chain`` label for each event's connected component.

    Two events are linked if they are within the radius and at most ``days`` days apart. Graph nodes
    are space-time blocks small enough that all events in a block are directly linked.
    """

    def block_id(position_col: str, day_col: str) -> Column:
        return F.concat_ws(
            " ",
            _time_bucket(day_col, days + 1),
            *cube_indexes(position_col, radius_km / 2),
        )

    positions = _materialize_positions(events, F.lit(1))
    close_block = F.when(F.col("is_close"), block_id("other_middle", "other_patch.day"))
    agg_exprs = [F.collect_set(close_block).alias("close_blocks")]
    edges_per_level = [
        neighbourhoods.select(
            block_id("middle", "patch.day"), F.explode("close_blocks")
        )
        for _, neighbourhoods in _iter_neighbourhoods(
            positions, radius_km, 0, days, agg_exprs
        )
    ]
    nodes = positions.select(*EVENT_COLUMNS, block_id("here", "day").alias("node"))
    labelled = label_components(nodes, reduce(DataFrame.union, edges_per_level))
    return labelled.select(*EVENT_COLUMNS, F.col("component").alias("chain"))


def _materialize_positions(events: DataFrame, weight: Column) -> DataFrame:
    return scratch.materialize(
        events.select(
            *EVENT_COLUMNS, weight.alias("weight"), geodesy.position().alias("here")
        )
    )


def _time_bucket(day_col: str, bucket_days: int, days_back: int = 0) -> Column:
    return F.expr(f"floor((unix_date({day_col}) - {days_back}) / {bucket_days})")


def _patch_key(side_km: float) -> Column:
    indexes = [
        index.alias(axis) for index, axis in zip(cube_indexes("here", side_km), "xyz")
    ]
    return F.struct(*indexes, "day")


def _summarise_patches(
    positions: DataFrame, side_km: float, *keys: Column
) -> tuple[DataFrame, DataFrame]:
    """Return per-patch aggregates, plus a copy with ``other_`` column prefixes for self-joins."""
    patches = positions.groupBy(_patch_key(side_km).alias("patch"), *keys).agg(
        sum_of("weight"), count_as("events"), *bounding_ball("here", "middle", "spread")
    )
    return patches, patches.toDF(*(f"other_{name}" for name in patches.columns))


def _iter_neighbourhoods(
    positions: DataFrame,
    radius_km: float,
    min_days: int,
    max_days: int,
    agg_exprs: list[Column],
) -> Iterator[tuple[float, DataFrame]]:
    """Yield the cube side and per-``patch`` neighbour aggregates for successively finer grids.

    Each pair of events within the radius and the day range belongs to exactly one patch pair for
    which ``is_close`` is true.
    """
    side_km = radius_km / _PATCHES_PER_RADIUS
    pairs = _initial_candidate_pairs(positions, side_km, radius_km, min_days, max_days)
    while True:
        neighbourhoods = scratch.materialize(
            _classify_pairs(pairs, side_km, radius_km)
            .groupBy("patch", "middle")
            .agg(
                *agg_exprs,
                F.expr(
                    "collect_list(other_patch) FILTER (WHERE NOT is_close) AS straddling"
                ),
                F.expr(
                    "max(events * other_events) FILTER (WHERE NOT is_close) AS event_pairs"
                ),
            )
        )
        yield side_km, neighbourhoods
        max_event_pairs = neighbourhoods.agg(F.max("event_pairs")).first()[0]
        if max_event_pairs is None:
            return
        should_subdivide = (
            max_event_pairs > _MAX_BRUTE_FORCE_PAIRS and side_km > ROUNDING_TOLERANCE_KM
        )
        next_side_km = (
            side_km / _REFINEMENT_FACTOR if should_subdivide else _POINT_SIDE_KM
        )
        pairs = _refine_pairs(positions, neighbourhoods, side_km, next_side_km)
        side_km = next_side_km


def _initial_candidate_pairs(
    positions: DataFrame, side_km: float, radius_km: float, min_days: int, max_days: int
) -> DataFrame:
    patches, other_patches = _summarise_patches(positions, side_km)
    search_radius_km = radius_km + math.sqrt(3) * side_km + 2 * ROUNDING_TOLERANCE_KM
    bucket_days = max_days - min_days + 1
    periods = F.sequence(
        *(_time_bucket("patch.day", bucket_days, lag) for lag in (max_days, min_days))
    )
    bucketed_patches = other_patches.withColumns(
        {
            "cube": cube_join_key("other_middle", search_radius_km),
            "period": _time_bucket("other_patch.day", bucket_days),
        }
    )
    return (
        patches.withColumn("cube", explode_neighbour_cubes("middle", search_radius_km))
        .withColumn("period", F.explode(periods))
        .join(bucketed_patches, ["cube", "period"])
        .filter(F.datediff("patch.day", "other_patch.day").between(min_days, max_days))
    )


def _refine_pairs(
    positions: DataFrame, neighbourhoods: DataFrame, side_km: float, next_side_km: float
) -> DataFrame:
    patches, other_patches = _summarise_patches(
        positions, next_side_km, _patch_key(side_km).alias("parent")
    )
    parent_pairs = neighbourhoods.selectExpr(
        "patch AS parent", "explode(straddling) AS other_parent"
    )
    return parent_pairs.join(patches, "parent").join(other_patches, "other_parent")


def _classify_pairs(pairs: DataFrame, side_km: float, radius_km: float) -> DataFrame:
    """Drop patch pairs entirely outside the radius and flag those entirely inside it."""
    if side_km == _POINT_SIDE_KM:
        close_pairs = pairs.filter(
            geodesy.is_within_radius("middle", "other_middle", radius_km)
        )
        return close_pairs.withColumn("is_close", F.lit(True))
    centre_distance = F.sqrt(
        F.expr(geodesy.squared_chord_sql("middle", "other_middle"))
    )
    radii_sum = F.col("spread") + F.col("other_spread")
    return pairs.filter(centre_distance - radii_sum <= radius_km).withColumn(
        "is_close", centre_distance + radii_sum <= geodesy.max_safe_chord_km(radius_km)
    )
