"""K-means, balanced territories and geometric medians for weighted points in a planar projection.

Point DataFrames have ``lat``, ``lon`` and ``weight`` columns. The iterative methods scan the input
once per iteration and return one row per centre, so callers should materialize it.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook.functions.points import FLAT_LON_SCALE
from beatbook.operators.joins import join_with
from beatbook.sources import scratch

_MAX_INLINE_CENTRES = 32

_PRICE_STEP = 0.5
_PRICE_MOMENTUM = 0.6
_PRICE_STEP_DECAY = 0.92

# Angular resolution of the polar grid. Each sector's radial depth matches its width.
_SECTORS_PER_RADIAN = 12
_ELLIPSOID_ITERATIONS = 200
_MIN_IMPROVEMENT = 1e-12
# Once a step is at most this fraction of the mean distance, that mean is within 0.1% of the
# optimum in the worst case, and usually within one part per million.
_CONVERGENCE_TOLERANCE = 0.003
_MAX_PASSES = 200


class Centre(NamedTuple):
    """A cluster centre. ``price`` is a penalty added to every squared distance from it."""

    lat: float
    lon: float
    price: float = 0.0


def flat_distance(lat: str, lon: str) -> Column:
    """Return the planar distance from the row's point to another, in degrees of latitude."""
    return F.expr(f"sqrt({_squared_distance_sql(lat, lon)})")


def _squared_distance_sql(lat: str, lon: str) -> str:
    dy = f"(lat - {lat})"
    dx = f"({FLAT_LON_SCALE}D * (lon - {lon}))"
    return f"({dy} * {dy} + {dx} * {dx})"


def _centroid() -> list[Column]:
    means = [f"sum({name} * weight) / sum(weight) AS {name}" for name in ("lat", "lon")]
    return [F.expr(aggregate) for aggregate in ("sum(weight) AS weight", *means)]


def assign_centres(points_df: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the ``centre_no`` that minimises squared distance plus price. Ties go to the first.

    Short lists of centres are inlined so that Spark can use code generation. Longer lists are
    evaluated with an array ``transform``.
    """
    if len(centres) <= _MAX_INLINE_CENTRES:
        terms = [
            f"{_squared_distance_sql(f'{c.lat}D', f'{c.lon}D')} + {c.price}D"
            for c in centres
        ]
        costs = f"array({', '.join(terms)})"
    else:
        costs = f"""transform(from_json('{json.dumps(list(centres))}', 'array<array<double>>'),
                              _c -> {_squared_distance_sql("_c[0]", "_c[1]")} + _c[2])"""
    return points_df.selectExpr("*", f"{costs} AS _costs").selectExpr(
        "* EXCEPT (_costs)",
        "int(array_position(_costs, array_min(_costs))) - 1 AS centre_no",
    )


def kmeans(
    points_df: DataFrame, start: Sequence[Centre], steps: int
) -> tuple[list[Centre], list[int]]:
    """Run ``steps`` iterations of Lloyd's algorithm and return the centres and cluster weights.

    Weights come from the last iteration. The centre of an empty cluster is left unchanged.
    """
    centres, weights = list(start), [0] * len(start)
    for _ in range(steps):
        centroids_df = (
            assign_centres(points_df, centres).groupBy("centre_no").agg(*_centroid())
        )
        weights = [0] * len(centres)
        for centre_no, weight, lat, lon in centroids_df.collect():
            centres[centre_no], weights[centre_no] = Centre(lat, lon), weight
    return centres, weights


def fit_balancing_prices(
    points_df: DataFrame, centres: Sequence[Centre], tolerance: float, max_steps: int
) -> tuple[list[Centre], float]:
    """Fit prices that balance the load, and return the priced centres and remaining imbalance.

    Imbalance is the root mean square of the relative excess load. Prices rise for overloaded
    centres and fall for underloaded ones until it is within ``tolerance``, which heavily weighted
    points can make unreachable. For any prices, each centre's territory is convex, and no other
    assignment with the same loads has a smaller sum of squared distances.
    """
    if len(centres) < 2 or points_df.isEmpty():
        return list(centres), 0.0
    target_load = _target_weight(points_df, len(centres))
    step_size = _PRICE_STEP * _median_squared_spacing(centres)
    prices, velocity = np.zeros(len(centres)), np.zeros(len(centres))
    best_imbalance = np.inf
    best_centres = list(centres)
    for _ in range(max_steps):
        priced = [
            centre._replace(price=price)
            for centre, price in zip(centres, prices.tolist())
        ]
        excess = _excess(assign_centres(points_df, priced), len(centres), target_load)
        imbalance = np.sqrt(np.mean(excess**2))
        if imbalance < best_imbalance:
            best_imbalance, best_centres = imbalance, priced
        if imbalance <= tolerance:
            break
        velocity = _PRICE_MOMENTUM * velocity + step_size * np.clip(excess, -1, 1)
        prices, step_size = prices + velocity, step_size * _PRICE_STEP_DECAY
    return best_centres, float(best_imbalance)


def compute_imbalance(assigned_df: DataFrame, centre_count: int) -> float:
    """Return the imbalance (see :func:`fit_balancing_prices`) of points with a ``centre_no``."""
    if centre_count < 2 or assigned_df.isEmpty():
        return 0.0
    excess = _excess(
        assigned_df, centre_count, _target_weight(assigned_df, centre_count)
    )
    return float(np.sqrt(np.mean(excess**2)))


def _excess(
    assigned_df: DataFrame, centre_count: int, target_load: float
) -> np.ndarray:
    """Return each centre's relative excess load, capping point weights at ``target_load``."""
    load = F.sum(F.least("weight", F.lit(target_load)))
    loads = dict(assigned_df.groupBy("centre_no").agg(load).collect())
    return np.array([loads.get(i, 0) for i in range(centre_count)]) / target_load - 1


def _target_weight(points_df: DataFrame, centre_count: int) -> float:
    """Return the target weight per centre, after dedicating a centre to each point above it."""
    remaining = points_df.agg(F.sum("weight")).first()[0]
    for (weight,) in (
        points_df.select("weight").orderBy(F.desc("weight")).take(centre_count - 1)
    ):
        if weight <= remaining / centre_count or weight == remaining:
            break
        remaining = remaining - weight
        centre_count = centre_count - 1
    return remaining / centre_count


def _median_squared_spacing(centres: Sequence[Centre]) -> float:
    sites = np.array([(centre.lat, centre.lon * FLAT_LON_SCALE) for centre in centres])
    return float(
        np.median([np.sort(((sites - site) ** 2).sum(axis=1))[1] for site in sites])
    )


def geometric_medians(points_df: DataFrame, group: str) -> DataFrame:
    """Return the ``centre_lat`` and ``centre_lon`` that minimise each group's mean distance.

    Each pass aggregates a group into the centroids of polar sectors around the current estimate,
    and solves that reduced problem exactly. Sectors are finer near the estimate, where precision
    matters, and their number is bounded regardless of input size. Passes repeat until every
    estimate moves by at most a small fraction of its mean distance. Raises RuntimeError if they
    don't converge. Group keys must not be null.
    """
    estimates_df = scratch.materialize(
        points_df.groupBy(group).agg(
            F.percentile_approx("lat", 0.5, 100).alias("centre_lat"),
            F.percentile_approx("lon", 0.5, 100).alias("centre_lon"),
            F.lit(False).alias("is_settled"),
        )
    )
    radial_bin = F.floor(
        F.log(flat_distance("centre_lat", "centre_lon") + 1e-12) * _SECTORS_PER_RADIAN
    )
    angle = F.expr(f"atan2(lat - centre_lat, {FLAT_LON_SCALE}D * (lon - centre_lon))")
    angular_bin = F.floor(angle * _SECTORS_PER_RADIAN)
    for _ in range(_MAX_PASSES):
        sectors_df = (
            join_with(points_df, estimates_df, [group], "broadcast")
            .groupBy(group, "centre_lat", "centre_lon", radial_bin, angular_bin)
            .agg(*_centroid())
            .select(group, "centre_lat", "centre_lon", "weight", "lat", "lon")
        )
        estimates_df = scratch.materialize(
            _refine_medians(sectors_df, group, estimates_df.schema)
        )
        if estimates_df.filter("NOT is_settled").isEmpty():
            return estimates_df.drop("is_settled")
    raise RuntimeError(f"Some medians were still moving after {_MAX_PASSES} passes")


def _refine_medians(sectors_df: DataFrame, group: str, schema: StructType) -> DataFrame:
    """Refine each median with the ellipsoid method, where each gradient halves the search ellipse.

    Unlike Weiszfeld's algorithm, it doesn't stall when the optimum is a heavily weighted point. The
    UDF is nested so that executors don't need this package installed.
    """

    def solve_median(pdf: pd.DataFrame) -> pd.DataFrame:
        scale = np.array([1.0, FLAT_LON_SCALE])
        estimate = pdf[["centre_lat", "centre_lon"]].to_numpy()[0]
        sites = (pdf[["lat", "lon"]].to_numpy() - estimate) * scale
        weights = pdf["weight"].to_numpy() / pdf["weight"].sum()
        offset = best_offset = np.zeros(2)
        axes = np.eye(2) * np.hypot(*sites.T).max()
        best_cost = np.inf
        for _ in range(_ELLIPSOID_ITERATIONS):
            distances = np.hypot(*(offset - sites).T)
            if (cost := (weights * distances).sum()) < best_cost * (
                1 - _MIN_IMPROVEMENT
            ):
                best_cost, best_offset = cost, offset
            coeffs = np.divide(
                weights, distances, out=np.zeros(len(sites)), where=distances > 0
            )
            gradient = axes.T @ (coeffs[:, None] * (offset - sites)).sum(axis=0)
            if not gradient.any():
                break
            unit_grad = gradient / np.hypot(*gradient)
            offset = offset - axes @ unit_grad / 3
            axes = (
                axes
                @ (np.eye(2) - (1 - 3**-0.5) * np.outer(unit_grad, unit_grad))
                * (2 / 3**0.5)
            )
        converged = np.hypot(*best_offset) <= _CONVERGENCE_TOLERANCE * best_cost + 1e-12
        return pd.DataFrame(
            [(pdf[group].iloc[0], *(estimate + best_offset / scale), converged)]
        )

    return sectors_df.groupBy(group).applyInPandas(solve_median, schema)
