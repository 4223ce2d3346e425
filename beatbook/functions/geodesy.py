"""Geodesic distances on the WGS-84 ellipsoid, as native Spark expressions.

Each point is first converted to a *position*: a struct of earth-centred (ECEF) ``x``, ``y`` and
``z`` in km. Trigonometry is evaluated once per point, so the distance between nearby positions
needs only arithmetic: the chord length plus a correction for the ellipsoid's curvature.

Longer geodesics are solved on the auxiliary sphere with the series of Vincenty ("Direct and inverse
solutions of geodesics on the ellipsoid", 1975). The initial azimuth is found by bisection in the
canonical configuration of Karney ("Algorithms for geodesics", 2013), which also converges for
antipodal points. Both methods are accurate to about 0.1 mm.

The formulas are SQL strings, so they take column names or other SQL expressions, not Columns.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatbook.functions.once import bind_sql

# The defining constants of WGS-84.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)

# If one chord exceeds another by more than this factor, its geodesic is also longer.
CHORD_TOLERANCE_FACTOR = (EQUATORIAL_RADIUS_KM / POLAR_RADIUS_KM) ** 2

# Upper bound on geodesic distance: half the meridional circumference.
MAX_GEODESIC_KM = 20004.0

_SHORT_CHORD_KM = 150
_BISECTION_ITERATIONS = 28

_A = f"{EQUATORIAL_RADIUS_KM}D"
_B = f"{POLAR_RADIUS_KM}D"
_F = f"{FLATTENING}D"
_E2 = f"{FLATTENING * (2 - FLATTENING)}D"
_SECOND_E2 = f"{CHORD_TOLERANCE_FACTOR - 1}D"


def position(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert a point to an ECEF position. Coordinates must be valid and in degrees."""
    phi, lam = f"radians({lat})", f"radians({lon})"
    prime_vertical_radius = f"({_A} / sqrt(1 - {_E2} * sin({phi}) * sin({phi})))"
    return F.expr(f"""struct({prime_vertical_radius} * cos({phi}) * cos({lam}) AS x,
                   {prime_vertical_radius} * cos({phi}) * sin({lam}) AS y,
                   {prime_vertical_radius} * sin({phi}) * (1 - {_E2}) AS z)""")


def geodesic_km(start: str, end: str, chord_at_most_km: float = math.inf) -> Column:
    """Compute the geodesic distance in km between two positions.

    For positions known to be close, pass ``chord_at_most_km`` to get an expression that Spark can
    fuse with adjacent operators in whole-stage code generation.
    """
    return F.expr(geodesic_km_sql(start, end, chord_at_most_km))


def is_chord_within_radius(start: str, end: str, radius_km: float) -> Column:
    """Build a cheap radius prefilter with no false negatives and few false positives."""
    return F.expr(squared_chord_sql(start, end)) <= radius_km**2


def is_within_radius(start: str, end: str, radius_km: float) -> Column:
    """Check whether the geodesic distance between two positions is at most ``radius_km``."""
    distance_km = geodesic_km(start, end, radius_km)
    return is_chord_within_radius(start, end, radius_km) & (distance_km <= radius_km)


def max_safe_chord_km(radius_km: float) -> float:
    """Return the longest chord whose geodesic is within ``radius_km`` even at maximum curvature."""
    min_curvature_radius_km = POLAR_RADIUS_KM**2 / EQUATORIAL_RADIUS_KM
    return (
        2
        * min_curvature_radius_km
        * math.sin(min(radius_km / (2 * min_curvature_radius_km), 1))
    )


def squared_chord_sql(start: str, end: str) -> str:
    """Build SQL for the squared chord length. The chord is a lower bound on geodesic distance."""
    return (
        "("
        + " + ".join(f"pow({start}.{axis} - {end}.{axis}, 2)" for axis in "xyz")
        + ")"
    )


def geodesic_km_sql(start: str, end: str, chord_at_most_km: float = math.inf) -> str:
    """Build the SQL expression for :func:`geodesic_km`."""
    if chord_at_most_km <= _SHORT_CHORD_KM:
        return _short_geodesic_sql(start, end)
    is_long = f"{squared_chord_sql(start, end)} > {_SHORT_CHORD_KM**2}"
    return f"if({is_long}, {_long_geodesic_sql(start, end)}, {_short_geodesic_sql(start, end)})"


def _short_geodesic_sql(start: str, end: str) -> str:
    """Build SQL approximating the arc length over a chord c as c * (1 + u/24 + 3u^2/640).

    Here u = (curvature * c)^2. Curvature increases with the chord's slope relative to the
    equatorial plane and decreases with its midpoint's distance from that plane.
    """
    c2 = squared_chord_sql(start, end)
    slope_term = f"pow({start}.z - {end}.z, 2) / greatest({c2}, 1e-300)"
    latitude_term = f"pow(({start}.z + {end}.z) / (2 * {_B}), 2)"
    u = f"{c2} * pow((1 + {_SECOND_E2} * {slope_term}) / {_A}, 2) / (1 + {_SECOND_E2} * {latitude_term})"
    return f"(sqrt({c2}) * (1 + {u} * (1D / 24 + 3D / 640 / pow({_A}, 2) * {c2})))"


def _long_geodesic_sql(start: str, end: str) -> str:
    """Build SQL that solves the inverse geodesic problem by bisecting on the initial azimuth.

    The path starts at the endpoint nearer a pole, reflected into the southern hemisphere. ``aim``
    is the initial azimuth, measured from due east. The longitude at which the path reaches the
    target latitude increases monotonically as ``aim`` turns south, so bisection always converges.
    """
    endpoints = f"""struct(
        greatest(abs({start}.z), abs({end}.z)) / {_B} AS sin1,
        least(hypot({start}.x, {start}.y), hypot({end}.x, {end}.y)) / {_A} AS cos1,
        -sign({start}.z * {end}.z) * least(abs({start}.z), abs({end}.z)) / {_B} AS sin2,
        atan2(abs({start}.x * {end}.y - {start}.y * {end}.x),
              {start}.x * {end}.x + {start}.y * {end}.y) AS lon)"""
    iterations = f"sequence(1, {_BISECTION_ITERATIONS})"
    initial_path = (
        "struct(0D AS aim, 0D AS sin_alpha, 0D AS sigma, 0D AS cos_mid, 0D AS miss)"
    )
    next_path = bind_sql(
        "_aim",
        "_path.aim + sign(_path.miss) * pi() / shiftleft(1, _step)",
        _trace_geodesic_sql(),
    )
    bisection = f"aggregate({iterations}, {initial_path}, (_path, _step) -> {next_path}, _path -> {_path_length_sql()})"
    return bind_sql("_ends", endpoints, bisection)


def _trace_geodesic_sql() -> str:
    """Build SQL for the path with initial azimuth ``_aim`` and its longitude residual, ``miss``."""
    north1 = "(-sin(_aim) * _ends.cos1)"
    heading = f"""struct(
        cos(_aim) * _ends.cos1 AS sin_alpha,
        {north1} AS north1,
        sqrt({north1} * {north1} + (_ends.sin1 - _ends.sin2) * (_ends.sin1 + _ends.sin2))
            AS north2)"""
    cos2_alpha = "(1 - _h.sin_alpha * _h.sin_alpha)"
    arc1 = "atan2(_ends.sin1, _h.north1)"
    arc2 = "atan2(_ends.sin2, _h.north2)"
    arc = f"""struct(
        {arc2} + {arc1} AS sigma,
        cos({arc2} - {arc1}) AS cos_mid,
        {_F} / 16 * {cos2_alpha} * (4 + {_F} * (4 - 3 * {cos2_alpha})) AS c)"""
    sphere_lon = """(atan2(_h.sin_alpha * _ends.sin1, _h.north1)
        + atan2(_h.sin_alpha * _ends.sin2, _h.north2))"""
    lon_correction = f"""(1 - _a.c) * {_F} * _h.sin_alpha * (_a.sigma + _a.c * sin(_a.sigma)
        * (_a.cos_mid + _a.c * cos(_a.sigma) * (2 * _a.cos_mid * _a.cos_mid - 1)))"""
    path = f"""struct(_aim AS aim, _h.sin_alpha AS sin_alpha, _a.sigma AS sigma,
        _a.cos_mid AS cos_mid, _ends.lon - {sphere_lon} + {lon_correction} AS miss)"""
    return bind_sql("_h", heading, bind_sql("_a", arc, path))


def _path_length_sql() -> str:
    """Build SQL for the length of ``_path``, corrected to first order for its longitude residual."""
    u2 = "_w"
    cos_mid = "_path.cos_mid"
    sigma = "_path.sigma"
    a = f"(1 + {u2} / 16384 * (4096 + {u2} * (-768 + {u2} * (320 - 175 * {u2}))))"
    b = f"({u2} / 1024 * (256 + {u2} * (-128 + {u2} * (74 - 47 * {u2}))))"
    delta_sigma = f"""_b * sin({sigma}) * ({cos_mid} + _b / 4 * (cos({sigma}) * (2 * {cos_mid} * {cos_mid} - 1)
        - _b / 6 * {cos_mid} * (4 * sin({sigma}) * sin({sigma}) - 3) * (4 * {cos_mid} * {cos_mid} - 3)))"""
    length = (
        f"{_B} * {a} * ({sigma} - {delta_sigma}) + {_A} * _path.sin_alpha * _path.miss"
    )
    return bind_sql(
        u2,
        f"(1 - _path.sin_alpha * _path.sin_alpha) * {_SECOND_E2}",
        bind_sql("_b", b, length),
    )
