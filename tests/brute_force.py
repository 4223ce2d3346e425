"""Brute-force reference implementations for verifying the more complex distributed computations."""

from collections.abc import Hashable, Iterable

import numpy as np

_A, _F = 6378.137, 1 / 298.257223563
_AXES = np.array([_A, _A, _A * (1 - _F)])


def integrate_geodesics(
    lat, lon, azimuth, km, steps: int = 2000
) -> tuple[np.ndarray, np.ndarray]:
    """Compute geodesic endpoints on the WGS 84 ellipsoid by Runge-Kutta (RK4) integration."""
    phi, lam, alpha = np.radians([lat, lon, azimuth])
    up = np.stack(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=-1
    )
    east = np.stack([-np.sin(lam), np.cos(lam), 0 * lam], axis=-1)
    position = up * _AXES**2 / np.linalg.norm(up * _AXES, axis=-1, keepdims=True)
    heading = (
        np.cos(alpha)[:, None] * np.cross(up, east) + np.sin(alpha)[:, None] * east
    )

    def derivative(state):
        normal = state[0] / _AXES**2
        accel_scale = (state[1] ** 2 / _AXES**2).sum(axis=-1) / (normal**2).sum(axis=-1)
        return (
            np.stack([state[1], -accel_scale[:, None] * normal])
            * (np.asarray(km) / steps)[:, None]
        )

    state = np.stack([position, heading])
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + k1 / 2)
        k3 = derivative(state + k2 / 2)
        state = state + (k1 + 2 * k2 + 2 * k3 + derivative(state + k3)) / 6
    x, y, z = (state[0] / _AXES**2).T
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


def distances_km(starts, ends) -> np.ndarray:
    """Return the pairwise distance matrix in km. Valid for points up to about 100 km apart."""

    def to_ecef(points):
        phi, lam = np.radians(np.asarray(points, dtype=float)).T
        up = np.stack(
            [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=-1
        )
        return up * _AXES**2 / np.linalg.norm(up * _AXES, axis=-1, keepdims=True)

    chords = np.linalg.norm(to_ecef(starts)[:, None] - to_ecef(ends)[None], axis=-1)
    return 2 * _A * np.arcsin(np.minimum(chords / (2 * _A), 1))


def flat_distances(starts, ends) -> np.ndarray:
    """Return the pairwise equirectangular distance matrix, in degrees of latitude."""
    deltas = np.asarray(starts)[:, None] - np.asarray(ends)[None]
    return np.hypot(deltas[..., 0], 0.83 * deltas[..., 1])


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the graph's connected components as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            small, large = sorted([component_by_node[a], component_by_node[b]], key=len)
            large |= small
            component_by_node.update(dict.fromkeys(small, large))
    return {frozenset(component) for component in component_by_node.values()}


def partition_by_label(labelled_items: Iterable[tuple]) -> set[frozenset]:
    """Group ``(item, label)`` pairs into sets of items with the same label."""
    groups = {}
    for item, label in labelled_items:
        groups.setdefault(label, set()).add(item)
    return {frozenset(group) for group in groups.values()}
