"""Brute-force reference implementations of steps shared by several operators."""

import numpy as np


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of an adjacency matrix with the lowest node index in its component."""
    labels = [None] * len(adjacency)
    for root in range(len(labels)):
        stack = [root]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = root
                stack += np.flatnonzero(adjacency[node]).tolist()
    return labels
