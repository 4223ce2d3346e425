"""Connected components for graphs of any size and diameter.

Each task contracts its edges into star graphs. When a node appears in stars from several tasks,
their centres are joined by edges, and the resulting, much smaller graph is solved recursively.
Centres are chosen with a different hash at each level, which shrinks even a worst-case graph by a
constant
factor (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.sources import scratch

MAX_EDGES_IN_MEMORY = 1_000_000


def label_components(
    nodes_df: DataFrame, edges_df: DataFrame, max_edges: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Add a ``component`` column holding a representative node of each ``node``'s component.

    ``edges_df`` has two columns of integer or string node IDs. Edge direction, self-loops and
    duplicate edges are ignored.
    """
    partitioned_df = _partition_by_node(edges_df.toDF("a", "b").filter("a <> b"))
    return _relabel(
        nodes_df.withColumn("component", F.col("node")),
        partitioned_df,
        max_edges,
        level=0,
    )


def _relabel(
    labelled_df: DataFrame, edges_df: DataFrame, max_edges: int, level: int
) -> DataFrame:
    """Merge ``component`` labels that are connected by the edges."""
    stars_df = scratch.materialize(_contract_locally(edges_df, max_edges, level))
    assigned_df = stars_df.withColumn(
        "component", F.min("centre").over(Window.partitionBy("node"))
    )
    mapping_df = assigned_df.select("node", "component").distinct()
    remaining_df = (
        assigned_df.filter("centre <> component")
        .select("centre", "component")
        .toDF("a", "b")
    )
    if edge_count := remaining_df.count():
        # Once the remaining edges fit in one task, a single partition ends the recursion.
        partitioned_df = (
            remaining_df.repartition(1)
            if edge_count < max_edges
            else _partition_by_node(remaining_df)
        )
        mapping_df = _relabel(mapping_df, partitioned_df, max_edges, level + 1)
    return (
        labelled_df.join(mapping_df.toDF("component", "_merged"), "component", "left")
        .withColumn("component", F.coalesce("_merged", "component"))
        .select(*labelled_df.columns)
    )


def _partition_by_node(edges_df: DataFrame) -> DataFrame:
    """Symmetrise, deduplicate and range-partition edges, so that a hot node can span partitions."""
    symmetric_df = edges_df.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    return symmetric_df.distinct().orderBy("a", "b")


def _contract_locally(edges_df: DataFrame, max_edges: int, level: int) -> DataFrame:
    """Contract each partition's edges into (``node``, ``centre``) rows with the same connectivity.

    The functions are nested so that they are serialized with the task, and executors don't need
    this package installed.
    """

    def build_stars(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(
            pd.concat([edges_pdf["a"], edges_pdf["b"]]).to_numpy()
        )
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(level))
        )
        a, b = np.split(np.argsort(hash_order)[endpoints], 2)
        nodes = nodes[hash_order]
        parent = np.arange(len(nodes))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            unmerged = parent[a] != parent[b]
            a, b = parent[a[unmerged]], parent[b[unmerged]]
        return pd.DataFrame({"node": nodes, "centre": nodes[parent]})

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield build_stars(pd.concat(buffer))
                buffer = []
        if buffer:
            yield build_stars(pd.concat(buffer))

    return edges_df.mapInPandas(
        contract_partition, edges_df.toDF("node", "centre").schema
    )
