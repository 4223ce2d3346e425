"""Reassignment of graph nodes to make each region contiguous."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.operators.components import label_components
from beatbook.sources import scratch


def make_regions_contiguous(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Reassign the ``region`` of nodes outside their region's heaviest connected component.

    Each region keeps its heaviest component and expands from it breadth-first. A node reached by
    several regions at once joins the one with the lowest total weight. Unreachable nodes keep their
    region and are the only ones for which ``is_connected`` is false.

    ``nodes`` must be materialized, with a unique ``node`` and a ``weight`` per row. ``edges`` has
    two node columns. Direction, self-loops, duplicates and edges to unknown nodes are ignored.
    """
    neighbours = scratch.materialize(
        edges.toDF("a", "b")
        .selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .distinct()
        .join(nodes.select("node", "region"), "node")
        .join(nodes.selectExpr("node AS other", "region AS other_region"), "other")
        .selectExpr("node", "other", "region = other_region AS is_inner")
    )
    components = label_components(nodes, neighbours.filter("is_inner").drop("is_inner"))
    assigned = scratch.materialize(
        _heaviest_components(components).select("node", "weight", "region")
    )
    while not (
        frontier := scratch.materialize(_expand_frontier(nodes, neighbours, assigned))
    ).isEmpty():
        assigned = assigned.union(frontier)
    return (
        nodes.join(assigned.selectExpr("node", "region AS _holder"), "node", "left")
        .withColumn("region", F.coalesce("_holder", "region"))
        .select(*nodes.columns, F.isnotnull("_holder").alias("is_connected"))
    )


def _heaviest_components(components: DataFrame) -> DataFrame:
    """Return the nodes of each region's heaviest component. Break ties by size, then max node."""
    sort_key = F.struct(F.sum("weight"), F.count("*"), F.max("node")).alias("merit")
    heaviest = (
        components.groupBy("region", "component")
        .agg(sort_key)
        .groupBy("region")
        .agg(F.max_by("component", "merit").alias("component"))
    )
    return components.join(heaviest, "component", "left_semi")


def _expand_frontier(
    nodes: DataFrame, neighbours: DataFrame, assigned: DataFrame
) -> DataFrame:
    """Return unassigned neighbours of assigned nodes, with their lowest-weight adjacent region."""
    region_weights = assigned.groupBy("region").agg(F.sum("weight").alias("load"))
    return (
        nodes.select("node", "weight")
        .join(assigned, "node", "left_anti")
        .join(neighbours, "node")
        .join(assigned.selectExpr("node AS other", "region"), "other")
        .join(region_weights, "region")
        .groupBy("node", "weight")
        .agg(F.min_by("region", F.struct("load", "region")).alias("region"))
    )
