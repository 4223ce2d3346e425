"""Shared DataFrame helpers for materialisation, sampling, key skew and connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.operators.components import label_components
from beatbook.operators.joins import join_with
from beatbook.session import temporary_settings
from beatbook.sources import scratch

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def settle(table: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared scratch storage and clean up its shuffle files."""
    with temporary_settings(table.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch.materialize(table)


def seeded_sample(
    table: DataFrame, key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest seeded key hashes, ordered by hash.

    The table should be materialised and have unique keys. Hashes well above the expected cutoff
    are filtered out first, so the final task receives few rows.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    fraction = (2 * sample_size + 100) / max(table.count(), 1)
    return (
        table.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(sample_size)
    )


def with_slice_counts(
    table: DataFrame, key: str, capacity: int, **size_exprs: Column
) -> DataFrame:
    """Add a column per size expression with the number of slices of ``capacity`` each key needs.

    The table is scanned twice, so it should be materialised or cheap to recompute.
    """
    slice_counts = [
        F.ceil(F.sum(expr) / capacity).alias(name) for name, expr in size_exprs.items()
    ]
    hot_keys = (
        table.groupBy(key)
        .agg(*slice_counts)
        .filter(F.greatest(F.lit(1), *size_exprs) > 1)
    )
    return join_with(table, settle(hot_keys), [key], how="left").withColumns(
        {name: F.greatest(name, F.lit(1)) for name in size_exprs}
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's connected ``component`` and that component's minimum id as ``component_id``.

    ``first_id`` holds the minimum id of each ``node``. ``edges`` is a materialised DataFrame of
    node pairs.
    """
    labelled_df = settle(label_components(nodes, edges))
    component_ids = (
        labelled_df.groupBy("component")
        .agg(F.min("first_id").alias("component_id"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
        .drop("nodes")
    )
    return join_with(
        labelled_df, component_ids, ["component"], "salted", "left"
    ).withColumn("component_id", F.coalesce("component_id", "first_id"))
