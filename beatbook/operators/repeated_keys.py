"""Separation of rows with unique keys so that they can skip a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.operators.aggregates import count_as
from beatbook.session import temporary_settings
from beatbook.sources import scratch

# At three longs per bucket, the hash ranges hold at most 24 MiB of values.
BUCKETS = 2**20

# Key-only rows compress so well that size-based AQE coalescing would give a task millions of keys.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[str], buckets: int = BUCKETS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a known unique key and possible duplicates. Null counts as a key.

    Only the keys are shuffled. Duplicate keys are hashed into a fixed number of buckets, and only
    each bucket's hash range is broadcast. A unique key that hashes into a range is treated as a
    possible duplicate. These false positives become common once duplicate keys outnumber buckets.

    ``df`` is scanned once for its keys and once per output, so it should be materialized.
    """
    duplicate_keys = df.groupBy(*keys).agg(count_as("_rows")).filter("_rows > 1")
    key_hash = F.xxhash64(*keys)
    bucket = F.pmod(key_hash, F.lit(buckets))
    with temporary_settings(df.sparkSession, _NO_COALESCE_CONF):
        hash_ranges = scratch.materialize(
            duplicate_keys.groupBy(bucket.alias("_bucket")).agg(
                F.min(key_hash).alias("_lowest"), F.max(key_hash).alias("_highest")
            )
        )
    in_range = (bucket == F.col("_bucket")) & key_hash.between(
        F.col("_lowest"), F.col("_highest")
    )
    return (
        df.join(F.broadcast(hash_ranges), in_range, "left_anti"),
        df.join(F.broadcast(hash_ranges), in_range, "left_semi"),
    )
