"""Level-wise frequent itemset mining.

MLlib's FP-growth collects every basket containing an item into one task's in-memory tree. Here each
task holds only its own baskets, and each level shuffles only counts.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.operators.aggregates import sum_of
from beatbook.operators.joins import join_with
from beatbook.sources import scratch


def frequent_itemsets(baskets_df: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets, of any size, whose total basket weight is at least ``min_support``.

    Each basket has a ``weight`` and a unique ``items`` array of sorted, distinct strings without
    spaces. The result has ``members`` (sorted and space-separated), ``size`` and ``weight``.

    Infrequent items are pruned first. Then only frequent itemsets are extended, and only with items
    that sort after their last one. Each level's prefixes are materialized to avoid recomputation.
    """
    exploded_df = baskets_df.select(
        "weight", "items", F.explode("items").alias("members")
    )
    levels = [_filter_frequent(exploded_df, min_support)]
    prefixes_df = scratch.materialize(
        join_with(exploded_df, levels[0], ["members"], "broadcast", "left_semi")
        .groupBy(F.col("items").alias("basket"), "weight")
        .agg(F.sort_array(F.collect_list("members")).alias("items"))
        .filter("size(items) > 1")
        .selectExpr("string(NULL) AS members", "items", "weight")
    )
    prefixes_df = _extend_prefixes(prefixes_df)
    # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
    while levels[-1].count() > len(levels):
        if len(levels) > 1:
            frequent_df = join_with(
                prefixes_df, levels[-1], ["members"], "broadcast", "left_semi"
            )
            prefixes_df = scratch.materialize(frequent_df.filter("size(items) > 0"))
        prefixes_df = _extend_prefixes(prefixes_df)
        levels.append(_filter_frequent(prefixes_df, min_support))
    itemset_dfs = (
        df.withColumn("size", F.lit(size)) for size, df in enumerate(levels, start=1)
    )
    return reduce(DataFrame.union, itemset_dfs)


def _extend_prefixes(prefixes_df: DataFrame) -> DataFrame:
    """Extend each prefix with each of its remaining ``items``, keeping the items that follow."""
    return prefixes_df.selectExpr("*", "posexplode(items)").selectExpr(
        "concat_ws(' ', members, col) AS members",
        "slice(items, pos + 2, size(items)) AS items",
        "weight",
    )


def _filter_frequent(candidates_df: DataFrame, min_support: int) -> DataFrame:
    support_df = candidates_df.groupBy("members").agg(sum_of("weight"))
    return scratch.materialize(support_df.filter(F.col("weight") >= min_support))
