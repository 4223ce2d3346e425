"""Exact set similarity join.

Tiny sets are joined on every subset that could be their full intersection, so only similar sets
match, however frequent their items are. A set has many subsets but few distinct heads (a subset's
first two items), so sets are partitioned by head.

Other sets have too many subsets, and use prefix filtering (Wang, Li and Feng, SIGMOD 2012).
With items sorted rarest first, the first few items that two similar sets share lie in a short
prefix of both. Candidates are joined on prefix items, then verified against the full sets. Small
sets join on item triples, which are selective. Large sets have too many, and join on single items.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.operators.joins import join_with
from beatbook.operators.ranking import top_n_per_group
from beatbook.operators.skew import find_hot_keys, shuffle_partitions
from beatbook.sources import scratch

_MAX_TINY_SET_SIZE = 11
_MAX_SMALL_SET_SIZE = 64
_HEAD_ITEMS = 2
_SIGNATURE_ITEMS = 3
# Sets explode into more rows after the shuffle, so they use more partitions than usual.
_TASKS_PER_PARTITION = 2


def similar_sets(
    left: DataFrame,
    right: DataFrame,
    min_similarity: Fraction,
    min_overlap: int,
    best: int | None = None,
) -> DataFrame:
    """Return the ``left``/``right`` pairs that meet the ``shared`` and ``similarity`` thresholds.

    Each input has distinct ``members``: a space-separated string of items that contain no spaces.
    ``shared`` is the intersection size and ``similarity`` is the Jaccard index.

    Pass ``best`` if only that many top matches per left set are needed; pairs guaranteed to rank
    lower may then be pruned. This requires a ``priority`` column on ``right``, where the higher
    value breaks ties in similarity.
    """
    if min_similarity <= 0 or min_overlap < 1:
        raise ValueError("Similar sets must have something in common")
    left_sets = left.select("members", F.lit(True).alias("is_left"))
    priority_cols = [] if best is None else ["priority"]
    right_sets = right.select("members", F.lit(False).alias("is_left"), *priority_cols)
    sets = scratch.materialize(
        left_sets.unionByName(right_sets, allowMissingColumns=True)
        .withColumn("size", _set_size("members"))
        .filter(F.col("size") >= min_overlap)
    )
    subset_pairs = _pairs_by_subset(sets, min_similarity, min_overlap, best)
    prefix_pairs = _pairs_by_prefix(sets, min_similarity, min_overlap)
    overlap = F.size(F.array_intersect(F.split("left", " "), F.split("right", " ")))
    union_size = _set_size("left") + _set_size("right") - F.col("shared")
    numerator, denominator = min_similarity.as_integer_ratio()
    return (
        subset_pairs.union(prefix_pairs)
        .select("left", "right", overlap.alias("shared"))
        .filter(F.col("shared") >= min_overlap)
        .filter(
            F.col("shared").cast("long") * denominator
            >= union_size.cast("long") * numerator
        )
        .distinct()
        .withColumn("similarity", F.col("shared") / union_size)
    )


def _set_size(members_col: str) -> Column:
    return F.size(F.split(members_col, " "))


def _max_missing_items_sql(
    size_sql: str, min_similarity: Fraction, min_overlap: int
) -> str:
    """Build SQL for the maximum number of a set's items that a similar set may lack."""
    numerator, denominator = min_similarity.as_integer_ratio()
    jaccard_overlap_sql = (
        f"({size_sql} * {numerator}L + {denominator - 1}) div {denominator}"
    )
    return f"int({size_sql} - greatest({jaccard_overlap_sql}, {min_overlap}))"


def _pairs_by_subset(
    sets: DataFrame, min_similarity: Fraction, min_overlap: int, best: int | None
) -> DataFrame:
    """Find similar pairs of tiny sets by joining on a subset and the left set's size.

    Each set is shuffled once per head and exploded into subsets within that head's partition.
    Subsets are shuffled individually only for hot heads, which would skew their partition.
    """

    def build_join_sides(heads: DataFrame) -> tuple[DataFrame, DataFrame]:
        subsets = _explode_subsets(heads, min_similarity, min_overlap)
        left_subsets = subsets.filter("is_left").withColumn(
            "signature", F.xxhash64("subset", "size")
        )
        right_subsets = subsets.filter("NOT is_left").withColumnRenamed(
            "members", "right"
        )
        return left_subsets.withColumnRenamed("members", "left"), right_subsets

    num_partitions = shuffle_partitions(sets.sparkSession)
    num_tasks = num_partitions * _TASKS_PER_PARTITION
    tiny_sets = _explode_heads(
        sets.filter(F.col("size") <= _MAX_TINY_SET_SIZE), min_similarity, min_overlap
    )
    hot_heads = F.broadcast(
        find_hot_keys(
            _explode_subsets(tiny_sets, min_similarity, min_overlap),
            ["head"],
            num_partitions,
        )
    )

    left_subsets, right_subsets = build_join_sides(
        tiny_sets.join(hot_heads, "head", "left_anti")
        .withColumn("task", F.pmod("head", F.lit(num_tasks)).cast("int"))
        .repartitionById(num_tasks, "task")
    )
    # Listing the join keys first lets the pruning window and the join share one sort.
    right_signatures = _prune_right_subsets(
        _with_subset_signatures(right_subsets, min_similarity),
        ["signature", "task", "subset"],
        best,
    )
    colocated_pairs = left_subsets.join(
        right_signatures.hint("merge"), ["signature", "task"]
    )

    left_subsets, right_subsets = build_join_sides(
        tiny_sets.join(hot_heads, "head", "left_semi")
    )
    right_signatures = _with_subset_signatures(
        _prune_right_subsets(right_subsets, ["subset"], best), min_similarity
    )
    hot_pairs = join_with(
        left_subsets,
        right_signatures,
        ["signature"],
        "merge",
        many_to_many=best is None,
    )
    return colocated_pairs.select("left", "right").union(
        hot_pairs.select("left", "right")
    )


def _prune_right_subsets(
    right_subsets: DataFrame, keys: list[str], best: int | None
) -> DataFrame:
    """Keep the top ``best`` right sets per subset, or all of them if ``best`` is None.

    Among the sets containing a subset, the ``best`` smallest outrank any other set that shares only
    that subset with a left set.
    """
    if best is None:
        return right_subsets
    return top_n_per_group(right_subsets, keys, ["size", F.desc("priority")], best)


def _with_subset_signatures(
    right_subsets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Explode each right subset into one ``signature`` per possible size of a similar left set."""
    numerator, denominator = min_similarity.as_integer_ratio()
    max_size_sql = f"least(kept * {denominator}L div {numerator} + kept - size, {_MAX_TINY_SET_SIZE})"
    exploded = right_subsets.withColumn(
        "left_size", F.expr(f"explode(sequence(kept, int({max_size_sql})))")
    )
    return exploded.withColumn("signature", F.xxhash64("subset", "left_size"))


def _explode_heads(
    sets: DataFrame, min_similarity: Fraction, min_overlap: int
) -> DataFrame:
    """Explode each set into one row per subset ``head``, with a bitmask of ``skipped`` items."""
    max_missing_sql = _max_missing_items_sql("size", min_similarity, min_overlap)
    exploded = _with_items(sets).selectExpr(
        "*", "0L AS head", "0 AS chosen", "-1 AS place"
    )
    for depth in range(min(_HEAD_ITEMS, min_overlap)):
        exploded = (
            exploded.withColumn(
                "place",
                F.expr(f"explode(sequence(place + 1, {max_missing_sql} + {depth}))"),
            )
            .withColumn("head", F.expr("xxhash64(head, items[place])"))
            .withColumn("chosen", F.expr("chosen + shiftleft(1, place)"))
        )
    return exploded.selectExpr(
        *sets.columns, "head", "shiftleft(2, place) - 1 - chosen AS skipped"
    )


def _explode_subsets(
    heads: DataFrame, min_similarity: Fraction, min_overlap: int
) -> DataFrame:
    """Explode each head into one row per candidate ``subset``, with its item count in ``kept``."""
    prefix_length_sql = f"{min(_HEAD_ITEMS, min_overlap)} + bit_count(skipped)"
    masks_sql = (
        f"sequence(skipped, shiftleft(1, size) - 1, shiftleft(1, {prefix_length_sql}))"
    )
    subset_items = [
        F.when(F.bit_get("omitted", F.lit(index)) == 0, F.get("items", index))
        for index in range(_MAX_TINY_SET_SIZE)
    ]
    return (
        _with_items(heads)
        .withColumn(
            "spare", F.expr(_max_missing_items_sql("size", min_similarity, min_overlap))
        )
        .selectExpr(
            "*",
            f"explode(filter({masks_sql}, bits -> bit_count(bits) <= spare)) AS omitted",
        )
        .withColumn("kept", F.col("size") - F.bit_count("omitted"))
        .withColumn("subset", F.concat_ws(" ", *subset_items))
    )


def _with_items(sets: DataFrame) -> DataFrame:
    return sets.withColumn("items", F.sort_array(F.split("members", " ")))


def _pairs_by_prefix(
    sets: DataFrame, min_similarity: Fraction, min_overlap: int
) -> DataFrame:
    """Use prefix filtering to find candidate pairs in which at least one set isn't tiny."""
    eligible_sets = sets.filter(
        F.col("size") > int(_MAX_TINY_SET_SIZE * min_similarity)
    )
    signatures = _prefix_signatures(
        scratch.materialize(_sort_items_by_frequency(eligible_sets)),
        min_similarity,
        min_overlap,
    )
    is_tiny = _set_size("members") <= _MAX_TINY_SET_SIZE
    left_signatures = signatures.filter("is_left").select(
        "signature", is_tiny.alias("is_left_tiny"), F.col("members").alias("left")
    )
    left_tiny_flags = F.explode(
        F.when(is_tiny, F.lit([False])).otherwise(F.lit([False, True]))
    )
    right_signatures = signatures.filter("NOT is_left").select(
        "signature",
        left_tiny_flags.alias("is_left_tiny"),
        F.col("members").alias("right"),
    )
    pairs = join_with(
        left_signatures,
        right_signatures,
        ["signature", "is_left_tiny"],
        "merge",
        many_to_many=True,
    )
    return pairs.select("left", "right")


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    items = sets.withColumn("item", F.explode(F.split("members", " ")))
    item_counts = scratch.materialize(items.groupBy("item").count())
    return (
        join_with(items, item_counts, ["item"], "broadcast")
        .groupBy("members", "is_left")
        .agg(F.expr("sort_array(collect_list(struct(count, item))).item AS items"))
    )


def _prefix_signatures(
    sets: DataFrame, min_similarity: Fraction, min_overlap: int
) -> DataFrame:
    """Generate prefix signatures. A set that may match small and large sets gets both kinds."""
    max_missing_sql = _max_missing_items_sql("size(items)", min_similarity, min_overlap)

    def hash_combinations(df: DataFrame, num_items: int) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"{max_missing_sql} AS spare", "0L AS signature", "-1 AS place"
        )
        for depth in range(num_items):
            exploded = exploded.withColumn(
                "place", F.expr(f"explode(sequence(place + 1, spare + {depth}))")
            ).withColumn("signature", F.expr("xxhash64(signature, items[place])"))
        return exploded.select("members", "is_left", "signature")

    small_sets = sets.filter(F.size("items") <= _MAX_SMALL_SET_SIZE)
    large_sets = sets.filter(
        F.size("items") > int(_MAX_SMALL_SET_SIZE * min_similarity)
    )
    return hash_combinations(small_sets, min(_SIGNATURE_ITEMS, min_overlap)).union(
        hash_combinations(large_sets, 1)
    )
