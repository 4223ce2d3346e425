"""Hot key detection and salting for skewed joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.operators.reshape import quoted_names, unused_name

_SAMPLE_FRACTION = 0.02
_SLICES_PER_PARTITION = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str], num_partitions: int) -> DataFrame:
    """Return the keys that would skew a partition, with their salt bucket count in ``_slices``.

    Each bucket holds a fixed fraction of all rows, which bounds the number of hot keys. They are
    estimated from a sample and collected to the driver so both sides of a join see the same keys.
    """
    num_slices = num_partitions * _SLICES_PER_PARTITION
    # The grand total row has null keys. Arrow allows a null struct only if its fields are nullable.
    fields = df.select(*keys).schema.toNullable()
    nullable_keys = [
        F.col(key).cast(field.dataType).alias(field.name)
        for key, field in zip(keys, fields)
    ]
    sample = (
        df.select(*nullable_keys).dropna(how="all").sample(_SAMPLE_FRACTION, seed=0)
    )
    top_counts = (
        sample.groupingSets([keys, []], *keys)
        .agg(F.count("*").alias("_rows"), (F.grouping_id() > 0).alias("_is_total"))
        .orderBy(F.desc("_rows"))
        .limit(num_slices + 1)
        .toArrow()
    )
    sample_size = max(top_counts["_rows"].to_pylist(), default=1)
    return (
        df.sparkSession.createDataFrame(top_counts)
        .filter("NOT _is_total")
        .select(
            *keys, F.ceil(F.col("_rows") * num_slices / sample_size).alias("_slices")
        )
        .filter("_slices > 1")
    )


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    num_partitions: int,
    salt_col: str,
    on_both_sides: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides of a join, for use as an extra join key.

    Each left row with a hot key gets one salt, and right rows are replicated across all of that
    key's salts. Left rows with a null key never match, so they can take any salt. The salt derives
    from the input partition ID, so it spreads even identical rows and is stable on task retries.

    With ``on_both_sides``, the right side's hot keys are salted in the same way, and a key that is
    hot on both sides gets the cross product of their salts.
    """
    left_hot_keys = find_hot_keys(left, left_keys, num_partitions)
    if not on_both_sides:
        return _assign_salts(
            left, left_keys, left_hot_keys, salt_col
        ), _replicate_across_salts(right, right_keys, left_hot_keys, salt_col)
    right_hot_keys = find_hot_keys(right, right_keys, num_partitions)
    right_salt_col = f"{salt_col}_second"
    left = _replicate_across_salts(
        _assign_salts(left, left_keys, left_hot_keys, salt_col),
        left_keys,
        right_hot_keys,
        right_salt_col,
    )
    right = _replicate_across_salts(
        _assign_salts(right, right_keys, right_hot_keys, right_salt_col),
        right_keys,
        left_hot_keys,
        salt_col,
    )
    combined_salt = F.shiftleft(F.col(salt_col).cast("long"), 32) + F.col(
        right_salt_col
    )
    return left.withColumn(salt_col, combined_salt).drop(
        right_salt_col
    ), right.withColumn(salt_col, combined_salt).drop(right_salt_col)


def _assign_salts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    slices_col = unused_name("_slices", df)
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    salt = F.when(has_null_key, F.col(salt_col)).otherwise(
        F.pmod(salt_col, F.coalesce(slices_col, F.lit(1)))
    )
    return (
        df.withColumn(salt_col, F.spark_partition_id())
        .join(F.broadcast(hot_keys.toDF(*keys, slices_col)), list(keys), "left")
        .select(*quoted_names(df), salt.alias(salt_col))
    )


def _replicate_across_salts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    slices_col = unused_name("_slices", df)
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(slices_col, F.lit(1)) - 1))
    return df.join(
        F.broadcast(hot_keys.toDF(*keys, slices_col)), list(keys), "left"
    ).select(*quoted_names(df), all_salts.alias(salt_col))
