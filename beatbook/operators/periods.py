"""Convert a history of observed states into validity periods (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def state_periods(
    history_df: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive rows with the same state. Timestamps must be unique per key.

    The result has the key, ``valid_from``, ``valid_to`` (the start of the next period, or null),
    the state columns and the number of ``observations``.

    To avoid sending a key's whole history to one task, periods are first built within each hour.
    Only an hour's first and last periods can cross its boundaries, so only those are merged by key.
    """
    observations_df = history_df.select(
        key,
        F.struct(F.to_date(time_col), F.hour(time_col)).alias("_hour"),
        F.struct(*state_cols).alias("_state"),
        F.col(time_col).alias("valid_from"),
        F.lit(None).cast(history_df.schema[time_col].dataType).alias("valid_to"),
        F.lit(1).alias("observations"),
    )
    hourly_df = _merge_adjacent_periods(
        observations_df, [key, "_hour"], adjoins_previous=F.lit(True)
    )
    is_first = F.col("_run") == 1
    is_last = F.col("valid_to").isNull()
    interior_df = hourly_df.filter(~is_first & ~is_last)
    boundary_df = _merge_adjacent_periods(
        hourly_df.filter(is_first | is_last), [key], adjoins_previous=is_first
    )
    output_cols = [key, "valid_from", "valid_to", "_state.*", "observations"]
    return interior_df.select(*output_cols).union(boundary_df.select(*output_cols))


def _merge_adjacent_periods(
    periods_df: DataFrame, group_cols: Sequence[str], adjoins_previous: Column
) -> DataFrame:
    """Merge each period into the previous one if they are adjacent and have the same state."""
    window = Window.partitionBy(*group_cols).orderBy("valid_from")
    is_continuation = adjoins_previous & F.col("_state").eqNullSafe(
        F.lag("_state").over(window)
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(window))
    return (
        periods_df.withColumns({"_starts": ~is_continuation, "valid_to": valid_to})
        .withColumn("_run", F.count_if("_starts").over(window))
        .groupBy(*group_cols, "_run", "_state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
    )
