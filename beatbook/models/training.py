"""Split the shards into training and scoring sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from beatbook.operators.aggregates import count_as
from beatbook.operators.joins import join_with
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_table


def read_training_and_scoring(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Return the older shard, minus overlapping records, for training and the newer for scoring."""
    old_df = read_table(spark, source, "incidents_old")
    new_df = read_table(spark, source, "incidents_new")
    return (
        join_with(
            old_df, new_df.select("dr_no").distinct(), ["dr_no"], how="left_anti"
        ),
        new_df,
    )


def weighted_examples(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Return distinct examples with their row count as ``weight``. Raise ValueError if empty."""
    examples_df = scratch.materialize(df.groupBy(*columns).agg(count_as("weight")))
    if examples_df.isEmpty():
        raise ValueError("There are no rows to learn from")
    return examples_df
