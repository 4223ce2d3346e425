"""Consecutive row numbers for a DataFrame of any size.

Rows are range-partitioned, sorted and checkpointed to shared storage along with their index in the
partition. A row's number is that index plus the row count of all preceding partitions.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.sources import scratch

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[Column], output_col: str = "row_no"
) -> DataFrame:
    """Prepend a column of 1-based row numbers in the given sort order.

    Each output partition holds a consecutive range of numbers, which are stable after executor
    loss. The input partition ID breaks ties, so a long run of equal rows can span partitions.
    """
    sorted_df = scratch.checkpoint(
        df.withColumn("_place", F.spark_partition_id())
        .repartitionByRange(*order, "_place")
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    row_number = partition_offset + F.col("_place") % 2**_ROW_BITS + 1
    return sorted_df.select(row_number.alias(output_col), *df.columns)
