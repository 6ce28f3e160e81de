"""Number the rows of a table from 0 in a given order, without gathering them in one task."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id holds the partition above these bits and the row below.
ROW_BITS = 33


def sorted_rows(df: DataFrame, *keys: str) -> tuple[DataFrame, Column, int]:
    """The rows in the order of ``keys``, the column that numbers them, and their count.

    Range partitions are sorted and written to the shared checkpoint folder, so that a
    lost executor can't change the order; a row's number is its place in its partition
    after the rows of the partitions before. Only one count for each partition reaches
    the driver. Rows equal in all keys share a range of numbers in any order.
    """
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint()
    counts = dict(placed.groupBy(F.spark_partition_id()).count().collect())
    sizes = [counts.get(part, 0) for part in range(max(counts, default=0) + 1)]
    before = np.array([0, *accumulate(sizes)][:-1])

    @F.pandas_udf("bigint")
    def number(row_id):
        part, row = row_id.to_numpy() >> ROW_BITS, row_id & ((1 << ROW_BITS) - 1)
        return row + before[part]

    return placed, number(F.monotonically_increasing_id()), sum(sizes)
