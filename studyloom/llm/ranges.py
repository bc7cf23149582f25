"""Global prefix sums over a DataFrame, computed with range partitioning."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.runtime.lineage import pin_as_table


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of `weight` over all preceding rows. `order_by` must have no ties.

    Rows are range-partitioned and the partitions are summed in parallel. Only one total per
    partition is collected to the driver, to compute the offsets of later partitions.
    """
    # Range boundaries are sampled, so materialize the partitioning before anything depends on it.
    partitioned_df = pin_as_table(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range]"
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(weight).over(window), F.lit(0))
    return partitioned_df.withColumn(output_col, partition_offset + local_sum).drop(
        "range"
    )
