"""Ranks, row numbers and running sums that avoid shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.plans.scratch import checkpoint

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_by: str | Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the limit map-side before the shuffle, so even a very large group sends at most
    ``k`` rows per map task to its reducer.
    """
    rank = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def number_rows(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    running_sums: dict[str, str] | None = None,
) -> DataFrame:
    """Sort ``df`` and add a global 1-based row number as ``output_col``.

    ``running_sums`` maps additional output columns to the integer columns they accumulate. Each
    range partition is numbered independently, then offset by the totals of preceding partitions.
    The partitions are checkpointed because their bounds are sampled and would change if recomputed.
    Without running sums the result keeps this partitioning, so output files are written in order.
    """
    running_sums = running_sums or {}
    partitioned = checkpoint(
        # Break ties by input partition id so that heavily duplicated sort keys are split too.
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    sums = [F.sum(source).alias(target) for target, source in running_sums.items()]
    summary = partitioned.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first"), *sums
    )
    partition_stats = {row["_range"]: row for row in summary.collect()}

    def get_partition_values(field: str) -> list[int]:
        partition_ids = range(max(partition_stats, default=0) + 1)
        return [
            partition_stats[i][field] if i in partition_stats else 0
            for i in partition_ids
        ]

    def lookup_by_partition(values: Sequence[int]) -> Column:
        return F.expr(f"array({', '.join(f'{value}L' for value in values)})[_range]")

    start_rows = accumulate(get_partition_values("_rows"), initial=1)
    offsets = [
        start - first_id
        for start, first_id in zip(start_rows, get_partition_values("_first"))
    ]
    new_cols = {output_col: F.col("_place") + lookup_by_partition(offsets)}
    for target, source in running_sums.items():
        running_window = Window.partitionBy("_range").orderBy("_place")
        prefix_sums = list(accumulate(get_partition_values(target), initial=0))
        new_cols[target] = F.sum(source).over(running_window) + lookup_by_partition(
            prefix_sums
        )
    return partitioned.withColumns(new_cols).drop("_range", "_place")
