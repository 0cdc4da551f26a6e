"""Surrogate ids: dense, increasing ids in a total order, assigned without a global sort task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import checkpointed


def assign_ids(df: DataFrame, order_by: list[str], start: int | Column, id_col: str) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in the order of ``order_by``.

    The rows are range-partitioned and sorted within partitions, frozen by a checkpoint so that
    every pass sees the same partitions, then each partition's row count is turned into an
    offset.  Only the per-partition counts (one row per partition) are combined in one place.
    ``order_by`` should be a total order for the numbering to be reproducible.
    """
    ordered = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ordered = checkpointed(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (start_col + F.col("_off") + local).cast("long"))
        .drop("_pid", "_pos", "_off")
    )


def running_total(df: DataFrame, order_by: list[str], amount: str, total_col: str) -> DataFrame:
    """Add the sum of ``amount`` over each row and all rows before it in the order of ``order_by``.

    Rows are range-partitioned and summed within partitions; only one total per partition is
    combined in one place.  ``order_by`` must be unique.
    """
    ordered = checkpointed(df.repartitionByRange(*order_by).withColumn("_pid", F.spark_partition_id()))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_pid").agg(F.sum(amount).alias("_sum")).select(
        "_pid", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_off"))
    so_far = Window.partitionBy("_pid").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ordered.withColumn("_local", F.sum(amount).over(so_far))
        .join(F.broadcast(offsets), "_pid")   # one row per partition
        .withColumn(total_col, F.col("_off") + F.col("_local"))
        .drop("_pid", "_local", "_off")
    )


def rank_within_groups(df: DataFrame, group: str, order_by: list[str], rank_col: str) -> DataFrame:
    """Rank rows 0, 1, ... within each value of ``group`` in the order of ``order_by``.

    Uses :func:`assign_ids` over ``[group] + order_by`` and subtracts each group's first id;
    the per-group table (one row per group value) is small by assumption.
    """
    numbered = assign_ids(df, [group] + order_by, 0, "_gid")
    starts = numbered.groupBy(group).agg(F.min("_gid").alias("_start"),
                                         F.count(F.lit(1)).alias("_group_n"))
    return numbered.join(F.broadcast(starts), group).withColumn(
        rank_col, F.col("_gid") - F.col("_start")).drop("_gid", "_start")
