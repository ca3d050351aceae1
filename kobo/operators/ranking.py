"""Ordering helpers with NULL placement spelled out, and a global running total that stays
distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kobo.session import checkpoint_root


def top_k(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order``; Spark plans this as a bounded top-k per task."""
    return rows.orderBy(*order).limit(k)


def running_total(rows: DataFrame, order: list[Column], value: str,
                  rank_name: str = "position", total_name: str = "running_total",
                  grand_name: str = "grand_total") -> DataFrame:
    """Adds a 1-based position in ``order`` (which must be a total order), the running sum of
    ``value`` up to and including the row, and the grand total.

    A window without a partition would pull every row into one task. Instead the rows are
    range-partitioned and sorted by ``order``; each partition's count and sum become a small
    table of offsets (one row per partition), and positions and sums inside a partition are
    computed with a window partitioned by partition index. The sorted rows are checkpointed to
    the shared checkpoint folder with their partition index. ``value`` should be an exact type
    (decimal or integer) so that the result does not depend on the partitioning.
    """
    checkpoint_root(rows.sparkSession)
    # The partition index is stored with the rows, so both uses below see the same ranges
    # even if the sort were computed twice or after a lost executor.
    ordered = rows.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    per_part = ordered.groupBy("_part").agg(
        F.count("*").alias("_n"), F.sum(value).alias("_sum")
    )
    # One row per partition: the offsets are tiny whatever the data size.
    everything = Window.partitionBy(F.lit(0))
    earlier = everything.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(everything).alias(grand_name),
    )
    inside = Window.partitionBy("_part").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.withColumn("_pos", F.row_number().over(inside)).withColumn(
        "_run", F.sum(value).over(upto)
    )
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.select(
        *rows.columns,
        (F.col("_pos") + F.col("_n_before")).alias(rank_name),
        (F.col("_run") + F.col("_sum_before")).alias(total_name),
        F.col(grand_name),
    )
