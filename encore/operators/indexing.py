"""Consecutive row numbers without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import materialize


def with_global_index(df: DataFrame, name: str = "index", *order: str) -> DataFrame:
    """Append ``name``: 0, 1, 2, ... over all rows, in ``order`` when given.

    The rows (sorted by ``order``, which range-partitions them) are first
    materialized in the shared checkpoint folder, so partition contents are
    fixed. Each partition's row count gives its starting offset through a
    window over one row per partition; rows then add their position inside
    their partition. No step sees more than one partition's rows, so the
    numbering scales like the sort.
    """
    src = df.orderBy(*order) if order else df
    fixed = materialize(src)
    mid = F.monotonically_increasing_id()
    pid = F.spark_partition_id()
    tagged = fixed.select("*", pid.alias("_pid"), (mid - F.shiftleft(pid.cast("long"), 33)).alias("_pos"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    # One row per partition: a size bound known before the join, so it is broadcast.
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_pos"))
            .drop("_pid", "_pos", "_off"))
