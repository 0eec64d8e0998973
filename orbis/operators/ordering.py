"""Ranking helpers that stay distributed."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: every task keeps
    its own n best rows, so no global sort happens. The rank is then numbered
    over those n rows only.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, group: list[str], n: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, ranked from 1.

    The filter on ``row_number() <= n`` lets the optimizer add a partial
    per-task group limit before the shuffle, so a group holding most rows
    ships at most n rows from each task.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= n
    )


def with_position(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Number every row 1, 2, ... in ``order`` without a single-task window.

    The frame is range-partitioned and sorted, each row gets its index within
    its partition, and a prefix sum over the per-partition counts (one row per
    partition) gives each partition its offset. Positions are ``bigint``. The
    result keeps the sorted order.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_first", "_offset")
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        position_col, F.col("_offset") + F.col("_mid") - F.col("_first") + 1
    )
    return out.drop("_part", "_mid", "_first", "_offset")
