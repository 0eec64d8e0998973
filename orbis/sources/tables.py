"""Loading the stored tables and forming valid point tables from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def pickup_points(pickups: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid pickups as planar points ``[lat, lon]`` with unit weight, and the columns ``keep``.

    A pickup is valid when both coordinates are present.
    """
    return pickups.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "point_id",
        F.array(F.col("lat").cast("double"), F.col("lon").cast("double")).alias("coords"),
        F.lit(1).cast("long").alias("weight"),
        *keep,
    )


def finite_coords(coords: Column, dim: int) -> Column:
    """True when ``coords`` holds exactly ``dim`` non-null finite values."""
    each_finite = F.forall(
        coords,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )
    return coords.isNotNull() & (F.size(coords) == dim) & each_finite


def feature_point_validity(features: DataFrame, dim: int = 8) -> Column:
    return finite_coords(F.col("coords"), dim) & (
        F.col("weight").isNull() | (F.col("weight") >= 0)
    )


def feature_points(features: DataFrame, dim: int = 8) -> DataFrame:
    """Valid weighted feature points; a missing weight means one."""
    return features.where(feature_point_validity(features, dim)).select(
        "point_id",
        F.col("coords").cast("array<double>").alias("coords"),
        F.coalesce(F.col("weight"), F.lit(1)).cast("long").alias("weight"),
    )


def invalid_feature_points(features: DataFrame, dim: int = 8) -> DataFrame:
    """The rows :func:`feature_points` rejects, with the reason."""
    coords = F.col("coords")
    reason = (
        F.when(coords.isNull(), "null_coords")
        .when(F.size(coords) != dim, "dimension")
        .when(~finite_coords(coords, dim), "not_finite")
        .otherwise("negative_weight")
    )
    return features.where(~feature_point_validity(features, dim)).select(
        "point_id", reason.alias("reason")
    )


def first_center_set(center_sets: DataFrame, target: str) -> DataFrame:
    """Centers of the smallest ``set_id`` whose target is ``target``.

    Returns ``center_rank, coords``; one row per center.
    """
    sets = center_sets.where(F.col("target") == target)
    first = sets.agg(F.min("set_id").alias("set_id"))
    return (
        sets.join(first, "set_id")
        .select("center_rank", F.col("coords").cast("array<double>").alias("coords"))
        .dropDuplicates(["center_rank"])
    )
