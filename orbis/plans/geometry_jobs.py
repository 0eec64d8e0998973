"""Distance jobs over pickups, feature points and candidate center sets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.operators import geometry as geo
from orbis.operators.centers import Centers, collect_centers
from orbis.operators.geometry import farthest_by_set
from orbis.operators.ordering import top_n_per_group
from orbis.operators.scalars import attach_scalars
from orbis.sources.sinks import side_table_path
from orbis.sources.tables import (
    feature_points,
    first_center_set,
    invalid_feature_points,
    load_table,
    pickup_points,
)

PICKUP_DIM = 2
FEATURE_DIM = 8


def valid_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_points(load_table(spark, tables_dir, "pickups"))


def valid_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_points(load_table(spark, tables_dir, "feature_points"), FEATURE_DIM)


def pickup_center_set(spark: SparkSession, tables_dir: str) -> Centers:
    """The center set of the smallest ``set_id`` whose target is ``pickups``."""
    return collect_centers(first_center_set(load_table(spark, tables_dir, "center_sets"), "pickups"))


# Reference SQL pieces: valid pickups as [lat, lon], the first pickup center
# set, and the distance from a pickup to a center with the squares added in
# coordinate order.
_PICKUP_CTES = """
cs AS (SELECT DISTINCT center_rank, coords FROM center_sets
       WHERE target = 'pickups'
         AND set_id = (SELECT min(set_id) FROM center_sets WHERE target = 'pickups')),
p AS (SELECT point_id, lat, lon FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (SELECT point_id, CAST(center_rank AS INTEGER) AS center_rank,
             sqrt((lat - coords[1]) * (lat - coords[1]) + (lon - coords[2]) * (lon - coords[2]))
               AS distance
      FROM p, cs),
nd AS (SELECT point_id, center_rank, distance FROM (
         SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance, center_rank) AS rn
         FROM d) WHERE rn = 1)
"""


def nearest_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid pickup's nearest center of the first pickup center set."""
    return geo.nearest_center(valid_pickups(spark, tables_dir), pickup_center_set(spark, tables_dir))


NEAREST_CENTER_SQL = "WITH " + _PICKUP_CTES + "SELECT point_id, center_rank, distance FROM nd"


def center_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid pickups nearest to each center, zeros included."""
    return geo.center_weights(valid_pickups(spark, tables_dir), pickup_center_set(spark, tables_dir))


CENTER_WEIGHTS_SQL = (
    "WITH "
    + _PICKUP_CTES
    + """
SELECT CAST(cs.center_rank AS INTEGER) AS center_rank, CAST(count(nd.point_id) AS BIGINT) AS weight
FROM cs LEFT JOIN nd ON cs.center_rank = nd.center_rank GROUP BY cs.center_rank
"""
)


def farthest_points(spark: SparkSession, tables_dir: str, m: int = 100) -> DataFrame:
    """The ``m`` valid pickups farthest from their nearest center."""
    return geo.farthest_points(
        valid_pickups(spark, tables_dir), pickup_center_set(spark, tables_dir), m
    )


FARTHEST_POINTS_SQL = (
    "WITH "
    + _PICKUP_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY distance DESC, point_id) AS INTEGER) AS rank,
       point_id, distance
FROM nd ORDER BY distance DESC, point_id LIMIT 100
"""
)


def kcenter_objective(spark: SparkSession, tables_dir: str, z: int = 100) -> DataFrame:
    """k-center objective of the first pickup center set with ``z`` outliers."""
    return geo.kcenter_objective(
        valid_pickups(spark, tables_dir), pickup_center_set(spark, tables_dir), z
    )


KCENTER_OBJECTIVE_SQL = (
    "WITH "
    + _PICKUP_CTES
    + """
SELECT (SELECT count(*) FROM p) AS n_points, 100 AS z,
       coalesce((SELECT distance FROM nd ORDER BY distance DESC LIMIT 1 OFFSET 100), 0.0)
         AS objective
"""
)


def objective_profile(spark: SparkSession, tables_dir: str, zs=(0, 10, 100, 1000)) -> DataFrame:
    """k-center objective of the first pickup center set for several ``z``."""
    return geo.objective_profile(
        valid_pickups(spark, tables_dir), pickup_center_set(spark, tables_dir), list(zs)
    )


OBJECTIVE_PROFILE_SQL = (
    "WITH "
    + _PICKUP_CTES
    + """,
r AS (SELECT distance, row_number() OVER (ORDER BY distance DESC) AS rn FROM nd),
zs AS (SELECT CAST(unnest([0, 10, 100, 1000]) AS INTEGER) AS z)
SELECT z, coalesce((SELECT distance FROM r WHERE rn = z + 1), 0.0) AS objective FROM zs
"""
)


def uncovered_points(spark: SparkSession, tables_dir: str, radius: float = 0.02) -> DataFrame:
    """Valid pickups farther than ``radius`` from every center."""
    return geo.uncovered_points(
        valid_pickups(spark, tables_dir), pickup_center_set(spark, tables_dir), radius
    )


UNCOVERED_POINTS_SQL = (
    "WITH " + _PICKUP_CTES + "SELECT point_id, distance FROM nd WHERE distance > 0.02"
)


def coverage_profile(
    spark: SparkSession, tables_dir: str, radii=(0.005, 0.01, 0.02, 0.05, 0.1)
) -> DataFrame:
    """How many valid pickups stay uncovered at several radii."""
    return geo.coverage_profile(
        valid_pickups(spark, tables_dir), pickup_center_set(spark, tables_dir), list(radii)
    )


COVERAGE_PROFILE_SQL = (
    "WITH "
    + _PICKUP_CTES
    + """,
rs AS (SELECT CAST(unnest([0.005, 0.01, 0.02, 0.05, 0.1]) AS DOUBLE) AS radius)
SELECT radius, (SELECT count(*) FROM nd WHERE distance > radius) AS n_uncovered FROM rs
"""
)


def initial_radius(spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10) -> DataFrame:
    """Half the smallest distance among the first k+z+1 valid pickups."""
    return geo.initial_radius(valid_pickups(spark, tables_dir), k, z, PICKUP_DIM)


INITIAL_RADIUS_SQL = """
WITH s AS (SELECT point_id, lat, lon FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL
           ORDER BY point_id LIMIT 16)
SELECT CAST((SELECT count(*) FROM s) AS INTEGER) AS n_seeds,
       coalesce((SELECT min(sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)))
                 FROM s a JOIN s b ON a.point_id < b.point_id) / 2.0, 0.0) AS initial_radius
"""


def ball_weights(spark: SparkSession, tables_dir: str, radius: float = 0.00025) -> DataFrame:
    """How many valid pickups lie within ``radius`` of each valid pickup."""
    return geo.ball_weights(valid_pickups(spark, tables_dir), radius, PICKUP_DIM)


BALL_WEIGHTS_SQL = """
WITH p AS (SELECT point_id, lat, lon FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.point_id, count(*) AS ball_weight
FROM p a JOIN p b
  ON b.lat BETWEEN a.lat - 0.0003 AND a.lat + 0.0003
 AND sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) <= 0.00025
GROUP BY a.point_id
"""


def densest_ball(spark: SparkSession, tables_dir: str, radius: float = 0.00025) -> DataFrame:
    """The valid pickup whose ball of ``radius`` holds the most pickups."""
    return geo.densest_ball(valid_pickups(spark, tables_dir), radius, PICKUP_DIM)


DENSEST_BALL_SQL = (
    "SELECT point_id, ball_weight FROM ("
    + BALL_WEIGHTS_SQL
    + ") ORDER BY ball_weight DESC, point_id LIMIT 1"
)


def neighbor_pairs(spark: SparkSession, tables_dir: str, radius: float = 0.001) -> DataFrame:
    """All pairs of valid feature points within ``radius`` of each other."""
    return geo.neighbor_pairs(valid_features(spark, tables_dir), radius, FEATURE_DIM)


_VALID_FEATURES_SQL = """
f AS (SELECT point_id, coords, coalesce(weight, 1) AS weight FROM feature_points
      WHERE coords IS NOT NULL AND len(coords) = 8
        AND list_bool_and(list_transform(coords, lambda x: x IS NOT NULL AND isfinite(x)))
        AND (weight IS NULL OR weight >= 0))
"""

NEIGHBOR_PAIRS_SQL = (
    "WITH "
    + _VALID_FEATURES_SQL
    + """
SELECT a.point_id AS left_id, b.point_id AS right_id,
       sqrt(list_sum(list_transform(list_zip(a.coords, b.coords), lambda t: (t[1] - t[2]) * (t[1] - t[2]))))
         AS distance
FROM f a JOIN f b ON a.point_id < b.point_id
 AND b.coords[1] BETWEEN a.coords[1] - 0.0011 AND a.coords[1] + 0.0011
WHERE distance <= 0.001
"""
)


def weighted_points(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid feature points with missing weights set to one.

    Invalid rows are written with their ``point_id`` and reason to
    ``quarantine_path``, or to a fresh folder under the checkpoint root.
    """
    raw = load_table(spark, tables_dir, "feature_points")
    quarantine_path = side_table_path(raw, "feature-quarantine", quarantine_path)
    invalid_feature_points(raw, FEATURE_DIM).write.mode("overwrite").parquet(quarantine_path)
    return feature_points(raw, FEATURE_DIM)


WEIGHTED_POINTS_SQL = "WITH " + _VALID_FEATURES_SQL + "SELECT point_id, coords, weight FROM f"


def assign_buckets(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Size and id range of each of ``n`` id buckets of the valid pickups."""
    return geo.bucket_summary(valid_pickups(spark, tables_dir), n)


ASSIGN_BUCKETS_SQL = """
SELECT CAST(point_id % 8 AS INTEGER) AS bucket, count(*) AS n_rows,
       min(point_id) AS min_point_id, max(point_id) AS max_point_id
FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1
"""


def center_set_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between every pair of centers within each candidate set."""
    cs = load_table(spark, tables_dir, "center_sets").select(
        "set_id", "center_rank", F.col("coords").cast("array<double>").alias("coords")
    ).dropDuplicates(["set_id", "center_rank"])
    return geo.pairwise_distances(cs, ["set_id"], "center_rank")


CENTER_SET_DISTANCES_SQL = """
WITH c AS (SELECT DISTINCT set_id, center_rank, coords FROM center_sets)
SELECT a.set_id, CAST(a.center_rank AS INTEGER) AS left_rank,
       CAST(b.center_rank AS INTEGER) AS right_rank,
       sqrt(list_sum(list_transform(list_zip(a.coords, b.coords), lambda t: (t[1] - t[2]) * (t[1] - t[2]))))
         AS distance
FROM c a JOIN c b ON a.set_id = b.set_id AND a.center_rank < b.center_rank
"""


def score_center_sets(spark: SparkSession, tables_dir: str, z: int = 10) -> DataFrame:
    """Objective with ``z`` outliers and the largest distance for every center set.

    Each batch of a target's points is compared with all its sets at once and
    gives only the z+1 farthest points per set, so the points are read once and
    hardly anything is shuffled.
    """
    sets = load_table(spark, tables_dir, "center_sets").dropDuplicates(["set_id", "center_rank"])
    results = []
    for target, points in (
        ("pickups", valid_pickups(spark, tables_dir)),
        ("feature_points", valid_features(spark, tables_dir)),
    ):
        by_set = (
            sets.where(F.col("target") == target)
            .groupBy(F.col("set_id").cast("long").alias("set_id"))
            .agg(F.collect_list(F.col("coords").cast("array<double>")).alias("centers"))
        )
        far = farthest_by_set(points, {r["set_id"]: np.array(r["centers"]) for r in by_set.collect()}, z + 1)
        best = top_n_per_group(far, ["set_id"], z + 1, [F.col("distance").desc(), F.col("point_id").asc()])
        per_set = best.groupBy("set_id").agg(
            F.max("distance").alias("max_distance"),
            F.min(F.when(F.col("rank") == z + 1, F.col("distance"))).alias("objective_z10"),
        )
        meta = attach_scalars(
            by_set.select("set_id", F.size("centers").alias("n_centers")),
            points.agg(F.count(F.lit(1)).alias("n_points")),
        )
        results.append(
            meta.join(per_set, "set_id", "left").select(
                "set_id",
                F.lit(target).alias("target"),
                "n_centers",
                "n_points",
                F.coalesce("objective_z10", F.lit(0.0)).alias("objective_z10"),
                "max_distance",
            )
        )
    return results[0].unionByName(results[1])


SCORE_CENTER_SETS_SQL = (
    "WITH "
    + _VALID_FEATURES_SQL
    + """,
cs AS (SELECT DISTINCT set_id, center_rank, target, coords FROM center_sets),
pts AS (SELECT 'pickups' AS target, point_id, [lat, lon] AS coords FROM pickups
        WHERE lat IS NOT NULL AND lon IS NOT NULL
        UNION ALL SELECT 'feature_points', point_id, coords FROM f),
d AS (SELECT cs.set_id, pts.point_id,
             min(sqrt(list_sum(list_transform(list_zip(pts.coords, cs.coords),
                 lambda t: (t[1] - t[2]) * (t[1] - t[2]))))) AS distance
      FROM cs JOIN pts ON cs.target = pts.target GROUP BY ALL),
r AS (SELECT set_id, distance, row_number() OVER (PARTITION BY set_id ORDER BY distance DESC) AS rn
      FROM d),
meta AS (SELECT set_id, min(target) AS target, CAST(count(*) AS INTEGER) AS n_centers
         FROM cs GROUP BY set_id)
SELECT meta.set_id, meta.target, meta.n_centers,
       (SELECT count(*) FROM pts WHERE pts.target = meta.target) AS n_points,
       coalesce((SELECT distance FROM r WHERE r.set_id = meta.set_id AND rn = 11), 0.0) AS objective_z10,
       (SELECT max(distance) FROM d WHERE d.set_id = meta.set_id) AS max_distance
FROM meta
"""
)
