"""Distance operators over point tables ``(point_id, coords, weight)``.

Against a small center set, every operator is a map-side projection (see
:mod:`orbis.operators.centers`) followed by at most one aggregation or a
bounded top-k. Radius searches among the points themselves use a grid
equi-join: points are keyed by the grid cell of up to three coordinates,
the probe side is expanded to the neighbouring cells, and the exact distance
test runs on the candidate pairs only.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbis.functions.distance import euclidean
from orbis.operators.centers import Centers, nearest
from orbis.operators.kcenter_local import nearest_of, point_matrix
from orbis.operators.ordering import top_n
from orbis.operators.scalars import attach_scalars

# Cells are made wider than the radius by this factor so that rounding in
# ``coord / width`` can never put two points within the radius more than one
# cell apart.
CELL_SLACK = 1.0 + 1e-9


def nearest_center(points: DataFrame, centers: Centers, keep: Sequence[str] = ()) -> DataFrame:
    """``point_id, center_rank, distance`` of every point's nearest center."""
    near = nearest("coords", centers)
    return points.select(
        "point_id",
        *keep,
        near.getField("center_rank").alias("center_rank"),
        near.getField("distance").alias("distance"),
    )


def center_weights(points: DataFrame, centers: Centers) -> DataFrame:
    """Weight of the points nearest to each center; zero for none."""
    spark = points.sparkSession
    counts = (
        nearest_center(points, centers, keep=["weight"])
        .groupBy("center_rank")
        .agg(F.sum("weight").cast("long").alias("weight"))
    )
    ranks = spark.createDataFrame([(int(r),) for r in centers.ranks], "center_rank int")
    return ranks.join(F.broadcast(counts), "center_rank", "left").select(
        "center_rank", F.coalesce("weight", F.lit(0)).cast("long").alias("weight")
    )


def farthest_points(points: DataFrame, centers: Centers, m: int) -> DataFrame:
    """``rank, point_id, distance``: the ``m`` points farthest from any center.

    Ties at the cut go to the lower ``point_id``.
    """
    order = [F.col("distance").desc(), F.col("point_id").asc()]
    return top_n(nearest_center(points, centers), m, order).select("rank", "point_id", "distance")


def farthest_by_set(points: DataFrame, sets: dict[int, np.ndarray], m: int) -> DataFrame:
    """``set_id, point_id, distance``: candidates for the ``m`` points farthest from each center set.

    Every batch of points gives its own ``m`` farthest; ties go to the lower ``point_id``.
    """

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, X = batch.column(0).to_numpy(), point_matrix(batch.column(1))
            for set_id, centers in sets.items():
                distance, _ = nearest_of(X, centers)
                best = np.lexsort((ids, -distance))[:m]
                columns = [pa.array(np.full(len(best), set_id)), pa.array(ids[best]), pa.array(distance[best])]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "point_id", "distance"])

    return points.select("point_id", "coords").mapInArrow(farthest, "set_id bigint, point_id bigint, distance double")


def kth_largest(values: DataFrame, col: str, k: int, tie: str) -> DataFrame:
    """One row, ``value``: the ``k``-th largest of ``col`` counting repeats.

    Null when there are fewer than ``k`` rows. Planned as a bounded
    top-k: each task keeps only its ``k`` largest values.
    """
    best = values.select(col, tie).orderBy(F.col(col).desc(), F.col(tie).asc()).limit(k)
    return best.agg(
        F.count(F.lit(1)).alias("_n"), F.min(col).alias("_v")
    ).select(F.when(F.col("_n") >= k, F.col("_v")).alias("value"))


def kcenter_objective(points: DataFrame, centers: Centers, z: int) -> DataFrame:
    """``n_points, z, objective``: the (z+1)-th largest nearest-center distance.

    Weights are ignored, so ``z`` counts points; the objective is 0.0 when
    ``z`` is at least the number of points.
    """
    if z < 0:
        raise ValueError("z must be >= 0")
    dist = nearest_center(points, centers)
    kth = kth_largest(dist, "distance", z + 1, "point_id")
    n = points.agg(F.count(F.lit(1)).alias("n_points"))
    return attach_scalars(n, kth).select(
        "n_points",
        F.lit(int(z)).cast("int").alias("z"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("objective"),
    )


def objective_profile(points: DataFrame, centers: Centers, zs: Sequence[int]) -> DataFrame:
    """``z, objective`` for several outlier counts from one bounded top-k."""
    if any(z < 0 for z in zs):
        raise ValueError("z must be >= 0")
    spark = points.sparkSession
    k = max(zs) + 1
    order = [F.col("distance").desc(), F.col("point_id").asc()]
    best = top_n(nearest_center(points, centers), k, order)
    wanted = spark.createDataFrame([(int(z),) for z in zs], "z int").withColumn(
        "rank", (F.col("z") + 1).cast("int")
    )
    return wanted.join(best.select("rank", "distance"), "rank", "left").select(
        "z", F.coalesce("distance", F.lit(0.0)).alias("objective")
    )


def uncovered_points(points: DataFrame, centers: Centers, radius: float) -> DataFrame:
    """``point_id, distance`` of points farther than ``radius`` from every center."""
    return (
        nearest_center(points, centers)
        .where(F.col("distance") > F.lit(float(radius)))
        .select("point_id", "distance")
    )


def coverage_profile(points: DataFrame, centers: Centers, radii: Sequence[float]) -> DataFrame:
    """``radius, n_uncovered`` for several radii in one pass over the points."""
    dist = nearest_center(points, centers)
    counts = dist.agg(
        *[
            F.count(F.when(F.col("distance") > F.lit(float(r)), 1)).alias(f"c{i}")
            for i, r in enumerate(radii)
        ]
    )
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(float(r)).alias("radius"), F.col(f"c{i}").alias("n_uncovered"))
                    for i, r in enumerate(radii)
                ]
            )
        ).alias("s")
    )
    return stacked.select("s.radius", F.col("s.n_uncovered").cast("long").alias("n_uncovered"))


def initial_radius(points: DataFrame, k: int, z: int, dim: int) -> DataFrame:
    """``n_seeds, initial_radius``: half the least distance among the first k+z+1.

    Seeds are the first ``k+z+1`` points by ``point_id``; the radius is 0.0
    when two seeds share a location or there is one seed.
    """
    seeds = points.select(F.lit(0).alias("group"), "point_id", "coords").orderBy("point_id").limit(k + z + 1)
    n = seeds.agg(F.count(F.lit(1)).cast("int").alias("n_seeds"))
    least = closest_pairs(seeds, dim).select("distance")
    return attach_scalars(n, least.agg(F.max("distance").alias("distance"))).select(
        "n_seeds", (F.coalesce("distance", F.lit(0.0)) / 2.0).alias("initial_radius")
    )


def closest_pairs(points: DataFrame, dim: int, grid_dims: int = 3) -> DataFrame:
    """``group, distance``: the least distance between two points of each group, 0.0 for a single point.

    In the order of their coordinates, neighbours give a first bound. Only
    points in adjoining grid cells of that width can be nearer, so few of all
    pairs are compared.
    """
    order = Window.partitionBy("group").orderBy("coords", "point_id")
    beside = euclidean(F.col("coords"), F.lag("coords").over(order), dim)
    bounds = points.select("group", beside.alias("d")).groupBy("group").agg(F.min("d").alias("bound"))
    spread = points.join(bounds, "group").where("bound > 0")
    axes = range(min(grid_dims, dim))
    cell = [F.floor(F.col("coords").getItem(i) / (F.col("bound") * F.lit(CELL_SLACK))) for i in axes]
    around = [F.array(*[c + o for c, o in zip(cell, offsets)]) for offsets in itertools.product((-1, 0, 1), repeat=len(cell))]
    a = spread.select("group", "point_id", "coords", F.explode(F.array(*around)).alias("cell"))
    b = spread.select("group", F.col("point_id").alias("other"), F.col("coords").alias("at"), F.array(*cell).alias("cell"))
    near = a.join(b, ["group", "cell"]).where("point_id < other")
    least = near.groupBy("group").agg(F.min(euclidean(F.col("coords"), F.col("at"), dim)).alias("least"))
    return bounds.join(least, "group", "left").select("group", F.coalesce("least", "bound", F.lit(0.0)).alias("distance"))


def _cell_key(coords: Column, dims: int, width: float, offsets: Sequence[int] | None = None) -> Column:
    parts = []
    for i in range(dims):
        c = F.floor(coords.getItem(i) / F.lit(width)).cast("long")
        if offsets is not None:
            c = c + F.lit(int(offsets[i]))
        parts.append(c)
    return F.array(*parts)


def grid_candidates(
    probe: DataFrame,
    build: DataFrame,
    radius: float,
    dim: int,
    grid_dims: int = 3,
) -> DataFrame:
    """Candidate pairs for a radius join, with ``p_`` and ``b_`` prefixed columns.

    Both sides need a ``coords`` column. Build rows are keyed by their cell;
    probe rows are expanded to the ``3**g`` neighbouring cells. At radius 0
    the join key is the location itself.
    """
    g = min(grid_dims, dim)
    p = probe.select([F.col(c).alias(f"p_{c}") for c in probe.columns])
    b = build.select([F.col(c).alias(f"b_{c}") for c in build.columns])
    if radius == 0:
        return p.join(b, F.col("p_coords") == F.col("b_coords"))
    width = float(radius) * CELL_SLACK
    b = b.withColumn("_cell", _cell_key(F.col("b_coords"), g, width))
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=g)]
    p = p.withColumn(
        "_cell",
        F.explode(F.array(*[_cell_key(F.col("p_coords"), g, width, o) for o in offsets])),
    )
    return p.join(b, "_cell").drop("_cell")


def locations(points: DataFrame) -> DataFrame:
    """Distinct locations with their summed weight (``coords, weight``)."""
    return points.groupBy("coords").agg(F.sum("weight").cast("long").alias("weight"))


def ball_weights(points: DataFrame, radius: float, dim: int) -> DataFrame:
    """``point_id, ball_weight``: weight within ``radius`` of each point, itself included.

    The build side is pre-aggregated to distinct locations, so points that
    share a location are matched once per location rather than pairwise.
    """
    pairs = grid_candidates(points.select("point_id", "coords"), locations(points), radius, dim)
    d = euclidean(F.col("p_coords"), F.col("b_coords"), dim)
    return (
        pairs.where(d <= F.lit(float(radius)))
        .groupBy(F.col("p_point_id").alias("point_id"))
        .agg(F.sum("b_weight").cast("long").alias("ball_weight"))
    )


def densest_ball(points: DataFrame, radius: float, dim: int) -> DataFrame:
    """The point with the heaviest ball; the lowest ``point_id`` among equals."""
    order = [F.col("ball_weight").desc(), F.col("point_id").asc()]
    return ball_weights(points, radius, dim).orderBy(*order).limit(1)


def neighbor_pairs(points: DataFrame, radius: float, dim: int) -> DataFrame:
    """``left_id, right_id, distance`` for distinct points within ``radius``."""
    base = points.select("point_id", "coords")
    pairs = grid_candidates(base, base, radius, dim).where(
        F.col("p_point_id") < F.col("b_point_id")
    )
    d = euclidean(F.col("p_coords"), F.col("b_coords"), dim)
    return (
        pairs.select(
            F.col("p_point_id").alias("left_id"),
            F.col("b_point_id").alias("right_id"),
            d.alias("distance"),
        ).where(F.col("distance") <= F.lit(float(radius)))
    )


def pairwise_distances(points: DataFrame, group: Sequence[str], rank: str) -> DataFrame:
    """Distance of every unordered pair within each group of a small table."""
    a = points.alias("a")
    b = points.alias("b")
    cond = [F.col(f"a.{g}") == F.col(f"b.{g}") for g in group] + [
        F.col(f"a.{rank}") < F.col(f"b.{rank}")
    ]
    return a.join(b, cond).select(
        *[F.col(f"a.{g}").alias(g) for g in group],
        F.col(f"a.{rank}").alias(f"left_{rank.split('_')[-1]}"),
        F.col(f"b.{rank}").alias(f"right_{rank.split('_')[-1]}"),
        euclidean(F.col("a.coords"), F.col("b.coords")).alias("distance"),
    )


def assign_buckets(points: DataFrame, n: int) -> DataFrame:
    """Add ``bucket = point_id mod n`` (taken non-negative)."""
    if n < 1:
        raise ValueError("the number of buckets must be >= 1")
    return points.withColumn("bucket", F.pmod(F.col("point_id"), F.lit(int(n))).cast("int"))


def bucket_summary(points: DataFrame, n: int) -> DataFrame:
    """``bucket, n_rows, min_point_id, max_point_id`` for every non-empty bucket."""
    return (
        assign_buckets(points, n)
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("point_id").alias("min_point_id"),
            F.max("point_id").alias("max_point_id"),
        )
    )
