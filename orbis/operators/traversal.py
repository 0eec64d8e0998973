"""Farthest-first traversal and weighted coresets, distributed.

Points are first reduced to distinct locations per bucket. A pass over them
returns, per bucket, the locations farthest from the centers chosen so far.
Distances to the nearest center only shrink as centers are added, so the driver
can go on choosing among the returned locations for as long as the best of them
is at least as far as the last one returned was: no location left out can beat
it. One pass thus settles several centers, all buckets advance together, and no
bucket is ever gathered into one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orbis.operators.kcenter_local import distances_to, nearest_of, point_matrix
from orbis.operators.ordering import top_n_per_group, with_position

# Functions of this module run inside Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Locations that each task of a pass returns per bucket.
CANDIDATES = 512

CENTERS = "bucket int, center_rank int, point_id bigint, coords array<double>, selection_distance double"


@dataclass
class Traversal:
    """Chosen centers (``bucket, center_rank, point_id, coords,
    selection_distance``), the same by bucket as ``(point_id, coords, distance)``,
    the persisted distinct locations (``bucket, coords, point_id, weight``) and
    the number of passes over them."""

    centers: DataFrame
    chosen: dict[int, list[tuple]]
    locations: DataFrame
    passes: int


def _buckets_and_points(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each bucket that has rows of ``batch``, which rows they are, and their points."""
    bucket, X = batch["bucket"], point_matrix(batch["coords"])
    of = bucket.flatten() if pa.types.is_list(bucket.type) else bucket
    of = of.to_numpy(zero_copy_only=False).reshape(len(X), -1)
    for number in np.unique(of).tolist():
        rows = np.flatnonzero((of == number).any(1))
        yield number, rows, X[rows]


def _farthest(locations: DataFrame, chosen: dict[int, list[tuple]], active: list[int]) -> DataFrame:
    """``bucket, point_id, coords, distance``: each task's farthest locations from the centers of their bucket."""
    sets = {bucket: np.array([coords for _, coords, _ in chosen[bucket]], dtype=float) for bucket in active}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}
        for batch in batches:
            ids = batch["point_id"].to_numpy()
            for bucket, rows, X in _buckets_and_points(batch):
                if bucket not in sets:
                    continue
                found = nearest_of(X, sets[bucket])[0], ids[rows], X
                if bucket in held:
                    found = tuple(map(np.concatenate, zip(held[bucket], found)))
                best = np.lexsort((found[1], -found[0]))[:CANDIDATES]
                held[bucket] = tuple(column[best] for column in found)
        for bucket, (distance, own, X) in held.items():
            columns = [pa.array(np.full(len(own), bucket, np.int32)), pa.array(own), pa.array(X.tolist()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "point_id", "coords", "distance"])

    schema = "bucket int, point_id bigint, coords array<double>, distance double"
    return locations.select("bucket", F.col("point_id").cast("long"), "coords").mapInArrow(find, schema)


def _nearest_weights(locations: DataFrame, chosen: dict[int, list[tuple]], sizes: Sequence[int]) -> DataFrame:
    """``size, bucket, center_rank, weight``: the weight nearest to each of a bucket's first ``size`` centers.

    The earlier center wins among equally near ones.
    """
    sets = {bucket: np.array([coords for _, coords, _ in found], dtype=float) for bucket, found in chosen.items()}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {(size, bucket): np.zeros(min(size, len(centers)), np.int64) for size in sizes for bucket, centers in sets.items()}
        for batch in batches:
            weights = batch["weight"].to_numpy()
            for bucket, rows, X in _buckets_and_points(batch):
                near, owner = np.full(len(X), np.inf), np.zeros(len(X), np.int64)
                done = 0
                for size in sorted(sizes):
                    for rank in range(done, min(size, len(sets[bucket]))):
                        distance = distances_to(X, sets[bucket][rank])
                        closer = distance < near
                        near[closer], owner[closer] = distance[closer], rank
                        done = rank + 1
                    np.add.at(totals[size, bucket], owner, weights[rows])
        for (size, bucket), sums in totals.items():
            n = len(sums)
            columns = [np.full(n, size, np.int32), np.full(n, bucket, np.int32), np.arange(n, dtype=np.int32), sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "bucket", "center_rank", "weight"])

    sums = locations.select("bucket", "coords", "weight").mapInArrow(add, "size int, bucket int, center_rank int, weight bigint")
    return sums.groupBy("size", "bucket", "center_rank").agg(F.sum("weight").alias("weight"))


def _choose(candidates: list[Row], chosen: list[tuple], m: int) -> bool:
    """Extend ``chosen`` from one bucket's candidates; true if another pass is needed."""
    ids = np.array([r["point_id"] for r in candidates])
    coords = np.array([r["coords"] for r in candidates], dtype=float)
    near = np.array([r["distance"] for r in candidates])
    left_out = len(candidates) == CANDIDATES
    last = (near[-1], -ids[-1])
    while len(chosen) < m:
        best = np.lexsort((ids, -near))[0]
        if left_out and (near[best], -ids[best]) < last:
            return True
        if near[best] <= 0:
            return False
        chosen.append((int(ids[best]), coords[best].tolist(), float(near[best])))
        near = np.minimum(near, distances_to(coords, coords[best]))
    return False


def farthest_first_traversal(
    points: DataFrame, m: int, dim: int | None = None, bucket_col: str | None = None
) -> Traversal:
    """Up to ``m`` farthest-first centers per bucket (the whole table if none).

    The first center of a bucket is its lowest ``point_id``; a bucket stops
    early once every point is at distance 0 from a chosen one, so no
    location is chosen twice. Among equally far points the lowest id wins.
    ``bucket_col`` may hold an array of buckets, all of which have the point;
    every point names equally many.
    """
    if m < 1:
        raise ValueError("m must be >= 1")
    spark = points.sparkSession
    bucket = F.col(bucket_col) if bucket_col else F.lit(0)
    several = bucket_col is not None and isinstance(points.schema[bucket_col].dataType, ArrayType)
    weight = F.coalesce("weight", F.lit(1)) if "weight" in points.columns else F.lit(1)
    locations = (
        points.select(bucket.cast("array<int>" if several else "int").alias("bucket"), "point_id", "coords", weight.alias("weight"))
        .groupBy("bucket", "coords")
        .agg(F.min("point_id").alias("point_id"), F.sum("weight").cast("long").alias("weight"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    single = F.explode("bucket") if several else F.col("bucket")
    first = locations.select(single.alias("bucket"), "point_id", "coords").groupBy("bucket").agg(F.min(F.struct("point_id", "coords")).alias("first")).collect()
    chosen = {r["bucket"]: [(r["first"]["point_id"], r["first"]["coords"], None)] for r in first}

    def centers() -> DataFrame:
        rows = [(b, rank, *center) for b, found in chosen.items() for rank, center in enumerate(found)]
        return spark.createDataFrame(rows, CENTERS)

    active = list(chosen) if m > 1 else []
    passes = 1
    order = [F.col("distance").desc(), F.col("point_id").asc()]
    while active:
        far = _farthest(locations, chosen, active)
        found: dict[int, list[Row]] = {}
        for row in top_n_per_group(far, ["bucket"], CANDIDATES, order).orderBy("bucket", "rank").collect():
            found.setdefault(row["bucket"], []).append(row)
        active = [b for b, candidates in found.items() if _choose(candidates, chosen[b], m)]
        passes += 1
    return Traversal(centers=centers(), chosen=chosen, locations=locations, passes=passes)


def farthest_first(points: DataFrame, m: int, dim: int | None = None) -> DataFrame:
    """``center_rank, point_id, selection_distance`` over the whole table."""
    t = farthest_first_traversal(points, m, dim)
    t.locations.unpersist()
    return t.centers.select("center_rank", "point_id", "selection_distance")


def farthest_first_by_bucket(points: DataFrame, m: int, dim: int | None = None) -> DataFrame:
    """``bucket, center_rank, point_id`` per bucket of a bucketed table."""
    t = farthest_first_traversal(points, m, dim, bucket_col="bucket")
    t.locations.unpersist()
    return t.centers.select("bucket", "center_rank", "point_id")


def weighted_coresets(points: DataFrame, sizes: Sequence[int], dim: int | None = None) -> DataFrame:
    """The :func:`weighted_coreset` of each of ``sizes``, with its ``size``, from one traversal.

    The centers of a smaller coreset are the first ones of a larger.
    """
    t = farthest_first_traversal(points, max(sizes), dim, bucket_col="bucket")
    out = (
        _nearest_weights(t.locations, t.chosen, sorted(set(sizes)))
        .join(F.broadcast(t.centers), ["bucket", "center_rank"])
        .select("size", "bucket", "center_rank", "point_id", "coords", "weight")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    out.count()
    t.locations.unpersist()
    return out


def weighted_coreset(points: DataFrame, m: int, dim: int | None = None) -> DataFrame:
    """Per bucket, ``m`` farthest-first points weighted by their nearest points.

    ``bucket, center_rank, point_id, coords, weight``; each point counts
    toward its nearest chosen point of its bucket, the earlier choice on
    ties, so the weights of a bucket sum to its weight.
    """
    return weighted_coresets(points, [m], dim).drop("size")


def merge_coresets(*coresets: DataFrame) -> DataFrame:
    """Bag union of coresets ordered by (input, bucket, center_rank), renumbered.

    ``coreset_id, bucket, source_id, coords, weight``; duplicates stay.
    """
    return numbered_coresets(*coresets).drop("input")


def numbered_coresets(*coresets: DataFrame) -> DataFrame:
    """:func:`merge_coresets` with ``input``, the place of a row's coreset among ``coresets``."""
    tagged = None
    for i, c in enumerate(coresets):
        part = c.select(
            F.lit(i).alias("input"),
            "bucket",
            "center_rank",
            F.col("point_id").alias("source_id"),
            "coords",
            "weight",
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    order = [F.col("input").asc(), F.col("bucket").asc(), F.col("center_rank").asc()]
    numbered = with_position(tagged, order, "_pos")
    return numbered.select(
        "input",
        (F.col("_pos") - 1).cast("long").alias("coreset_id"),
        "bucket",
        "source_id",
        "coords",
        "weight",
    )
