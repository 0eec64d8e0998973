"""Exact weights of many balls over a point table of any size.

Locations are kept in blocks of near neighbours, a row each, whose arrays NumPy
reads without unpacking. One pass over the blocks weighs a batch of balls: the
box around a few hundred points tells most balls that hold all of them or none,
and only points whose box a ball's surface cuts are compared with its center.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.operators.kcenter_local import INNER_MARGIN, OUTER_MARGIN, ball_sums, box_squares, distances_to, point_matrix

# Functions of this module run inside Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Locations of a block, and of a slice of it.
BLOCK, SLICE = 2048, 64
# Rows of the sample that places the cuts between blocks, for each block.
CUT_SAMPLE = 64
# Balls whose weights travel in one row.
ROW = 16
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BLOCKS = "group int, key bigint, coords binary, weights binary, ids binary, middles binary, reaches binary, firsts binary"


def _near_order(X: np.ndarray) -> np.ndarray:
    """An order of ``X`` in which every ``SLICE`` rows are near each other."""
    whole, done = [np.arange(len(X))], []
    while whole:
        rows = whole.pop()
        if len(rows) <= SLICE:
            done.append(rows)
            continue
        half = SLICE * math.ceil(len(rows) / SLICE / 2)
        along = X[rows, np.argmax(np.ptp(X[rows], axis=0))]
        rows = rows[np.argpartition(along, half)]
        whole += [rows[half:], rows[:half]]
    return np.concatenate(done)


def _make_block(table: pa.Table) -> pa.Table:
    X, w, ids = point_matrix(table["coords"].combine_chunks()), table["weight"].to_numpy(), table["order_id"].to_numpy()
    order = _near_order(X)
    X, w, ids = X[order], w[order], ids[order]
    starts = range(0, len(X), SLICE)
    slices = [X[i : i + SLICE] for i in starts]
    middles = np.array([(s.min(0) + s.max(0)) / 2 for s in slices])
    reaches = np.array([distances_to(s, m).max() for s, m in zip(slices, middles)])
    firsts = np.minimum.reduceat(ids, starts)
    arrays = [np.ascontiguousarray(a).tobytes() for a in (X, w, ids, middles, reaches, firsts)]
    row = [[table["code"][0].as_py()], [table["key"][0].as_py()], *[[a] for a in arrays]]
    types = [pa.int32(), pa.int64()] + [pa.binary()] * len(arrays)
    names = ["group", "key", "coords", "weights", "ids", "middles", "reaches", "firsts"]
    return pa.table([pa.array(values, t) for values, t in zip(row, types)], names)


def _cuts(X: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and place of the cuts that halve ``X`` ``depth`` times, in the order of a heap."""
    axes, places, parts = [], [], [X]
    for _ in range(depth):
        halves = []
        for part in parts:
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            place = float(np.median(part[:, axis])) if len(part) else 0.0
            axes.append(axis)
            places.append(place)
            halves += [part[part[:, axis] <= place], part[part[:, axis] > place]]
        parts = halves
    return np.array(axes, np.int64), np.array(places)


def make_blocks(locations: DataFrame, groups: list, sizes: list[int]) -> DataFrame:
    """The locations of ``groups`` in blocks of about ``BLOCK``; a block's group is its place in ``groups``.

    ``locations`` has ``group, order_id, coords, weight``. A sample places the
    cuts between blocks; it decides how they are shaped and no result.
    """
    spark = locations.sparkSession
    codes = spark.createDataFrame(list(enumerate(groups)), f"code int, group {locations.schema['group'].dataType.simpleString()}")
    coded = locations.join(F.broadcast(codes), "group").select("code", "order_id", "coords", "weight")
    chosen = coded.where(F.pmod(F.xxhash64("order_id"), F.lit(BLOCK // CUT_SAMPLE)) == 0).select("code", "coords").toArrow()
    of, sample = chosen["code"].to_numpy(), chosen["coords"].combine_chunks()
    sample = point_matrix(sample) if len(of) else np.zeros((0, 1))
    depths = {code: math.ceil(math.log2(n / BLOCK)) for code, n in enumerate(sizes) if n > BLOCK}
    cuts = {code: _cuts(sample[of == code], depth) for code, depth in depths.items()}

    @F.arrow_udf("bigint")
    def block_of(codes: pa.Array, coords: pa.Array) -> pa.Array:
        group, X = codes.to_numpy(), point_matrix(coords)
        node = np.zeros(len(X), np.int64)
        for code in np.intersect1d(group, list(depths)):
            rows = np.flatnonzero(group == code)
            axes, places = cuts[code]
            for _ in range(depths[code]):
                at = node[rows]
                node[rows] = 2 * at + 1 + (X[rows, axes[at]] > places[at])
        return pa.array((group.astype(np.int64) << 32) + node)

    parts = max(3 * spark.sparkContext.defaultParallelism, sum(sizes) // (BLOCK * 256))
    blocks = coded.withColumn("key", block_of("code", "coords")).groupBy("key").applyInArrow(_make_block, BLOCKS)
    return blocks.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class Balls:
    """Balls of one group, and what is already covered: all within ``cover`` of ``chosen``."""

    group: int
    at: np.ndarray
    limits: np.ndarray
    chosen: np.ndarray
    cover: float


@contextmanager
def removed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and collected inside leave no shuffle files, so many passes take the disk of one."""
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def weigh(blocks: DataFrame, batches: list[Balls], dim: int) -> list[np.ndarray]:
    """The uncovered weight in every ball, for each of ``batches``, from one pass over the blocks."""
    ends = np.cumsum([0] + [len(b.at) for b in batches])
    size = ROW * math.ceil(ends[-1] / ROW)
    names = [f"w{i}" for i in range(ROW)]
    of_group: dict[int, list[tuple[int, Balls]]] = {}
    for first, balls in zip(ends.tolist(), batches):
        of_group.setdefault(balls.group, []).append((first, balls))

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in rows:
            for group, coords, weights in zip(*(c.to_pylist() for c in batch.columns)):
                X, w = np.frombuffer(coords).reshape(-1, dim), np.frombuffer(weights, np.int64)
                low, high = X.min(0), X.max(0)
                for first, balls in of_group.get(group, ()):
                    nearest, farthest = box_squares(low, high, balls.at)
                    near = np.flatnonzero(nearest <= balls.limits * OUTER_MARGIN)
                    if not len(near):
                        continue
                    left = w
                    for center in balls.chosen:
                        left = np.where(distances_to(X, center) <= balls.cover, 0, left)
                    if not left.any():
                        continue
                    whole = farthest[near] <= balls.limits[near] * INNER_MARGIN
                    totals[first + near[whole]] += left.sum()
                    near = near[~whole]
                    totals[first + near] += ball_sums(X, left, balls.at[near], balls.limits[near])
        table = totals.reshape(-1, ROW)
        found = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, table[found].T.copy())], ["row", *names])

    with removed_shuffles(blocks.sparkSession):
        sums = blocks.select("group", "coords", "weights").mapInArrow(add, ", ".join(f"{c} bigint" for c in ["row", *names]))
        sums = sums.groupBy("row").agg(*(F.sum(c) for c in names)).collect()
    totals = np.zeros((size // ROW, ROW), np.int64)
    if sums:
        found = np.array(sums, np.int64)
        totals[found[:, 0]] = found[:, 1:]
    totals = totals.ravel()[: ends[-1]]
    return np.split(totals, ends[1:-1])


def slice_points(blocks: DataFrame, wanted: dict[int, list[tuple[int, int]]], dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(label, order_id, coords)`` of the locations of some slices: ``(number, label)`` by block key."""

    def take(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for key, coords, ids in zip(*(c.to_pylist() for c in batch.columns)):
                for number, label in wanted.get(key, ()):
                    own = slice(number * SLICE, (number + 1) * SLICE)
                    X, found = np.frombuffer(coords).reshape(-1, dim)[own], np.frombuffer(ids, np.int64)[own]
                    columns = [pa.array([label]), pa.array([found.tobytes()], pa.binary()), pa.array([X.tobytes()], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["label", "ids", "coords"])

    found = blocks.select("key", "coords", "ids").mapInArrow(take, "label bigint, ids binary, coords binary").toArrow()
    ids = [np.frombuffer(b, np.int64) for b in found["ids"].to_pylist()]
    labels = np.repeat(found["label"].to_numpy(), [len(i) for i in ids])
    return labels, np.concatenate(ids), np.frombuffer(b"".join(found["coords"].to_pylist())).reshape(-1, dim)
