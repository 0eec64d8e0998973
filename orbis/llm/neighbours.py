"""Nearest neighbours by cosine with a forest of random-projection trees.

The trees are grown on a bounded sample, each split halving it along the line
between two of its vectors. Every vector of the table is then filed under one
leaf of each tree. A query walks all trees at once: one priority queue holds
the branches not taken, nearest split first, until enough leaves are found.
How many are enough is measured on the sample against brute force. Queries meet
the vectors of their leaves in one shuffle, and exact cosines rank them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbis.llm.text import prepare_workers, stored, table

SAMPLE = 50_000
TREES = 10
LEAF = 250
RECALL = 0.98
BLOCK = 4096
HELD_ROWS = 1_000_000
FOUND = "query_id bigint, vec_id bigint, score double"


class Forest:
    """Random-projection trees over unit vectors.

    Node ``i`` of the forest sends a vector to ``children[i, 1]`` if its
    product with ``planes[i]`` exceeds ``cuts[i]``, else to ``children[i, 0]``.
    A negative child is a leaf, ``-1 - leaf``; the roots are ``roots``.
    """

    def __init__(self, sample: np.ndarray, trees: int, leaf: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.planes: list | np.ndarray = []
        self.cuts: list | np.ndarray = []
        self.children: list | np.ndarray = []
        self.leaves = 0
        self.roots = [self._grow(sample, np.arange(len(sample)), leaf, rng) for _ in range(trees)]
        self.planes = np.array(self.planes, np.float32).reshape(len(self.planes), sample.shape[1])
        self.cuts, self.children = np.array(self.cuts), np.array(self.children, int).reshape(-1, 2)

    def _grow(self, sample: np.ndarray, rows: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        if len(rows) > leaf:
            for _ in range(5):
                a, b = sample[rng.choice(rows, 2, replace=False)]
                along = sample[rows] @ (a - b)
                cut = float(np.median(along))
                above = along > cut
                if 0.1 < above.mean() < 0.9:
                    node = len(self.cuts)
                    self.planes.append(a - b)
                    self.cuts.append(cut)
                    self.children.append(None)
                    self.children[node] = [
                        self._grow(sample, rows[~above], leaf, rng),
                        self._grow(sample, rows[above], leaf, rng),
                    ]
                    return node
        self.leaves += 1
        return -self.leaves

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.roots)), np.int32)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while len(open_rows := np.flatnonzero(at >= 0)):
                node = at[open_rows]
                along = np.einsum("ij,ij->i", vectors[open_rows], self.planes[node])
                at[open_rows] = self.children[node, (along > self.cuts[node]).astype(int)]
            out[:, tree] = -1 - at
        return out

    def search(self, vector: np.ndarray, leaves: int) -> list[int]:
        """The ``leaves`` leaves nearest to ``vector``, over all trees."""
        queue = [(0.0, root) for root in self.roots]
        found = []
        while queue and len(found) < leaves:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(vector @ self.planes[node]) - self.cuts[node]
                near = int(margin > 0)
                heapq.heappush(queue, (max(distance, abs(margin)), int(self.children[node, 1 - near])))
                node = int(self.children[node, near])
            found.append(-1 - node)
        return found

    def leaves_needed(self, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
        """How many leaves a search must visit to find ``recall`` of the ``k``
        nearest vectors, measured on the first vectors of ``sample``."""
        queries = min(queries, len(sample))
        likeness = sample[:queries] @ sample.T
        likeness[np.arange(queries), np.arange(queries)] = -np.inf
        nearest = np.argsort(-likeness, axis=1)[:, : min(k, len(sample) - 1)]
        filed = self.file(sample)
        found_at = []
        for query, true in enumerate(nearest):
            place = np.full(self.leaves, self.leaves)
            order = self.search(sample[query], self.leaves)
            place[order] = np.arange(len(order))
            found_at.append(place[filed[true]].min(axis=1))
        ranks = np.sort(np.concatenate(found_at))
        return int(ranks[min(len(ranks) - 1, int(np.ceil(recall * len(ranks))))]) + 1 if len(ranks) else 1


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` that have a direction: no null or non-finite
    component, and not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where(finite & F.exists("embedding", lambda x: x != 0)).where("vec_id is not null")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL, sample_size: int = SAMPLE
) -> DataFrame:
    """The ``k`` vectors (``vec_id``, ``embedding``) nearest to each query by cosine.

    ``queries`` has the same columns; a vector with the query's own id is no
    candidate. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    equal scores go to the smaller id. Rows without a usable vector take no
    part, nor do vectors of another length than most of the sample. The trees
    are grown on the ``sample_size`` rows with the smallest id hashes.

    Equal vectors are equally near to everything, so of each group of them only
    the ``k + 1`` smallest ids are searched: however large the group, no query
    needs more.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable(vectors.select("vec_id", "embedding"))
    distinct = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    distinct = stored(distinct, "vectors")
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()["embedding"]
    lengths = np.array([len(x) for x in sample], int)
    if not len(lengths):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size = int(np.bincount(lengths).argmax())
    points = _unit(np.array([x.as_py() for x in sample if len(x) == size]))
    forest = Forest(points, TREES, LEAF)
    leaves = forest.leaves_needed(points, k, recall)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = forest.file(_unit(_vectors(batch["embedding"])))
            yield _placed(batch, np.arange(len(cells)).repeat(cells.shape[1]), cells.ravel(), False)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found = [forest.search(v, leaves) for v in _unit(_vectors(part["embedding"]))]
                owner = np.arange(len(found)).repeat([len(x) for x in found])
                yield _placed(part, owner, np.concatenate(found), True)

    whole = F.size("embedding") == size
    placed = "leaf int, query boolean, vec_id bigint, embedding array<double>"
    asked = usable(queries.select("vec_id", "embedding")).where(whole)
    met = (
        distinct.where(whole).select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(filed, placed)
        .unionAll(asked.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(searched, placed))
        .repartition("leaf")
        .sortWithinPartitions("leaf", F.desc("query"), "vec_id")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.mapInArrow(lambda batches: _best_of_task(_ranked(batches, k), k), FOUND)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _placed(batch: pa.RecordBatch, rows: np.ndarray, leaves: np.ndarray, query: bool) -> pa.RecordBatch:
    taken = batch.take(pa.array(rows))
    columns = [pa.array(leaves, pa.int32()), pa.array(np.full(len(rows), query)), taken["vec_id"], taken["embedding"]]
    return pa.RecordBatch.from_arrays(columns, names=["leaf", "query", "vec_id", "embedding"])


def _ranked(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest vectors to each query within each leaf and batch.

    Rows come by leaf, its queries first. Only the queries of the leaf at hand
    are held.
    """
    current, ids, asked = None, [], []
    for batch in batches:
        leaf = batch["leaf"].to_numpy()
        query = batch["query"].to_numpy(zero_copy_only=False)
        vec_id = batch["vec_id"].to_numpy()
        vectors = _vectors(batch["embedding"])
        edges = np.flatnonzero((leaf[1:] != leaf[:-1]) | (query[1:] != query[:-1])) + 1
        for start, end in zip([0, *edges], [*edges, len(leaf)], strict=True):
            if leaf[start] != current:
                current, ids, asked = leaf[start], [], []
            if query[start]:
                ids.append(vec_id[start:end])
                asked.append(vectors[start:end])
            elif ids:
                ids, asked = [np.concatenate(ids)], [np.concatenate(asked)]
                for at in range(0, len(ids[0]), BLOCK):
                    yield _nearest(ids[0][at : at + BLOCK], asked[0][at : at + BLOCK], vec_id[start:end], vectors[start:end], k)


def _nearest(query_id: np.ndarray, queries: np.ndarray, vec_id: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    likeness = _unit(queries) @ _unit(vectors).T
    likeness[query_id[:, None] == vec_id] = -np.inf
    k = min(k, len(vec_id))
    # All that may be among the k nearest once rounding is settled.
    least = np.partition(likeness, len(vec_id) - k, axis=1)[:, len(vec_id) - k] - 1e-9
    row, column = np.nonzero((likeness >= least[:, None]) & (likeness > -np.inf))
    a, b = queries[row], vectors[column]
    score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return pa.RecordBatch.from_arrays(
        [pa.array(query_id[row]), pa.array(vec_id[column]), pa.array(score)], names=["query_id", "vec_id", "score"]
    )


def _best_of_task(found: Iterator[pa.RecordBatch], k: int, held_rows: int = HELD_ROWS) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest vectors to each query over all leaves of a task.

    A task with so many queries that their best fill half of ``held_rows``
    sends them on and starts anew; the last ranking joins such parts.
    """
    held, rows = [], 0
    for batch in found:
        held.append(batch)
        rows += batch.num_rows
        if rows >= held_rows:
            best = _best(held, k)
            held, rows = [best], best.num_rows
            if rows > held_rows // 2:
                yield best
                held, rows = [], 0
    if rows:
        yield _best(held, k)


def _best(found: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """The ``k`` best distinct vectors of each query, equal scores by smaller id."""
    rows = pa.Table.from_batches(found)
    query, vec_id, score = (rows[c].to_numpy() for c in ("query_id", "vec_id", "score"))
    order = np.lexsort((-score, vec_id, query))
    again = (np.diff(query[order]) == 0) & (np.diff(vec_id[order]) == 0)
    order = order[np.concatenate([[True], ~again])]
    order = order[np.lexsort((vec_id[order], -score[order], query[order]))]
    # A row is among the k best if the row k places before it is another query's.
    among = np.ones(len(order), bool)
    among[k:] = query[order][k:] != query[order][:-k]
    order = order[among]
    return pa.RecordBatch.from_arrays(
        [pa.array(query[order]), pa.array(vec_id[order]), pa.array(score[order])], names=["query_id", "vec_id", "score"]
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest stored vectors to every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
