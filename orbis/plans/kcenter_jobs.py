"""k-center clustering jobs over pickups, feature points and point files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbis.functions.distance import euclidean
from orbis.operators import geometry as geo
from orbis.operators import kcenter_local as local
from orbis.operators import traversal as trav
from orbis.operators.centers import Centers, collect_centers
from orbis.operators.kcenter import GuessResult, radius_search, search_groups
from orbis.operators.kcenter import greedy_cover as distributed_greedy_cover
from orbis.operators.ordering import top_n_per_group
from orbis.plans.geometry_jobs import FEATURE_DIM, PICKUP_DIM, valid_features, valid_pickups
from orbis.sources.point_text import parse_point_lines, with_dimension_check
from orbis.sources.sinks import report_table, side_table_path
from orbis.sources.tables import load_table

CENTER_SCHEMA = "center_rank int, point_id bigint, initial_radius double, final_radius double, n_guesses int"


def _bucketed_pickups(spark: SparkSession, tables_dir: str, n_buckets: int) -> DataFrame:
    return geo.assign_buckets(valid_pickups(spark, tables_dir), n_buckets)


def farthest_first(spark: SparkSession, tables_dir: str, m: int = 20) -> DataFrame:
    """Twenty spread-out centers from all valid pickups."""
    return trav.farthest_first(valid_pickups(spark, tables_dir), m, PICKUP_DIM)


def farthest_first_by_bucket(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, n_buckets: int = 8
) -> DataFrame:
    """k+z+1 spread-out pickups within each id bucket."""
    local.check_parameters(k, z)
    pts = _bucketed_pickups(spark, tables_dir, n_buckets)
    return trav.farthest_first_by_bucket(pts, k + z + 1, PICKUP_DIM)


def weighted_coreset(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, n_buckets: int = 8
) -> DataFrame:
    """Round one of coreset k-center over the valid pickups."""
    local.check_parameters(k, z)
    pts = _bucketed_pickups(spark, tables_dir, n_buckets)
    return trav.weighted_coreset(pts, k + z + 1, PICKUP_DIM)


def merge_coresets(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, n_buckets: int = 8
) -> DataFrame:
    """The per-bucket coresets gathered into one ordered weighted table."""
    return trav.merge_coresets(weighted_coreset(spark, tables_dir, k, z, n_buckets))


def greedy_cover(
    spark: SparkSession, tables_dir: str, k: int = 12, radius: float = 4.0, alpha: float = 0.0
) -> DataFrame:
    """Up to k greedy densest balls over the weighted feature points."""
    local.check_parameters(k, 0, alpha)
    g = distributed_greedy_cover(valid_features(spark, tables_dir), FEATURE_DIM, k, radius, alpha)
    rows = [(i, s.order_id, s.ball_weight, s.uncovered_weight) for i, s in enumerate(g.steps)]
    return spark.createDataFrame(
        rows, "center_rank int, point_id bigint, ball_weight bigint, uncovered_weight bigint"
    )


def _centers_frame(spark: SparkSession, guesses: list[GuessResult]) -> DataFrame:
    if not guesses:
        return spark.createDataFrame([], CENTER_SCHEMA)
    last = guesses[-1]
    rows = [
        (i, s.order_id, float(guesses[0].radius), float(last.radius), len(guesses))
        for i, s in enumerate(last.steps)
    ]
    return spark.createDataFrame(rows, CENTER_SCHEMA)


def _centers_of(guesses: list[GuessResult]) -> Centers:
    steps = guesses[-1].steps if guesses else []
    return Centers(
        ranks=tuple(range(len(steps))),
        coords=tuple(s.coords for s in steps),
        point_ids=tuple(s.order_id for s in steps),
    )


def kcenter_outliers(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, alpha: float = 0.0
) -> DataFrame:
    """Weighted k-center with z outliers on the valid pickups; the centers."""
    guesses = radius_search(valid_pickups(spark, tables_dir), PICKUP_DIM, k, z, alpha)
    return _centers_frame(spark, guesses)


def radius_guesses(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, alpha: float = 0.0
) -> DataFrame:
    """One row per radius guess of the search on the valid pickups."""
    guesses = radius_search(valid_pickups(spark, tables_dir), PICKUP_DIM, k, z, alpha)
    rows = [
        (g.guess, float(g.radius), len(g.steps), int(g.uncovered_weight), bool(g.success))
        for g in guesses
    ]
    return spark.createDataFrame(
        rows, "guess int, radius double, n_centers int, uncovered_weight bigint, success boolean"
    )


def _objective(points: DataFrame, centers: Centers, z: int) -> float:
    if len(centers) == 0:
        return 0.0
    return float(geo.kcenter_objective(points, centers, z).collect()[0]["objective"])


def kcenter_report(
    spark: SparkSession,
    tables_dir: str,
    k: int = 5,
    z: int = 10,
    alpha: float = 0.0,
    output_path: str | None = None,
) -> DataFrame:
    """Sequential k-center on the valid pickups, reported as one row."""
    local.check_parameters(k, z, alpha)
    points = valid_pickups(spark, tables_dir)
    guesses = radius_search(points, PICKUP_DIM, k, z, alpha)
    n = points.count()
    row = (
        n,
        k,
        z,
        float(guesses[0].radius) if guesses else 0.0,
        float(guesses[-1].radius) if guesses else 0.0,
        len(guesses),
        _objective(points, _centers_of(guesses), z),
    )
    report = spark.createDataFrame(
        [row],
        "n_points bigint, k int, z int, initial_radius double, final_radius double, "
        "n_guesses int, objective double",
    )
    return report_table(report, "kcenter_report", output_path)


def weighted_kcenter_report(
    spark: SparkSession, tables_dir: str, k: int = 12, z: int = 200, alpha: float = 0.0
) -> DataFrame:
    """Weighted k-center with an outlier weight budget on the feature points."""
    local.check_parameters(k, z, alpha)
    points = valid_features(spark, tables_dir)
    guesses = radius_search(points, FEATURE_DIM, k, z, alpha)
    stats = points.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("weight"), F.lit(0)).alias("w")
    ).collect()[0]
    centers = _centers_of(guesses)
    row = (
        int(stats["n"]),
        int(stats["w"]),
        float(guesses[0].radius) if guesses else 0.0,
        float(guesses[-1].radius) if guesses else 0.0,
        len(guesses),
        len(centers),
        _objective(points, centers, z),
    )
    return spark.createDataFrame(
        [row],
        "n_points bigint, total_weight bigint, initial_radius double, final_radius double, "
        "n_guesses int, n_centers int, objective double",
    )


# ---------------------------------------------------------------------------
# Coreset k-center: round one per bucket, round two on the gathered coreset.

SOLUTION_SCHEMA = (
    "center_rank int, point_id bigint, coords array<double>, initial_radius double, "
    "final_radius double, n_guesses int"
)


def _solve_coreset(ks: Sequence[int], z: int, alpha: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        number = int(pdf["input"].iloc[0])
        pdf = pdf.sort_values("coreset_id")
        X = np.array([np.asarray(c, dtype=float) for c in pdf["coords"]])
        w = pdf["weight"].to_numpy(dtype=np.int64)
        guesses = local.radius_search(X, w, ks[number], z, alpha)
        last = guesses[-1]
        src = pdf["source_id"].to_numpy()
        return pd.DataFrame(
            {
                "input": np.int32(number),
                "center_rank": np.arange(len(last.cover.steps), dtype=np.int32),
                "point_id": [int(src[s.index]) for s in last.cover.steps],
                "coords": [list(map(float, X[s.index])) for s in last.cover.steps],
                "initial_radius": float(guesses[0].radius),
                "final_radius": float(last.radius),
                "n_guesses": np.int32(len(guesses)),
            }
        )

    return solve


def solve_coresets(coresets: DataFrame, ks: Sequence[int], z: int, alpha: float = 2.0) -> DataFrame:
    """Round two: the radius search on each gathered coreset, with ``ks[input]`` centers.

    A coreset has at most buckets x (k+z+1) rows, a bound set by the
    parameters and not by the data, so one task solves it.
    """
    return coresets.groupBy("input").applyInPandas(_solve_coreset(ks, z, alpha), f"input int, {SOLUTION_SCHEMA}")


def solve_on_coreset(coreset: DataFrame, k: int, z: int, alpha: float = 2.0) -> DataFrame:
    """Round two on one gathered coreset."""
    return solve_coresets(coreset.withColumn("input", F.lit(0)), [k], z, alpha).drop("input")


def coreset_solution(
    points: DataFrame, k: int, z: int, n_buckets: int, dim: int, alpha: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """``(coreset, solution)`` of two-round coreset k-center on a point table."""
    local.check_parameters(k, z, alpha)
    if n_buckets < 1:
        raise ValueError("the number of buckets must be >= 1")
    round_one = trav.weighted_coreset(geo.assign_buckets(points, n_buckets), k + z + 1, dim)
    coreset = trav.merge_coresets(round_one).persist()
    solution = solve_on_coreset(coreset, k, z, alpha).persist()
    return coreset, solution


def _pickup_solution(spark, tables_dir, k=5, z=10, n_buckets=8):
    points = valid_pickups(spark, tables_dir)
    coreset, solution = coreset_solution(points, k, z, n_buckets, PICKUP_DIM)
    return points, coreset, solution


def coreset_kcenter(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, n_buckets: int = 8
) -> DataFrame:
    """Two-round coreset k-center on the valid pickups; the centers."""
    _, _, solution = _pickup_solution(spark, tables_dir, k, z, n_buckets)
    return solution.select("center_rank", "point_id", "initial_radius", "final_radius", "n_guesses")


def _solution_centers(solution: DataFrame) -> Centers:
    return collect_centers(solution, id_col="point_id")


def coreset_centers(points: DataFrame, k: int, z: int, n_buckets: int, dim: int) -> Centers:
    """The centers of two-round coreset k-center on a point table."""
    coreset, solution = coreset_solution(points, k, z, n_buckets, dim)
    centers = _solution_centers(solution)
    solution.unpersist()
    coreset.unpersist()
    return centers


def coreset_kcenter_report(
    spark: SparkSession,
    tables_dir: str,
    k: int = 5,
    z: int = 10,
    n_buckets: int = 8,
    output_path: str | None = None,
    coreset_path: str | None = None,
) -> DataFrame:
    """Two-round coreset k-center with the objective on the full input.

    The coreset is kept as a table at ``coreset_path``, or in a fresh folder
    under the checkpoint root.
    """
    points, coreset, solution = _pickup_solution(spark, tables_dir, k, z, n_buckets)
    coreset.write.mode("overwrite").parquet(side_table_path(points, "pickup-coreset", coreset_path))
    centers = _solution_centers(solution)
    first = solution.select("initial_radius", "final_radius", "n_guesses").limit(1).collect()
    init, final, ng = (first[0][0], first[0][1], first[0][2]) if first else (0.0, 0.0, 0)
    row = (
        points.count(),
        k,
        z,
        n_buckets,
        coreset.count(),
        float(init),
        float(final),
        int(ng),
        _objective(points, centers, z),
    )
    report = spark.createDataFrame(
        [row],
        "n_points bigint, k int, z int, n_buckets int, coreset_rows bigint, initial_radius double, "
        "final_radius double, n_guesses int, objective double",
    )
    return report_table(report, "coreset_kcenter_report", output_path)


@dataclass
class CoresetResult:
    """What coreset k-center gives for one ``k`` and bucket count."""

    coreset_rows: int = 0
    n_centers: int = 0
    final_radius: float = 0.0
    n_guesses: int = 0
    objective: float = 0.0


def coreset_results(
    points: DataFrame, ks: Sequence[int], z: int, bucket_counts: Sequence[int], dim: int, alpha: float = 2.0
) -> dict[tuple[int, int], CoresetResult]:
    """Two-round coreset k-center for every ``(k, bucket count)``.

    All of them share each pass over the points: one traversal gives the coresets
    of all sizes and bucket counts, and one pass measures all objectives.
    """
    for k in ks:
        local.check_parameters(k, z, alpha)
    if min(bucket_counts) < 1:
        raise ValueError("the number of buckets must be >= 1")
    # The buckets of each count are numbered on from those of the count before.
    firsts = dict(zip(bucket_counts, np.cumsum([0, *bucket_counts]).tolist()))
    buckets = [F.pmod("point_id", F.lit(n)) + first for n, first in firsts.items()]
    found = trav.weighted_coresets(points.withColumn("bucket", F.array(*buckets)), [k + z + 1 for k in ks], dim)
    problems = [(k, n) for k in ks for n in firsts]
    parts = [found.where((F.col("size") == k + z + 1) & F.col("bucket").between(firsts[n], firsts[n] + n - 1)) for k, n in problems]
    coresets = trav.numbered_coresets(*parts).persist()
    results = {problem: CoresetResult() for problem in problems}
    for r in coresets.groupBy("input").count().collect():
        results[problems[r["input"]]].coreset_rows = r["count"]
    centers: dict[int, list] = {}
    for r in solve_coresets(coresets, [k for k, _ in problems], z, alpha).orderBy("input", "center_rank").collect():
        result = results[problems[r["input"]]]
        result.final_radius, result.n_guesses = r["final_radius"], r["n_guesses"]
        centers.setdefault(r["input"], []).append(r["coords"])
    far = geo.farthest_by_set(points, {i: np.array(coords) for i, coords in centers.items()}, z + 1)
    for r in top_n_per_group(far, ["set_id"], z + 1, [F.desc("distance"), F.asc("point_id")]).where(F.col("rank") == z + 1).collect():
        results[problems[r["set_id"]]].objective = r["distance"]
    for i, coords in centers.items():
        results[problems[i]].n_centers = len(coords)
    coresets.unpersist()
    found.unpersist()
    return results


def kcenter_sweep(
    spark: SparkSession, tables_dir: str, ks=tuple(range(1, 11)), z: int = 10, n_buckets: int = 8
) -> DataFrame:
    """Coreset k-center for several k: centers found, radius and objective."""
    results = coreset_results(valid_pickups(spark, tables_dir), ks, z, [n_buckets], PICKUP_DIM)
    rows = [(k, r.n_centers, r.final_radius, r.n_guesses, r.objective) for (k, _), r in results.items()]
    return spark.createDataFrame(
        rows, "k int, n_centers int, final_radius double, n_guesses int, objective double"
    )


def coreset_bucket_sweep(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, buckets=(1, 2, 4, 8, 16)
) -> DataFrame:
    """Coreset k-center for several bucket counts: coreset size and quality."""
    results = coreset_results(valid_pickups(spark, tables_dir), [k], z, buckets, PICKUP_DIM)
    rows = [(n, r.coreset_rows, r.final_radius, r.n_guesses, r.objective) for (_, n), r in results.items()]
    return spark.createDataFrame(
        rows, "n_buckets int, coreset_rows bigint, final_radius double, n_guesses int, objective double"
    )


def coreset_accuracy_ratio(
    spark: SparkSession, tables_dir: str, bucket_counts=(1, 2, 4, 8, 16), k: int = 5, z: int = 10
) -> DataFrame:
    """What the coreset costs in accuracy: its objective over that of the sequential search."""
    points = valid_pickups(spark, tables_dir).persist()
    sequential = _objective(points, _centers_of(radius_search(points, PICKUP_DIM, k, z, 0.0)), z)
    results = coreset_results(points, [k], z, bucket_counts, PICKUP_DIM)
    rows = [(n, r.objective, sequential, r.objective / sequential if sequential else None) for (_, n), r in results.items()]
    points.unpersist()
    return spark.createDataFrame(
        rows, "n_buckets int, coreset_objective double, sequential_objective double, ratio double"
    )


def flag_outliers(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, n_buckets: int = 8
) -> DataFrame:
    """The z pickups farthest from every center of the coreset solution."""
    points = valid_pickups(spark, tables_dir)
    return geo.farthest_points(points, coreset_centers(points, k, z, n_buckets, PICKUP_DIM), z)


def assign_clusters(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, n_buckets: int = 8
) -> DataFrame:
    """Every valid pickup labelled with its nearest solution center."""
    points = valid_pickups(spark, tables_dir)
    centers = coreset_centers(points, k, z, n_buckets, PICKUP_DIM)
    ids = spark.createDataFrame(
        list(zip(centers.ranks, centers.point_ids)), "center_rank int, center_point_id bigint"
    )
    return geo.nearest_center(points, centers).join(F.broadcast(ids), "center_rank").select(
        "point_id", "center_rank", "center_point_id", "distance"
    )


def cluster_summary(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, n_buckets: int = 8
) -> DataFrame:
    """Size and reach of each cluster of the coreset solution."""
    points = valid_pickups(spark, tables_dir)
    centers = coreset_centers(points, k, z, n_buckets, PICKUP_DIM)
    ids = spark.createDataFrame(
        list(zip(centers.ranks, centers.point_ids)), "center_rank int, point_id bigint"
    )
    sizes = (
        geo.nearest_center(points, centers)
        .groupBy("center_rank")
        .agg(F.count(F.lit(1)).alias("n_points"), F.max("distance").alias("max_distance"))
    )
    return ids.join(F.broadcast(sizes), "center_rank", "left").select(
        "center_rank",
        "point_id",
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("max_distance", F.lit(0.0)).alias("max_distance"),
    )


# ---------------------------------------------------------------------------
# One sequential report per raw point file.

# Points of a file that one task solves in about a second.
SMALL_GROUP = 8192
REPORT = "n_points bigint, initial_radius double, final_radius double, n_guesses int, objective double"


def small_search_report(points: DataFrame, k: int, z: int, alpha: float = 0.0) -> DataFrame:
    """The :func:`search_report` of groups of up to ``SMALL_GROUP`` points, of any dimensions, each solved in a task."""

    def solve(table: pa.Table) -> pa.Table:
        table = table.sort_by("point_id")
        X = local.point_matrix(table["coords"].combine_chunks())
        guesses = local.radius_search(X, table["weight"].to_numpy(), k, z, alpha)
        centers = X[[s.index for s in guesses[-1].cover.steps]]
        row = [len(X), float(guesses[0].radius), float(guesses[-1].radius), len(guesses), local.objective(X, centers, z)]
        types = [pa.int64(), pa.float64(), pa.float64(), pa.int32(), pa.float64()]
        names = [column.split()[0] for column in REPORT.split(", ")]
        return pa.table([table["group"][:1], *(pa.array([v], t) for v, t in zip(row, types))], ["group", *names])

    # A few MB of points are minutes of work, so groups are dealt out by number and not by size.
    spark = points.sparkSession
    parts = max(8 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = points.select("group", "point_id", "coords", "weight").repartition(parts, "group")
    return dealt.groupBy("group").applyInArrow(solve, f"group {points.schema['group'].dataType.simpleString()}, {REPORT}")


def search_report(points: DataFrame, dim: int, k: int, z: int, alpha: float = 0.0) -> DataFrame:
    """``group, n_points, initial_radius, final_radius, n_guesses, objective`` of every group.

    ``points`` has ``group, point_id, coords, weight``. All groups are solved
    together, by passes over their points.
    """
    steps = search_groups(points, dim, k, z, alpha).persist()
    radii = steps.groupBy("group").agg(
        F.min("radius").alias("initial_radius"),
        F.max("radius").alias("final_radius"),
        F.max("n_guesses").cast("int").alias("n_guesses"),
    )
    chosen = steps.where("guess = n_guesses and center_rank >= 0").groupBy("group").agg(F.collect_list("center").alias("centers"))
    near = F.array_min(F.transform("centers", lambda c: euclidean(F.col("coords"), c, dim)))
    distances = points.join(chosen, "group").select("group", "point_id", near.alias("distance"))
    order = Window.partitionBy("group").orderBy(F.desc("distance"), "point_id")
    objective = distances.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == z + 1)
    return (
        points.groupBy("group").agg(F.count(F.lit(1)).alias("n_points"))
        .join(radii, "group")
        .join(objective.select("group", F.col("distance").alias("objective")), "group", "left")
        .fillna(0.0, ["objective"])
    )


def kcenter_report_per_file(
    spark: SparkSession, tables_dir: str, k: int = 3, z: int = 5, alpha: float = 0.0
) -> DataFrame:
    """Sequential k-center report for every raw point file, in line order.

    A file's points are its lines of finite numbers whose count matches the
    dimension in the file name. Small files are solved in a task each, all large
    ones of a dimension together.
    """
    local.check_parameters(k, z, alpha)
    parsed = with_dimension_check(parse_point_lines(load_table(spark, tables_dir, "point_text")))
    points = parsed.where(F.col("reason").isNull()).select(
        F.col("file_name").alias("group"), F.col("line_no").alias("point_id"), "coords", "dim", F.lit(1).cast("long").alias("weight")
    )
    large = points.groupBy("group", "dim").count().where(F.col("count") > SMALL_GROUP)
    found = small_search_report(points.join(large, "group", "left_anti"), k, z, alpha)
    for dim in sorted(r["dim"] for r in large.select("dim").distinct().collect()):
        of_dim = points.where(F.col("dim") == dim).join(large, "group", "left_semi")
        found = found.unionByName(search_report(of_dim, dim, k, z, alpha))
    return found.withColumnRenamed("group", "file_name")
