import os
import tempfile
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from orbis.operators import geometry as geo
from orbis.operators import kcenter_local as local
from orbis.operators import traversal as trav
from orbis.plans import kcenter_jobs as kj

# Three tight groups of four, two points between them and one apart.
CLUSTERS = [
    (1.0, 1.0), (1.1, 1.1), (0.9, 0.9), (1.0, 0.9),
    (4.0, 1.0), (4.1, 1.1), (3.9, 0.9), (4.0, 0.9),
    (1.0, 4.0), (1.1, 4.1), (0.9, 3.9), (1.0, 3.9),
    (2.0, 2.0), (2.2, 2.0), (4.0, 4.0),
]
# Three groups farther apart, two points between and two far outliers.
OUTLIERS = [
    (1.0, 1.0), (1.1, 1.1), (0.9, 0.9), (1.0, 0.9),
    (10.0, 1.0), (10.1, 1.1), (9.9, 0.9), (10.0, 0.9),
    (1.0, 10.0), (1.1, 10.1), (0.9, 9.9), (1.0, 9.9),
    (2.0, 2.0), (2.2, 2.0), (50.0, 50.0), (-50.0, -50.0),
]


def _points(spark, coords, weights=None):
    weights = weights or [1] * len(coords)
    rows = [(i, [float(x) for x in c], int(w)) for i, (c, w) in enumerate(zip(coords, weights))]
    return spark.createDataFrame(rows, "point_id bigint, coords array<double>, weight bigint")


def test_hand_traced_coreset_one_bucket(spark):
    pts = geo.assign_buckets(_points(spark, OUTLIERS), 1)
    core = trav.weighted_coreset(pts, 3 + 2 + 1, 2).orderBy("center_rank").collect()
    assert [r["point_id"] for r in core] == [0, 15, 14, 5, 9, 13]
    assert [r["weight"] for r in core] == [4, 1, 1, 4, 4, 2]
    _, solution = kj.coreset_solution(_points(spark, OUTLIERS), 3, 2, 1, 2)
    sol = solution.orderBy("center_rank").collect()
    assert [r["point_id"] for r in sol] == [0, 5, 9]
    assert sol[0]["initial_radius"] == pytest.approx(0.781025, abs=1e-6)
    assert sol[0]["n_guesses"] == 1
    centers = kj._solution_centers(solution)
    full = _points(spark, OUTLIERS)
    assert kj._objective(full, centers, 2) == pytest.approx(1.562050, abs=1e-6)
    assert kj._objective(full, centers, 0) == pytest.approx(72.124892, abs=1e-6)


def _random_points(seed, n, dim, copies=5):
    rng = np.random.default_rng(seed)
    groups = rng.normal(0, 3, size=(4, dim))
    X = np.round(groups[rng.integers(0, 4, n)] + rng.normal(0, 0.4, size=(n, dim)), 2)
    X[:copies] = X[copies : 2 * copies]
    X[-3:] = rng.normal(0, 40, size=(3, dim))
    w = rng.integers(0, 4, n)
    return X, w


def test_ball_sums_equal_the_sums_over_all_distances():
    rng = np.random.default_rng(5)
    for dim in (2, 8):
        X, w = np.round(rng.normal(0, 1, (900, dim)), 1), rng.integers(0, 5, 900)
        for radius in (0.0, 0.5, 2.0, 100.0):
            want = [w[local.distances_to(X, x) <= radius].sum() for x in X]
            limits = np.full(len(X), local.squared_limit(radius))
            assert local.ball_sums(X, w, X, limits).tolist() == want


def _shuffle_files(spark):
    roots = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    folders = [f for root in roots.split(",") for at in ("blockmgr-*", "*/blockmgr-*") for f in Path(root).glob(at)]
    return {f for folder in folders for f in folder.glob("*/shuffle_*.data")}


def test_farthest_first_matches_in_task_traversal(spark):
    X, _ = _random_points(7, 120, 2)
    pts = _points(spark, [tuple(x) for x in X])
    got = trav.farthest_first(pts, 12, 2).orderBy("center_rank").collect()
    chosen, sel, _, _ = local.farthest_first(X, 12)
    assert [r["point_id"] for r in got] == chosen
    assert [r["selection_distance"] for r in got] == sel


def test_traversal_settles_several_centers_per_pass(spark):
    X, _ = _random_points(3, 3000, 2)
    pts = _points(spark, [tuple(x) for x in X])
    t = trav.farthest_first_traversal(pts, 40, 2)
    chosen, _, _, _ = local.farthest_first(X, 40)
    assert [r["point_id"] for r in t.centers.orderBy("center_rank").collect()] == chosen
    assert t.passes < 20


def test_all_point_files_are_solved_together(spark, scratch_dir):
    files = {name: _random_points(seed, n, dim)[0] for seed, (name, n, dim) in enumerate([("a_d2.txt", 40, 2), ("b_d2.txt", 25, 2), ("c_d3.txt", 30, 3)])}
    files["one_d2.txt"] = np.array([[1.0, 2.0]])
    lines = [(name, i, ",".join(map(str, x))) for name, X in files.items() for i, x in enumerate(X)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(
        f"{scratch_dir}/point_text.parquet"
    )
    got = {r["file_name"]: tuple(r)[1:] for r in kj.kcenter_report_per_file(spark, scratch_dir, k=2, z=4).collect()}
    for name, X in files.items():
        guesses = local.radius_search(X, np.ones(len(X), int), 2, 4)
        centers = X[[s.index for s in guesses[-1].cover.steps]]
        want = (len(X), guesses[0].radius, guesses[-1].radius, len(guesses), local.objective(X, centers, 4))
        assert got.pop(name) == want
    assert not got


def test_small_point_files_are_dealt_to_many_tasks(spark, scratch_dir):
    lines = [(f"{name}_d2.txt", i, f"{i * i},{name}") for name in range(12) for i in range(9)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{scratch_dir}/point_text.parquet")
    tasks = kj.kcenter_report_per_file(spark, scratch_dir, k=2, z=4).select(F.spark_partition_id()).distinct().count()
    assert tasks > 6


def test_large_and_small_point_files_have_equal_reports(spark, scratch_dir, monkeypatch):
    files = {f"{n}_d{dim}.txt": _random_points(n, n, dim)[0] for n, dim in [(60, 2), (20, 2), (25, 3)]}
    lines = [(name, i, ",".join(map(str, x))) for name, X in files.items() for i, x in enumerate(X)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{scratch_dir}/point_text.parquet")
    small = sorted(kj.kcenter_report_per_file(spark, scratch_dir, k=2, z=4).collect())
    monkeypatch.setattr(kj, "SMALL_GROUP", 30)
    assert sorted(kj.kcenter_report_per_file(spark, scratch_dir, k=2, z=4).collect()) == small
    assert len(small) == 3


def test_coreset_weights_and_partitioning(spark):
    X, _ = _random_points(11, 200, 2)
    pts = geo.assign_buckets(_points(spark, [tuple(x) for x in X]), 4)
    a = sorted(tuple(r) for r in trav.weighted_coreset(pts, 5, 2).drop("coords").collect())
    b = sorted(
        tuple(r) for r in trav.weighted_coreset(pts.repartition(7), 5, 2).drop("coords").collect()
    )
    assert a == b
    assert sum(r[3] for r in a) == 200
    assert len(a) <= 4 * 5


def test_every_distinct_location_chosen_at_most_once(spark):
    pts = geo.assign_buckets(_points(spark, [(1.0, 1.0)] * 5 + [(2.0, 2.0)]), 2)
    got = trav.farthest_first_by_bucket(pts, 4, 2).collect()
    per_bucket = {}
    for r in got:
        per_bucket.setdefault(r["bucket"], []).append(r["point_id"])
    assert per_bucket == {0: [0], 1: [1, 5]}


def test_parameter_checks(spark, sf0001):
    with pytest.raises(ValueError):
        kj.kcenter_report(spark, sf0001, k=0)
    with pytest.raises(ValueError):
        kj.coreset_kcenter_report(spark, sf0001, z=-1)


def test_report_law_objective_within_three_radii(spark, sf0001):
    row = kj.kcenter_report(spark, sf0001).collect()[0]
    assert row["objective"] <= 3 * row["final_radius"] + 1e-12
    summary = kj.cluster_summary(spark, sf0001).collect()
    n = geo.assign_buckets(
        spark.read.parquet(f"{sf0001}/pickups.parquet").where(F.col("lat").isNotNull()), 1
    ).count()
    assert sum(r["n_points"] for r in summary) == n


def test_ball_sums_tell_points_beside_the_surface():
    """Points whose distances from a center differ in the last digits only, near and far from the origin."""
    turns = np.linspace(0, 2 * np.pi, 700)
    for dim, middle, size in ((2, 0.0, 1e-120), (2, 40.0, 1e-3), (5, 1e6, 10.0)):
        X = np.full((701, dim), middle)
        X[1:, 0] += size * np.cos(turns)
        X[1:, 1] += size * np.sin(turns)
        w = np.arange(701) << 40
        for radius in np.unique(local.distances_to(X, X[0]))[::3]:
            limits = np.full(3, local.squared_limit(radius))
            want = [w[local.distances_to(X, x) <= radius].sum() for x in X[:3]]
            assert local.ball_sums(X, w, X[:3], limits).tolist() == want


def test_coresets_of_all_sizes_and_bucket_counts_share_their_passes(spark, monkeypatch):
    X, _ = _random_points(13, 3000, 2)
    pts = _points(spark, [tuple(x) for x in X]).persist()
    runs, traverse = [], trav.farthest_first_traversal
    monkeypatch.setattr(trav, "farthest_first_traversal", lambda *a, **k: runs.append(traverse(*a, **k)) or runs[-1])
    got = kj.coreset_results(pts, [1, 3], 4, [1, 3], 2)
    assert len(runs) == 1
    for (k, n), result in got.items():
        coreset, solution = kj.coreset_solution(pts, k, 4, n, 2)
        rows = solution.orderBy("center_rank").collect()
        centers = np.array([r["coords"] for r in rows])
        want = (coreset.count(), len(rows), rows[0]["final_radius"], rows[0]["n_guesses"], local.objective(X, centers, 4))
        assert (result.coreset_rows, result.n_centers, result.final_radius, result.n_guesses, result.objective) == want


def test_sweep_over_k_needs_one_traversal(spark, sf0001, monkeypatch):
    runs, traverse = [], trav.farthest_first_traversal
    monkeypatch.setattr(trav, "farthest_first_traversal", lambda *a, **k: runs.append(traverse(*a, **k)) or runs[-1])
    rows = kj.kcenter_sweep(spark, sf0001, ks=(2, 4)).collect()
    assert [r["k"] for r in rows] == [2, 4]
    assert len(runs) == 1


def test_accuracy_of_all_bucket_counts_needs_one_traversal(spark, sf0001, monkeypatch):
    runs, traverse = [], trav.farthest_first_traversal
    monkeypatch.setattr(trav, "farthest_first_traversal", lambda *a, **k: runs.append(traverse(*a, **k)) or runs[-1])
    rows = kj.coreset_accuracy_ratio(spark, sf0001, bucket_counts=(1, 3)).collect()
    assert [r["n_buckets"] for r in rows] == [1, 3]
    assert len(runs) == 1
