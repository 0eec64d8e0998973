import itertools
import math

import numpy as np
import pytest

from oracle import assert_same
from orbis.operators import geometry as geo
from orbis.operators.centers import centers_from_rows
from orbis.operators.kcenter_local import distances_to
from orbis.plans import geometry_jobs as gj

ORACLE_QUERIES = [
    "nearest_center",
    "center_weights",
    "farthest_points",
    "kcenter_objective",
    "objective_profile",
    "uncovered_points",
    "coverage_profile",
    "initial_radius",
    "ball_weights",
    "densest_ball",
    "neighbor_pairs",
    "weighted_points",
    "assign_buckets",
    "center_set_distances",
    "score_center_sets",
]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, name, scale):
    tables = request.getfixturevalue(scale)
    assert_same(getattr(gj, name)(spark, tables), tables, getattr(gj, name.upper() + "_SQL"))


def _points(spark, coords, weights=None):
    weights = weights or [1] * len(coords)
    rows = [(i, [float(x) for x in c], int(w)) for i, (c, w) in enumerate(zip(coords, weights))]
    return spark.createDataFrame(rows, "point_id bigint, coords array<double>, weight bigint")


def _dist(a, b):
    acc = 0.0
    for x, y in zip(a, b):
        acc = acc + (x - y) * (x - y)
    return math.sqrt(acc)


def test_grid_join_equals_all_pairs_with_boundaries(spark):
    # A lattice with spacing equal to the radius puts many pairs exactly on
    # the ball boundary; copies and far points are added.
    r = 0.25
    coords = [(x * r, y * r) for x, y in itertools.product(range(6), range(6))]
    coords += [(0.0, 0.0), (0.5, 0.5), (100.0, -100.0), (0.1, 0.05)]
    pts = _points(spark, coords)
    got = {row["point_id"]: row["ball_weight"] for row in geo.ball_weights(pts, r, 2).collect()}
    want = {i: sum(1 for q in coords if _dist(p, q) <= r) for i, p in enumerate(coords)}
    assert got == want
    pairs = {(a, b) for a, b, _ in geo.neighbor_pairs(pts, r, 2).collect()}
    want_pairs = {
        (i, j)
        for i, j in itertools.combinations(range(len(coords)), 2)
        if _dist(coords[i], coords[j]) <= r
    }
    assert pairs == want_pairs


def test_nearest_center_ties_and_objective_edges(spark):
    pts = _points(spark, [(0.0, 0.0), (2.0, 0.0), (1.0, 0.0), (300.0, 0.0)])
    centers = centers_from_rows([(0, (0.0, 0.0)), (1, (2.0, 0.0))])
    rows = {r["point_id"]: r for r in geo.nearest_center(pts, centers).collect()}
    assert rows[2]["center_rank"] == 0 and rows[2]["distance"] == 1.0
    assert rows[3]["distance"] == 298.0  # no cap on distances
    assert geo.kcenter_objective(pts, centers, 0).collect()[0]["objective"] == 298.0
    assert geo.kcenter_objective(pts, centers, 4).collect()[0]["objective"] == 0.0
    weights = {r["center_rank"]: r["weight"] for r in geo.center_weights(pts, centers).collect()}
    assert weights == {0: 2, 1: 2}
    far = centers_from_rows([(0, (0.0, 0.0)), (1, (-50.0, 0.0))])
    weights = {r["center_rank"]: r["weight"] for r in geo.center_weights(pts, far).collect()}
    assert weights == {0: 4, 1: 0}


def test_initial_radius_with_copies_and_one_seed(spark):
    pts = _points(spark, [(0.0, 0.0), (0.0, 0.0), (3.0, 4.0)])
    assert geo.initial_radius(pts, 1, 1, 2).collect()[0]["initial_radius"] == 0.0
    one = _points(spark, [(1.0, 1.0)])
    assert tuple(geo.initial_radius(one, 1, 1, 2).collect()[0]) == (1, 0.0)
    apart = _points(spark, [(0.0, 0.0), (3.0, 4.0), (30.0, 40.0)])
    assert geo.initial_radius(apart, 1, 1, 2).collect()[0]["initial_radius"] == 2.5


@pytest.mark.parametrize("dim", [1, 2, 5])
def test_closest_pairs_equal_brute_force(spark, dim):
    rng = np.random.default_rng(dim)
    rows = [(g, i, rng.normal(0, 10**g, dim).tolist()) for g in range(3) for i in range(150)]
    rows += [(7, 0, [1.0] * dim), (8, 0, [2.0] * dim), (8, 1, [2.0] * dim)]
    points = spark.createDataFrame(rows, "group int, point_id bigint, coords array<double>")
    want = {7: 0.0, 8: 0.0}
    for g in range(3):
        own = [c for at, _, c in rows if at == g]
        want[g] = min(_dist(a, b) for a, b in itertools.combinations(own, 2))
    assert {r["group"]: r["distance"] for r in geo.closest_pairs(points, dim).collect()} == want


def test_radius_of_very_many_seeds(spark):
    n = 100_000
    lattice = spark.range(n).selectExpr("id point_id", "array(double(id div 400), double(id % 400) * 2) coords")
    assert tuple(geo.initial_radius(lattice, n, 0, 2).first()) == (n, 0.5)


def test_center_set_of_any_size(spark):
    rng = np.random.default_rng(1)
    X, C = rng.normal(size=(50, 3)), rng.normal(size=(6000, 3))
    points = spark.createDataFrame(
        [(i, x.tolist()) for i, x in enumerate(X)], "point_id bigint, coords array<double>"
    )
    got = geo.nearest_center(points, centers_from_rows(list(enumerate(C)))).orderBy("point_id").collect()
    distances = np.array([distances_to(C, x) for x in X])
    assert [r["center_rank"] for r in got] == distances.argmin(axis=1).tolist()
    assert [r["distance"] for r in got] == distances.min(axis=1).tolist()
