"""Customer segments, new pickups and monthly centers against plain recomputation."""

from datetime import date

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from orbis.operators import kcenter_local as local
from orbis.operators.monthly_kcenter import CoresetStore
from orbis.plans import kcenter_jobs, segment_jobs
from orbis.sources.tables import pickup_points


def nearest(points, centers):
    apart = np.sqrt(((np.array(points)[:, None] - np.array(centers)[None]) ** 2).sum(axis=2))
    return apart.argmin(axis=1), apart.min(axis=1)


def test_customer_segments(spark, sf0001):
    found = sorted(segment_jobs.customer_segments(spark, sf0001).collect())
    want = duckdb.sql(
        f"""SELECT customer_id, count(DISTINCT transaction_id), count(DISTINCT product_id)
            FROM '{sf0001}/invoice_lines.parquet' WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY 1 ORDER BY 1"""
    ).fetchall()
    assert [tuple(r[:3]) for r in found] == want
    counts = {r.customer_id: (r.n_transactions, r.n_products) for r in found}
    centers = {r.center_rank: r.center_customer_id for r in found}
    ranks = sorted(centers)
    near, distance = nearest(list(counts.values()), [counts[centers[r]] for r in ranks])
    assert [r.center_rank for r in found] == [ranks[i] for i in near]
    assert [r.distance for r in found] == pytest.approx(distance)
    far = sorted(found, key=lambda r: (-r.distance, r.customer_id))[:10]
    assert {r.customer_id for r in found if r.is_outlier} == {r.customer_id for r in far}


def test_new_pickups_beyond_the_normal_reach(spark, sf0001):
    pickups = spark.read.parquet(f"{sf0001}/pickups.parquet")
    past = pickup_points(pickups.where("picked_at < '2026-12-01'"))
    centers = kcenter_jobs.coreset_centers(past, 5, 100, 8, 2)
    _, distance = nearest([r.coords for r in past.collect()], centers.coords)
    reach = np.sort(distance)[-101]
    new = pickup_points(pickups.where("picked_at >= '2026-12-01'")).collect()
    rank, distance = nearest([r.coords for r in new], centers.coords)
    want = {(r.point_id, int(c)) for r, c, d in zip(new, rank, distance) if d > reach}
    found = segment_jobs.flag_new_pickups(spark, sf0001).collect()
    assert {(r.point_id, r.center_rank) for r in found} == want and want
    assert [r.reach for r in found] == pytest.approx([reach] * len(found))
    assert segment_jobs.flag_new_pickups(spark, sf0001, since="2020-01-01").count() == 0


def test_monthly_centers_after_a_restart(spark, sf0001, scratch_dir):
    whole = sorted(segment_jobs.incremental_kcenter(spark, sf0001, f"{scratch_dir}/whole").collect())
    pickups = spark.read.parquet(f"{sf0001}/pickups.parquet").withColumn("month", F.trunc("picked_at", "month"))
    points = pickup_points(pickups, keep=["month"])
    sizes = dict(points.groupBy("month").count().collect())
    assert {r.month: r.n_points for r in whole} == {m: sum(n for o, n in sizes.items() if o <= m) for m in sizes}

    store = CoresetStore(spark, f"{scratch_dir}/parts", 5, 10)
    store.catch_up(points.where("month <= '2026-04-01'"), 2)
    early = sorted(store.solutions().collect())
    assert early == [r for r in whole if r.month <= date(2026, 4, 1)]
    # A run that stopped before its commit record left half a month behind.
    points.where("month = '2026-05-01'").limit(3).selectExpr(
        "month", "1 center_rank", "point_id", "coords", "weight"
    ).write.parquet(f"{scratch_dir}/parts/coresets/run=1")
    assert sorted(store.solutions().collect()) == early
    for _ in range(2):
        store.catch_up(points, 2)
        assert sorted(store.solutions().collect()) == whole


def test_clusters_and_outliers_of_one_solution(spark, sf0001):
    centers = kcenter_jobs.coreset_kcenter(spark, sf0001).orderBy("center_rank").collect()
    points = pickup_points(spark.read.parquet(f"{sf0001}/pickups.parquet")).collect()
    coords = {r.point_id: r.coords for r in points}
    rank, distance = nearest(list(coords.values()), [coords[c.point_id] for c in centers])
    want = {p: (int(c), centers[c].point_id, pytest.approx(d)) for p, c, d in zip(coords, rank, distance)}
    found = kcenter_jobs.assign_clusters(spark, sf0001).collect()
    assert {r.point_id: (r.center_rank, r.center_point_id, r.distance) for r in found} == want
    far = sorted(zip(-distance, coords))[:10]
    flagged = kcenter_jobs.flag_outliers(spark, sf0001).orderBy("rank").collect()
    assert [r.point_id for r in flagged] == [p for _, p in far]
    sizes = {r.center_rank: (r.n_points, r.max_distance) for r in kcenter_jobs.cluster_summary(spark, sf0001).collect()}
    assert sizes == {i: (int((rank == i).sum()), pytest.approx(distance[rank == i].max())) for i in range(len(centers))}


def test_coreset_against_sequential_search(spark, sf0001):
    points = pickup_points(spark.read.parquet(f"{sf0001}/pickups.parquet")).orderBy("point_id").collect()
    coords = np.array([r.coords for r in points])
    steps = local.radius_search(coords, np.ones(len(coords), np.int64), 5, 10, 0.0)[-1].cover.steps
    sequential = np.sort(nearest(coords, coords[[s.index for s in steps]])[1])[-11]
    (found,) = kcenter_jobs.coreset_accuracy_ratio(spark, sf0001, bucket_counts=(8,)).collect()
    assert found.n_buckets == 8 and found.sequential_objective == pytest.approx(sequential)
    assert found.ratio == found.coreset_objective / found.sequential_objective
