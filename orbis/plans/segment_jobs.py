"""What k-center clustering serves: customer segments, watch over new pickups, monthly centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.operators import geometry as geo
from orbis.operators.monthly_kcenter import CoresetStore
from orbis.operators.popularity import purchases
from orbis.plans.geometry_jobs import PICKUP_DIM
from orbis.plans.kcenter_jobs import coreset_centers
from orbis.session import new_run_dir
from orbis.sources.tables import load_table, pickup_points


def customer_points(tx: DataFrame) -> DataFrame:
    """``point_id, coords, weight``: each buyer by numbers of transactions and of products bought."""
    counts = purchases(tx).groupBy(F.col("customer_id").alias("point_id")).agg(
        F.count_distinct("transaction_id").alias("n_transactions"), F.count_distinct("product_id").alias("n_products")
    )
    coords = F.array(F.col("n_transactions").cast("double"), F.col("n_products").cast("double"))
    return counts.withColumn("coords", coords).withColumn("weight", F.lit(1).cast("long"))


def customer_segments(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 10, n_buckets: int = 8
) -> DataFrame:
    """Every customer with the typical customer of their segment; the ``z`` least typical are outliers."""
    points = customer_points(load_table(spark, tables_dir, "invoice_lines")).persist()
    centers = coreset_centers(points, k, z, n_buckets, 2)
    ids = spark.createDataFrame(
        list(zip(centers.ranks, centers.point_ids)), "center_rank int, center_customer_id bigint"
    )
    near = geo.nearest_center(points, centers, keep=["n_transactions", "n_products"])
    far = geo.farthest_points(points, centers, z).select("point_id", F.lit(True).alias("is_far"))
    return (
        near.join(F.broadcast(ids), "center_rank")
        .join(F.broadcast(far), "point_id", "left")
        .select(
            F.col("point_id").alias("customer_id"),
            "n_transactions",
            "n_products",
            "center_rank",
            "center_customer_id",
            "distance",
            F.coalesce("is_far", F.lit(False)).alias("is_outlier"),
        )
    )


def flag_new_pickups(
    spark: SparkSession, tables_dir: str, since: str = "2026-12-01", k: int = 5, z: int = 100, n_buckets: int = 8
) -> DataFrame:
    """Pickups from ``since`` on that are farther from every center than past ones normally are.

    The centers and the reach come from earlier pickups alone, ``z`` of which
    may lie beyond the reach.
    """
    pickups = load_table(spark, tables_dir, "pickups")
    start = F.lit(since).cast("timestamp_ntz")
    past = pickup_points(pickups.where(F.col("picked_at") < start))
    centers = coreset_centers(past, k, z, n_buckets, PICKUP_DIM)
    reach = float(geo.kcenter_objective(past, centers, z).first()["objective"]) if len(centers) else 0.0
    new = geo.nearest_center(pickup_points(pickups.where(F.col("picked_at") >= start)), centers)
    return new.where(F.col("distance") > reach).withColumn("reach", F.lit(reach))


def incremental_kcenter(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, k: int = 5, z: int = 10
) -> DataFrame:
    """The centers of all pickups up to each month, from one stored coreset a month.

    With an existing ``store_dir`` only the months after the last one applied are read.
    """
    pickups = load_table(spark, tables_dir, "pickups")
    points = pickup_points(pickups.withColumn("month", F.trunc("picked_at", "month")), keep=["month"])
    store = CoresetStore(spark, store_dir or new_run_dir(spark, "pickup-coresets"), k, z)
    store.catch_up(points, PICKUP_DIM)
    return store.solutions()
