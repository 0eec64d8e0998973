"""Pickup stream jobs: nearest-center labels, objective upkeep, coreset k-center."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.operators import kcenter_local as local
from orbis.operators.centers import Centers, nearest
from orbis.operators.ordering import top_n, with_position
from orbis.operators.scalars import attach_scalars
from orbis.plans.geometry_jobs import pickup_center_set
from orbis.sources.tables import pickup_points, table_path
from orbis.streaming.common import (
    file_stream,
    previous_snapshot,
    read_batches,
    run_available,
    run_dir,
    write_batch,
)


def stream_assignment(spark: SparkSession, source: str, centers: Centers, out: str) -> DataFrame:
    """Label every valid pickup of the stream with its nearest center.

    Stateless per row; the Parquet file sink with a checkpoint commits each
    micro-batch exactly once, so the output is appended once per pickup.
    """
    near = nearest("coords", centers)
    labelled = pickup_points(file_stream(spark, source)).select(
        "point_id",
        near.getField("center_rank").alias("center_rank"),
        near.getField("distance").alias("distance"),
    )
    query = (
        labelled.writeStream.format("parquet")
        .option("path", f"{out}/assignments")
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/assignments").select("point_id", "center_rank", "distance")


def streaming_pickup_assignment(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Nearest center of the first pickup center set for each streamed pickup."""
    out = run_dir(spark, "stream-assignment", output_dir)
    return stream_assignment(
        spark, table_path(tables_dir, "pickups"), pickup_center_set(spark, tables_dir), out
    )


STATE_SCHEMA = "kind string, point_id bigint, distance double, n bigint"


def stream_objective(
    spark: SparkSession,
    source: str,
    centers: Centers,
    z: int,
    out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``n_points`` and the (z+1)-th largest nearest-center distance.

    The state is the z+1 largest distances seen so far plus the running
    count: each micro-batch merges its own rows into it and writes the new
    state under its batch id, so the state stays bounded by z+1 rows.
    """
    if z < 0:
        raise ValueError("z must be >= 0")
    near = nearest("coords", centers).getField("distance")
    stream = pickup_points(file_stream(spark, source, max_files_per_trigger)).select(
        "point_id", near.alias("distance")
    )
    order = [F.col("distance").desc(), F.col("point_id").asc()]

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = previous_snapshot(spark, f"{out}/state", STATE_SCHEMA, batch_id)
        prev_top = prev.where(F.col("kind") == "top").select("point_id", "distance")
        prev_n = prev.where(F.col("kind") == "count").agg(F.sum("n").alias("n"))
        top = top_n(prev_top.unionByName(batch), z + 1, order).select(
            F.lit("top").alias("kind"), "point_id", "distance", F.lit(None).cast("long").alias("n")
        )
        count = attach_scalars(
            prev_n.select(F.coalesce("n", F.lit(0)).alias("p")),
            batch.agg(F.count(F.lit(1)).alias("b")),
        ).select(
            F.lit("count").alias("kind"),
            F.lit(None).cast("long").alias("point_id"),
            F.lit(None).cast("double").alias("distance"),
            (F.col("p") + F.col("b")).cast("long").alias("n"),
        )
        write_batch(top.unionByName(count), f"{out}/state", batch_id)

    run_available(stream, f"{out}/checkpoint", handle)
    state = read_batches(spark, f"{out}/state", STATE_SCHEMA)
    last = state.agg(F.max("_batch").alias("m")).collect()[0]["m"]
    if last is None:
        return spark.createDataFrame([(0, 0.0)], "n_points bigint, objective double")
    s = state.where(F.col("_batch") == int(last))
    n = s.where(F.col("kind") == "count").agg(F.max("n").alias("n_points"))
    kth = s.where(F.col("kind") == "top").agg(
        F.count(F.lit(1)).alias("c"), F.min("distance").alias("d")
    )
    return attach_scalars(n, kth).select(
        F.col("n_points").cast("long").alias("n_points"),
        F.when(F.col("c") >= z + 1, F.col("d")).otherwise(F.lit(0.0)).alias("objective"),
    )


def streaming_center_objective(
    spark: SparkSession, tables_dir: str, z: int = 100, output_dir: str | None = None
) -> DataFrame:
    """k-center objective of the first pickup center set over the pickup stream."""
    out = run_dir(spark, "stream-objective", output_dir)
    return stream_objective(
        spark, table_path(tables_dir, "pickups"), pickup_center_set(spark, tables_dir), z, out
    )


# Parts in which each bucket of a micro-batch is first reduced. The coreset depends
# on it, so it is the same on every cluster.
SLICES = 64
CORESET_SCHEMA = "bucket int, point_id bigint, coords array<double>, weight bigint"


def stream_coreset_kcenter(
    spark: SparkSession,
    source: str,
    out: str,
    k: int = 5,
    z: int = 10,
    n_buckets: int = 8,
    coreset_factor: int = 2,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One-pass coreset k-center with outliers over the pickup stream.

    Each bucket keeps at most ``coreset_factor * (k+z+1)`` weighted points.
    A micro-batch is first reduced per (bucket, task slice) by farthest-first
    traversal, so no bucket of the batch is gathered whole; the reduced rows
    are merged with the carried coreset of their bucket and reduced again.
    Weights always sum to the pickups seen. At the end the radius search
    (alpha = 2) runs on the final coreset.
    """
    local.check_parameters(k, z)
    m = coreset_factor * (k + z + 1)
    stream = pickup_points(file_stream(spark, source, max_files_per_trigger)).withColumn(
        "bucket", F.pmod(F.col("point_id"), F.lit(n_buckets)).cast("int")
    )
    schema = CORESET_SCHEMA

    def handle(batch: DataFrame, batch_id: int) -> None:
        carried = previous_snapshot(spark, f"{out}/coreset", schema, batch_id)
        # First reduction: slices of a bucket, each a bounded share of the batch.
        reduced = (
            batch.select("bucket", "point_id", "coords", "weight")
            .withColumn("_slice", F.pmod(F.xxhash64("point_id"), F.lit(SLICES)))
            .withColumn("_new", F.lit(1))
            .groupBy("bucket", "_slice")
            .applyInPandas(local.coreset_compressor(m), schema)
        )
        merged = carried.withColumn("_new", F.lit(0)).unionByName(reduced.withColumn("_new", F.lit(1)))
        compressed = merged.groupBy("bucket").applyInPandas(local.coreset_compressor(m), schema)
        write_batch(compressed, f"{out}/coreset", batch_id)

    run_available(stream, f"{out}/checkpoint", handle)
    rows = read_batches(spark, f"{out}/coreset", schema)
    last = rows.agg(F.max("_batch").alias("m")).collect()[0]["m"]
    if last is None:
        return spark.createDataFrame(
            [],
            "center_rank int, point_id bigint, lat double, lon double, coreset_rows bigint, "
            "coreset_weight bigint, final_radius double, n_guesses int",
        )
    core = rows.where(F.col("_batch") == int(last)).drop("_batch")
    numbered = with_position(core, [F.col("bucket").asc(), F.col("point_id").asc()], "_pos").select(
        (F.col("_pos") - 1).cast("long").alias("coreset_id"),
        F.col("point_id").alias("source_id"),
        "coords",
        "weight",
    )
    stats = core.agg(
        F.count(F.lit(1)).alias("coreset_rows"), F.sum("weight").cast("long").alias("coreset_weight")
    )
    from orbis.plans.kcenter_jobs import solve_on_coreset

    solution = solve_on_coreset(numbered, k, z, alpha=2.0)
    return attach_scalars(solution, stats).select(
        "center_rank",
        "point_id",
        F.col("coords").getItem(0).alias("lat"),
        F.col("coords").getItem(1).alias("lon"),
        "coreset_rows",
        "coreset_weight",
        "final_radius",
        "n_guesses",
    )


def streaming_coreset_kcenter(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Coreset k-center (k = 5, z = 10, 8 buckets) kept over the pickup stream."""
    out = run_dir(spark, "stream-coreset", output_dir)
    return stream_coreset_kcenter(spark, table_path(tables_dir, "pickups"), out)


def _pickup_sql():
    from orbis.plans import geometry_jobs as g

    return g


STREAMING_PICKUP_ASSIGNMENT_SQL = _pickup_sql().NEAREST_CENTER_SQL
STREAMING_CENTER_OBJECTIVE_SQL = (
    "WITH "
    + _pickup_sql()._PICKUP_CTES
    + """
SELECT (SELECT count(*) FROM p) AS n_points,
       coalesce((SELECT distance FROM nd ORDER BY distance DESC LIMIT 1 OFFSET 100), 0.0)
         AS objective
"""
)
