"""Popularity kept current over the invoice feed read as a stream.

Distinct counting is done with streaming de-duplication of purchase pairs
(state keyed by the pair, so one hot product or customer is spread over
state partitions) followed by a streaming count per product in update mode.
Each micro-batch's updated counts are upserted into a merge-on-read table
(one folder per batch id); readers take every key's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.operators.ordering import top_n
from orbis.operators.scalars import attach_scalars
from orbis.operators.popularity import purchases, rank_order
from orbis.sources.tables import table_path
from orbis.streaming.common import (
    file_stream,
    latest_per_key,
    previous_snapshot,
    read_batches,
    run_available,
    run_dir,
    write_batch,
)

POPULARITY_SCHEMA = "product_id string, popularity bigint"
COUNTRY_SCHEMA = "country string, product_id string, popularity bigint"
TOP_SCHEMA = "rank int, product_id string, popularity bigint"


def _upsert_counts(stream: DataFrame, keys: list[str], out: str) -> None:
    pairs = purchases(stream).select(*keys, "customer_id").dropDuplicates(keys + ["customer_id"])
    counts = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("popularity"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*keys, "popularity"), f"{out}/popularity", batch_id)

    run_available(counts, f"{out}/checkpoint", handle, mode="update")


def stream_popularity(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the feed at ``source`` through; return ``product_id, popularity``."""
    _upsert_counts(file_stream(spark, source, max_files_per_trigger), ["product_id"], out)
    return popularity_table(spark, out)


def popularity_table(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, f"{out}/popularity", POPULARITY_SCHEMA)
    return latest_per_key(rows, ["product_id"]).select(
        "product_id", F.col("popularity").cast("long").alias("popularity")
    )


def streaming_popularity(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct buyers per product maintained over the invoice feed."""
    out = run_dir(spark, "stream-popularity", output_dir)
    return stream_popularity(spark, table_path(tables_dir, "invoice_lines"), out)


def stream_popularity_by_country(spark: SparkSession, source: str, out: str) -> DataFrame:
    _upsert_counts(file_stream(spark, source), ["country", "product_id"], out)
    rows = read_batches(spark, f"{out}/popularity", COUNTRY_SCHEMA)
    return latest_per_key(rows, ["country", "product_id"]).select(
        "country", "product_id", F.col("popularity").cast("long").alias("popularity")
    )


def streaming_popularity_by_country(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Distinct buyers per (country, product) maintained over the feed."""
    out = run_dir(spark, "stream-popularity-country", output_dir)
    return stream_popularity_by_country(spark, table_path(tables_dir, "invoice_lines"), out)


def stream_top_products(
    spark: SparkSession,
    source: str,
    out: str,
    h: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Top ``h`` products kept current per micro-batch.

    Popularity only grows, so the new top ``h`` is always among the previous
    top ``h`` and the products the batch updated: each batch ranks at most
    ``h`` plus its own updates, never the whole table.
    """
    if h < 0:
        raise ValueError("h must be >= 0")
    stream = file_stream(spark, source, max_files_per_trigger)
    pairs = purchases(stream).select("product_id", "customer_id").dropDuplicates(
        ["product_id", "customer_id"]
    )
    counts = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("product_id", F.col("popularity").cast("long").alias("popularity"))
        write_batch(updates, f"{out}/popularity", batch_id)
        prev = previous_snapshot(spark, f"{out}/top", TOP_SCHEMA, batch_id).select(
            "product_id", "popularity"
        )
        merged = prev.join(updates, "product_id", "left_anti").unionByName(updates)
        write_batch(top_n(merged, h, rank_order()).select(*TOP_SCHEMA_COLS), f"{out}/top", batch_id)

    run_available(counts, f"{out}/checkpoint", handle, mode="update")
    rows = read_batches(spark, f"{out}/top", TOP_SCHEMA)
    last = rows.agg(F.max("_batch").alias("m")).collect()[0]["m"]
    if last is None:
        return spark.createDataFrame([], TOP_SCHEMA)
    return rows.where(F.col("_batch") == int(last)).select(*TOP_SCHEMA_COLS)


TOP_SCHEMA_COLS = ["rank", "product_id", "popularity"]


def streaming_top_products(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The ten most popular products kept current over the feed."""
    out = run_dir(spark, "stream-top-products", output_dir)
    return stream_top_products(spark, table_path(tables_dir, "invoice_lines"), out)


def stream_pair_count(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Running ``n_rows`` and distinct purchase ``n_pairs``, one row.

    Two streaming queries over the same source, each with its own
    checkpoint: a running row count, and de-duplicated pairs counted.
    """
    rows = file_stream(spark, source).agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        purchases(file_stream(spark, source))
        .select("product_id", "customer_id")
        .dropDuplicates(["product_id", "customer_id"])
        .agg(F.count(F.lit(1)).alias("n"))
    )
    for name, stream in (("rows", rows), ("pairs", pairs)):

        def handle(batch: DataFrame, batch_id: int, name: str = name) -> None:
            write_batch(batch, f"{out}/{name}", batch_id)

        run_available(stream, f"{out}/checkpoint-{name}", handle, mode="update")

    def latest(name: str) -> DataFrame:
        df = read_batches(spark, f"{out}/{name}", "n bigint")
        return df.orderBy(F.col("_batch").desc()).limit(1).select(F.col("n").alias(f"n_{name}"))

    return attach_scalars(latest("rows"), latest("pairs")).select(
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
    )


def streaming_pair_count(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running row and distinct pair counts over the feed."""
    out = run_dir(spark, "stream-pair-count", output_dir)
    return stream_pair_count(spark, table_path(tables_dir, "invoice_lines"), out)


STREAMING_POPULARITY_SQL = """
SELECT product_id, count(DISTINCT customer_id) AS popularity FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_id
"""

STREAMING_POPULARITY_BY_COUNTRY_SQL = """
SELECT country, product_id, count(DISTINCT customer_id) AS popularity FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
"""

STREAMING_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id DESC) AS INTEGER) AS rank,
       product_id, popularity
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM invoice_lines
      WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1)
ORDER BY popularity DESC, product_id DESC LIMIT 10
"""

STREAMING_PAIR_COUNT_SQL = """
SELECT (SELECT count(*) FROM invoice_lines) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, customer_id FROM invoice_lines
        WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL)) AS n_pairs
"""
