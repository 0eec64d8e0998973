"""Popularity jobs over the ``invoice_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.operators import popularity as pop
from orbis.operators.ordering import with_position
from orbis.operators.scalars import attach_scalars
from orbis.sources.invoice_text import parse_invoice_lines, quarantine, well_formed
from orbis.sources.sinks import report_table, side_table_path
from orbis.sources.tables import load_table


def _invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "invoice_lines")


def filter_purchases(spark: SparkSession, tables_dir: str, country: str = "Italy") -> DataFrame:
    """Purchase rows of one country as ``product_id, customer_id``."""
    return pop.filter_purchases(_invoices(spark, tables_dir), country)


FILTER_PURCHASES_SQL = """
SELECT product_id, customer_id FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND country = 'Italy'
"""


def product_customer_pairs(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Distinct product-customer pairs among purchases."""
    return pop.product_customer_pairs(_invoices(spark, tables_dir), country)


PRODUCT_CUSTOMER_PAIRS_SQL = """
SELECT DISTINCT product_id, customer_id FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
"""


def product_popularity(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Distinct buyers per purchased product."""
    return pop.product_popularity(_invoices(spark, tables_dir), country)


PRODUCT_POPULARITY_SQL = """
SELECT product_id, count(DISTINCT customer_id) AS popularity FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_id
"""


def popularity_by_bucket(
    spark: SparkSession, tables_dir: str, country: str = "all", n: int = 16
) -> DataFrame:
    """Distinct buyers per product within each customer group."""
    return pop.popularity_by_bucket(_invoices(spark, tables_dir), country, n)


POPULARITY_BY_BUCKET_SQL = """
SELECT CAST(((customer_id % 16) + 16) % 16 AS INTEGER) AS bucket, product_id,
       count(DISTINCT customer_id) AS popularity
FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
"""


def popularity_crosscheck(
    spark: SparkSession, tables_dir: str, country: str = "all", n: int = 16
) -> DataFrame:
    """One row comparing the direct and the bucketed popularity counts."""
    tx = _invoices(spark, tables_dir)
    direct = pop.product_popularity(tx, country)
    bucketed = pop.popularity_summed_over_buckets(tx, country, n)
    both = direct.join(bucketed, "product_id", "full")
    summary = both.agg(
        F.count("popularity").alias("n_products"),
        F.coalesce(F.sum("popularity"), F.lit(0)).cast("long").alias("sum_popularity"),
        F.coalesce(
            F.bool_and(F.col("popularity").eqNullSafe(F.col("popularity_by_bucket"))), F.lit(True)
        ).alias("variants_equal"),
    )
    return attach_scalars(summary, pop.pair_count(tx, country)).select(
        "n_products", "sum_popularity", "n_pairs", "variants_equal"
    )


POPULARITY_CROSSCHECK_SQL = """
WITH p AS (
  SELECT product_id, customer_id FROM invoice_lines
  WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL),
direct AS (SELECT product_id, count(DISTINCT customer_id) AS pop FROM p GROUP BY 1),
per_bucket AS (
  SELECT product_id, ((customer_id % 16) + 16) % 16 AS b, count(DISTINCT customer_id) AS c
  FROM p GROUP BY 1, 2),
summed AS (SELECT product_id, sum(c) AS pop2 FROM per_bucket GROUP BY 1)
SELECT (SELECT count(*) FROM direct) AS n_products,
       (SELECT CAST(sum(pop) AS BIGINT) FROM direct) AS sum_popularity,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, customer_id FROM p)) AS n_pairs,
       (SELECT bool_and(d.pop = s.pop2) FROM direct d JOIN summed s USING (product_id))
         AS variants_equal
"""


def top_products(
    spark: SparkSession, tables_dir: str, country: str = "United_Kingdom", h: int = 20
) -> DataFrame:
    """The ``h`` products with most distinct buyers in one country."""
    return pop.top_products(_invoices(spark, tables_dir), h, country)


TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id DESC) AS INTEGER) AS rank,
       product_id, popularity
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM invoice_lines
      WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
        AND country = 'United_Kingdom'
      GROUP BY 1)
ORDER BY popularity DESC, product_id DESC LIMIT 20
"""


def popularity_listing(spark: SparkSession, tables_dir: str, country: str = "Germany") -> DataFrame:
    """Every product's popularity in one country, in product order."""
    return pop.popularity_listing(_invoices(spark, tables_dir), country)


POPULARITY_LISTING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS position, product_id, popularity
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM invoice_lines
      WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
        AND country = 'Germany'
      GROUP BY 1)
ORDER BY product_id
"""


def pair_count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, purchases, distinct pairs and products per country value."""
    return pop.pair_count_by_country(_invoices(spark, tables_dir))


PAIR_COUNT_BY_COUNTRY_SQL = """
SELECT country, count(*) AS n_rows,
       count(*) FILTER (WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL)
         AS n_purchases,
       count(DISTINCT CASE WHEN quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
                           THEN (product_id, customer_id) END) AS n_pairs,
       count(DISTINCT CASE WHEN quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
                           THEN product_id END) AS n_products
FROM invoice_lines GROUP BY country
"""


def popularity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per (country, product) in one pass."""
    return pop.popularity_by_country(_invoices(spark, tables_dir))


POPULARITY_BY_COUNTRY_SQL = """
SELECT country, product_id, count(DISTINCT customer_id) AS popularity FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
"""


def top_products_by_country(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """The ``h`` most popular products of every country value."""
    return pop.top_products_by_country(_invoices(spark, tables_dir), h)


TOP_PRODUCTS_BY_COUNTRY_SQL = """
SELECT country, rank, product_id, popularity FROM (
  SELECT country, product_id, popularity,
         CAST(row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id DESC)
              AS INTEGER) AS rank
  FROM (SELECT country, product_id, count(DISTINCT customer_id) AS popularity FROM invoice_lines
        WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 5
"""


def popularity_report(
    spark: SparkSession,
    tables_dir: str,
    h: int = 10,
    country: str = "all",
    output_path: str | None = None,
) -> DataFrame:
    """Whole popularity job: row and pair counts plus the top ``h`` products.

    ``n_rows`` counts every input row before any filter; ``n_pairs`` the
    distinct purchase pairs. Both repeat on each report row.
    """
    if h < 0:
        raise ValueError("h must be >= 0")
    tx = _invoices(spark, tables_dir)
    counts = attach_scalars(pop.row_count(tx), pop.pair_count(tx, country))
    report = attach_scalars(pop.top_products(tx, h, country), counts).select(
        "rank", "product_id", "popularity", "n_rows", "n_pairs"
    )
    return report_table(report, "popularity_report", output_path)


POPULARITY_REPORT_SQL = """
WITH p AS (SELECT product_id, customer_id FROM invoice_lines
           WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL),
pop AS (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id DESC) AS INTEGER) AS rank,
       product_id, popularity,
       (SELECT count(*) FROM invoice_lines) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, customer_id FROM p)) AS n_pairs
FROM pop ORDER BY popularity DESC, product_id DESC LIMIT 10
"""


def popularity_listing_report(
    spark: SparkSession,
    tables_dir: str,
    country: str = "Italy",
    n_buckets: int = 16,
    output_path: str | None = None,
) -> DataFrame:
    """Listing mode: every product of one country with both count variants."""
    tx = _invoices(spark, tables_dir)
    direct = pop.product_popularity(tx, country)
    bucketed = pop.popularity_summed_over_buckets(tx, country, n_buckets)
    listing = with_position(direct.join(bucketed, "product_id"), [F.col("product_id").asc()])
    counts = attach_scalars(pop.row_count(tx), pop.pair_count(tx, country))
    report = attach_scalars(listing, counts).select(
        F.col("position").cast("int"), "product_id", "popularity", "popularity_by_bucket", "n_rows", "n_pairs"
    )
    return report_table(report, "popularity_listing_report", output_path)


POPULARITY_LISTING_REPORT_SQL = """
WITH p AS (SELECT product_id, customer_id FROM invoice_lines
           WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
             AND country = 'Italy'),
pop AS (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS position,
       product_id, popularity, popularity AS popularity_by_bucket,
       (SELECT count(*) FROM invoice_lines) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, customer_id FROM p)) AS n_pairs
FROM pop ORDER BY product_id
"""


def popularity_report_text(
    spark: SparkSession,
    tables_dir: str,
    h: int = 10,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Popularity job from raw invoice lines: parse, quarantine, count, rank.

    ``n_rows`` counts every line (empty ones included) and ``n_bad`` the
    lines that did not parse. Malformed lines are written with their file
    and line number to ``quarantine_path`` when one is given.
    """
    if h < 0:
        raise ValueError("h must be >= 0")
    parsed = parse_invoice_lines(load_table(spark, tables_dir, "invoice_text"))
    quarantine_path = side_table_path(parsed, "invoice-quarantine", quarantine_path)
    if quarantine_path is not None:
        quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)
    tx = well_formed(parsed)
    counts = parsed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.col("reason")).alias("n_bad"),
    )
    counts = attach_scalars(counts, pop.pair_count(tx))
    report = attach_scalars(pop.top_products(tx, h), counts).select(
        "rank", "product_id", "popularity", "n_rows", "n_bad", "n_pairs"
    )
    return report_table(report, "popularity_report_text", output_path)


def approx_product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct buyers per product."""
    return pop.approx_product_popularity(_invoices(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str, h: int = 10) -> DataFrame:
    """Top ``h`` products by sketch-estimated popularity."""
    return pop.approx_top_products(_invoices(spark, tables_dir), h)


def approx_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and sketch-estimated distinct pair count."""
    return pop.approx_pair_count(_invoices(spark, tables_dir))


def _report_text_sql() -> str:
    from orbis.plans.ingest_jobs import READ_TRANSACTIONS_SQL

    return (
        "WITH good AS ("
        + READ_TRANSACTIONS_SQL
        + """),
p AS (SELECT product_id, customer_id FROM good
      WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL),
pop AS (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id DESC) AS INTEGER) AS rank,
       product_id, popularity,
       (SELECT count(*) FROM invoice_text) AS n_rows,
       (SELECT count(*) FROM invoice_text) - (SELECT count(*) FROM good) AS n_bad,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, customer_id FROM p)) AS n_pairs
FROM pop ORDER BY popularity DESC, product_id DESC LIMIT 10
"""
    )


POPULARITY_REPORT_TEXT_SQL = _report_text_sql()


def popularity_by_month(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Distinct buyers per product and invoice month, for trend reports."""
    return pop.popularity_by_month(_invoices(spark, tables_dir), country)


POPULARITY_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, product_id,
       count(DISTINCT customer_id) AS popularity
FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
"""
