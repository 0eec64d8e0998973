"""Sales reports over the invoice feed: baskets, recommendations, months, returns and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.operators import baskets, returns
from orbis.sources.tables import load_table


def basket_rules(spark: SparkSession, tables_dir: str, min_percent: float = 1.0) -> DataFrame:
    """Products bought together in at least one of a hundred transactions."""
    bought = load_table(spark, tables_dir, "invoice_lines").where("quantity > 0")
    return baskets.basket_rules(bought, min_percent)


BASKET_RULES_SQL = """
WITH items AS (SELECT DISTINCT transaction_id, product_id FROM invoice_lines WHERE quantity > 0),
total AS (SELECT count(DISTINCT transaction_id) AS n FROM items),
counts AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_baskets
          FROM items a JOIN items b USING (transaction_id) WHERE a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, p.other_product_id, p.n_baskets, p.n_baskets / total.n AS support,
       p.n_baskets / a.n AS confidence, (p.n_baskets / a.n) / (b.n / total.n) AS lift
FROM pairs p, total JOIN counts a ON a.product_id = p.product_id JOIN counts b ON b.product_id = p.other_product_id
WHERE 100 * p.n_baskets >= total.n
"""


def recommend_products(spark: SparkSession, tables_dir: str, min_percent: float = 1.0, n: int = 5) -> DataFrame:
    """Up to five products for every customer, of those bought together with what they have."""
    bought = load_table(spark, tables_dir, "invoice_lines").where("quantity > 0")
    return baskets.recommend_products(bought, baskets.basket_rules(bought, min_percent), n)


RECOMMEND_PRODUCTS_SQL = f"""
WITH rules AS ({BASKET_RULES_SQL}),
owned AS (SELECT DISTINCT customer_id, product_id FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL),
suggested AS (SELECT customer_id, r.other_product_id AS product_id, max(confidence) AS confidence
              FROM owned JOIN rules r USING (product_id) GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, product_id DESC) AS INT) AS rank,
       product_id, confidence
FROM suggested ANTI JOIN owned USING (customer_id, product_id) QUALIFY rank <= 5
"""


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every return with the purchase it most likely takes back."""
    return returns.match_returns(load_table(spark, tables_dir, "invoice_lines"))


MATCH_RETURNS_SQL = """
WITH known AS (SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL),
returned AS (SELECT DISTINCT transaction_id, product_id, customer_id, invoice_ts FROM known WHERE quantity < 0),
pairs AS (SELECT r.*, max((p.invoice_ts, p.transaction_id)) AS purchase
          FROM returned r LEFT JOIN known p ON p.quantity > 0 AND p.product_id = r.product_id
               AND p.customer_id = r.customer_id AND p.invoice_ts < r.invoice_ts
          GROUP BY r.transaction_id, r.product_id, r.customer_id, r.invoice_ts)
SELECT transaction_id, product_id, customer_id, invoice_ts, purchase[2] AS purchase_transaction_id, purchase[1] AS purchase_ts
FROM pairs
"""


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value sold and returned and number of transactions, per month and country and per month.

    The feed sends some rows again later. Of rows that agree in all but
    ``loaded_at``, those of the earliest load count.
    """
    rows = load_table(spark, tables_dir, "invoice_lines").where("quantity != 0")
    content = [c for c in rows.columns if c != "loaded_at"]
    loads = rows.groupBy(*content, "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    first = loads.groupBy(*content).agg(F.min(F.struct("loaded_at", "copies")).alias("first"))
    value = F.col("quantity") * F.col("unit_price") * F.col("first.copies")
    counted = first.select(
        F.trunc("invoice_ts", "month").alias("month"),
        F.explode(F.array("country", F.lit(None))).alias("country"),
        F.when(F.col("quantity") > 0, value).otherwise(0.0).alias("sold"),
        F.when(F.col("quantity") < 0, -value).otherwise(0.0).alias("returned"),
        F.when(F.col("quantity") > 0, F.col("transaction_id")).alias("transaction_id"),
    )
    return counted.groupBy("month", "country").agg(
        F.sum("sold").alias("sold_value"),
        F.sum("returned").alias("returned_value"),
        F.count_distinct("transaction_id").alias("n_transactions"),
    )


MONTHLY_SALES_SQL = """
WITH numbered AS (SELECT *, min(loaded_at) OVER (PARTITION BY transaction_id, product_id, description, quantity,
                             invoice_ts, unit_price, customer_id, country) AS first_load FROM invoice_lines),
counted AS (SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, * FROM numbered
            WHERE loaded_at = first_load AND quantity <> 0)
SELECT month, country,
       coalesce(sum(quantity * unit_price) FILTER (quantity > 0), 0.0) AS sold_value,
       coalesce(sum(-quantity * unit_price) FILTER (quantity < 0), 0.0) AS returned_value,
       count(DISTINCT transaction_id) FILTER (quantity > 0) AS n_transactions
FROM counted GROUP BY GROUPING SETS ((month, country), (month))
"""


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each month from then on."""
    bought = load_table(spark, tables_dir, "invoice_lines").where("quantity > 0 and customer_id is not null")
    active = bought.select("customer_id", F.trunc("invoice_ts", "month").alias("month")).distinct()
    joined = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    counts = active.join(joined, "customer_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_active"))
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = active.agg(F.max("month").alias("last"))
    # One row per month of first purchase, each with the same last month.
    months = sizes.crossJoin(F.broadcast(last)).select(
        "cohort", "cohort_size", F.explode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("month")
    )
    n_active = F.coalesce("n_active", F.lit(0))
    return months.join(counts, ["cohort", "month"], "left").select(
        "cohort", "month", "cohort_size", n_active.alias("n_active"), (n_active / F.col("cohort_size")).alias("retention")
    )


CUSTOMER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
                FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL),
joined AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM joined GROUP BY cohort),
months AS (SELECT cohort, cohort_size, CAST(unnest(generate_series(CAST(cohort AS TIMESTAMP),
                  (SELECT CAST(max(month) AS TIMESTAMP) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes),
counts AS (SELECT cohort, month, count(*) AS n FROM active JOIN joined USING (customer_id) GROUP BY ALL)
SELECT cohort, month, cohort_size, coalesce(n, 0) AS n_active, coalesce(n, 0) / cohort_size AS retention
FROM months LEFT JOIN counts USING (cohort, month)
"""
