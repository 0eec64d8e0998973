"""Product popularity: distinct buyers per product.

A *purchase* is an invoice row with a positive quantity and a known
customer. Returns and zero quantities are dropped; they never cancel an
earlier purchase. Popularity counts distinct customers, so repeated rows,
repeated buys and one customer under two countries count once.

Every distinct count below is planned by Spark as a partial aggregation on
``(key, customer_id)`` before the shuffle, so a product or country that holds
a large share of all rows is spread over tasks by customer rather than
gathered into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbis.operators.ordering import top_n, top_n_per_group, with_position

ALL_COUNTRIES = "all"


def _check_country(country: str) -> None:
    if country is None:
        raise ValueError("country must be a string; use 'all' for every country")


def purchases(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Rows that are purchases, optionally of one country (byte for byte).

    ``'all'`` omits the country predicate from the plan altogether.
    """
    _check_country(country)
    cond = (F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col(
        "product_id"
    ).isNotNull()
    if country != ALL_COUNTRIES:
        cond = cond & (F.col("country") == F.lit(country))
    return tx.where(cond)


def filter_purchases(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Purchase rows projected to ``product_id, customer_id``; a multiset."""
    return purchases(tx, country).select("product_id", "customer_id")


def product_customer_pairs(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Distinct ``(product_id, customer_id)`` pairs among purchases."""
    return filter_purchases(tx, country).distinct()


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, every input row, before any filter."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def pair_count(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row: ``n_pairs``, the exact number of distinct pairs.

    It is the sum of the popularities, so a report that also ranks products
    shares one pass over the purchases between both.
    """
    return product_popularity(tx, country).agg(F.coalesce(F.sum("popularity"), F.lit(0)).alias("n_pairs"))


def product_popularity(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """``product_id, popularity``: distinct buyers of every purchased product."""
    return (
        filter_purchases(tx, country)
        .groupBy("product_id")
        .agg(F.count_distinct("customer_id").alias("popularity"))
    )


def customer_bucket(n: int):
    if n < 1:
        raise ValueError("the number of buckets must be >= 1")
    return F.pmod(F.col("customer_id"), F.lit(n)).cast("int")


def popularity_by_bucket(tx: DataFrame, country: str = ALL_COUNTRIES, n: int = 16) -> DataFrame:
    """``bucket, product_id, popularity`` with ``bucket = customer_id mod n``.

    A customer lives in exactly one bucket, so summing a product's bucket
    counts gives its popularity.
    """
    return (
        filter_purchases(tx, country)
        .withColumn("bucket", customer_bucket(n))
        .groupBy("bucket", "product_id")
        .agg(F.count_distinct("customer_id").alias("popularity"))
    )


def popularity_summed_over_buckets(
    tx: DataFrame, country: str = ALL_COUNTRIES, n: int = 16
) -> DataFrame:
    """``product_id, popularity_by_bucket``: the bucket counts added up."""
    return (
        popularity_by_bucket(tx, country, n)
        .groupBy("product_id")
        .agg(F.sum("popularity").cast("long").alias("popularity_by_bucket"))
    )


def rank_order() -> list:
    """Popularity descending, then ``product_id`` descending."""
    return [F.col("popularity").desc(), F.col("product_id").desc()]


def top_products(tx: DataFrame, h: int, country: str = ALL_COUNTRIES) -> DataFrame:
    """``rank, product_id, popularity`` for the ``h`` most popular products.

    Ties go to the larger ``product_id`` (binary string order).
    """
    if h < 0:
        raise ValueError("h must be >= 0")
    return top_n(product_popularity(tx, country), h, rank_order()).select(
        "rank", "product_id", "popularity"
    )


def popularity_listing(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """``position, product_id, popularity`` for every product, in id order."""
    return with_position(product_popularity(tx, country), [F.col("product_id").asc()]).select(
        F.col("position").cast("int"), "product_id", "popularity"
    )


def popularity_by_country(tx: DataFrame) -> DataFrame:
    """``country, product_id, popularity`` for all countries in one pass."""
    return (
        purchases(tx)
        .groupBy("country", "product_id")
        .agg(F.count_distinct("customer_id").alias("popularity"))
    )


def top_products_by_country(tx: DataFrame, h: int = 5) -> DataFrame:
    """The ``h`` most popular products of every country value."""
    if h < 0:
        raise ValueError("h must be >= 0")
    return top_n_per_group(popularity_by_country(tx), ["country"], h, rank_order()).select(
        "country", "rank", "product_id", "popularity"
    )


def pair_count_by_country(tx: DataFrame) -> DataFrame:
    """Per country value: rows, purchases, distinct pairs and products bought."""
    is_purchase = (
        (F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    rows = tx.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_purchase, 1)).alias("n_purchases"),
    )
    pairs = (
        purchases(tx)
        .select("country", "product_id", "customer_id")
        .distinct()
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.count_distinct("product_id").alias("n_products"),
        )
    )
    return rows.join(pairs, "country", "left").select(
        "country",
        "n_rows",
        "n_purchases",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
    )


def approx_product_popularity(tx: DataFrame, log2_registers: int = 12) -> DataFrame:
    """``product_id, popularity_estimate`` from HyperLogLog sketches.

    Each task builds one sketch per product and only sketches are shuffled, so
    memory per product (4 KB at most by default) does not grow with its number
    of buyers. A sketch lists its first few hundred buyers by 26-bit hashes,
    which makes small counts all but exact; beyond them the relative standard
    error is 1.6% by default, so a 10% error bound is six standard errors.
    """
    sketch = F.hll_sketch_agg(F.col("customer_id").cast("long"), F.lit(log2_registers))
    return (
        filter_purchases(tx)
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("popularity_estimate"))
    )


def approx_top_products(tx: DataFrame, h: int = 10, log2_registers: int = 12) -> DataFrame:
    """The ``h`` products with the largest estimated popularity."""
    order = [F.col("popularity_estimate").desc(), F.col("product_id").desc()]
    return top_n(approx_product_popularity(tx, log2_registers), h, order).select(
        "rank", "product_id", "popularity_estimate"
    )


def approx_pair_count(tx: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact ``n_rows`` and a sketch estimate of the distinct pair count."""
    is_purchase = (
        (F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    pair_key = F.when(is_purchase, F.xxhash64("product_id", "customer_id"))
    return tx.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(pair_key, rsd).cast("double").alias("n_pairs_estimate"),
    )


def popularity_by_month(tx: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """``month, product_id, popularity``: distinct buyers per invoice month.

    ``month`` is the first day of the month of ``invoice_ts``; a customer
    buying a product in two months counts in both.
    """
    return (
        purchases(tx, country)
        .select(
            F.trunc(F.col("invoice_ts").cast("date"), "month").alias("month"),
            "product_id",
            "customer_id",
        )
        .groupBy("month", "product_id")
        .agg(F.count_distinct("customer_id").alias("popularity"))
    )
