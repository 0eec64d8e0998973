"""Products bought together, counted without forming the pairs of a basket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbis.operators.ordering import top_n_per_group

# Baskets compared in one matrix product.
BLOCK = 2048


def basket_rules(purchases: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Ordered pairs of products that share at least ``min_percent`` of all baskets.

    ``purchases`` has ``transaction_id`` and ``product_id``; a basket is the set
    of products of one transaction. A pair is no more frequent than either of
    its products, so products below the threshold are dropped first. At most
    100 / ``min_percent`` times the mean basket size are left, a number that
    doesn't grow with the table. Each task then counts the shared baskets of all
    of them as one matrix, however many products a basket holds.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    items = purchases.select("transaction_id", "product_id").distinct()
    total = items.select("transaction_id").distinct().count()
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.where(F.col("n") * 100 >= F.lit(min_percent) * total).orderBy("product_id").collect()
    products = purchases.sparkSession.createDataFrame(
        [(i, r["product_id"], r["n"]) for i, r in enumerate(frequent)], "place int, product_id string, n bigint"
    )
    baskets = items.join(F.broadcast(products), "product_id").groupBy("transaction_id").agg(F.collect_list("place").alias("places"))
    size = len(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.zeros((size, size), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                places = batch.column(0).slice(at, BLOCK)
                lengths = np.diff(places.offsets.to_numpy())
                held = np.zeros((len(places), size), np.float32)
                held[np.repeat(np.arange(len(places)), lengths), places.flatten().to_numpy()] = 1
                shared += (held.T @ held).astype(np.int64)
        a, b = np.nonzero(shared)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(shared[a, b])], ["a", "b", "n_baskets"]
        )

    pairs = baskets.select("places").mapInArrow(count, "a int, b int, n_baskets bigint").where("a != b")
    pairs = pairs.groupBy("a", "b").agg(F.sum("n_baskets").alias("n_baskets"))
    one, other = (products.toDF(side, name, f"n_{side}") for side, name in (("a", "product_id"), ("b", "other_product_id")))
    n = F.col("n_baskets").cast("double")
    return (
        pairs.where(F.col("n_baskets") * 100 >= F.lit(min_percent) * total)
        .join(F.broadcast(one), "a")
        .join(F.broadcast(other), "b")
        .select(
            "product_id",
            "other_product_id",
            "n_baskets",
            (n / F.lit(total)).alias("support"),
            (n / F.col("n_a")).alias("confidence"),
            (n * F.lit(total) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def recommend_products(purchases: DataFrame, rules: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` products for each customer, from ``rules`` on the products they have.

    ``customer_id, rank, product_id, confidence``. A product suggested by several
    rules has the highest confidence of them; ties go to the product that is last
    in byte order. Products that the customer has are left out, and customers
    without suggestions have no rows.
    """
    owned = purchases.where("customer_id is not null").select("customer_id", "product_id").distinct()
    suggested = (
        owned.join(rules.select("product_id", "other_product_id", "confidence"), "product_id")
        .groupBy("customer_id", F.col("other_product_id").alias("product_id"))
        .agg(F.max("confidence").alias("confidence"))
        .join(owned, ["customer_id", "product_id"], "left_anti")
    )
    best = [F.col("confidence").desc(), F.col("product_id").desc()]
    return top_n_per_group(suggested, ["customer_id"], n, best).select("customer_id", "rank", "product_id", "confidence")
