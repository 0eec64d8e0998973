"""The purchase behind each return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUYER = ["product_id", "customer_id"]


def match_returns(tx: DataFrame) -> DataFrame:
    """Every return with the latest earlier purchase of the product by the customer.

    ``transaction_id, product_id, customer_id, invoice_ts`` once for each return
    (``quantity`` below 0), and ``purchase_transaction_id, purchase_ts`` of the
    purchase, null if there is none. Among purchases of one time the largest
    ``transaction_id`` counts. Rows without a customer take no part, and repeated
    rows change nothing.

    The search goes by day: within the return's own day first, then back to the
    last day with a purchase. So the rows of one buyer and product are spread
    over as many groups as there are days, and only one row a day is carried on.
    """
    known = tx.where("customer_id is not null and product_id is not null")
    purchase = F.struct("invoice_ts", "transaction_id")
    bought = (
        known.where("quantity > 0")
        .groupBy(*BUYER, "invoice_ts")
        .agg(F.max("transaction_id").alias("transaction_id"))
        .select(*BUYER, "invoice_ts", F.lit(None).cast("string").alias("transaction_id"), purchase.alias("purchase"))
    )
    returned = known.where("quantity < 0").select(*BUYER, "invoice_ts", "transaction_id").distinct()
    events = bought.unionByName(returned.withColumn("is_return", F.lit(True)), allowMissingColumns=True).withColumn(
        "day", F.to_date("invoice_ts")
    )
    # Returns come before purchases of the same time, which are not earlier.
    so_far = Window.partitionBy(*BUYER, "day").orderBy("invoice_ts", F.col("is_return").desc_nulls_last())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("same_day", F.last("purchase", ignorenulls=True).over(so_far)).where("is_return")

    days_before = Window.partitionBy(*BUYER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        events.groupBy(*BUYER, "day")
        .agg(F.max("purchase").alias("purchase"), F.max("is_return").alias("has_return"))
        .withColumn("earlier", F.last("purchase", ignorenulls=True).over(days_before))
        .where("has_return and earlier is not null")
        .select(*BUYER, "day", "earlier")
    )
    match = F.coalesce("same_day", "earlier")
    return found.join(days, [*BUYER, "day"], "left").select(
        "transaction_id",
        *BUYER,
        "invoice_ts",
        match["transaction_id"].alias("purchase_transaction_id"),
        match["invoice_ts"].alias("purchase_ts"),
    )
