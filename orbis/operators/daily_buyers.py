"""Distinct buyers per product for any range of dates, from stored daily sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbis.operators.popularity import purchases


def add_daily_buyers(tx: DataFrame, path: str, log2_registers: int = 12) -> DataFrame:
    """Add one sketch of buyers per product and invoice date to the table at ``path``.

    Returns the stored table, ``product_id, day, buyers``. A sketch takes 4 KB
    at most by default, whatever the number of buyers. Rows that come late or
    again may be added at any time: a date may have several sketches, and buyers
    in more than one of them count once.
    """
    buyers = F.hll_sketch_agg(F.col("customer_id").cast("long"), F.lit(log2_registers))
    daily = purchases(tx).groupBy("product_id", F.to_date("invoice_ts").alias("day")).agg(buyers.alias("buyers"))
    daily.write.mode("append").parquet(path)
    return tx.sparkSession.read.parquet(path)


def buyers_in_ranges(daily: DataFrame, ranges: Sequence[tuple[date, date]]) -> DataFrame:
    """``first_date, last_date, product_id, popularity_estimate`` for each range with a purchase.

    Both ends belong to a range; ranges may overlap. The relative standard error
    is 1.6% with sketches of the default size, and counts of a few hundred are all but exact.
    Only dates of some range are read.
    """
    if not ranges:
        raise ValueError("name at least one range of dates")
    if any(first > last for first, last in ranges):
        raise ValueError("a range must not end before it begins")
    asked = F.array(*(F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in dict.fromkeys(ranges)))
    within = F.filter(asked, lambda r: F.col("day").between(r["first_date"], r["last_date"]))
    span = F.col("day").between(F.lit(min(a for a, _ in ranges)), F.lit(max(b for _, b in ranges)))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return (
        daily.where(span)
        .select("product_id", "buyers", F.inline(within))
        .groupBy("first_date", "last_date", "product_id")
        .agg(estimate.cast("double").alias("popularity_estimate"))
    )
