"""A stored popularity table kept current by daily batches of invoice rows.

Layout under the store folder, every table written per batch sequence
number so that a replayed batch overwrites only its own output:

* ``pairs``: every distinct purchase pair with the date it was first seen;
* ``popularity``: upserts of ``product_id, popularity, last_date``, read as
  each product's latest row;
* ``applied``: the dates each batch applied, written last as its commit
  record. A restart resumes at the first date not recorded there.

Pending days can be applied several per job: a pair's first date is then
its earliest date within the group, which gives the same store as applying
the days one by one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.operators.popularity import purchases
from orbis.sources.sinks import read_if_present

SEQ = "_seq"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = read_if_present(spark, path)
    return spark.createDataFrame([], f"{schema}, {SEQ} int") if found is None else found


class PopularityStore:
    """Distinct buyers per product, maintained from batches of invoice rows."""

    PAIRS = "product_id string, customer_id bigint, first_date date"
    POPULARITY = "product_id string, popularity bigint, last_date date"
    APPLIED = "batch_date date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        return _read(self.spark, f"{self.root}/{name}", schema)

    def applied_dates(self) -> set:
        rows = self._table("applied", self.APPLIED).select("batch_date").distinct().collect()
        return {r["batch_date"] for r in rows}

    def _next_seq(self) -> int:
        m = self._table("applied", self.APPLIED).agg(F.max(SEQ).alias("m")).collect()[0]["m"]
        return 0 if m is None else int(m) + 1

    def apply(self, rows: DataFrame, dates: list) -> None:
        """Apply the invoice rows of ``dates`` (already filtered to them) as one batch."""
        seq = self._next_seq()
        stored = self._table("pairs", self.PAIRS).where(F.col(SEQ) < seq)
        batch_pairs = (
            purchases(rows)
            .select("product_id", "customer_id", F.to_date("loaded_at").alias("d"))
            .groupBy("product_id", "customer_id")
            .agg(F.min("d").alias("first_date"))
        )
        new = batch_pairs.join(
            stored.select("product_id", "customer_id"), ["product_id", "customer_id"], "left_anti"
        )
        new.write.mode("overwrite").parquet(f"{self.root}/pairs/{SEQ}={seq}")
        new = self.spark.read.parquet(f"{self.root}/pairs/{SEQ}={seq}")
        touched = new.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("n_new"), F.max("first_date").alias("last_date")
        )
        prev = self.popularity(before=seq).join(touched.select("product_id"), "product_id", "left_semi")
        updated = touched.join(prev.select("product_id", "popularity"), "product_id", "left").select(
            "product_id",
            (F.coalesce("popularity", F.lit(0)) + F.col("n_new")).cast("long").alias("popularity"),
            "last_date",
        )
        updated.write.mode("overwrite").parquet(f"{self.root}/popularity/{SEQ}={seq}")
        self.spark.createDataFrame([(d,) for d in dates], self.APPLIED).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/applied/{SEQ}={seq}")

    def popularity(self, before: int | None = None) -> DataFrame:
        """``product_id, popularity, last_date``: each product's latest row."""
        ups = self._table("popularity", self.POPULARITY)
        if before is not None:
            ups = ups.where(F.col(SEQ) < before)
        committed = self._table("applied", self.APPLIED).select(SEQ).distinct()
        ups = ups.join(F.broadcast(committed), SEQ, "left_semi")
        last = ups.groupBy("product_id").agg(F.max(SEQ).alias(SEQ))
        return ups.join(last, ["product_id", SEQ]).select("product_id", "popularity", "last_date")

    def catch_up(self, invoices: DataFrame, days_per_batch: int = 31) -> None:
        """Apply every date of ``loaded_at`` not yet applied, in date order."""
        if days_per_batch < 1:
            raise ValueError("days_per_batch must be >= 1")
        day = F.to_date("loaded_at")
        all_dates = sorted(
            r["d"] for r in invoices.select(day.alias("d")).distinct().collect() if r["d"] is not None
        )
        done = self.applied_dates()
        pending = [d for d in all_dates if d not in done]
        for i in range(0, len(pending), days_per_batch):
            group = pending[i : i + days_per_batch]
            # The plain range reaches the scan, so a batch reads only its own days.
            first, after = group[0], group[-1] + timedelta(days=1)
            arrived = F.col("loaded_at").between(F.lit(first), F.lit(after))
            self.apply(invoices.where(arrived & day.isin(group)), group)
