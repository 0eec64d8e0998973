"""Popularity from stored state: kept current by daily batches, and for any range of dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orbis.operators.daily_buyers import add_daily_buyers, buyers_in_ranges
from orbis.operators.incremental import PopularityStore
from orbis.session import new_run_dir
from orbis.sources.tables import load_table


def incremental_popularity(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    days_per_batch: int = 31,
) -> DataFrame:
    """Apply the ``loaded_at`` days of ``invoice_lines`` to a popularity store.

    With an existing ``store_dir`` only the days not yet applied are
    processed, so a rerun or a restart after a stop resumes where it left
    off and never counts a pair twice.
    """
    store = PopularityStore(spark, store_dir or new_run_dir(spark, "popularity-store"))
    store.catch_up(load_table(spark, tables_dir, "invoice_lines"), days_per_batch)
    return store.popularity()


INCREMENTAL_POPULARITY_SQL = """
WITH p AS (SELECT product_id, customer_id, min(CAST(loaded_at AS DATE)) AS first_date
           FROM invoice_lines
           WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
           GROUP BY 1, 2)
SELECT product_id, count(*) AS popularity, max(first_date) AS last_date FROM p GROUP BY 1
"""


# A year, a part of it across month ends, a week and a day.
DATE_RANGES = [
    (date(2026, 1, 1), date(2026, 12, 31)),
    (date(2026, 3, 20), date(2026, 7, 10)),
    (date(2026, 11, 23), date(2026, 11, 29)),
    (date(2026, 6, 15), date(2026, 6, 15)),
]


def popularity_date_range(
    spark: SparkSession,
    tables_dir: str,
    ranges: Sequence[tuple[date, date]] = DATE_RANGES,
    summary_path: str | None = None,
) -> DataFrame:
    """Estimated buyers per product in each range of invoice dates.

    The invoices are read once, into daily summaries at ``summary_path`` or a
    fresh folder under the checkpoint root. For other ranges, hand the stored
    summaries to :func:`~orbis.operators.daily_buyers.buyers_in_ranges`.
    """
    daily = add_daily_buyers(
        load_table(spark, tables_dir, "invoice_lines"), summary_path or new_run_dir(spark, "daily-buyers")
    )
    return buyers_in_ranges(daily, ranges)
