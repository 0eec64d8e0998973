"""Stored state survives failing reads, and clean input leaves an empty quarantine."""

import pytest
from pyspark.sql import functions as F

from orbis.operators.incremental import PopularityStore
from orbis.operators.ordering import with_position
from orbis.plans import ingest_jobs
from orbis.sources.sinks import read_if_present
from orbis.streaming.common import read_batches

INVOICES = "product_id string, customer_id long, quantity int, country string, loaded_at timestamp_ntz"


def test_a_failing_read_is_no_empty_table(spark, scratch_dir):
    # The damaged file is made up for the test.
    with open(f"{scratch_dir}/part-0.parquet", "w") as file:
        file.write("not a Parquet file")
    with pytest.raises(Exception, match="footer"):
        read_if_present(spark, scratch_dir)
    with pytest.raises(Exception, match="footer"):
        read_batches(spark, scratch_dir, "a int")
    assert read_if_present(spark, f"{scratch_dir}/missing") is None


def test_store_keeps_its_rows_when_a_read_fails(spark, scratch_dir, monkeypatch):
    rows = [("P1", c, 1, "Italy", f"2026-01-0{d} 23:59:00") for c, d in ((1, 1), (2, 2), (1, 3))]
    invoices = spark.createDataFrame(rows, INVOICES.replace("timestamp_ntz", "string")).withColumn(
        "loaded_at", F.col("loaded_at").cast("timestamp_ntz")
    )
    store = PopularityStore(spark, f"{scratch_dir}/store")
    store.catch_up(invoices.where("loaded_at < '2026-01-03'"), days_per_batch=1)

    def fail(spark, path):
        raise OSError("storage is away")

    with monkeypatch.context() as patch:
        patch.setattr("orbis.operators.incremental.read_if_present", fail)
        with pytest.raises(OSError):
            store.catch_up(invoices)
    assert [(r.product_id, r.popularity) for r in store.popularity().collect()] == [("P1", 2)]
    store.catch_up(invoices)
    assert [(r.product_id, r.popularity) for r in store.popularity().collect()] == [("P1", 2)]


def test_clean_files_have_an_empty_quarantine(spark, scratch_dir):
    line = "536365,85123A,CREAM HOLDER,6,2026-03-04 08:45:00,2.55,17850,Italy"
    spark.createDataFrame([("a.csv", 0, line)], "file_name string, line_no long, line string").write.parquet(
        f"{scratch_dir}/invoice_text.parquet"
    )
    bad = ingest_jobs.ingest_invoice_text(spark, scratch_dir, f"{scratch_dir}/out")
    assert bad.count() == 0 and bad.columns == ["file_name", "line_no", "line", "reason"]
    assert spark.read.parquet(f"{scratch_dir}/out/invoices").count() == 1


def test_positions_are_long(spark):
    assert dict(with_position(spark.range(5), [F.col("id").desc()]).dtypes)["position"] == "bigint"
