"""Loading invoice drop files from a stream into typed and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbis.sources import invoice_text as it
from orbis.sources.tables import table_path
from orbis.streaming.common import read_batches, run_available, run_dir, write_batch

LOADED_COLUMNS = ["file_name", "line_no", *it.TYPED_COLUMNS]
LINES_PER_TASK = 10_000


def stream_ingest(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Parse each micro-batch of raw lines into ``invoices`` and ``quarantine``.

    Both tables are written under the batch id, so a replayed batch
    replaces its own output and every line is stored exactly once.
    """
    from orbis.streaming.common import file_stream

    stream = file_stream(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One task may read a whole drop file; the lines of a large one are parsed by several.
        tasks = min(spark.sparkContext.defaultParallelism, batch.count() // LINES_PER_TASK)
        lines = batch.repartition(tasks, "line_no") if tasks > 1 else batch
        parsed = it.parse_invoice_lines(lines).persist()
        write_batch(it.well_formed(parsed), f"{out}/invoices", batch_id)
        write_batch(it.quarantine(parsed), f"{out}/quarantine", batch_id)
        parsed.unpersist()

    run_available(stream, f"{out}/checkpoint", handle)
    schema = (
        "file_name string, line_no bigint, transaction_id string, product_id string, "
        "description string, quantity int, invoice_ts timestamp_ntz, unit_price double, "
        "customer_id bigint, country string"
    )
    return read_batches(spark, f"{out}/invoices", schema).select(*LOADED_COLUMNS)


def streaming_ingest_invoice_text(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Invoice drop files loaded from a stream; returns the loaded table."""
    out = run_dir(spark, "stream-ingest", output_dir)
    return stream_ingest(spark, table_path(tables_dir, "invoice_text"), out)


def _sql():
    from orbis.plans.ingest_jobs import READ_TRANSACTIONS_SQL

    return READ_TRANSACTIONS_SQL


STREAMING_INGEST_INVOICE_TEXT_SQL = _sql()
