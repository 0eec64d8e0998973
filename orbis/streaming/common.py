"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.session import new_run_dir
from orbis.sources.sinks import read_if_present

BATCH_COL = "_batch"
# Files a micro-batch takes at most, so that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000


def _stream_path(path: str) -> str:
    # A file stream watches a folder. A table stored as a single file
    # (``name.parquet``) is watched through a glob that matches only that
    # file, so later files dropped beside it are not picked up by mistake.
    path = path.rstrip("/")
    head, _, name = path.rpartition("/")
    if name.endswith(".parquet") and not any(ch in name for ch in "*?[{"):
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or one file)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", int(max_files_per_trigger or FILES_PER_BATCH)
    )
    return reader.parquet(_stream_path(path))


def run_dir(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else new_run_dir(spark, name)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable, mode: str = "append") -> None:
    """Process everything available now, in as many micro-batches as needed."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``root/_batch=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by :func:`write_batch`, optionally only batches before ``before``."""
    df = read_if_present(spark, root)
    if df is None:
        return spark.createDataFrame([], schema + f", {BATCH_COL} int")
    if before is not None:
        df = df.where(F.col(BATCH_COL) < int(before))
    return df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch (merge-on-read upsert table)."""
    last = df.groupBy(*keys).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return df.join(last, keys + [BATCH_COL]).drop(BATCH_COL)


def previous_snapshot(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """The snapshot written by the latest batch before ``batch_id`` (empty if none)."""
    prior = read_batches(spark, root, schema, before=batch_id)
    last = prior.agg(F.max(BATCH_COL).alias("m")).collect()[0]["m"]
    if last is None:
        return spark.createDataFrame([], schema)
    return prior.where(F.col(BATCH_COL) == int(last)).drop(BATCH_COL)
