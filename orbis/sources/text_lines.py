"""Reading text files as numbered lines, the form the line parsers take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbis.session import new_run_dir
from orbis.sources.sinks import write_table


def read_text_lines(spark: SparkSession, path: str | list[str], staging_path: str | None = None) -> DataFrame:
    """``file_name, line_no, line`` for each line of the text files at ``path``.

    ``line_no`` starts at 0 in each file and counts empty lines. Large files
    are read in splits: the lines are staged once, to ``staging_path`` or a
    fresh folder under the checkpoint root, with their place in the split, and
    one line count per split then gives their place in the file. No line moves
    to a task that gathers a whole file.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    staged = write_table(lines, staging_path or new_run_dir(spark, "text-lines"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        staged.groupBy("path", "split_start")
        .agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n_lines"))
        .withColumn("lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
    )
    line_no = F.col("row_id") - F.col("first_id") + F.col("lines_before")
    return staged.join(splits, ["path", "split_start"]).select("file_name", line_no.alias("line_no"), "line")
