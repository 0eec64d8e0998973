"""Writing job results to Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orbis.session import new_run_dir


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None if there is no such path.

    Any other failure to read is raised: taken for an empty table, it would
    make a job forget what it has stored.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def report_table(df: DataFrame, name: str, output_path: str | None = None) -> DataFrame:
    """Store a job's report and return it as read back from storage.

    The report goes to ``output_path`` when given, else to a fresh folder
    under the session's checkpoint root.
    """
    return write_table(df, output_path or new_run_dir(df.sparkSession, f"report-{name}"))


def side_table_path(df: DataFrame, name: str, path: str | None) -> str:
    """Where a job's side output (a quarantine) goes: ``path`` if given, else
    a fresh folder under the checkpoint root."""
    return path or new_run_dir(df.sparkSession, name)
