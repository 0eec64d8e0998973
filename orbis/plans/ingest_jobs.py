"""Loading raw text drops into typed tables with a quarantine beside them.

Outputs are partitioned by source file and written with dynamic partition
overwrite, so a rerun or a restart after a stop replaces exactly the files it
processes: every line ends up once, either in the typed table or in the
quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.session import new_run_dir
from orbis.sources.sinks import side_table_path
from orbis.sources import invoice_text as it
from orbis.sources import point_text as pt
from orbis.sources.tables import load_table


QUARANTINE = "line_no bigint, line string, reason string, file_name string"


def write_by_file(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by ``file_name``, replacing only those files."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(path)
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The lines set aside; none if every line was good and no file was written."""
    return spark.read.schema(QUARANTINE).parquet(path).select("file_name", "line_no", "line", "reason")


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice rows from raw headerless lines, keyed by file and line."""
    return it.read_transactions(spark, tables_dir)


READ_TRANSACTIONS_SQL = """
WITH f AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS p FROM invoice_text),
t AS (
  SELECT *, trim(p[4]) AS q, trim(p[6]) AS u, trim(p[7]) AS c FROM f WHERE len(p) = 8 AND line <> '')
SELECT file_name, line_no,
       nullif(p[1], '') AS transaction_id, nullif(p[2], '') AS product_id,
       nullif(p[3], '') AS description, CAST(q AS INTEGER) AS quantity,
       try_strptime(p[5], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS invoice_ts,
       CAST(u AS DOUBLE) AS unit_price,
       CASE WHEN c = '' THEN NULL ELSE CAST(c AS BIGINT) END AS customer_id,
       nullif(p[8], '') AS country
FROM t
WHERE regexp_full_match(q, '[+-]?[0-9]+') AND try_cast(q AS INTEGER) IS NOT NULL
  AND regexp_full_match(p[5], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
  AND try_strptime(p[5], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) IS NOT NULL
  AND regexp_full_match(u, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  AND (c = '' OR (regexp_full_match(c, '[+-]?[0-9]+') AND try_cast(c AS BIGINT) IS NOT NULL))
"""


def ingest_invoice_text(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load invoice drop files into ``invoices`` and ``quarantine`` tables.

    Returns the quarantine: one row per line not loaded, with the first
    failing test as ``reason``. Loaded plus quarantined lines equal all
    input lines.
    """
    output_dir = output_dir or new_run_dir(spark, "invoice-ingest")
    parsed = it.parse_invoice_lines(load_table(spark, tables_dir, "invoice_text"))
    write_by_file(it.well_formed(parsed), f"{output_dir}/invoices")
    write_by_file(it.quarantine(parsed), f"{output_dir}/quarantine")
    return read_quarantine(spark, f"{output_dir}/quarantine")


INGEST_INVOICE_TEXT_SQL = """
WITH f AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS p FROM invoice_text),
t AS (SELECT *, trim(p[4]) AS q, trim(p[6]) AS u, trim(p[7]) AS c FROM f)
SELECT file_name, line_no, line,
  CASE WHEN line = '' THEN 'empty'
       WHEN len(p) <> 8 THEN 'field_count'
       WHEN NOT regexp_full_match(q, '[+-]?[0-9]+') OR try_cast(q AS INTEGER) IS NULL THEN 'quantity'
       WHEN NOT regexp_full_match(p[5], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
            OR try_strptime(p[5], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) IS NULL THEN 'invoice_ts'
       WHEN NOT regexp_full_match(u, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'unit_price'
       WHEN NOT (c = '' OR (regexp_full_match(c, '[+-]?[0-9]+') AND try_cast(c AS BIGINT) IS NOT NULL))
            THEN 'customer_id'
  END AS reason
FROM t
WHERE reason IS NOT NULL
"""


def read_points(spark: SparkSession, tables_dir: str, unreadable_path: str | None = None) -> DataFrame:
    """Numbered points of any dimension from raw point lines.

    Unreadable lines are written with their file and line number to
    ``unreadable_path``, or to a fresh folder under the checkpoint root.
    """
    unreadable = pt.unreadable_points(spark, tables_dir)
    unreadable_path = side_table_path(unreadable, "unreadable-points", unreadable_path)
    unreadable.write.mode("overwrite").parquet(unreadable_path)
    return pt.read_points(spark, tables_dir)


READ_POINTS_SQL = """
WITH n AS (
  SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) - 1 AS BIGINT) AS point_id,
         file_name, line_no, line,
         list_transform(string_split(line, ','), lambda t: trim(t)) AS toks
  FROM point_text)
SELECT point_id, file_name, line_no,
       list_transform(toks, lambda t: CAST(t AS DOUBLE)) AS coords,
       CAST(len(toks) AS INTEGER) AS dim
FROM n
WHERE line <> ''
  AND list_bool_and(list_transform(toks, lambda t:
        regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')))
  AND list_bool_and(list_transform(toks, lambda t: isfinite(CAST(t AS DOUBLE))))
"""


def ingest_point_text(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load point files into ``points`` and ``quarantine`` tables.

    A file's dimension comes from its name (``..._dN.txt``). Returns the
    quarantine with the first failing test as ``reason``.
    """
    output_dir = output_dir or new_run_dir(spark, "point-ingest")
    parsed = pt.with_dimension_check(pt.parse_point_lines(load_table(spark, tables_dir, "point_text")))
    good = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", "coords")
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    write_by_file(good, f"{output_dir}/points")
    write_by_file(bad, f"{output_dir}/quarantine")
    return read_quarantine(spark, f"{output_dir}/quarantine")


INGEST_POINT_TEXT_SQL = """
WITH n AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(line, ','), lambda t: trim(t)) AS toks,
         regexp_extract(file_name, '_d([0-9]+)[.]txt$', 1) AS fd
  FROM point_text)
SELECT file_name, line_no, line,
  CASE WHEN line = '' THEN 'empty'
       WHEN NOT list_bool_and(list_transform(toks, lambda t:
              regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')))
            THEN 'not_numeric'
       WHEN NOT list_bool_and(list_transform(toks, lambda t: isfinite(CAST(t AS DOUBLE))))
            THEN 'not_numeric'
       WHEN fd = '' OR len(toks) <> CAST(fd AS INTEGER) THEN 'dimension'
  END AS reason
FROM n WHERE reason IS NOT NULL
"""
