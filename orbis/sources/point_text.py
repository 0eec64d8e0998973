"""Parsing raw point files: one point per line, comma-separated numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.operators.ordering import with_position
from orbis.sources.tables import load_table

# A decimal number with an optional exponent, e.g. -7.583e+00. Words such as
# nan or inf do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The dimension a point file's writer meant, from a name ending in _dN.txt.
FILE_DIMENSION_PATTERN = r"_d([0-9]+)\.txt$"

REASONS = ("empty", "not_numeric", "dimension")


def tokens(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), lambda t: F.trim(t))


def _all_numbers(toks: Column) -> Column:
    return F.forall(toks, lambda t: t.rlike(NUMBER_PATTERN))


def _as_doubles(toks: Column) -> Column:
    return F.transform(toks, lambda t: t.cast("double"))


def _all_finite(values: Column) -> Column:
    return F.forall(values, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def parse_point_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``coords``, ``dim``, the file's intended ``file_dim`` and a reason.

    ``reason`` is null for a line that holds only finite numbers; otherwise
    ``empty`` or ``not_numeric``. The dimension check is left to callers,
    since some jobs take any dimension.
    """
    line = F.col(line_col)
    toks = tokens(line)
    numeric = _all_numbers(toks)
    coords = F.when(numeric & (line != ""), _as_doubles(toks))
    reason = (
        F.when(line == "", "empty")
        .when(~numeric, "not_numeric")
        .when(~_all_finite(coords), "not_numeric")
    )
    file_dim = F.regexp_extract(F.col("file_name"), FILE_DIMENSION_PATTERN, 1)
    return lines.select(
        "*",
        coords.alias("coords"),
        F.size(coords).cast("int").alias("dim"),
        F.when(file_dim != "", file_dim.cast("int")).alias("file_dim"),
        reason.alias("reason"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``point_id`` 0, 1, ... over all lines in ``(file_name, line_no)`` order.

    Ids come from the stored keys, not from file splits, so they are the
    same however the table is laid out.
    """
    ordered = with_position(lines, [F.col("file_name").asc(), F.col("line_no").asc()], "_pos")
    return ordered.withColumn("point_id", (F.col("_pos") - 1).cast("long")).drop("_pos")


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered points of any dimension from the ``point_text`` table."""
    parsed = parse_point_lines(number_lines(load_table(spark, tables_dir, "point_text")))
    return parsed.where(F.col("reason").isNull()).select(
        "point_id", "file_name", "line_no", "coords", "dim"
    )


def unreadable_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines :func:`read_points` sets aside, with their file and line number."""
    parsed = parse_point_lines(load_table(spark, tables_dir, "point_text"))
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def with_dimension_check(parsed: DataFrame) -> DataFrame:
    """Replace ``reason`` by the full quarantine test: empty, numbers, dimension."""
    wrong_dim = F.col("file_dim").isNull() | (F.col("dim") != F.col("file_dim"))
    return parsed.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason")).when(wrong_dim, "dimension"),
    )
