"""Parsing raw invoice drop files: headerless, eight comma-separated fields.

Every comma splits a field and quotes are ordinary characters, so a
description that starts with ``"`` or contains a comma is read as written
(the latter making a nine-field line, which is malformed). Parsing is done
with column expressions only, so it runs inside generated code and needs
no header or schema inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.sources.tables import load_table

N_FIELDS = 8

# Field formats: an integer, a decimal number, and an invoice time of the
# form yyyy-M-d H:mm with optional :ss.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"

# Quarantine reasons, in the order the tests are applied.
REASONS = ("empty", "field_count", "quantity", "invoice_ts", "unit_price", "customer_id")

TYPED_COLUMNS = [
    "transaction_id",
    "product_id",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]


def _trim_spaces(c: Column) -> Column:
    return F.trim(c)


def _text(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def parse_invoice_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed invoice columns and a ``reason`` (null for a good line).

    ``reason`` is the first failing test among :data:`REASONS`. Each step
    reads columns of the one before, so that a line is split and matched once.
    """
    line = F.col(line_col)
    split = lines.withColumn("_fields", F.split(line, ",", -1))

    def f(i: int) -> Column:
        # get() yields null past the end, so short lines never raise.
        return F.get("_fields", F.lit(i))

    texts = split.select(
        "*",
        _trim_spaces(f(3)).alias("_quantity"),
        F.regexp_extract(f(4), TIMESTAMP_PATTERN, 0).alias("_time"),
        _trim_spaces(f(5)).alias("_price"),
        _trim_spaces(f(6)).alias("_customer"),
    ).withColumn("_parts", F.split("_time", "[-: ]"))
    year, month, day, hour, minute, second = (F.get("_parts", F.lit(i)).cast("int") for i in range(6))
    typed = texts.select(
        "*",
        _text(f(0)).alias("transaction_id"),
        _text(f(1)).alias("product_id"),
        _text(f(2)).alias("description"),
        F.when(F.col("_quantity").rlike(INTEGER_PATTERN), F.col("_quantity").try_cast("int")).alias("quantity"),
        F.when(
            F.col("_time") != "",
            F.try_make_timestamp_ntz(year, month, day, hour, minute, F.coalesce(second, F.lit(0))),
        ).alias("invoice_ts"),
        F.when(F.col("_price").rlike(DECIMAL_PATTERN), F.col("_price").try_cast("double")).alias("unit_price"),
        F.when(F.col("_customer").rlike(INTEGER_PATTERN), F.col("_customer").try_cast("bigint")).alias("customer_id"),
        _text(f(7)).alias("country"),
    )
    reason = (
        F.when(line == "", "empty")
        .when(F.size("_fields") != N_FIELDS, "field_count")
        .when(F.col("quantity").isNull(), "quantity")
        .when(F.col("invoice_ts").isNull(), "invoice_ts")
        .when(F.col("unit_price").isNull(), "unit_price")
        .when((F.col("_customer") != "") & F.col("customer_id").isNull(), "customer_id")
    )
    return typed.select(*lines.columns, *TYPED_COLUMNS, reason.alias("reason"))


def well_formed(parsed: DataFrame) -> DataFrame:
    """Typed invoice rows of the lines that parsed, keyed by file and line."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *TYPED_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """The lines that did not parse, unchanged, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice rows from the ``invoice_text`` table of raw lines."""
    return well_formed(parse_invoice_lines(load_table(spark, tables_dir, "invoice_text")))
