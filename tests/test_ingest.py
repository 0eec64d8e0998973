import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from orbis.plans import ingest_jobs as ij
from orbis.sources.invoice_text import parse_invoice_lines
from orbis.sources.point_text import parse_point_lines, with_dimension_check
from orbis.sources.text_lines import read_text_lines


@pytest.mark.parametrize("name", ["read_transactions", "ingest_invoice_text", "read_points", "ingest_point_text"])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, name, scale):
    tables = request.getfixturevalue(scale)
    assert_same(getattr(ij, name)(spark, tables), tables, getattr(ij, name.upper() + "_SQL"))


def test_invoice_line_forms(spark):
    # Made-up invoice lines covering the dirty forms of the drop files.
    lines = [
        ("f", 0, "1,84029E,WHITE HEART, 24,2026-3-4 8:45,2.55, 17850,United_Kingdom "),
        ("f", 1, '2,22423,"BIRD FEEDER,6,2026-03-04 08:45:10,1.5,,Italy'),
        ("f", 2, "3,22423,A,six,2026-03-04 08:45,1.5,1,Italy"),
        ("f", 3, "4,22423,A,B,1,2026-03-04 08:45,1.5,1,Italy"),
        ("f", 4, ""),
        ("f", 5, "5,22423,A,2,2026-13-04 08:45,1.5,1,Italy"),
        ("f", 6, "6,22423,A,2,2026-03-04 08:45,x,1,Italy"),
        ("f", 7, "7,22423,A,2,2026-03-04 08:45,1.5,1a,Italy"),
        ("f", 8, "8,22423"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in parse_invoice_lines(df).collect()}
    assert rows[0]["reason"] is None and rows[0]["quantity"] == 24
    assert rows[0]["invoice_ts"] == dt.datetime(2026, 3, 4, 8, 45)
    assert rows[0]["customer_id"] == 17850 and rows[0]["country"] == "United_Kingdom "
    assert rows[1]["reason"] is None and rows[1]["description"] == '"BIRD FEEDER'
    assert rows[1]["customer_id"] is None and rows[1]["invoice_ts"].second == 10
    assert [rows[i]["reason"] for i in range(2, 9)] == [
        "quantity",
        "field_count",
        "empty",
        "invoice_ts",
        "unit_price",
        "customer_id",
        "field_count",
    ]


def test_point_line_forms(spark):
    lines = [
        ("a_d3.txt", 0, "1.0, 2.5,-3e+00"),
        ("a_d3.txt", 1, "1.0,nan,2.0"),
        ("a_d3.txt", 2, "1.0,,2.0"),
        ("a_d3.txt", 3, ""),
        ("a_d3.txt", 4, "1.0,2.0"),
        ("a_d3.txt", 5, "1.0,2.0,3.0 "),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in with_dimension_check(parse_point_lines(df)).collect()}
    assert rows[0]["coords"] == [1.0, 2.5, -3.0] and rows[0]["reason"] is None
    assert [rows[i]["reason"] for i in range(1, 6)] == [
        "not_numeric",
        "not_numeric",
        "empty",
        "dimension",
        None,
    ]


def test_ingest_rerun_loads_each_line_once(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/ingest"
    ij.ingest_invoice_text(spark, sf0001, out)
    ij.ingest_invoice_text(spark, sf0001, out)
    loaded = spark.read.parquet(f"{out}/invoices")
    bad = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{sf0001}/invoice_text.parquet").count()
    assert loaded.count() + bad.count() == total
    assert loaded.select("file_name", "line_no").distinct().count() == loaded.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_text_files_give_the_stored_lines(spark, sf0001, scratch_dir):
    stored = spark.read.parquet(f"{sf0001}/point_text.parquet").select("file_name", "line_no", "line")
    want = sorted(stored.collect())
    files = {}
    for r in want:
        files.setdefault(r["file_name"], []).append(r["line"])
    files["blank.txt"] = ["", "x", "", ""]
    want = sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines))
    for name, lines in files.items():
        with open(f"{scratch_dir}/{name}", "w") as f:
            f.writelines(line + "\n" for line in lines)
    # Small splits, so that files are read in several pieces.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = read_text_lines(spark, scratch_dir)
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() > len(files)
        assert sorted(map(tuple, got.collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
