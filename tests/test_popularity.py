import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from orbis.operators import popularity as pop
from orbis.plans import incremental_jobs, popularity_jobs as pj
from orbis.streaming import popularity_stream as ps

ORACLE_QUERIES = [
    "filter_purchases",
    "product_customer_pairs",
    "product_popularity",
    "popularity_by_bucket",
    "popularity_crosscheck",
    "top_products",
    "popularity_listing",
    "pair_count_by_country",
    "popularity_by_country",
    "top_products_by_country",
    "popularity_report",
    "popularity_listing_report",
    "popularity_report_text",
    "popularity_by_month",
]

TX_SCHEMA = (
    "transaction_id string, product_id string, description string, quantity int, "
    "invoice_ts timestamp_ntz, unit_price double, customer_id bigint, country string"
)


@pytest.mark.parametrize("name", ORACLE_QUERIES)
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, name, scale):
    tables = request.getfixturevalue(scale)
    assert_same(getattr(pj, name)(spark, tables), tables, getattr(pj, name.upper() + "_SQL"))


def _tx(spark, rows):
    full = [(f"t{i}", p, "item", q, None, 1.0, c, country) for i, (p, q, c, country) in enumerate(rows)]
    return spark.createDataFrame(full, TX_SCHEMA)


def test_repeats_returns_and_country_rules(spark):
    tx = _tx(
        spark,
        [
            ("A", 1, 7, "Italy"),
            ("A", 2, 7, "Italy"),
            ("A", 5, 7, "Italy"),  # same customer three times: counts once
            ("B", 3, 8, "Italy"),
            ("B", -3, 8, "Italy"),  # a return does not cancel the purchase
            ("C", -1, 9, "Italy"),  # only returns or zero: absent
            ("C", 0, 9, "Italy"),
            ("D", 1, 10, "italy"),  # other spelling is another country
            ("E", 1, None, "Italy"),  # guest checkout is not a purchase
        ],
    )
    got = {r["product_id"]: r["popularity"] for r in pop.product_popularity(tx, "Italy").collect()}
    assert got == {"A": 1, "B": 1}


def test_listing_uses_binary_string_order(spark):
    tx = _tx(spark, [("9", 1, 1, "X"), ("10", 1, 1, "X"), ("B", 1, 1, "X"), ("a", 1, 1, "X")])
    rows = pop.popularity_listing(tx).collect()
    assert [r["product_id"] for r in rows] == ["10", "9", "B", "a"]
    assert [r["position"] for r in rows] == [1, 2, 3, 4]


def test_top_ties_go_to_larger_id_and_h_above_count(spark):
    tx = _tx(spark, [("22423", 1, 1, "X"), ("POST", 1, 2, "X"), ("10", 1, 3, "X"), ("10", 1, 4, "X")])
    rows = pop.top_products(tx, 2).collect()
    assert [(r["rank"], r["product_id"]) for r in rows] == [(1, "10"), (2, "POST")]
    assert len(pop.top_products(tx, 50).collect()) == 3
    with pytest.raises(ValueError):
        pop.top_products(tx, -1)


def test_bucket_variant_sums_to_direct_count(spark, odd):
    tx = spark.read.parquet(f"{odd}/invoice_lines.parquet")
    direct = pop.product_popularity(tx)
    summed = pop.popularity_summed_over_buckets(tx)
    joined = direct.join(summed, "product_id", "full")
    assert joined.where(~F.col("popularity").eqNullSafe(F.col("popularity_by_bucket"))).count() == 0


def test_approximate_counts_within_bounds(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/invoice_lines.parquet")
    exact = {r["product_id"]: r["popularity"] for r in pop.product_popularity(tx).collect()}
    approx = {r["product_id"]: r["popularity_estimate"] for r in pop.approx_product_popularity(tx).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[p] - exact[p]) <= 0.1 * exact[p] for p in exact)
    n_pairs = pop.product_customer_pairs(tx).count()
    est = pop.approx_pair_count(tx).collect()[0]["n_pairs_estimate"]
    assert abs(est - n_pairs) <= 0.02 * n_pairs
    # Repeated rows change nothing.
    twice = tx.unionByName(tx)
    assert pop.approx_pair_count(twice).collect()[0]["n_pairs_estimate"] == est


def test_small_estimates_are_near_exact_for_every_product(spark):
    tx = spark.range(20_000 * 9).selectExpr(
        "cast(id % 20000 as string) AS product_id", "id AS customer_id", "1 AS quantity"
    )
    off = pop.approx_product_popularity(tx).where("abs(popularity_estimate - 9) > 0.9")
    assert off.count() == 0


# Made-up invoices: repeats, a return, an unknown buyer and one buyer in two countries.
INVOICES = [
    ("a", 1, 2, "Italy"),
    ("a", 1, 5, "Italy"),
    ("a", 1, 1, "France"),
    ("a", 2, 1, "France"),
    ("a", 3, -1, "France"),
    ("b", 1, 1, "Italy"),
    ("b", None, 1, "Italy"),
    ("c", 4, 0, "Italy"),
]


@pytest.fixture()
def invoices(spark, scratch_dir):
    df = spark.createDataFrame(INVOICES, "product_id string, customer_id bigint, quantity int, country string")
    df.repartition(3).write.parquet(f"{scratch_dir}/invoice_lines.parquet")
    return scratch_dir


def test_small_invoice_table(spark, invoices):
    rows = {tuple(r) for r in pj.approx_top_products(spark, invoices).collect()}
    assert rows == {(1, "a", 2.0), (2, "b", 1.0)}
    assert {tuple(r) for r in pj.popularity_report(spark, invoices).collect()} == {(1, "a", 2, 8, 3), (2, "b", 1, 8, 3)}


def test_streams_over_small_invoice_table(spark, invoices):
    by_country = ps.streaming_popularity_by_country(spark, invoices).collect()
    assert {tuple(r) for r in by_country} == {("Italy", "a", 1), ("France", "a", 2), ("Italy", "b", 1)}
    assert [(r["n_rows"], r["n_pairs"]) for r in ps.streaming_pair_count(spark, invoices).collect()] == [(8, 3)]


def test_report_counts_and_ranks(spark, sf0001):
    report = pj.popularity_report(spark, sf0001).collect()
    assert [r["rank"] for r in report] == list(range(1, len(report) + 1))
    assert all(r["popularity"] <= r["n_pairs"] <= r["n_rows"] for r in report)
    with pytest.raises(ValueError):
        pj.popularity_report(spark, sf0001, h=-1)


def test_incremental_store_resumes_and_ignores_reapplied_days(spark, odd, scratch_dir):
    tx = spark.read.parquet(f"{odd}/invoice_lines.parquet")
    from orbis.operators.incremental import PopularityStore

    store = PopularityStore(spark, f"{scratch_dir}/store")
    days = sorted(r["d"] for r in tx.select(F.to_date("loaded_at").alias("d")).distinct().collect())
    half = days[: len(days) // 2]
    # A stop after half of the days, then a restart that catches up.
    store.catch_up(tx.where(F.to_date("loaded_at").isin(half)), days_per_batch=40)
    store.catch_up(tx, days_per_batch=90)
    before = sorted(tuple(r) for r in store.popularity().collect())
    store.catch_up(tx, days_per_batch=90)
    assert sorted(tuple(r) for r in store.popularity().collect()) == before
    from oracle import sql_rows, normalize

    _, expected = sql_rows(odd, incremental_jobs.INCREMENTAL_POPULARITY_SQL)
    assert normalize(before) == normalize(expected)
