import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from oracle import assert_same, spark_rows, sql_rows
from orbis.operators import baskets
from orbis.operators.daily_buyers import add_daily_buyers, buyers_in_ranges
from orbis.operators.returns import match_returns
from orbis.plans import incremental_jobs, sales_jobs


@pytest.mark.parametrize("name", ["basket_rules", "customer_retention", "match_returns", "recommend_products"])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, name, scale):
    tables = request.getfixturevalue(scale)
    assert_same(getattr(sales_jobs, name)(spark, tables), tables, getattr(sales_jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_monthly_sales_match_reference_sql(spark, request, scale):
    """Sums of money depend on the order of rows in their last digits."""
    tables = request.getfixturevalue(scale)
    columns, found = spark_rows(sales_jobs.monthly_sales(spark, tables))
    want_columns, want = sql_rows(tables, sales_jobs.MONTHLY_SALES_SQL)
    assert columns == want_columns
    by_key = {r[:2]: r[2:] for r in want}
    assert len(found) == len(by_key) == len(want)
    for row in found:
        assert row[2:] == pytest.approx(by_key[row[:2]], rel=1e-9, abs=1e-6)


def test_rules_equal_counted_pairs_with_a_very_large_basket(spark):
    rng = random.Random(1)
    made = {f"t{i}": set(rng.choices("abcdefghij", k=rng.randint(1, 6))) for i in range(300)}
    made["all"] = {*"abcdefghij", *map(str, range(10_000))}
    rows = [(t, p) for t, products in made.items() for p in products] + [("t0", p) for p in made["t0"]]
    found = baskets.basket_rules(spark.createDataFrame(rows, "transaction_id string, product_id string"), 20).collect()
    pairs = Counter(p for products in made.values() for p in itertools.permutations(products & set("abcdefghij"), 2))
    assert {(r.product_id, r.other_product_id): r.n_baskets for r in found} == {
        p: n for p, n in pairs.items() if n * 100 >= 20 * len(made)
    }


def test_rules_without_baskets(spark):
    assert baskets.basket_rules(spark.createDataFrame([], "transaction_id string, product_id string")).count() == 0
    with pytest.raises(ValueError):
        baskets.basket_rules(spark.createDataFrame([], "transaction_id string, product_id string"), 0)


def test_returns_equal_brute_force_with_many_ties(spark):
    rng = random.Random(5)
    start = datetime(2026, 3, 1, 22)
    rows = [
        (f"t{rng.randrange(60)}", rng.choice("ab"), rng.choice([1, 2, None]), rng.choice([-1, 0, 1, 2]), start + timedelta(hours=rng.randrange(90)))
        for _ in range(500)
    ]
    rows += rows[:50]
    schema = "transaction_id string, product_id string, customer_id long, quantity int, invoice_ts timestamp_ntz"
    found = [tuple(r) for r in match_returns(spark.createDataFrame(rows, schema)).collect()]
    want = set()
    for t, p, c, q, ts in rows:
        if c and q < 0:
            earlier = [(ts2, t2) for t2, p2, c2, q2, ts2 in rows if (p2, c2) == (p, c) and q2 > 0 and ts2 < ts]
            want.add((t, p, c, ts, *(max(earlier)[::-1] if earlier else (None, None))))
    assert len(found) == len(want) and set(found) == want
    assert match_returns(spark.createDataFrame([], schema)).count() == 0


def test_buyers_in_date_ranges(spark, sf001, scratch_dir):
    found = incremental_jobs.popularity_date_range(spark, sf001).collect()
    exact = """SELECT DATE '{}', DATE '{}', product_id, count(DISTINCT customer_id) FROM invoice_lines
               WHERE quantity > 0 AND customer_id IS NOT NULL AND CAST(invoice_ts AS DATE) BETWEEN '{}' AND '{}' GROUP BY ALL"""
    want = {tuple(r[:3]): r[3] for a, b in incremental_jobs.DATE_RANGES for r in sql_rows(sf001, exact.format(a, b, a, b))[1]}
    assert {tuple(r[:3]) for r in found} == set(want) and len(found) == len(want)
    assert all(abs(r.popularity_estimate - want[tuple(r[:3])]) <= 0.1 * want[tuple(r[:3])] for r in found)

    # The same rows added again, as after a restart, change no estimate.
    invoices = spark.read.parquet(f"{sf001}/invoice_lines.parquet")
    add_daily_buyers(invoices.where("loaded_at < '2026-07-01'"), f"{scratch_dir}/daily")
    daily = add_daily_buyers(invoices, f"{scratch_dir}/daily")
    assert set(buyers_in_ranges(daily, incremental_jobs.DATE_RANGES).collect()) == set(found)
    with pytest.raises(ValueError):
        buyers_in_ranges(daily, [(date(2026, 2, 1), date(2026, 1, 1))])
