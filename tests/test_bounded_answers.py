"""Reports whose answer is approximate or partly open, checked against exact answers."""

from __future__ import annotations

import pytest

from oracle_compare import duck
from ordertally.operators import catalog
from ordertally.plans import jobs
from ordertally.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_root
    import os
    return os.path.join(data_root(), request.param)


def test_monthly_customers_within_five_percent(spark, folder):
    got = {r["month"]: r["approx_customers"] for r in jobs.approx_monthly_checkout_customers_job(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT CAST(date_trunc('month', create_date) AS DATE), count(DISTINCT customer_number) FROM sold_order "
        "WHERE customer_number IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_branch_month_reach_within_five_percent(spark, folder):
    got = {(r["branch"], r["month"]): (r["approx_customers"], r["approx_items"])
           for r in jobs.approx_branch_month_reach_job(spark, folder).collect()}
    exact = {(b, m): (c, i) for b, m, c, i in duck(folder).execute(
        "SELECT branch, CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer), "
        "count(DISTINCT rtrim(item)) FROM sales_details WHERE order_date IS NOT NULL GROUP BY 1, 2").fetchall()}
    assert set(got) == set(exact)
    for k, (c, i) in exact.items():
        assert abs(got[k][0] - c) <= 0.05 * c and abs(got[k][1] - i) <= 0.05 * i


def test_checkout_quantiles_rank_within_one_percent(spark, folder):
    con = duck(folder)
    groups: dict = {}
    for order_type, t in con.execute(
            "SELECT order_type, total_price + adjust_amount - discount_amount + shipping_surcharge"
            " + delivery_charge + tax - total_coupon_discounted + special_promotion_value AS t FROM sold_order"
    ).fetchall():
        if t is not None:
            groups.setdefault(order_type, []).append(t)
    got = jobs.approx_checkout_total_quantiles_job(spark, folder).collect()
    assert {r["order_type"] for r in got} == set(groups)
    for row in got:
        values = groups[row["order_type"]]
        n = len(values)
        assert row["checkouts"] == n
        for q, col in ((0.5, "p50_total8"), (0.9, "p90_total8")):
            v = row[col]
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n


def test_top_cart_products_are_the_true_top(spark, folder):
    got = jobs.approx_top_cart_products_job(spark, folder).collect()
    exact = duck(folder).execute(
        "SELECT product_number, sum(quantity) q FROM cart_item WHERE (cart_item_status <> 'D' OR cart_item_status "
        "IS NULL) AND product_number IS NOT NULL GROUP BY 1 ORDER BY q DESC").fetchall()
    true = dict(exact)
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert all(true[r["product_number"]] == r["quantity"] for r in got)
    kth = exact[19][1]
    must = {p for p, q in exact if q > kth}
    assert must <= {r["product_number"] for r in got}


def test_capped_extracts_hold_real_rows(spark, folder):
    so = read_table(spark, folder, "sold_order")
    n = so.count()
    ext = jobs.checkout_extract_job(spark, folder)
    assert ext.count() == min(1000, n) and ext.exceptAll(so).isEmpty()
    with_customer = jobs.sold_orders_with_customer_job(spark, folder)
    assert with_customer.count() == min(1000, n) and with_customer.exceptAll(so).isEmpty()
    acct = read_table(spark, folder, "account")
    typed = jobs.typed_customers_job(spark, folder)
    n_typed = acct.filter("customer_type IS NOT NULL").count()
    assert typed.count() == min(100, n_typed) == typed.select("customer_number").distinct().count()
    assert typed.exceptAll(acct.filter("customer_type IS NOT NULL")).isEmpty()


def _brute_force_chains(rows: list[tuple]) -> dict:
    parent = {cid: p for cid, p in rows}
    out = {}
    for cid in parent:
        path = [cid]
        while True:
            nxt = parent[path[-1]]
            if nxt is None or nxt == 0:
                out[cid] = (path[-1], len(path) - 1, tuple(path), "ok")
                break
            if nxt in path:
                out[cid] = (None, len(path) - 1, tuple(path), "cycle")
                break
            if nxt not in parent:
                out[cid] = (None, len(path) - 1, tuple(path), "missing_parent")
                break
            path.append(nxt)
    return out


def test_category_ancestry_matches_brute_force(spark, folder):
    cats = read_table(spark, folder, "category")
    want = _brute_force_chains([(r[0], r[1]) for r in cats.select("category_id", "parent_category_id").collect()])
    got = {r["category_id"]: (r["root_category_id"], r["depth"], tuple(r["path"]), r["status"])
           for r in catalog.category_ancestry(cats).collect()}
    assert got == want


def test_category_ancestry_cycles_and_gaps(spark):
    rows = [(1, 0), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 7), (8, None), (9, 4)]
    cats = spark.createDataFrame(rows, "category_id bigint, parent_category_id bigint")
    got = {r["category_id"]: (r["root_category_id"], r["depth"], tuple(r["path"]), r["status"])
           for r in catalog.category_ancestry(cats).collect()}
    assert got == _brute_force_chains(rows)
    assert got[3] == (1, 2, (3, 2, 1), "ok") and got[7][3] == "cycle" and got[9][3] == "missing_parent"


def test_ship_lead_times_against_exact_values(spark, folder):
    got = jobs.ship_lead_times_job(spark, folder).collect()
    groups: dict = {}
    for branch, month, days in duck(folder).execute(
            "SELECT branch, CAST(date_trunc('month', order_date) AS DATE), ship_date - order_date FROM "
            "(SELECT DISTINCT * FROM sales_details) d WHERE ship_date IS NOT NULL AND order_date IS NOT NULL"
    ).fetchall():
        groups.setdefault((branch, month), []).append(days)
    assert {(r["branch"], r["month"]) for r in got} == set(groups)
    for r in got:
        values = groups[(r["branch"], r["month"])]
        n = len(values)
        assert r["shipped_lines"] == n and abs(r["mean_days"] - sum(values) / n) < 1e-9
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            below = sum(1 for x in values if x < r[col])
            at_or_below = sum(1 for x in values if x <= r[col])
            assert r[col] in values and below - 0.01 * n <= q * n <= at_or_below + 0.01 * n
