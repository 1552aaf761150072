"""The sales mart's checks and reloads, and duplicates found among made-up customers."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from frames import D, make
from ordertally.operators import duplicates, mart
from ordertally.sources.tables import read_table

DAY = dt.date(2018, 3, 5)


def _line(number, **more):
    return dict(dict(order_number=number, line=1, branch=5000, order_date=DAY, sales=D(10), cost=D(4), quantity=D(2), item="W1", customer=7), **more)


def test_mart_of_hand_built_lines(spark, scratch):
    lines = make(spark, "sales_details", [_line(1), _line(1), _line(2, item="W1  "), _line(3, cancel_date=dt.date(2018, 3, 11)), _line(4, order_date=None),
                                          _line(5, cancel_date=dt.date(2018, 3, 1)), _line(6, cancel_date=DAY), _line(7, item="w1", customer=8)])
    accounts = make(spark, "account", [dict(customer_number=7, customer_name="A", customer_type=" PRO", designer_name="Made Up")])
    products = make(spark, "product", [dict(product_number=n, product_code=code, product_type=kind) for n, code, kind in ((5, "W1", "K"), (4, "W1 ", None), (3, None, "B"))])
    facts = mart.load_sales_mart(lines, accounts, products, scratch)
    found = {(r.day.day, r.customer, r.item): (r.ledger_rows, r.net_sales, r.net_quantity, r.customer_type, r.product_number, r.product_type, r.fiscal_week_start.day,
                                               r.business_day_of_month) for r in facts.collect()}
    assert found == {(5, 7, "W1"): (3, 30, 6, " PRO", 4, None, 5, 3), (11, 7, "W1"): (1, -10, -2, " PRO", 4, None, 5, 7), (5, 8, "w1"): (1, 10, 2, None, None, None, 5, 3)}
    rejected = mart.read_sales_mart(spark, scratch, "lines").where("load_status = 'rejected'")
    assert {(r.order_number, r.failed_rule) for r in rejected.collect()} == {(4, "missing_order_date"), (5, "cancel_before_order")}
    assert mart.read_sales_mart(spark, scratch, "calendar").count() == 7


def test_loading_the_same_lines_again_changes_nothing(spark, odd_dir, scratch):
    lines, accounts, products = [read_table(spark, odd_dir, name) for name in ("sales_details", "account", "product")]
    first = mart.load_sales_mart(lines, accounts, products, scratch)
    mart.load_sales_mart(lines.union(lines), accounts, products, scratch)
    last = mart.read_sales_mart(spark, scratch).select(first.columns)
    assert len(os.listdir(scratch)) == 3 and first.exceptAll(last).isEmpty() and last.exceptAll(first).isEmpty()


def test_a_load_that_does_not_add_up_is_not_published(spark, scratch, monkeypatch):
    empty = [make(spark, name, []) for name in ("account", "product")]
    assert mart.load_sales_mart(make(spark, "sales_details", []), *empty, scratch).count() == 0
    whole = mart.sales_facts
    monkeypatch.setattr(mart, "sales_facts", lambda *tables: whole(*tables).where("item <> 'W2'"))
    with pytest.raises(ValueError, match="add up"):
        mart.load_sales_mart(make(spark, "sales_details", [_line(1), _line(2, item="W2")]), *empty, scratch)
    assert mart.read_sales_mart(spark, scratch).count() == 0


def test_duplicates_among_made_up_customers(spark):
    """Names, addresses and numbers are made up for the test."""
    accounts = make(spark, "account", [dict(customer_number=n, customer_name=name, designer_name=designer) for n, name, designer in (
        (1, "Oakmade Kitchens Inc.", "Ada Plume"), (2, "OAKMADE KITCHNS", "ada plume"), (3, "Oakmade Kitchens", "Bo Reed"), (4, "Elmworks", None), (5, "Elmworks, LLC", None),
        (6, "Elmworks", None), (7, "Big Dealer", None), (8, None, "Ada Plume"))])
    users = make(spark, "web_user", [dict(user_id=i, customer_number=c, user_name=mail, first_name=first, last_name=last, phone_number=phone) for i, c, mail, first, last, phone in (
        (10, 4, "kim@mail.example", "Kim", "Stone", None), (11, 5, "KIM+web@mail.example ", "K", "Stone", None), (12, 7, "lee@mail.example", "Leonor", "Marsh", "(401) 4011205167"),
        (13, 6, "leonor@shop.invalid", "Leonora", "Marsh", "+1 401-120-5167 ext 12"), (14, None, "lm@shop.invalid", "Leonor", "Marsh", "4011205167"),
        (15, None, "other@shop.invalid", "Paul", "Quill", "4011205167"), (16, None, None, None, None, None))])
    rows = duplicates.duplicate_accounts(accounts, users).collect()
    assert {r.id: r.customer_number for r in rows if r.source == "account"} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}
    assert {r.id: (r.customer_number, r.person_id, r.is_duplicate) for r in rows if r.source == "user"} == {
        10: (4, 10, False), 11: (4, 10, True), 12: (7, 12, False), 13: (6, 12, True), 14: (6, 12, True), 15: (None, 15, False), 16: (None, 16, False)}


def test_linked_equals_a_plain_search(spark):
    """Chains, one key that a third of all ids share, and random keys."""
    draw = random.Random(3)
    keys = [(i, f"chain {k}") for i in range(40) for k in (i, i + 1)] + [(i, "hub") for i in range(1000, 1300)] + [(draw.randrange(2000, 2400), f"r{draw.randrange(300)}") for _ in range(450)]
    group = {i: i for i, _ in keys}
    by_key = {k: [i for i, _ in own] for k, own in itertools.groupby(sorted(keys, key=lambda r: r[1]), key=lambda r: r[1])}
    while True:
        before = dict(group)
        for ids in by_key.values():
            least = min(group[i] for i in ids)
            group.update({i: least for i in ids})
        if before == group:
            break
    found = dict(map(tuple, duplicates.linked(spark.createDataFrame(keys, "id long, key string")).collect()))
    assert found == {i: g for i, g in group.items() if any(len(set(ids)) > 1 and i in ids for ids in by_key.values())}
