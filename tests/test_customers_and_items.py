"""Baskets, forecasts, segments and conversions: hand-built cases, plain versions and promised quality."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F

from frames import D, make
from ordertally.operators import baskets, customers, forecast, lifecycle, visits
from ordertally.sources.tables import read_table

CUTOFF = dt.date(2018, 4, 30)


def test_pairs_of_a_huge_order_are_made_block_by_block(spark):
    orders = {1: [f"i{k:03}" for k in range(60)], 2: ["i001", "i002", "z"], 3: ["only"], 4: ["z", "i002"]}
    items = spark.createDataFrame([(o, i) for o, own in orders.items() for i in own], "order_number long, item string")
    found = sorted(tuple(r) for r in baskets.item_pairs(items, block_items=7).collect())
    assert found == sorted(pair for own in orders.values() for pair in itertools.combinations(sorted(own), 2))


def test_items_ordered_together_counts_orders_once(spark):
    line = lambda order, item, **more: dict(order_number=order, line=1000, item=item, quantity=D(1), **more)
    rows = [line(o, item) for o in (1, 2, 3) for item in ("A", "A  ", "b")] + [line(4, "A"), line(4, "b", cancel_date=dt.date(2018, 1, 1)), line(5, "c"), line(6, "c")]
    found = baskets.items_ordered_together(make(spark, "sales_details", rows)).collect()
    assert [tuple(r) for r in found] == [("A", "b", 3, 4, 3, 0.75, 1.0, 3 * 6 / 12)]


def test_forecast_beats_the_bound_and_ignores_later_weeks(spark, sf001):
    lines = read_table(spark, sf001, "sales_details")
    rows = forecast.item_demand_forecast(lines).collect()
    year = {r.item: float(r.q) / 52 for r in forecast.weekly_demand(lines).where((F.col("week") < F.lit(CUTOFF)) & (F.col("week") >= F.lit(CUTOFF - dt.timedelta(weeks=52))))
            .groupBy("item").agg(F.sum("quantity").alias("q")).collect()}
    error = lambda guess: sum((guess(r) - float(r.actual_quantity)) ** 2 for r in rows)
    assert error(lambda r: r.forecast_quantity) <= 1.05 * error(lambda r: year.get(r.item, 0.0))
    assert len(rows) == 8 * len({r.item for r in rows}) and {r.week for r in rows} == {CUTOFF + dt.timedelta(weeks=w) for w in range(8)}
    past = forecast.item_demand_forecast(lines.where(F.col("order_date") < F.lit(CUTOFF))).collect()
    key = lambda rows: {(r.item, r.week): round(r.forecast_quantity, 9) for r in rows}
    assert key(past) == key(rows) and all(r.actual_quantity == 0 for r in past)


def test_forecast_of_hand_built_lines(spark):
    day = lambda weeks, days=0: CUTOFF + dt.timedelta(weeks=weeks, days=days)
    line = lambda item, date, quantity, n=1: dict(order_number=n, line=1000, item=item, order_date=date, quantity=None if quantity is None else D(quantity))
    rows = [line("A", day(-1), 52), line("A", day(-1), 52), line("A ", day(2, 6), 3), line("A", day(3), 4), line("new", day(1), 9), line("old", day(-90), 5), line("none", None, 5),
            line("blank", day(-2), None)]
    found = forecast.item_demand_forecast(make(spark, "sales_details", rows)).collect()
    assert {r.item for r in found} == {"A", "old", "blank"} and all(r.forecast_quantity is not None for r in found)
    assert {r.week: r.actual_quantity for r in found if r.item == "A" and r.actual_quantity} == {day(2): 3, day(3): 4}


def best_of_random_starts(points: np.ndarray, k: int, starts: int = 20) -> float:
    """The least sum of squares that plain k-means reaches."""
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(100):
            near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(k)])
        best = min(best, ((points - centres[near]) ** 2).sum())
    return best


def test_segments_are_as_tight_as_the_best_start(spark, sf001):
    checkouts = read_table(spark, sf001, "sold_order")
    features = {r[0]: r[4:] for r in customers.customer_features(checkouts).collect()}
    rows = customers.customer_segments(checkouts).collect()
    assert {r.customer_number for r in rows} == set(features) and {r.segment for r in rows} == {1, 2, 3, 4, 5}
    points, segment = np.array([features[r.customer_number] for r in rows]), np.array([r.segment for r in rows])
    spent = [np.mean([float(r.total8) for r in rows if r.segment == s]) for s in range(1, 6)]
    within = sum(((points[segment == s] - points[segment == s].mean(axis=0)) ** 2).sum() for s in range(1, 6))
    assert spent == sorted(spent, reverse=True) and within <= 1.05 * best_of_random_starts(points, 5)


def test_many_customers_are_clustered_by_cells(spark, monkeypatch):
    rng, found, tightest = np.random.default_rng(3), [], customers._tightest
    rows = [dict(sold_order_id=10 * c + n, customer_number=c, create_date=dt.datetime(2018, 1, 1 + c % 9), **{
        term: D(round(rng.lognormal(6, 1), 2) if term == "total_price" else 0) for term in ("total_price", "adjust_amount", "discount_amount", "shipping_surcharge",
                                                                                       "delivery_charge", "tax", "total_coupon_discounted", "special_promotion_value")})
            for c in range(1500) for n in range(1 + c % 2)]
    checkouts = make(spark, "sold_order", rows)
    monkeypatch.setattr(customers, "MOST_POINTS", 1000)
    monkeypatch.setattr(customers, "_tightest", lambda points, *more: found.append(points.count()) or tightest(points, *more))
    segment = {r.customer_number: r.segment for r in customers.customer_segments(checkouts).collect()}
    assert len(found) == 1 and found[0] < 750 and len(segment) == 1500
    features = {r[0]: r[4:] for r in customers.customer_features(checkouts).collect()}
    points, own = np.array([features[c] for c in segment]), np.array([*segment.values()])
    within = sum(((points[own == s] - points[own == s].mean(axis=0)) ** 2).sum() for s in range(1, 6))
    assert within <= 1.05 * best_of_random_starts(points, 5)


def test_few_different_customers_are_segments_of_their_own(spark):
    order = lambda i, customer, price: dict(sold_order_id=i, customer_number=customer, create_date=dt.datetime(2018, 1, 1), **{
        term: D(price if term == "total_price" else 0) for term in ("total_price", "adjust_amount", "discount_amount", "shipping_surcharge", "delivery_charge", "tax",
                                                                    "total_coupon_discounted", "special_promotion_value")})
    rows = [order(1, 10, 5), order(2, 11, 5), order(3, 12, 900), order(4, None, 1)]
    assert {r.customer_number: r.segment for r in customers.customer_segments(make(spark, "sold_order", rows)).collect()} == {10: 2, 11: 2, 12: 1}
    assert customers.customer_segments(make(spark, "sold_order", [])).count() == 0


def test_lifecycle_stages(spark):
    day = lambda n: dt.date(2018, 1, n)
    orders = make(spark, "web_order", [dict(order_id=i, order_number=n, user_id=1, create_date=dt.datetime(2018, 1, 1, 23)) for i, n in enumerate([None, 101, 102, 103, 104, 105, 106, 107])])
    details = make(spark, "order_details", [dict(document_number=101, line_number=n, item="W", submitted_at=dt.datetime(2018, 1, 2 + n)) for n in (1, 2)])
    line = lambda order, n, **dates: dict(order_number=order, line=n, item="W", order_date=day(3), **dates)
    lines = [line(102, 1, cancel_date=day(4)), line(103, 1), line(103, 1), line(104, 1, ship_date=day(5)), line(104, 2), line(105, 1, ship_date=day(5)), line(105, 2, ship_date=day(7)),
             line(106, 1, ship_date=day(5), invoice_date=day(9)), line(106, 2, cancel_date=day(4), invoice_date=day(20)), line(107, 1, invoice_date=day(1))]
    found = {r.order_id: (r.stage, r.lines, r.cancelled_lines, r.days_to_invoice) for r in lifecycle.order_lifecycle(orders, details, make(spark, "sales_details", lines)).collect()}
    assert found == {0: ("entered", 0, 0, None), 1: ("submitted", 0, 0, None), 2: ("cancelled", 1, 1, None), 3: ("booked", 1, 0, None), 4: ("part_shipped", 2, 0, None),
                     5: ("shipped", 2, 0, None), 6: ("invoiced", 2, 1, 8), 7: ("invoiced", 1, 0, 0)}


def test_lifecycle_joins_orders_once(spark):
    """Each join or grouping more would hold another copy of a task's rows."""
    plan = lifecycle.order_lifecycle(*[make(spark, name, []) for name in ("web_order", "order_details", "sales_details")])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("Aggregate ") == 2


def test_visits_and_their_steps(spark):
    # Visits are made up for the test.
    at = lambda hour, minute=0: dt.datetime(2024, 1, 7) + dt.timedelta(hours=hour, minutes=minute)
    visit = [(1, at(20), "view", None), (1, at(20), "click", None), (1, at(21), "view", None), (1, at(33), "click", None), (1, at(34), "purchase", 5.0), (1, at(35), "signup", None),
             (1, at(36), "purchase", 2.5), (1, at(36), "purchase", 2.5), (1, at(48, 1), "click", None), (2, at(1), "view", 1.0), (2, at(1), "click", None), (None, at(1), "view", None), (3, None, "view", None)]
    events = spark.createDataFrame(visit, "user_id long, ts timestamp_ntz, event_type string, value double")
    found = visits.visitor_session_funnel(events)
    assert sorted(tuple(r) for r in found.select("user_id", "session_start", "session_end", "events", "step", "purchase_value").collect()) == [
        (1, at(20), at(36), 7, 4, 7.5), (1, at(48, 1), at(48, 1), 1, 0, 0.0), (2, at(1), at(1), 2, 1, 0.0)]
    assert found.columns == ["user_id", "session_start", "session_end", "events", "step", "purchase_value"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 3  # those that find the sessions
