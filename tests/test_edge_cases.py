"""Hand-written edge cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from frames import D, make
from ordertally.functions.calendar import business_day_of_month, business_day_of_month_py
from ordertally.functions.codes import branch_code, cabinet_code
from ordertally.operators import accounts, catalog, checkouts, crm, ledger, reconcile, web_orders

DAY = dt.date(2018, 3, 1)


def _line(**kw):
    base = dict(order_number=1, line=1000, branch=5000, order_date=DAY, is_open=0, item="W30", quantity=D(2),
                sales=D(100), cost=D(60), comm_cost=D(5), original_cost=D(55), unit_volume=D(3), customer=7)
    base.update(kw)
    return base


def test_ledger_keeps_reverses_and_drops(spark):
    rows = [
        _line(order_number=1),                                               # never cancelled
        _line(order_number=2, cancel_date=dt.date(2018, 3, 9)),             # cancelled later
        _line(order_number=3, cancel_date=DAY),                             # cancelled the same day
        _line(order_number=4, order_date=None, cancel_date=DAY),            # cancelled, no order date
        _line(order_number=5), _line(order_number=5),                       # exact repeat
    ]
    out = ledger.booked_orders_ledger(make(spark, "sales_details", rows))
    by_order = {}
    for r in out.collect():
        by_order.setdefault(r["order_number"], []).append(r)
    assert sorted(by_order) == [1, 2, 5]
    assert len(by_order[1]) == 1 and len(by_order[5]) == 1
    kept, rev = sorted(by_order[2], key=lambda r: r["sales"], reverse=True)
    assert rev["order_date"] == dt.date(2018, 3, 9) and kept["order_date"] == DAY
    for m in ledger.REVERSED_MEASURES:
        assert kept[m] + rev[m] == 0
    assert rev["unit_volume"] == kept["unit_volume"] == D(3)
    assert out.columns == ledger.LEDGER_COLUMNS


def test_ledger_collapses_lines_differing_only_in_cancel_date(spark):
    rows = [_line(order_number=9), _line(order_number=9, cancel_date=dt.date(2018, 3, 5))]
    out = ledger.booked_orders_ledger(make(spark, "sales_details", rows))
    assert out.count() == 2  # the shared kept row once, plus the reversal


def test_daily_total_sums_terms_before_combining(spark):
    zero = {k: D(0) for k in ["adjust_amount", "discount_amount", "shipping_surcharge", "delivery_charge", "tax",
                              "special_promotion_value"]}
    ts = dt.datetime(2018, 3, 15, 9)
    so = make(spark, "sold_order", [
        dict(sold_order_id=1, create_date=ts, total_price=D(100), total_coupon_discounted=None, **zero),
        dict(sold_order_id=2, create_date=ts, total_price=D(50), total_coupon_discounted=D(5), **zero),
    ])
    daily = checkouts.daily_web_order_total(so, dt.datetime(2018, 3, 15, 12)).collect()
    assert [(r["date"], r["web_order_daily_total"]) for r in daily] == [(dt.date(2018, 3, 15), D(145))]
    totals = {r["sold_order_id"]: r["total8"] for r in checkouts.checkout_totals(so).collect()}
    assert totals == {1: None, 2: D(45)}


def test_daily_total_cut_is_24_hours_with_no_upper_bound(spark):
    so = make(spark, "sold_order", [
        dict(sold_order_id=1, create_date=dt.datetime(2018, 3, 14, 11, 59), total_price=D(1)),
        dict(sold_order_id=2, create_date=dt.datetime(2018, 3, 14, 12, 0), total_price=D(1)),
        dict(sold_order_id=3, create_date=dt.datetime(2018, 4, 1), total_price=D(1)),
    ])
    dates = [r["date"] for r in checkouts.daily_web_order_total(so, "2018-03-15 12:00:00").collect()]
    assert dates == [dt.date(2018, 4, 1), dt.date(2018, 3, 14)]


def test_cabinet_code_examples(spark):
    df = spark.createDataFrame([('A-B-12"',), ("W30",), ("A- X ",), (None,), ("ÉX-ü",)], "code string")
    got = [r[0] for r in df.select(cabinet_code(F.col("code"))).collect()]
    assert got == ["B-12&#34;", "W30", "X", None, "ü"]


def test_branch_code_examples(spark):
    df = spark.createDataFrame([(5,), (52,), (5200,), (None,)], "b int")
    assert [r[0] for r in df.select(branch_code(F.col("b"))).collect()] == ["00005", "00052", "0005200", None]


def test_business_day_of_month_matches_counting(spark):
    start = dt.date(2016, 1, 1)
    days = [start + dt.timedelta(days=k) for k in range(0, 3 * 366)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["b"] for r in df.select("d", business_day_of_month(F.col("d")).alias("b")).collect()}
    assert all(got[d] == business_day_of_month_py(d) for d in days)
    assert business_day_of_month_py(dt.date(2018, 3, 15)) == 11
    assert business_day_of_month_py(dt.date(2017, 7, 1)) == 0  # a Saturday before the first weekday


def _opp(i, **kw):
    # Names, ids and dates are made up for the test.
    base = dict(opportunity_id=f"O{i}", contact_id=i, created_date=dt.date(2018, 3, 5),
                assigned_date=dt.date(2018, 3, 6), status="Open", designer_owner="Dee Signer",
                creator_name="Dee Signer", assigned_flag=1, snapshot_ts=dt.datetime(2018, 3, 10))
    base.update(kw)
    return base


def test_assigned_counts_both_halves_and_three_valued_filters(spark):
    opps = make(spark, "opportunities", [
        _opp(1),                                      # counts in both halves
        _opp(2, status=None, creator_name="Other"),   # NULL status kept
        _opp(3, designer_owner=None),                 # NULL owner dropped
        _opp(4, status="Duplicate"),                  # excluded status
        _opp(5, assigned_date=dt.date(2018, 3, 15)),  # report date itself is outside
    ])
    current = crm.opportunity_current_state(opps)
    value = crm.mtd_assigned_opportunities(current, "2018-03-15 12:00:00").first()["value"]
    assert value == 2 + 1 + 1  # O1 twice, O2 by assigned date, O5 by created date


def test_current_state_takes_latest_snapshot(spark):
    opps = make(spark, "opportunities", [
        _opp(1, status="Open", snapshot_ts=dt.datetime(2018, 1, 1)),
        _opp(1, status="Won", snapshot_ts=dt.datetime(2018, 2, 1)),
        _opp(1, status="Won", snapshot_ts=dt.datetime(2018, 2, 1)),
    ])
    rows = crm.opportunity_current_state(opps).collect()
    assert len(rows) == 1 and rows[0]["status"] == "Won"


def test_status_history_runs(spark):
    ts = [dt.datetime(2018, 1, d) for d in (1, 2, 3, 4, 5)]
    opps = make(spark, "opportunities", [
        _opp(1, status="Open", snapshot_ts=ts[0]), _opp(1, status="Open", snapshot_ts=ts[1]),
        _opp(1, status=None, snapshot_ts=ts[2]), _opp(1, status=None, snapshot_ts=ts[3]),
        _opp(1, status="Won", snapshot_ts=ts[4]), _opp(1, status="Won", snapshot_ts=ts[4]),
    ])
    got = sorted(((r["status"], r["valid_from"], r["valid_to"])
                  for r in crm.opportunity_status_history(opps).collect()), key=lambda x: x[1])
    assert got == [("Open", ts[0], ts[2]), (None, ts[2], ts[4]), ("Won", ts[4], None)]


def test_non_phone_orders_exact_text_and_closed_range(spark):
    so = make(spark, "sold_order", [
        dict(sold_order_id=1, payment_option=None, create_date=dt.datetime(2018, 1, 5)),
        dict(sold_order_id=2, payment_option="Check", create_date=dt.datetime(2018, 1, 31, 10)),
        dict(sold_order_id=3, payment_option="by phone", create_date=dt.datetime(2018, 1, 31)),
        dict(sold_order_id=4, payment_option="By Phone", create_date=dt.datetime(2018, 1, 5)),
        dict(sold_order_id=5, payment_option="Check", create_date=dt.datetime(2017, 12, 31)),
    ])
    ids = sorted(r[0] for r in checkouts.non_phone_orders(so, "2017-12-31 00:00:00", "2018-01-31 00:00:00")
                 .select("sold_order_id").collect())
    assert ids == [3, 5]


def test_quick_quote_drops_category_without_parent_row(spark):
    product = make(spark, "product", [
        dict(product_number=1, product_code="K-W30", product_type="K", list_price=D(1), category_ids=[10, 11, 10]),
        dict(product_number=2, product_code="K-W30AR", product_type="K", list_price=D(1), category_ids=[10]),
        dict(product_number=3, product_code="K-W33", product_type="K ", list_price=D(1), category_ids=[10]),
    ])
    category = make(spark, "category", [
        dict(category_id=10, parent_category_id=20, category_code="C10", category_type_code="QC"),
        dict(category_id=11, parent_category_id=99, category_code="C11", category_type_code="QC"),
        dict(category_id=20, parent_category_id=0, category_code="P20", category_type_code="QP"),
    ])
    rows = [tuple(r) for r in catalog.quick_quote_skus(product, category).collect()]
    assert rows == [("W30", 10, "C10", 20, "P20", 0)]


def test_style_trace_lets_deleted_orders_through_on_checkout_style(spark):
    wo = make(spark, "web_order", [dict(order_id=1, order_status="D", user_id=1, create_date=dt.datetime(2018, 1, 1)),
                                   dict(order_id=2, order_status="D", user_id=1, create_date=dt.datetime(2018, 1, 1))])
    ext = make(spark, "order_extension", [
        dict(cabinet_order_id=1, sold_order_id=11, style_id="STYLE170", guid="g1", create_date=dt.datetime(2018, 1, 1)),
        dict(cabinet_order_id=2, sold_order_id=12, style_id="STYLE180", guid="g2", create_date=dt.datetime(2018, 1, 1)),
    ])
    so = make(spark, "sold_order", [dict(sold_order_id=11, style_id="180", create_date=dt.datetime(2018, 1, 1)),
                                    dict(sold_order_id=12, style_id="170", create_date=dt.datetime(2018, 1, 1))])
    acct = make(spark, "account", [])
    got = [r["wid_number"] for r in web_orders.style_order_trace(wo, ext, so, acct, list(range(179, 199))).collect()]
    assert got == [1]


def test_submitted_total_is_exact_decimal(spark):
    wo = make(spark, "web_order", [dict(order_id=1, order_number=100, user_id=1, create_date=dt.datetime(2018, 1, 1),
                                        date_entered=dt.datetime(2018, 1, 1))])
    od = make(spark, "order_details", [dict(document_number=100, line_number=1000, item="A", extended_price=199),
                                       dict(document_number=100, line_number=2000, item="B", extended_price=199),
                                       dict(document_number=100, line_number=3000, item="C", extended_price=None)])
    row = reconcile.submitted_order_totals(wo, od, "2017-11-15 00:00:00").first()
    assert row["submitted_total"] == D("3.98")


def test_user_order_history_defaults_and_cart_type(spark):
    so = make(spark, "sold_order", [
        dict(sold_order_id=2, user_id=5, order_type="phone", create_date=dt.datetime(2018, 1, 1)),
        dict(sold_order_id=1, user_id=5, order_type="website", special_promotion_value=None,
             create_date=dt.datetime(2018, 1, 1)),
        dict(sold_order_id=3, user_id=6, order_type="website", create_date=dt.datetime(2018, 1, 1)),
    ])
    rows = checkouts.user_order_history(so, 5, "t-1").collect()
    assert [r["quote_id"] for r in rows] == [1, 2]
    assert [r["cart_type"] for r in rows] == ["order", None]
    assert all(r["special_promotion"] == 0 and r["transaction_id"] == "t-1" for r in rows)


def test_user_contact_fields_phone_split(spark):
    # Names and phone numbers are made up for the test.
    wu = make(spark, "web_user", [
        dict(user_id=1, user_name="a", first_name="Ann", last_name="Lee", phone_number="(804) 8041031215",
             create_date=dt.datetime(2018, 1, 1)),
        dict(user_id=2, user_name="b", first_name=None, last_name="Lee", phone_number="123",
             create_date=dt.datetime(2018, 1, 1)),
        dict(user_id=3, user_name="c", first_name="Bo", last_name="Ng", phone_number=None,
             create_date=dt.datetime(2018, 1, 1)),
    ])
    got = {r["user_id"]: tuple(r)[1:] for r in accounts.user_contact_fields(wu).collect()}
    assert got == {1: ("Ann Lee", "(80", "4) 8041031215"), 2: (None, "123", ""), 3: ("Bo Ng", None, None)}


def test_conflicting_lines_ignore_exact_repeats(spark):
    rows = [_line(order_number=1), _line(order_number=1),
            _line(order_number=2), _line(order_number=2, item="W30   ")]
    got = [tuple(r) for r in ledger.conflicting_sales_lines(make(spark, "sales_details", rows)).collect()]
    assert got == [(2, 1000, 2, 2)]


def test_validated_load_splits_and_collapses(spark):
    rows = [_line(order_number=1), _line(order_number=1), _line(order_number=2, sales=None),
            _line(order_number=3, order_date=None), _line(order_number=4, cancel_date=dt.date(2018, 2, 1))]
    accepted, rejected = ledger.split_sales_lines(make(spark, "sales_details", rows))
    assert [r["order_number"] for r in accepted.collect()] == [1]
    rules = {r["order_number"]: r["failed_rule"] for r in rejected.collect()}
    assert rules == {2: "missing_sales", 3: "missing_order_date", 4: "cancel_before_order"}


def test_row_digest_tells_swapped_nulls_apart(spark):
    from ordertally.functions.rows import row_digest
    df = spark.createDataFrame([(None, "x"), ("x", None), ("x", None), (None, None)], "a string, b string")
    assert df.select(row_digest(df).alias("d")).distinct().count() == 3


def test_submitted_total_whole_dollars_truncates_each_line(spark):
    wo = make(spark, "web_order", [dict(order_id=1, order_number=100, user_id=1, create_date=dt.datetime(2018, 1, 1),
                                        date_entered=dt.datetime(2018, 1, 1))])
    od = make(spark, "order_details", [dict(document_number=100, line_number=1000, item="A", extended_price=199),
                                       dict(document_number=100, line_number=2000, item="B", extended_price=199)])
    row = reconcile.submitted_order_totals(wo, od, "2017-11-15 00:00:00", whole_dollars=True).first()
    assert row["submitted_total"] == D(2)


def test_append_visibility_keeps_repeats(spark, scratch):
    # A made-up user and manager id.
    grants = spark.createDataFrame([("amy", 7, "AM"), ("amy", 7, "AM")],
                                   "jde_user string, account_manager bigint, visibility_type string")
    target = scratch + "/visibility"
    accounts.append_visibility(grants, target)
    assert accounts.append_visibility(grants, target).count() == 4


def test_reconcile_full_total_adds_coupon_and_promotion(spark):
    ts = dt.datetime(2018, 2, 1)
    wo = make(spark, "web_order", [dict(order_id=1, order_number=100, user_id=1, create_date=ts, order_total=D(10))])
    ext = make(spark, "order_extension", [dict(cabinet_order_id=1, sold_order_id=5, branch_number=5200,
                                               order_type="CS", guid="g", create_date=ts)])
    terms = {k: D(0) for k in ["adjust_amount", "discount_amount", "shipping_surcharge", "delivery_charge", "tax"]}
    so = make(spark, "sold_order", [dict(sold_order_id=5, create_date=ts, total_price=D(10),
                                         total_coupon_discounted=D(3), special_promotion_value=D(1), **terms)])
    six = web_orders.reconcile_order_totals(wo, ext, so, "2018-01-21", 5200).first()["sold_order_total"]
    eight = web_orders.reconcile_order_totals(wo, ext, so, "2018-01-21", 5200, full_total=True) \
        .first()["sold_order_total"]
    assert (six, eight) == (D(10), D(8))


def test_scorecard_equals_the_single_measures(spark, sf001):
    from ordertally.plans import defaults
    from ordertally.sources.tables import read_table
    current = crm.opportunity_current_state(read_table(spark, sf001, "opportunities"))
    d = defaults.AS_OF.date()
    last, last_sold = crm._last_year(d), crm._same_business_day_last_year(d)
    contacts = current.select("contact_id", "created_date")
    want = {
        "leads": (crm.mtd_leads(contacts, d), crm.mtd_leads(contacts, last)),
        "assigned_opportunities": (crm.mtd_assigned_opportunities(current, d),
                                   crm.mtd_assigned_opportunities(current, last)),
        "designed_opportunities": (crm.mtd_designed_opportunities(current, d),
                                   crm.mtd_designed_opportunities(current, last)),
        "sold_opportunities": (crm.mtd_sold_opportunities(current, d), crm.mtd_sold_opportunities(current, last_sold)),
    }
    got = {r["metric"]: (r["this_year"], r["last_year"]) for r in crm.mtd_scorecard(current, defaults.AS_OF).collect()}
    assert got == {k: (a.first()["value"], b.first()["value"]) for k, (a, b) in want.items()}


def test_fiscal_tagging_with_a_calendar_table_matches_the_closed_form(spark, odd_dir):
    from ordertally.sources.tables import read_table
    lines = read_table(spark, odd_dir, "sales_details")
    calendar = ledger.civil_calendar(spark, dt.date(2015, 1, 1), dt.date(2019, 12, 31))
    closed_form = ledger.with_fiscal_period(lines, "order_date", "2018-03-15 12:00:00")
    from_table = ledger.with_fiscal_period(lines, "order_date", "2018-03-15 12:00:00", calendar)
    assert from_table.columns == closed_form.columns
    assert from_table.exceptAll(closed_form).isEmpty() and closed_form.exceptAll(from_table).isEmpty()
