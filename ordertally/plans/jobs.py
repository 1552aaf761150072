"""Report jobs: each reads the tables it needs from a data folder and runs one report.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and uses the
defaults in :mod:`ordertally.plans.defaults`.  Jobs whose report is a table
write it under the session's shared folder (``spark.checkpoint.dir``) and
return the table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.operators import accounts, backlog, baskets, cart, catalog, checkouts, crm, customers, designers, duplicates, feed, forecast, \
    ledger, lifecycle, mart, matching, reconcile, samples, visits, web_orders
from ordertally.plans import defaults as D
from ordertally.session import run_folder
from ordertally.sources.tables import read_table, table_path, write_load, write_monthly_table, write_table
from ordertally.streaming.daily_total_stream import read_daily_totals, start_daily_total_stream
from ordertally.streaming.late_submissions import read_late_submissions, start_late_submission_streams
from ordertally.streaming.ledger_stream import read_ledger, start_ledger_stream
from ordertally.streaming.upsert import read_current_orders, start_web_order_upsert


# Files per micro-batch of the streaming jobs, so a backfill runs as bounded batches.
STREAM_FILES_PER_BATCH = 1000


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _styles_checkout() -> list[str]:
    return [str(s) for s in checkouts.style_range(D.STYLE_FIRST, D.STYLE_LAST)]


def _styles_extension() -> list[str]:
    return [f"STYLE{s}" for s in checkouts.style_range(D.STYLE_FIRST, D.STYLE_LAST)]


# ---- warehouse lines -------------------------------------------------------------------------

def booked_orders_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bookings ledger and write it as a table."""
    entries = ledger.ledger_entries(_t(spark, data_dir, "sales_details")).select(*ledger.LEDGER_COLUMNS)
    return write_monthly_table(entries, os.path.join(run_folder(spark, "booked_ledger"), "ledger"), "order_date", distinct=True)


def booked_ledger_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental ledger stream over the sales lines until caught up."""
    folder = run_folder(spark, "booked_ledger_stream")
    query = start_ledger_stream(spark, table_path(data_dir, "sales_details"), os.path.join(folder, "ledger"),
                                os.path.join(folder, "checkpoint"), STREAM_FILES_PER_BATCH)
    query.awaitTermination()
    return read_ledger(spark, os.path.join(folder, "ledger"))


def booked_sales_by_branch_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net booked sales, cost and quantity per branch and month of the bookings ledger."""
    return ledger.booked_sales_by_branch_month(_t(spark, data_dir, "sales_details"))


def booked_sales_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net booked sales, orders and lines per customer of the bookings ledger."""
    return ledger.booked_sales_by_customer(_t(spark, data_dir, "sales_details"))


def sales_rep_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net booked sales, ledger rows and orders per sales rep and ledger month."""
    return ledger.sales_rep_bookings(_t(spark, data_dir, "sales_details"))


def ship_lead_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-to-ship days per branch and order month (count, mean, approximate median and 90th percentile)."""
    return ledger.ship_lead_times(_t(spark, data_dir, "sales_details"))


def item_cancellation_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, lines and how many were cancelled later or on the order date."""
    return ledger.item_cancellation_summary(_t(spark, data_dir, "sales_details"))


def open_sales_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open warehouse lines requested since the default date for the default branches."""
    return ledger.open_sales_lines(_t(spark, data_dir, "sales_details"), D.OPEN_LINES_SINCE, D.OPEN_LINE_BRANCHES)


def open_order_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open line backlog per branch and requested month."""
    return ledger.open_order_backlog(_t(spark, data_dir, "sales_details"))


def conflicting_sales_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines stored in more than one differing version."""
    return ledger.conflicting_sales_lines(_t(spark, data_dir, "sales_details"))


def sales_lines_validated_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales lines with the declared schema, quarantine failures, write accepted lines."""
    folder = os.path.join(run_folder(spark, "sales_lines_load"), "load")
    tagged = ledger.tag_sales_lines(_t(spark, data_dir, "sales_details"))
    accepted, _quarantine = write_load(tagged, folder, "failed_rule", "order_date", distinct=True)
    return accepted


def sales_lines_with_fiscal_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse lines tagged with fiscal attributes and flags around the report time."""
    return ledger.with_fiscal_period(_t(spark, data_dir, "sales_details"), "order_date", D.AS_OF)


def approx_branch_month_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers and items per branch and order month."""
    return ledger.approx_branch_month_reach(_t(spark, data_dir, "sales_details"))


def open_backlog_aging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open line backlog per branch and age of the request date at the report time."""
    return ledger.open_backlog_aging(_t(spark, data_dir, "sales_details"), D.AS_OF)


def designer_booked_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net booked sales per designer and ledger month."""
    return designers.designer_booked_sales(_t(spark, data_dir, "sales_details"), _t(spark, data_dir, "account"))


def designer_accessory_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessory lines per designer and order month."""
    return designers.designer_accessory_counts(_t(spark, data_dir, "sales_details"), _t(spark, data_dir, "account"))


def accessory_period_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the thirty busiest accessories per designer in twelve period columns at the report time."""
    lines = _t(spark, data_dir, "sales_details")
    return designers.accessory_period_report(lines, _t(spark, data_dir, "account"), D.AS_OF,
                                             items=designers.top_accessories(lines))


# ---- checkouts -----------------------------------------------------------------------------

def daily_web_order_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout total per day for the 24 hours before the report time, newest day first."""
    return checkouts.daily_web_order_total(_t(spark, data_dir, "sold_order"), D.AS_OF)


def daily_web_order_total_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-day checkout total stream until caught up and return the totals."""
    folder = run_folder(spark, "daily_total_stream")
    query = start_daily_total_stream(spark, table_path(data_dir, "sold_order"), os.path.join(folder, "totals"),
                                     os.path.join(folder, "checkpoint"), STREAM_FILES_PER_BATCH)
    query.awaitTermination()
    return read_daily_totals(spark, os.path.join(folder, "totals"))


def checkout_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight- and six-term total of every checkout."""
    return checkouts.checkout_totals(_t(spark, data_dir, "sold_order"))


def checkout_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 1000 checkout headers as stored."""
    return checkouts.checkout_extract(_t(spark, data_dir, "sold_order"))


def sold_orders_with_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 1000 checkouts matched to their account."""
    return checkouts.sold_orders_with_customer(_t(spark, data_dir, "sold_order"), _t(spark, data_dir, "account"))


def non_phone_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts not paid by phone in the default date-time range."""
    return checkouts.non_phone_orders(_t(spark, data_dir, "sold_order"), D.NON_PHONE_START, D.NON_PHONE_END)


def sold_orders_with_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts since the default date with user name and the user's account."""
    return checkouts.sold_orders_with_user(_t(spark, data_dir, "sold_order"), _t(spark, data_dir, "web_user"),
                                           _t(spark, data_dir, "account"), D.USER_CHECKOUTS_SINCE)


def sold_orders_since_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checkout columns since the default date, newest id first."""
    return checkouts.sold_orders_since(_t(spark, data_dir, "sold_order"), D.CHECKOUTS_SINCE)


def recent_pro_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professional-account checkouts of the 24 hours before the report time."""
    return checkouts.recent_pro_orders(_t(spark, data_dir, "sold_order"), _t(spark, data_dir, "account"), D.AS_OF)


def referral_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professional-account checkouts since the default date, oldest first."""
    return checkouts.referral_orders(_t(spark, data_dir, "sold_order"), _t(spark, data_dir, "account"),
                                     D.REFERRALS_SINCE)


def sold_orders_by_style_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts in the default door styles with their full total."""
    return checkouts.sold_orders_by_style(_t(spark, data_dir, "sold_order"), _styles_checkout())


def approx_monthly_checkout_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct checkout customers per month."""
    return checkouts.approx_monthly_checkout_customers(_t(spark, data_dir, "sold_order"))


def approx_checkout_total_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the full total per order type."""
    return checkouts.approx_checkout_total_quantiles(_t(spark, data_dir, "sold_order"))


def checkout_account_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts whose account disagrees with the placing user's account."""
    return checkouts.checkout_account_mismatch(_t(spark, data_dir, "sold_order"), _t(spark, data_dir, "web_user"))


def _busiest_user(sold_order: DataFrame) -> int | None:
    """The user with the most checkouts (a one-row aggregate), for the history page jobs."""
    row = (sold_order.filter(F.col("user_id").isNotNull()).groupBy("user_id").count()
           .orderBy(F.col("count").desc(), F.col("user_id")).first())
    return None if row is None else int(row["user_id"])


def user_order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history page rows of the user with the most checkouts."""
    so = _t(spark, data_dir, "sold_order")
    return checkouts.user_order_history(so, _busiest_user(so), "history")


def user_quote_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote history page rows of the user with the most quotes."""
    quotes = _t(spark, data_dir, "quote")
    return checkouts.user_quote_history(quotes, _busiest_user(quotes), "history")


def sample_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door sample lines with the columns of their own order, for the default date range."""
    orders = _t(spark, data_dir, "sample_order")
    lines = orders.select("order_id", F.explode("lines").alias("line")).select("order_id", "line.*")
    return samples.sample_order_lines(lines, orders.drop("lines"), D.SAMPLES_SINCE, D.AS_OF)


# ---- web orders ----------------------------------------------------------------------------

def active_order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web order totals updated since the default date, without draft, deleted and held orders."""
    return web_orders.active_order_totals(_t(spark, data_dir, "web_order"), D.ACTIVE_SINCE)


def open_order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open web orders updated at or after the report time."""
    return web_orders.open_order_totals(_t(spark, data_dir, "web_order"), D.AS_OF)


def label_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open web orders of the last 24 hours with branch, cabinet count and type."""
    return web_orders.label_candidates(_t(spark, data_dir, "web_order"), _t(spark, data_dir, "order_extension"),
                                       D.AS_OF)


def orders_without_extension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web orders without an extension row."""
    return web_orders.orders_without_extension(_t(spark, data_dir, "web_order"),
                                               _t(spark, data_dir, "order_extension"))


def entered_orders_by_style_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web orders whose extension carries a default door style."""
    return web_orders.entered_orders_by_style(_t(spark, data_dir, "web_order"),
                                              _t(spark, data_dir, "order_extension"), _styles_extension())


def _busiest_account(web_order: DataFrame, web_user: DataFrame) -> int | None:
    per_user = web_order.groupBy("user_id").count()
    row = (per_user.join(web_user.select("user_id", "customer_number"), "user_id")
           .filter(F.col("customer_number").isNotNull())
           .groupBy("customer_number").agg(F.sum("count").alias("n"))
           .orderBy(F.col("n").desc(), F.col("customer_number")).first())
    return None if row is None else int(row["customer_number"])


def orders_for_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders since the default date of the account with the most web orders."""
    wo, wu = _t(spark, data_dir, "web_order"), _t(spark, data_dir, "web_user")
    return web_orders.orders_for_account(wo, wu, _t(spark, data_dir, "order_extension"), D.ACCOUNT_ORDERS_SINCE,
                                         customer_number=_busiest_account(wo, wu) or 0)


def style_order_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders traced through extension, checkout and account for the default styles."""
    return web_orders.style_order_trace(
        _t(spark, data_dir, "web_order"), _t(spark, data_dir, "order_extension"), _t(spark, data_dir, "sold_order"),
        _t(spark, data_dir, "account"), checkouts.style_range(D.STYLE_FIRST, D.STYLE_LAST))


def reconcile_order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals beside checkout six-term totals for the default branch and date."""
    return web_orders.reconcile_order_totals(
        _t(spark, data_dir, "web_order"), _t(spark, data_dir, "order_extension"), _t(spark, data_dir, "sold_order"),
        D.RECONCILE_SINCE, D.RECONCILE_BRANCH)


def web_order_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the web order rows into a current order table as a stream until caught up."""
    folder = run_folder(spark, "web_order_upsert")
    query = start_web_order_upsert(spark, table_path(data_dir, "web_order"), os.path.join(folder, "orders"),
                                   os.path.join(folder, "checkpoint"), STREAM_FILES_PER_BATCH)
    query.awaitTermination()
    return read_current_orders(spark, os.path.join(folder, "orders"))


def late_submission_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read web orders and submissions as streams until caught up and return the alerts."""
    folder = run_folder(spark, "late_submissions")
    for query in start_late_submission_streams(spark, table_path(data_dir, "web_order"), table_path(data_dir, "order_details"), folder, STREAM_FILES_PER_BATCH):
        query.awaitTermination()
    return read_late_submissions(spark, folder, D.ALERTS_AS_OF)


# ---- reconciliation ------------------------------------------------------------------------

def submitted_order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted back-office totals of orders entered since the default date."""
    return reconcile.submitted_order_totals(_t(spark, data_dir, "web_order"), _t(spark, data_dir, "order_details"),
                                            D.ENTERED_SINCE)


def current_order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current back-office totals of orders entered since the default date."""
    return reconcile.current_order_totals(_t(spark, data_dir, "web_order"), _t(spark, data_dir, "order_item"),
                                          D.ENTERED_SINCE)


def dropped_line_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web, submitted and current totals side by side with gaps and differences flagged."""
    return reconcile.dropped_line_audit(_t(spark, data_dir, "web_order"), _t(spark, data_dir, "order_details"),
                                        _t(spark, data_dir, "order_item"), D.ENTERED_SINCE, D.TOLERANCE)


def order_line_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level changes between submitted and current back-office lines."""
    return reconcile.order_line_changes(_t(spark, data_dir, "order_details"), _t(spark, data_dir, "order_item"))


def three_way_order_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web total, checkout total and net booked sales per web order."""
    return reconcile.three_way_order_reconciliation(
        _t(spark, data_dir, "web_order"), _t(spark, data_dir, "order_extension"), _t(spark, data_dir, "sold_order"),
        _t(spark, data_dir, "sales_details"), D.TOLERANCE)


# ---- cart and catalog ----------------------------------------------------------------------

def order_cart_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live cart lines of all entered orders with their product."""
    return cart.order_cart_lines(_t(spark, data_dir, "cart_item"), _t(spark, data_dir, "product"),
                                 _t(spark, data_dir, "web_order"))


def classified_cart_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart lines labelled by line type, without components or service codes."""
    return cart.classified_cart_lines(_t(spark, data_dir, "cart_item"), _t(spark, data_dir, "product"),
                                      _t(spark, data_dir, "web_order"))


def cart_total_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web order header totals against the value of their live cart lines."""
    return cart.cart_total_drift(_t(spark, data_dir, "web_order"), _t(spark, data_dir, "cart_item"), D.TOLERANCE)


def cart_line_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart line counts per order by type, with removed lines apart."""
    return cart.cart_line_type_counts(_t(spark, data_dir, "cart_item"))


def cart_item_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart lines whose order or product does not exist."""
    return cart.cart_item_orphans(_t(spark, data_dir, "cart_item"), _t(spark, data_dir, "web_order"),
                                  _t(spark, data_dir, "product"))


def approx_top_cart_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the largest cart quantity."""
    return cart.top_cart_products(_t(spark, data_dir, "cart_item"), D.TOP_PRODUCTS)


def product_cabinet_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised cabinet code of every product."""
    return catalog.product_cabinet_codes(_t(spark, data_dir, "product"))


def quick_quote_skus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick-quote cabinet codes of kit products with quote category and parent."""
    return catalog.quick_quote_skus(_t(spark, data_dir, "product"), _t(spark, data_dir, "category"))


def product_top_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level category of every product."""
    return catalog.product_top_category(_t(spark, data_dir, "product"), _t(spark, data_dir, "category"))


def category_ancestry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root, depth and path of every category, marking broken or cyclic chains."""
    return catalog.category_ancestry(_t(spark, data_dir, "category"))


def catalog_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog columns as stored."""
    return catalog.catalog_extract(_t(spark, data_dir, "product"))


def approved_order_feed_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the approved-order feed and write it for the downstream consumer."""
    lookups = _t(spark, data_dir, "feed_lookup")
    of = lambda source: lookups.filter(F.col("source") == source)
    rows = feed.approved_order_feed(
        _t(spark, data_dir, "web_order"), _t(spark, data_dir, "cart_item"), _t(spark, data_dir, "product"),
        _t(spark, data_dir, "web_user"), _t(spark, data_dir, "account"), _t(spark, data_dir, "category"),
        site=of("site"), item_sequence=of("item_sequence"), instructions=of("cart_item_detail"), configuration=of("system_config"),
        customer_address=of("customer_address"), order_address=of("order_address"), shipping_option=of("shipping_option"))
    return feed.export_approved_orders(rows, os.path.join(run_folder(spark, "approved_feed"), "feed"),
                                       single_file=True)


# ---- accounts and users --------------------------------------------------------------------

def account_branch_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-office branch code of every account."""
    return accounts.account_branch_codes(_t(spark, data_dir, "account"))


def user_contact_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full name and split phone of every web user."""
    return accounts.user_contact_fields(_t(spark, data_dir, "web_user"))


def typed_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 accounts with a customer type."""
    return accounts.typed_customers(_t(spark, data_dir, "account"))


def account_order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, web orders, checkouts and checkout totals per account."""
    return accounts.account_order_summary(_t(spark, data_dir, "account"), _t(spark, data_dir, "web_user"),
                                          _t(spark, data_dir, "web_order"), _t(spark, data_dir, "sold_order"))


# ---- CRM opportunities ---------------------------------------------------------------------

def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm.opportunity_current_state(_t(spark, data_dir, "opportunities"))


def opportunity_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current state of every opportunity as a table clustered by opportunity_id."""
    current = _current(spark, data_dir)
    clustered = current.hint("rebalance", "opportunity_id").sortWithinPartitions("opportunity_id")
    return write_table(clustered, os.path.join(run_folder(spark, "opportunity_state"), "current"))


def opportunity_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the status runs of the extracts into the history table (by opportunity)."""
    target = os.path.join(run_folder(spark, "opportunity_history"), "status_history")
    return crm.merge_status_history(target, _t(spark, data_dir, "opportunities"))


def mtd_assigned_opportunities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date assigned opportunities at the report time."""
    return crm.mtd_assigned_opportunities(_current(spark, data_dir), D.AS_OF)


def mtd_designed_opportunities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date designed opportunities at the report time."""
    return crm.mtd_designed_opportunities(_current(spark, data_dir), D.AS_OF)


def mtd_sold_opportunities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date sold opportunities (checkout of 1000 or more) at the report time."""
    return crm.mtd_sold_opportunities(_current(spark, data_dir), D.AS_OF)


def mtd_leads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contacts created month to date."""
    return crm.mtd_leads(_activity(spark, data_dir, "contacts"), D.AS_OF)


def mtd_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web sessions month to date."""
    return crm.mtd_sessions(_activity(spark, data_dir, "sessions"), D.AS_OF)


def _activity(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """The web session counts or the contact extracts of the funnel activity table."""
    return _t(spark, data_dir, "funnel_activity").filter(F.col("source") == source)


def monthly_opportunity_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created, assigned, designed and sold opportunities per month."""
    return crm.monthly_opportunity_funnel(_current(spark, data_dir))


def mtd_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """This-year and last-year month-to-date funnel measures at the report time."""
    return crm.mtd_scorecard(_current(spark, data_dir), D.AS_OF, contacts=_activity(spark, data_dir, "contacts"),
                             sessions=_activity(spark, data_dir, "sessions"))


def append_visibility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the account managers' visibility grants to a visibility table."""
    target = os.path.join(run_folder(spark, "visibility"), "visibility")
    return accounts.append_visibility(accounts.visibility_grants(_t(spark, data_dir, "account")), target)



# ---- orders, customers and visits over time ---------------------------------------------------

def items_ordered_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items that are ordered together, with their lift."""
    return baskets.items_ordered_together(_t(spark, data_dir, "sales_details"))


def item_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly demand per item, forecast and actual."""
    return forecast.item_demand_forecast(_t(spark, data_dir, "sales_details"))


def order_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage each web order has reached, and when."""
    return lifecycle.order_lifecycle(*[_t(spark, data_dir, name) for name in ("web_order", "order_details", "sales_details")])


def opportunity_conversions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web orders, checkouts and booked sales of each CRM opportunity."""
    tables = ("opportunities", "order_extension", "web_order", "sold_order", "sales_details")
    return lifecycle.opportunity_conversions(*[_t(spark, data_dir, name) for name in tables])


def daily_open_order_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open lines and their value per branch and day."""
    return backlog.daily_open_order_value(_t(spark, data_dir, "sales_details"))


def missing_checkout_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely checkout of each web order without one."""
    return matching.missing_checkout_links(*[_t(spark, data_dir, name) for name in ("web_order", "order_extension", "sold_order")])


def reorder_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time until customers of each type order again."""
    return customers.reorder_survival(_t(spark, data_dir, "sold_order"), _t(spark, data_dir, "account"))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segments of customers by recency, frequency and value."""
    return customers.customer_segments(_t(spark, data_dir, "sold_order"))


def visitor_session_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of web visitors and the steps each took towards a purchase."""
    return visits.visitor_session_funnel(_t(spark, data_dir, "events"))


def duplicate_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer and person that each account and web user stands for."""
    return duplicates.duplicate_accounts(_t(spark, data_dir, "account"), _t(spark, data_dir, "web_user"))


def sales_mart_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and publish the sales mart, and return its facts."""
    return mart.load_sales_mart(*[_t(spark, data_dir, name) for name in ("sales_details", "account", "product")], run_folder(spark, "sales_mart"))
