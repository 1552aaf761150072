"""Reference SQL (DuckDB dialect) stating what each report returns.

Each statement runs over the tables registered as views under their names and
uses the same default parameters as the jobs.  The statements live beside the
report code; this module only gathers them by report name.
"""

from ordertally.operators import accounts, backlog, baskets, cart, catalog, checkouts, crm, customers, designers, ledger, lifecycle, mart, matching, \
    reconcile, visits, web_orders
from ordertally.streaming import late_submissions

ORACLE_SQL: dict[str, str] = {
    "items_ordered_together": baskets.ITEMS_ORDERED_TOGETHER_SQL,
    "late_submission_alerts": late_submissions.LATE_SUBMISSION_ALERTS_SQL,
    "sales_mart_load": mart.SALES_MART_SQL,
    "order_lifecycle": lifecycle.ORDER_LIFECYCLE_SQL,
    "opportunity_conversions": lifecycle.OPPORTUNITY_CONVERSIONS_SQL,
    "daily_open_order_value": backlog.DAILY_OPEN_ORDER_VALUE_SQL,
    "missing_checkout_links": matching.MISSING_CHECKOUT_LINKS_SQL,
    "reorder_survival": customers.REORDER_SURVIVAL_SQL,
    "visitor_session_funnel": visits.VISITOR_SESSION_FUNNEL_SQL,
    "booked_orders_ledger": ledger.BOOKED_ORDERS_LEDGER_SQL,
    "booked_sales_by_branch_month": ledger.BOOKED_SALES_BY_BRANCH_MONTH_SQL,
    "booked_sales_by_customer": ledger.BOOKED_SALES_BY_CUSTOMER_SQL,
    "item_cancellation_summary": ledger.ITEM_CANCELLATION_SUMMARY_SQL,
    "open_sales_lines": ledger.OPEN_SALES_LINES_SQL,
    "open_order_backlog": ledger.OPEN_ORDER_BACKLOG_SQL,
    "conflicting_sales_lines": ledger.CONFLICTING_SALES_LINES_SQL,
    "sales_lines_validated_load": ledger.SALES_LINES_VALIDATED_LOAD_SQL,
    "sales_lines_with_fiscal_period": ledger.SALES_LINES_WITH_FISCAL_PERIOD_SQL,
    "checkout_totals": checkouts.CHECKOUT_TOTALS_SQL,
    "daily_web_order_total": checkouts.DAILY_WEB_ORDER_TOTAL_SQL,
    "non_phone_orders": checkouts.NON_PHONE_ORDERS_SQL,
    "sold_orders_since": checkouts.SOLD_ORDERS_SINCE_SQL,
    "sold_orders_with_user": checkouts.SOLD_ORDERS_WITH_USER_SQL,
    "recent_pro_orders": checkouts.RECENT_PRO_ORDERS_SQL,
    "referral_orders": checkouts.REFERRAL_ORDERS_SQL,
    "sold_orders_by_style": checkouts.SOLD_ORDERS_BY_STYLE_SQL,
    "checkout_account_mismatch": checkouts.CHECKOUT_ACCOUNT_MISMATCH_SQL,
    "user_order_history": checkouts.USER_ORDER_HISTORY_SQL,
    "active_order_totals": web_orders.ACTIVE_ORDER_TOTALS_SQL,
    "open_order_totals": web_orders.OPEN_ORDER_TOTALS_SQL,
    "label_candidates": web_orders.LABEL_CANDIDATES_SQL,
    "orders_without_extension": web_orders.ORDERS_WITHOUT_EXTENSION_SQL,
    "entered_orders_by_style": web_orders.ENTERED_ORDERS_BY_STYLE_SQL,
    "orders_for_account": web_orders.ORDERS_FOR_ACCOUNT_SQL,
    "style_order_trace": web_orders.STYLE_ORDER_TRACE_SQL,
    "reconcile_order_totals": web_orders.RECONCILE_ORDER_TOTALS_SQL,
    "submitted_order_totals": reconcile.SUBMITTED_ORDER_TOTALS_SQL,
    "current_order_totals": reconcile.CURRENT_ORDER_TOTALS_SQL,
    "dropped_line_audit": reconcile.DROPPED_LINE_AUDIT_SQL,
    "order_line_changes": reconcile.ORDER_LINE_CHANGES_SQL,
    "three_way_order_reconciliation": reconcile.THREE_WAY_ORDER_RECONCILIATION_SQL,
    "order_cart_lines": cart.ORDER_CART_LINES_SQL,
    "classified_cart_lines": cart.CLASSIFIED_CART_LINES_SQL,
    "cart_line_type_counts": cart.CART_LINE_TYPE_COUNTS_SQL,
    "cart_item_orphans": cart.CART_ITEM_ORPHANS_SQL,
    "product_cabinet_codes": catalog.PRODUCT_CABINET_CODES_SQL,
    "catalog_extract": catalog.CATALOG_EXTRACT_SQL,
    "quick_quote_skus": catalog.QUICK_QUOTE_SKUS_SQL,
    "product_top_category": catalog.PRODUCT_TOP_CATEGORY_SQL,
    "account_branch_codes": accounts.ACCOUNT_BRANCH_CODES_SQL,
    "user_contact_fields": accounts.USER_CONTACT_FIELDS_SQL,
    "account_order_summary": accounts.ACCOUNT_ORDER_SUMMARY_SQL,
    "opportunity_current_state": crm.OPPORTUNITY_CURRENT_STATE_SQL,
    "opportunity_status_history": crm.OPPORTUNITY_STATUS_HISTORY_SQL,
    "mtd_assigned_opportunities": crm.MTD_ASSIGNED_OPPORTUNITIES_SQL,
    "mtd_designed_opportunities": crm.MTD_DESIGNED_OPPORTUNITIES_SQL,
    "mtd_sold_opportunities": crm.MTD_SOLD_OPPORTUNITIES_SQL,
    "mtd_leads": crm.MTD_LEADS_SQL,
    "monthly_opportunity_funnel": crm.MONTHLY_OPPORTUNITY_FUNNEL_SQL,
    "designer_accessory_counts": designers.DESIGNER_ACCESSORY_COUNTS_SQL,
    "accessory_period_report": designers.ACCESSORY_PERIOD_REPORT_SQL,
    "open_backlog_aging": ledger.OPEN_BACKLOG_AGING_SQL,
    "sales_rep_bookings": ledger.SALES_REP_BOOKINGS_SQL,
    "designer_booked_sales": designers.DESIGNER_BOOKED_SALES_SQL,
    "cart_total_drift": cart.CART_TOTAL_DRIFT_SQL,
    "booked_ledger_incremental": ledger.BOOKED_ORDERS_LEDGER_SQL,
    "daily_web_order_total_stream": checkouts.DAILY_TOTALS_ALL_DAYS_SQL,
    "web_order_upsert": "SELECT * FROM web_order QUALIFY row_number() OVER (PARTITION BY order_id "
                        "ORDER BY update_date DESC NULLS LAST) = 1",
}
