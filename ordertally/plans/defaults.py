"""Default parameters of the scheduled reports.

The reports were written against a fixed report time; these defaults keep
them reproducible.  A caller passes its own values to the operators.
"""

import datetime as dt

AS_OF = dt.datetime(2018, 3, 15, 12, 0, 0)
ACTIVE_SINCE = dt.datetime(2017, 11, 20)
ENTERED_SINCE = dt.datetime(2017, 11, 15)
RECONCILE_SINCE = dt.datetime(2018, 1, 21)
RECONCILE_BRANCH = 5200
ACCOUNT_ORDERS_SINCE = dt.datetime(2017, 12, 1)
NON_PHONE_START = dt.datetime(2017, 12, 31)
NON_PHONE_END = dt.datetime(2018, 1, 31)
USER_CHECKOUTS_SINCE = dt.datetime(2017, 12, 31)
CHECKOUTS_SINCE = dt.datetime(2018, 1, 1)
REFERRALS_SINCE = dt.datetime(2016, 1, 3)
OPEN_LINES_SINCE = dt.date(2018, 3, 1)
OPEN_LINE_BRANCHES = [5000, 5200]
SAMPLES_SINCE = dt.datetime(2018, 2, 16)
CARDS_SINCE = dt.datetime(2018, 1, 1)
STYLE_FIRST, STYLE_LAST = 179, 198
ALERTS_AS_OF = dt.datetime(2018, 6, 15)
TOP_PRODUCTS = 20
TOLERANCE = 0.01
