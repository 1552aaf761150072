"""Order-to-cash analytics on Spark.

Reports over web checkouts, entered web orders, cart lines, back-office order
lines, warehouse sales lines, accounts, the product catalog and CRM
opportunity extracts.  Every report is a function from DataFrames to a
DataFrame built from Spark's own relational operators, so Catalyst can push
filters into the Parquet scans, prune columns and choose join strategies.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
