"""The sales mart behind the BI reports: booked sales per day, branch, customer and item, with their attributes.

A load takes the whole line table and writes a folder of its own: the checked
lines with those rejected, the bookings ledger, three dimensions and the facts.
It is published only if the facts add up to the ledger, so readers never see a
load that failed or is still running, and a repeated load gives the same facts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.calendar import business_day_of_month, week_start
from ordertally.functions.codes import item_key
from ordertally.operators import ledger
from ordertally.sources.tables import write_load, write_monthly_table, write_table

# Measures of the facts and the ledger columns they sum.
MEASURES = {"net_sales": "sales", "net_cost": "cost", "net_quantity": "quantity"}
FACTS = ("day date, branch int, customer bigint, item string, fiscal_week_start date, business_day_of_month int, customer_type string, "
         "designer_location string, designer_name string, product_number bigint, product_type string, ledger_rows bigint, "
         "net_sales decimal(38,4), net_cost decimal(38,4), net_quantity decimal(38,4)")


def customer_dimension(account: DataFrame) -> DataFrame:
    """One row per account number with its type and designer, as stored."""
    attributes = ["customer_name", "customer_type", "designer_location", "designer_name"]
    return account.where("customer_number is not null").groupBy(F.col("customer_number").alias("customer")) \
        .agg(F.min(F.struct(*attributes)).alias("a")).select("customer", "a.*")


def item_dimension(product: DataFrame) -> DataFrame:
    """One row per product code without trailing blanks; of several products, that with the least number."""
    return product.where("product_code is not null").groupBy(item_key(F.col("product_code")).alias("item")) \
        .agg(F.min(F.struct("product_number", "product_type", "description")).alias("p")).select("item", "p.*")


def calendar_dimension(booked: DataFrame) -> DataFrame:
    """One row for each day from the first to the last of the ledger."""
    ends = booked.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    return ends.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.year("day").alias("fiscal_year"), F.month("day").alias("fiscal_month"),
        week_start(F.col("day")).alias("fiscal_week_start"), business_day_of_month(F.col("day")).alias("business_day_of_month"))


def sales_facts(booked: DataFrame, customers: DataFrame, items: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ledger rows summed per day, branch, customer and item, with the attributes of each.

    Rows are summed before they meet the dimensions, so a large account costs one
    row per day, branch and item in the joins.
    """
    sums = booked.groupBy(F.col("order_date").alias("day"), "branch", "customer", item_key(F.col("item")).alias("item")).agg(
        F.count("*").alias("ledger_rows"), *[F.sum(source).cast("decimal(38,4)").alias(name) for name, source in MEASURES.items()])
    return sums.join(calendar, "day", "left").join(customers, "customer", "left").join(items, "item", "left").select(
        "day", "branch", "customer", "item", "fiscal_week_start", "business_day_of_month", "customer_type", "designer_location",
        "designer_name", "product_number", "product_type", "ledger_rows", *MEASURES)


def check_totals(facts: DataFrame, booked: DataFrame) -> None:
    """Raise ValueError unless the facts hold as many ledger rows and the same sums as the ledger."""
    total = lambda c, name: F.coalesce(F.sum(c).cast("decimal(38,4)"), F.lit(0)).alias(name)
    found = facts.agg(total("ledger_rows", "ledger_rows"), *[total(name, name) for name in MEASURES]).first()
    wanted = booked.agg(F.count("*").alias("ledger_rows"), *[total(source, name) for name, source in MEASURES.items()]).first()
    if tuple(found) != tuple(wanted):
        raise ValueError(f"the facts do not add up to the ledger: {found.asDict()} instead of {wanted.asDict()}")


def load_sales_mart(sales_details: DataFrame, account: DataFrame, product: DataFrame, mart: str) -> DataFrame:
    """Load the lines into a new folder under ``mart``, publish it and return its facts.

    Lines that fail a load rule are kept apart with the rule's name (``lines``).
    """
    name = f"load-{uuid.uuid4().hex}"
    part = lambda table: os.path.join(mart, name, table)
    accepted, _rejected = write_load(ledger.tag_sales_lines(sales_details), part("lines"), "failed_rule", "order_date", distinct=True)
    booked = write_monthly_table(ledger.ledger_entries(accepted).select(*ledger.LEDGER_COLUMNS), part("ledger"), "order_date", distinct=True)
    customers = write_table(customer_dimension(account), part("customers"))
    items = write_table(item_dimension(product), part("items"))
    calendar = write_table(calendar_dimension(booked), part("calendar"))
    facts = write_monthly_table(sales_facts(booked, customers, items, calendar), part("facts"), "day")
    check_totals(facts, booked)
    write_table(sales_details.sparkSession.range(1).select(F.lit(name).alias("load"), F.current_timestamp().alias("published_at")),
                os.path.join(mart, "published"), mode="append")
    return facts


def read_sales_mart(spark: SparkSession, mart: str, table: str = "facts") -> DataFrame:
    """A table of the load published last."""
    last = spark.read.parquet(os.path.join(mart, "published")).orderBy(F.desc("published_at"), "load").first()
    reader = spark.read.schema(FACTS) if table == "facts" else spark.read
    return reader.parquet(os.path.join(mart, last["load"], table)).drop("order_month")


SALES_MART_SQL = f"""
WITH accepted AS ({ledger.SALES_LINES_VALIDATED_LOAD_SQL}),
l AS (SELECT DISTINCT {', '.join(ledger.LEDGER_COLUMNS)} FROM ({ledger.ledger_entries_sql('accepted')}) e),
f AS (SELECT order_date AS day, branch, customer, rtrim(item, ' ') AS item, count(*) AS ledger_rows, sum(sales) AS net_sales, sum(cost) AS net_cost,
             sum(quantity) AS net_quantity FROM l GROUP BY ALL),
p AS (SELECT rtrim(product_code, ' ') AS item, min(product_number) AS product_number, arg_min(struct_pack(t := product_type), product_number).t AS product_type
      FROM product GROUP BY 1)
SELECT day, branch, customer, f.item, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS fiscal_week_start,
       CAST(len(list_filter(generate_series(CAST(date_trunc('month', day) AS DATE), day, INTERVAL 1 DAY), lambda d: isodow(d) <= 5)) AS INTEGER)
         AS business_day_of_month,
       a.customer_type, a.designer_location, a.designer_name, p.product_number, p.product_type, ledger_rows, net_sales, net_cost, net_quantity
FROM f LEFT JOIN account a ON a.customer_number = f.customer LEFT JOIN p ON p.item = f.item
"""
