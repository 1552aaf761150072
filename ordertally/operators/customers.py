"""Customers over time: how long until they order again, and which alike customers form a segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions.money import TOTAL_DECIMAL, total8
from ordertally.session import run_folder
from ordertally.sources.tables import write_table

#: Random starts of the clustering, of which the tightest result counts.
STARTS = 12
#: Up to so many different points are clustered as they are; more are first summed up in cells.
MOST_POINTS = 20_000
#: Width of a cell, in standard deviations.
CELL = 1 / 8


def reorder_survival(sold_order: DataFrame, account: DataFrame) -> DataFrame:
    """Per customer type and days waited: who was still waiting, who then ordered again, and the share not yet back.

    Each date with a checkout of a customer starts a wait for the next.  Waits
    that the data end before they do count as long as they are known to last
    (Kaplan-Meier estimate).
    """
    days = sold_order.where("customer_number is not null").select("customer_number", F.to_date("create_date").alias("day")).distinct()
    last = sold_order.agg(F.max(F.to_date("create_date"))).first()[0]
    following = F.lead("day").over(Window.partitionBy("customer_number").orderBy("day"))
    waits = days.withColumn("next", following).groupBy("customer_number", F.date_diff(F.coalesce("next", F.lit(last).cast("date")), "day").alias("days")) \
        .agg(F.count("*").alias("waits"), F.count("next").alias("reordered"))
    types = account.select("customer_number", F.upper(F.trim("customer_type")).alias("customer_type"))
    lengths = waits.join(types, "customer_number", "left").groupBy("customer_type", "days").agg(F.sum("waits").alias("waits"), F.sum("reordered").alias("reordered"))
    longer = Window.partitionBy("customer_type").orderBy(F.desc("days"))
    sofar = Window.partitionBy("customer_type").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return lengths.withColumn("waiting", F.sum("waits").over(longer)).where("reordered > 0").select(
        "customer_type", "days", "waiting", "reordered", F.product(1 - F.col("reordered") / F.col("waiting")).over(sofar).alias("not_yet_reordered"))


REORDER_SURVIVAL_SQL = """
WITH d AS (SELECT DISTINCT customer_number, create_date::DATE AS day FROM sold_order WHERE customer_number IS NOT NULL),
n AS (SELECT *, lead(day) OVER (PARTITION BY customer_number ORDER BY day) AS next FROM d),
w AS (SELECT upper(trim(a.customer_type)) AS customer_type, coalesce(next, (SELECT max(create_date)::DATE FROM sold_order)) - day AS days, next IS NOT NULL AS ended
      FROM n LEFT JOIN account a ON a.customer_number = n.customer_number),
l AS (SELECT customer_type, days, count(*) AS waits, count(*) FILTER (ended) AS reordered FROM w GROUP BY ALL),
r AS (SELECT *, (sum(waits) OVER (PARTITION BY customer_type ORDER BY days DESC))::BIGINT AS waiting FROM l)
SELECT customer_type, days::INT AS days, waiting, reordered, product(1 - reordered / waiting) OVER (PARTITION BY customer_type ORDER BY days) AS not_yet_reordered
FROM r WHERE reordered > 0
"""


def customer_features(sold_order: DataFrame) -> DataFrame:
    """recency_days, checkouts and total8 of each customer, with the standardised logarithm of each."""
    last = sold_order.agg(F.max(F.to_date("create_date"))).first()[0]
    customers = sold_order.where("customer_number is not null").select("customer_number", "create_date", total8().alias("total8")).groupBy("customer_number").agg(
        F.date_diff(F.lit(last).cast("date"), F.max(F.to_date("create_date"))).alias("recency_days"), F.count("*").alias("checkouts"),
        F.coalesce(F.sum("total8"), F.lit(0)).cast(TOTAL_DECIMAL).alias("total8"))
    logs = {name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in ("recency_days", "checkouts", "total8")}
    moments = customers.agg(*[f(x).alias(f"{part}_{name}") for name, x in logs.items() for part, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    scaled = {f"{name}_feature": (x - (moments[f"mean_{name}"] or 0.0)) / moments[f"spread_{name}"] if moments[f"spread_{name}"] else F.lit(0.0) for name, x in logs.items()}
    return customers.withColumns(scaled)


def feature_cells(points: DataFrame, features: list[str]) -> DataFrame:
    """The weighted mean of the points in each cell of a grid, and their ``spread``: the sum of squared distances to it.

    The number of cells depends on how far the features range, not on how many points there are.
    """
    spread = sum((F.sum(F.col("weight") * F.col(c) * F.col(c)) - F.sum(F.col("weight") * F.col(c)) ** 2 / F.sum("weight") for c in features), F.lit(0.0))
    cell = [F.floor(F.col(c) / CELL).alias(f"{c}_cell") for c in features]
    return points.groupBy(*cell).agg(*[(F.sum(F.col("weight") * F.col(c)) / F.sum("weight")).alias(c) for c in features],
                                     F.sum("weight").alias("weight"), spread.alias("spread")).select(*features, "weight", "spread")


def _tightest(points: DataFrame, vectors: VectorAssembler, segments: int) -> KMeansModel:
    """The best clustering of weighted points from several random starts."""
    ready = vectors.transform(points).cache()
    fits = [KMeans(k=segments, seed=seed, maxIter=60, tol=1e-6, weightCol="weight").fit(ready) for seed in range(STARTS)]
    ready.unpersist()
    return min(fits, key=lambda fit: fit.summary.trainingCost)


def customer_segments(sold_order: DataFrame, segments: int = 5) -> DataFrame:
    """Customers in segments alike in how recently, how often and for how much they checked out; segment 1 spends most on average.

    Customers with equal features are one weighted point, so they stay together.
    Up to ``segments`` different points are segments of their own.  Very many
    points are clustered by the cells they lie in, as long as the distances
    within cells are under a hundredth of those within segments; then every
    customer goes to the nearest centre.
    """
    spark = sold_order.sparkSession
    customers = write_table(customer_features(sold_order), run_folder(spark, "customer-features"))
    features = [c for c in customers.columns if c.endswith("_feature")]
    points = customers.groupBy(*features).agg(F.count("*").cast("double").alias("weight"))
    different = points.count()
    if different <= segments:
        labelled = points.withColumn("cluster", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*features)))
        dealt = customers.join(labelled.select(*features, "cluster"), features)
    else:
        vectors, model = VectorAssembler(inputCols=features, outputCol="features"), None
        if different > MOST_POINTS:
            cells = write_table(feature_cells(points, features), run_folder(spark, "customer-cells"))
            model = _tightest(cells, vectors, segments)
            if cells.agg(F.sum("spread")).first()[0] > model.summary.trainingCost / 100:
                model = None
        model = model or _tightest(points, vectors, segments)
        dealt = model.transform(vectors.transform(customers)).withColumnRenamed("prediction", "cluster")
    order = dealt.groupBy("cluster").agg(F.avg("total8").alias("average")).withColumn("segment", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("average"), "cluster")))
    return dealt.join(order, "cluster").select("customer_number", "recency_days", "checkouts", "total8", "segment")
