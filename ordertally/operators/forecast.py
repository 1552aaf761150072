"""Weekly demand per warehouse item: a forecast, with the demand that followed beside it.

An item's forecast blends three averages of its past: that of the last year,
that of the last quarter, and the yearly average over all items, on which sparse
items lean.  How much the latter two weigh is fitted to earlier forecasts made
the same way, whose following weeks are known by now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordertally.functions.rows import row_digest

YEAR, QUARTER = 52, 13
#: Earlier forecasts that the weights are fitted to.
TRIALS = 4


def weekly_demand(sales_details: DataFrame) -> DataFrame:
    """Quantity per item and week (named by its Monday), cancelled lines included, exact repeats counted once."""
    lines = sales_details.where("order_date is not null and item is not null").select(
        row_digest(sales_details).alias("digest"), F.rtrim("item").alias("item"), F.date_trunc("week", "order_date").cast("date").alias("week"), "order_date", "quantity")
    once = lines.groupBy("digest", "item", "week", "order_date", "quantity").agg(F.lit(1))
    return once.groupBy("item", "week").agg(F.sum("quantity").cast("decimal(38,4)").alias("quantity"))


def _average(start: dt.date, weeks: int) -> Column:
    """The average weekly demand in ``weeks`` weeks from ``start`` on."""
    inside = (F.col("week") >= F.lit(start)) & (F.col("week") < F.lit(start + dt.timedelta(weeks=weeks)))
    return F.coalesce(F.sum(F.when(inside, F.col("quantity").cast("double"))), F.lit(0.0)) / weeks


def _blend(sums: list[Row | dict], ridge: float = 1e-3) -> tuple[float, float]:
    """Weights of the recent and the pooled average, neither below 0 nor together above 1, with the least squared error."""
    rr = rp = pp = ra = pa = 0.0
    for s in sums:
        n, pooled = s["n"], s["year"] / s["n"] if s["n"] else 0.0
        rr += s["recent_recent"]
        rp += pooled * s["recent"] - s["year_recent"]
        pp += n * pooled ** 2 - 2 * pooled * s["year"] + s["year_year"]
        ra += s["recent_after"]
        pa += pooled * s["after"] - s["year_after"]
    rr, pp = rr * (1 + ridge) + 1e-9, pp * (1 + ridge) + 1e-9
    free = ((ra * pp - pa * rp) / (rr * pp - rp * rp), (pa * rr - ra * rp) / (rr * pp - rp * rp)) if rr * pp > rp * rp else (0.0, 0.0)
    # the best point is inside the triangle, or else the best one on its edges
    edge = max(0.0, min(1.0, (ra - pa + pp - rp) / (rr + pp - 2 * rp))) if rr + pp > 2 * rp else 0.0
    spots = [free, (max(0.0, min(1.0, ra / rr)), 0.0), (0.0, max(0.0, min(1.0, pa / pp))), (edge, 1 - edge)]
    return min((w for w in spots if min(w) >= 0 and sum(w) <= 1 + 1e-12),
               key=lambda w: w[0] ** 2 * rr + 2 * w[0] * w[1] * rp + w[1] ** 2 * pp - 2 * w[0] * ra - 2 * w[1] * pa)


def item_demand_forecast(sales_details: DataFrame, cutoff: dt.date = dt.date(2018, 4, 30), horizon: int = 8) -> DataFrame:
    """Forecast and actual quantity of each item with a line before ``cutoff`` (a Monday), per week of the horizon.

    Lines from the cutoff on change ``actual_quantity`` only.
    """
    demand = weekly_demand(sales_details)
    past = demand.where(F.col("week") < F.lit(cutoff))
    origins = [cutoff - dt.timedelta(weeks=horizon * k) for k in range(TRIALS + 1)]
    averages = {}
    for k, origin in enumerate(origins):
        averages |= {f"year_{k}": _average(origin - dt.timedelta(weeks=YEAR), YEAR), f"recent_{k}": _average(origin - dt.timedelta(weeks=QUARTER), QUARTER)}
        averages |= {f"after_{k}": _average(origin, horizon)} if k else {}
    items = past.groupBy("item").agg(F.min("week").alias("first"), *[column.alias(name) for name, column in averages.items()])

    sums = []
    for k, origin in enumerate(origins):
        known = F.col("first") < F.lit(origin)
        year = F.col(f"year_{k}")
        recent, after = F.col(f"recent_{k}") - year, (F.col(f"after_{k}") if k else year) - year
        terms = {"n": F.lit(1.0), "year": year, "recent": recent, "after": after, "year_year": year * year, "year_recent": year * recent, "year_after": year * after,
                 "recent_recent": recent * recent, "recent_after": recent * after}
        sums.append(F.struct(*[F.coalesce(F.sum(F.when(known, term)), F.lit(0.0)).alias(name) for name, term in terms.items()]).alias(f"s{k}"))
    now, *trials = items.agg(*sums).first()
    recent_weight, pooled_weight = _blend(trials)
    pooled = now["year"] / now["n"] if now["n"] else 0.0
    year = F.col("year_0")
    forecast = year + recent_weight * (F.col("recent_0") - year) + pooled_weight * (F.lit(pooled) - year)
    weeks = F.array(*[F.lit(cutoff + dt.timedelta(weeks=w)) for w in range(horizon)])
    rows = items.select("item", F.explode(weeks).alias("week"), forecast.alias("forecast_quantity"))
    followed = demand.where((F.col("week") >= F.lit(cutoff)) & (F.col("week") < F.lit(cutoff + dt.timedelta(weeks=horizon))))
    return rows.join(followed, ["item", "week"], "left").select(
        "item", "week", "forecast_quantity", F.coalesce("quantity", F.lit(0)).cast("decimal(38,4)").alias("actual_quantity"))
