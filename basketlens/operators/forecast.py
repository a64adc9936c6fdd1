"""Forecasts from past sales, each with a check of itself.

A forecast proper looks ahead from the last day of sales. Its check makes the same
forecast from the sales up to an earlier day, so that it can be held against what was
really sold since then.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import WALK_IN


def menu_demand_forecast(sales: DataFrame, menu: DataFrame, days: int = 7, weeks: int = 8, prior: float = 50.0) -> DataFrame:
    """Items of each menu product to expect on each of the next ``days`` days (at most 7),
    and, as a check, on the last ``days`` days from the sales before them.

    A product is expected to sell its daily average of the past ``weeks`` weeks,
    times what the weekday adds for the menu as a whole. Its own sales on that weekday
    shift this: the more they are, the more they count; ``prior`` items weigh as much as
    the menu's pattern. Days before the first sale don't count as days without sales.

    Sales are reduced to counts per product and day first; all else is as small as the menu.
    """
    known = sales.join(menu.select("product_id").distinct(), "product_id", "left_semi")
    first, last = (sales.agg(f("order_date")).scalar() for f in (F.min, F.max))
    ahead = F.explode(F.sequence(F.date_sub(last, days - 1), F.date_add(last, days)))
    since = F.greatest(F.date_sub("origin", 7 * weeks - 1), first)
    plan = (known.select("product_id").distinct().select("product_id", ahead.alias("sale_date"))
            .withColumn("origin", F.when(F.col("sale_date") > last, last).otherwise(F.date_sub(last, days)))
            .withColumn("weekday", F.weekday("sale_date")).withColumn("since", since))
    counts = known.where(F.col("order_date").isNotNull()).groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("items"))
    origin = F.explode(F.array(last, F.date_sub(last, days)))
    past = (counts.withColumn("origin", origin).where((F.col("order_date") <= F.col("origin")) & (F.col("order_date") >= since))
            .groupBy("product_id", "origin", F.weekday("order_date").alias("weekday")).agg(F.sum("items").alias("items")))
    totals = past.groupBy("product_id", "origin").agg(F.sum("items").alias("of_product"))
    weekdays = past.groupBy("origin", "weekday").agg(F.sum("items").alias("of_weekday"))
    overall = past.groupBy("origin").agg(F.sum("items").alias("of_total"))
    rows = (plan.join(past, ["product_id", "origin", "weekday"], "left").join(totals, ["product_id", "origin"], "left")
            .join(weekdays, ["origin", "weekday"], "left").join(overall, "origin", "left"))
    n_days = F.datediff("origin", "since") + 1
    n_weekdays = F.greatest(F.lit(0), F.floor(F.datediff(F.date_sub("sale_date", 7), "since") / 7) + 1)
    level = F.coalesce(F.try_divide("of_product", n_days), F.lit(0.0))
    pattern = F.coalesce(F.try_divide(F.coalesce("of_weekday", F.lit(0)) * n_days, F.col("of_total") * n_weekdays), F.lit(1.0))
    own = F.coalesce("items", F.lit(0))
    return rows.select("sale_date", "product_id", F.coalesce(
        F.try_divide(own + prior, n_weekdays + F.try_divide(F.lit(prior), level * pattern)), F.lit(0.0)).alias("forecast_items"))


def customer_value_forecast(sales: DataFrame, menu: DataFrame, walk_in: str = WALK_IN, days: int = 28,
                            half_life: float = 90.0, prior_days: float = 14.0) -> DataFrame:
    """What each customer will spend in the ``days`` days after the last sale, and, as a
    check, in the last ``days`` days from the sales before them.

    A customer is expected to go on at the average daily spend so far. Older days
    count less, half as much after ``half_life`` days, and ``prior_days`` days at the
    average of all customers are added, which keeps short histories from swinging
    the forecast. Customers appear once they have a sale; items that aren't
    on the menu and items without a price are worth nothing.
    """
    first, last = (sales.agg(f("order_date")).scalar() for f in (F.min, F.max))
    dated = sales.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != walk_in) & F.col("order_date").isNotNull())
    lines = dated.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))
    prices = menu.groupBy("product_id").agg(F.sum("price").alias("price"))
    spend = (lines.join(prices, "product_id", "left").groupBy("customer_id", "order_date")
             .agg(F.sum(F.col("n") * F.coalesce("price", F.lit(0))).alias("spend")))
    weight = lambda age: F.pow(F.lit(0.5), age / half_life)
    recent = F.sum(F.col("spend") * weight(F.datediff("from_date", "order_date")))
    past = (spend.withColumn("from_date", F.explode(F.array(F.date_add(last, 1), F.date_sub(last, days - 1))))
            .where(F.col("order_date") < F.col("from_date")).groupBy("customer_id", "from_date").agg(recent.alias("recent")))
    usual = past.groupBy("from_date").agg(F.avg("recent").alias("usual"))
    observed = half_life / math.log(2) * (1 - weight(F.datediff("from_date", first)))
    rate = (F.col("recent") + prior_days * F.col("usual") / observed) / (observed + prior_days)
    return past.join(F.broadcast(usual), "from_date").select("customer_id", "from_date", (days * rate).alias("forecast_spend"))
