"""Effects judged against what would have happened anyway.

A rise in spend or purchases around a programme or campaign may only be the
season. These reports set it against the same days, or the same hours of the week,
of customers and visits that the measure didn't reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import DEFAULT_CODES, WALK_IN, EventCodes, flag_any
from basketlens.operators.campaigns import CAMPAIGNS_SQL, _in_window, campaign_days
from basketlens.operators.retail import first_join_dates


def loyalty_programme_effect(sales: DataFrame, menu: DataFrame, members: DataFrame,
                             days: int = 28, walk_in: str = WALK_IN) -> DataFrame:
    """Per month of joining: how members' spend changed, and how that of customers
    outside the programme changed over the same days (difference in differences).

    The change around a date is the spend of the ``days`` days from it on, minus
    that of the ``days`` days before it. Only members whose days all lie within the
    sales are judged, those who bought nothing included. ``other_change`` averages
    the others' change over the members' join dates, a date as often as members joined
    on it, and is NULL without others.

    Sales are first summed per customer and day. Members meet only the days around
    their own date; the others are reduced to one total per day.
    """
    of_customers = F.col("customer_id").isNotNull() & (F.col("customer_id") != walk_in)
    spend = (sales.where(of_customers).join(menu.select("product_id", "price"), "product_id")
             .groupBy("customer_id", "order_date").agg(F.sum("price").alias("spend")))
    enrolled = members.where(of_customers)
    first, last = (sales.agg(f("order_date")).scalar() for f in (F.min, F.max))
    joined = first_join_dates(enrolled).where((F.date_sub("join_date", days) >= first) & (F.date_add("join_date", days - 1) <= last))
    offset = F.datediff("order_date", "join_date")
    change = F.sum(F.when(offset >= 0, F.col("spend")).otherwise(-F.col("spend")))

    own = (joined.join(spend, "customer_id").where(offset.between(-days, days - 1))
           .groupBy("customer_id").agg(change.alias("change")))
    per_date = (joined.join(own, "customer_id", "left").groupBy("join_date")
                .agg(F.count(F.lit(1)).alias("members"), F.coalesce(F.sum("change"), F.lit(0)).alias("change")))

    known = enrolled.select("customer_id").distinct()
    n_others = sales.where(of_customers).select("customer_id").distinct().join(known, "customer_id", "left_anti").agg(F.count(F.lit(1))).scalar()
    daily = spend.join(known, "customer_id", "left_anti").groupBy("order_date").agg(F.sum("spend").alias("spend"))
    around = per_date.select("join_date", F.explode(F.sequence(F.date_sub("join_date", days), F.date_add("join_date", days - 1))).alias("order_date"))
    others = around.join(daily, "order_date").groupBy("join_date").agg(change.alias("others"))

    mean = lambda total: F.sum(total) / F.sum("members")
    result = (per_date.join(others, "join_date", "left").groupBy(F.trunc("join_date", "month").alias("join_month"))
              .agg(F.sum("members").alias("members"), mean(F.col("change")).alias("own"),
                   mean(F.coalesce("others", F.lit(0)) * F.col("members")).alias("others")))
    other_change = F.try_divide("others", n_others)
    return result.select("join_month", "members", F.round("own", 6).alias("member_change"),
                         F.round(other_change, 6).alias("other_change"), F.round(F.col("own") - other_change, 6).alias("effect"))


def campaign_uplift_same_weeks(events: DataFrame, campaigns: DataFrame, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Per campaign: the purchase rate of its visits, and the rate to expect from
    visits in no campaign that started on the same weekdays at the same hours.

    Visits and campaign windows are those of ``campaign_uplift``. A campaign's visits
    that started in an hour of the week without any visit outside campaigns are left out.
    The events are read once, and visits are reduced to counts per campaign and hour
    of the week before the two groups meet.
    """
    visits = (events.where(F.col("visit_id").isNotNull()).groupBy("visit_id")
              .agg(F.min("event_time").alias("start"), flag_any(F.col("event_type") == codes.purchase).alias("buy"))
              .where(F.col("start").isNotNull()))
    start = F.col("start")
    days = campaign_days(campaigns)
    placed = (visits.join(days, (F.to_date(start) == F.col("_day")) & _in_window(start, False), "left")
              .select("visit_id", "buy", "campaign_name", F.col("_day").isNull().alias("control"),
                      F.weekday("start").alias("weekday"), F.hour("start").alias("hour")).distinct())
    slots = placed.groupBy("control", "campaign_name", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("buy").alias("buyers"))
    usual = slots.where("control").select("weekday", "hour", (100 * F.col("buyers") / F.col("visits")).alias("rate"))
    judged = slots.where("not control").join(usual, ["weekday", "hour"]).groupBy("campaign_name").agg(
        F.sum("visits").alias("visits"), (100 * F.sum("buyers") / F.sum("visits")).alias("rate"),
        (F.sum(F.col("visits") * F.col("rate")) / F.sum("visits")).alias("expected"))
    return judged.select("campaign_name", "visits", F.round("rate", 6).alias("purchase_rate_percent"),
                         F.round("expected", 6).alias("expected_rate_percent"), F.round(F.col("rate") - F.col("expected"), 6).alias("uplift_points"))


# --- Reference SQL (DuckDB) ---------------------------------------------------

LOYALTY_PROGRAMME_EFFECT_SQL = f"""
WITH s AS (SELECT * FROM restaurant_sales WHERE customer_id <> '{WALK_IN}'),
paid AS (SELECT s.customer_id, s.order_date, m.price FROM s JOIN menu m USING (product_id)),
others AS (SELECT DISTINCT customer_id FROM s WHERE customer_id NOT IN (SELECT customer_id FROM loyalty_members)),
j AS (SELECT customer_id, min(join_date) AS d FROM loyalty_members
      WHERE customer_id <> '{WALK_IN}' AND join_date IS NOT NULL GROUP BY customer_id
      HAVING min(join_date) - 28 >= (SELECT min(order_date) FROM restaurant_sales)
         AND min(join_date) + 27 <= (SELECT max(order_date) FROM restaurant_sales)),
own AS (SELECT j.customer_id, j.d, coalesce(sum(CASE WHEN p.order_date >= j.d THEN price ELSE -price END), 0) AS change
        FROM j LEFT JOIN paid p ON p.customer_id = j.customer_id AND p.order_date BETWEEN j.d - 28 AND j.d + 27 GROUP BY 1, 2),
outside AS (SELECT x.d, coalesce(sum(CASE WHEN p.order_date >= x.d THEN price ELSE -price END), 0)
                          / nullif((SELECT count(*) FROM others), 0) AS change
            FROM (SELECT DISTINCT d FROM j) x
            LEFT JOIN (SELECT * FROM paid WHERE customer_id IN (SELECT customer_id FROM others)) p
              ON p.order_date BETWEEN x.d - 28 AND x.d + 27 GROUP BY 1)
SELECT CAST(date_trunc('month', own.d) AS DATE) AS join_month, count(*) AS members, round(avg(own.change), 6) AS member_change,
       round(avg(outside.change), 6) AS other_change, round(avg(own.change) - avg(outside.change), 6) AS effect
FROM own JOIN outside USING (d) GROUP BY 1
"""

CAMPAIGN_UPLIFT_SAME_WEEKS_SQL = f"""
WITH camp AS ({CAMPAIGNS_SQL}),
v AS (SELECT visit_id, min(event_time) AS t, max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS buy
      FROM web_events WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING min(event_time) IS NOT NULL),
inside AS (SELECT DISTINCT c.campaign_name, v.* FROM v JOIN camp c ON c.start_date <= v.t AND v.t <= c.end_date),
slot AS (SELECT dayofweek(t) AS d, hour(t) AS h, 100.0 * avg(buy) AS rate FROM v
         WHERE visit_id NOT IN (SELECT visit_id FROM inside) GROUP BY 1, 2)
SELECT campaign_name, count(*) AS visits, round(100.0 * avg(buy), 6) AS purchase_rate_percent,
       round(avg(rate), 6) AS expected_rate_percent, round(100.0 * avg(buy) - avg(rate), 6) AS uplift_points
FROM inside JOIN slot ON dayofweek(t) = d AND hour(t) = h GROUP BY 1
"""
