"""Visit summaries and campaign attribution.

Visit summary. Events are collapsed per (visit, cookie) *before* they meet
the users table: a kiosk cookie that produces a large share of all events
then contributes one row per visit, not one per event, and the remaining
skew on its join key is split by adaptive skew-join handling. The cart list
of a visit is a small array that is merged, sorted and joined at the end.

Campaign attribution. Campaign windows are expanded to the calendar days they
touch and joined to visits on the day of the visit start, followed by the
exact range test. That turns a nested-loop range join (visits x campaigns)
into a hash join whose cost does not grow with the number of campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions import DEFAULT_CODES, EventCodes, count_where, exact_percent, flag_any
from basketlens.functions.exprs import exact_share
from basketlens.functions.sqltext import pct_sql
from basketlens.operators.funnel import _rollup, visit_product_counts
from basketlens.sources.tables import bounded_broadcast

VISIT_COLUMNS = ["visit_id", "user_id", "visit_start_time", "page_views", "cart_adds",
                 "impression", "click", "purchase", "cart_products"]

_CART_ITEM = T.StructType([T.StructField("seq", T.IntegerType()),
                           T.StructField("name", T.StringType())])


def _cart_string(items: F.Column) -> F.Column:
    """Sorted (seq, name) items -> 'a,b,c', NULL when no named item."""
    names = F.transform(F.array_sort(items), lambda x: x["name"])
    names = F.filter(names, lambda n: n.isNotNull())
    return F.when(F.size(names) > 0, F.array_join(names, ","))


def visit_summary(events: DataFrame, pages: DataFrame, users: DataFrame,
                  codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """One row per (visit_id, user_id) with start time, counters, purchase flag and cart.

    Events reach users through their cookie; events of unknown cookies are
    dropped and a repeated users row counts its cookie twice. Each users row
    whose cookie has no events adds its user to the NULL-visit group.
    """
    etype = F.col("event_type")
    named = (events.where(F.col("cookie_id").isNotNull())
             .select("visit_id", "cookie_id", "page_id", "event_type", "sequence_number", "event_time")
             .join(pages.select("page_id", "page_name"), "page_id", "left"))
    cart_item = F.when(etype == codes.cart_add,
                       F.struct(F.col("sequence_number").alias("seq"), F.col("page_name").alias("name")))
    per_cookie = named.groupBy("visit_id", "cookie_id").agg(
        F.min("event_time").alias("start"),
        count_where(etype == codes.view).alias("views"),
        count_where(etype == codes.cart_add).alias("adds"),
        count_where(etype == codes.impression).alias("imps"),
        count_where(etype == codes.click).alias("clicks"),
        flag_any(etype == codes.purchase).alias("buy"),
        F.collect_list(cart_item).alias("cart"))

    links = users.select("user_id", "cookie_id").where(F.col("cookie_id").isNotNull())
    matched = per_cookie.join(links, "cookie_id").drop("cookie_id")

    seen = events.where(F.col("cookie_id").isNotNull()).select("cookie_id").distinct()
    unused = (links.join(seen, "cookie_id", "left_anti")
              .select(F.lit(None).cast("string").alias("visit_id"),
                      F.lit(None).cast("timestamp_ntz").alias("start"),
                      F.lit(0).cast("long").alias("views"), F.lit(0).cast("long").alias("adds"),
                      F.lit(0).cast("long").alias("imps"), F.lit(0).cast("long").alias("clicks"),
                      F.lit(0).cast("int").alias("buy"),
                      F.array().cast(T.ArrayType(_CART_ITEM)).alias("cart"),
                      "user_id"))
    rows = matched.unionByName(unused)
    return (rows.groupBy("visit_id", "user_id")
            .agg(F.min("start").alias("visit_start_time"),
                 F.sum("views").cast("long").alias("page_views"),
                 F.sum("adds").cast("long").alias("cart_adds"),
                 F.sum("imps").cast("long").alias("impression"),
                 F.sum("clicks").cast("long").alias("click"),
                 F.max("buy").cast("int").alias("purchase"),
                 _cart_string(F.flatten(F.collect_list("cart"))).alias("cart_products"))
            .select(*VISIT_COLUMNS))


def campaign_days(campaigns: DataFrame, whole_end_day: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per campaign row and calendar day its window touches.

    Columns: campaign_name, start_date, end_date, _upper (exclusive upper
    bound when ``whole_end_day``), _day, and ``more`` columns of the campaigns.
    The days are broadcast only if a count proves them few.
    """
    upper = F.date_add(F.to_date("end_date"), 1).cast("timestamp_ntz")
    out = campaigns.select("campaign_name", "start_date", "end_date", *more)
    if whole_end_day:
        out = out.withColumn("_upper", upper)
    first, last = F.to_date("start_date"), F.to_date("end_date")
    return bounded_broadcast(out.where(first <= last).withColumn("_day", F.explode(F.sequence(first, last))))


def _in_window(t: F.Column, whole_end_day: bool) -> F.Column:
    if whole_end_day:
        return (F.col("start_date") <= t) & (t < F.col("_upper"))
    return (F.col("start_date") <= t) & (t <= F.col("end_date"))


def match_campaigns(visits: DataFrame, campaigns: DataFrame, how: str = "inner",
                    whole_end_day: bool = False) -> DataFrame:
    """Join visits to the campaigns whose window holds their start. With ``how="left"``
    every other visit stays once, with a NULL ``_day``."""
    t = F.col("visit_start_time")
    return visits.join(campaign_days(campaigns, whole_end_day),
                       (F.to_date(t) == F.col("_day")) & _in_window(t, whole_end_day), how)


def campaign_visits(visits: DataFrame, campaigns: DataFrame, keep_unattributed: bool = False,
                    whole_end_day: bool = False) -> DataFrame:
    """Visit summaries with the name of every campaign whose window holds the start.

    By default visits in no campaign are dropped and overlapping or repeated
    campaign rows give one row each. ``keep_unattributed=True`` keeps visits
    (with a visit id) that match no campaign, with a NULL campaign name.
    ``whole_end_day=True`` lets a campaign run until the midnight after its
    end date.
    """
    if keep_unattributed:
        visits = visits.where(F.col("visit_id").isNotNull())
    return (match_campaigns(visits, campaigns, "left" if keep_unattributed else "inner", whole_end_day)
            .select(*VISIT_COLUMNS, "campaign_name"))


def visit_campaigns(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct (visit_id, campaign_name) for visits starting inside a campaign.

    A visit's start is the earliest event time of its rows; repeated
    campaign rows count once.
    """
    starts = (events.where(F.col("visit_id").isNotNull())
              .groupBy("visit_id").agg(F.min("event_time").alias("visit_start_time")))
    t = F.col("visit_start_time")
    days = campaign_days(campaigns)
    return (starts.join(days, (F.to_date(t) == F.col("_day")) & _in_window(t, False))
            .select("visit_id", "campaign_name").distinct())


def campaign_product_funnel(events: DataFrame, pages: DataFrame, campaigns: DataFrame,
                            codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """The product funnel per campaign, over the visits that started inside it."""
    pairs = visit_product_counts(events, pages, codes=codes)
    in_campaign = pairs.join(visit_campaigns(events, campaigns), "visit_id")
    out = _rollup(in_campaign.withColumn("_key", F.struct("campaign_name", "product")),
                  "_key", count_repeats=False)
    return out.select("_key.campaign_name", "_key.product",
                      "page_view", "cart_adds", "abandoned", "purchases")


def campaign_performance(analysis: DataFrame) -> DataFrame:
    """Per campaign: visits, users, purchase rate and ad engagement.

    ``analysis`` is the campaign analysis table (visit summary rows with a
    campaign name). All counts come from one aggregate, so it is computed once.
    """
    visits_with = lambda condition: F.count_distinct(F.when(condition, F.col("visit_id")))
    counts = analysis.groupBy("campaign_name").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("user_id").alias("users"),
        visits_with(F.col("purchase") == 1).alias("purchase_visits"),
        visits_with(F.col("impression") > 0).alias("impression_visits"),
        visits_with(F.col("click") > 0).alias("click_visits"))
    return (counts
            .select("campaign_name", "visits", "users", "purchase_visits",
                    exact_percent(F.col("purchase_visits"), F.col("visits")).alias("purchase_rate_percent"),
                    "impression_visits", "click_visits"))


def campaign_promoted_products(events: DataFrame, pages: DataFrame, campaigns: DataFrame,
                               codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Per campaign, the funnel of the products it promotes (1) and of all others (0),
    over the visits that started inside its window.

    A campaign row promotes the product ids of its range ``a-b``, ends included;
    an empty range promotes none. Rows that share a name promote the products of
    each row whose window holds the visit's start.
    """
    bound = lambda i: F.regexp_extract("products", r"^\s*(\d+)\s*-\s*(\d+)\s*$", i).try_cast("int")
    ranges = campaigns.withColumn("range", F.struct(bound(1).alias("low"), bound(2).alias("high")))
    visits = events.where(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.min("event_time").alias("start"), flag_any(F.col("event_type") == codes.purchase).alias("buy"))
    t = F.col("start")
    inside = (visits.join(campaign_days(ranges, more=("range",)), (F.to_date(t) == F.col("_day")) & _in_window(t, False))
              .groupBy("visit_id", "campaign_name").agg(F.max("buy").alias("buy"), F.collect_set("range").alias("ranges")))
    products = pages.where(F.col("product_id").isNotNull()).select("page_id", "product_id")
    pairs = events.where(F.col("visit_id").isNotNull()).join(products, "page_id").groupBy("visit_id", "product_id").agg(
        count_where(F.col("event_type") == codes.view).alias("views"),
        count_where(F.col("event_type") == codes.cart_add).alias("adds"))
    promoted = F.exists("ranges", lambda r: F.coalesce(F.col("product_id").between(r["low"], r["high"]), F.lit(False)))
    single = F.col("adds") == 1
    return (pairs.join(inside, "visit_id").groupBy("campaign_name", promoted.cast("int").alias("promoted"))
            .agg(F.sum("views").alias("page_view"), F.sum("adds").alias("cart_adds"),
                 count_where(single & (F.col("buy") == 0)).alias("abandoned"),
                 count_where(single & (F.col("buy") == 1)).alias("purchases"))
            .withColumn("view_to_purchase_percent", exact_percent(F.col("purchases"), F.col("page_view"))))


def campaign_uplift(events: DataFrame, campaigns: DataFrame,
                    codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Per campaign: purchase rate of visits that started inside its window,
    against the rate of visits that started inside no campaign window.

    A visit is a non-NULL visit id with a start (its earliest event time); it
    is purchasing if any of its rows is a purchase. Campaign rows sharing a
    name pool their visits. ``uplift_points`` is the campaign's rate minus
    the baseline rate, both as shown (rounded to two places). The baseline
    is one pair of counts computed by a global aggregate.
    """
    visits = (events.where(F.col("visit_id").isNotNull())
              .groupBy("visit_id")
              .agg(F.min("event_time").alias("visit_start_time"),
                   flag_any(F.col("event_type") == codes.purchase).alias("buy"))
              .where(F.col("visit_start_time").isNotNull()))
    t = F.col("visit_start_time")
    inside = (visits.join(campaign_days(campaigns), (F.to_date(t) == F.col("_day")) & _in_window(t, False))
              .select("campaign_name", "visit_id", "buy").distinct())
    per_campaign = inside.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("buy").cast("long").alias("purchase_visits"))
    base = (visits.join(inside.select("visit_id"), "visit_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("buy"), F.lit(0)).alias("b")).first())
    n, b = F.lit(int(base["n"])).cast("long"), F.lit(int(base["b"])).cast("long")
    rate = F.round(exact_share(F.col("purchase_visits"), F.col("visits")), 2)
    base_rate = F.round(exact_share(b, n), 2)
    return per_campaign.select(
        "campaign_name", "visits", "purchase_visits",
        rate.cast("double").alias("purchase_rate_percent"),
        n.alias("baseline_visits"), b.alias("baseline_purchase_visits"),
        base_rate.cast("double").alias("baseline_purchase_rate_percent"),
        (rate - base_rate).cast("double").alias("uplift_points"))


# --- Reference SQL (DuckDB) ---------------------------------------------------

VISIT_SUMMARY_SQL = """
WITH ev AS (
  SELECT e.visit_id, u.user_id, e.event_time, e.event_type, e.sequence_number, h.page_name
  FROM web_events e JOIN site_users u ON e.cookie_id = u.cookie_id
  LEFT JOIN page_hierarchy h ON e.page_id = h.page_id),
g AS (
  SELECT visit_id, user_id, min(event_time) AS visit_start_time,
         count(*) FILTER (WHERE event_type = 1) AS page_views,
         count(*) FILTER (WHERE event_type = 2) AS cart_adds,
         count(*) FILTER (WHERE event_type = 4) AS impression,
         count(*) FILTER (WHERE event_type = 5) AS click,
         CAST(max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS INTEGER) AS purchase,
         string_agg(CASE WHEN event_type = 2 THEN page_name END, ','
                    ORDER BY sequence_number, page_name) AS cart_products
  FROM ev GROUP BY visit_id, user_id),
unused AS (
  SELECT DISTINCT user_id FROM site_users u
  WHERE cookie_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM web_events e WHERE e.cookie_id = u.cookie_id))
SELECT * FROM g
UNION ALL
SELECT NULL, x.user_id, NULL, 0, 0, 0, 0, 0, NULL FROM unused x
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.visit_id IS NULL AND g.user_id IS NOT DISTINCT FROM x.user_id)
"""

# Campaign bounds parsed from 'MM/dd/yyyy H:mm' text; unparseable rows vanish.
CAMPAIGNS_SQL = """
SELECT campaign_id, nullif(products, '') AS products, campaign_name,
       try_strptime(start_date, '%m/%d/%Y %H:%M') AS start_date,
       try_strptime(end_date, '%m/%d/%Y %H:%M') AS end_date
FROM campaign_identifier
WHERE try_strptime(start_date, '%m/%d/%Y %H:%M') IS NOT NULL
  AND try_strptime(end_date, '%m/%d/%Y %H:%M') IS NOT NULL
"""


def _with_visits(body: str) -> str:
    return f"WITH visits AS (\n{VISIT_SUMMARY_SQL}\n), camp AS (\n{CAMPAIGNS_SQL}\n)\n{body}"


CAMPAIGN_ANALYSIS_SQL = _with_visits(
    "SELECT v.*, c.campaign_name FROM visits v JOIN camp c "
    "ON c.start_date <= v.visit_start_time AND v.visit_start_time <= c.end_date")

CAMPAIGN_VISITS_KEEP_UNATTRIBUTED_SQL = _with_visits(
    "SELECT v.*, c.campaign_name FROM visits v LEFT JOIN camp c "
    "ON c.start_date <= v.visit_start_time AND v.visit_start_time <= c.end_date "
    "WHERE v.visit_id IS NOT NULL")

CAMPAIGN_VISITS_WHOLE_END_DAY_SQL = _with_visits(
    "SELECT v.*, c.campaign_name FROM visits v JOIN camp c "
    "ON c.start_date <= v.visit_start_time "
    "AND v.visit_start_time < CAST(CAST(c.end_date AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)")

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH a AS ({CAMPAIGN_ANALYSIS_SQL})
SELECT campaign_name, count(DISTINCT visit_id) AS visits, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN purchase = 1 THEN visit_id END) AS purchase_visits,
       {pct_sql('count(DISTINCT CASE WHEN purchase = 1 THEN visit_id END)', 'count(DISTINCT visit_id)')}
         AS purchase_rate_percent,
       count(DISTINCT CASE WHEN impression > 0 THEN visit_id END) AS impression_visits,
       count(DISTINCT CASE WHEN click > 0 THEN visit_id END) AS click_visits
FROM a GROUP BY campaign_name
"""

CAMPAIGN_PRODUCT_FUNNEL_SQL = f"""
WITH camp AS ({CAMPAIGNS_SQL}),
starts AS (SELECT visit_id, min(event_time) AS t FROM web_events WHERE visit_id IS NOT NULL GROUP BY visit_id),
vc AS (SELECT DISTINCT s.visit_id, c.campaign_name FROM starts s JOIN camp c
       ON c.start_date <= s.t AND s.t <= c.end_date),
pp AS (SELECT page_id, page_name AS product FROM page_hierarchy WHERE product_id IS NOT NULL),
pairs AS (
  SELECT e.visit_id, pp.product,
         count(*) FILTER (WHERE e.event_type = 1) AS views,
         count(*) FILTER (WHERE e.event_type = 2) AS adds
  FROM web_events e JOIN pp ON e.page_id = pp.page_id
  WHERE e.visit_id IS NOT NULL GROUP BY e.visit_id, pp.product),
buyers AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3 AND visit_id IS NOT NULL)
SELECT vc.campaign_name, p.product,
       CAST(sum(views) AS BIGINT) AS page_view, CAST(sum(adds) AS BIGINT) AS cart_adds,
       count(*) FILTER (WHERE adds = 1 AND b.visit_id IS NULL) AS abandoned,
       count(*) FILTER (WHERE adds = 1 AND b.visit_id IS NOT NULL) AS purchases
FROM pairs p JOIN vc ON p.visit_id = vc.visit_id LEFT JOIN buyers b ON p.visit_id = b.visit_id
GROUP BY vc.campaign_name, p.product
"""

CAMPAIGN_UPLIFT_SQL = f"""
WITH camp AS ({CAMPAIGNS_SQL}),
v AS (SELECT visit_id, min(event_time) AS t, max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS buy
      FROM web_events WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING min(event_time) IS NOT NULL),
inside AS (SELECT DISTINCT c.campaign_name, v.visit_id, v.buy FROM v JOIN camp c
           ON c.start_date <= v.t AND v.t <= c.end_date),
base AS (SELECT count(*) AS n, coalesce(sum(buy), 0) AS b FROM v
         WHERE visit_id NOT IN (SELECT visit_id FROM inside)),
per AS (SELECT campaign_name, count(*) AS visits, sum(buy) AS purchase_visits FROM inside GROUP BY 1)
SELECT campaign_name, visits, CAST(purchase_visits AS BIGINT) AS purchase_visits,
       {pct_sql('purchase_visits', 'visits')} AS purchase_rate_percent,
       n AS baseline_visits, CAST(b AS BIGINT) AS baseline_purchase_visits,
       {pct_sql('b', 'n')} AS baseline_purchase_rate_percent,
       {pct_sql('purchase_visits', 'visits')} - {pct_sql('b', 'n')} AS uplift_points
FROM per, base
"""
