"""Site traffic: users and cookies, visits, event mix, pages and conversion.

A visit is a distinct non-NULL ``visit_id`` unless an operator says that
NULL forms a visit of its own. Visit-level flags are computed with one
partial aggregate per visit (map-side combine, so a kiosk cookie or a hot
page cannot skew a single task), then summed globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import (DEFAULT_CODES, EventCodes, count_where, exact_percent,
                                  flag_any, int_div)
from basketlens.functions.exprs import exact_round2, exact_share
from basketlens.functions.sqltext import pct_sql


# --- Users and cookies -----------------------------------------------------

def user_count(users: DataFrame) -> DataFrame:
    """Number of distinct non-NULL users."""
    return users.agg(F.count_distinct("user_id").alias("user_count"))


def avg_cookies_per_user(users: DataFrame, exact: bool = False) -> DataFrame:
    """Mean over users (NULL user is a group) of their cookie row count.

    Truncated to a whole number by default, as an integer average does;
    ``exact=True`` gives two decimal places.
    """
    per_user = users.groupBy("user_id").agg(F.count("cookie_id").alias("n"))
    totals = per_user.agg(F.sum("n").alias("s"), F.count(F.lit(1)).alias("g"))
    if exact:
        value = exact_round2(F.try_divide(F.col("s").cast("decimal(20,0)"),
                                          F.col("g").cast("decimal(20,0)")))
    else:
        value = int_div("s", "g")
    return totals.select(value.alias("avg_cookies"))


def cookies_per_user_ratio(users: DataFrame) -> DataFrame:
    """Cookie rows divided by distinct users, truncated."""
    return (users.agg(F.count("cookie_id").alias("c"), F.count_distinct("user_id").alias("u"))
            .select(int_div("c", "u").alias("average_cookies_per_user")))


# --- Visits ------------------------------------------------------------------

def monthly_visits(events: DataFrame, by_year: bool = False) -> DataFrame:
    """Distinct visits per month number (years merged) or per year and month."""
    keys = [F.month("event_time").alias("month")]
    if by_year:
        keys = [F.year("event_time").alias("year")] + keys
    names = ["year", "month"] if by_year else ["month"]
    return (events.groupBy(*keys)
            .agg(F.count_distinct("visit_id").alias("unique_visits"))
            .orderBy(*names))


def event_type_counts(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Events per known type with its name (rows, not visits)."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("no_of_visits"))
    return (counts.join(event_types, "event_type")
            .select("event_type", "event_name", "no_of_visits")
            .orderBy("event_type"))


def _visit_flags(events: DataFrame, **flags) -> DataFrame:
    """One row per visit_id (NULL included) with 0/1 flags for each predicate."""
    return events.groupBy("visit_id").agg(*[flag_any(p).alias(k) for k, p in flags.items()])


def purchase_visit_pct(events: DataFrame, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Percentage of visits with a purchase, to two places."""
    visits = _visit_flags(events.where(F.col("visit_id").isNotNull()),
                          buy=F.col("event_type") == codes.purchase)
    return (visits.agg(F.sum("buy").alias("b"), F.count(F.lit(1)).alias("v"))
            .select(exact_percent(F.col("b"), F.col("v")).alias("percent_visits")))


def named_event_visit_pct(events: DataFrame, event_types: DataFrame, name: str = "Purchase") -> DataFrame:
    """Percentage of visits with an event of the named type, truncated."""
    wanted = event_types.where(F.col("event_name") == name).select("event_type").distinct()
    typed = events.where(F.col("visit_id").isNotNull()).join(
        wanted.withColumn("_hit", F.lit(True)), "event_type", "left")
    visits = _visit_flags(typed, hit=F.col("_hit").isNotNull())
    return (visits.agg(F.sum("hit").alias("h"), F.count(F.lit(1)).alias("v"))
            .select(int_div("100 * h", "v").alias("percentage_purchase")))


def checkout_abandonment(events: DataFrame, checkout_only: bool = False,
                         codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Checkout visits, purchasing visits and 100 - 100 * purchases / checkouts.

    NULL visit_id is one visit. By default purchases count every purchasing
    visit, so the rate can drop below zero; ``checkout_only=True`` counts
    only purchases of visits that checked out.
    """
    visits = _visit_flags(
        events,
        checkout=(F.col("event_type") == codes.view) & (F.col("page_id") == codes.checkout_page),
        buy=F.col("event_type") == codes.purchase)
    bought = (F.col("checkout") * F.col("buy")) if checkout_only else F.col("buy")
    totals = visits.agg(F.sum("checkout").cast("long").alias("total_initiated_checkouts"),
                        F.sum(bought).cast("long").alias("purchases"))
    rate = exact_round2(F.lit(100) - exact_share(F.col("purchases"), F.col("total_initiated_checkouts")))
    return totals.select("total_initiated_checkouts", "purchases", rate.alias("cart_abandonment_rate"))


def ad_impression_effect(events: DataFrame, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Purchase rate of visits that clicked an ad, only saw one, or saw none."""
    visits = _visit_flags(events.where(F.col("visit_id").isNotNull()),
                          click=F.col("event_type") == codes.click,
                          seen=F.col("event_type") == codes.impression,
                          buy=F.col("event_type") == codes.purchase)
    segment = (F.when(F.col("click") == 1, F.lit("clicked"))
               .when(F.col("seen") == 1, F.lit("impression")).otherwise(F.lit("none")))
    return (visits.groupBy(segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("buy").cast("long").alias("purchase_visits"))
            .withColumn("purchase_rate_percent",
                        exact_percent(F.col("purchase_visits"), F.col("visits"))))


# --- Pages and categories ---------------------------------------------------

def top_pages(events: DataFrame, pages: DataFrame, k: int = 3, views_only: bool = False,
              codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Top ``k`` page ids by distinct visits (or by view events), then named.

    The limit is applied before the page lookup, so an unknown page keeps its
    place and then drops out.
    """
    if views_only:
        per_page = events.groupBy("page_id").agg(
            count_where(F.col("event_type") == codes.view).alias("total_views"))
    else:
        per_page = events.groupBy("page_id").agg(F.count_distinct("visit_id").alias("total_views"))
    top = per_page.orderBy(F.desc("total_views"), F.col("page_id").asc_nulls_last()).limit(k)
    return (top.join(pages.select("page_id", "page_name"), "page_id")
            .select("page_id", "page_name", "total_views")
            .orderBy(F.desc("total_views"), "page_id"))


def category_engagement(events: DataFrame, pages: DataFrame, product_events: bool = False,
                        codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Per product category, visits (or events) that viewed it and added from it.

    By default every known page joins and pages without a category form one
    NULL group; ``product_events=True`` counts view and add events on product
    pages only.
    """
    lookup = pages
    if product_events:
        lookup = pages.where(F.col("product_id").isNotNull())
    joined = events.select("visit_id", "page_id", "event_type").join(
        lookup.select("page_id", "product_category"), "page_id")
    if product_events:
        return joined.groupBy("product_category").agg(
            count_where(F.col("event_type") == codes.view).alias("no_of_views"),
            count_where(F.col("event_type") == codes.cart_add).alias("cart_adds"))
    # Collapse to one row per (category, visit) first so the two distinct
    # counts need a single shuffle instead of an Expand per measure.
    per_visit = joined.groupBy("product_category", "visit_id").agg(
        flag_any(F.col("event_type") == codes.view).alias("v"),
        flag_any(F.col("event_type") == codes.cart_add).alias("a"))
    has_visit = F.col("visit_id").isNotNull()
    return per_visit.groupBy("product_category").agg(
        count_where(has_visit & (F.col("v") == 1)).alias("no_of_views"),
        count_where(has_visit & (F.col("a") == 1)).alias("cart_adds"))


def top_purchased_products(events: DataFrame, pages: DataFrame, k: int = 3, carted_only: bool = False,
                           codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Top ``k`` products by purchasing visits that touched (or carted) them."""
    buyers = (events.where((F.col("event_type") == codes.purchase) & F.col("visit_id").isNotNull())
              .select("visit_id").distinct())
    touched = events.select("visit_id", "page_id", "event_type")
    if carted_only:
        touched = touched.where(F.col("event_type") == codes.cart_add)
    products = pages.where(F.col("product_id").isNotNull()).select("page_id", "product_id", "page_name")
    hits = (touched.join(products, "page_id")
            .select("visit_id", "product_id", "page_name").distinct()
            .join(buyers, "visit_id", "left_semi"))
    return (hits.groupBy("product_id", "page_name").agg(F.count(F.lit(1)).alias("purchase_count"))
            .orderBy(F.desc("purchase_count"), "product_id", "page_name").limit(k))


def daily_traffic_kpis(events: DataFrame, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Per calendar date: events, visits, purchasing visits and their share."""
    dated = events.where(F.col("event_time").isNotNull()).withColumn(
        "event_date", F.to_date("event_time"))
    per_visit = dated.groupBy("event_date", "visit_id").agg(
        F.count(F.lit(1)).alias("n"), flag_any(F.col("event_type") == codes.purchase).alias("buy"))
    has_visit = F.col("visit_id").isNotNull()
    return (per_visit.groupBy("event_date")
            .agg(F.sum("n").cast("long").alias("events"),
                 count_where(has_visit).alias("visits"),
                 count_where(has_visit & (F.col("buy") == 1)).alias("purchase_visits"))
            .withColumn("purchase_visit_percent",
                        exact_percent(F.col("purchase_visits"), F.col("visits"))))


def user_activity_summary(events: DataFrame, users: DataFrame,
                          codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Per registered user: cookies, visits, purchasing visits, first and last event.

    Events are first collapsed per (cookie, visit), which bounds the rows of
    a kiosk cookie by its visits; only then are they joined to the users. The
    inner join lets Spark split that cookie; users without events are added last.
    """
    links = users.where(F.col("user_id").isNotNull()).select("user_id", "cookie_id").distinct()
    per_visit = (events.where(F.col("cookie_id").isNotNull())
                 .groupBy("cookie_id", "visit_id")
                 .agg(flag_any(F.col("event_type") == codes.purchase).alias("buy"),
                      F.min("event_time").alias("first_t"), F.max("event_time").alias("last_t")))
    activity = per_visit.join(links, "cookie_id").groupBy("user_id").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct(F.when(F.col("buy") == 1, F.col("visit_id"))).alias("purchase_visits"),
        F.min("first_t").alias("first_event_time"),
        F.max("last_t").alias("last_event_time"))
    cookies = links.groupBy("user_id").agg(F.count("cookie_id").alias("cookies"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return cookies.join(activity, "user_id", "left").select(
        "user_id", "cookies", zero("visits"), zero("purchase_visits"), "first_event_time", "last_event_time")


def _user_links(users: DataFrame) -> DataFrame:
    return users.where("user_id is not null and cookie_id is not null").select("user_id", "cookie_id").distinct()


def user_retention_cohorts(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per month of first activity and number of months later: how many of the
    cohort's users were active then, up to the last month with any activity.

    Events are reduced to (cookie, month) before they meet the users, and to one
    row per cohort, with its counts by month, before the months are laid out.
    """
    months = (events.where("event_time is not null and cookie_id is not null")
              .select("cookie_id", F.trunc(F.to_date("event_time"), "month").alias("month")).distinct())
    active = months.join(_user_links(users), "cookie_id").select("user_id", "month").distinct()
    number = lambda c: F.year(c) * 12 + F.month(c)
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    counts = joined.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("cohort_month").agg(
        F.sum(F.when(F.col("month") == F.col("cohort_month"), F.col("n"))).alias("cohort_users"),
        F.map_from_entries(F.collect_list(F.struct(number("month") - number("cohort_month"), "n"))).alias("by_month"),
        F.max(number("month")).alias("latest"))
    latest = F.max("latest").over(Window.partitionBy(F.lit(1)))  # one row per cohort month
    return (cohorts.withColumn("latest", latest)
            .withColumn("months_later", F.explode(F.sequence(F.lit(0), F.col("latest") - number("cohort_month"))))
            .withColumn("active_users", F.coalesce(F.try_element_at("by_month", "months_later"), F.lit(0)).cast("long"))
            .select("cohort_month", "months_later", "cohort_users", "active_users",
                    exact_percent(F.col("active_users"), F.col("cohort_users")).alias("retention_percent")))


def last_ad_click_attribution(events: DataFrame, users: DataFrame, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Per user and purchasing visit: the user's last ad click at or before the
    purchase, in any visit and on any of the user's cookies (NULL if none).

    The last click is looked up within the day of the purchase, and otherwise
    taken from the last earlier day with a click, so that no task has to sort
    all events of a busy shared browser.
    """
    links = _user_links(users)
    timed = events.where("event_time is not null and cookie_id is not null")
    bought = (timed.where((F.col("event_type") == codes.purchase) & F.col("visit_id").isNotNull())
              .groupBy("cookie_id", "visit_id").agg(F.min("event_time").alias("time"))
              .join(links, "cookie_id").groupBy("user_id", "visit_id").agg(F.min("time").alias("time")))
    clicks = (timed.where(F.col("event_type") == codes.click)
              .groupBy("cookie_id", F.col("event_time").alias("time")).agg(F.min("page_id").alias("page_id"))
              .join(links, "cookie_id").groupBy("user_id", "time").agg(F.min("page_id").alias("page_id"))
              .select("user_id", "time", F.struct("time", "page_id").alias("click")))
    rows = bought.unionByName(clicks, allowMissingColumns=True).withColumn("day", F.to_date("time"))
    same_day = (Window.partitionBy("user_id", "day").orderBy("time")
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("today", F.max("click").over(same_day)).where("visit_id is not null")
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("user_id", "day").agg(F.max("click").alias("click"))
            .select("user_id", "day", F.max("click").over(earlier_days).alias("before")))
    last = F.coalesce("today", "before")
    return found.join(days, ["user_id", "day"]).select(
        "user_id", "visit_id", F.col("time").alias("purchase_time"),
        last["time"].alias("click_time"), last["page_id"].alias("click_page_id"))


def page_transitions(events: DataFrame) -> DataFrame:
    """Counts of moves from page to page at consecutive sequence numbers of a visit.

    Uses distinct (visit, sequence number, page) triples; a step s -> s + 1
    is found by an equi-join on (visit, s + 1), so no visit is ever gathered
    into one task.
    """
    steps = (events.select("visit_id", "sequence_number", "page_id")
             .where(F.col("visit_id").isNotNull() & F.col("sequence_number").isNotNull()
                    & F.col("page_id").isNotNull())
             .distinct())
    nxt = steps.select("visit_id", (F.col("sequence_number") - 1).alias("sequence_number"),
                       F.col("page_id").alias("to_page_id"))
    return (steps.join(nxt, ["visit_id", "sequence_number"])
            .groupBy(F.col("page_id").alias("from_page_id"), "to_page_id")
            .agg(F.count(F.lit(1)).alias("transitions")))


# --- Reference SQL (DuckDB) ---------------------------------------------------

USER_COUNT_SQL = "SELECT count(DISTINCT user_id) AS user_count FROM site_users"

AVG_COOKIES_PER_USER_SQL = """
SELECT CAST(sum(n) // count(*) AS BIGINT) AS avg_cookies
FROM (SELECT user_id, count(cookie_id) AS n FROM site_users GROUP BY user_id)
"""

AVG_COOKIES_PER_USER_EXACT_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST((200 * sum(n) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS avg_cookies
FROM (SELECT user_id, count(cookie_id) AS n FROM site_users GROUP BY user_id)
"""

COOKIES_PER_USER_RATIO_SQL = """
SELECT CAST(count(cookie_id) // nullif(count(DISTINCT user_id), 0) AS BIGINT) AS average_cookies_per_user
FROM site_users
"""

MONTHLY_VISITS_SQL = """
SELECT CAST(month(event_time) AS INTEGER) AS month, count(DISTINCT visit_id) AS unique_visits
FROM web_events GROUP BY 1 ORDER BY 1
"""

MONTHLY_VISITS_BY_YEAR_SQL = """
SELECT CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       count(DISTINCT visit_id) AS unique_visits
FROM web_events GROUP BY 1, 2 ORDER BY 1, 2
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT e.event_type, i.event_name, count(*) AS no_of_visits
FROM web_events e JOIN event_identifier i ON e.event_type = i.event_type
GROUP BY e.event_type, i.event_name ORDER BY e.event_type
"""

PURCHASE_VISIT_PCT_SQL = f"""
SELECT {pct_sql('count(DISTINCT visit_id) FILTER (WHERE event_type = 3)', 'count(DISTINCT visit_id)')}
       AS percent_visits
FROM web_events WHERE visit_id IS NOT NULL
"""

NAMED_EVENT_VISIT_PCT_SQL = """
SELECT CAST((100 * count(DISTINCT CASE WHEN i.event_name = 'Purchase' THEN e.visit_id END))
            // nullif(count(DISTINCT e.visit_id), 0) AS BIGINT) AS percentage_purchase
FROM web_events e LEFT JOIN event_identifier i ON e.event_type = i.event_type
WHERE e.visit_id IS NOT NULL
"""

_CHECKOUT_VISITS_SQL = """
WITH v AS (
  SELECT visit_id,
         max(CASE WHEN event_type = 1 AND page_id = 12 THEN 1 ELSE 0 END) AS checkout,
         max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS buy
  FROM web_events GROUP BY visit_id),
t AS (SELECT CAST(sum(checkout) AS BIGINT) AS c, CAST(sum({bought}) AS BIGINT) AS p FROM v)
SELECT c AS total_initiated_checkouts, p AS purchases,
       CASE WHEN c = 0 OR c IS NULL THEN NULL
            ELSE sign(100 * c - 100 * p) * CAST((20000 * abs(c - p) + c) // (2 * c) AS DOUBLE) / 100
       END AS cart_abandonment_rate
FROM t
"""

CHECKOUT_ABANDONMENT_SQL = _CHECKOUT_VISITS_SQL.format(bought="buy")
CHECKOUT_ABANDONMENT_CHECKOUT_ONLY_SQL = _CHECKOUT_VISITS_SQL.format(bought="checkout * buy")

AD_IMPRESSION_EFFECT_SQL = f"""
WITH v AS (
  SELECT visit_id,
         max(CASE WHEN event_type = 5 THEN 1 ELSE 0 END) AS click,
         max(CASE WHEN event_type = 4 THEN 1 ELSE 0 END) AS seen,
         max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS buy
  FROM web_events WHERE visit_id IS NOT NULL GROUP BY visit_id)
SELECT segment, count(*) AS visits, CAST(sum(buy) AS BIGINT) AS purchase_visits,
       {pct_sql('sum(buy)', 'count(*)')} AS purchase_rate_percent
FROM (SELECT *, CASE WHEN click = 1 THEN 'clicked' WHEN seen = 1 THEN 'impression' ELSE 'none' END
      AS segment FROM v)
GROUP BY segment
"""

TOP_PAGES_SQL = """
WITH t AS (SELECT page_id, count(DISTINCT visit_id) AS total_views FROM web_events GROUP BY page_id
           ORDER BY total_views DESC, page_id ASC NULLS LAST LIMIT 3)
SELECT t.page_id, h.page_name, t.total_views FROM t JOIN page_hierarchy h ON t.page_id = h.page_id
"""

TOP_PAGES_VIEWS_ONLY_SQL = """
WITH t AS (SELECT page_id, count(*) FILTER (WHERE event_type = 1) AS total_views FROM web_events
           GROUP BY page_id ORDER BY total_views DESC, page_id ASC NULLS LAST LIMIT 3)
SELECT t.page_id, h.page_name, t.total_views FROM t JOIN page_hierarchy h ON t.page_id = h.page_id
"""

CATEGORY_ENGAGEMENT_SQL = """
SELECT h.product_category,
       count(DISTINCT CASE WHEN e.event_type = 1 THEN e.visit_id END) AS no_of_views,
       count(DISTINCT CASE WHEN e.event_type = 2 THEN e.visit_id END) AS cart_adds
FROM web_events e JOIN page_hierarchy h ON e.page_id = h.page_id
GROUP BY h.product_category
"""

CATEGORY_ENGAGEMENT_PRODUCT_EVENTS_SQL = """
SELECT h.product_category,
       count(*) FILTER (WHERE e.event_type = 1) AS no_of_views,
       count(*) FILTER (WHERE e.event_type = 2) AS cart_adds
FROM web_events e JOIN page_hierarchy h ON e.page_id = h.page_id
WHERE h.product_id IS NOT NULL
GROUP BY h.product_category
"""

_TOP_PURCHASED_SQL = """
WITH buyers AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3 AND visit_id IS NOT NULL)
SELECT h.product_id, h.page_name, count(DISTINCT e.visit_id) AS purchase_count
FROM web_events e JOIN page_hierarchy h ON e.page_id = h.page_id
WHERE h.product_id IS NOT NULL AND e.visit_id IN (SELECT visit_id FROM buyers) {extra}
GROUP BY h.product_id, h.page_name
ORDER BY purchase_count DESC, h.product_id, h.page_name LIMIT 3
"""

TOP_PURCHASED_PRODUCTS_SQL = _TOP_PURCHASED_SQL.format(extra="")
TOP_PURCHASED_PRODUCTS_CARTED_ONLY_SQL = _TOP_PURCHASED_SQL.format(extra="AND e.event_type = 2")

DAILY_TRAFFIC_KPIS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events,
       count(DISTINCT visit_id) AS visits,
       count(DISTINCT CASE WHEN event_type = 3 THEN visit_id END) AS purchase_visits,
       {pct_sql('count(DISTINCT CASE WHEN event_type = 3 THEN visit_id END)', 'count(DISTINCT visit_id)')}
       AS purchase_visit_percent
FROM web_events WHERE event_time IS NOT NULL GROUP BY 1
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT user_id, cookie_id FROM site_users WHERE user_id IS NOT NULL)
SELECT u.user_id, count(DISTINCT u.cookie_id) AS cookies,
       count(DISTINCT e.visit_id) AS visits,
       count(DISTINCT CASE WHEN e.event_type = 3 THEN e.visit_id END) AS purchase_visits,
       min(e.event_time) AS first_event_time, max(e.event_time) AS last_event_time
FROM u LEFT JOIN web_events e ON e.cookie_id = u.cookie_id
GROUP BY u.user_id
"""

PAGE_TRANSITIONS_SQL = """
WITH s AS (SELECT DISTINCT visit_id, sequence_number, page_id FROM web_events
           WHERE visit_id IS NOT NULL AND sequence_number IS NOT NULL AND page_id IS NOT NULL)
SELECT a.page_id AS from_page_id, b.page_id AS to_page_id, count(*) AS transitions
FROM s a JOIN s b ON a.visit_id = b.visit_id AND b.sequence_number = a.sequence_number + 1
GROUP BY 1, 2
"""
