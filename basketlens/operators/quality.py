"""Data-quality checks of the web event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import count_where

QUALITY_CHECKS = ("total", "exact_repeat", "null_visit_id", "null_cookie_id", "null_page_id",
                  "unknown_page_id", "unknown_event_type", "null_event_time", "unknown_cookie", "late")


def late_arrival(received_at="received_at", event_time="event_time", hours: int = 1) -> F.Column:
    """Received more than ``hours`` after a non-NULL event time."""
    return F.col(received_at) > F.col(event_time) + F.make_dt_interval(F.lit(0), F.lit(hours))


def _as_rows(one_row: DataFrame, names) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) AS (check, rows)")


def web_events_quality_report(events: DataFrame, pages: DataFrame, event_types: DataFrame,
                              users: DataFrame) -> DataFrame:
    """Rows of web_events flagged by each check (a row may fail several).

    Three passes, none of which sends a hot key to one task: a single
    aggregate with the two lookups broadcast, a per-row-content count for
    exact repeats, and a per-cookie count joined to the users' cookies.
    """
    known_pages = pages.select("page_id").distinct().withColumn("_page_ok", F.lit(True))
    known_types = event_types.select("event_type").distinct().withColumn("_type_ok", F.lit(True))
    tagged = events.join(known_pages, "page_id", "left").join(known_types, "event_type", "left")
    flags = tagged.agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("visit_id").isNull()).alias("null_visit_id"),
        count_where(F.col("cookie_id").isNull()).alias("null_cookie_id"),
        count_where(F.col("page_id").isNull()).alias("null_page_id"),
        count_where(F.col("page_id").isNotNull() & F.col("_page_ok").isNull()).alias("unknown_page_id"),
        count_where(F.col("_type_ok").isNull()).alias("unknown_event_type"),
        count_where(F.col("event_time").isNull()).alias("null_event_time"),
        count_where(F.col("event_time").isNotNull() & late_arrival()).alias("late"))
    repeats = (events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("exact_repeat")))
    cookies = users.where(F.col("cookie_id").isNotNull()).select("cookie_id").distinct() \
        .withColumn("_known", F.lit(True))
    unknown = (events.where(F.col("cookie_id").isNotNull())
               .groupBy("cookie_id").agg(F.count(F.lit(1)).alias("n"))
               .join(cookies, "cookie_id", "left")
               .agg(F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0))
                    .cast("long").alias("unknown_cookie")))
    first = ["total", "null_visit_id", "null_cookie_id", "null_page_id", "unknown_page_id",
             "unknown_event_type", "null_event_time", "late"]
    return (_as_rows(flags, first)
            .unionByName(_as_rows(repeats, ["exact_repeat"]))
            .unionByName(_as_rows(unknown, ["unknown_cookie"]))
            .select("check", F.col("rows").cast("long").alias("rows")))


WEB_EVENTS_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE visit_id IS NULL) AS null_visit_id,
    count(*) FILTER (WHERE cookie_id IS NULL) AS null_cookie_id,
    count(*) FILTER (WHERE page_id IS NULL) AS null_page_id,
    count(*) FILTER (WHERE page_id IS NOT NULL AND page_id NOT IN (SELECT page_id FROM page_hierarchy))
      AS unknown_page_id,
    count(*) FILTER (WHERE event_type IS NULL
                     OR event_type NOT IN (SELECT event_type FROM event_identifier)) AS unknown_event_type,
    count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
    count(*) FILTER (WHERE cookie_id IS NOT NULL
                     AND cookie_id NOT IN (SELECT cookie_id FROM site_users WHERE cookie_id IS NOT NULL))
      AS unknown_cookie,
    count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR) AS late
  FROM web_events),
r AS (SELECT (SELECT count(*) FROM web_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events))
      AS exact_repeat)
SELECT 'total' AS "check", total AS rows FROM f
UNION ALL SELECT 'exact_repeat', exact_repeat FROM r
UNION ALL SELECT 'null_visit_id', null_visit_id FROM f
UNION ALL SELECT 'null_cookie_id', null_cookie_id FROM f
UNION ALL SELECT 'null_page_id', null_page_id FROM f
UNION ALL SELECT 'unknown_page_id', unknown_page_id FROM f
UNION ALL SELECT 'unknown_event_type', unknown_event_type FROM f
UNION ALL SELECT 'null_event_time', null_event_time FROM f
UNION ALL SELECT 'unknown_cookie', unknown_cookie FROM f
UNION ALL SELECT 'late', late FROM f
"""
