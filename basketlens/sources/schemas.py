"""Explicit schemas of the source tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

RESTAURANT_SALES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.IntegerType()),
])

MENU = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.IntegerType()),
])

LOYALTY_MEMBERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("join_date", T.DateType()),
])

SITE_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("cookie_id", T.StringType()),
    T.StructField("start_date", T.TimestampNTZType()),
])

WEB_EVENTS = T.StructType([
    T.StructField("visit_id", T.StringType()),
    T.StructField("cookie_id", T.StringType()),
    T.StructField("page_id", T.IntegerType()),
    T.StructField("event_type", T.IntegerType()),
    T.StructField("sequence_number", T.IntegerType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PAGE_HIERARCHY = T.StructType([
    T.StructField("page_id", T.IntegerType()),
    T.StructField("page_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_id", T.IntegerType()),
])

EVENT_IDENTIFIER = T.StructType([
    T.StructField("event_type", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
])

# Campaigns as typed in a spreadsheet: bounds are text, month first.
CAMPAIGN_IDENTIFIER_RAW = T.StructType([
    T.StructField("campaign_id", T.IntegerType()),
    T.StructField("products", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

# Campaigns after their bounds are parsed.
CAMPAIGN_IDENTIFIER = T.StructType([
    T.StructField("campaign_id", T.IntegerType()),
    T.StructField("products", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
])

SCHEMAS = {
    "restaurant_sales": RESTAURANT_SALES,
    "menu": MENU,
    "loyalty_members": LOYALTY_MEMBERS,
    "site_users": SITE_USERS,
    "web_events": WEB_EVENTS,
    "page_hierarchy": PAGE_HIERARCHY,
    "event_identifier": EVENT_IDENTIFIER,
    "campaign_identifier": CAMPAIGN_IDENTIFIER_RAW,
}

# Lookups whose size is fixed by the business (pages of the site, event
# types, campaigns, menu). They are broadcast to joins after a size check.
LOOKUPS = ("menu", "page_hierarchy", "event_identifier", "campaign_identifier")
