"""Funnel, first items and data-quality rules against hand-worked rows (made up for the tests)."""

from datetime import date

from pyspark.sql import functions as F

from basketlens.operators import models


def events_and_pages(spark):
    pages = spark.createDataFrame([(1, "Home", None, None), (3, "Cod", "Fish", 1), (4, "Crab", "Shellfish", 2)],
                                  "page_id int, page_name string, product_category string, product_id int")
    rows = [("a", 3, 1), ("a", 3, 2), ("a", 1, 3),                # views, carts and buys cod
            ("b", 3, 1), ("b", 3, 2), ("b", 4, 1), ("b", 4, 2),   # leaves cod and crab behind
            ("c", 4, 1), ("c", 4, 2), ("c", 4, 2), ("c", 1, 3)]   # buys crab, added twice
    events = spark.createDataFrame([(v, p, t, "k") for v, p, t in rows],
                                   "visit_id string, page_id int, event_type int, cookie_id string")
    return events, pages


def test_large_ids_are_numbered_without_gaps(spark):
    keys = spark.range(1000).select((F.col("id") * 7 + 2**40).alias("user_id"))
    numbered = models.dense_ids(keys.union(keys), "user_id", "user").collect()
    assert sorted(r.user for r in numbered) == list(range(1000))
