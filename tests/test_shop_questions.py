"""Retention, ad attribution, promoted products, lookup files and the members table
against hand-worked rows (made up for the tests)."""

from datetime import date, datetime

from pyspark.sql import functions as F

from basketlens.operators import campaigns, traffic
from basketlens.plans import reports

EVENTS = "visit_id string, cookie_id string, page_id int, event_type int, event_time timestamp_ntz"


def at(month, day, hour=0):
    return datetime(2024, month, day, hour)


def test_retention_counts_months_without_activity(spark):
    users = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, "c"), (4, "unused"), (None, "a")],
                                  "user_id long, cookie_id string")
    events = spark.createDataFrame([("v", "a", 1, 1, at(1, 5)), ("v", "b", 1, 1, at(1, 9)), ("v", "b", 1, 1, at(1, 9)),
                                    ("w", "a", 1, 1, at(3, 1)), ("x", "c", 1, 1, at(2, 1)), ("y", "c", 1, 1, None)], EVENTS)
    got = {tuple(r) for r in traffic.user_retention_cohorts(events, users).collect()}
    january, february = date(2024, 1, 1), date(2024, 2, 1)
    assert got == {(january, 0, 2, 2, 100.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 50.0),
                   (february, 0, 1, 1, 100.0), (february, 1, 1, 0, 0.0)}
    assert traffic.user_retention_cohorts(events.limit(0), users).count() == 0


def test_purchases_are_credited_to_the_last_click_before_them(spark):
    users = spark.createDataFrame([(1, "phone"), (1, "laptop"), (2, "other"), (2, "other")], "user_id long, cookie_id string")
    events = spark.createDataFrame([
        ("v1", "phone", 7, 5, at(1, 1, 8)), (None, "phone", 9, 5, at(1, 2, 8)), (None, "phone", 8, 5, at(1, 2, 8)),
        ("v2", "laptop", 13, 3, at(1, 5, 9)), ("v2", "laptop", 13, 3, at(1, 5, 11)),  # the click of 2 January, on another device
        ("v2", "laptop", 6, 5, at(1, 5, 10)),                                         # after the purchase
        ("v3", "phone", 13, 3, at(1, 5, 10)),                                         # a click at the very same time counts
        ("v4", "other", 13, 3, at(1, 5, 10)), ("v5", "other", 13, 3, None)], EVENTS)
    got = {tuple(r) for r in traffic.last_ad_click_attribution(events, users).collect()}
    assert got == {(1, "v2", at(1, 5, 9), at(1, 2, 8), 8), (1, "v3", at(1, 5, 10), at(1, 5, 10), 6),
                   (2, "v4", at(1, 5, 10), None, None)}


def test_promoted_products_of_overlapping_and_empty_ranges(spark):
    pages = spark.createDataFrame([(1, "Home", None), (3, "Cod", 1), (4, "Crab", 2), (5, "Tuna", 3)],
                                  "page_id int, page_name string, product_id int")
    rows = [("a", 3, 1), ("a", 3, 2), ("a", 5, 1), ("a", 1, 3), ("b", 4, 1), ("b", 4, 1), ("b", 4, 2), ("late", 3, 1)]
    events = spark.createDataFrame([(v, "k", p, t, at(5, 1) if v == "late" else at(1, 10)) for v, p, t in rows], EVENTS)
    runs = spark.createDataFrame([
        ("Fish", at(1, 1), at(1, 31), "1-1"), ("Fish", at(1, 5), at(1, 20), "2-2"), ("Fish", at(1, 5), at(1, 20), "2-2"),
        ("Fish", at(4, 1), at(4, 2), "3-3"), ("Brand", at(1, 1), at(1, 31), None)],
        "campaign_name string, start_date timestamp_ntz, end_date timestamp_ntz, products string")
    got = {tuple(r) for r in campaigns.campaign_promoted_products(events, pages, runs).collect()}
    assert got == {("Fish", 1, 3, 2, 1, 1, 33.33), ("Fish", 0, 1, 0, 0, 0, 0.0), ("Brand", 0, 4, 2, 1, 1, 25.0)}


def test_many_campaign_days_are_not_broadcast(spark):
    runs = spark.range(400).select(F.format_string("c%d", "id").alias("campaign_name"), F.lit(at(1, 1)).alias("start_date"),
                                   F.lit(datetime(2025, 1, 1)).alias("end_date"))
    hinted = lambda df: "hint" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(campaigns.campaign_days(runs.limit(10))) and not hinted(campaigns.campaign_days(runs))


def test_lookups_survive_csv_files(spark, tmp_path):
    odd = ' "Crab", raw\nor boiled \\ für zwei '
    tables = {
        "event_identifier": spark.createDataFrame([(1, "Page View")], "event_type int, event_name string"),
        "page_hierarchy": spark.createDataFrame([(1, odd, "", None), (2, "Home", None, 7)],
                                                "page_id int, page_name string, product_category string, product_id int"),
        "campaign_identifier": spark.createDataFrame(
            [(1, "1-3", "Fish", "01/02/2024 0:00", "1/31/2024 10:30"), (1, "1-3", "Fish", "01/02/2024 0:00", "1/31/2024 10:30"),
             (2, "", "Void", "", "1/31/2024 10:30"), (3, "", "Odd", "13/01/2024 0:00", "1/31/2024 10:30")],
            "campaign_id int, products string, campaign_name string, start_date string, end_date string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    for _ in range(2):
        rows = [tuple(r) for r in reports.load_lookup_csv_files(spark, str(tmp_path), str(tmp_path / "store")).collect()]
    campaign = ("campaign_identifier", 1, "Fish", None, None, "1-3", at(1, 2), datetime(2024, 1, 31, 10, 30))
    assert sorted(rows, key=str) == sorted([
        ("event_identifier", 1, "Page View") + (None,) * 5, ("page_hierarchy", 1, odd) + (None,) * 5,
        ("page_hierarchy", 2, "Home", None, 7, None, None, None), campaign, campaign], key=str)
    reasons = {r.reason for r in spark.table("web_shop.campaign_csv_quarantine").collect()}
    assert reasons == {"empty_start_date", "invalid_start_date"}


def test_a_failed_merge_keeps_the_members(spark, tmp_path):
    schema, name, root = "customer_id string, join_date date", "default.members_kept", str(tmp_path)
    first = spark.createDataFrame([("A", date(2024, 1, 2)), ("A", date(2024, 1, 1)), ("B", None)], schema)
    reports.merge_members(spark, first, name, root)
    broken = first.select(F.raise_error(F.lit("stopped")).cast("string").alias("customer_id"), "join_date")
    try:
        reports.merge_members(spark, broken, name, root)
        raise AssertionError("the merge should fail")
    except Exception as error:
        assert "stopped" in str(error)
    spark.sql(f"DROP TABLE {name}")  # as in a new session, which knows no tables
    spark.sql(f"DROP TABLE {name}_versions")
    later = spark.createDataFrame([("C", date(2024, 3, 1)), ("A", date(2024, 3, 1))], schema)
    got = {tuple(r) for r in reports.merge_members(spark, later, name, root).collect()}
    assert got == {("A", date(2024, 1, 1)), ("B", None), ("C", date(2024, 3, 1))}
    other = reports.merge_members(spark, later, name, root, source="other")
    assert other.count() == 2
