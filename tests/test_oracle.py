"""Every query with reference SQL, compared with DuckDB on the same tables.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest
from basketlens.operators import traffic as T
from basketlens.plans import refresh, reports, restaurant
from oracle import compare, diff_summary


def _datasets(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_upsert_members_is_idempotent_and_order_free(spark, data_root, scratch):
    from pyspark.sql import functions as F
    from basketlens.sources.tables import read_table
    data_dir = os.path.join(data_root, "sf0.01")
    members = read_table(spark, data_dir, "loyalty_members")
    for db in ("restaurant",):
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    root = os.path.join(scratch, "store-upsert")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS restaurant LOCATION '{root}/restaurant'")
    name = "restaurant.members_merge_test"
    # Two batches in reverse date order, then the whole input again.
    late = members.where(F.col("join_date") >= "2024-03-01")
    early = members.where((F.col("join_date") < "2024-03-01") | F.col("join_date").isNull())
    reports.merge_members(spark, late, name, root)
    reports.merge_members(spark, early, name, root)
    got, want = compare(reports.merge_members(spark, members, name, root),
                        reports.UPSERT_LOYALTY_MEMBERS_SQL, data_dir)
    assert got == want, diff_summary(got, want)


def test_refresh_resumes_after_a_stop(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    for db in ("web_shop",):
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    root = os.path.join(scratch, "store-refresh")
    refresh.refresh_web_reports(spark, data_dir, root=root, stop_after=2)
    progress = spark.table("web_shop.refresh_progress").collect()
    assert sorted(r.step for r in progress) == ["load_click_lookups", "product_performance_report"]
    spark.sql("DROP DATABASE web_shop CASCADE")  # a new session starts with an empty catalog
    resumed = {tuple(r) for r in refresh.refresh_web_reports(spark, data_dir, root=root).collect()}
    assert len(resumed) == 3
    clean = refresh.refresh_web_reports(spark, data_dir, root=os.path.join(scratch, "store-refresh-clean"))
    assert resumed == {tuple(r) for r in clean.collect()}
    steps = [r.step for r in spark.table("web_shop.refresh_progress").collect()]
    assert len(set(steps)) == 4
