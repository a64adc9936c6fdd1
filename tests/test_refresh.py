"""Refreshes that stop, resume, change their input and fail. The rows are made up for the tests."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from basketlens.plans import refresh
from basketlens.sources import catalog

TABLES = ("sales_clean", "sales_quarantine", "members", "sales_detail", "customer_profile")


def restaurant(spark, folder, customers=("C000000001", "C000000002")):
    sales = [(c, date(2024, 1, 1 + i), 1) for c in customers for i in range(2)] + [(customers[0], date(2024, 1, 1), 1), (None, date(2024, 1, 1), 1), ("bad", None, 1)]
    spark.createDataFrame(sales, "customer_id string, order_date date, product_id int").write.mode("overwrite").parquet(f"{folder}/restaurant_sales.parquet")
    spark.createDataFrame([(1, "tea", 3)], "product_id int, product_name string, price int").write.mode("overwrite").parquet(f"{folder}/menu.parquet")
    members = [(customers[0], date(2024, 1, 2)), (customers[0], date(2024, 1, 5)), ("C000000009", None)]
    spark.createDataFrame(members, "customer_id string, join_date date").write.mode("overwrite").parquet(f"{folder}/loyalty_members.parquet")
    return str(folder)


def stored(spark):
    return {name: sorted(map(tuple, spark.table(f"restaurant_reports.{name}").collect()), key=str) for name in TABLES}


def forget(spark):
    """As in a new session, which knows no tables."""
    spark.sql("DROP DATABASE IF EXISTS restaurant_reports CASCADE")


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_a_stopped_refresh_ends_as_a_clean_one(spark, tmp_path, steps):
    data = restaurant(spark, tmp_path / "data")
    forget(spark)
    sizes = {tuple(r) for r in refresh.refresh_restaurant_reports(spark, data, str(tmp_path / "clean")).collect()}
    assert sizes == {("sales_clean", 5, 2), ("sales_quarantine", 2, 1), ("members", 2, 2), ("sales_detail", 5, 2), ("customer_profile", 2, 2)}
    clean = stored(spark)
    assert clean["members"] == [("C000000001", date(2024, 1, 2)), ("C000000009", None)]
    assert [r[4] for r in clean["sales_detail"]].count(1) == 1

    forget(spark)
    root = str(tmp_path / "stopped")
    refresh.refresh_restaurant_reports(spark, data, root, stop_after=steps)
    assert not spark.catalog.tableExists("restaurant_reports.sales_clean")
    forget(spark)
    assert {tuple(r) for r in refresh.refresh_restaurant_reports(spark, data, root).collect()} == sizes
    assert stored(spark) == clean
    assert spark.table("restaurant_reports.refresh_progress").count() == 4
    refresh.refresh_restaurant_reports(spark, data, root)
    assert stored(spark) == clean


def test_changed_input_and_other_folders_start_anew(spark, tmp_path):
    forget(spark)
    root = str(tmp_path / "store")
    first, other = restaurant(spark, tmp_path / "a"), restaurant(spark, tmp_path / "b", ("C000000007",))
    refresh.refresh_restaurant_reports(spark, first, root, stop_after=2)
    refresh.refresh_restaurant_reports(spark, other, root)
    assert {r[0] for r in stored(spark)["customer_profile"]} == {"C000000007"}
    refresh.refresh_restaurant_reports(spark, first, root)
    assert {r[0] for r in stored(spark)["customer_profile"]} == {"C000000001", "C000000002"}
    refresh.refresh_restaurant_reports(spark, first, root, stop_after=2)
    restaurant(spark, tmp_path / "a", ("C000000003",))
    refresh.refresh_restaurant_reports(spark, first, root)
    assert {r[0] for name in ("sales_clean", "customer_profile") for r in stored(spark)[name]} == {"C000000003"}


def test_a_failed_write_keeps_the_table(spark, tmp_path):
    catalog.ensure_namespace(spark, "kept_reports", str(tmp_path))
    name, rows = "kept_reports.sizes", spark.range(3)
    catalog.write_table(spark, rows, name, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        catalog.write_table(spark, rows.select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), name, str(tmp_path))
    assert spark.table(name).count() == 3
    assert catalog.write_table(spark, rows.limit(1), name, str(tmp_path)).count() == 1
    assert catalog.write_table(spark, rows.select(F.lit("x").alias("text")), name, str(tmp_path)).columns == ["text"]
