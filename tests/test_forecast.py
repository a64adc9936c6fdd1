"""Forecasts held against what was sold, and small rows made up for the tests."""

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from basketlens.functions import WALK_IN
from basketlens.operators import forecast
from basketlens.plans import restaurant
from basketlens.sources.tables import load_restaurant


def test_demand_forecast_beats_last_week(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = restaurant.menu_demand_forecast(spark, folder).toPandas()
    r = load_restaurant(spark, folder)
    sold = r.sales.where("order_date is not null").groupBy("order_date", "product_id").count().toPandas().set_index(["order_date", "product_id"])["count"].to_dict()
    last = max(d for d, _ in sold)
    products = {r.product_id for r in r.sales.join(r.menu, "product_id").select("product_id").distinct().collect()}
    days = [last + timedelta(i) for i in range(-6, 8)]
    assert sorted(zip(rows.sale_date, rows.product_id)) == sorted((d, p) for d in days for p in products)
    assert (rows.forecast_items >= 0).all()
    check = rows[rows.sale_date <= last]
    error = sum(abs(f - sold.get((d, p), 0)) for d, p, f in check.itertuples(index=False))
    plain = sum(abs(sold.get((d - timedelta(7), p), 0) - sold.get((d, p), 0)) for d, p in zip(check.sale_date, check.product_id))
    assert error <= 0.8 * plain


def test_value_forecast_beats_the_last_four_weeks(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = restaurant.customer_value_forecast(spark, folder)
    r = load_restaurant(spark, folder)
    start = r.sales.agg(F.date_sub(F.max("order_date"), 27)).first()[0]
    paid = r.sales.join(r.menu, "product_id")
    within = lambda low, high: F.coalesce(F.sum(F.when(F.col("order_date").between(start + timedelta(low), start + timedelta(high)), F.col("price"))), F.lit(0))
    spend = paid.groupBy("customer_id").agg(within(0, 27).alias("real"), within(-28, -1).alias("plain"))
    checked = rows.where(F.col("from_date") == start).join(spend, "customer_id", "left").fillna(0)
    error, plain, n = checked.agg(F.sum(F.pow(F.col("forecast_spend") - F.col("real"), 2)), F.sum(F.pow(F.col("plain") - F.col("real"), 2)), F.count("*")).first()
    assert n > 500 and error <= 0.7 * plain
    assert rows.where("forecast_spend < 0 or forecast_spend is null").count() == 0


def shop(spark, sales):
    menu = [(1, "tea", 10), (2, "soup", 4), (2, "soup", 4), (3, "unsold", 1), (4, "gift", None)]
    return (spark.createDataFrame(sales, "customer_id string, order_date date, product_id int"),
            spark.createDataFrame(menu, "product_id int, product_name string, price int"))


def test_a_steady_weekday_is_forecast_as_it_was(spark):
    monday = date(2024, 1, 1)
    sales = [("a", monday + timedelta(7 * week), 1) for week in range(10) for _ in range(1000)]
    sales += [("a", monday + timedelta(69), 9), ("b", None, 2)]
    got = {(r.sale_date, r.product_id): r.forecast_items for r in forecast.menu_demand_forecast(*shop(spark, sales)).collect()}
    assert len(got) == 28 and {p for _, p in got} == {1, 2}
    for (day, product), items in got.items():
        assert items == (pytest.approx(1000) if product == 1 and day.weekday() == 0 else 0)


def test_forecasts_of_a_short_history_and_of_none(spark):
    sales, menu = shop(spark, [("a", date(2024, 1, 3), 1), ("a", date(2024, 1, 3), 1)])
    rows = forecast.menu_demand_forecast(sales, menu).collect()
    assert len(rows) == 14 and all(r.forecast_items == 0 for r in rows if r.sale_date <= date(2024, 1, 3))
    assert all(r.forecast_items > 0 for r in rows if r.sale_date > date(2024, 1, 3))
    assert forecast.menu_demand_forecast(sales.limit(0), menu).count() == 0
    assert forecast.customer_value_forecast(sales.limit(0), menu).count() == 0


def test_customers_appear_after_their_first_sale(spark):
    day = lambda n: date(2024, 3, 1) + timedelta(n)
    sales = [("old", day(0), 1), ("old", day(40), 2), ("new", day(40), 1), ("free", day(1), 4), ("free", day(2), 99),
             (WALK_IN, day(3), 1), (None, day(3), 1), ("undated", None, 1)]
    got = {(r.customer_id, r.from_date): r.forecast_spend for r in forecast.customer_value_forecast(*shop(spark, sales)).collect()}
    assert set(got) == {("old", day(13)), ("free", day(13)), ("old", day(41)), ("free", day(41)), ("new", day(41))}
    assert got["old", day(41)] > got["new", day(41)] > got["free", day(41)] > 0
