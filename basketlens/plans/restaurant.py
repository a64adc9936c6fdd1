"""Restaurant jobs: each reads the data folder and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import effects, forecast, models, retail
from basketlens.sources.tables import load_restaurant


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.customer_spend(r.sales, r.menu)


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.customer_visits(load_restaurant(spark, data_dir).sales)


def customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.customer_visits(load_restaurant(spark, data_dir).sales, distinct_days=True)


def first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.first_items(r.sales, r.menu)


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.top_items(r.sales, r.menu)


def favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.favourite_items(r.sales, r.menu)


def first_item_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.first_item_after_joining(r.sales, r.menu, r.members)


def first_item_from_join_day(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.first_item_after_joining(r.sales, r.menu, r.members, include_join_day=True)


def last_item_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.last_item_before_joining(r.sales, r.menu, r.members)


def pre_membership_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.pre_membership_spend(r.sales, r.menu, r.members)


def member_spend_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.member_spend_before_after(r.sales, r.menu, r.members)


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.loyalty_points(r.sales, r.menu)


def welcome_points(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.welcome_points(r.sales, r.menu, r.members)


def loyalty_balance_at(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.loyalty_balance_at(r.sales, r.menu, r.members)


def points_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.points_leaderboard(r.sales, r.menu)


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.sales_detail(r.sales, r.menu, r.members)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.daily_revenue(r.sales, r.menu)


def monthly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.monthly_product_revenue(r.sales, r.menu)


def customer_return_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.customer_return_gaps(load_restaurant(spark, data_dir).sales)


def monthly_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.monthly_new_customers(load_restaurant(spark, data_dir).sales)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return retail.customer_profile(r.sales, r.menu, r.members)


def menu_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.menu_name_collisions(load_restaurant(spark, data_dir).menu)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return models.customer_segments(r.sales, r.menu, r.members)


def loyalty_programme_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return effects.loyalty_programme_effect(r.sales, r.menu, r.members)


def menu_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return forecast.menu_demand_forecast(r.sales, r.menu)


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_restaurant(spark, data_dir)
    return forecast.customer_value_forecast(r.sales, r.menu)
