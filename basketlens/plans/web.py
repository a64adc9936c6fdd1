"""Web shop jobs: each reads the data folder and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import campaigns as camp
from basketlens.operators import approx, baskets, effects, funnel, graph, models, quality, traffic
from basketlens.sources.lookups import valid_campaigns
from basketlens.sources.tables import load_web_shop


def _shop(spark: SparkSession, data_dir: str):
    return load_web_shop(spark, data_dir)


# --- Users and visits ---------------------------------------------------------

def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.user_count(_shop(spark, data_dir).users)


def avg_cookies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.avg_cookies_per_user(_shop(spark, data_dir).users)


def avg_cookies_per_user_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.avg_cookies_per_user(_shop(spark, data_dir).users, exact=True)


def cookies_per_user_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.cookies_per_user_ratio(_shop(spark, data_dir).users)


def monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.monthly_visits(_shop(spark, data_dir).events)


def monthly_visits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.monthly_visits(_shop(spark, data_dir).events, by_year=True)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.event_type_counts(shop.events, shop.event_types)


def purchase_visit_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.purchase_visit_pct(_shop(spark, data_dir).events)


def named_event_visit_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.named_event_visit_pct(shop.events, shop.event_types, "Purchase")


def checkout_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.checkout_abandonment(_shop(spark, data_dir).events)


def checkout_abandonment_checkout_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.checkout_abandonment(_shop(spark, data_dir).events, checkout_only=True)


def ad_impression_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.ad_impression_effect(_shop(spark, data_dir).events)


def daily_traffic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_traffic_kpis(_shop(spark, data_dir).events)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.user_activity_summary(shop.events, shop.users)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.page_transitions(_shop(spark, data_dir).events)


# --- Pages and categories ---------------------------------------------------

def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.top_pages(shop.events, shop.pages)


def top_pages_views_only(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.top_pages(shop.events, shop.pages, views_only=True)


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.category_engagement(shop.events, shop.pages)


def category_engagement_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.category_engagement(shop.events, shop.pages, product_events=True)


def top_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.top_purchased_products(shop.events, shop.pages)


def top_purchased_products_carted_only(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.top_purchased_products(shop.events, shop.pages, carted_only=True)


# --- Funnels --------------------------------------------------------------------

def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return funnel.product_funnel(shop.events, shop.pages)


def product_funnel_count_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return funnel.product_funnel(shop.events, shop.pages, count_repeats=True)


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return funnel.category_funnel(shop.events, shop.pages)


def category_funnel_count_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return funnel.category_funnel(shop.events, shop.pages, count_repeats=True)


def product_funnel_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return funnel.product_funnel_by_event(shop.events, shop.pages)


def most_viewed_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.most_viewed_product(product_funnel(spark, data_dir))


def funnel_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_leaders(product_funnel(spark, data_dir))


def most_abandoned_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.most_abandoned_product(product_funnel(spark, data_dir))


def most_abandoned_product_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.most_abandoned_product(product_funnel(spark, data_dir), by_rate=True)


def best_view_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.best_view_to_purchase(product_funnel(spark, data_dir))


def avg_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.avg_conversion_rates(product_funnel(spark, data_dir))


def funnel_fallout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_fallout_rates(product_funnel(spark, data_dir))


# --- Visits and campaigns -------------------------------------------------------

def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return camp.visit_summary(shop.events, shop.pages, shop.users)


def campaign_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    visits = camp.visit_summary(shop.events, shop.pages, shop.users)
    return camp.campaign_visits(visits, valid_campaigns(shop.campaigns_raw))


def campaign_visits_keep_unattributed(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    visits = camp.visit_summary(shop.events, shop.pages, shop.users)
    return camp.campaign_visits(visits, valid_campaigns(shop.campaigns_raw), keep_unattributed=True)


def campaign_visits_whole_end_day(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    visits = camp.visit_summary(shop.events, shop.pages, shop.users)
    return camp.campaign_visits(visits, valid_campaigns(shop.campaigns_raw), whole_end_day=True)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return camp.campaign_performance(campaign_analysis(spark, data_dir))


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return camp.campaign_uplift(shop.events, valid_campaigns(shop.campaigns_raw))


def campaign_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return camp.campaign_product_funnel(shop.events, shop.pages, valid_campaigns(shop.campaigns_raw))


def campaign_promoted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return camp.campaign_promoted_products(shop.events, shop.pages, valid_campaigns(shop.campaigns_raw))


def last_ad_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.last_ad_click_attribution(shop.events, shop.users)


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return traffic.user_retention_cohorts(shop.events, shop.users)


# --- Approximate answers and sampling ------------------------------------------

def approx_monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_visits(_shop(spark, data_dir).events)


def approx_distinct_cookies_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_cookies_per_page(_shop(spark, data_dir).events)


def approx_visit_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_visit_duration_quantiles(_shop(spark, data_dir).events)


def approx_heavy_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_cookies(_shop(spark, data_dir).events)


def visit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_visits(_shop(spark, data_dir).events, fraction=0.1)


# --- Data quality, graphs, baskets and models ---------------------------------------

def web_events_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return quality.web_events_quality_report(shop.events, shop.pages, shop.event_types, shop.users)


def cookie_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.cookie_identity_components(_shop(spark, data_dir).users)


def page_rank_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.page_rank_transitions(_shop(spark, data_dir).events)


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.purchase_reach_probability(_shop(spark, data_dir).events)


def cart_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return baskets.cart_product_pairs(shop.events, shop.pages)


def cobuy_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return baskets.cobuy_association_rules(shop.events, shop.pages)


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.purchase_propensity_model(_shop(spark, data_dir).events)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return models.product_recommendations(shop.events, shop.users, shop.pages)


def campaign_uplift_same_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return effects.campaign_uplift_same_weeks(shop.events, valid_campaigns(shop.campaigns_raw))
