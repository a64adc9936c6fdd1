"""Scheduled refreshes: several tables rebuilt in order, as one version.

A refresh is a list of steps. Each step reads the source tables and what earlier steps
of the same run stored, and its own tables are complete before the next step starts.
A run writes into a folder of its own, and the catalog's tables switch to it when the
last step is done. A stop at any point therefore leaves the last finished version in
place, and the next call goes on with the first unfinished step. If the source files have
changed in the meantime, it starts anew, so a version never mixes two inputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators import campaigns, funnel, retail
from basketlens.sources import catalog, schemas
from basketlens.sources.lookups import split_campaigns
from basketlens.sources.tables import load_restaurant, load_web_shop, table_path

PROGRESS_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("data_dir", T.StringType()),
                                T.StructField("inputs", T.LongType()), T.StructField("folder", T.StringType()),
                                T.StructField("step", T.StringType())])


@dataclass(frozen=True)
class Step:
    """``build(spark, data_dir, stored)`` returns one DataFrame per table;
    ``stored(table)`` reads a table of an earlier step."""

    name: str
    tables: tuple[str, ...]
    build: Callable[[SparkSession, str, Callable[[str], DataFrame]], list[DataFrame]]


def input_version(spark: SparkSession, data_dir: str, sources: tuple[str, ...]) -> int:
    """A number that changes whenever a file of the source tables does. Lists the
    files without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(data_dir, s) for s in sources])
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0


def run_steps(spark: SparkSession, namespace: str, data_dir: str, sources: tuple[str, ...], steps: tuple[Step, ...],
              root: str | None = None, stop_after: int | None = None) -> dict[str, DataFrame]:
    """Run or resume a refresh and return its tables by name.

    Finished steps are recorded in ``<namespace>.refresh_progress``, for each data folder
    apart. Once all are done, the tables are published and the next call starts a new run.
    ``stop_after`` ends the call after that many steps; it then returns the finished tables.
    """
    catalog.ensure_namespace(spark, namespace, root)
    progress = f"{namespace}.refresh_progress"
    log = catalog.create_typed_table(spark, progress, PROGRESS_SCHEMA, root)
    inputs = input_version(spark, data_dir, sources)
    spark.catalog.refreshTable(progress)
    rows = spark.table(progress).where(F.col("data_dir") == data_dir).collect()
    run_id = max((r.run_id for r in rows), default=0)
    last = [r for r in rows if r.run_id == run_id]
    finished = {r.step for r in last}
    if last and last[0].inputs == inputs and len(finished) < len(steps):
        folder = last[0].folder
    else:
        run_id, finished = run_id + 1, set()
        folder = f"{catalog.table_location(spark, f'{namespace}.runs', root)}/{uuid.uuid4().hex}"
    stored = lambda table: spark.read.parquet(f"{folder}/{table}")
    for step in [s for s in steps if s.name not in finished][:stop_after]:
        for table, rows in zip(step.tables, step.build(spark, data_dir, stored), strict=True):
            rows.write.mode("overwrite").parquet(f"{folder}/{table}")  # a stopped run may have left a part of it
        record = spark.createDataFrame([(run_id, data_dir, inputs, folder, step.name)], PROGRESS_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(log)
        finished.add(step.name)
    spark.catalog.refreshTable(progress)
    tables = {table: stored(table) for step in steps if step.name in finished for table in step.tables}
    if len(finished) == len(steps):
        for table, rows in tables.items():
            catalog.publish_table(spark, f"{namespace}.{table}", f"{folder}/{table}", rows.schema)
    return tables


# --- Web shop -------------------------------------------------------------------

def _lookups(spark: SparkSession, data_dir: str, stored) -> list[DataFrame]:
    shop = load_web_shop(spark, data_dir)
    valid, quarantine = split_campaigns(shop.campaigns_raw)
    return [catalog.conform(shop.event_types, schemas.EVENT_IDENTIFIER), catalog.conform(shop.pages, schemas.PAGE_HIERARCHY),
            catalog.conform(valid, schemas.CAMPAIGN_IDENTIFIER), quarantine]


def _products(spark: SparkSession, data_dir: str, stored) -> list[DataFrame]:
    return [funnel.product_funnel(load_web_shop(spark, data_dir).events, stored("page_hierarchy"))]


def _categories(spark: SparkSession, data_dir: str, stored) -> list[DataFrame]:
    return [funnel.category_funnel(load_web_shop(spark, data_dir).events, stored("page_hierarchy"))]


def _campaign_visits(spark: SparkSession, data_dir: str, stored) -> list[DataFrame]:
    shop = load_web_shop(spark, data_dir)
    visits = campaigns.visit_summary(shop.events, stored("page_hierarchy"), shop.users)
    return [campaigns.campaign_visits(visits, stored("campaign_identifier"))]


WEB_SOURCES = ("web_events", "site_users", "page_hierarchy", "event_identifier", "campaign_identifier")
WEB_REPORTS = ("product_performance_report", "product_category_performance_report", "campaign_analysis")
WEB_STEPS = (
    Step("load_click_lookups", ("event_identifier", "page_hierarchy", "campaign_identifier", "campaign_quarantine"), _lookups),
    Step(WEB_REPORTS[0], WEB_REPORTS[:1], _products),
    Step(WEB_REPORTS[1], WEB_REPORTS[1:2], _categories),
    Step(WEB_REPORTS[2], WEB_REPORTS[2:], _campaign_visits))


def refresh_web_reports(spark: SparkSession, data_dir: str, root: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Load the web shop's lookups and rebuild its product, category and campaign
    reports in the namespace ``web_shop``. Returns (report_name, row_count)."""
    tables = run_steps(spark, "web_shop", data_dir, WEB_SOURCES, WEB_STEPS, root, stop_after)
    count = lambda name: tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report_name"), "row_count")
    none = spark.createDataFrame([], "report_name string, row_count long")
    return reduce(DataFrame.unionByName, [count(name) for name in WEB_REPORTS if name in tables], none)


# --- Restaurant -----------------------------------------------------------------

def _clean_sales(spark: SparkSession, data_dir: str, stored) -> list[DataFrame]:
    r = load_restaurant(spark, data_dir)
    return list(retail.split_invalid_sales(r.sales, r.menu))


def _members(spark: SparkSession, data_dir: str, stored) -> list[DataFrame]:
    return [load_restaurant(spark, data_dir).members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))]


def _sales_detail(spark: SparkSession, data_dir: str, stored) -> list[DataFrame]:
    return [retail.sales_detail(stored("sales_clean"), load_restaurant(spark, data_dir).menu, stored("members"))]


def _profiles(spark: SparkSession, data_dir: str, stored) -> list[DataFrame]:
    return [retail.customer_profile(stored("sales_clean"), load_restaurant(spark, data_dir).menu, stored("members"))]


RESTAURANT_STEPS = (
    Step("quarantine_invalid_sales", ("sales_clean", "sales_quarantine"), _clean_sales),
    Step("merge_members", ("members",), _members),
    Step("sales_detail", ("sales_detail",), _sales_detail),
    Step("customer_profile", ("customer_profile",), _profiles))


def refresh_restaurant_reports(spark: SparkSession, data_dir: str, root: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Clean the restaurant's sales, merge its members, and from both rebuild the
    sales detail and customer profiles, in the namespace ``restaurant_reports``.
    Returns (table_name, row_count, customers) with the distinct customers of each table."""
    tables = run_steps(spark, "restaurant_reports", data_dir, ("restaurant_sales", "menu", "loyalty_members"), RESTAURANT_STEPS, root, stop_after)
    size = lambda name: tables[name].agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("customer_id").alias("customers")).select(
        F.lit(name).alias("table_name"), "row_count", "customers")
    none = spark.createDataFrame([], "table_name string, row_count long, customers long")
    return reduce(DataFrame.unionByName, map(size, tables), none)
