"""Reading the source tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Every read uses the explicit schema of ``schemas.py``. Fact tables are left to
the planner; fixed-size lookups are marked for broadcast only after a row
count proves them small, otherwise the join falls back to a shuffle join.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources import schemas

# Largest lookup that is broadcast to every task of a join.
BROADCAST_MAX_ROWS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its fixed schema."""
    reader = spark.read
    schema = schemas.SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to hold at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows (for Parquet usually just
    the footers). Above the bound the frame is returned unchanged and the
    planner picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def read_lookup(spark: SparkSession, data_dir: str, name: str,
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return bounded_broadcast(read_table(spark, data_dir, name), max_rows)


class Restaurant:
    """The restaurant tables of a data folder. Each table is read on first
    use, so a query pays the size check of the menu only if it uses it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._dir = spark, data_dir

    @cached_property
    def sales(self) -> DataFrame:
        return read_table(self._spark, self._dir, "restaurant_sales")

    @cached_property
    def menu(self) -> DataFrame:
        return read_lookup(self._spark, self._dir, "menu")

    @cached_property
    def members(self) -> DataFrame:
        return read_table(self._spark, self._dir, "loyalty_members")


class WebShop:
    """The web shop tables of a data folder, each read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._dir = spark, data_dir

    @cached_property
    def events(self) -> DataFrame:
        return read_table(self._spark, self._dir, "web_events")

    @cached_property
    def users(self) -> DataFrame:
        return read_table(self._spark, self._dir, "site_users")

    @cached_property
    def pages(self) -> DataFrame:
        return read_lookup(self._spark, self._dir, "page_hierarchy")

    @cached_property
    def event_types(self) -> DataFrame:
        return read_lookup(self._spark, self._dir, "event_identifier")

    @cached_property
    def campaigns_raw(self) -> DataFrame:
        return read_table(self._spark, self._dir, "campaign_identifier")


def load_restaurant(spark: SparkSession, data_dir: str) -> Restaurant:
    return Restaurant(spark, data_dir)


def load_web_shop(spark: SparkSession, data_dir: str) -> WebShop:
    return WebShop(spark, data_dir)
