"""Jobs that store tables: typed loads, report rebuilds, quarantines and merges.

Tables live in two namespaces, ``restaurant`` and ``web_shop``, as Parquet
folders under the store root (by default inside the session's warehouse; pass
``root`` to put them on shared storage). Every job can be rerun, or restarted
after a stop, and leaves each table holding its rows exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators import campaigns as camp
from basketlens.operators import funnel, retail
from basketlens.sources import catalog, schemas
from basketlens.sources.lookups import read_lookup_csv, split_campaigns, write_lookup_csv
from basketlens.sources.tables import load_restaurant, load_web_shop, read_table

RESTAURANT_DB = "restaurant"
WEB_DB = "web_shop"

RETAIL_TABLES = {
    "sales": ("restaurant_sales", schemas.RESTAURANT_SALES),
    "menu": ("menu", schemas.MENU),
    "members": ("loyalty_members", schemas.LOYALTY_MEMBERS),
}


def _fq(db: str, name: str) -> str:
    return f"{db}.{name}"


def load_retail_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the restaurant namespace and typed sales, menu and members tables,
    then load every source row converted to the column types.

    The load replaces the table contents in one commit, so a rerun or a
    restart after a stop leaves each source row stored exactly once.
    Returns (table_name, row_count) per stored table.
    """
    catalog.ensure_namespace(spark, RESTAURANT_DB, root)
    counts = []
    for table, (source, schema) in RETAIL_TABLES.items():
        name = _fq(RESTAURANT_DB, table)
        catalog.create_typed_table(spark, name, schema, root)
        catalog.replace_rows(spark, read_table(spark, data_dir, source), name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_click_lookups(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the event-type and page lookups as typed tables and the campaigns
    with parsed bounds; campaign rows with an empty or invalid bound go to
    ``web_shop.campaign_quarantine`` with the reason. Returns the stored
    campaigns."""
    catalog.ensure_namespace(spark, WEB_DB, root)
    shop = load_web_shop(spark, data_dir)
    for name, df, schema in (("event_identifier", shop.event_types, schemas.EVENT_IDENTIFIER),
                             ("page_hierarchy", shop.pages, schemas.PAGE_HIERARCHY)):
        catalog.write_table(spark, catalog.conform(df, schema), _fq(WEB_DB, name), root)
    valid, quarantine = split_campaigns(shop.campaigns_raw)
    catalog.write_table(spark, quarantine, _fq(WEB_DB, "campaign_quarantine"), root)
    return catalog.write_table(spark, catalog.conform(valid, schemas.CAMPAIGN_IDENTIFIER),
                               _fq(WEB_DB, "campaign_identifier"), root)


#: Lookup -> schema of its CSV file, its id column and its name column.
LOOKUP_FILES = {
    "event_identifier": (schemas.EVENT_IDENTIFIER, "event_type", "event_name"),
    "page_hierarchy": (schemas.PAGE_HIERARCHY, "page_id", "page_name"),
    "campaign_identifier": (schemas.CAMPAIGN_IDENTIFIER_RAW, "campaign_id", "campaign_name"),
}
LOOKUP_ROWS = T.StructType([
    T.StructField("lookup", T.StringType()), T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("product_category", T.StringType()), T.StructField("product_id", T.IntegerType()),
    T.StructField("products", T.StringType()), T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType())])


def load_lookup_csv_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the three lookups as CSV files, then load those files into typed
    tables named ``web_shop.<lookup>_csv``. Campaigns with an empty or invalid
    bound go to ``web_shop.campaign_csv_quarantine``. Returns every other row
    loaded, with the columns of all lookups side by side."""
    catalog.ensure_namespace(spark, WEB_DB, root)
    loaded = []
    for lookup, (schema, id_column, name_column) in LOOKUP_FILES.items():
        path = f"{catalog.table_location(spark, _fq(WEB_DB, 'files'), root)}/{lookup}"
        write_lookup_csv(read_table(spark, data_dir, lookup), path)
        rows = read_lookup_csv(spark, path, schema)
        if lookup == "campaign_identifier":
            rows, quarantine = split_campaigns(rows)
            catalog.write_table(spark, quarantine, _fq(WEB_DB, "campaign_csv_quarantine"), root)
        stored = catalog.write_table(spark, rows, _fq(WEB_DB, f"{lookup}_csv"), root)
        loaded.append(catalog.conform(stored.withColumns(
            {"lookup": F.lit(lookup), "id": F.col(id_column), "name": F.col(name_column)}), LOOKUP_ROWS))
    return loaded[0].unionByName(loaded[1]).unionByName(loaded[2])


def build_product_performance_report(spark: SparkSession, data_dir: str,
                                     root: str | None = None) -> DataFrame:
    """Rebuild ``web_shop.product_performance_report`` and return it."""
    shop = load_web_shop(spark, data_dir)
    catalog.ensure_namespace(spark, WEB_DB, root)
    report = funnel.product_funnel(shop.events, shop.pages)
    return catalog.write_table(spark, report, _fq(WEB_DB, "product_performance_report"), root)


def build_category_performance_report(spark: SparkSession, data_dir: str,
                                      root: str | None = None) -> DataFrame:
    """Rebuild ``web_shop.product_category_performance_report`` and return it."""
    shop = load_web_shop(spark, data_dir)
    catalog.ensure_namespace(spark, WEB_DB, root)
    report = funnel.category_funnel(shop.events, shop.pages)
    return catalog.write_table(spark, report, _fq(WEB_DB, "product_category_performance_report"), root)


def build_campaign_analysis(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild ``web_shop.campaign_analysis`` (visits with their campaign) and return it."""
    shop = load_web_shop(spark, data_dir)
    catalog.ensure_namespace(spark, WEB_DB, root)
    visits = camp.visit_summary(shop.events, shop.pages, shop.users)
    valid, _ = split_campaigns(shop.campaigns_raw)
    return catalog.write_table(spark, camp.campaign_visits(visits, valid),
                               _fq(WEB_DB, "campaign_analysis"), root)


def build_sales_detail_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild ``restaurant.sales_detail`` (one row per sale, pre-joined) and return it."""
    r = load_restaurant(spark, data_dir)
    catalog.ensure_namespace(spark, RESTAURANT_DB, root)
    return catalog.write_table(spark, retail.sales_detail(r.sales, r.menu, r.members),
                               _fq(RESTAURANT_DB, "sales_detail"), root)


def quarantine_invalid_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write valid sales to ``restaurant.sales_clean`` and invalid ones, with the
    reason, to ``restaurant.sales_quarantine``; return the quarantine."""
    r = load_restaurant(spark, data_dir)
    catalog.ensure_namespace(spark, RESTAURANT_DB, root)
    clean, bad = retail.split_invalid_sales(r.sales, r.menu)
    catalog.write_table(spark, clean, _fq(RESTAURANT_DB, "sales_clean"), root)
    return catalog.write_table(spark, bad, _fq(RESTAURANT_DB, "sales_quarantine"), root)


MEMBERS_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()),
                               T.StructField("join_date", T.DateType())])


MEMBER_VERSIONS_SCHEMA = T.StructType([T.StructField("source", T.StringType()),
                                       T.StructField("version", T.LongType()),
                                       T.StructField("folder", T.StringType())])


def merge_members(spark: SparkSession, incoming: DataFrame, name: str,
                  root: str | None = None, source: str = "") -> DataFrame:
    """Merge enrolment rows into the members table keyed by customer_id.

    Each customer keeps its earliest non-NULL join date. The merge is a
    min over the union of stored and incoming rows, so it is idempotent and
    order-free: merging again, in another order or in batches gives the same
    table. Every merge writes a new version to a folder of its own and then
    records it, so a stop at any point leaves the last recorded version whole.
    Each ``source`` has its own versions; ``name`` shows the one merged last.
    """
    versions_name = f"{name}_versions"
    versions_at = catalog.create_typed_table(spark, versions_name, MEMBER_VERSIONS_SCHEMA, root)
    last = (spark.table(versions_name).where(F.col("source") == source)
            .orderBy(F.desc("version"), "folder").first())
    rows = catalog.conform(incoming, MEMBERS_SCHEMA)
    if last:
        rows = rows.unionByName(spark.read.schema(MEMBERS_SCHEMA).parquet(last.folder))
    folder = f"{catalog.table_location(spark, name, root)}/{uuid.uuid4().hex}"
    rows.groupBy("customer_id").agg(F.min("join_date").alias("join_date")).write.parquet(folder)
    (spark.createDataFrame([(source, last.version + 1 if last else 1, folder)], MEMBER_VERSIONS_SCHEMA)
     .coalesce(1).write.mode("append").parquet(versions_at))
    spark.catalog.refreshTable(versions_name)
    catalog.drop_report(spark, name)
    catalog.register_table(spark, name, folder, MEMBERS_SCHEMA)
    return spark.table(name)


def upsert_loyalty_members(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the enrolment source into ``restaurant.members_current``."""
    catalog.ensure_namespace(spark, RESTAURANT_DB, root)
    return merge_members(spark, read_table(spark, data_dir, "loyalty_members"),
                         _fq(RESTAURANT_DB, "members_current"), root, source=data_dir)


# --- Reference SQL (DuckDB) ---------------------------------------------------

LOAD_RETAIL_TABLES_SQL = """
SELECT 'sales' AS table_name, count(*) AS row_count FROM restaurant_sales
UNION ALL SELECT 'menu', count(*) FROM menu
UNION ALL SELECT 'members', count(*) FROM loyalty_members
"""

UPSERT_LOYALTY_MEMBERS_SQL = """
SELECT customer_id, min(join_date) AS join_date FROM loyalty_members GROUP BY customer_id
"""
