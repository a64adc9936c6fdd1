"""Catalog namespaces and tables: create, append, scan, store and drop.

These are the storage steps of the reports: a report is rebuilt in full and
replaces the previous copy, so a job can be rerun or resumed any number of
times and always leaves exactly one copy of each table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def use_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if it is missing and make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{where}")
    spark.catalog.setCurrentDatabase(name)


def create_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create an empty typed Parquet table unless it already exists."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, source="parquet", schema=schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name; missing columns become NULL."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def append_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append rows converted to the stored table's column types, by name."""
    schema = spark.table(name).schema
    conform(df, schema).write.mode("append").insertInto(name)


def replace_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace all rows of an existing typed table, converting types by name.

    Used for loads that must be repeatable: the table holds the source rows
    exactly once however often the load runs.
    """
    schema = spark.table(name).schema
    conform(df, schema).write.mode("overwrite").insertInto(name, overwrite=True)


def scan_table(spark: SparkSession, name: str, order_by: list[str] | None = None) -> DataFrame:
    """Return a stored table, optionally sorted."""
    df = spark.table(name)
    return df.orderBy(*order_by) if order_by else df


def drop_report(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists, so a rebuild can be repeated."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def save_report(df: DataFrame, name: str) -> None:
    """Store a result as a table, replacing any previous copy."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)




# --- Path-backed tables -------------------------------------------------------
# Reports are written to a folder and registered as external tables. The
# data outlives the session's catalog, so a job restarted in a new session
# finds (and replaces) what an earlier run stored instead of failing on an
# existing location.

def store_root(spark: SparkSession) -> str:
    """Folder under the session's warehouse where this package stores tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/basketlens"


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    root = root or store_root(spark)
    return f"{root}/{name.replace('.', '/')}"


def ensure_namespace(spark: SparkSession, name: str, root: str | None = None) -> None:
    """Create the database at its folder if it is missing (the current one is kept)."""
    location = table_location(spark, name, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")


def register_table(spark: SparkSession, name: str, location: str,
                   schema: T.StructType | None = None) -> None:
    """Register (or refresh) an external Parquet table at ``location``."""
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
        return
    if schema is not None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING parquet LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{location}'")


def publish_table(spark: SparkSession, name: str, folder: str, schema: T.StructType) -> DataFrame:
    """Let the table ``name`` show the rows of a finished folder from now on.

    A table that exists with this schema is switched in one step, so readers always
    find it. The folder it showed before is left to the storage's retention policy."""
    types = lambda fields: [(f.name, f.dataType) for f in fields]
    if spark.catalog.tableExists(name) and types(spark.table(name).schema) == types(schema):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{folder}'")
    else:
        drop_report(spark, name)
        register_table(spark, name, folder, schema)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace the table ``name`` with ``df`` and return it.

    The rows go to a new folder first. Until they are complete, and if writing them
    fails, the table keeps its earlier rows.
    """
    folder = f"{table_location(spark, name, root)}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return publish_table(spark, name, folder, df.schema)


def create_typed_table(spark: SparkSession, name: str, schema: T.StructType,
                       root: str | None = None) -> str:
    """Create an empty typed table at its folder unless it exists; return the folder."""
    location = table_location(spark, name, root)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) "
                  f"USING parquet LOCATION '{location}'")
    return location
