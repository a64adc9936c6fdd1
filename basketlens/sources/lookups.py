"""Typed loading of the web shop's lookup tables.

Campaign bounds arrive as spreadsheet text, month first with a one- or
two-digit hour (``01/22/2024 0:00``). They are parsed without going through a
time zone, and rows whose bounds are empty or not a real date-time are split
off into a quarantine with the reason, rather than silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources import schemas

# month/day/year hour:minute, month and day with one or two digits.
CAMPAIGN_TIME_PATTERN = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\s*$"


def parse_campaign_time(text) -> "F.Column":
    """Parse ``MM/dd/yyyy H:mm`` text to timestamp_ntz; NULL when invalid."""
    col = F.col(text) if isinstance(text, str) else text
    parts = [F.regexp_extract(col, CAMPAIGN_TIME_PATTERN, i) for i in range(1, 6)]
    matched = col.rlike(CAMPAIGN_TIME_PATTERN)
    month, day, year, hour, minute = (p.cast("int") for p in parts)
    return F.when(
        matched,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def split_campaigns(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw campaign rows into (valid, quarantine).

    valid: campaign_id, products (empty text -> NULL), campaign_name,
    start_date, end_date as timestamp_ntz. Identical rows are both kept.
    quarantine: the raw columns plus ``reason``.
    """
    parsed = (raw
              .withColumn("_start", parse_campaign_time("start_date"))
              .withColumn("_end", parse_campaign_time("end_date")))
    blank = lambda c: F.col(c).isNull() | (F.trim(F.col(c)) == "")
    reason = (F.when(blank("start_date"), F.lit("empty_start_date"))
              .when(F.col("_start").isNull(), F.lit("invalid_start_date"))
              .when(blank("end_date"), F.lit("empty_end_date"))
              .when(F.col("_end").isNull(), F.lit("invalid_end_date")))
    parsed = parsed.withColumn("_reason", reason)
    valid = (parsed.where(F.col("_reason").isNull())
             .select(
                 F.col("campaign_id").cast("int").alias("campaign_id"),
                 F.when(F.col("products") == "", F.lit(None).cast("string"))
                  .otherwise(F.col("products")).alias("products"),
                 "campaign_name",
                 F.col("_start").alias("start_date"),
                 F.col("_end").alias("end_date")))
    quarantine = (parsed.where(F.col("_reason").isNotNull())
                  .select("campaign_id", "products", "campaign_name",
                          "start_date", "end_date", F.col("_reason").alias("reason")))
    return valid, quarantine


def valid_campaigns(raw: DataFrame) -> DataFrame:
    return split_campaigns(raw)[0]


#: Quotes inside text are doubled and outer spaces belong to the text.
CSV_FORMAT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n", "nullValue": "",
              "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_lookup_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a lookup exported as CSV: header row, empty field as NULL, line
    breaks allowed inside quotes.

    Times stay text here and go through ``split_campaigns``; failing fast on
    a malformed row keeps bad lookups from loading half way.
    """
    return spark.read.schema(schema).options(mode="FAILFAST", multiLine=True, **CSV_FORMAT).csv(path)


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Write a lookup as CSV so that ``read_lookup_csv`` returns its text exactly,
    except that empty text comes back as NULL."""
    df.write.mode("overwrite").options(quoteAll=True, **CSV_FORMAT).csv(path)


CAMPAIGN_RAW_SCHEMA = schemas.CAMPAIGN_IDENTIFIER_RAW
