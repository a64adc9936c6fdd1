"""Approximate answers and sampling for very large event volumes.

Distinct counts use HyperLogLog++ sketches and percentiles a quantile
sketch, each one partial-aggregation pass; heavy cookies are found in a row
sample and then counted exactly; sampling hashes visit ids. No operator
shuffles raw rows or gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Relative standard deviation asked of the distinct-count sketches. At 1%
# the 5% error bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error about 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_monthly_visits(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct visits per month number, years merged."""
    return (events.groupBy(F.month("event_time").alias("month"))
            .agg(F.approx_count_distinct("visit_id", rsd).alias("unique_visits")))


def approx_distinct_cookies_per_page(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct cookies per page id (NULL page is a group)."""
    return (events.groupBy("page_id")
            .agg(F.approx_count_distinct("cookie_id", rsd).alias("cookies")))


def visit_durations(events: DataFrame) -> DataFrame:
    """Seconds from first to last event of each visit with a visit id and a time."""
    timed = events.where(F.col("visit_id").isNotNull() & F.col("event_time").isNotNull())
    per_visit = timed.groupBy("visit_id").agg(F.min("event_time").alias("t0"),
                                              F.max("event_time").alias("t1"))
    return per_visit.select(
        "visit_id",
        (F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("t1")) / F.lit(1_000_000.0))
        .alias("duration_seconds"))


def approx_visit_duration_quantiles(events: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of visit duration, one row per requested quantile."""
    qs = [float(q) for q in quantiles]
    sketch = visit_durations(events).agg(
        F.percentile_approx("duration_seconds", qs, accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                         F.col("values").alias("duration_seconds"))
    return (sketch.select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").alias("quantile"),
                    F.col("p.duration_seconds").cast("double").alias("duration_seconds")))


def heavy_cookies(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Cookies holding at least ``share`` of all event rows, with exact counts.

    One count per cookie, combined before the shuffle, so a cookie with a
    large part of all rows arrives as one row per task.
    """
    total = events.agg(F.count(F.lit(1))).scalar()
    counts = events.where(F.col("cookie_id").isNotNull()).groupBy("cookie_id").agg(F.count(F.lit(1)).alias("events"))
    return counts.where(F.col("events") >= F.lit(share) * total)


def sample_visits(events: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Every row of a random ~``fraction`` of visits (NULL visit never chosen).

    A visit is chosen when a seeded hash of its id falls below ``fraction``,
    so each visit is in or out as a whole, the choice is independent across
    visits and repeatable, and no shuffle is needed.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("visit_id")), F.lit(buckets)) / F.lit(float(buckets))
    return events.where(F.col("visit_id").isNotNull() & (u < F.lit(fraction)))
