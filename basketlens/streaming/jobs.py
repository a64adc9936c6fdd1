"""Streaming jobs over the event and sales feeds.

Every ``run_*`` function starts one or more streaming queries over a feed
folder, processes what is available (``availableNow``), and returns the
current result read back from its output folder. Calling it again with the
same ``out_dir`` and ``checkpoint_dir`` after new files have landed resumes
from the last committed batch: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions import DEFAULT_CODES, DEFAULT_RULES, EventCodes, RetailRules, count_where
from basketlens.functions.exprs import exact_percent, exact_round2, exact_share
from basketlens.operators.funnel import product_pages
from basketlens.operators.quality import late_arrival
from basketlens.sources import schemas
from basketlens.streaming.upsert import (
    COMPACT_EVERY, has_data, read_current, read_stored, snapshot_path, upsert_batch, write_changes)


# --- Feeds ----------------------------------------------------------------------

def event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Web events landing as Parquet files, read with the fixed schema."""
    reader = spark.readStream.schema(schemas.WEB_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def sales_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Restaurant sales landing as Parquet files, read with the fixed schema."""
    reader = spark.readStream.schema(schemas.RESTAURANT_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# State grows with the visits and keys seen. On local disk it doesn't fill the executors'
# memory, whatever the session's default; one bounded buffer serves all stores of an executor.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _run(changes: DataFrame, mode: str, checkpoint: str, on_batch) -> None:
    """Run what is available of ``changes`` through ``on_batch(df, batch_id)``. A query takes
    its settings when it starts, so the session gets its own back right after."""
    conf = changes.sparkSession.conf
    own = {key: conf.get(key, None) for key in _STATE_CONF}
    try:
        for key, value in _STATE_CONF.items():
            conf.set(key, value)
        query = (changes.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                 .foreachBatch(on_batch).trigger(availableNow=True).start())
    finally:
        for key, value in own.items():
            conf.unset(key) if value is None else conf.set(key, value)
    _await(query)


def _run_upserts(changes: DataFrame, checkpoint: str, on_batch) -> None:
    """Run an update-mode streaming aggregation through ``on_batch(df, batch_id)``."""
    _run(changes, "update", checkpoint, on_batch)


def _run_additions(news: DataFrame, checkpoint: str, path: str, keys: list[str], measures: dict[str, F.Column]) -> None:
    """Add up each batch's ``measures`` per key and add them to the totals stored at
    ``path``. A replayed batch starts from the totals before it, so nothing counts twice."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Its few rows are used twice; kept, they don't run the batch and its state a second time.
        added = batch.groupBy(*keys).agg(*[m.cast("long").alias(name) for name, m in measures.items()]).persist()
        totals = added
        if has_data(batch.sparkSession, path):
            before = read_current(batch.sparkSession, path, keys, before=batch_id)
            totals = (added.unionByName(before.join(added.select(*keys), keys, "left_semi"))
                      .groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures]))
        upsert_batch(totals, batch_id, path, keys)
        added.unpersist()

    _run(news, "append", checkpoint, on_batch)


def _path(root: str, name: str) -> str:
    return os.path.join(root, name)


# --- Clean event table ------------------------------------------------------------

EVENT_KEY = ["visit_id", "cookie_id", "page_id", "event_type", "sequence_number", "event_time"]


def invalid_event_reason(known_type: F.Column) -> F.Column:
    return (F.when(F.col("visit_id").isNull(), F.lit("null_visit_id"))
            .when(F.col("cookie_id").isNull(), F.lit("null_cookie_id"))
            .when(F.col("event_time").isNull(), F.lit("null_event_time"))
            .when(known_type.isNull(), F.lit("unknown_event_type")))


def run_ingest_web_events(spark: SparkSession, source_dir: str, event_types: DataFrame,
                          out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate, quarantine and de-duplicate the event feed into a clean table.

    Invalid rows (no visit, cookie or time, or an unknown event type) are
    appended with their reason to ``quarantine`` by an exactly-once file
    sink. Valid rows are appended under their batch id. A redelivered copy can
    come however late, so copies meet where the table is read and in its
    snapshots: of each event the earliest ``received_at`` stays. No state is
    kept per event, and a batch costs what its own rows cost. Returns the clean table.
    """
    known = event_types.select("event_type").distinct().withColumn("_known", F.lit(True))
    tagged = (event_stream(spark, source_dir, max_files_per_trigger)
              .join(known, "event_type", "left")
              .withColumn("reason", invalid_event_reason(F.col("_known"))))
    quarantine = (tagged.where(F.col("reason").isNotNull()).drop("_known")
                  .writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", _path(checkpoint_dir, "quarantine"))
                  .option("path", _path(out_dir, "quarantine"))
                  .trigger(availableNow=True).start())
    valid = tagged.where(F.col("reason").isNull()).select(*EVENT_KEY, "received_at")
    path = _path(out_dir, "clean_changes")

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        write_changes(rows, batch_id, path)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            write_changes(clean_events(rows.sparkSession, out_dir), batch_id, snapshot_path(path))

    _run(valid, "append", _path(checkpoint_dir, "clean"), on_batch)
    _await(quarantine)
    return clean_events(spark, out_dir)


def clean_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean event table: one row per distinct valid event."""
    stored = read_stored(spark, _path(out_dir, "clean_changes"))
    current = stored.groupBy(*EVENT_KEY).agg(F.min("received_at").alias("received_at"))
    return current.select(*[f.name for f in schemas.WEB_EVENTS.fields])


# --- Running counts -----------------------------------------------------------------

def run_event_type_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running number of events per event type code (unknown codes included)."""
    counts = (event_stream(spark, source_dir, max_files_per_trigger)
              .groupBy("event_type").agg(F.count(F.lit(1)).alias("events")))
    path = _path(out_dir, "event_type_counts")
    _run_upserts(counts, checkpoint_dir, lambda df, b: upsert_batch(df, b, path, ["event_type"]))
    return read_current(spark, path, ["event_type"])


def run_late_arrivals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arrival day: rows received, rows more than an hour late, worst delay."""
    delay = F.timestamp_diff("SECOND", F.col("event_time"), F.col("received_at"))
    per_day = (event_stream(spark, source_dir, max_files_per_trigger)
               .groupBy(F.to_date("received_at").alias("arrival_date"))
               .agg(F.count(F.lit(1)).alias("arrived"),
                    count_where(F.col("event_time").isNotNull() & late_arrival()).alias("late"),
                    F.max(delay).cast("long").alias("max_delay_seconds")))
    path = _path(out_dir, "late_arrivals")
    _run_upserts(per_day, checkpoint_dir, lambda df, b: upsert_batch(df, b, path, ["arrival_date"]))
    return read_current(spark, path, ["arrival_date"])


# --- Per-visit state ----------------------------------------------------------------

def _cart_string(items: F.Column) -> F.Column:
    names = F.filter(F.transform(F.array_sort(items), lambda x: x["name"]), lambda n: n.isNotNull())
    return F.when(F.size(names) > 0, F.array_join(names, ","))


def run_visit_counters(spark: SparkSession, source_dir: str, pages: DataFrame, out_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """One row per visit with first and last event, counters, purchase flag and
    cart, upserted whenever a (possibly late) row of the visit arrives."""
    etype = F.col("event_type")
    item = F.when(etype == codes.cart_add,
                  F.struct(F.col("sequence_number").alias("seq"), F.col("page_name").alias("name")))
    visits = (event_stream(spark, source_dir, max_files_per_trigger)
              .where(F.col("visit_id").isNotNull())
              .join(pages.select("page_id", "page_name"), "page_id", "left")
              .groupBy("visit_id")
              .agg(F.min("event_time").alias("visit_start_time"),
                   F.max("event_time").alias("last_event_time"),
                   count_where(etype == codes.view).alias("page_views"),
                   count_where(etype == codes.cart_add).alias("cart_adds"),
                   count_where(etype == codes.impression).alias("impression"),
                   count_where(etype == codes.click).alias("click"),
                   F.max(F.when(etype == codes.purchase, 1).otherwise(0)).cast("int").alias("purchase"),
                   F.collect_list(item).alias("_cart")))
    path = _path(out_dir, "visit_counters")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        upsert_batch(df.withColumn("cart_products", _cart_string(F.col("_cart"))).drop("_cart"),
                     batch_id, path, ["visit_id"])

    _run_upserts(visits, checkpoint_dir, on_batch)
    return read_current(spark, path, ["visit_id"])


def run_checkout_abandonment(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None,
                             codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Checkout visits, those that also purchased, and the abandoned share.

    A visit counts once when its first checkout view arrives, and once more when it has
    both a checkout view and a purchase, whichever came first. The state store keeps
    which visits did so. A NULL visit id is one visit.
    """
    visit = F.coalesce(F.concat(F.lit("visit "), "visit_id"), F.lit("none"))
    rows = lambda: event_stream(spark, source_dir, max_files_per_trigger).select(visit.alias("visit"), "event_type", "page_id")
    checkout = (F.col("event_type") == codes.view) & (F.col("page_id") == codes.checkout_page)
    visits = lambda condition: rows().where(condition).select("visit").dropDuplicates()
    bought = visits(checkout).join(visits(F.col("event_type") == codes.purchase).toDF("buyer"), F.col("visit") == F.col("buyer"))
    added = lambda df, checkouts, purchases: df.select(
        F.lit(codes.checkout_page).alias("page_id"), F.lit(checkouts).alias("checkouts"), F.lit(purchases).alias("bought"))
    # Rows of any kind add nothing, but see to it that the totals exist.
    news = added(rows(), 0, 0).unionByName(added(visits(checkout), 1, 0)).unionByName(added(bought, 0, 1))
    path = _path(out_dir, "checkout_totals")
    _run_additions(news, checkpoint_dir, path, ["page_id"], {"total_initiated_checkouts": F.sum("checkouts"), "purchases": F.sum("bought")})
    if has_data(spark, path):
        totals = read_current(spark, path, ["page_id"])
    else:
        totals = spark.createDataFrame([(None, None)], "total_initiated_checkouts bigint, purchases bigint")
    rate = exact_round2(F.lit(100) - exact_share(F.col("purchases"), F.col("total_initiated_checkouts")))
    return totals.select("total_initiated_checkouts", "purchases", rate.alias("cart_abandonment_rate"))


def run_hourly_purchase_rate(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None,
                             codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Visits and purchasing visits per hour of event time, late rows included.

    A visit counts once for an hour when its first row of that hour arrives, and once
    more with its first purchase in it. The state store keeps which visits did so.
    """
    rows = lambda: (event_stream(spark, source_dir, max_files_per_trigger)
                    .where(F.col("visit_id").isNotNull() & F.col("event_time").isNotNull())
                    .withColumn("window_start", F.date_trunc("hour", "event_time").cast("timestamp_ntz")))
    pairs = lambda df: df.select("window_start", "visit_id").dropDuplicates()
    news = (pairs(rows()).select("window_start", F.lit(1).alias("seen"), F.lit(0).alias("bought"))
            .unionByName(pairs(rows().where(F.col("event_type") == codes.purchase)).select(
                "window_start", F.lit(0).alias("seen"), F.lit(1).alias("bought"))))
    path = _path(out_dir, "hourly_purchase_rate")
    _run_additions(news, checkpoint_dir, path, ["window_start"], {"visits": F.sum("seen"), "purchase_visits": F.sum("bought")})
    if has_data(spark, path):
        hours = read_current(spark, path, ["window_start"])
    else:
        hours = spark.createDataFrame([], "window_start timestamp_ntz, visits bigint, purchase_visits bigint")
    return hours.withColumn("purchase_rate_percent", exact_percent(F.col("purchase_visits"), F.col("visits")))


_FUNNEL_REPORT = "product string, page_view bigint, cart_adds bigint, abandoned bigint, purchases bigint"


def _single_add_changes(visits: DataFrame) -> DataFrame:
    """Per product of a visit, how its single add changed sides with the current batch.

    ``visits`` holds each touched visit's ``adds`` (product, and the time ``at`` of the batch
    that brought it) and the times of the batches with its first and last purchase rows. All
    rows of a batch share one time, so what has another time is what was there before it.
    """
    now = F.current_timestamp()
    is_old = lambda at: F.coalesce(at != now, F.lit(False))
    one = lambda adds, product, kept: (F.size(F.filter(
        adds, lambda add: (add["product"] == product) & kept(add["at"]))) == 1).cast("long")
    products = F.array_distinct(F.transform("adds", lambda add: add["product"]))
    singles = F.transform(products, lambda product: F.struct(
        product.alias("product"), one(F.col("adds"), product, lambda at: F.lit(True)).alias("single"),
        one(F.col("adds"), product, is_old).alias("was_single")))
    bought = F.col("last_purchase").isNotNull().cast("long")
    had_bought = (is_old(F.col("first_purchase")) | is_old(F.col("last_purchase"))).cast("long")
    return (visits.select(bought.alias("bought"), had_bought.alias("had_bought"), F.inline(singles))
            .select("product",
                    (F.col("single") * (1 - F.col("bought")) - F.col("was_single") * (1 - F.col("had_bought"))).alias("abandoned"),
                    (F.col("single") * F.col("bought") - F.col("was_single") * F.col("had_bought")).alias("purchases"))
            .where((F.col("abandoned") != 0) | (F.col("purchases") != 0)))


def _latest_batch(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest batch partition of ``path`` (optionally older than ``before``)."""
    from basketlens.streaming.upsert import BATCH_COL, has_data
    if before is not None:
        # Every batch stores its report, so the previous one is normally the
        # partition just below; read it directly instead of listing them all.
        direct = f"{path.rstrip('/')}/{BATCH_COL}={before - 1}"
        if before > 0 and has_data(spark, direct):
            return spark.read.parquet(direct)
    if not has_data(spark, path):
        return None
    stored = spark.read.parquet(path)
    if before is not None:
        stored = stored.where(F.col(BATCH_COL) < before)
    newest = stored.agg(F.max(BATCH_COL)).first()[0]
    if newest is None:
        return None
    return stored.where(F.col(BATCH_COL) == newest).drop(BATCH_COL)


def run_product_funnel(spark: SparkSession, source_dir: str, pages: DataFrame, out_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Keep the per-product funnel report current while events stream in.

    Views and adds only ever add up. Whether a product's single add in a visit counts as
    abandoned or purchased can change with late rows, so the state store keeps each
    visit's adds and purchases (NULL visit id is one visit), and a touched visit emits
    the change: a late purchase moves its single adds from abandoned to purchases. Each
    batch adds the summed changes to the report (one row per product) and
    stores the new report under the batch id; a replayed batch rebuilds its
    report from the previous batch's, so nothing is counted twice. Work per
    batch follows the visits the batch touches, not the visits seen so far.
    """
    etype = F.col("event_type")
    rows = lambda: (event_stream(spark, source_dir, max_files_per_trigger)
                    .select("visit_id", "page_id", "event_type")
                    .join(product_pages(pages).select("page_id", "product"), "page_id", "left"))
    on_product = F.col("product").isNotNull()
    counted = rows().where(on_product).select(
        "product", (etype == codes.view).cast("long").alias("page_view"), (etype == codes.cart_add).cast("long").alias("cart_adds"),
        F.lit(0).cast("long").alias("abandoned"), F.lit(0).cast("long").alias("purchases"))
    bought_at = F.when(etype == codes.purchase, F.col("at"))
    visits = (rows().where((on_product & (etype == codes.cart_add)) | (etype == codes.purchase))
              .withColumn("at", F.current_timestamp())
              .groupBy("visit_id")
              .agg(F.collect_list(F.when(etype == codes.cart_add, F.struct("product", "at"))).alias("adds"),
                   F.min(bought_at).alias("first_purchase"), F.max(bought_at).alias("last_purchase")))
    changed = _single_add_changes(visits).select(
        "product", F.lit(0).cast("long").alias("page_view"), F.lit(0).cast("long").alias("cart_adds"), "abandoned", "purchases")
    report_path = _path(out_dir, "product_performance_report")
    measures = ["page_view", "cart_adds", "abandoned", "purchases"]

    def on_batch(changes: DataFrame, batch_id: int) -> None:
        previous = _latest_batch(spark, report_path, before=batch_id)
        parts = changes.select("product", *measures)
        if previous is not None:
            parts = parts.unionByName(previous.select("product", *measures))
        report = parts.groupBy("product").agg(*[F.sum(m).cast("long").alias(m) for m in measures])
        write_changes(report.coalesce(1), batch_id, report_path)

    _run(counted.unionByName(changed), "update", checkpoint_dir, on_batch)
    report = _latest_batch(spark, report_path)
    if report is None:
        return spark.createDataFrame([], _FUNNEL_REPORT)
    return report


# --- Event-time windows with a lateness allowance ------------------------------------
# Watermarks need instants; event times are wall-clock times without a zone.
# They are mapped to instants as if they were UTC and back, which keeps the
# hour boundaries independent of the session time zone.

def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _utc_instant(wall_clock: F.Column) -> F.Column:
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), wall_clock))


def _wall_clock(instant: F.Column) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def run_hourly_traffic_watermarked(spark: SparkSession, source_dir: str, out_dir: str,
                                   checkpoint_dir: str, lateness: str = "1 hour",
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly event and visit counts, each hour final once closed.

    The watermark trails the latest event time seen by ``lateness``; an hour
    is emitted once the watermark passes its end, and rows arriving after
    that are dropped. Rows are first counted per (hour, visit) and then per
    hour, two chained windowed aggregations, so visits are counted exactly
    (distinct non-NULL visit ids) while state holds only the open hours.
    """
    per_visit = (event_stream(spark, source_dir, max_files_per_trigger)
                 .where(F.col("event_time").isNotNull())
                 .withColumn("_instant", _utc_instant(F.col("event_time")))
                 .withWatermark("_instant", lateness)
                 .groupBy(F.window("_instant", "1 hour"), "visit_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    hourly = (per_visit.groupBy(F.window(F.window_time("window"), "1 hour"))
              .agg(F.sum("n").cast("long").alias("events"), F.count("visit_id").alias("visits"))
              .select(_wall_clock(F.col("window.start")).alias("window_start"),
                      _wall_clock(F.col("window.end")).alias("window_end"), "events", "visits"))
    path = _path(out_dir, "hourly_traffic")
    query = (hourly.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).option("path", path)
             .trigger(availableNow=True).start())
    _await(query)
    return spark.read.parquet(path)


# --- Ads ---------------------------------------------------------------------------------

def run_ad_click_through(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Per page: ad impressions, those clicked later in their visit, and the rate.

    Impressions and clicks are two streams, each without repeated rows, joined on visit
    and page. The join keeps both sides in the state store, so it finds a pair when the
    second of the two arrives, whichever that is. Each new impression and each first
    click of an impression then adds one to the page's stored counts. State grows with
    the ads shown, since any of them can still be clicked by a late row.
    """
    place = ["visit_id", "page_id", "sequence_number"]

    def ads(event_type: int) -> DataFrame:
        rows = event_stream(spark, source_dir, max_files_per_trigger).where(F.col("event_type") == event_type)
        return rows.where(F.col("visit_id").isNotNull() & F.col("page_id").isNotNull()).select(*place).dropDuplicates()

    shown = ads(codes.impression)
    clicks = ads(codes.click).toDF("_visit", "_page", "_place")
    clicked = (ads(codes.impression)
               .join(clicks, (F.col("visit_id") == F.col("_visit")) & (F.col("page_id") == F.col("_page")) & (F.col("_place") > F.col("sequence_number")))
               .select(*place).dropDuplicates())
    news = shown.select("page_id", F.lit(1).alias("shown"), F.lit(0).alias("clicked")).unionByName(
        clicked.select("page_id", F.lit(0).alias("shown"), F.lit(1).alias("clicked")))
    path = _path(out_dir, "ad_click_through")
    _run_additions(news, checkpoint_dir, path, ["page_id"], {"impressions": F.sum("shown"), "clicked_impressions": F.sum("clicked")})
    pages = read_current(spark, path, ["page_id"])
    return pages.withColumn("click_through_percent", exact_percent(F.col("clicked_impressions"), F.col("impressions")))


# --- Restaurant sales ------------------------------------------------------------------

def run_sales_points(spark: SparkSession, source_dir: str, menu: DataFrame, out_dir: str,
                     checkpoint_dir: str, rules: RetailRules = DEFAULT_RULES,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Each customer's loyalty points, updated as sales batches arrive."""
    bonus = F.col("product_name").isin(list(rules.bonus_products))
    points = F.col("price") * F.when(bonus, rules.rate * rules.multiplier).otherwise(rules.rate)
    totals = (sales_stream(spark, source_dir, max_files_per_trigger)
              .join(menu, "product_id")
              .groupBy("customer_id").agg(F.sum(points).cast("long").alias("total_points")))
    path = _path(out_dir, "customer_points")
    _run_upserts(totals, checkpoint_dir, lambda df, b: upsert_batch(df, b, path, ["customer_id"]))
    return read_current(spark, path, ["customer_id"])


# --- Campaign analysis kept current ---------------------------------------------------

def run_campaign_analysis_incremental(spark: SparkSession, source_dir: str, pages: DataFrame,
                                      users: DataFrame, campaigns: DataFrame, out_dir: str,
                                      checkpoint_dir: str, max_files_per_trigger: int | None = None,
                                      codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Keep the campaign analysis table equal to a full rebuild over all rows
    received so far, touching only the (visit, user) groups a batch changes.

    Events meet the users table on their cookie as they arrive and are
    aggregated per (visit_id, user_id) in the state store, so each batch
    emits the complete current summary of exactly the groups it touched. A
    touched group's rows (one per campaign whose window holds its start) are
    replaced as a set: a late row that moves the start out of a campaign
    removes that row, and untouched groups are not read. ``campaigns`` holds
    parsed campaign rows; ``users`` is the current users table.
    """
    from basketlens.operators.campaigns import VISIT_COLUMNS, match_campaigns
    from basketlens.streaming.upsert import TOMBSTONE_COL, read_row_sets, write_marked_rows

    etype = F.col("event_type")
    links = users.select("user_id", "cookie_id").where(F.col("cookie_id").isNotNull())
    item = F.when(etype == codes.cart_add,
                  F.struct(F.col("sequence_number").alias("seq"), F.col("page_name").alias("name")))
    groups = (event_stream(spark, source_dir, max_files_per_trigger)
              .where(F.col("cookie_id").isNotNull())
              .join(links, "cookie_id")
              .join(pages.select("page_id", "page_name"), "page_id", "left")
              .groupBy("visit_id", "user_id")
              .agg(F.min("event_time").alias("visit_start_time"),
                   count_where(etype == codes.view).alias("page_views"),
                   count_where(etype == codes.cart_add).alias("cart_adds"),
                   count_where(etype == codes.impression).alias("impression"),
                   count_where(etype == codes.click).alias("click"),
                   F.max(F.when(etype == codes.purchase, 1).otherwise(0)).cast("int").alias("purchase"),
                   F.collect_list(item).alias("_cart")))
    keys = ["visit_id", "user_id"]
    path = _path(out_dir, "campaign_analysis")

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        # One pass: a group in no campaign leaves a single row that only marks it as replaced.
        summaries = changed.withColumn("cart_products", _cart_string(F.col("_cart"))).drop("_cart")
        matched = F.col("_day").isNotNull()
        rows = match_campaigns(summaries, campaigns, "left").select(
            *[F.col(c) if c in keys else F.when(matched, F.col(c)).alias(c) for c in (*VISIT_COLUMNS, "campaign_name")],
            (~matched).alias(TOMBSTONE_COL))
        write_marked_rows(rows, keys, batch_id, path)

    _run_upserts(groups, checkpoint_dir, on_batch)
    return read_row_sets(spark, path, keys)
