"""Streaming jobs against their batch counterparts on small rows built here.

Rows land in a feed folder in two waves; the job runs after each wave with
the same checkpoint (a stop and restart), and its result must equal the
batch operator over every row landed. The second wave holds late rows that
change what the first run stored.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketlens.operators import campaigns as camp
from basketlens.operators import  traffic
from basketlens.sources import schemas
from basketlens.streaming import jobs
from oracle import normalize


def ts(day, hour, minute=0):
    return dt.datetime(2024, 2, day, hour, minute)


# Made-up pages: two product pages in one category, checkout and confirmation.
PAGES = [
    (1, "Home Page", None, None),
    (2, "Salmon", "Fish", 1),
    (3, "Tuna", "Fish", 2),
    (12, "Checkout", None, None),
    (13, "Confirmation", None, None),
]

# Made-up visits. Visit "a" gets a purchase only in the second wave; visit
# "b" gets a row in the second wave that moves its start out of the campaign;
# visit "c" has a cookie shared by two users; one row has no visit.
WAVE_1 = [
    ("a", "k1", 1, 1, 1, ts(10, 9), ts(10, 9)),
    ("a", "k1", 2, 2, 2, ts(10, 9, 5), ts(10, 9, 5)),
    ("a", "k1", 3, 2, 3, ts(10, 9, 6), ts(10, 9, 6)),
    ("a", "k1", 12, 1, 4, ts(10, 9, 7), ts(10, 9, 7)),
    ("b", "k2", 2, 1, 1, ts(12, 10), ts(12, 10)),
    ("b", "k2", 2, 2, 2, ts(12, 10, 1), ts(12, 10, 1)),
    ("b", "k2", 2, 4, 3, ts(12, 10, 2), ts(12, 10, 2)),
    ("c", "k3", 3, 1, 1, ts(11, 8), ts(11, 8)),
    ("c", "k3", 3, 2, 2, ts(11, 8, 1), ts(11, 8, 1)),
    (None, "k1", 2, 2, 1, ts(10, 12), ts(10, 12)),
    ("d", "k9", 2, 2, 1, ts(10, 13), ts(10, 13)),
]
WAVE_2 = [
    ("a", "k1", 13, 3, 5, ts(10, 9, 8), ts(10, 11)),
    ("b", "k2", 1, 5, 0, ts(5, 23), ts(12, 11)),
    ("c", "k3", 3, 2, 2, ts(11, 8, 1), ts(11, 9)),
    ("e", "k2", 3, 2, 1, ts(12, 14), ts(12, 14)),
    ("e", "k2", 12, 1, 2, ts(12, 14, 1), ts(12, 14, 1)),
]

# Made-up users: k3 belongs to users 3 and 4; k9 has no user; user 5 never visits.
USERS = [(1, "k1", ts(1, 0)), (2, "k2", ts(1, 0)), (3, "k3", ts(1, 0)), (4, "k3", ts(1, 0)),
         (5, "k5", ts(1, 0))]

# A made-up campaign from the 10th to the 12th of February, bounds parsed.
CAMPAIGNS = [(1, "1-3", "Winter Fish", ts(10, 0), ts(12, 23, 59))]


@pytest.fixture()
def feed(spark):
    base = tempfile.mkdtemp(prefix="feed-", dir=os.path.dirname(spark.conf.get("spark.checkpoint.dir")))
    return {"landing": os.path.join(base, "landing"), "out": os.path.join(base, "out"),
            "checkpoint": os.path.join(base, "checkpoint")}


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def two_waves(spark, feed, waves, schema, run):
    for rows in waves:
        land(spark, rows, schema, feed["landing"])
        result = run(feed)
    return result


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.WEB_EVENTS)


def pages_df(spark):
    return spark.createDataFrame(PAGES, schemas.PAGE_HIERARCHY)


def rows_of(df, columns=None):
    if columns:
        df = df.select(*columns)
    return normalize(tuple(r) for r in df.collect())


def test_campaign_analysis_stays_equal_to_a_rebuild(spark, feed):
    pages = pages_df(spark)
    users = spark.createDataFrame(USERS, schemas.SITE_USERS)
    campaigns = spark.createDataFrame(CAMPAIGNS, schemas.CAMPAIGN_IDENTIFIER)

    def run(f):
        return jobs.run_campaign_analysis_incremental(spark, f["landing"], pages, users, campaigns,
                                                      f["out"], f["checkpoint"])

    land(spark, WAVE_1, schemas.WEB_EVENTS, feed["landing"])
    first = run(feed)
    want_first = camp.campaign_visits(camp.visit_summary(events_df(spark, WAVE_1), pages, users), campaigns)
    assert rows_of(first) == rows_of(want_first, first.columns)
    assert "b" in {r.visit_id for r in first.collect()}

    land(spark, WAVE_2, schemas.WEB_EVENTS, feed["landing"])
    second = run(feed)
    want = camp.campaign_visits(camp.visit_summary(events_df(spark, WAVE_1 + WAVE_2), pages, users),
                                campaigns)
    assert rows_of(second) == rows_of(want, second.columns)
    by_visit = {r.visit_id: r for r in second.collect()}
    assert "b" not in by_visit            # its start moved before the campaign
    assert by_visit["a"].purchase == 1    # the late purchase reached the stored row
    assert sorted(r.user_id for r in second.collect() if r.visit_id == "c") == [3, 4]


def test_checkout_abandonment_running_counts(spark, feed):
    result = two_waves(spark, feed, [WAVE_1, WAVE_2], schemas.WEB_EVENTS,
                       lambda f: jobs.run_checkout_abandonment(spark, f["landing"], f["out"], f["checkpoint"]))
    want = traffic.checkout_abandonment(events_df(spark, WAVE_1 + WAVE_2))
    assert rows_of(result) == rows_of(want, result.columns)


def test_event_type_counts_count_every_row_once(spark, feed):
    result = two_waves(spark, feed, [WAVE_1, WAVE_2], schemas.WEB_EVENTS,
                       lambda f: jobs.run_event_type_counts(spark, f["landing"], f["out"], f["checkpoint"]))
    want = events_df(spark, WAVE_1 + WAVE_2).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    assert rows_of(result) == rows_of(want, result.columns)


def test_visit_counters_upsert_late_rows(spark, feed):
    pages = pages_df(spark)
    result = two_waves(spark, feed, [WAVE_1, WAVE_2], schemas.WEB_EVENTS, lambda f: jobs.run_visit_counters(
        spark, f["landing"], pages, f["out"], f["checkpoint"]))
    got = {r.visit_id: r for r in result.collect()}
    assert sorted(got) == ["a", "b", "c", "d", "e"]
    assert got["b"].visit_start_time == ts(5, 23) and got["b"].click == 1
    assert got["a"].purchase == 1 and got["a"].cart_products == "Salmon,Tuna"
    assert got["c"].cart_adds == 2 and got["c"].cart_products == "Tuna,Tuna"


def test_ingest_quarantines_and_drops_redelivered_rows(spark, feed):
    types = spark.createDataFrame([(t,) for t in range(1, 6)], "event_type int")
    bad = [(None, "k1", 1, 1, 9, ts(10, 9), ts(10, 9)), ("z", "k1", 1, 7, 1, ts(10, 9), ts(10, 9))]
    redelivered = [WAVE_1[0][:6] + (ts(10, 20),)]
    result = two_waves(spark, feed, [WAVE_1 + bad, WAVE_2 + redelivered], schemas.WEB_EVENTS,
                       lambda f: jobs.run_ingest_web_events(spark, f["landing"], types, f["out"],
                                                            f["checkpoint"]))
    valid = [r for r in WAVE_1 + WAVE_2 if r[0] is not None]
    distinct = {r[:6]: r for r in sorted(valid, key=lambda r: r[6], reverse=True)}
    assert rows_of(result) == normalize(distinct.values())
    quarantine = spark.read.parquet(os.path.join(feed["out"], "quarantine"))
    assert sorted(r.reason for r in quarantine.collect()) == [
        "null_visit_id", "null_visit_id", "unknown_event_type"]


def test_clean_events_keep_the_earliest_copy_without_state_per_event(spark, feed, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    types = spark.createDataFrame([(1,)], "event_type int")
    copy = lambda page, hour: ("a", "k1", page, 1, 1, ts(10, 9), ts(10, hour))
    waves = [[copy(1, 12), copy(None, 12)], [copy(1, 11), copy(None, 13)], [copy(1, 14)], [copy(1, 10), copy(1, 15)]]
    result = two_waves(spark, feed, waves, schemas.WEB_EVENTS, lambda f: jobs.run_ingest_web_events(
        spark, f["landing"], types, f["out"], f["checkpoint"]))
    assert rows_of(result) == normalize([copy(1, 10), copy(None, 12)])
    assert os.path.isdir(os.path.join(feed["out"], "clean_changes_snapshots"))
    assert not os.path.exists(os.path.join(feed["checkpoint"], "clean", "state"))


def test_watermarked_hours_drop_rows_later_than_the_allowance(spark, feed):
    on_time = [("v1", "k1", 1, 1, 1, ts(10, 9, 10), ts(10, 9, 10)),
               ("v2", "k2", 1, 1, 1, ts(10, 9, 50), ts(10, 9, 50)),
               ("v3", "k1", 1, 1, 1, ts(10, 12, 30), ts(10, 12, 30))]
    later = [("v4", "k2", 1, 1, 1, ts(10, 9, 20), ts(10, 13)),   # hour 9 is closed: dropped
             ("v5", "k2", 1, 1, 1, ts(10, 15, 30), ts(10, 15, 30))]
    result = two_waves(spark, feed, [on_time, later], schemas.WEB_EVENTS,
                       lambda f: jobs.run_hourly_traffic_watermarked(spark, f["landing"], f["out"],
                                                                     f["checkpoint"]))
    got = {r.window_start: (r.events, r.visits) for r in result.collect()}
    assert got[ts(10, 9)] == (2, 2)
    assert ts(10, 15) not in got          # still open at the end of the feed


def test_snapshots_keep_reads_equal_to_the_full_history(spark, feed):
    from basketlens.streaming import upsert
    path, sets = os.path.join(feed["out"], "counts"), os.path.join(feed["out"], "sets")
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 1), (None, 5)],
        [("b", 7)],
        [(None, 6), ("d", 1)],
    ]
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, n long")
        upsert.upsert_batch(df, batch_id, path, ["k"], every=2)
        upsert.write_row_sets(df, df.select("k"), ["k"], batch_id, sets, every=2)
    # Batch 5 empties key "a" of the row-set table after the last snapshot.
    upsert.write_row_sets(spark.createDataFrame([], "k string, n long"),
                          spark.createDataFrame([("a",)], "k string"), ["k"], 5, sets, every=2)
    assert os.path.isdir(upsert.snapshot_path(path))
    got = rows_of(upsert.read_current(spark, path, ["k"]), ["k", "n"])
    assert got == normalize([("a", 2), ("b", 7), ("c", 1), (None, 6), ("d", 1)])
    got_sets = rows_of(upsert.read_row_sets(spark, sets, ["k"]), ["k", "n"])
    assert got_sets == normalize([("b", 7), ("c", 1), (None, 6), ("d", 1)])


def test_latest_rows_are_picked_in_partitions_of_bounded_size(spark, feed, monkeypatch):
    from basketlens.streaming import upsert
    path, sets = os.path.join(feed["out"], "many"), os.path.join(feed["out"], "many-sets")
    for batch_id in (0, 1):
        df = spark.range(40).select(F.when(F.col("id") > 0, F.concat(F.lit("k"), "id")).alias("k"), (F.col("id") + batch_id).alias("n"))
        upsert.upsert_batch(df, batch_id, path, ["k"])
        upsert.write_row_sets(df, df.select("k"), ["k"], batch_id, sets)
    want = normalize([(f"k{i}" if i else None, i + 1) for i in range(40)])
    monkeypatch.setattr(upsert, "TASK_ROWS", 4)
    for read, stored, partitions in ((upsert.read_current, path, 20), (upsert.read_row_sets, sets, 40)):
        current = read(spark, stored, ["k"])
        assert rows_of(current, ["k", "n"]) == want
        assert current.rdd.getNumPartitions() == partitions


def test_hourly_purchase_rate_follows_late_purchases(spark, feed):
    result = two_waves(spark, feed, [WAVE_1, WAVE_2], schemas.WEB_EVENTS,
                       lambda f: jobs.run_hourly_purchase_rate(spark, f["landing"], f["out"], f["checkpoint"]))
    rows = [r for r in WAVE_1 + WAVE_2 if r[0] is not None and r[5] is not None]
    hours = {}
    for visit, _, _, etype, _, t, _ in rows:
        hour = t.replace(minute=0, second=0, microsecond=0)
        seen = hours.setdefault(hour, {})
        seen[visit] = seen.get(visit, False) or etype == 3
    got = {r.window_start: (r.visits, r.purchase_visits) for r in result.collect()}
    assert got == {h: (len(v), sum(v.values())) for h, v in hours.items()}
    assert got[ts(10, 9)] == (1, 1)       # visit "a" bought in a late row


def test_ad_clicks_match_impressions_in_either_order(spark, feed):
    ad = lambda visit, page, kind, n: (visit, "k1", page, kind, n, ts(10, 9), ts(10, 9))
    first = [ad("a", 2, 4, 3), ad("a", 2, 4, 3), ad("a", 2, 4, 5), ad("b", 2, 5, 9), ad("c", 3, 4, 1), ad("d", 99, 4, 1), ad(None, 2, 4, 1)]
    later = [ad("a", 2, 5, 4), ad("a", 2, 5, 4), ad("b", 2, 4, 8), ad("b", 2, 4, 9), ad("c", 2, 5, 2), ad("a", 2, 4, 3), ad("e", None, 4, 1)]
    last = [ad("a", 2, 5, 8)]
    run = lambda f: jobs.run_ad_click_through(spark, f["landing"], f["out"], f["checkpoint"])
    rows = lambda *waves: rows_of(two_waves(spark, feed, waves, schemas.WEB_EVENTS, run))
    assert rows(first) == [(2, 2, 0, 0.0), (3, 1, 0, 0.0), (99, 1, 0, 0.0)]
    assert rows(later, last) == [(2, 4, 3, 75.0), (3, 1, 0, 0.0), (99, 1, 0, 0.0)]
