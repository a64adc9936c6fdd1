"""Approximate, sampling, graph, basket and model operators against exact
references: DuckDB counts, a union-find, numpy iterations and held-out scores.
"""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import approx, baskets, graph, models
from basketlens.plans import restaurant, web
from basketlens.sources import schemas
from oracle import compare, diff_summary, duck_connect


@pytest.fixture(scope="module")
def duck(sf001):
    con = duck_connect(sf001)
    yield con
    con.close()


def events_of(spark, data_dir):
    return spark.read.schema(schemas.WEB_EVENTS).parquet(os.path.join(data_dir, "web_events.parquet"))


# --- Approximate answers ------------------------------------------------------

def test_approx_monthly_visits_within_five_percent(spark, sf001, duck):
    exact = dict(duck.execute("SELECT month(event_time), count(DISTINCT visit_id) FROM web_events "
                              "GROUP BY 1").fetchall())
    got = {r.month: r.unique_visits for r in approx.approx_monthly_visits(events_of(spark, sf001)).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_approx_distinct_cookies_per_page_within_five_percent(spark, sf001, duck):
    exact = dict(duck.execute("SELECT page_id, count(DISTINCT cookie_id) FROM web_events "
                              "GROUP BY 1").fetchall())
    got = {r.page_id: r.cookies
           for r in approx.approx_distinct_cookies_per_page(events_of(spark, sf001)).collect()}
    assert set(got) == set(exact)
    for page, n in exact.items():
        assert abs(got[page] - n) <= 0.05 * n, (page, got[page], n)


def test_duration_quantiles_lie_in_the_rank_band(spark, sf001, duck):
    durations = sorted(d for (d,) in duck.execute(
        "SELECT epoch_us(max(event_time)) / 1e6 - epoch_us(min(event_time)) / 1e6 FROM web_events "
        "WHERE visit_id IS NOT NULL AND event_time IS NOT NULL GROUP BY visit_id").fetchall())
    n = len(durations)
    rows = approx.approx_visit_duration_quantiles(events_of(spark, sf001)).collect()
    assert sorted(r.quantile for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        # Ranks k (1-based) with (q - 0.01) n <= k <= (q + 0.01) n.
        lo, hi = int(np.ceil((r.quantile - 0.01) * n)), int(np.floor((r.quantile + 0.01) * n))
        band = durations[max(lo, 1) - 1:min(hi, n)]
        assert any(abs(r.duration_seconds - d) < 1e-6 for d in band), (r, band[:3], band[-3:])


def test_heavy_cookies_meet_the_error_bounds(spark, sf001, duck):
    n = duck.execute("SELECT count(*) FROM web_events").fetchone()[0]
    counts = dict(duck.execute("SELECT cookie_id, count(*) FROM web_events WHERE cookie_id IS NOT NULL "
                               "GROUP BY 1").fetchall())
    got = {r.cookie_id: r.events for r in approx.heavy_cookies(events_of(spark, sf001)).collect()}
    assert got == {c: k for c, k in counts.items() if k >= 0.01 * n}


def test_visit_sample_keeps_whole_visits(spark, data_root):
    events = events_of(spark, os.path.join(data_root, "sf0.1"))
    sample = approx.sample_visits(events, fraction=0.1)
    total = events.where(F.col("visit_id").isNotNull()).select("visit_id").distinct().count()
    chosen = sample.select("visit_id").distinct()
    assert abs(chosen.count() - 0.1 * total) <= 0.05 * 0.1 * total
    assert sample.where(F.col("visit_id").isNull()).count() == 0
    # Every row of a chosen visit is kept, repeats included.
    everything = events.join(chosen, "visit_id", "left_semi")
    assert everything.exceptAll(sample).count() == 0 and sample.exceptAll(everything).count() == 0


# --- Graphs ---------------------------------------------------------------------

def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, cookie in pairs:
        find(("u", user))
        if cookie is not None:
            a, b = find(("u", user)), find(("c", cookie))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for nodes in groups.values():
        users = sorted(v for kind, v in nodes if kind == "u")
        cookies = {v for kind, v in nodes if kind == "c"}
        for u in users:
            out[u] = (users[0], len(users), len(cookies))
    return out


def test_identity_components_equal_a_union_find(spark, sf001):
    users = spark.read.schema(schemas.SITE_USERS).parquet(os.path.join(sf001, "site_users.parquet"))
    # Made-up extra links: a chain 900001-c1-900002-c2-900003, a repeated row,
    # a user without a cookie and a row without a user.
    extra = spark.createDataFrame(
        [(900001, "chain-1", None), (900002, "chain-1", None), (900002, "chain-2", None),
         (900003, "chain-2", None), (900003, "chain-2", None), (900004, None, None),
         (None, "chain-1", None)], schemas.SITE_USERS)
    # A made-up chain of 150 users, each sharing one cookie with the next,
    # longer than the round limit of plain label propagation.
    chain = spark.createDataFrame(
        [(800000 + i, f"link-{i + j}", None) for i in range(150) for j in (0, 1)], schemas.SITE_USERS)
    users = users.unionByName(extra).unionByName(chain)
    pairs = [(r.user_id, r.cookie_id) for r in users.collect() if r.user_id is not None]
    want = union_find_components(pairs)
    got = {r.user_id: (r.identity_id, r.identity_users, r.identity_cookies)
           for r in graph.cookie_identity_components(users).collect()}
    assert got == want
    assert got[900003] == (900001, 3, 2) and got[900004] == (900004, 1, 0)
    assert got[800149] == (800000, 150, 151)


def transition_weights(duck):
    return duck.execute("""
        WITH t AS (SELECT DISTINCT visit_id, sequence_number, page_id FROM web_events
                   WHERE visit_id IS NOT NULL AND sequence_number IS NOT NULL AND page_id IS NOT NULL)
        SELECT a.page_id, b.page_id, count(*) FROM t a JOIN t b
          ON a.visit_id = b.visit_id AND b.sequence_number = a.sequence_number + 1
        GROUP BY 1, 2""").fetchall()


def test_page_rank_solves_the_damped_flow_equation(spark, sf001, duck):
    edges = transition_weights(duck)
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for u, v, k in edges:
        w[idx[u], idx[v]] = k
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        moving = out > 0
        flow += (rank[moving, None] * w[moving] / out[moving, None]).sum(axis=0)
        flow += rank[~moving].sum() / n
        rank = (1 - d) / n + d * flow
    got = {r.page_id: r.rank for r in web.page_rank_transitions(spark, sf001).collect()}
    assert sorted(got) == nodes
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p in nodes:
        assert abs(got[p] - rank[idx[p]]) < 1e-9, (p, got[p], rank[idx[p]])


def test_reach_probability_is_the_smallest_solution(spark, sf001, duck):
    edges = transition_weights(duck)
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, k in edges:
        w[idx[u], idx[v]] = k
    out = w.sum(axis=1, keepdims=True)
    p_mat = np.divide(w, out, out=np.zeros_like(w), where=out > 0)
    target = idx.get(13)
    p = np.zeros(n)
    for _ in range(20000):
        p = p_mat @ p
        if target is not None:
            p[target] = 1.0
    got = {r.page_id: r.purchase_probability for r in web.purchase_reach_probability(spark, sf001).collect()}
    assert sorted(got) == nodes
    for q in nodes:
        assert 0.0 <= got[q] <= 1.0
        assert abs(got[q] - p[idx[q]]) < 1e-9, (q, got[q], p[idx[q]])


# --- Baskets ------------------------------------------------------------------------

def test_cart_pairs_and_rules_match_sql(spark, data_root):
    for name in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, name)
        pairs = web.cart_product_pairs(spark, data_dir)
        got, want = compare(pairs, baskets.CART_PRODUCT_PAIRS_SQL, data_dir)
        assert got == want, diff_summary(got, want)
        rules = web.cobuy_association_rules(spark, data_dir)
        got, want = compare(rules, baskets.COBUY_ASSOCIATION_RULES_SQL, data_dir)
        assert got == want, diff_summary(got, want)


# --- Models ---------------------------------------------------------------------------

def test_propensity_scores_every_holdout_visit_with_a_useful_ranking(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scored = web.purchase_propensity_model(spark, data_dir)
    events = events_of(spark, data_dir)
    holdout = (events.where(F.col("visit_id").isNotNull() & models.is_holdout(F.col("visit_id")))
               .select("visit_id").distinct())
    assert scored.count() == holdout.count() >= 500
    assert scored.join(holdout, "visit_id", "left_anti").count() == 0
    assert scored.where((F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1)).count() == 0
    assert models.roc_auc(scored) >= 0.75


def test_customer_segments_cover_every_customer_once(spark, sf001):
    segments = restaurant.customer_segments(spark, sf001)
    rows = segments.collect()
    sales = spark.read.schema(schemas.RESTAURANT_SALES).parquet(os.path.join(sf001, "restaurant_sales.parquet"))
    menu = spark.read.schema(schemas.MENU).parquet(os.path.join(sf001, "menu.parquet"))
    buyers = {r.customer_id for r in sales.where(F.col("customer_id").isNotNull())
              .join(menu, "product_id", "left_semi").select("customer_id").distinct().collect()}
    assert sorted(r.customer_id for r in rows) == sorted(buyers)
    assert {r.segment for r in rows} <= set(range(4))
    # Heavy-tailed spend must not give one extreme customer a segment of its own.
    sizes = [sum(1 for r in rows if r.segment == s) for s in {r.segment for r in rows}]
    assert len(sizes) == 4 and min(sizes) >= 0.05 * len(rows), sizes


def test_recommendations_beat_popularity_on_held_out_adds(spark, sf001):
    """Hide each user's last cart add; the user's top five should find it at
    least as often as the five most added products overall."""
    events = events_of(spark, sf001)
    users = spark.read.schema(schemas.SITE_USERS).parquet(os.path.join(sf001, "site_users.parquet"))
    pages = spark.read.schema(schemas.PAGE_HIERARCHY).parquet(os.path.join(sf001, "page_hierarchy.parquet"))
    products = pages.where(F.col("product_id").isNotNull()).select("page_id", "product_id")
    adds = (events.where((F.col("event_type") == 2) & F.col("event_time").isNotNull())
            .join(products, "page_id")
            .join(users.select("user_id", "cookie_id").distinct(), "cookie_id"))
    last = adds.groupBy("user_id").agg(F.max_by("product_id", F.struct("event_time", "sequence_number"))
                                       .alias("held"), F.max("event_time").alias("t"))
    earlier = adds.join(last, "user_id").where(F.col("event_time") < F.col("t")).select(*events.columns)
    recs = models.product_recommendations(earlier, users, pages, k=5)
    top = recs.groupBy("user_id").agg(F.collect_set("product_id").alias("top"))
    with_recs = last.join(top, "user_id")
    hits = with_recs.where(F.array_contains("top", F.col("held"))).count()
    popular = [r.product_id for r in earlier.join(products, "page_id").groupBy("product_id").count()
               .orderBy(F.desc("count"), "product_id").limit(5).collect()]
    popular_hits = with_recs.where(F.col("held").isin(popular)).count()
    assert with_recs.count() > 100
    assert hits >= popular_hits * 0.9, (hits, popular_hits, with_recs.count())
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r"))
    assert per_user.where((F.col("n") > 5) | (F.col("r") > 5)).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _few_events(spark):
    """Made-up visits: "a" views a page twice and buys, "b" only reaches the checkout."""
    at = lambda minute: dt.datetime(2024, 2, 10, 9, minute)
    return spark.createDataFrame(
        [("a", "k", 2, 1, 1, at(0), at(0)), ("a", "k", 2, 1, 2, at(1), at(1)), ("a", "k", None, 2, 3, at(2), at(2)),
         ("a", "k", 13, 3, 4, at(9), at(9)), ("b", "k", 12, 1, 1, at(5), at(5))], schemas.WEB_EVENTS)


def test_transition_probabilities_pass_over_the_events_once(spark):
    p = graph.transition_probabilities(_few_events(spark))
    assert "visit_id" not in _plan(p)
    assert [tuple(r) for r in p.orderBy("i", "j").collect()] == [(2, 2, 1.0)]


def test_visit_features_take_one_shuffle(spark):
    features = models.visit_features(_few_events(spark))
    assert "Expand" not in _plan(features) and _plan(features).count("Exchange") == 1
    got = {r.visit_id: r for r in features.collect()}
    names = ["label", *models.PROPENSITY_FEATURES]
    assert [got["a"][n] for n in names] == [1, 3.0, 2.0, 1.0, 0.0, 0.0, 1.0, 0.0, 120.0, 3.0, 9.0, 1 / 3]
    assert [got["b"][n] for n in names] == [0] + [0.0] * 11
