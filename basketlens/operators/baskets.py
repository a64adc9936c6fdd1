"""Basket analysis: products carted together and association rules.

A cart is the set of product names a visit added to the cart. Pairs are not
generated per visit: visits are first counted per distinct cart content, and
pairs are expanded once per distinct content with that count as weight. The
number of distinct contents depends on the catalogue and how people shop,
not on traffic, so the pair expansion stays the same size as visits grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import DEFAULT_CODES, EventCodes


def carts(events: DataFrame, pages: DataFrame, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """(visit_id, items): each visit's sorted set of carted product names."""
    products = pages.where(F.col("product_id").isNotNull()).select("page_id", "page_name")
    adds = (events.where((F.col("event_type") == codes.cart_add) & F.col("visit_id").isNotNull())
            .select("visit_id", "page_id").join(products, "page_id"))
    return adds.groupBy("visit_id").agg(F.array_sort(F.collect_set("page_name")).alias("items"))


def cart_contents(events: DataFrame, pages: DataFrame, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """(items, visits): how many visits had exactly each cart content."""
    return carts(events, pages, codes).groupBy("items").agg(F.count(F.lit(1)).alias("visits"))


def cart_product_pairs(events: DataFrame, pages: DataFrame, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """(product_a, product_b, visits) for every unordered pair carted together."""
    contents = cart_contents(events, pages, codes).where(F.size("items") >= 2)
    firsts = contents.select("items", "visits", F.posexplode("items").alias("at", "product_a"))
    pairs = firsts.select("product_a", "visits", F.explode(
        F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
    return (pairs.groupBy("product_a", "product_b")
            .agg(F.sum("visits").cast("long").alias("visits")))


def cobuy_association_rules(events: DataFrame, pages: DataFrame, min_support: float = 0.005,
                            min_confidence: float = 0.2,
                            codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Rules A -> B with support s(A,B), confidence s(A,B)/s(A) and lift."""
    contents = cart_contents(events, pages, codes)
    n_carts = contents.agg(F.sum("visits").alias("c")).scalar()
    singles = (contents.select(F.explode("items").alias("item"), "visits")
               .groupBy("item").agg(F.sum("visits").alias("n_item")))
    pair = cart_product_pairs(events, pages, codes)
    both_ways = (pair.select(F.col("product_a").alias("antecedent"),
                             F.col("product_b").alias("consequent"), "visits")
                 .unionByName(pair.select(F.col("product_b").alias("antecedent"),
                                          F.col("product_a").alias("consequent"), "visits")))
    a = singles.select(F.col("item").alias("antecedent"), F.col("n_item").alias("n_a"))
    b = singles.select(F.col("item").alias("consequent"), F.col("n_item").alias("n_b"))
    rules = both_ways.join(a, "antecedent").join(b, "consequent")
    support = F.col("visits") / n_carts
    confidence = F.col("visits") / F.col("n_a")
    return (rules.select("antecedent", "consequent",
                         support.cast("double").alias("support"),
                         confidence.cast("double").alias("confidence"),
                         (confidence / (F.col("n_b") / n_carts)).cast("double").alias("lift"))
            .where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)))


CART_PRODUCT_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT e.visit_id, h.page_name FROM web_events e
           JOIN page_hierarchy h ON e.page_id = h.page_id
           WHERE e.event_type = 2 AND e.visit_id IS NOT NULL AND h.product_id IS NOT NULL)
SELECT a.page_name AS product_a, b.page_name AS product_b, count(*) AS visits
FROM c a JOIN c b ON a.visit_id = b.visit_id AND a.page_name < b.page_name
GROUP BY 1, 2
"""

COBUY_ASSOCIATION_RULES_SQL = """
WITH c AS (SELECT DISTINCT e.visit_id, h.page_name FROM web_events e
           JOIN page_hierarchy h ON e.page_id = h.page_id
           WHERE e.event_type = 2 AND e.visit_id IS NOT NULL AND h.product_id IS NOT NULL),
n AS (SELECT count(DISTINCT visit_id) AS carts FROM c),
s AS (SELECT page_name, count(*) AS k FROM c GROUP BY page_name),
p AS (SELECT a.page_name AS antecedent, b.page_name AS consequent, count(*) AS k
      FROM c a JOIN c b ON a.visit_id = b.visit_id AND a.page_name <> b.page_name GROUP BY 1, 2)
SELECT p.antecedent, p.consequent, p.k / n.carts AS support, p.k / sa.k AS confidence,
       (p.k / sa.k) / (sb.k / n.carts) AS lift
FROM p, n, s sa, s sb
WHERE sa.page_name = p.antecedent AND sb.page_name = p.consequent
  AND p.k / n.carts >= 0.005 AND p.k / sa.k >= 0.2
"""
