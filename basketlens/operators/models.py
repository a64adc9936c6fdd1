"""Models trained with Spark ML on features built by DataFrame aggregates.

Features are computed per visit, customer or user with partial aggregation;
training and scoring are distributed Spark ML estimators, so nothing is
collected to the driver beyond model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.functions import DEFAULT_CODES, EventCodes, count_where
from basketlens.operators.retail import favourite_counts, first_join_dates
from basketlens.session import ensure_checkpoint_dir
from basketlens.functions.exprs import ordered_join

# --- Purchase propensity ------------------------------------------------------

PROPENSITY_FEATURES = ["n_events", "n_views", "n_adds", "n_impressions", "n_clicks",
                       "n_products_viewed", "n_products_added", "duration_seconds",
                       "max_sequence", "start_hour", "adds_per_view"]


def visit_features(events: DataFrame, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Per visit: purchase label and features from its pre-checkout behaviour.

    Features use only rows that are not purchases and not on the checkout or
    confirmation pages, so they are known before the visit decides.
    """
    etype, page = F.col("event_type"), F.col("page_id")
    early = (etype != codes.purchase) & ~F.coalesce(page.isin(codes.checkout_page, codes.confirmation_page), F.lit(False))
    before = lambda col: F.when(early, F.col(col))
    # A visit sees few different pages, so sets of them are small; distinct counts would
    # send each event once per count.
    pages_with = lambda kind: F.size(F.collect_set(F.when(early & (etype == kind), page))).cast("double")
    feats = events.where(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.max((etype == codes.purchase).cast("int")).alias("label"),
        count_where(early).cast("double").alias("n_events"),
        count_where(early & (etype == codes.view)).cast("double").alias("n_views"),
        count_where(early & (etype == codes.cart_add)).cast("double").alias("n_adds"),
        count_where(early & (etype == codes.impression)).cast("double").alias("n_impressions"),
        count_where(early & (etype == codes.click)).cast("double").alias("n_clicks"),
        pages_with(codes.view).alias("n_products_viewed"),
        pages_with(codes.cart_add).alias("n_products_added"),
        F.timestamp_diff("SECOND", F.min(before("event_time")), F.max(before("event_time"))).cast("double")
        .alias("duration_seconds"),
        F.max(before("sequence_number")).cast("double").alias("max_sequence"),
        F.hour(F.min(before("event_time"))).cast("double").alias("start_hour"))
    return (feats.withColumn("adds_per_view", F.col("n_adds") / (F.col("n_views") + 1.0))
            .fillna(0.0, subset=PROPENSITY_FEATURES))


def is_holdout(visit_id: F.Column) -> F.Column:
    """Held-out visits: ids ending in the hex digit f."""
    return visit_id.endswith("f")


def purchase_propensity_model(events: DataFrame, codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """Train logistic regression on non-held-out visits; score the held-out ones.

    Returns visit_id, label, purchase_probability for every held-out visit.
    """
    # Scaling, fitting and scoring each read the features; stored, they are computed once.
    ensure_checkpoint_dir(events.sparkSession)
    data = visit_features(events, codes).checkpoint()
    train = data.where(~is_holdout(F.col("visit_id")))
    holdout = data.where(is_holdout(F.col("visit_id")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    model = pipeline.fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(holdout.withColumn("label", F.col("label").cast("double")))
    return scored.select("visit_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("purchase_probability"))


# --- Customer segments ---------------------------------------------------------

SEGMENT_FEATURES = ["total_spent", "visit_days", "items", "recency_days", "avg_item_price", "is_member"]


def customer_features(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per customer: spend, visit days, items, days since last visit, price level,
    membership and favourite dishes."""
    known = sales.where(F.col("customer_id").isNotNull())
    last_day = known.agg(F.max("order_date").alias("d")).scalar()
    base = known.join(menu, "product_id").groupBy("customer_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("total_spent"),
        F.count_distinct("order_date").cast("double").alias("visit_days"),
        F.count(F.lit(1)).cast("double").alias("items"),
        F.datediff(F.lit(last_day), F.max("order_date")).cast("double").alias("recency_days"))
    base = base.withColumn("avg_item_price", F.col("total_spent") / F.col("items"))
    favs = (favourite_counts(known, menu).groupBy("customer_id")
            .agg(ordered_join("product_name").alias("favourite_items")))
    member = first_join_dates(members).select("customer_id", F.lit(1.0).alias("is_member"))
    return (base.join(favs, "customer_id", "left").join(member, "customer_id", "left")
            .fillna(0.0, subset=["is_member", "recency_days"]))


# Counts and spend are heavy-tailed (a walk-in account can hold a large
# share of all sales); they enter the clustering on a log scale so one
# extreme customer does not take a segment of its own.
_LOG_SEGMENT_FEATURES = ["total_spent", "visit_days", "items", "recency_days"]


def dish_mix(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """(customer_id, dish_mix): the share of a customer's items on each menu
    product, as a dense vector indexed by product id order.

    Counts are combined per (customer, product) before they are gathered, so
    a customer's list holds at most one entry per menu product.
    """
    ids = menu.select("product_id").distinct()
    # The menu is a size-checked lookup; one ordered pass numbers its products.
    index = ids.withColumn("_i", F.dense_rank().over(Window.orderBy("product_id")) - 1)
    size = index.count()
    counts = (sales.where(F.col("customer_id").isNotNull()).join(index, "product_id")
              .groupBy("customer_id", "_i").agg(F.count(F.lit(1)).alias("_n")))
    per_customer = counts.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_i", "_n"))).alias("_m"),
        F.sum("_n").alias("_t"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                         lambda i: F.coalesce(F.col("_m")[i], F.lit(0)).cast("double") / F.col("_t"))
    return per_customer.select("customer_id", array_to_vector(shares).alias("dish_mix"))


def customer_segments(sales: DataFrame, menu: DataFrame, members: DataFrame, k: int = 4,
                      seed: int = 7) -> DataFrame:
    """K-means segments of customers on behaviour and favourite dishes.

    Behaviour (spend, visit days, items and recency on a log scale, average
    item price, membership) is standardised; the dish mix (share of items per
    menu product) is appended as it is, so customers who order alike land
    together. Returns the customer, its segment, the raw behaviour values and
    the favourite items.
    """
    feats = customer_features(sales, menu, members)
    logged = feats.select("*", *[F.log1p(c).alias(f"_log_{c}") for c in _LOG_SEGMENT_FEATURES])
    data = logged.join(dish_mix(sales, menu), "customer_id")
    behaviour = [f"_log_{c}" for c in _LOG_SEGMENT_FEATURES] + ["avg_item_price", "is_member"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=behaviour, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_behaviour", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_behaviour", "dish_mix"], outputCol="features"),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(data)
    return model.transform(data).select(
        "customer_id", F.col("segment").cast("int").alias("segment"),
        *[F.col(c) for c in SEGMENT_FEATURES], "favourite_items")


# --- Product recommendations --------------------------------------------------------

def cart_add_ratings(events: DataFrame, users: DataFrame, pages: DataFrame,
                     codes: EventCodes = DEFAULT_CODES) -> DataFrame:
    """(user_id, product_id, adds): cart adds per registered user and product.

    Adds are counted per cookie first, so a kiosk cookie reaches the users
    join as one row per product.
    """
    products = pages.where(F.col("product_id").isNotNull()).select("page_id", "product_id")
    per_cookie = (events.where((F.col("event_type") == codes.cart_add) & F.col("cookie_id").isNotNull())
                  .join(products, "page_id")
                  .groupBy("cookie_id", "product_id").agg(F.count(F.lit(1)).alias("adds")))
    links = users.where(F.col("user_id").isNotNull()).select("user_id", "cookie_id").distinct()
    return (per_cookie.join(links, "cookie_id")
            .groupBy("user_id", "product_id").agg(F.sum("adds").cast("double").alias("adds")))


def dense_ids(keys: DataFrame, key: str, out: str, buckets: int = 4096) -> DataFrame:
    """Each distinct ``key`` with a number from 0 without gaps. Keys are numbered
    within hash buckets, and only the buckets' sizes are added up in one place."""
    keyed = keys.select(key).distinct().withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_bucket", (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return (keyed.withColumn("_place", place).join(starts, "_bucket")
            .select(key, (F.col("_start") + F.col("_place") - 1).cast("int").alias(out)))


def product_recommendations(events: DataFrame, users: DataFrame, pages: DataFrame, k: int = 5,
                            codes: EventCodes = DEFAULT_CODES, seed: int = 11) -> DataFrame:
    """Top ``k`` products per user from implicit-feedback ALS on cart adds.

    Regularisation and confidence scaling were chosen on held-out adds (each
    user's last add hidden): weaker regularisation overfits the few adds per
    user and ranks below plain popularity. ALS takes 32-bit ids, so users are
    numbered for it.
    """
    ensure_checkpoint_dir(events.sparkSession)
    ratings = cart_add_ratings(events, users, pages, codes)
    numbers = dense_ids(ratings, "user_id", "user").checkpoint()
    ratings = ratings.join(numbers, "user_id")
    als = ALS(userCol="user", itemCol="product_id", ratingCol="adds", implicitPrefs=True,
              rank=10, maxIter=10, regParam=1.0, alpha=1.0, seed=seed,
              coldStartStrategy="drop", checkpointInterval=5)
    model = als.fit(ratings)
    recs = model.recommendForAllUsers(k)
    names = (pages.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.min("page_name").alias("product")))
    out = (recs.join(numbers, "user").select("user_id",
                       F.posexplode("recommendations").alias("pos", "rec"))
           .select("user_id", (F.col("pos") + 1).cast("int").alias("rank"),
                   F.col("rec.product_id").alias("product_id"),
                   F.col("rec.rating").cast("double").alias("score")))
    return out.join(names, "product_id", "left").select("user_id", "rank", "product_id", "product", "score")


def roc_auc(scored: DataFrame, score: str = "purchase_probability", label: str = "label") -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    data = scored.select(F.col(score).cast("double").alias("rawPrediction"),
                         F.col(label).cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(data)

