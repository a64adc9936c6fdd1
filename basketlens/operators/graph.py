"""Graph analytics: shared-cookie identities and the page-transition graph.

These operators iterate, so unlike the others they run Spark jobs: each
round is a join plus an aggregate over an edge table, and every round's
result is checkpointed to the shared checkpoint folder (``checkpoint()``,
which survives the loss of an executor) so the lineage stays one round deep.

Identities use min-label propagation over the bipartite user-cookie graph.
The page-transition operators solve linear systems over the transition
matrix by doubling: after k rounds the sum of the first 2**k terms of the
Neumann series is known, so double precision is reached in a few dozen
sparse matrix products instead of thousands of power-iteration steps. The
matrix has at most one row per page pair that occurs in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import DEFAULT_CODES
from basketlens.operators.traffic import page_transitions
from basketlens.session import ensure_checkpoint_dir

MAX_ROUNDS = 64


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``; columns are re-aliased first so that frames derived
    from one another can be self-joined after the cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.select([F.col(c).alias(c) for c in df.columns]).checkpoint(eager=True)


# --- Identities ---------------------------------------------------------------

def cookie_identity_components(users: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Per user: the smallest user id of its shared-cookie component, and the
    numbers of users and cookies in that component.

    Each round spreads the smallest label one hop (user -> cookie -> user)
    and then lets every user take its label's label (pointer jumping), so a
    long chain of shared cookies converges in about log2(length) rounds
    instead of one round per hop. Raises if ``max_rounds`` is not enough.
    """
    edges = _cut(users.where(F.col("user_id").isNotNull() & F.col("cookie_id").isNotNull())
                 .select("user_id", "cookie_id").distinct())
    labels = _cut(edges.select("user_id").distinct().withColumn("label", F.col("user_id")))
    converged = False
    for _ in range(max_rounds):
        cookie_label = (edges.join(labels, "user_id")
                        .groupBy("cookie_id").agg(F.min("label").alias("label")))
        proposed = (edges.join(cookie_label, "cookie_id")
                    .groupBy("user_id").agg(F.min("label").alias("label")))
        stepped = (labels.alias("o").join(proposed.alias("p"), "user_id")
                   .select("user_id", F.least("o.label", "p.label").alias("label")))
        jumped = (stepped.alias("s").join(stepped.alias("t"), F.col("s.label") == F.col("t.user_id"))
                  .select(F.col("s.user_id").alias("user_id"),
                          F.least("s.label", "t.label").alias("label")))
        updated = _cut(jumped.alias("n").join(labels.alias("o"), "user_id")
                       .select("user_id", F.col("n.label").alias("label"),
                               (F.col("n.label") < F.col("o.label")).alias("_changed")))
        changed = updated.where("_changed").limit(1).count() > 0
        labels = updated.drop("_changed")
        if not changed:
            converged = True
            break
    if not converged:
        raise RuntimeError(f"identity labels still changing after {max_rounds} rounds")
    members = edges.join(labels, "user_id")
    sizes = members.groupBy("label").agg(F.count_distinct("user_id").alias("identity_users"),
                                         F.count_distinct("cookie_id").alias("identity_cookies"))
    linked = labels.join(sizes, "label")
    # A user whose rows carry no cookie is an identity of its own.
    everyone = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return (everyone.join(linked, "user_id", "left")
            .select("user_id",
                    F.coalesce(F.col("label"), F.col("user_id")).alias("identity_id"),
                    F.coalesce(F.col("identity_users"), F.lit(1)).cast("long").alias("identity_users"),
                    F.coalesce(F.col("identity_cookies"), F.lit(0)).cast("long").alias("identity_cookies")))


# --- Page-transition graph ------------------------------------------------------

def _mat_mul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sparse product of (i, j, v) tables."""
    return (a.alias("a").join(b.alias("b"), F.col("a.j") == F.col("b.i"))
            .groupBy(F.col("a.i").alias("i"), F.col("b.j").alias("j"))
            .agg(F.sum(F.col("a.v") * F.col("b.v")).alias("v")))


def _row_times(x: DataFrame, m: DataFrame) -> DataFrame:
    """Row vector (i, v) times matrix (i, j, v) -> row vector (i, v)."""
    return (x.alias("x").join(m.alias("m"), F.col("x.i") == F.col("m.i"))
            .groupBy(F.col("m.j").alias("i")).agg(F.sum(F.col("x.v") * F.col("m.v")).alias("v")))


def _times_col(y: DataFrame, m: DataFrame) -> DataFrame:
    """Matrix (i, j, v) times column vector (i, v) -> column vector (i, v)."""
    return (m.alias("m").join(y.alias("y"), F.col("m.j") == F.col("y.i"))
            .groupBy(F.col("m.i").alias("i")).agg(F.sum(F.col("m.v") * F.col("y.v")).alias("v")))


def _add(x: DataFrame, y: DataFrame) -> DataFrame:
    """Sum of two sparse vectors (i, v)."""
    return (x.alias("x").join(y.alias("y"), "i", "full")
            .select("i", (F.coalesce(F.col("x.v"), F.lit(0.0))
                          + F.coalesce(F.col("y.v"), F.lit(0.0))).alias("v")))


def _neumann(start: DataFrame, matrix: DataFrame, step, tol: float, max_rounds: int) -> DataFrame:
    """sum_k start * M^k by doubling: x += step(x, M); M = M @ M."""
    x, m = _cut(start), _cut(matrix)
    for _ in range(max_rounds):
        inc = _cut(step(x, m))
        x = _cut(_add(x, inc))
        biggest = inc.agg(F.max(F.abs("v"))).first()[0]
        if biggest is None or biggest < tol:
            return x
        m = _cut(_mat_mul(m, m))
    raise RuntimeError(f"the series still changes after {max_rounds} rounds")


def transition_probabilities(events: DataFrame) -> DataFrame:
    """(i, j, v): share of page i's outgoing transitions that go to page j.

    The counts, one row per page pair, are checkpointed: their users read them
    many times, and each time would pass over all events again.
    """
    w = _cut(page_transitions(events).select(F.col("from_page_id").alias("i"),
                                             F.col("to_page_id").alias("j"),
                                             F.col("transitions").cast("double").alias("w")))
    out = w.groupBy("i").agg(F.sum("w").alias("_out"))
    return w.join(out, "i").select("i", "j", (F.col("w") / F.col("_out")).alias("v"))


def page_rank_transitions(events: DataFrame, damping: float = 0.85, tol: float = 1e-15,
                          max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Damped stationary share of visitor flow through each page.

    With dangling pages spreading their rank evenly, the rank vector is
    proportional to 1' (I - dP)^-1, which the doubling series computes; the
    constant factor is fixed by normalising to sum 1.
    """
    p = transition_probabilities(events)
    nodes = p.select(F.col("i")).unionByName(p.select(F.col("j").alias("i"))).distinct()
    dp = p.select("i", "j", (F.col("v") * F.lit(damping)).alias("v"))
    x = _neumann(nodes.withColumn("v", F.lit(1.0)), dp, _row_times, tol, max_rounds)
    total = x.agg(F.sum("v").alias("s")).scalar()
    return x.select(F.col("i").cast("int").alias("page_id"), (F.col("v") / total).alias("rank"))


def purchase_reach_probability(events: DataFrame, target: int = DEFAULT_CODES.confirmation_page,
                               tol: float = 1e-15, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Probability that a walk along observed transitions reaches ``target``.

    The target absorbs; the minimal solution of p = b + Qp (Q: transitions
    between other pages, b: the step into the target) is sum_k Q^k b.
    """
    p = transition_probabilities(events)
    nodes = p.select(F.col("i")).unionByName(p.select(F.col("j").alias("i"))).distinct()
    moving = p.where(F.col("i") != target)
    b = moving.where(F.col("j") == target).select("i", "v")
    q = moving.where(F.col("j") != target)
    y = _neumann(b, q, _times_col, tol, max_rounds)
    reach = (nodes.join(y, "i", "left")
             .select(F.col("i").cast("int").alias("page_id"),
                     F.when(F.col("i") == target, F.lit(1.0))
                     .otherwise(F.least(F.coalesce(F.col("v"), F.lit(0.0)), F.lit(1.0)))
                     .alias("purchase_probability")))
    return reach


# --- Reference SQL (DuckDB) ---------------------------------------------------

# Components by recursive reachability over users linked through a shared
# cookie; a statement of the result, quadratic in component size.
COOKIE_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT user_id, cookie_id FROM site_users WHERE user_id IS NOT NULL AND cookie_id IS NOT NULL),
uu AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM e a JOIN e b ON a.cookie_id = b.cookie_id),
reach(u, v) AS (SELECT u, v FROM uu UNION SELECT r.u, x.v FROM reach r JOIN uu x ON r.v = x.u),
comp AS (SELECT u, min(v) AS identity_id FROM reach GROUP BY u),
sizes AS (SELECT identity_id, count(DISTINCT u) AS nu FROM comp GROUP BY identity_id),
cookies AS (SELECT c.identity_id, count(DISTINCT e.cookie_id) AS nc FROM comp c JOIN e ON e.user_id = c.u
            GROUP BY c.identity_id),
users AS (SELECT DISTINCT user_id FROM site_users WHERE user_id IS NOT NULL)
SELECT x.user_id, coalesce(c.identity_id, x.user_id) AS identity_id,
       CAST(coalesce(s.nu, 1) AS BIGINT) AS identity_users, CAST(coalesce(k.nc, 0) AS BIGINT) AS identity_cookies
FROM users x LEFT JOIN comp c ON c.u = x.user_id
LEFT JOIN sizes s ON s.identity_id = c.identity_id
LEFT JOIN cookies k ON k.identity_id = c.identity_id
"""
