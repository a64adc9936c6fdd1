"""Mixing corpus sources to target weights.

A token budget is handed down a tree (domain, language, source). Children share
their parent's budget by weight; what a child can't use, because its texts would
be repeated more than ``max_epochs`` times, goes to its siblings first, and only
what all of them can't use goes back up. A leaf spends its budget on whole
epochs and on a prefix of one more, in an order that the seed decides.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.worktables import saved
from basketlens.sources.tables import bounded_broadcast

#: Bytes that count as one token where no count is given.
BYTES_PER_TOKEN = 4
_SLICE_BITS = 12


def _shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``nodes`` (weight, supply, budget of the parent) with their own budget:
    weight times one factor per parent, and never more than the supply."""
    after = Window.partitionBy(*parent).orderBy("fill", "node").rowsBetween(0, Window.unboundedFollowing)
    before = Window.partitionBy(*parent).orderBy("fill", "node").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))
    factor = F.max("factor").over(Window.partitionBy(*parent))
    return (nodes.withColumn("fill", F.coalesce(F.try_divide("supply", "weight"), F.lit(float("inf"))))
            .withColumn("factor", F.coalesce(F.try_divide(left, F.sum("weight").over(after)), F.lit(0.0)))
            .withColumn("budget", F.least("supply", F.col("weight") * factor)).drop("fill", "factor"))


def leaf_budgets(leaves: DataFrame, n_levels: int, total_tokens: float | None, max_epochs: float,
                 weights: Mapping[str, float], temperature: float, unlisted: float = 0.05) -> DataFrame:
    """Budget per leaf from (level0.., tokens). A node's weight is ``weights``
    at its path (names joined by ``/``), or else its tokens to the power
    ``temperature``: 0 weighs siblings alike, 1 by size. Where ``weights`` lists some
    siblings but not all, the others share ``unlisted`` of their parent's budget, however
    many they are. Without ``total_tokens`` the budget is the least at which no leaf has to leave texts out."""
    levels = [f"level{i}" for i in range(n_levels)]
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    table = leaves.withColumn("share", F.lit(1.0))
    for i in range(n_levels):
        path = levels[:i + 1]
        usual = F.pow(F.sum("tokens").over(Window.partitionBy(*path)), F.lit(float(temperature)))
        if not weights:
            table = table.withColumn(f"weight{i}", usual)
            continue
        table = table.withColumns({"usual": usual, "given": F.try_element_at(given, F.concat_ws("/", *path)),
                                   "leaves": F.count(F.lit(1)).over(Window.partitionBy(*path))})
        siblings = Window.partitionBy(*(levels[:i] or [F.lit(0)]))  # a node counts once, however many leaves it has
        listed = F.sum(F.col("given") / F.col("leaves")).over(siblings)
        others = F.sum(F.when(F.col("given").isNull(), F.col("usual") / F.col("leaves"))).over(siblings)
        rest = F.try_divide("usual", others) * listed * (unlisted / (1 - unlisted))
        table = table.withColumn(f"weight{i}", F.coalesce("given", rest, "usual")).drop("usual", "given", "leaves")
    table = saved(table, "mix-weights")  # each step reads it several times
    if total_tokens is None:
        for i in range(n_levels):
            nodes = table.select(*levels[:i + 1], F.col(f"weight{i}").alias("weight")).distinct()
            part = F.try_divide("weight", F.sum("weight").over(Window.partitionBy(*(levels[:i] or [F.lit(0)]))))
            nodes = nodes.select(*levels[:i + 1], part.alias("part"))
            table = table.join(nodes, levels[:i + 1]).withColumn("share", F.col("share") * F.col("part")).drop("part")
        total_tokens = table.agg(F.max(F.try_divide("tokens", "share"))).first()[0] or 0.0
    table = table.withColumn("budget", F.lit(float(total_tokens)))
    for i in range(n_levels):
        path = levels[:i + 1]
        nodes = table.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("supply"),
                                         F.first(f"weight{i}").alias("weight"), F.first("budget").alias("budget"))
        nodes = _shared_out(nodes.withColumn("node", F.col(path[-1])).withColumn("root", F.lit(0)), path[:-1] or ["root"])
        table = saved(table.drop("budget").join(nodes.select(*path, "budget"), path), "mix-budgets")
    return table.select(*levels, "tokens", "budget")


def mix_to_weights(docs: DataFrame, levels: list[Column | str], weights: Mapping[str, float] | None = None,
                   total_tokens: float | None = None, max_epochs: float = 4.0, temperature: float = 0.0, unlisted: float = 0.05, seed: int = 0,
                   id_col: str = "doc_id", tokens: Column | None = None, out_col: str = "copies") -> DataFrame:
    """``docs`` with a column ``out_col``: how often each row belongs in the mix.

    ``levels`` are the tree's levels from the root down; a NULL is a node of
    its own, named ``none``. ``tokens`` counts a row's tokens, by default one per
    ``BYTES_PER_TOKEN`` bytes of ``text``, at least 1. Rows of one id stand or fall
    together at the end of a prefix, which ends before the budget is exceeded.
    See ``leaf_budgets`` for the other parameters.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    size = tokens if tokens is not None else F.ceil(F.octet_length("text") / BYTES_PER_TOKEN)
    nodes = [F.coalesce((F.col(x) if isinstance(x, str) else x).cast("string"), F.lit("none")) for x in levels]
    rows = saved(docs.select(*[x.alias(n[1:]) for x, n in zip(nodes, names)], F.xxhash64(id_col).alias("key"),
                             F.greatest(F.lit(1), F.coalesce(size, F.lit(1))).cast("long").alias("tokens")), "mix-rows")
    path = [n[1:] for n in names]

    def place(key: str, epoch: Column) -> Column:
        """Where a row stands in the order of an epoch."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col(key)), 1)

    leaves = rows.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, len(levels), total_tokens, max_epochs, weights or {}, temperature, unlisted)
    plan = saved(budgets.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                 .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens")))
                 .select(*path, "epochs", "rest"), "mix-plan")
    # The prefix ends in one of many slices of the order; only that slice's rows are sorted.
    placed = (rows.join(bounded_broadcast(plan), path).withColumn("place", place("key", F.col("epochs")))
              .withColumn("slice", F.shiftright("place", 63 - _SLICE_BITS)))
    slices = placed.groupBy(*path, "slice").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    upto = F.sum("tokens").over(Window.partitionBy(*path).orderBy("slice"))
    ends = (slices.withColumn("upto", upto).where("upto > rest")
            .groupBy(*path).agg(F.min(F.struct("slice", (F.col("upto") - F.col("tokens")).alias("before"))).alias("end"))
            .select(*path, "end.*"))
    last = placed.join(bounded_broadcast(saved(ends, "mix-ends")), [*path, "slice"])
    fits = last.withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(*path).orderBy("place")))
    cuts = fits.groupBy(*path).agg(
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))),
                   F.shiftleft(F.first("slice"), 63 - _SLICE_BITS) - 1).alias("cut"))
    final = saved(plan.join(cuts, path, "left").select(
        *[F.col(p).alias(n) for p, n in zip(path, names)], F.col("epochs").alias("_epochs"),
        F.coalesce("cut", F.lit(-1)).alias("_cut")), "mix-cuts")
    keyed = docs.withColumns({**dict(zip(names, nodes)), "_key": F.xxhash64(id_col)})
    copies = F.col("_epochs") + (place("_key", F.col("_epochs")) <= F.col("_cut")).cast("long")
    return (keyed.join(bounded_broadcast(final), names, "left").withColumn(out_col, copies)
            .drop(*names, "_key", "_epochs", "_cut"))


def repeated(docs: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Each row as many times as its count says, without the count."""
    return (docs.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col(copies_col).cast("int"))))
            .drop("_copy", copies_col))
