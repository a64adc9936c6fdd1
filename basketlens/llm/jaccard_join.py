"""Near-duplicate groups: an exact Jaccard join on word shingles.

Two texts link when the sets of their k-word shingles have a Jaccard
similarity of at least ``percent``. The join finds every link between different
texts without comparing all pairs:

1. Texts with equal shingle sets form one class, and only classes are joined.
2. Each class is indexed by a prefix of its shingles, rarest first. Where the
   prefix holds common shingles, so that it would draw many candidates, the
   prefix is lengthened by up to ``MAX_MATCHES - 1`` shingles, and a partner
   must then share correspondingly more of them.
3. The classes that share a shingle are first compared with one head per
   shingle. That joins a large group of near copies with as many comparisons
   as it has members. Only pairs that still lie in different groups, and whose
   sizes and prefixes leave a link possible, are compared after that.
4. Where more than ``CROWD`` classes share a shingle, those pairs are looked for
   by a second index, in which the shingles of the head come last. Two texts that
   have little in common but what both took from the head never meet there, so a
   crowd of edited copies isn't paired member by member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.windows import shingle_set
from basketlens.llm.worktables import connected, saved

#: Most shingles that two extended prefixes may have to share.
MAX_MATCHES = 3
#: Common shingles whose estimated frequency orders the prefixes. The order
#: only affects speed: any order finds the same links.
COMMON_SHINGLES = 1 << 17
#: Classes that share a shingle and are still paired by it alone.
CROWD = 50
#: Shingles among which a task looks for repeated ones.
_TALLY = 1 << 21
#: Bits in the sketch of a shingle set.
_SKETCH_BITS = 4096
#: log2 of the most bits in a table of shingles or ids that all tasks get (16 MB).
_TABLE_BITS = 27
#: Low bits of a shingle by which repeated ones are counted. Fewer bytes are
#: shuffled that way, and a chance match only lets a single shingle through.
_COUNTED_BITS = 40


def _class_id(shingles: np.ndarray) -> int:
    """Fingerprint of a sorted shingle set."""
    with np.errstate(over="ignore"):
        mixed = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        total = int((mixed * np.uint64(0xC2B2AE3D27D4EB4F)).sum(dtype=np.uint64)) ^ len(shingles)
    return total - 2**64 if total >= 2**63 else total


def _repeated(k: int):
    """Task-local counts of shingles that several different texts share."""

    def tally(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate([*sets.values(), np.empty(0, np.uint64)]), return_counts=True)
        keep = counts >= 3
        return pa.record_batch([pa.array(found[keep].view(np.int64)), pa.array(counts[keep])], ["token", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = {}, 0
        for batch in batches:
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), k)
                if len(shingles):
                    sets[_class_id(shingles)] = shingles
                    size += len(shingles)
                if size >= _TALLY:
                    yield tally(sets)
                    sets, size = {}, 0
        yield tally(sets)

    return run


def _frequency(shingles: np.ndarray, common: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Estimated frequency of each shingle; 0 for those that aren't common."""
    if not len(common):
        return np.zeros(len(shingles), np.int64)
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    return np.where(common[at] == shingles, cost[at], 0)


def _prefix(shingles: np.ndarray, common: np.ndarray, cost: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The indexed shingles, rarest first, and how many a partner must share."""
    n = len(shingles)
    least = -(-n * percent // 100)
    length, matches = n - least + 1, 1
    if len(common):
        costs = _frequency(shingles, common, cost)
        order = np.argsort(costs, kind="stable")
        shingles, drawn = shingles[order], np.cumsum(costs[order])
        if drawn[length - 1]:
            options = np.arange(1, min(MAX_MATCHES, least) + 1)
            matches = int(np.argmin(drawn[length + options - 2] / options + options)) + 1
    return shingles[:length + matches - 1], matches


def _indexed(k: int, percent: int, common: np.ndarray, cost: np.ndarray):
    """Per text its class, set size, prefix and required matches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, sizes, needs, prefixes, seen = [], [], [], [], set()
            for row_id, text in zip(batch.column("id"), batch.column("text")):
                shingles = shingle_set(text.as_py(), k)
                name = _class_id(shingles) if len(shingles) else None
                prefix, matches = shingles[:0], 0
                if name is not None and row_id.is_valid and name not in seen:  # a copy adds nothing to the index
                    seen.add(name)
                    prefix, matches = _prefix(shingles, common, cost, percent)
                classes.append(name)
                sizes.append(len(shingles))
                needs.append(matches)
                prefixes.append(prefix)
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            tokens = np.concatenate([*prefixes, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.record_batch([batch.column("id"), batch.column("key"), pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(needs, pa.int32()), pa.ListArray.from_arrays(ends, tokens)],
                                  ["id", "key", "class", "size", "matches", "prefix"])

    return run


def _bit_table(values: DataFrame) -> np.ndarray:
    """Bits at the hashes in ``values`` (one column, long). The more bits are set, the more
    other values it lets through. Few values get a small table, as every process stores a copy."""
    bit = F.col(values.columns[0]).bitwiseAND((1 << _TABLE_BITS) - 1) + 1  # Spark's first bitmap starts at 1
    parts = (values.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    table = np.zeros((1 << _TABLE_BITS) // 8, np.uint8)
    for row in parts.collect():
        at = (row["part"] - 1) * len(row["bits"])
        table[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    while len(table) > 1 and int(np.bitwise_count(table).sum(dtype=np.int64)) * 64 <= len(table) * 4:
        table = table[:len(table) // 2] | table[len(table) // 2:]  # the same hashes without their highest bit
    return table


def _is_set(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    bits = values & (len(table) * 8 - 1)
    return table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1


def _maybe_shared(spark: SparkSession, table: np.ndarray, copies: np.ndarray):
    """A function from a prefix and its row's hashed (id, key) to the positions and shingles
    that the table holds. Only rows in ``copies`` have any, so that one task needs one Python worker."""
    shared, picked = spark.sparkContext.broadcast(table), spark.sparkContext.broadcast(copies)

    def find_in(prefixes: pa.Array, keys: pa.Array) -> pa.Array:
        tokens = prefixes.flatten().to_numpy()
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(prefixes).to_numpy()))).astype(np.int64)
        kept = np.flatnonzero(_is_set(shared.value, tokens))
        row = np.searchsorted(ends, kept, side="right") - 1
        of_copy = _is_set(picked.value, keys.to_numpy())[row]
        kept, row = kept[of_copy], row[of_copy]
        found = pa.StructArray.from_arrays([pa.array(kept - ends[row], pa.int32()), pa.array(tokens[kept])], ["pos", "token"])
        return pa.ListArray.from_arrays(np.searchsorted(kept, ends).astype(np.int32), found)

    def find(prefixes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.concat_arrays([find_in(prefixes.slice(i, 500), keys.slice(i, 500)) for i in range(0, max(1, len(prefixes)), 500)])

    # Otherwise a filter on empty results would look for them a second time.
    return F.arrow_udf(find, "array<struct<pos: int, token: bigint>>").asNondeterministic()


def _one_per_class(copies: DataFrame) -> np.ndarray:
    """Bit table of the hashed (id, key) of one copy of each class in ``copies``."""
    of = copies.groupBy("class").agg(F.min(F.struct("id", "key")).alias("of"))
    return _bit_table(of.select(F.xxhash64("of.id", "of.key").alias("picked")))


def _picked(spark: SparkSession, table: np.ndarray):
    """Whether a row's hashed (id, key) is in the table: true for the copies put there and a few others."""
    shared = spark.sparkContext.broadcast(table)
    return F.arrow_udf(lambda keys: pa.array(_is_set(shared.value, keys.to_numpy())), "boolean")(F.xxhash64("id", "key"))


def _of_paired(pairs: DataFrame, index: DataFrame, texts: DataFrame, describe, schema: str) -> DataFrame:
    """``describe`` applied to one text of each class that occurs in pairs (a, b), and to a few others;
    one row per class. A table of hashes picks the texts where they are read, so none is moved for it at
    any size. Picking and describing are one step: each Python step of a task has a worker of its own in memory."""
    paired = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    copies = _one_per_class(index.where("id is not null").join(paired, "class", "left_semi"))
    shared = texts.sparkSession.sparkContext.broadcast(copies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield describe(batch.column("text").filter(pa.array(_is_set(shared.value, batch.column("copy").to_numpy()))))

    return texts.select(F.xxhash64("id", "key").alias("copy"), "text").mapInArrow(run, schema).dropDuplicates(["class"])


@lru_cache(16)
def _recent_set(text: bytes, k: int) -> np.ndarray:
    return shingle_set(text, k)


def _similar(k: int, percent: int):
    """Whether two texts' whole shingle sets are similar enough."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = _recent_set(a.as_py(), k), _recent_set(b.as_py(), k)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(common * (100 + percent) >= percent * (len(a) + len(b)))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(compare, "boolean")


def _sketches(k: int):
    """Per text its class, and a sketch: the set size and a bit for each of ``_SKETCH_BITS`` remainders that its shingles leave."""

    def run(texts: pa.Array) -> pa.RecordBatch:
        classes, sizes, sketches = [], [], []
        for text in texts:
            shingles, bits = shingle_set(text.as_py(), k), np.zeros(_SKETCH_BITS, bool)
            bits[shingles % np.uint64(_SKETCH_BITS)] = True
            classes.append(_class_id(shingles))
            sizes.append(len(shingles))
            sketches.append(np.packbits(bits).tobytes())
        sketch = pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())], ["size", "bits"])
        return pa.record_batch([pa.array(classes, pa.int64()), sketch], ["class", "sketch"])

    return run


def _can_link(percent: int):
    """Whether two sketches leave a link possible: a bit that only one of them has
    stands for at least one shingle that the other text lacks."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        sizes = [x.field("size").to_numpy() for x in (left, right)]
        a, b = (np.frombuffer(b"".join(x.field("bits").to_pylist()), np.uint64).reshape(len(x), -1) for x in (left, right))
        common = np.minimum(sizes[0] - np.bitwise_count(a & ~b).sum(axis=1), sizes[1] - np.bitwise_count(b & ~a).sum(axis=1))
        return pa.array(common * (100 + percent) >= percent * (sizes[0] + sizes[1]))

    return F.arrow_udf(run, "boolean")


def _of_both(pairs: DataFrame, classes: DataFrame, value: str) -> DataFrame:
    """``pairs`` (a, b) with the ``value`` of both classes."""
    side = lambda x: classes.toDF(x, f"{value}_{x}").hint("merge")
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _whole_texts(pairs: DataFrame, index: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """(class, text) of the classes in pairs (a, b)."""
    named = lambda found: pa.record_batch([pa.array([_class_id(shingle_set(text.as_py(), k)) for text in found], pa.int64()), found], ["class", "text"])
    return _of_paired(pairs, index, texts, named, "class long, text binary")


def _verified(pairs: DataFrame, index: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that link. Small sketches rule out most others
    before whole texts are moved. Texts are moved instead of their shingles, which take more bytes."""
    pairs = saved(pairs.select("a", "b"), "candidates")
    sketches = saved(_of_paired(pairs, index, texts, _sketches(k), "class long, sketch struct<size: long, bits: binary>"), "sketches")
    pairs = saved(_of_both(pairs, sketches, "sketch").where(_can_link(percent)("sketch_a", "sketch_b")).select("a", "b"), "pairs")
    return saved(_of_both(pairs, _whole_texts(pairs, index, texts, k), "text").where(_similar(k, percent)("text_a", "text_b")).select("a", "b"), "links")


def _prefix_beside(k: int, percent: int, common: np.ndarray, cost: np.ndarray):
    """A text's set size and prefix, in an order that puts the shingles of its head last."""

    def run(heads: pa.Array, texts: pa.Array) -> pa.Array:
        sizes, prefixes = [], []
        for head, text in zip(heads, texts):
            shingles, of_head = shingle_set(text.as_py(), k), _recent_set(head.as_py(), k)
            order = np.lexsort((_frequency(shingles, common, cost), np.isin(shingles, of_head, assume_unique=True)))
            sizes.append(len(shingles))
            prefixes.append(shingles[order[:len(shingles) + 1 + -len(shingles) * percent // 100]])
        ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
        tokens = np.concatenate([*prefixes, np.empty(0, np.uint64)]).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, tokens)], ["size", "prefix"])

    return F.arrow_udf(run, "struct<size: bigint, prefix: array<bigint>>").asNondeterministic()


def _widest(most, percent: int):
    """The largest set that a text can link with if they have at most ``most`` shingles in common."""
    return F.floor(most * (100 + percent) / percent + 1e-6) - F.col("size")


def _fitting(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs (x, y) of entries with equal ``keys`` that lie in different groups and whose sizes leave a link possible."""
    both = [F.col(f"x.{key}") == F.col(f"y.{key}") for key in keys]
    return entries.alias("x").join(entries.alias("y"), [
        *both, F.col("x.class") < F.col("y.class"), F.col("x.label") != F.col("y.label"),
        F.col("x.size") <= F.col("y.widest"), F.col("y.size") <= F.col("x.widest")])


def _across_crowds(crowds: DataFrame, index: DataFrame, texts: DataFrame, k: int, percent: int, prefix_beside) -> DataFrame:
    """Pairs (a, b) of classes that may link, among those (class, label) that have a crowded shingle in
    common with the same head. Whichever order of shingles a head gives, two texts that link share
    one in their prefixes."""
    mixed = crowds.groupBy("head").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    members = saved(crowds.join(mixed, "head", "left_semi").select(F.col("head").alias("a"), F.col("class").alias("b"), "label"), "crowds")
    if members.isEmpty():
        return members.select("a", "b")
    entries = (_of_both(members, _whole_texts(members, index, texts, k), "text")
               .select(F.col("a").alias("head"), F.col("b").alias("class"), "label", prefix_beside("text_a", "text_b").alias("of"))
               .select("head", "class", "label", "of.size", F.posexplode("of.prefix").alias("pos", "token"))
               .withColumn("widest", _widest(F.col("size") - F.col("pos"), percent)))
    return (_fitting(saved(entries, "crowd-prefixes"), ["head", "token"])
            .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          k: int = 5, percent: int = 75) -> DataFrame:
    """Per row of ``docs``: id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that its links reach, itself included.

    Words stand between ASCII white space, with A-Z lower-cased. A text of
    fewer than ``k`` words has one shingle, all its words. NULL, empty and blank
    texts have none and link with nothing. Rows without an id are never linked
    and get a NULL component. Repeated rows each return a row. Sets are compared by
    64-bit hashes of their shingles. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"),
                        F.xxhash64(text_col).alias("key"))
    frequent = (texts.select("text").mapInArrow(_repeated(k), "token long, n long")
              .groupBy("token").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "token").limit(COMMON_SHINGLES).toArrow())
    common, cost = frequent["token"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(common)
    common, cost = common[order], cost[order]

    index = saved(texts.mapInArrow(_indexed(k, percent, common, cost),
                                   "id long, key long, class long, size long, matches int, prefix array<long>"), "prefixes")
    # From a position in the prefix on, only so many shingles can be common. A link
    # needs common * (100 + p) >= p * (size + other size), which bounds the other size.
    most = F.col("size") - F.col("pos") + F.col("matches") - 1
    listed = index.where("matches > 0")
    copies = _one_per_class(listed)
    held = (listed.where(_picked(spark, copies)).select(F.explode("prefix").alias("token")).select(F.col("token").bitwiseAND((1 << _COUNTED_BITS) - 1).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    maybe_shared = _maybe_shared(spark, _bit_table(held.where("n > 1").select("token")), copies)
    entries = (listed.select("class", "size", "matches", maybe_shared("prefix", F.xxhash64("id", "key")).alias("found"))
               .select("class", "size", "matches", F.inline("found"))
               .select("token", "class", "size", "matches", "pos",
                       _widest(most, percent).alias("widest")))
    # The head is the class with the fewest rarer shingles: in a group of edited copies, the original.
    head = F.min(F.struct("pos", "class", "size", "widest")).over(Window.partitionBy("token"))
    sharers = F.count(F.lit(1)).over(Window.partitionBy("token"))
    postings = saved(entries.repartition("token").distinct().withColumns({"head": head, "sharers": sharers})
                     .where(F.col("class") != F.col("head.class")), "postings")

    first = index.where("id is not null and class is not null").groupBy("class").agg(F.min("id").alias("id"))

    to_heads = (postings.where((F.col("size") <= F.col("head.widest")) & (F.col("head.size") <= F.col("widest")))
                .select(F.col("head.class").alias("a"), F.col("class").alias("b")).distinct())
    links = _verified(to_heads, index, texts, k, percent)
    grouped = connected(links)
    # Every fitting pair with a head has been compared, so only pairs among the others are left.
    placed = (postings.where("sharers > 2").join(grouped, postings["class"] == grouped.node, "left")
              .select("token", "class", "size", "matches", "widest", "sharers", F.col("head.class").alias("head"),
                      F.coalesce("label", "class").alias("label")))
    few = (_fitting(placed.where(F.col("sharers") <= CROWD), ["token"])
           .groupBy(F.col("x.class").alias("a"), F.col("y.class").alias("b"))
           .agg(F.count("*").alias("n"), F.min(F.least("x.matches", "y.matches")).alias("need")).where("n >= need"))
    crowds = placed.where(F.col("sharers") > CROWD).select("head", "class", "label").distinct()
    crowded = _across_crowds(crowds, index, texts, k, percent, _prefix_beside(k, percent, common, cost))
    across = few.select("a", "b").union(crowded).distinct()
    more = _verified(across, index, texts, k, percent)
    groups = connected(links.union(more))

    named = first.join(groups, first["class"] == groups.node, "left").select(
        "class", "id", F.coalesce("label", "class").alias("label"))
    smallest = named.groupBy("label").agg(F.min("id").alias("component_id"))
    components = named.join(smallest, "label").select("class", "component_id")
    return (index.select("id", "class", "size").join(components, "class", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
