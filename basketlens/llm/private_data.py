"""Finding personal data and credentials in texts.

Four kinds with a fixed format (e-mail and IP addresses, card and phone
numbers) are found by pattern and checked by rule. Credentials have no fixed
format: generators propose every span that might be one, overlapping or not, and boosted
trees judge each by its characters and surroundings. The trees learn from
values that the text itself names, such as ``password=...``, and a threshold is
calibrated on values kept back; they then also find values that nothing names.
Everything is a DataFrame expression, the fitted trees included.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.worktables import saved

#: The patterns find what plain greedy ones find from left to right. Possessive
#: quantifiers and look-behinds only keep long runs from being tried again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Values that may be credentials: what follows an equals sign, colon or quote,
#: and words with a digit or of unusual length.
GENERATORS = [
    r"(?<=[=:\"'])[^\s=:\"'<>]{8,}+",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+",
    r"(?<![A-Za-z])[A-Za-z]{20,}+",
]
#: What names a credential right before its value.
NAMED = r"(?i)(password|passwd|pwd|token|secret|credential|key)[\"']?\s?[=:]\s?[\"']?$"
CONTEXT = 24
#: The most weight that the named values, and the others, have together in the fit. All
#: values take part; this only keeps the far more frequent others from drowning the named.
SAMPLE = 20_000
#: Least share of right values that the threshold must reach on kept-back ones.
PRECISION = 0.95
FEATURES = ["length", "digits", "letters", "distinct", "switches", "after_sign", "after_space"]


def _hits(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _running(lengths: Column) -> Column:
    """Sum of the elements before each one, by blocks so that long arrays stay cheap."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / 256).cast("int")),
                         lambda b: total(F.slice(lengths, b * 256 + 1, F.lit(256))))
    return F.transform(lengths, lambda _, i: total(F.slice(blocks, F.lit(1), F.floor(i / 256).cast("int")))
                       + total(F.slice(lengths, F.floor(i / 256).cast("int") * 256 + 1, i % 256)))


def _located(text: Column, pattern: str, hits: Column) -> Column:
    """array<struct<start, end, value>> in characters, from the texts between the hits."""
    pieces = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), F.length)
    steps = F.zip_with(pieces, hits, lambda gap, hit: gap + F.length(hit))
    spans = F.arrays_zip(_running(steps).alias("before"), pieces.alias("gap"), hits.alias("value"))
    found = F.transform(spans, lambda s: F.struct((s["before"] + s["gap"]).alias("start"),
                                                  (s["before"] + s["gap"] + F.length(s["value"])).alias("end"),
                                                  s["value"].alias("value")))
    return F.when(F.size(hits) > 0, found).otherwise(
        F.array().cast("array<struct<start: int, end: int, value: string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check sum of card numbers: from the right, every second digit counts twice."""
    def worth(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, i: a + worth(i)) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda v: F.length(_digits(v)).between(16, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _checked(text: Column, kind: str) -> Column:
    """The spans of the pattern's hits, in the column of the kind's name, that pass its rule."""
    found = F.filter(_located(text, PATTERNS[kind], F.col(kind)), lambda s: CHECKS[kind](s["value"]))
    return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _features(text: Column, span: Column) -> Column:
    value, before = span["value"], F.substring(text, span["start"], F.lit(1))
    n = F.length(value)
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.xxhash64(value).alias("print"),
        n.cast("double").alias("length"), (count("[0-9]") / n).alias("digits"), (count("[A-Za-z]") / n).alias("letters"),
        (F.size(F.array_distinct(F.split(value, ""))) / n).alias("distinct"),
        (count("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])") / n).alias("switches"),
        before.isin("=", ":", '"', "'").cast("double").alias("after_sign"), (before == " ").cast("double").alias("after_space"),
        F.substring(text, F.greatest(F.lit(1), span["start"] + 1 - CONTEXT), F.least(F.lit(CONTEXT), span["start"]))
        .rlike(NAMED).alias("named"))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _tree(node, candidate: Column) -> Column:
    """A fitted tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(candidate[FEATURES[split.featureIndex()]] <= float(split.threshold()), _tree(node.leftChild(), candidate))
            .otherwise(_tree(node.rightChild(), candidate)))


def fit_credential_trees(candidates: DataFrame, seed: int = 0):
    """(score, threshold) from candidate spans with features and ``named``: a
    function of a candidate, and the least score that counts as a credential.
    Both come from all candidates. None if there are no named or no other values."""
    # Copies are many, so each value counts once. Values that look alike to the trees share a
    # row with their number; a third of the values is kept back for the threshold.
    values = candidates.select(F.xxhash64("print", *FEATURES).alias("h"), "named", *FEATURES).distinct()
    looks = saved(values.groupBy((F.pmod("h", F.lit(3)) == 0).alias("kept_back"), "named", *FEATURES)
                  .agg(F.count(F.lit(1)).cast("double").alias("n")), "credential-values")
    counts = {r["named"]: r["n"] for r in looks.where(~F.col("kept_back")).groupBy("named").agg(F.sum("n").alias("n")).collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("named"), min(1.0, SAMPLE / counts[True])).otherwise(min(1.0, SAMPLE / counts[False]))
    looks = looks.withColumns({"label": F.col("named").cast("double"), "weight": F.col("n") * share})
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(looks.where(~F.col("kept_back")))
    model = GBTClassifier(maxIter=6, maxDepth=3, stepSize=0.3, seed=seed, maxBins=32, minInstancesPerNode=5,
                          weightCol="weight").fit(rows.select("features", "label", "weight"))
    trees = [(w, t._java_obj.rootNode()) for w, t in zip(model.treeWeights, model.trees)]

    def score(candidate: Column) -> Column:
        return F.round(sum((F.lit(float(w)) * _tree(root, candidate) for w, root in trees), F.lit(0.0)), 2)

    tally = (looks.where("kept_back").withColumn("c", F.struct(*FEATURES)).groupBy(score(F.col("c")).alias("score"))
             .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect())
    right = n = 0.0
    threshold = None
    for row, below in zip(tally, [*tally[1:], *tally[-1:]]):
        right, n = right + row["right"], n + row["n"]
        if right >= PRECISION * n:
            threshold = (row["score"] + below["score"]) / 2  # halfway to the first score that is too low
    return None if threshold is None else (score, threshold)


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``spans``, an array of (kind, start, end)
    in characters, end exclusive, by kind (email, ip, card, phone, credential)
    and then start.

    Within a kind spans never overlap. Credentials never overlap other kinds; of
    overlapping ones the best scored stays, then the longest, then the first. NULL and
    empty texts have no spans. Without named values to learn from there are no
    credentials. Repeated rows each return a row; other columns are ignored.
    """
    text = F.col("text")
    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signs = {"email": "@", "phone": "+"}
    hits = {k: _hits(text, p) for k, p in PATTERNS.items()}
    none = F.array().cast("array<string>")
    found = found.withColumns({k: F.when(text.contains(signs[k]), h).otherwise(none) if k in signs else h for k, h in hits.items()}
                              | {f"maybe{i}": _hits(text, p) for i, p in enumerate(GENERATORS)})
    base = [_checked(text, kind) for kind in PATTERNS]
    proposed = F.array_distinct(F.concat(*[_located(text, p, F.col(f"maybe{i}")) for i, p in enumerate(GENERATORS)]))
    spans = saved(found.select("id", F.concat(*base).alias("base"), F.transform(proposed, lambda s: _features(text, s)).alias("maybe")), "private-spans")
    fitted = fit_credential_trees(spans.select(F.inline("maybe")))
    if fitted is None:
        return spans.select(F.col("id").alias(id_col), F.col("base").alias("spans"))
    score, threshold = fitted
    judged = F.transform("maybe", lambda c: F.struct(score(c).alias("score"), (c["end"] - c["start"]).alias("length"),
                                                     (-c["start"]).alias("first"), c["start"].alias("start"), c["end"].alias("end")))
    likely = F.filter(judged, lambda c: (c["score"] >= threshold) & ~F.exists("base", lambda b: _overlap(b, c)))
    best = spans.withColumn("likely", likely)
    kept = F.filter("likely", lambda c: ~F.exists("likely", lambda d: _overlap(c, d) & (d > c)))
    extra = F.transform(F.array_sort(kept, lambda a, b: a["start"] - b["start"]),
                        lambda c: F.struct(F.lit("credential").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return best.select(F.col("id").alias(id_col), F.concat("base", extra).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
