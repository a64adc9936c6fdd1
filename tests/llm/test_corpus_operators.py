"""Corpus operators against brute force on small made-up rows: texts, credentials,
numbers and labels below are invented for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm import decontamination, jaccard_join, language_id, line_dedup, mixing, private_data, quality, sharding, token_counts, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, label string, class long, copies int"
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "rt", "lm", "st")]


def table(spark, texts, **columns):
    """Documents with nulls and columns whose names the operators use themselves."""
    rows = [(i, t, None, f"s{i % 7}", "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def near_copies():
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(5, 80)) for _ in range(60)]
    for _ in range(240):
        words = rng.choice(texts[:12]).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words).upper() if rng.random() < 0.3 else "\t".join(words))
    return [*texts, None, "", " \n", "one two", "ONE\ntwo", "one two three", prose(rng, 30_000)]


def linked_by_all_pairs(texts):
    """(id, size of its set, smallest linked id) of each text."""

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    find = lambda x: x if root[x] == x else find(root[x])
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {(i, len(s), find(i)) for i, s in enumerate(sets)}


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = near_copies()
    got = jaccard_join.near_duplicate_groups(table(spark, texts)).collect()
    assert {tuple(r) for r in got} == linked_by_all_pairs(texts)
    assert jaccard_join.near_duplicate_groups(table(spark, [])).count() == 0


def test_crowd_of_edited_copies_is_not_paired_member_by_member(spark, monkeypatch):
    rng = random.Random(5)
    original, texts = prose(rng, 120).split(), []
    for _ in range(300):  # up to 5 edits leave a copy linked with the original, more don't
        words = list(original)
        for at in rng.sample(range(4, 116), rng.randint(1, 8)):
            words[at] = f"edit{rng.randrange(10**9)}"
        texts.append(" ".join(words[:rng.choice((120, 120, 110))]))
    texts += [" ".join([*t.split()[:-3], "another", "end"]) for t in texts[:40]]
    paired, fitting = [], jaccard_join._fitting

    def counted(*args):
        pairs = fitting(*args)
        paired.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_fitting", counted)
    got = jaccard_join.near_duplicate_groups(table(spark, [" ".join(original), *texts])).collect()
    want = linked_by_all_pairs([" ".join(original), *texts])
    assert {tuple(r) for r in got} == want
    assert len({group for _, _, group in want}) > 50 and sum(paired) < 10 * len(texts), paired


def test_stage_of_the_near_duplicate_join_needs_one_python_worker_a_task(spark, monkeypatch):
    plans, saved = [], jaccard_join.saved

    def kept(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, name)

    monkeypatch.setattr(jaccard_join, "saved", kept)
    got = jaccard_join.near_duplicate_groups(table(spark, near_copies())).collect()
    steps = [len(re.findall("ArrowEvalPython|MapInArrow", stage)) for plan in plans for stage in plan.split("Exchange")]
    assert got and max(steps) == 1, steps


def test_table_of_few_hashes_is_small(spark):
    hashes = spark.range(2000).select(F.xxhash64("id").alias("hash"))
    bits = jaccard_join._bit_table(hashes)
    values = np.array([r.hash for r in hashes.collect()])
    assert jaccard_join._is_set(bits, values).all() and len(bits) <= 1 << 15
    assert jaccard_join._is_set(bits, values * 31 + 7).mean() < 0.05


def test_copy_without_id_hides_no_links(spark):
    words = prose(random.Random(4), 60).split()
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    docs = spark.createDataFrame([(None, text), (1, text), (2, near)], "doc_id long, text string").coalesce(1)
    got = jaccard_join.near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1}


def test_pipeline_tells_documents_apart_by_id_and_text(spark):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 40) for _ in range(4))
    rows = [(1, a), (5, a), (5, b), (7, c), (7, c), (7, c), (None, d), (None, d), (None, a), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a), (5, b), (7, c), (None, d), (8, None)], key=str)


def test_pipeline_keeps_texts_when_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 ...", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, "some text", None)]


def test_personal_data_equals_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(5)
    parts = ["a.b@c.de", "x@y", "@", "_", "1.2.3.4", "1.2.3.4.5", "256.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (20) 555-01-99",
             "+1", ".", "-", " ", "é", "7" * 17, "\n", "..", "+", "word ", "0001.2.3.004"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(400)] + [None, "", "9" * 50_000, "a" * 50_000]

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum((d - 9 if d > 9 else d) for i, c in enumerate(reversed(digits)) for d in [int(c) * (1 + i % 2)]) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    want = {i: [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, t or "") if valid(k, m[0])] for i, t in enumerate(texts)}
    got = private_data.find_private_data(table(spark, texts)).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans if s.kind != "credential"] for r in got} == want


def test_unnamed_credentials_are_found(spark):
    rng = random.Random(8)
    secret = lambda: hashlib.sha256(str(rng.random()).encode()).hexdigest()[:24]
    texts = [f"{prose(rng, 8)} password={secret()} and constantinopolitanisation" for _ in range(120)]
    value = secret()
    found = private_data.find_private_data(table(spark, [*texts, f'see "{value}" there'])).where("doc_id = 120").first()
    assert [tuple(s) for s in found.spans] == [("credential", 5, 29)]


def test_all_values_take_part_in_the_fit(spark, monkeypatch):
    monkeypatch.setattr(private_data, "SAMPLE", 1)
    rng = random.Random(8)
    secret = lambda: hashlib.sha256(str(rng.random()).encode()).hexdigest()[:24]
    texts = [f"{prose(rng, 8)} password={secret()} and constantinopolitanisation" for _ in range(120)]
    value = secret()
    found = private_data.find_private_data(table(spark, [*texts, f'see "{value}" there'])).where("doc_id = 120").first()
    assert [tuple(s) for s in found.spans] == [("credential", 5, 29)]


def test_rare_credentials_are_learned_among_many_other_values(spark, monkeypatch):
    monkeypatch.setattr(private_data, "SAMPLE", 100)
    rng = random.Random(12)
    secret = lambda: hashlib.sha256(str(rng.random()).encode()).hexdigest()[:24]
    clean = [" ".join(f"{rng.randint(1000, 9999)}-{rng.randint(10, 99)}-{rng.randint(10, 99)}" for _ in range(50)) for _ in range(400)]
    texts = [*clean, *(f"{prose(rng, 8)} password={secret()} and" for _ in range(120))]
    found = private_data.find_private_data(table(spark, texts)).collect()
    assert all([s.kind for s in r.spans] == ["credential"] * (r.doc_id >= 400) for r in found)


def test_benchmark_scan_equals_all_windows(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, n)) for i, n in enumerate([30, 13, 12, 4, 20])] + [(9, None), (10, "?!")]
    texts = [None, "", "...", items[3][1].upper() + "!"]
    for _ in range(80):
        words = rng.choice(items[:5])[1].split()
        a = rng.randrange(len(words))
        texts.append(prose(rng, rng.randint(0, 200)) + ", " + "-".join(words[a:a + rng.randint(1, 25)]) + " " + prose(rng, 5))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())

    def scan(text):
        words, hit, names = split(text), set(), set()
        for name, item in items:
            w = split(item)
            n = min(13, len(w))
            windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(str(name))
        return len(words), len(hit), sorted(names)

    docs, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.scan_for_benchmark(docs, benchmark).select("doc_id", "scan.*").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: scan(t) for i, t in enumerate(texts)}
    kept = decontamination.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts) if not (s := scan(t))[1] or 20 * s[1] < s[0]}
    cut = decontamination.decontaminate(docs, benchmark, remove="spans").where("doc_id = 3").first()
    assert cut.text == "!"


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rng = random.Random(4)
    parts = ["don't", " ", "  ", "\n", "\t", "\x1c", " ", "é", "12", "!?", "<|endoftext|>", "word", "'s", "漢字", "　", "a" * 50]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(500)] + [None, prose(rng, 50_000)]
    got = table(spark, texts).select("doc_id", token_counts.token_counter(spark, path)("text").alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {i: len(plain.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    voices = {"aa": ["the", "with", "thing", "shall"], "bb": ["une", "que", "leur", "été"]}
    rows = [(i, " ".join(rng.choice(voices[x]) for _ in range(20)), x) for i in range(100) for x in voices]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None), (2, "12 ..."), (3, "")], "doc_id long, text string")
    samples = language_id.sample_languages(docs.where("doc_id < 50"))
    right = docs.where("doc_id >= 50").withColumn("p", language_id.language_of(docs, samples)("text"))
    assert right.where("p.lang <> lang").count() == 0
    assert {tuple(r.p) for r in odd.select(language_id.language_of(odd, samples)("text").alias("p")).collect()} == {("und", 0.0)}
    assert {r.p.lang for r in docs.select(language_id.language_of(docs, [])("text").alias("p")).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    texts = [prose(rng, 40) + "." if i % 3 else " | ".join(prose(rng, 1) for _ in range(30)) for i in range(300)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (250, None)], "doc_id long, quality int")
    scored = docs.select("doc_id", quality.quality_of(docs, quality.fit_quality(docs, labels))("text").alias("s")).collect()
    assert all((r.s > 0.5) == (r.doc_id % 3 > 0) for r in scored if 200 <= r.doc_id < 300)
    assert [r.s for r in scored if r.doc_id >= 300] == [0.0, 0.0]
    assert quality.fit_quality(docs, labels.limit(0)) is None


def test_quality_depends_on_words(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choice(WORDS[i % 2::2]) for _ in range(40)) + "." for i in range(300)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = docs.where("doc_id >= 200").select("doc_id", quality.quality_of(docs, quality.fit_quality(docs, labels))("text").alias("s"))
    assert all((r.s > 0.5) == (r.doc_id % 2 == 1) for r in scored.collect())


@pytest.mark.parametrize("limit", [2_000, 100])
def test_shards_fit_and_hold_every_row(spark, limit):
    rng = random.Random(1)
    docs = table(spark, [prose(rng, rng.randint(0, 40)) for _ in range(300)] + [None])
    docs = docs.unionByName(spark.range(50).select(F.lit(7).cast("long").alias("doc_id"), F.lit("same text").alias("text")), allowMissingColumns=True)
    rows = sharding.assign_shards(docs, limit).collect()
    assert len(rows) == 351
    sizes = {}
    for r in rows:
        sizes.setdefault(r.shard, []).append(len(r.text or ""))
    assert all(sum(s) <= limit or len([x for x in s if x]) == 1 for s in sizes.values())
    assert all(sum(sizes[r.shard]) == r.shard_bytes for r in rows)
    assert sharding.assign_shards(docs.limit(0), limit).count() == 0


def test_mix_meets_weights_and_moves_shortages_to_siblings(spark):
    leaves = [("a", "x", 1000), ("a", "y", 10), ("b", "x", 1000)]
    docs = spark.createDataFrame([(i, d, s) for i, (d, s, n) in enumerate(leaves) for _ in range(1)], "leaf int, domain string, site string")
    docs = docs.join(spark.createDataFrame([(i, j) for i, (_, _, n) in enumerate(leaves) for j in range(n)], "leaf int, j int"), "leaf")
    docs = docs.select(F.expr("leaf * 10000L + j").alias("doc_id"), "domain", "site", F.lit("four").alias("text"), F.lit("x").alias("tokens"))
    mixed = mixing.mix_to_weights(docs, ["domain", "site"], {"a": 3.0, "b": 1.0}, total_tokens=1000, max_epochs=2)
    got = {(r.domain, r.site): r.n for r in mixed.groupBy("domain", "site").agg(F.sum("copies").alias("n")).collect()}
    assert got == {("a", "x"): 730, ("a", "y"): 20, ("b", "x"): 250}
    everything = mixing.mix_to_weights(docs, ["domain", "site"], temperature=0.5)
    assert everything.where("copies < 1").count() == 0
    assert mixing.repeated(mixed).count() == 1000
    assert mixing.mix_to_weights(docs.limit(0), ["domain"], total_tokens=10).count() == 0


def test_unlisted_nodes_share_a_remainder(spark):
    langs = {"en": 6000, "de": 1000, "it": 2000, "pt": 500, None: 500}
    rows = [(i, lang, "four") for i, lang in enumerate(x for x, n in langs.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    mixed = mixing.mix_to_weights(docs, ["lang"], {"en": 0.6, "de": 0.3}, total_tokens=2000, unlisted=0.1)
    got = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum("copies").alias("n")).collect()}
    assert got.pop("en") == 1200 and got.pop("de") == 600
    assert all(abs(n - 200 / 3) <= 1 for n in got.values()) and len(got) == 3


def test_boilerplate_goes_but_for_one_place(spark):
    texts = [f"own line {i}\nShared by all \n\n{'three sites' if i % 7 < 3 else 'x' + str(i)}" for i in range(70)] + [None, ""]
    got = line_dedup.remove_boilerplate(table(spark, texts), min_sites=5).collect()
    lines = [line.strip() for r in got for line in (r.text or "").split("\n")]
    assert lines.count("Shared by all") == 1 and lines.count("three sites") == 30 and lines.count("own line 3") == 1
    assert {r.doc_id: r.n_lines for r in got}[70] == 0 and sum(r.n_removed for r in got) == 69


def test_vector_search_recall_and_ties(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(900, 16)).astype(np.float32) * rng.uniform(0.5, 2, (900, 1)).astype(np.float32)
    data[300:400] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact = data.astype(float) @ data.astype(float).T
    want = {q: [i for i in np.lexsort((np.arange(900), -exact[q].round(9))) if i != q][:20] for q in range(0, 900, 20)}
    assert set(got) == set(want) and all(len(x) == 20 for x in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.95


def test_finished_tables_are_not_built_again(spark, tmp_path):
    from basketlens.llm.worktables import finished_once

    broken = lambda: spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        finished_once(spark, f"{tmp_path}/stage", broken)
    assert finished_once(spark, f"{tmp_path}/stage", lambda: spark.range(3)).count() == 3
    assert finished_once(spark, f"{tmp_path}/stage", broken).count() == 3
