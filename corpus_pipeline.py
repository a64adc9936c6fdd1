"""Preparing a training corpus: from raw documents to shards.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written and read again as the next stage's documents, so a stopped run can go on
after the last finished stage (see ``run``). All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.decontamination import decontaminate
from basketlens.llm.jaccard_join import near_duplicate_groups
from basketlens.llm.jobs import SHARD_BYTES, text_form
from basketlens.llm.language_id import UNKNOWN, language_of, sample_languages
from basketlens.llm.mixing import mix_to_weights, repeated
from basketlens.llm.sharding import assign_shards
from basketlens.llm.worktables import finished_once, saved
from basketlens.session import checkpoint_root
from basketlens.sources.tables import read_table

#: How much a mix follows the sources' sizes: 1 keeps their shares, 0 evens them out.
MIX_TEMPERATURE = 0.7


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without any go. If no
    document names its language, those with a letter stay as they are."""
    samples = sample_languages(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_of(docs, samples)("text"))
    return (found.where(F.col("_found.lang") != UNKNOWN).withColumn("lang", F.col("_found.lang"))
            .select(docs.columns))


def _without_repeats(rows: DataFrame) -> DataFrame:
    """One row per ``_row``. Only rows that do repeat are grouped."""
    repeated = saved(rows.groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows")
    if repeated.isEmpty():
        return rows
    once = rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return saved(rows.join(repeated, "_row", "left_anti").unionByName(once), "distinct-rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows are told apart by id and text together, so repeated deliveries of a
    document count once, and different texts under one id, or without an id, are
    documents of their own."""
    rows = _without_repeats(docs.withColumn("_row", F.xxhash64("doc_id", "text")))
    groups = saved(near_duplicate_groups(rows, id_col="_row").join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    # Ids of the few rows that go are small enough to be sent to the texts, which then stay where they are.
    dropped = saved(groups.join(kept, "_row", "left_anti").select("_row"), "near-duplicates")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages make up to a twentieth or more."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Raise the share of small domains, languages and sources by repeating their
    documents. The budget is large enough to keep every document."""
    mixed = mix_to_weights(docs, [text_form(), "lang", "source"], temperature=MIX_TEMPERATURE)
    return repeated(mixed).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder.

    A call with the ``run_id`` of one that stopped goes on after the last stage which that
    finished; each run over new documents needs an id of its own. Without an id every call is a new run.
    """
    folder = f"{checkpoint_root(spark).rstrip('/')}/pipelines/{run_id or uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = finished_once(spark, f"{folder}/{name.replace(' ', '-')}", partial(stage, spark, docs, data_dir))
    return docs
