"""Corpus jobs over a data folder: each reads whole tables and returns one
DataFrame. They set the parameters; the operators do the work."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.decontamination import is_contaminated, scan_for_benchmark
from basketlens.llm.jaccard_join import near_duplicate_groups
from basketlens.llm.language_id import language_of, sample_languages
from basketlens.llm.line_dedup import remove_boilerplate
from basketlens.llm.mixing import BYTES_PER_TOKEN, mix_to_weights
from basketlens.llm.private_data import find_private_data, spans_text
from basketlens.llm.quality import fit_quality, quality_of
from basketlens.llm.sharding import assign_shards
from basketlens.llm.token_counts import token_counter
from basketlens.llm.vector_codes import compress_vectors
from basketlens.llm.vector_search import nearest_vectors
from basketlens.llm.worktables import saved
from basketlens.sources.tables import bounded_broadcast, read_table


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold number from a row's id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and in which."""
    scanned = scan_for_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return scanned.select("doc_id", "scan.n_words", "scan.n_hit", F.size("scan.items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("scan.items", ","), 256).alias("items_sha256"),
                          is_contaminated().alias("contaminated"), "scan.spans")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                    limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether they exceed a context."""
    tokens = token_counter(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    language = language_of(docs, sample_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


#: Share of tokens by text form and language; sources of one language weigh alike. Other
#: languages, and texts without one, share a twentieth of each form.
MIX_WEIGHTS = {"short": 0.7, "long": 0.3} | {
    f"{form}/{lang}": w for form in ("short", "long") for lang, w in {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}.items()}
LONG_FORM_BYTES = 8_000
SHARD_BYTES = 64 << 20


def text_form() -> Column:
    """The domain of a document: short or long form."""
    return F.when(F.octet_length("text") >= LONG_FORM_BYTES, "long").otherwise("short")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document belongs in a training mix of the corpus's size."""
    docs = read_table(spark, data_dir, "documents").withColumn("form", text_form())
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    mixed = mix_to_weights(docs, ["form", "lang", "source"], MIX_WEIGHTS, total_tokens=size / BYTES_PER_TOKEN)
    return mixed.select("doc_id", "form", "lang", "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of each document."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), SHARD_BYTES)
    return sharded.select("doc_id", "shard", "depth", "shard_bytes")


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that at least five sites share."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials in each document, with counts by kind. The
    digest covers the kinds of fixed format, so that two runs can be compared."""
    found = find_private_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["kind"] != "credential")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(spans_text(fixed), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"), count("credential"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality of each document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = _fold("doc_id", 5) == 0
    quality = quality_of(docs, fit_quality(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, top=20)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as a code of four bytes, with its error and that of all
    embeddings of its label, which shows the labels that lose most by it."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    rows = saved(coded.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256)
    return (rows.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256")))
