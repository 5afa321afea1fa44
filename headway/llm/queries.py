"""The package's operators over stored tables: each job reads whole tables of ``<root>/<name>.parquet``."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import (decontamination, jaccard_join, language_id, merkle_manifest, personal_data, quality_rules, secrets,
                         shard_ring, source_mixing, token_files, toxicity, vector_codes, web_archive)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int):
    """A row's fold, from the checksum of its ``doc_id`` as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Keep or drop each document by limits learned for its language and source."""
    return quality_rules.judge_quality(_table(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages inside each document."""
    return decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels; ``held_out`` marks documents of the last third."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(_fold(3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.find_personal_data(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their five-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, root, "documents"), width=5, percent=80)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document."""
    return secrets.find_secrets(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a tempered source mix, with the pass, block and place at which each is used."""
    return source_mixing.mix_sources(_table(spark, root, "documents").select("doc_id", "source", "text")).drop("text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from the web archives it was written to."""
    return web_archive.archive_pages(_table(spark, root, "pages"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document as read back from the token files it was written to."""
    return token_files.store_token_ids(_table(spark, root, "documents"), tokenizer_file())


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of the rows; ``held_out`` marks the last fifth."""
    docs = _table(spark, root, "documents")
    model = language_id.train_language_model(docs.where(_fold(5) != 0))
    return language_id.identify_languages(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def manifest_witnesses(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all documents, with each one's proof checked.

    A fifth of the documents is checked with its text in lower case, so that the check fails where that changes it.
    """
    docs, columns = _table(spark, root, "documents"), ("doc_id", "source", "lang", "n_chars")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    manifest = merkle_manifest.build_manifest(docs, "source", "doc_id", merkle_manifest.row_digest(*columns, "text"), {
        "altered": F.when(_fold(5) == 0, merkle_manifest.row_digest(*columns, lower))})
    checked = manifest.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.witness_digest(F.col("witness")).alias("proof_sha256"),
        merkle_manifest.folded(F.coalesce("altered", "leaf"), F.col("witness")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """The shard and slot of each document; shards differ by one document at most."""
    return shard_ring.assign_shards(_table(spark, root, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding as four one-byte codes, with what the codes lose."""
    return vector_codes.compress_vectors(_table(spark, root, "embeddings")).drop("label")
