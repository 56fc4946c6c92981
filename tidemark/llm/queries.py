"""The operators applied to whole tables of a folder with production
parameters.  Each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (audit, fingerprints, language, manifest, mixing, neighbours, packing, quality, repeats, sharding,
                          shingles, toxicity, windows)
from tidemark.session import read_table

SHARDS = 16
SOURCE_WEIGHTS = [5, 2, 1]


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards, and their shard if there were 17."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled ones."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document."""
    return language.identify_languages(read_table(spark, tables_dir, "documents"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th vector, found by hashing."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.hashed_neighbours(vectors, F.col("vec_id") % 50 == 0)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity digests of all documents and of edited copies."""
    return fingerprints.fingerprint_documents(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles agree to 75%."""
    return shingles.near_duplicates(read_table(spark, tables_dir, "documents"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more
    that came before."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; sources are hosts, their languages paths."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                                 ["source", "lang"])


def remove_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without windows of 35 words that occur
    more than once."""
    found = windows.remove_repeated_windows(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source in every order."""
    return audit.audit_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def verify_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and what it says when one in seven
    has another length than its row states."""
    docs = read_table(spark, tables_dir, "documents")
    def leaf(length):
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    digests = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("made"),
                          F.when(altered, leaf(F.col("n_chars") + 1)).alias("altered"))
    found = manifest.build_manifest(digests, F.col("made"), keep=["altered"])
    folded = manifest.folded_root(F.coalesce("altered", "leaf"), F.col("siblings"))
    return (found.withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("siblings")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
