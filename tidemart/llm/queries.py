"""The operators applied to whole tables of a folder: each function takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import (
    decontamination, embeddings, fingerprints, lm_scoring, merkle, mixing, packing, search, secrets, toxicity,
)
from tidemart.llm import near_duplicates as near_duplicate


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def remainder(key: str, n: int) -> Column:
    """The remainder of the id's CRC-32, which sets rows aside for tests in the same way wherever they lie."""
    return F.crc32(F.col(key).cast("string")) % n


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is; a quarter of the documents is held out of learning."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    model = toxicity.learn(docs, table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited version, and how alike they are."""
    return fingerprints.fingerprint_documents(table(spark, base_dir, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    return secrets.secret_digest(table(spark, base_dir, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, base_dir, "documents").select("doc_id", "text"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate.duplicate_classes(table(spark, base_dir, "documents").select("doc_id", "text"))


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many near-duplicates every embedding has, and its component."""
    return embeddings.link_embeddings(table(spark, base_dir, "embeddings").select("vec_id", "embedding"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log probability of every document; a seventh of the documents is held out of learning."""
    return lm_scoring.score_documents(table(spark, base_dir, "documents").select("doc_id", "text"),
                                      remainder("doc_id", 7) == 2)


# Weights of the domains in a training mix: languages, and texts of low quality in any language.
MIX = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.14, "low quality": 0.02}


def mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that the mix has the weights above."""
    docs = table(spark, base_dir, "documents")
    domain = F.when(F.col("quality") == 0, "low quality").otherwise(F.col("lang"))
    labels = table(spark, base_dir, "labels").join(docs.select("doc_id", "lang"), "doc_id").select(
        "doc_id", domain.alias("domain"))
    return mixing.mixing_rates(docs.select("doc_id", "text"), labels, MIX)


def manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's Merkle proof, checked against a table in which half of the documents lost their line breaks."""
    docs = table(spark, base_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.when(remainder("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    *fields, text = [F.col(c) for c in docs.columns]
    leaves = docs.select("doc_id", "source", merkle.row_digest([*fields, text]).alias("leaf"),
                         merkle.row_digest([*fields, changed]).alias("now"))
    folded = merkle.fold(F.col("now"), F.col("steps"))
    return (merkle.prove(leaves, "source", "doc_id", "leaf").withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("steps")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document stand in a passage of a benchmark item, and which items those are."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, base_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "benchmark"))
