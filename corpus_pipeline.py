"""From raw documents to packed training sequences, in five stages over the whole table.

Each stage takes (spark, docs, base_dir) and returns a table that is written before the next stage reads it.  All but
the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemart.llm import mixing, near_duplicates, packing, secrets, toxicity
from tidemart.llm.queries import table
from tidemart.session import run_dir

LANGUAGES = {"en": 0.52, "de": 0.17, "fr": 0.17, "es": 0.14}


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out the documents that score as toxic, by a model of the labelled ones."""
    return toxicity.drop_toxic(docs, table(spark, base_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return secrets.redact(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages have their weights; none is lost."""
    labels = table(spark, base_dir, "labels").select("doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    return mixing.mix(docs, labels.withColumnRenamed("lang", "domain"), LANGUAGES)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``; returns the packed pieces."""
    docs, folder = table(spark, base_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
