"""Document fingerprints: the smallest hashes of a text's word shingles (a bottom-k sketch).

Sketches of a document's parts merge into the sketch of the whole.  Two sketches estimate resemblance (Jaccard
similarity), containment and the number of distinct shingles, without the texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.words import distinct_per_row, hashed_words, portions, shingles

K = 128


def sketches(texts: pa.Array, k: int = K) -> list[np.ndarray]:
    """The ``k`` smallest distinct shingle hashes of each text, sorted; empty for null, empty and blank texts."""
    hashes, _, first = distinct_per_row(*shingles(*hashed_words(texts)))
    return [hashes[a:min(b, a + k)] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def merge(*parts: np.ndarray, k: int = K) -> np.ndarray:
    """The sketch of several parts together."""
    return np.unique(np.concatenate(parts))[:k]


def distinct_shingles(sketch: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) * 2.0**64 / (float(sketch[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the shingles of both that both have.  Two empty texts are alike, one is like no other."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = merge(a, b, k=k)
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both)


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    if not len(a):
        return 1.0
    union = distinct_shingles(merge(a, b, k=k), k)
    return min(1.0, resemblance(a, b, k) * union / distinct_shingles(a, k))


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u8")


def with_next(docs: DataFrame, partitions: int) -> DataFrame:
    """Rows ``doc_id, text, extra`` dealt so that, within a partition, each row is followed by the next document.

    The order is descending ``doc_id`` (nulls last, ties by text) and goes round: the first row follows the last.
    Each range of ids ends with a copy (``extra``) of the row that opens the next range, so ranges need no other
    contact and no task has to hold more than the rows it streams.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = sorted(set(rows.approxQuantile("doc_id", [i / partitions for i in range(1, partitions)], 0.1 / partitions))) or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="at", outputCol="range",
                        handleInvalid="keep")  # nulls get a range of their own, above all others
    ranged = ranges.transform(rows.withColumn("at", F.col("doc_id").cast("double"))).drop("at")
    place = F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(len(cuts) - F.col("range")).cast("int")
    ranged = ranged.withColumn("range", place)
    heads = sorted(ranged.groupBy("range").agg(F.max("doc_id")).collect())  # a row for each range
    if not heads:
        return rows.withColumn("extra", F.lit(False))
    before = docs.sparkSession.createDataFrame(
        [(r, head, heads[i - 1][0]) for i, (r, head) in enumerate(heads)], "range int, head long, before int")
    copies = F.array(F.struct("range", F.lit(False).alias("extra")),
                     F.when(F.col("doc_id").eqNullSafe(F.col("head")),
                            F.struct(F.col("before").alias("range"), F.lit(True).alias("extra"))))
    return (ranged.join(F.broadcast(before), "range")
            .select("doc_id", "text", F.explode(F.array_compact(copies)).alias("c"))
            .select("doc_id", "text", "c.range", "c.extra")
            .repartition(partitions, "range")
            .sortWithinPartitions("range", "extra", F.desc_nulls_last("doc_id"), "text")
            .select("doc_id", "text", "extra"))


FINGERPRINTED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double, n_shingles double, edited_contained double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row, its edited text and the row after it; the last row of a batch waits for the next batch."""
    held = None
    for whole in batches:
        for batch in portions(whole):
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            held = table.slice(len(table) - 1).to_batches()[0]
            ids, extra = table["doc_id"].to_pylist(), table["extra"].to_pylist()
            texts = table["text"].to_pylist()
            at = [i for i in range(len(ids) - 1) if not extra[i]]
            if not at:
                continue
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in at]
            own, new = sketches(table["text"]), sketches(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[i] for i in at], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in at], pa.int64()),
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": [encode(own[i]) for i in at],
                "edited_fingerprint": [encode(s) for s in new],
                "near_edited": [resemblance(own[i], s) for i, s in zip(at, new, strict=True)],
                "near_next": [resemblance(own[i], own[i + 1]) for i in at],
                "n_shingles": [distinct_shingles(own[i]) for i in at],
                "edited_contained": [containment(own[i], s) for i, s in zip(at, new, strict=True)],
            })


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are; one row per input row.

    The edited text has its last ``n_chars // 2`` characters replaced by as many from the start of the next
    document.  ``near_edited`` and ``near_next`` compare the fingerprints.  Null texts count as empty; rows that
    repeat an id are neighbours; a single document follows itself; other columns are ignored.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_next(docs, partitions).mapInArrow(_compare, FINGERPRINTED)
