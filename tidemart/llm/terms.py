"""Distinct hashed terms of texts, and labelled samples of them to train classifiers on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.words import NOT_LETTERS, distinct_per_row, portions, text_buffer, word_bounds, word_hashes


STEMS = (4, 5)  # bytes of a word's beginning that count as terms too, to know inflected and compound forms


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct terms, and the texts' first indexes.

    Terms are words (runs of letters and digits, A-Z as a-z) and the beginnings of longer words.
    """
    data, offsets = text_buffer(texts)
    starts, stops, first = word_bounds(data, offsets, NOT_LETTERS)
    terms = np.empty((len(starts), 1 + len(STEMS)), dtype=np.uint64)
    terms[:, 0] = word_hashes(data, starts, stops)
    for k, n in enumerate(STEMS, 1):
        terms[:, k] = np.where(stops - starts > n, word_hashes(data, starts, np.minimum(stops, starts + n)) + np.uint64(k),
                               terms[:, 0])
    found, _, first = distinct_per_row(terms.ravel(), first * terms.shape[1])
    return found, first


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in portions(whole):
            terms, first = text_terms(batch["text"])
            rows = [terms[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], ["label", "terms"])


def labelled_terms(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``label`` and ``terms`` of at most ``max_rows`` labelled documents, checkpointed.

    The sample is the rows with the lowest hash of their id, so it does not depend on how the table is stored.  A
    document with several labels counts with the largest; null labels and documents without a label are left out.
    """
    chosen = (labels.select("doc_id", F.col(label).alias("label"))
              .where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    kind = chosen.schema["label"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id")  # at most max_rows rows
            .select("label", "text").mapInArrow(_hash_rows, f"label {kind}, terms binary").checkpoint())


def term_counts(sample: DataFrame) -> DataFrame:
    """``term``, ``label`` and ``n``, the number of the sample's documents with both."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, terms = batch["label"].to_pylist(), batch["terms"].to_pylist()
            for label in sorted(set(labels)):
                own = np.concatenate([np.frombuffer(t, np.int64) for t, x in zip(terms, labels, strict=True) if x == label])
                found, n = np.unique(own, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([label] * len(found), batch["label"].type),
                                                  pa.array(n)], ["term", "label", "n"])

    kind = sample.schema["label"].dataType.simpleString()
    return sample.mapInArrow(count, f"term long, label {kind}, n long").groupBy("term", "label").agg(F.sum("n").alias("n"))


def gather(sample: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sample's labels and, for each document, its terms as places in ``vocabulary``, with first indexes."""
    shared = sample.sparkSession.sparkContext.broadcast(vocabulary)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.frombuffer(t, np.uint64) for t in batch["terms"].to_pylist()]
            first = np.concatenate([[0], np.cumsum([len(t) for t in terms])]).astype(np.int64)
            at, first = known_terms(shared.value, np.concatenate([*terms, np.zeros(0, np.uint64)]), first)
            places = pa.ListArray.from_arrays(first.astype(np.int32), at.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["label"], places], ["label", "places"])

    kind = sample.schema["label"].dataType.simpleString()
    rows = sample.mapInArrow(place, f"label {kind}, places array<int>").toArrow().combine_chunks()
    places = rows["places"].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
    sizes = np.array(places.value_lengths(), dtype=np.int64)
    return np.array(rows["label"].to_pylist()), places.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]).astype(int)


def known_terms(vocabulary: np.ndarray, terms: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the terms in a sorted vocabulary, without those it lacks, and the rows' new first indexes."""
    if not len(vocabulary):
        return np.zeros(0, dtype=np.int64), np.zeros(len(first), dtype=np.int64)
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    held = vocabulary[at] == terms
    return at[held], np.concatenate([[0], np.cumsum(held)])[first]


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of each row's values; zero for a row without any."""
    sums = np.zeros((len(first) - 1, *values.shape[1:]))
    some = np.diff(first) > 0
    if some.any():
        sums[some] = np.add.reduceat(values, first[:-1][some], axis=0)
    return sums
