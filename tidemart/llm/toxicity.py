"""Score texts for toxicity with a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each; the products of two terms' vectors add
what only their meeting says, such as an insult beside the mention of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.terms import gather, known_terms, labelled_terms, row_sums, term_counts, text_terms
from tidemart.llm.words import portions
from tidemart.session import shared_dir

MAX_ROWS = 20_000  # labelled documents to learn from
LEAST_DOCS = 10  # labelled documents that must hold a term for it to be learned
THRESHOLD = 0.3


@dataclass
class FactorizationMachine:
    """``bias``, term ``weights`` and ``factors`` over a sorted ``vocabulary`` of term hashes."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, at: np.ndarray, first: np.ndarray) -> np.ndarray:
        held = self.factors[at]
        pairs = row_sums(held, first) ** 2 - row_sums(held**2, first)
        return self.bias + row_sums(self.weights[at], first) + pairs.sum(axis=1) / 2

    def score(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(*known_terms(self.vocabulary, terms, first)), -40, 40)))


def frequent_terms(sample: DataFrame, least_docs: int = LEAST_DOCS) -> np.ndarray:
    """The terms that enough documents hold, sorted, whether or not they tell anything alone."""
    found = (term_counts(sample).groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_docs)
             .select("term").toArrow())
    return np.sort(found["term"].to_numpy().astype(np.int64).view(np.uint64))


def fit(vocabulary: np.ndarray, labels: np.ndarray, at: np.ndarray, first: np.ndarray, rank: int = 4, epochs: int = 30,
        rate: float = 0.1, penalty: float = 6.0, seed: int = 1) -> FactorizationMachine:
    """Fit to documents given as places in ``vocabulary``, by logistic loss with adaptive steps.

    The sum of all documents' losses is weighed against ``penalty`` times the size of the weights, so that few documents
    can't make many terms count.

    Without rows of both kinds the machine gives every text the same score: the share of label 1, or 0.
    """
    share, sparsity = float(np.mean(labels)) if len(labels) else 0.0, penalty / max(1, len(labels))
    n, random = len(vocabulary), np.random.default_rng(seed)
    bias = float(np.log(np.clip(share, 1e-9, 1 - 1e-9) / (1 - np.clip(share, 1e-9, 1 - 1e-9))))
    model = FactorizationMachine(vocabulary, bias, np.zeros(n), random.normal(0, 0.01, (n, rank)))
    if not n or share in (0, 1):
        model.factors[:] = 0
        return model
    size, squares, bias_squares = np.diff(first), np.full((n, rank + 1), 1e-6), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            own = np.concatenate([at[first[r]:first[r + 1]] for r in rows])
            edges = np.concatenate([[0], np.cumsum(size[rows])])
            error = 1 / (1 + np.exp(-np.clip(model.logits(own, edges), -40, 40))) - labels[rows]
            by_term = np.repeat(error, size[rows]) / len(rows)
            held = model.factors[own]
            around = np.repeat(row_sums(held, edges), size[rows], axis=0) - held
            terms_here, place = np.unique(own, return_inverse=True)
            step = np.stack([np.bincount(place, by_term)] + [np.bincount(place, by_term * around[:, k])
                                                             for k in range(rank)], axis=1)
            squares[terms_here] += step**2
            pace = rate / np.sqrt(squares[terms_here])
            new = np.column_stack([model.weights[terms_here], model.factors[terms_here]]) - pace * step
            new = np.sign(new) * np.maximum(np.abs(new) - pace * sparsity, 0)
            model.weights[terms_here], model.factors[terms_here] = new[:, 0], new[:, 1:]
            bias_squares += error.mean() ** 2
            model.bias -= rate * error.mean() / np.sqrt(bias_squares)
    used = (model.weights != 0) | (model.factors != 0).any(axis=1)
    return FactorizationMachine(vocabulary[used], model.bias, model.weights[used], model.factors[used])


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> FactorizationMachine:
    """A machine fitted to ``labels`` (doc_id, toxic) of ``docs``, on at most ``max_rows`` of them."""
    shared_dir(docs.sparkSession)
    sample = labelled_terms(docs, labels, "toxic", max_rows)
    vocabulary = frequent_terms(sample)
    return fit(vocabulary, *gather(sample, vocabulary))


def score_texts(docs: DataFrame, model: FactorizationMachine, column: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with ``column``, how likely the whole ``text`` is toxic (0 to 1).

    Null and empty texts score as texts without known terms do.  A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most one entry per term of the bounded sample

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole):
                yield batch.append_column(column, pa.array(shared.value.score(*text_terms(batch["text"]))))

    docs = docs.drop(column)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scored, f"{schema}, `{column}` double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their columns."""
    return score_texts(docs, learn(docs, labels), "_toxic").where(F.col("_toxic") < threshold).select(docs.columns)
