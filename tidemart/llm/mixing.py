"""Mix documents to target weights by domain, where a document can belong to several domains in part.

A classifier learned from labelled documents gives each text its share of every domain.  Nonnegative rates (how
often a document is used) are then fitted by projected-gradient least squares, so that the expected tokens of each
domain meet their target.  Each step is one pass over a narrow table; only one number per domain reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.terms import gather, known_terms, labelled_terms, row_sums, term_counts, text_terms
from tidemart.llm.words import portions, text_buffer, word_bounds
from tidemart.session import shared_dir

MAX_ROWS = 10_000  # labelled documents to learn from
TERMS = 4_000  # the terms that most of them have
STEPS, CLOSE = 60, 1e-6  # of the gradient at most; the error, as a share of all tokens, at which they end


@dataclass
class DomainClassifier:
    """Softmax regression over the distinct terms of a text."""

    domains: list[str]
    vocabulary: np.ndarray
    bias: np.ndarray
    weights: np.ndarray

    def shares(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each text's share of every domain."""
        return self._soft(*known_terms(self.vocabulary, terms, first))

    def _soft(self, at: np.ndarray, first: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(np.diff(first), 1))[:, None]
        x = self.bias + row_sums(self.weights[at], first) / size
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)


def fit_classifier(vocabulary: np.ndarray, labels: np.ndarray, at: np.ndarray, first: np.ndarray,
                   passes: int = 100, rate: float = 0.3) -> DomainClassifier:
    """Fit to documents given as places in ``vocabulary``, by gradient descent with adaptive steps.

    Without rows there is one domain, ``unknown``.
    """
    domains, wanted = np.unique(labels.astype(str), return_inverse=True) if len(labels) else (np.array(["unknown"]), [])
    n, k = len(vocabulary), len(domains)
    model = DomainClassifier(domains.tolist(), vocabulary, np.zeros(k), np.zeros((n, k)))
    size = np.diff(first)
    scale, squares = np.repeat(1 / np.sqrt(np.maximum(size, 1)), size), np.full((n + 1, k), 1e-8)
    for _ in range(passes if k > 1 else 0):
        error = model._soft(at, first)
        error[np.arange(len(wanted)), wanted] -= 1
        error /= len(wanted)
        step = np.empty((n + 1, k))
        for d in range(k):
            step[:n, d] = np.bincount(at, np.repeat(error[:, d], size) * scale, n)
        step[:n] += 1e-5 * model.weights
        step[n] = error.sum(axis=0)
        squares += step**2
        step *= rate / np.sqrt(squares)
        model.weights -= step[:n]
        model.bias -= step[n]
    return model


def learn_domains(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """A classifier of ``labels`` (doc_id, domain), on at most ``MAX_ROWS`` documents and their most frequent terms."""
    sample = labelled_terms(docs, labels, "domain", MAX_ROWS)
    most = term_counts(sample).groupBy("term").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "term").limit(TERMS)
    vocabulary = np.sort(np.array(most.toArrow()["term"].to_pylist(), dtype=np.int64).view(np.uint64))
    return fit_classifier(vocabulary, *gather(sample, vocabulary))


def domain_shares(docs: DataFrame, model: DomainClassifier) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``shares`` (one for each domain, 1 in all) of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole):
                found = shared.value.shares(*text_terms(batch["text"]))
                _, _, first = word_bounds(*text_buffer(batch["text"]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(first)), pa.array(list(found))],
                                                 ["doc_id", "n_tokens", "shares"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(share, "doc_id long, n_tokens long, shares array<double>"))


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _rates(shares: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """A rate of 1 after all gradient steps so far, each projected onto the rates of at least ``least``."""
    rate = np.ones(len(shares))
    for step in steps:
        rate = np.maximum(least, rate - shares @ step)
    return rate


def _totals(shares: DataFrame, columns: int, of) -> np.ndarray:
    """The sum over all rows of ``of(tokens, shares)``, an array of ``columns`` numbers for each batch."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(columns)
        for batch in batches:
            if batch.num_rows:
                sums += of(batch["n_tokens"].to_numpy(), _matrix(batch["shares"], batch.num_rows))
        yield pa.RecordBatch.from_arrays([pa.array([s]) for s in sums], [f"c{i}" for i in range(columns)])

    names = [f"c{i}" for i in range(columns)]
    sums = shares.select("n_tokens", "shares").mapInArrow(total, ", ".join(f"{n} double" for n in names))
    return np.array([x or 0.0 for x in sums.agg(*[F.sum(n) for n in names]).first()])


def fit_steps(shares: DataFrame, domains: list[str], targets: Mapping[str, float],
              tokens: float | None = None, least: float = 0.0) -> list[np.ndarray]:
    """The gradient steps that lead from a rate of 1 everywhere to rates that meet the targets.

    ``targets`` are weights; domains without one have weight 0.  ``tokens`` is the size of the mix: by default as many
    as the documents have, and with 0 the fewest that let every targeted domain keep what it has.  Errors are measured
    against what the documents in use can change (the Gram matrix of their shares), so few steps are needed.
    """
    k = len(domains)
    weights = np.array([targets.get(d, 0.0) for d in domains])
    weights = weights / weights.sum() if weights.sum() > 0 else np.full(k, 1 / k)
    steps: list[np.ndarray] = []
    last = np.inf

    def totals(n: np.ndarray, p: np.ndarray) -> np.ndarray:
        rates = _rates(p, steps, least)
        free = p * (n * ((rates > least) | (not steps)))[:, None]  # the lowest rates stay as they are for most small changes
        return np.concatenate([(rates * n) @ p, (free.T @ p).ravel()])

    while True:
        sums = _totals(shares, k + k * k, totals)
        held, gram = sums[:k], sums[k:].reshape(k, k)
        if tokens is None:
            tokens = held.sum()
        elif tokens == 0:
            tokens = max(held[weights > 0] / weights[weights > 0], default=0.0)
        error = held - weights * tokens
        off = np.abs(error).sum()
        if len(steps) == STEPS or off <= CLOSE * max(tokens, 1) or len(steps) > 3 and off > 0.99 * last:
            return steps
        last = off
        steps.append(np.linalg.pinv(gram, rcond=1e-9, hermitian=True) @ error)


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float],
                 tokens: float | None = None, least: float = 0.0) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``domain`` (the likeliest), ``shares`` by domain and ``rate`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``domain``.  No rate is below ``least``; where that leaves the targets out of reach, the
    fit comes as near as it can.  Null texts count as empty: they have no tokens and their domain is a
    guess.  Repeated rows have equal rates; an empty table gives no rows; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    model = learn_domains(docs, labels)
    shares = domain_shares(docs, model).checkpoint()
    steps, domains = fit_steps(shares, model.domains, targets, tokens, least), model.domains

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("rate", pa.array(_rates(_matrix(batch["shares"], batch.num_rows), steps, least)))

    names = F.array(*[F.lit(d) for d in domains])
    best = F.array_position("shares", F.array_max("shares")).cast("int")
    return shares.mapInArrow(rate, "doc_id long, n_tokens long, shares array<double>, rate double").select(
        "doc_id", "n_tokens", F.element_at(names, best).alias("domain"), F.map_from_arrays(names, "shares").alias("shares"),
        "rate")


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """The documents, each as often as its rate says: the whole part, and once more with the chance of the rest.

    Every document stays, and those of domains short of their weight are repeated.
    """
    rates = (mixing_rates(docs, labels, targets, tokens=0, least=1.0).groupBy("doc_id").agg(F.max("rate").alias("rate"))
             .checkpoint())
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("rate") + chance).cast("int")
    times = rates.select(F.col("doc_id").alias("_id"), copies.alias("_copies"))
    return (docs.join(times, docs["doc_id"].eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select(docs.columns))
