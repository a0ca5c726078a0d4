"""Ranked full-text search: the best documents for each query by rare and repeated terms, fair to short texts.

A term counts more the fewer documents hold it, and the more often a document does, measured against a normaliser ``m``
that grows with the document's length.  The index is stratified by length: documents with the same ``m`` form a
stratum, its postings lie together by term and frequency, and what a frequency is worth there is worked out once.  Each
stratum has an upper bound for every query; strata are visited from the highest bound down, until no other can hold a
document among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.words import NOT_LETTERS, distinct_per_row, hashed_words, portions
from tidemart.session import shared_dir

BEST = 10
SHARD = 2_000_000  # postings that a task indexes at once
QUERIES = 20_000  # terms of queries, counted with repeats, that are searched for at once
NO_ID = np.iinfo(np.int64).min  # stands for a null id, which sorts first


@dataclass
class Queries:
    """Queries as places in a sorted ``vocabulary`` of term hashes; query ``i`` has ``terms[first[i]:first[i + 1]]``."""

    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    weights: np.ndarray  # of the vocabulary, in whole numbers

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def normaliser(words: np.ndarray, docs: int, total: int) -> np.ndarray:
    """10 for an empty text, 100 for one of average length."""
    return 10 + 90 * words * docs // total


class Shard:
    """A length-stratified index of some documents: ``ids``, ``m`` and postings (document, place of the term, frequency)."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, doc: np.ndarray, place: np.ndarray, tf: np.ndarray, terms: int):
        order = np.argsort(m, kind="stable")
        self.ids = ids[order]
        norms, opens = np.unique(m[order], return_index=True)
        self.opens = np.append(opens, len(ids))  # the first document of each stratum
        rank = np.empty(len(ids), dtype=np.int64)
        rank[order] = np.arange(len(ids))
        self.terms = terms
        doc = rank[doc]
        stratum = np.searchsorted(opens, doc, side="right") - 1
        sorting = np.lexsort((tf, stratum * terms + place))
        self.doc, tf, stratum = doc[sorting], tf[sorting].astype(np.int64), stratum[sorting]
        # One value for each frequency in a stratum, shared by all its postings.
        kinds, which = np.unique(stratum << 32 | tf, return_inverse=True)
        values = 1_000_000_000 * (kinds & 0xFFFFFFFF) // (1000 * (kinds & 0xFFFFFFFF) + 8 * norms[kinds >> 32])
        self.value = values[which]
        self.lists, self.begins = np.unique((stratum * terms + place[sorting]), return_index=True)
        self.begins = np.append(self.begins, len(self.doc))

    def bounds(self, queries: Queries) -> np.ndarray:
        """For each query and stratum, no less than the best score in it: each term with its highest frequency there."""
        strata, highest = len(self.opens) - 1, self.value[self.begins[1:] - 1]
        by_term = np.argsort(queries.terms, kind="stable")
        count = np.bincount(queries.terms, minlength=self.terms)
        start = np.cumsum(count) - count
        place = self.lists % self.terms
        times = count[place]
        each = np.repeat(np.arange(len(place)), times)
        nth = np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)
        query = queries.owners[by_term[start[place[each]] + nth]]
        worth = (queries.weights[place] * highest)[each]
        cells = query * strata + self.lists[each] // self.terms
        return np.bincount(cells, worth, minlength=(len(queries.first) - 1) * strata).reshape(-1, strata)

    def scores(self, strata: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The scores of all documents, those outside the ``strata`` as zero; exact, as they stay below 2**53."""
        wanted = (strata[:, None] * self.terms + terms).ravel()
        at = np.minimum(np.searchsorted(self.lists, wanted), len(self.lists) - 1)
        held = self.lists[at] == wanted
        at, weights = at[held], np.broadcast_to(weights, (len(strata), len(terms))).ravel()[held]
        size = self.begins[at + 1] - self.begins[at]
        postings = np.arange(size.sum()) + np.repeat(self.begins[at] - np.cumsum(size) + size, size)
        return np.bincount(self.doc[postings], self.value[postings] * np.repeat(weights, size), minlength=len(self.ids))

    def search(self, queries: Queries, best: list[tuple[np.ndarray, np.ndarray]], k: int) -> None:
        """Improve ``best``, each query's (scores, ids) so far, by the documents of this shard."""
        if not len(self.doc):
            return
        bounds, sizes = self.bounds(queries), np.diff(self.opens)
        for q, bound in enumerate(bounds):
            terms = queries.terms[queries.first[q]:queries.first[q + 1]]
            order = np.argsort(-bound, kind="stable")
            upto, at, portion = np.cumsum(sizes[order]), 0, 512
            while at < len(order):
                score, ids = best[q]
                least = max(1, score[-1]) if len(score) == k else 1
                if bound[order[at]] < least:  # an equal score can still win by its id
                    break
                last = max(at + 1, int(np.searchsorted(upto, upto[at] + portion)))
                visited = order[at:last]
                found = self.scores(visited[bound[visited] >= least], terms, queries.weights[terms])
                new = np.flatnonzero(found >= least)
                if len(new) > k:
                    new = new[found[new] >= np.partition(found[new], len(new) - k)[len(new) - k]]
                score, ids = np.concatenate([score, found[new]]), np.concatenate([ids, self.ids[new]])
                top = np.lexsort((ids, -score))[:k]
                best[q] = score[top], ids[top]
                at, portion = last, 2 * portion


def _postings(shared):
    """A function for ``mapInArrow``: how often each document has the terms of a vocabulary, and its length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for whole in batches:
            for batch in portions(whole):
                words, first = hashed_words(batch["text"], NOT_LETTERS)
                n = np.diff(first)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                held = vocabulary[at] == words
                places, tf, first = distinct_per_row(at[held], np.concatenate([[0], np.cumsum(held)])[first])
                cuts = list(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
                places, tf = places.astype(np.int32), tf.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(n), pa.array([places[a:b].tobytes() for a, b in cuts], pa.binary()),
                     pa.array([tf[a:b].tobytes() for a, b in cuts], pa.binary())], ["doc_id", "n", "places", "tf"])

    return count


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, n = np.unique(np.frombuffer(b"".join(batch["places"].to_pylist()), np.int32), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(n)], ["place", "df"])


def _searcher(shared, docs: int, total: int, k: int):
    """A function for ``mapInArrow``: each task's best documents for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        best = [(np.zeros(0), np.zeros(0, np.int64))] * (len(queries.first) - 1)
        held: list[tuple[np.ndarray, ...]] = []

        def index() -> None:
            size = np.concatenate([part[2] for part in held])
            shard = Shard(np.concatenate([part[0] for part in held]), np.concatenate([part[1] for part in held]),
                          np.repeat(np.arange(len(size)), size), np.concatenate([part[3] for part in held]).astype(np.int64),
                          np.concatenate([part[4] for part in held]), len(queries.vocabulary))
            shard.search(queries, best, k)
            held.clear()

        for batch in batches:
            places = batch["places"].to_pylist()
            held.append((batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False), normaliser(batch["n"].to_numpy(), docs, total),
                         np.array([len(p) // 4 for p in places]), np.frombuffer(b"".join(places), np.int32),
                         np.frombuffer(b"".join(batch["tf"].to_pylist()), np.int32)))
            if sum(len(part[3]) for part in held) >= SHARD:
                index()
        if held:
            index()
        query = np.repeat(np.arange(len(best)), [len(score) for score, _ in best])
        ids = np.concatenate([ids for _, ids in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([score for score, _ in best]).astype(np.int64))],
            ["query", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, rows: list[dict], k: int) -> DataFrame:
    spark = docs.sparkSession
    hashes = [np.unique(np.frombuffer(r["terms"], np.uint64)) for r in rows]
    vocabulary = np.unique(np.concatenate(hashes))
    terms = [np.searchsorted(vocabulary, h) for h in hashes]
    postings = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .mapInArrow(_postings(spark.sparkContext.broadcast(vocabulary)), "doc_id long, n long, places binary, tf binary")
                .where("n > 0").checkpoint())
    held, total = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = postings.mapInArrow(_holders, "place int, df long").groupBy("place").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(vocabulary), dtype=np.int64)  # one number for each term of the queries
    df[counts["place"].to_numpy()] = counts["df"].to_numpy()
    weights = np.floor(1000 * np.log((2 * held + 2) / (2 * df + 1))).astype(np.int64)
    queries = Queries(vocabulary, np.concatenate(terms), np.concatenate([[0], np.cumsum([len(t) for t in terms])]), weights)
    found = postings.mapInArrow(_searcher(spark.sparkContext.broadcast(queries), held, total, k), "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, item_id {rows[0]['type']}")
    return (found.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, _, first = distinct_per_row(*hashed_words(batch["text"], NOT_LETTERS))
        rows = [found[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(rows, pa.binary())], ["item_id", "terms"])


def search(docs: DataFrame, items: DataFrame, k: int = BEST, block: int = QUERIES) -> DataFrame:
    """The ``k`` best of all ``docs`` (``doc_id, text``) for each of ``items`` (``item_id, text``) by score.

    ``item_id, rank, doc_id, score``: equal scores rank by ascending id, nulls first.  Documents without any of the terms
    are never found, and items without terms find nothing.  Rows that share an ``item_id`` are one item with the terms of
    all its texts; rows that share a ``doc_id`` are documents of their own.  Items are searched for in blocks of about
    ``block`` terms, each against all documents.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = items.schema["item_id"].dataType.simpleString()
    terms = (items.select("item_id", "text").mapInArrow(_terms, f"item_id {kind}, terms binary").where("length(terms) > 0")
             .groupBy("item_id").agg(F.array_join(F.transform(F.collect_list("terms"), F.hex), "").alias("terms"))
             .select("item_id", F.unhex("terms").alias("terms")).checkpoint())
    blocks = -(-(terms.agg(F.sum(F.length("terms"))).first()[0] or 0) // (8 * block))
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for i in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow().to_pylist()
        if rows:
            found = found.unionByName(_search_block(docs, [r | {"type": kind} for r in rows], k))
    return found
