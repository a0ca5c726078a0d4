"""Score every document by the log probability that a recurrent language model gives its whole text.

Word counts cover all training texts.  The model's weights are fitted where the texts lie: in each round all tasks
start from the same model, learn from their own texts and are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.language_model import GROUPS, SYMBOLS, Model, log_likelihood, train
from tidemart.llm.words import LOWER, mix, portions, text_buffer, word_bounds, word_hashes
from tidemart.session import shared_dir

COMMON = 1 << 17  # at most so many words' counts are held by every task; the counts of others are joined
# Training texts (by hash of the text) that each round takes, of PARTS: all of them, each once, ever more.
ROUNDS, PARTS = ((0, 1), (1, 3), (3, 7), (7, 15)), 15
END = np.uint64(1)  # stands for the end of a text, among the words' hashes
PORTION = 16 << 20  # bytes of text handled side by side: the more texts, the fewer steps for few of them
BLOCKS = 64  # runs of parameters that are averaged apart


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's word hashes and an end, the groups they belong to (by their first two bytes) and first indexes."""
    data, offsets = text_buffer(texts)
    starts, stops, first = word_bounds(data, offsets)
    second = np.where(stops - starts > 1, LOWER[data[np.minimum(starts + 1, max(len(data) - 1, 0))]], 0)
    groups = mix(LOWER[data[starts]].astype(np.uint64) * np.uint64(256) + second.astype(np.uint64)) % np.uint64(GROUPS)
    words = np.insert(word_hashes(data, starts, stops), first[1:], END)
    return words, np.insert(groups, first[1:], np.uint64(0)).astype(np.int64), first + np.arange(len(first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in portions(whole):
            words, groups, _ = tokens(batch["text"])
            found, at, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": found.view(np.int64), "part": groups[at], "n": n})


@dataclass
class Vocabulary:
    """Counts of the most frequent words and of the groups of all others; its size is bounded."""

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    symbols: np.ndarray  # each word's own symbol, or -1
    group_symbols: np.ndarray
    group_sizes: np.ndarray  # tokens and distinct words of the group, and one for words never seen
    symbol_counts: np.ndarray
    end: int
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        total = counts.groupBy("part").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()  # GROUPS rows
        size = F.floor(F.log2("n") * 64)
        sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("v")).toPandas()  # at most 64 * 63 rows
        sizes = sizes.sort_values("size", ascending=False)
        held = sizes["size"][sizes["v"].cumsum() <= COMMON]
        top = (counts.where(size >= int(held.min()) if len(held) else F.lit(False)).toPandas()
               .sort_values(["n", "word"], ascending=[False, True], ignore_index=True))
        own = SYMBOLS - GROUPS
        ended = top.index[top["word"] == int(END)]
        if len(ended) and ended[0] >= own:  # the end of a text always has its own symbol
            top.iloc[[own - 1, ended[0]]] = top.iloc[[ended[0], own - 1]].to_numpy()
        groups = np.zeros((2, GROUPS), dtype=np.int64)
        groups[:, total["part"]] = total["n"], total["v"]
        named = top.iloc[:own]
        np.subtract.at(groups[0], named["part"], named["n"])
        np.subtract.at(groups[1], named["part"], 1)
        seen = np.zeros(SYMBOLS, dtype=np.int64)
        seen[:len(named)], seen[own:] = named["n"], groups[0]
        order = np.argsort(-seen, kind="stable")  # classes of words that are about as frequent
        symbol = np.empty(SYMBOLS, dtype=np.int64)
        symbol[order] = np.arange(SYMBOLS)
        hashes = top["word"].to_numpy(np.int64).view(np.uint64)
        mine = np.where(np.arange(len(top)) < own, symbol[np.minimum(np.arange(len(top)), SYMBOLS - 1)], -1)
        by_hash = np.argsort(hashes)
        end = mine[hashes == END]
        return cls(hashes[by_hash], top["n"].to_numpy(np.int64)[by_hash], mine[by_hash], symbol[own:],
                   groups.sum(axis=0) + 1, seen[order], int(end[0]) if len(end) else int(symbol[own - 1]),
                   int(total["n"].sum()), int(total["v"].sum()))

    def read(self, words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's symbol, and its count where it is a common word (else -1)."""
        if not len(self.words):
            return np.where(words == END, self.end, self.group_symbols[groups]), np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        own = np.where(held, self.symbols[at], -1)
        own[(words == END) & ~held] = self.end
        return np.where(own >= 0, own, self.group_symbols[groups]), np.where(held, self.counts[at], -1)


def _average(table: pa.Table) -> pa.Table:
    weights = table["weight"].to_numpy().astype(np.float64)
    total = sum(w * np.frombuffer(v, dtype=np.float32) for w, v in zip(weights, table["values"].to_pylist(), strict=True))
    return pa.table({"block": table["block"][:1], "values": [(total / weights.sum()).astype(np.float32).tobytes()]})


def fit(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """A model fitted to all texts, each learned from once, in rounds of parallel training and averaging."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    model = Model.new(vocabulary.symbol_counts)
    both = np.concatenate([model.flat, np.full_like(model.flat, 1e-8)])  # parameters and their step sizes

    def learn(start):
        def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = start.value.copy(), 0
            half = len(own) // 2
            for whole in batches:
                for batch in portions(whole, size=PORTION):
                    words, groups, first = tokens(batch["text"])
                    train(Model(own[:half]), shared.value.read(words, groups)[0], first, shared.value.end, own[half:])
                    seen += len(words)
            if seen:
                parts = np.array_split(own, BLOCKS)
                yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "weight": [seen] * BLOCKS,
                                                  "values": [p.tobytes() for p in parts]})
        return learned

    part = F.pmod(F.xxhash64("text"), F.lit(PARTS))
    for low, high in ROUNDS:
        found = (texts.where((part >= low) & (part < high)).select("text")
                 .mapInArrow(learn(context.broadcast(both)), "block int, weight long, values binary")
                 .groupBy("block").applyInArrow(_average, "block int, values binary").toArrow().sort_by("block"))
        if found.num_rows:
            both = np.concatenate([np.frombuffer(v, dtype=np.float32) for v in found["values"].to_pylist()])
    return Model(both[:len(both) // 2].copy())


SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>"


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """``score``: the log10 probability of every whole text, by a model of the texts that aren't held out.

    Also ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (those that training texts have),
    ``train_tokens`` and ``base_score``, the score by smoothed word counts alone.  Null texts count as empty and have
    one token; rows that repeat are scored alike; with no training texts all words are equally unlikely; other columns
    are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce("text", F.lit("")).alias("text"))
    training = texts.where("not held_out").select("text")
    counts = (training.mapInArrow(_count, "word long, part long, n long")
              .groupBy("word").agg(F.min("part").alias("part"), F.sum("n").alias("n")).checkpoint())
    vocabulary = Vocabulary.of(counts)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, fit(training, vocabulary).flat))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flat = shared.value
        model = Model(flat)
        for whole in batches:
            for batch in portions(whole, size=PORTION):
                words, groups, first = tokens(batch["text"])
                symbols, seen = known.read(words, groups)
                logs = np.where(seen >= 0, np.log10(np.maximum(seen, 0) + 1), 0.0)
                grouped = np.zeros(SYMBOLS)
                grouped[known.group_symbols] = np.log10(known.group_sizes)
                in_group = np.isin(symbols, known.group_symbols)
                rest = np.where(in_group, logs - grouped[symbols], 0.0)
                rare = seen < 0
                edges = np.concatenate([[0], np.cumsum(rare)])[first]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"], batch["held_out"], pa.array(np.diff(first)),
                    pa.array(np.add.reduceat((seen > 0).astype(np.int64), first[:-1])),
                    pa.array(np.add.reduceat(logs, first[:-1])),
                    pa.array(log_likelihood(model, symbols, first, known.end) / np.log(10)
                             + np.add.reduceat(rest, first[:-1])),
                    pa.ListArray.from_arrays(edges.astype(np.int32), words[rare].view(np.int64)),
                ], ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    scored = texts.mapInArrow(score, SCORED).checkpoint().withColumn("row", F.monotonically_increasing_id())
    more = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("logs"), F.count("n").alias("known")))
    logs, size = F.coalesce("logs", F.lit(0.0)), vocabulary.tokens + vocabulary.distinct + 1
    return scored.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * F.log10(F.lit(float(size)))).alias("base_score"),
        (F.col("score") + logs).alias("score"))
