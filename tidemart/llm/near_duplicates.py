"""Near-duplicate documents: ProbMinHash signatures of weighted word shingles, banding, exact verification.

Signatures estimate the probability Jaccard similarity, in which a shingle counts by how often it occurs.  Texts that
repeat shingles have a second signature in which all count alike, so that repeated lines don't hide a copy.  Texts
that share a band are compared exactly, by the Jaccard similarity of their sets of five-word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.components import components, local_roots
from tidemart.llm.words import distinct_per_row, hashed_words, mix, portions, shingles
from tidemart.session import shared_dir

SIMILARITY = 0.8
REGISTERS, ROWS = 128, 5  # 25 bands of 5: a pair at 0.8 shares one with a chance of 0.99995
BLOCK = 512  # texts compared with each other at once
DEAL = 2_000  # texts that a task gets at once


def signatures(hashes: np.ndarray, counts: np.ndarray, first: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash of each row's distinct ``hashes``, weighted by 1 + ln(count).

    Each shingle is a Poisson process whose rate is its weight; every arrival falls on another register, and a
    register keeps the shingle that came first.  A shingle is followed only until its next arrival would come after
    all registers of its row have an earlier one.
    """
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    earliest = np.full((len(first) - 1) * registers, np.inf)
    held = np.zeros(len(earliest), dtype=np.uint64)
    scale = 1 / (1 + np.log(counts))
    turns = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    step, start = turns | np.uint64(1), turns >> np.uint64(32)  # an odd step visits every register once
    time, state, alive = np.zeros(len(hashes)), hashes, np.arange(len(hashes))
    for k in range(registers):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        chance = ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
        time = time - np.log(chance) * scale[alive] * (registers / (registers - k))
        latest = earliest.reshape(-1, registers).max(axis=1)
        going = time < latest[rows[alive]]
        alive, time, state = alive[going], time[going], state[going]
        if not len(alive):
            break
        at = rows[alive] * registers + ((start[alive] + step[alive] * np.uint64(k)) % np.uint64(registers)).astype(int)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        held[at[won]] = hashes[alive[won]]
    return held.reshape(-1, registers)


def bands(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """A hash of each run of ``rows`` registers and its place."""
    n = signature.shape[1] // rows
    parts = signature[:, :n * rows].reshape(len(signature), n, rows)
    keys = np.broadcast_to(np.arange(1, n + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def band_keys(hashes: np.ndarray, counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bands of each row, and the rows' first indexes; rows with repeated shingles have those of both signatures."""
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), sizes)
    repeats = np.bincount(row[counts > 1], minlength=len(sizes)) > 0
    own = repeats[row]
    keys = bands(signatures(hashes, counts, first))
    plain = bands(signatures(hashes[own], np.ones(own.sum()), np.concatenate([[0], np.cumsum(sizes[repeats])])))
    order = np.argsort(np.concatenate([np.arange(len(sizes)), np.flatnonzero(repeats)]), kind="stable")
    return np.concatenate([keys, plain])[order].ravel(), np.concatenate([[0], np.cumsum(1 + repeats)]) * keys.shape[1]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in portions(whole):
            found, counts, first = distinct_per_row(*shingles(*hashed_words(batch["text"])))
            keys, edges = band_keys(found, counts, first)
            keys = pa.ListArray.from_arrays(edges.astype(np.int32), keys.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["node"], pa.array(np.diff(first)), keys],
                                             ["doc_id", "node", "size", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in portions(whole):
            found, _, first = distinct_per_row(*shingles(*hashed_words(batch["text"])))
            rows = [found[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(rows, pa.binary())], ["node", "shingles"])


def similar(sets: list[np.ndarray], least: float = SIMILARITY, columns: int = 4096) -> np.ndarray:
    """A matrix of which sets (sorted arrays) have a Jaccard similarity of at least ``least``."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    if n == 2:
        shared = np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)))
    else:
        values, which, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rows = np.repeat(np.arange(n), sizes)
        several = seen[which] > 1
        rows, which = rows[several], (np.cumsum(seen > 1) - 1)[which[several]]
        order = np.argsort(which, kind="stable")
        rows, which = rows[order], which[order]
        shared = np.zeros((n, n), dtype=np.float32)
        for at in range(0, int((seen > 1).sum()), columns):
            a, b = np.searchsorted(which, [at, at + columns])
            held = np.zeros((n, columns), dtype=np.float32)
            held[rows[a:b], which[a:b] - at] = 1
            shared += held @ held.T
    linked = shared >= least * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def _verify(least: float):
    """Edges that connect the similar texts of each cell: from the first of each connected set to every other."""
    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("node", "ascending")])
        cells, ids = table["cell"].to_numpy(), table["node"].to_numpy()
        probes, sets = table["probe"].to_numpy(), table["shingles"].to_pylist()
        edges = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])).tolist() + [len(cells)]
        found: list[np.ndarray] = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a < 2:
                continue
            linked = similar([np.frombuffer(s, dtype=np.uint64) for s in sets[a:b]], least)
            own = probes[a:b]
            linked &= own[:, None] | own[None, :]  # pairs of which neither is to be tried have been tried before
            roots = local_roots(linked)
            other = np.flatnonzero(roots != np.arange(b - a))
            found.append(np.stack([ids[a:b][roots[other]], ids[a:b][other]]))
        both = np.concatenate([*found, np.zeros((2, 0), np.int64)], axis=1)
        return pa.table({"a": both[0], "b": both[1]})

    return verify


def _linked(cells: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Edges within the cells (``cell``, ``node``, ``probe``)."""
    cells = cells.checkpoint()
    tasks = cells.count() // DEAL + 1
    return (cells.join(sets, "node").withColumn("task", F.pmod(F.xxhash64("cell"), F.lit(tasks)))
            .groupBy("task").applyInArrow(_verify(least), "a long, b long").distinct().checkpoint())


def similar_texts(texts: DataFrame, representatives: DataFrame, least: float = SIMILARITY,
                  block: int = BLOCK) -> DataFrame:
    """Edges ``a``, ``b`` that connect all similar texts among ``representatives`` (node, first, keys).

    ``texts`` has ``doc_id``, ``text`` and ``node``; ``first`` is the id of one row with the node's text.
    A band's texts are compared in blocks of about ``block``, each with the band's first text.  Where blocks remain
    unconnected, the texts outside the band's largest connected part are then compared with all others.
    """
    keyed = representatives.select("node", F.explode(F.array_distinct("keys")).alias("band"))
    grouped = (keyed.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"),
                                         F.min("node").alias("head")).where("n > 1"))
    kept = (grouped.groupBy("n", "members", "head").agg(F.min("band").alias("band"))  # equal bands once
            .select("band", "head", F.ceil(F.col("n") / block).alias("blocks")).checkpoint())
    members = keyed.join(kept, "band").checkpoint()
    wanted = members.select("node").distinct()
    one = representatives.join(wanted, "node", "left_semi").select(F.col("node").alias("n"), F.col("first").alias("f"))
    sets = (texts.join(one, (F.col("node") == F.col("n")) & F.col("doc_id").eqNullSafe(F.col("f")), "left_semi")
            .select("node", "text").mapInArrow(_sets, "node long, shingles binary").dropDuplicates(["node"]).checkpoint())
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    everywhere = F.when(F.col("node") == F.col("head"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    first = members.select("node", F.lit(True).alias("probe"), "band",
                           F.explode(F.coalesce(everywhere, F.array(own))).alias("block"))
    edges = _linked(first.select("node", "probe", F.xxhash64("band", "block").alias("cell")), sets, least)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return edges
    parts = (large.join(components(edges).withColumnRenamed("id", "node"), "node", "left")
             .withColumn("component", F.coalesce("component", "node")).checkpoint())
    sizes = parts.groupBy("band", "component").count()
    largest = sizes.groupBy("band").agg(F.max(F.struct("count", "component"))["component"].alias("main"),
                                        F.sum("count").alias("n"), F.max("count").alias("m"))
    strays = F.ceil((F.col("n") - F.col("m")) / block)
    apart = parts.join(largest.where("n > m").withColumn("strays", strays).checkpoint(), "band")
    stray = apart.where("component <> main").select(
        "node", F.lit(True).alias("probe"), "band", F.pmod(F.xxhash64("node"), "strays").alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("j"))
    rest = apart.select("node", F.lit(False).alias("probe"), "band",
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("strays") - 1)).alias("i"), own.alias("j"))
    crossed = (stray.unionByName(rest).withColumn("cell", F.xxhash64("band", "i", "j"))
               .groupBy("cell", "node").agg(F.max("probe").alias("probe")))
    return edges.unionByName(_linked(crossed.select("node", "probe", "cell"), sets, least))


def _text_components(docs: DataFrame, least: float, block: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id``, ``hash`` of its text and ``node``; every node's ``first`` id and ``component``."""
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("node"))
    signed = texts.mapInArrow(_sign, "doc_id long, node long, size long, keys array<long>").checkpoint()
    blank = F.when(F.col("size") > 0, F.col("node")).otherwise(0)  # all texts without words are one node
    nodes = signed.select("doc_id", F.col("node").alias("hash"), blank.alias("node"))
    firsts = nodes.groupBy("node").agg(F.min("doc_id").alias("first")).checkpoint()
    single = (signed.where("size > 0").join(firsts, "node").where(F.col("doc_id").eqNullSafe(F.col("first")))
              .select("node", "first", "keys").dropDuplicates(["node"]).checkpoint())
    classes = components(similar_texts(texts, single, least, block))
    return nodes, (firsts.join(classes, F.col("node") == F.col("id"), "left")
                   .select("node", "first", F.coalesce("component", "node").alias("component")).checkpoint())


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of its class) and ``kept`` (the two are equal) for every row.

    A class holds the texts connected by a similarity of at least ``least``.  Texts without words (null, empty,
    blank) are alike, and shorter texts than a shingle are one shingle.  Rows that repeat an id repeat in the
    result.  Rows without an id belong to the class of an equal text with an id, else to class null, and are not
    kept.  Other columns are ignored.
    """
    nodes, joined = _text_components(docs, least, block)
    smallest = joined.groupBy("component").agg(F.min("first").alias("class_id")).checkpoint()
    named = joined.join(smallest, "component").select("node", "class_id").checkpoint()
    return nodes.join(named, "node").select(
        "doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(False)).alias("kept"))


def drop_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, with all columns: the one with the smallest id, or any if none has an id.

    Rows are told apart by their texts, so different texts with the same id or without one all stay.
    """
    nodes, joined = _text_components(docs, least, BLOCK)
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "hash"))  # ids before nulls
    heads = nodes.groupBy("node").agg(smallest.alias("head")).join(joined, "node")
    kept = (heads.groupBy("component").agg(F.min("head").alias("head"))
            .select(F.col("head.doc_id").alias("_kept_id"), F.col("head.hash").alias("_kept_hash")).checkpoint())
    same = (F.col("_hash") == F.col("_kept_hash")) & F.col("doc_id").cast("long").eqNullSafe(F.col("_kept_id"))
    return (docs.withColumn("_hash", F.xxhash64(F.coalesce("text", F.lit("")))).join(kept, same, "left_semi")
            .dropDuplicates(["_hash"]).select(docs.columns))
