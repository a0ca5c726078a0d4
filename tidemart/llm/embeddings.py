"""Near-duplicate embeddings by lattice hashing.

Each table projects the vectors to eight dimensions at random and rounds them to the nearest point of the E8
lattice.  A vector is filed under that cell and the neighbouring cells nearest to it.  Vectors that share a cell are
compared exactly, by their cosine.  The more vectors there are, the more lattices a table combines into one cell, so that
the vectors that share one stay few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.components import components, local_roots
from tidemart.llm.words import mix
from tidemart.session import shared_dir

SIMILARITY = 0.9
BLOCK = 1024  # vectors compared with each other at once
DEAL = 4_000  # filed vectors that a task gets at once
KEYS = 4096  # cells looked through at once for those that a pair shares


class Grid(NamedTuple):
    """How finely vectors are filed: tables, lattices combined in each, neighbours probed in each lattice, and their scale."""

    tables: int
    lattices: int
    neighbours: int
    scale: float


# By the number of vectors up to which each serves.  Of random pairs at a cosine of 0.9, at least 0.97 share a cell in each.
GRIDS = {20_000: Grid(8, 1, 3, 0.75), 500_000: Grid(6, 2, 6, 0.6), 20_000_000: Grid(10, 3, 8, 0.55), None: Grid(18, 4, 8, 0.5)}


def grid_for(vectors: int) -> Grid:
    """The grid for a table of so many different vectors."""
    return next(grid for most, grid in GRIDS.items() if most is None or vectors <= most)

# The 240 shortest vectors of E8 lead from a cell to its neighbours: two entries of 1 or -1, or eight of a half with
# an even number of minus signs.
STEPS = np.array([[a * (k == i) + b * (k == j) for k in range(8)] for i, j in combinations(range(8), 2)
                  for a, b in product((1, -1), repeat=2)]
                 + [[x / 2 for x in signs] for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points with an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def _points(units: np.ndarray, grid: Grid, seed: tuple[int, ...]) -> np.ndarray:
    """Hashes of each vector's lattice point and of the neighbouring points nearest to it."""
    random = np.random.default_rng((*seed, units.shape[1]))
    x = units @ random.normal(0, grid.scale, (units.shape[1], 8))
    home = nearest_lattice_point(x)
    near = np.argpartition(-((x - home) @ STEPS.T), grid.neighbours - 1, axis=1)[:, :grid.neighbours]
    points = np.concatenate([home[:, None], home[:, None] + STEPS[near]], axis=1)
    keys = np.full(points.shape[:2], random.integers(2**63), dtype=np.uint64)
    for k in range(8):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + (2 * points[:, :, k]).astype(np.int64).view(np.uint64))
    return keys


def cells(units: np.ndarray, grid: Grid, seed: int = 7) -> np.ndarray:
    """Hashes of the cells that each unit vector is filed under.

    A cell is one point of each lattice.  Besides its own a vector gets those where one lattice's point is a neighbour.
    """
    out = []
    for t in range(grid.tables):
        points = [_points(units, grid, (seed, t, k)) for k in range(grid.lattices)]
        home = sum(p[:, :1] for p in points)
        out += [mix(home), *[mix(home - p[:, :1] + p[:, 1:]) for p in points]]
    return np.concatenate(out, axis=1)


def _file(batches: Iterator[pa.RecordBatch], grid: Grid) -> Iterator[pa.RecordBatch]:
    """Vectors with their cells; none for null, zero or non-finite vectors."""
    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            batch = whole.slice(at, 2000)
            rows = [np.array(v or [np.nan], dtype=np.float64) for v in batch["embedding"].to_pylist()]
            norms = [np.linalg.norm(v) for v in rows]
            good = np.array([bool(np.isfinite(n) and n > 0) for n in norms])
            lengths = np.array([len(v) for v in rows])
            for size in np.unique(lengths[good]).tolist():  # vectors of different lengths never meet
                own = np.flatnonzero(good & (lengths == size))
                units = np.stack([rows[i] / norms[i] for i in own])
                keys = cells(units, grid).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].take(pa.array(own)), batch["embedding"].take(pa.array(own)),
                     pa.array(list(keys), pa.list_(pa.int64()))], ["node", "embedding", "keys"])


def _share_earlier(keys: np.ndarray, cell: int) -> np.ndarray:
    """Which pairs of rows share a key smaller than ``cell``."""
    values, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    which = which.reshape(keys.shape)
    wanted = np.flatnonzero((values < cell) & (times > 1))
    place = np.full(len(values), -1)
    place[wanted] = np.arange(len(wanted))
    row, place = np.repeat(np.arange(len(keys)), keys.shape[1]), place[which].ravel()
    shared = np.zeros((len(keys), len(keys)), dtype=bool)
    for at in range(0, len(wanted), KEYS):
        now = (place >= at) & (place < at + KEYS)
        held = np.zeros((len(keys), min(KEYS, len(wanted) - at)), dtype=np.float32)
        held[row[now], place[now] - at] = 1
        shared |= held @ held.T > 0
    return shared


def _compare(table: pa.Table) -> pa.Table:
    """For each cell's vectors, how many others they link with and the first that they reach.

    A pair that shares several cells counts in the one with the smallest key alone.
    """
    table = table.sort_by([("cell", "ascending"), ("i", "ascending"), ("j", "ascending"), ("node", "ascending")])
    cell, i, j = (table[c].to_numpy() for c in ("cell", "i", "j"))
    nodes, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
    vectors, keys = table["embedding"].combine_chunks(), table["keys"].combine_chunks()
    new = (cell[1:] != cell[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
    edges = np.flatnonzero(np.concatenate([[True], new, [True]])).tolist()
    found = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a < 2:
            continue
        x = vectors.slice(a, b - a).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(b - a, -1)
        x /= np.linalg.norm(x, axis=1)[:, None]
        linked = x @ x.T >= SIMILARITY
        np.fill_diagonal(linked, False)
        if i[a] != j[a]:  # two blocks: pairs within one are compared elsewhere
            linked &= block[a:b, None] != block[None, a:b]
        if not linked.any():
            continue
        roots = local_roots(linked)
        own = keys.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
        counted = linked & ~_share_earlier(own, cell[a])
        some = linked.any(axis=1)
        found.append(np.stack([nodes[a:b], nodes[a:b][roots], (counted * copies[None, a:b]).sum(axis=1)])[:, some])
    all_found = np.concatenate([*found, np.zeros((3, 0), np.int64)], axis=1)
    return pa.table(dict(zip(("a", "b", "links"), all_found.astype(np.int64), strict=True)))


def link_embeddings(vectors: DataFrame, key: str = "vec_id", block: int = BLOCK, grid: Grid | None = None) -> DataFrame:
    """The id, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (id, embedding).

    ``n_links`` counts the other rows with a cosine of at least 0.9; ``component_id`` is the smallest id reachable by
    links and ``kept`` tells whether it is the row's own.  Null, zero and non-finite vectors link with nothing, nor do
    vectors of different lengths.  Rows that repeat an id are rows of their own; equal vectors are compared once.
    ``grid`` follows the number of different vectors unless given.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), "embedding")
    rows, kind = rows.withColumn("node", F.xxhash64("embedding")), vectors.schema["embedding"].dataType.simpleString()
    nodes = rows.groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("first")).checkpoint()
    file = partial(_file, grid=grid or grid_for(nodes.count()))
    filed = (rows.join(nodes, "node").where(F.col("id").eqNullSafe(F.col("first"))).dropDuplicates(["node"])
             .select("node", "embedding").mapInArrow(file, f"node long, embedding {kind}, keys array<long>")
             .join(nodes, "node").checkpoint())
    placed = filed.select("node", F.explode("keys").alias("cell"))
    held = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"held{k}") for k in range(2)]
    sizes = (placed.groupBy("cell").agg(F.count("*").alias("n"), *held).where("n > 1")
             .groupBy("n", "held0", "held1").agg(F.min("cell").alias("cell"))  # cells that hold the same vectors are compared once
             .select("cell", F.ceil(F.col("n") / block).alias("blocks")).checkpoint())
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = (placed.join(sizes, "cell").withColumn("block", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("node", "cell", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
           .checkpoint())
    tasks = met.count() // DEAL + 1
    found = (met.join(filed.select("node", "embedding", "keys", "copies"), "node")
             .withColumn("task", F.pmod(F.xxhash64("cell", "i", "j"), F.lit(tasks)))
             .groupBy("task").applyInArrow(_compare, "a long, b long, links long").checkpoint())
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    parts = components(found)
    usable = filed.select(F.col("node").alias("u"))
    named = (nodes.join(links, F.col("node") == F.col("a"), "left").join(parts, F.col("node") == F.col("id"), "left")
             .join(usable, F.col("node") == F.col("u"), "left")
             .select("node", "first", F.coalesce("component", "node").alias("component"), F.col("u").isNotNull().alias("ok"),
                     F.when(F.col("u").isNotNull(), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0)
                     .alias("n_links")).checkpoint())
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    named = named.join(smallest, "component").select("node", "n_links", "component_id", "ok").checkpoint()
    component = F.when(F.col("ok"), F.col("component_id")).otherwise(F.col("id"))
    return rows.select("id", "node").join(named, "node").select(
        F.col("id").alias(key), F.col("n_links").cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))
