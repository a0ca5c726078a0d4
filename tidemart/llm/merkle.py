"""A Merkle manifest of a table: digests of every row, group and the whole table, and a short proof for each row.

The rows of a group are the leaves of a tree in the order of their keys; every run of three nodes becomes their parent,
until one is left, and the groups' last nodes form a tree in the same way.  A node is labelled with the interval of leaf
ranks ``[lo, hi)`` that it covers.  So a node's ancestors are those whose intervals contain its own, and its siblings
cover what its parent's interval has besides.  Anyone who holds the root can check a single row by the siblings on its
way up.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import shared_dir

FANOUT = 3
TIER = 4  # levels that are built, or whose ancestors are attached, with one shuffle
LEVELS = 39  # more leaves than a long can count
STEPS = "array<struct<level:int,left:string,right:string>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text; a null is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _span(level: Column | int) -> Column:
    """The number of leaves below a full node of ``level``."""
    if isinstance(level, int):
        return F.lit(FANOUT**level).cast("long")
    return F.element_at(F.array(*[_span(k) for k in range(LEVELS)]), level + 1)


def _run(lo: Column, level: Column | int) -> Column:
    """The number of the node of ``level`` that covers the leaf ``lo``."""
    return F.call_function("div", lo, _span(level))


def ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 within their ``tree``, and ``n``, the tree's size; checkpointed.

    Rows are dealt out by ranges, so a large tree lies in many tasks, and only the ranges' sizes are added up.  Equal rows
    are told apart by where they were read.
    """
    shared_dir(rows.sparkSession)
    order = [*order, "_tie"]
    dealt = (rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange("tree", *order)
             .withColumn("_range", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("tree", "_range").count().select(
        "tree", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
        F.sum("count").over(Window.partitionBy("tree")).alias("n"))
    place = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place).join(sizes, ["tree", "_range"])
            .withColumn("rank", F.col("_before") + F.col("_place")).drop("_tie", "_range", "_before", "_place").checkpoint())


def _parents(children: Column) -> Column:
    """The parents of the nodes in an array: each covers the interval of its run of children."""
    def parent(at: Column) -> Column:
        run = F.slice(children, at, FANOUT)
        return F.struct(run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"),
                        F.sha2(F.array_join(run.getField("digest"), ""), 256).alias("digest"))

    return F.transform(F.sequence(F.lit(1), F.size(children), F.lit(FANOUT)), parent)


def _labelled(nodes: Column, level: int) -> Column:
    return F.transform(nodes, lambda node: F.struct(F.lit(level).alias("level"), node["lo"].alias("lo"), node["hi"].alias("hi"),
                                                    node["digest"].alias("digest")))


def build_nodes(leaves: DataFrame, depth: int) -> DataFrame:
    """All nodes above and with ``leaves`` (``tree, n, rank, digest``): ``tree, n, level, lo, hi, digest``.

    ``depth`` is the number of levels above the leaves of the largest tree.
    """
    nodes = leaves.select("tree", "n", F.lit(0).alias("level"), F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), "digest")
    parts = [nodes]
    for base in range(0, depth, TIER):
        grown = (nodes.where((F.col("level") == base) & (F.col("n") > _span(base)))
                 .groupBy("tree", "n", _run(F.col("lo"), base + TIER).alias("_block"))
                 .agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("_0")))  # FANOUT**TIER nodes at most
        for k in range(1, TIER + 1):
            more = F.col("n") > _span(base + k - 1)
            grown = grown.withColumn(f"_{k}", F.when(more, _parents(F.col(f"_{k - 1}"))))
        levels = [_labelled(F.coalesce(f"_{k}", F.slice("_0", 1, 0)), base + k) for k in range(1, TIER + 1)]
        nodes = grown.select("tree", "n", F.inline(F.concat(*levels))).checkpoint()
        parts.append(nodes)
    return reduce(DataFrame.unionByName, parts)


def find_siblings(nodes: DataFrame) -> DataFrame:
    """For every node with a parent, the digests left and right of it in the parent's interval, joined."""
    inner = nodes.where(F.col("n") > _span(F.col("level")))
    runs = inner.groupBy("tree", "level", _run(F.col("lo"), F.col("level") + 1).alias("_parent")).agg(
        F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("_run"))

    def rest(node: Column) -> Column:
        left = F.filter("_run", lambda other: other["hi"] <= node["lo"])
        right = F.filter("_run", lambda other: other["lo"] >= node["hi"])
        return F.struct(node["lo"].alias("lo"), node["hi"].alias("hi"), F.array_join(left.getField("digest"), "").alias("left"),
                        F.array_join(right.getField("digest"), "").alias("right"))

    return runs.select("tree", "level", F.inline(F.transform("_run", rest)))


def attach_ancestors(siblings: DataFrame, depth: int) -> DataFrame:
    """``tree, rank, steps``: for every leaf, the siblings of itself and of its ancestors, upwards.

    Ancestors are found by containment: nodes meet those of a few levels above in the bucket that both fall into.  From
    the top down, each tier of levels hands its steps to the nodes below, so a bucket never holds more than the leaves
    of one tier, also near the top of a large tree.
    """
    above = None
    for base in reversed(range(0, depth, TIER)):
        tier = siblings.where(F.col("level").between(base, base + TIER - 1))
        low = tier.where(F.col("level") == base).select(
            "tree", "lo", "hi", F.explode(F.sequence(F.lit(base), F.lit(base + TIER - 1))).alias("level"))
        high = tier.select("tree", "level", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), "left", "right")
        bucket = [side.withColumn("_bucket", _run(F.col(lo), F.col("level"))) for side, lo in ((low, "lo"), (high, "_lo"))]
        steps = (bucket[0].join(bucket[1], ["tree", "level", "_bucket"]).where("_lo <= lo and hi <= _hi")
                 .groupBy("tree", "lo").agg(F.sort_array(F.collect_list(F.struct("level", "left", "right"))).alias("steps")))
        if above is not None:
            up = _run(F.col("lo"), base + TIER)
            steps = (steps.withColumn("_up", up).join(above.select("tree", up.alias("_up"), F.col("steps").alias("_more")), ["tree", "_up"], "left")
                     .select("tree", "lo", F.concat("steps", F.coalesce("_more", F.array().cast(STEPS))).alias("steps")))
        above = steps
    return above.withColumnRenamed("lo", "rank")


def _with_proofs(leaves: DataFrame) -> DataFrame:
    """Ranked leaves with ``top``, the digest of their tree's last node, and ``steps`` up to it."""
    largest = leaves.agg(F.max("n")).first()[0] or 1
    depth = next(level for level in range(LEVELS) if FANOUT**level >= largest)
    nodes = build_nodes(leaves, depth)
    tops = nodes.where((F.col("lo") == 0) & (F.col("hi") == F.col("n"))).select("tree", F.col("digest").alias("top"))
    found = leaves.join(tops, "tree")
    if not depth:
        return found.withColumn("steps", F.array().cast(STEPS))
    return found.join(attach_ancestors(find_siblings(nodes), depth), ["tree", "rank"], "left").withColumn(
        "steps", F.coalesce("steps", F.array().cast(STEPS)))


def prove(rows: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot`` (their group's digest), ``root`` (the table's) and ``steps``, the siblings on the way up.

    Leaves are the rows' ``digest`` values, ordered by ``key`` and then by digest, nulls first; repeated rows are leaves
    of their own.  Rows without a group form one, before all others.  An empty table has no root and gives no rows.
    Other columns are kept, but those named like the new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "steps")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # sorts like the group, nulls first
    leaves = ranked(rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(key).alias("_key"), F.col(digest).alias("digest")),
                    ["_key", "digest"])
    proven = _with_proofs(leaves)
    groups = proven.where("rank = 0").select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("top").alias("digest"))
    upper = _with_proofs(ranked(groups, ["member"])).select(
        F.col("member").alias("tree"), F.col("top").alias("root"), F.col("steps").alias("_upper"))
    return proven.join(upper, "tree").select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("steps", "_upper").alias("steps"))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings in a proof, in order."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that follows from a row's digest and its proof; equal to the true root only if the row is unchanged."""
    return F.aggregate(steps, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))
