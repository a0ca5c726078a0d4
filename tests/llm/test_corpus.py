"""Merkle manifest, benchmark passages and ranked search against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemart.llm import decontamination, merkle, search


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The last node above ``nodes`` and, for each of them, its siblings on the way up."""
    groups, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"b": 300, None: 2, "": 7, "é": 1, "a": 28, "Z": 81}])
def test_proofs_equal_trees_built_by_hand(spark, sizes):
    rows = [(None if i == 5 else i // 2, source, f"text {i % 9}", i) for source, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root long").repartition(5)
    leaf = merkle.row_digest([F.col("doc_id"), F.col("text")])
    found = merkle.prove(docs.withColumn("leaf", leaf), "source", "doc_id", "leaf").withColumn(
        "proof", merkle.proof_digest(F.col("steps"))).withColumn("folded", merkle.fold(F.col("leaf"), F.col("steps"))).collect()
    trees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = [(key is not None, key or 0, digest("-" if key is None else f"{len(str(key))}:{key}", f"{len(text)}:{text}"))
               for key, s, text, _ in rows if s == source]
        trees[source] = [leaf for *_, leaf in sorted(own)]
    tops = {source: climb(leaves) for source, leaves in trees.items()}
    root, upper = climb([top for top, _ in tops.values()])
    want = Counter((source, leaf, top, root, digest(*proof, *above), root) for (source, (top, proofs)), above in
                   zip(tops.items(), upper, strict=True) for leaf, proof in zip(trees[source], proofs, strict=True))
    assert Counter((r.source, r.leaf, r.subroot, r.root, r.proof, r.folded) for r in found) == want


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = merkle.prove(docs, "source", "doc_id", "leaf")
    assert found.where(merkle.fold(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0
    assert found.where(merkle.fold(F.sha2("leaf", 256), F.col("steps")) == F.col("root")).count() == 0
    assert merkle.prove(docs.limit(0), "source", "doc_id", "leaf").collect() == []


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def passages(text, items, least):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(least, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("least,block", [(4, 100_000), (4, 60), (10, 100_000)])
def test_passages_equal_a_search_for_every_window(spark, least, block):
    draw = random.Random(least * block)
    def text(most, letters):
        return " ".join(draw.choice(letters) for _ in range(draw.randrange(most)))
    items = [(i % 25, text(14, "abcé")) for i in range(30)] + [(30, None), (31, "A-b! a_b c"), (32, "a " * 30), (33, "zz"), (34, text(90, "abc"))]
    texts = [text(60, "abcdé") for _ in range(150)] + [None, "", "!", "a " * 40, "x zz.ZZ y", "A b,a\nB c", items[-1][1], text(3000, "abcdefgé")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, items string").repartition(3)
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), least, block).collect()
    got = {r.doc_id: (r.n_words, sum(s.last - s.first for s in r.spans), sorted(r["items"])) for r in found}
    assert len(found) == len(texts) and got == {i: passages(t, items, least) for i, t in enumerate(texts)}


def test_passages_are_cut_out_of_texts(spark):
    item = "one two three four five six seven eight nine ten"
    texts = {1: f"É start, {item.upper()}! {'more ' * 12}end", 2: item, 3: "nothing here", 4: None, 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: r.text for r in decontamination.remove_passages(docs, items).collect()}
    assert found == {1: f"É start, ! {'more ' * 12}end", 3: "nothing here", 4: None, 5: ""}
    assert decontamination.find_passages(docs, items.limit(0)).where("size(spans) > 0").count() == 0
    assert decontamination.find_passages(docs.limit(0), items).collect() == []


def ranking(texts, items, k=10):
    docs = [(key, Counter(words_of(t))) for key, t in texts]
    docs = [(key, terms) for key, terms in docs if terms]
    n, total = len(docs), sum(sum(terms.values()) for _, terms in docs)
    df = Counter(term for _, terms in docs for term in terms)
    out = set()
    for item, text in items:
        scores = []
        for key, terms in docs:
            m = 10 + 90 * sum(terms.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in set(words_of(text)) if t in terms)
            scores += [(-score, key is not None, key or 0, key)] * (score > 0)
        out |= {(item, rank, s[-1], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("shard,block", [(search.SHARD, search.QUERIES), (300, 40)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard, block):
    monkeypatch.setattr(search, "SHARD", shard)
    draw = random.Random(3)
    letters = [chr(97 + i) * (1 + i % 3) for i in range(26)] + ["é"]
    def text(most):
        return " ".join(draw.choices(letters, [1 / (i + 1) for i in range(27)], k=draw.randrange(most)))
    texts = [(i, text(60)) for i in range(400)] + [(None, "a É. z"), (400, None), (401, ""), (402, "zz, " * 5000)] + [(i, "copy of a b") for i in range(500, 560)]
    items = [(i, text(12)) for i in range(30)] + [(40, None), (41, "unknown"), (42, "copy A"), (43, "zz é")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, score int").repartition(4)
    found = search.search(docs, spark.createDataFrame(items, "item_id long, text string"), block=block).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == ranking(texts, items)
    assert search.search(docs, docs.select(F.col("doc_id").alias("item_id"), "text").limit(0)).collect() == []
    assert search.search(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).collect() == []
