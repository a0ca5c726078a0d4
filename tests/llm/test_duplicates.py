"""Near-duplicate texts and embeddings against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tidemart.llm.components import components
from tidemart.llm.embeddings import GRIDS, STEPS, cells, grid_for, link_embeddings, nearest_lattice_point
from tidemart.llm.near_duplicates import drop_duplicates, duplicate_classes


def brute_components(ids, linked):
    """The smallest id reachable from each row; ``linked(i, j)`` tells whether two rows are linked."""
    root = dict(enumerate(range(len(ids))))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if linked(i, j):
                root[find(i)] = find(j)
    groups: dict = {}
    for i in range(len(ids)):
        groups.setdefault(find(i), []).append(ids[i])
    return [min(groups[find(i)]) for i in range(len(ids))]


def five_word_sets(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def edited_texts():
    """Made-up texts: a chain of ever more edited copies, exact copies, short and blank ones."""
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(6):
        text = random.choice(words, 120).tolist()
        for _ in range(12):
            texts.append(" ".join(text))
            text = list(text)
            text[random.integers(len(text))] = str(random.choice(words))
    texts += [texts[3]] * 5 + ["", None, "  \n", "one two", "one two", "one two three", "x " * 3000]
    return texts


@pytest.mark.parametrize("block", [512, 4])
def test_classes_equal_brute_force(spark, edited_texts, block):
    ids = [7 * i for i in range(len(edited_texts))]
    sets = [five_word_sets(t) for t in edited_texts]
    expected = dict(zip(ids, brute_components(ids, lambda i, j: jaccard(sets[i], sets[j]) >= 0.8), strict=True))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, edited_texts, strict=True)],
                                 "doc_id long, text string, class_id string")
    found = duplicate_classes(docs, block=block).collect()
    assert {r.doc_id: r.class_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)


def test_copies_with_a_repeated_line_are_found(spark):
    # Made-up texts: of each pair, one copy repeats a line of its own 200 times.
    rows = []
    for i in range(40):
        text, line = [" ".join(f"{kind}{i}x{k}" for k in range(n)) for kind, n in (("t", 124), ("l", 16))]
        rows += [(2 * i, text), (2 * i + 1, f"{text} {' '.join([line] * 200)}")]
        assert jaccard(*(five_word_sets(t) for _, t in rows[-2:])) >= 0.8
    found = duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(80)}


def test_drop_duplicates_keeps_one_row_of_each_class(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 0), (1, "a b c d e f", 0), (2, "a b c d e f", 1), (3, None, 2)],
                                 "doc_id long, text string, kept int")
    assert sorted(map(tuple, drop_duplicates(docs).collect())) == [(1, "a b c d e f", 0), (3, None, 2)]
    assert drop_duplicates(docs.limit(0)).collect() == []


def test_drop_duplicates_keeps_different_texts_with_one_id_or_none(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "d e f"), (None, "d e f"), (1, "g h i"), (1, "j k l"), (2, "j k l"),
                                  (None, "g h i"), (0, " "), (3, None)], "doc_id long, text string")
    found = sorted(map(tuple, drop_duplicates(docs).collect()), key=str)
    assert found == [(0, " "), (1, "g h i"), (1, "j k l"), (None, "a b c"), (None, "d e f")]


def test_rows_without_ids_join_the_class_of_an_equal_text(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (None, "d e f")], "doc_id long, text string")
    found = {(r.doc_id, r.class_id, r.kept) for r in duplicate_classes(docs).collect()}
    assert found == {(None, 5, False), (5, 5, True), (None, None, False)}


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)] + [(101, 101), (102, 100)]
    found = {r.id: r.component for r in components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_lattice_points_are_the_nearest():
    random = np.random.default_rng(1)
    x = random.normal(0, 2, (500, 8))
    point = nearest_lattice_point(x)
    assert len(STEPS) == 240 and np.allclose((STEPS**2).sum(axis=1), 2)
    own = ((x - point) ** 2).sum(axis=1)
    around = ((x[:, None] - point[:, None] - STEPS[None]) ** 2).sum(axis=2).min(axis=1)
    assert (own <= around + 1e-9).all()


@pytest.mark.parametrize("grid", GRIDS.values())
def test_alike_vectors_share_a_cell(grid):
    random = np.random.default_rng(6)
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in random.normal(size=(2, 1000, 64)))
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.9 * a + (1 - 0.81) ** 0.5 * b / np.linalg.norm(b, axis=1)[:, None]
    found = [len(np.intersect1d(x, y)) > 0 for x, y in zip(cells(a, grid), cells(b, grid), strict=True)]
    assert np.mean(found) > 0.95


def test_vectors_that_share_a_cell_stay_few():
    """Ten times the vectors must not mean ten times the comparisons."""
    x = np.random.default_rng(8).normal(size=(100_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]

    def compared(n):
        together = np.unique(cells(x[:n], grid_for(n)), return_counts=True)[1].astype(float)
        return (together * (together - 1)).sum() / 2 / n

    assert compared(100_000) < compared(10_000) < 200


@pytest.mark.parametrize("block, grid", [(1024, None), (8, None), (8, GRIDS[500_000]), (1024, GRIDS[None])])
def test_embedding_links_equal_brute_force(spark, block, grid):
    random = np.random.default_rng(2)
    centres = random.normal(size=(20, 32))
    x = np.concatenate([c + random.normal(0, 0.12, (n, 32)) for n, c in enumerate(centres, 1)]).astype(np.float32)
    vectors = [v.tolist() for v in x] + [x[0].tolist(), x[9].tolist(), x[9].tolist()]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None, *[1.0] * 31], [float("inf")] * 32, [1.0, 2.0]]
    ids = list(range(3, 3 + len(vectors) + len(odd)))
    units = np.array(vectors, dtype=np.float64)
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame(list(zip(ids, vectors + odd, strict=True)), "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(table, block=block, grid=grid).collect()}
    smallest = brute_components(ids[:len(vectors)], lambda i, j: linked[i, j])
    expected = {i: (int(n), c, i == c) for i, n, c in zip(ids, linked.sum(axis=1), smallest, strict=False)}
    missed = sum(expected[i] != found[i] for i in expected)
    assert missed <= 0.02 * len(expected)  # the search may miss pairs that are only just alike
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert all(found[i] == (0, i, True) for i in ids[len(vectors):])
