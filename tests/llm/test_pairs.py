"""Near-duplicate texts and embeddings against brute force, on made-up rows with odd ones."""

import random

import numpy as np
import pytest

from pricelens.llm import embeddings
from pricelens.llm.embeddings import group_embeddings
from pricelens.llm.jaccard import group_similar_texts

TEXTS = "doc_id long, text string, note string, digest string, node long"


def _texts():
    """Made-up texts: copies, near copies with one word changed, one shared passage, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base = [word() for _ in range(120)]
    passage = [word() for _ in range(40)]
    rows = [" ".join(base)] * 3
    for i in range(6):
        near = list(base)
        near[10 * i + 5] = word()
        rows.append(" ".join(near))
    rows += [" ".join([*passage, *[word() for _ in range(60)]]) for _ in range(8)]
    rows += [None, "", " .,; ", "two words", "Two, words!", "two other", "x " * 40, "x " * 41]
    return [(i, t) for i, t in enumerate(rows)] + [(0, rows[0]), (None, rows[0]), (None, None)]


def _alike(a, b):
    def shingles(t):
        w = "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    a, b = shingles(a), shingles(b)
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


def test_similar_texts_match_brute_force(spark):
    rows = _texts()
    got = group_similar_texts(spark.createDataFrame([(i, t, "n", "d", 1) for i, t in rows], TEXTS), recall=0.999).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    for k, (i, t) in enumerate(rows):
        if i is not None:
            partners = [j for n, (j, u) in enumerate(rows) if n != k and _alike(t, u)]
            assert by_id[i].n_links == len(partners), (i, t)
            assert by_id[i].class_id == min([i, *(j for j in partners if j is not None)]), i


def test_no_texts(spark):
    assert group_similar_texts(spark.createDataFrame([], TEXTS)).count() == 0


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(5, 8))
    rows = [(i, (centre[i % 5] + rng.normal(size=8) * 0.3).tolist()) for i in range(60)]
    rows += [(60, rows[0][1]), (61, [2 * v for v in rows[0][1]]), (62, None), (63, [0.0] * 8), (64, [1.0] * 7 + [None]), (65, [float("nan")] * 8), (66, [1.0, 2.0]), (66, rows[1][1]), (67, [2.0, 4.0]), (68, [2.0, -1.0])]
    got = group_embeddings(spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, label int")).collect()
    good = [(i, np.array(v)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    similar = lambda u, v: len(u) == len(v) and u @ v >= 0.9 * np.linalg.norm(u) * np.linalg.norm(v)
    links = [(i, sum(similar(u, v) for _, v in good) - 1) for i, u in good] + [(i, 0) for i in (62, 63, 64, 65)]
    assert sorted((r.vec_id, r.n_links) for r in got) == sorted(links)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


@pytest.mark.parametrize("centres", [1024, 16])  # 100 cells by one level of centres, or more by two
def test_similar_embeddings_meet_among_many_cells(spark, monkeypatch, centres):
    monkeypatch.setattr(embeddings, "CELL", 40)
    monkeypatch.setattr(embeddings, "MOST_CELLS", centres)
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x = unit(rng.normal(size=(2000, 32)))
    aside = rng.normal(size=x.shape)
    aside = unit(aside - (aside * x).sum(axis=1, keepdims=True) * x)
    rows = np.concatenate([x, 0.905 * x + np.sqrt(1 - 0.905**2) * aside])
    got = group_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")).collect()
    expected = (rows @ rows.T >= 0.9).sum(axis=1) - 1
    found = sum(r.n_links for r in got)
    assert 0.998 * expected.sum() <= found <= expected.sum()


def test_comparisons_of_a_vector_do_not_grow_with_the_table(monkeypatch):
    monkeypatch.setattr(embeddings, "MOST_CELLS", 64)
    x = np.random.default_rng(2).normal(size=(64_000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    compared = []
    for n in (16_000, 64_000):  # two levels in both
        cells = embeddings.near_cells(x[:n], embeddings.divide(x[:4000], n // 100, 0.9)[:1])
        compared.append((np.bincount(cells.ravel()).astype(float) ** 2).sum() / n)
    assert compared[1] < 1.5 * compared[0]


def test_no_embeddings(spark):
    apart = group_embeddings(spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>"))
    assert sorted((r.vec_id, r.n_links, r.kept) for r in apart.collect()) == [(1, 0, True), (2, 0, True)]
    assert group_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
