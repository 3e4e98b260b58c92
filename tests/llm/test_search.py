"""Ranked search against plain Python, on made-up texts with repeated bags, ties and odd rows."""

import random
import re
from collections import Counter
from math import floor, log

from pricelens.llm import search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(rows, items, best):
    bags = [(i, _terms(t)) for i, t in rows]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    df = Counter(t for _, b in bags for t in set(b))
    out = set()
    for item, text in items:
        found = []
        for i, b in bags:
            tf, m = Counter(b), 75 + 25 * len(b) * n_docs // max(1, n_terms)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) for t in _terms(text) if tf[t])
            found += [(-score, i is None, i or 0, i)] if score > 0 else []
        out |= {(item, k + 1, i, -s) for k, (s, _, _, i) in enumerate(sorted(found, key=lambda x: x[:3])[:best])}
    return out


def test_best_documents_match_plain_python(spark, monkeypatch):
    rng = random.Random(5)
    words = ["Ab", "cd", "éf", "ÉF", "x1", "the", "The", "q" * 3000, "zz"]
    some = lambda n: " ".join(rng.choice(words) + rng.choice(["", ",", "-", " "]) for _ in range(n))
    rows = [(2**62 + i, some(rng.randrange(1, 12))) for i in range(300)] + [(i, "the cd, x1") for i in range(100, 40, -1)]
    rows += [(None, "the cd x1"), (1, None), (2, ""), (3, "?!"), (4, some(50000)), (5, "rare the"), (5, "rare the"), (2**63 - 1, "the-CD.x1")]
    items = [(10, "The cd"), (11, some(30)), (12, None), (13, "nowhere"), (14, "rare rare zz"), (15, "cd cd cd x1")]
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, score int, bag int").repartition(7)
    benchmark = spark.createDataFrame(items + items[:1], "item_id long, text string")
    for per_block in (search.ITEMS, 2):
        monkeypatch.setattr(search, "ITEMS", per_block)
        got = search.search_documents(documents, benchmark, best=20).collect()
        assert {tuple(r) for r in got} == _expected(rows, items, 20)
        assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_search_without_documents_or_items(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search_documents(documents.limit(0), items).count() == 0
    assert search.search_documents(documents, items.limit(0)).count() == 0
    assert search.search_documents(documents, items).count() == 1
