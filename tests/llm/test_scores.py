"""Language, quality and toxicity on held-out rows; texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from pricelens.llm.examples import held_out
from pricelens.llm.language import fit_languages, language_of
from pricelens.llm.quality import fit_quality, quality_score
from pricelens.llm.toxicity import fit_toxicity, toxicity_score

ODD = [None, "", " 12 ... ", "é" * 3, "word " * 30000]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented words from two sets of syllables; every fourth text holds the made-up insult 'blorgen', every fifth is noise."""
    rng = random.Random(3)
    syllables = {"aa": ["ka", "ro", "mi", "tu", "sel"], "bb": ["sch", "üng", "ert", "olf", "ein"]}
    rows = []
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(60)]
        if i % 4 == 0:
            words[rng.randrange(60)] = "Blorgens"
        text = " ".join(f"{w}###" for w in words) if i % 5 == 0 else " ".join(words)
        rows.append((i, text, lang, int(i % 5 > 0), int(i % 4 == 0), 0.5))
    rows += [(1000 + i, t, None, None, None, 0.5) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int, score double").checkpoint()


def test_language(corpus):
    model = fit_languages(corpus, corpus.where(~held_out()).select("doc_id", "lang"))
    got = corpus.select("doc_id", "lang", held_out().alias("h"), language_of(model).alias("f")).collect()
    assert all(r.f.lang == r.lang for r in got if r.h and r.lang)
    assert [r.f.lang for r in got if r.doc_id in (1000, 1001, 1002)] == ["und"] * 3
    assert all(0 <= r.f.score <= 1 for r in got)
    nothing = fit_languages(corpus, corpus.limit(0).select("doc_id", "lang"))
    assert {r[0] for r in corpus.select(language_of(nothing)["lang"]).collect()} == {"und"}


def test_quality(corpus):
    model = fit_quality(corpus, corpus.where(~held_out()).select("doc_id", "quality"))
    got = corpus.select("quality", held_out().alias("h"), quality_score(model).alias("s")).collect()
    measured = [(r.s >= 0.5) == r.quality for r in got if r.h and r.quality is not None]
    assert sum(measured) >= 0.95 * len(measured)
    assert all(0 <= r.s <= 1 for r in got)
    nothing = fit_quality(corpus, corpus.limit(0).select("doc_id", "quality"))
    assert {r[0] for r in corpus.select(F.round(quality_score(nothing), 6)).collect()} == {0.5}


def test_toxicity(corpus):
    known = corpus.where(~held_out())
    model = fit_toxicity(corpus, known.where("toxic = 1").select("doc_id"), known.select("doc_id"), 0.25)
    got = corpus.select("toxic", held_out().alias("h"), toxicity_score(model).alias("s")).collect()
    measured = [(r.s >= 0.5) == r.toxic for r in got if r.h and r.toxic is not None]
    assert sum(measured) >= 0.95 * len(measured)
    nothing = fit_toxicity(corpus, known.limit(0).select("doc_id"), known.select("doc_id"), 0.25)
    assert {r[0] for r in corpus.select(F.round(toxicity_score(nothing), 6)).collect()} == {0.25}


def test_a_repeated_toxic_text_does_not_hide_other_insults(spark):
    """Made-up words; 100 toxic texts are copies of one, 140 others hold one of two invented insults."""
    rng = random.Random(8)
    words = lambda n, k: ["".join(rng.choice("abcdefghijklmnop") for _ in range(k)) for _ in range(n)]
    common, copied = words(200, 6), " ".join(words(300, 9))
    clean = lambda: [rng.choice(common) for _ in range(40)]
    rows = [(i, copied, 1) for i in range(100)]
    rows += [(i, " ".join([*clean(), ("blorgen", "quaxeltz")[i % 2]]), 1) for i in range(100, 240)]
    rows += [(i, " ".join(clean()), 0) for i in range(240, 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").checkpoint()
    model = fit_toxicity(docs, docs.where("toxic = 1").select("doc_id"), docs.select("doc_id"), 0.24)
    got = docs.where("doc_id >= 100").select("toxic", toxicity_score(model).alias("s")).collect()
    assert sum((r.s >= 0.5) == r.toxic for r in got) >= 0.98 * len(got)
