"""Source mixing, sharding and the whole pipeline."""

from collections import Counter

import corpus_pipeline
from pricelens.llm.mixing import flight, land, mix_sources, share_out
from pricelens.llm.queries import weigh_in_turn
from pricelens.llm.sharding import fill_table, place_on_shards
from pyspark.sql import functions as F
from tests.conftest import data_dir


def test_share_out_respects_limits():
    targets = share_out([100, 10, 0, 50], [1, 3, 2, 1])
    assert abs(sum(targets) - 160) < 1e-9
    assert targets[1] == 30 and targets[2] == 0 and abs(targets[0] - targets[3]) < 1e-9
    assert share_out([], []) == []


def test_flight_keeps_both_balances():
    import random

    size = [random.Random(i).randrange(1, 500) for i in range(300)]
    p = [0.37] * 300
    flight(p, size, random.Random(1).random)
    assert sum(0 < x < 1 for x in p) <= 2
    assert abs(sum(p) - 0.37 * 300) < 1e-6 and abs(sum(x * s for x, s in zip(p, size)) - 0.37 * sum(size)) < 1e-4
    land(p, size)
    assert set(p) <= {0.0, 1.0}


def test_mix_reaches_targets_again_and_again(spark):
    rows = [(i, ("s", "t", None)[i % 3], "w " * (1 + i % 17), 1, 2) for i in range(900)] + [(5, "t", "w w", 1, 2), (None, "s", None, 1, 2), (901, "empty", "", 1, 2)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, size int, target int")
    got = mix_sources(documents, weigh_in_turn).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mix_sources(documents.repartition(3), weigh_in_turn).collect()))
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 17
        assert all(0 <= r.copies <= 3 for r in own)
    assert mix_sources(documents.limit(0), weigh_in_turn).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"n{i}" for i in range(10)]
    table, fewer = fill_table(names, 1009), fill_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.2 * 1009
    rows = spark.range(200).withColumn("shard", F.lit("old")).withColumn("slot", F.lit(1))
    placed = place_on_shards(rows, F.col("id"), names, 1009)
    assert placed.columns == ["id", "shard", "slot"] and placed.where("shard between 0 and 9").count() == 200


def test_pipeline_stages_keep_the_columns(spark):
    tables = data_dir("sf0.001")
    documents = docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == documents.columns, name
        assert 0 < docs.count() <= 3 * documents.count()
    assert corpus_pipeline.run(spark, tables).select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
    empty = documents.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0, name


def test_mix_keeps_large_ids_exact_beside_missing_ones(spark):
    rows = [(2**62 + i, "s" if i % 3 else "t", "w " * (1 + i % 5)) for i in range(200)] + [(None, "s", "w w")] * 3 + [(7, "t", "w")] * 2
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), weigh_in_turn).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _, _ in rows)


def test_mix_in_several_rounds(spark):
    # 20,000 rows without an id: their groups leave more documents over than one group holds
    documents = spark.range(20000).selectExpr("if(id % 2 = 0, null, 5L) as doc_id", "if(id % 3 = 0, 's', 't') as source", "repeat('w ', cast(id % 7 + 1 as int)) as text")
    got = mix_sources(documents, weigh_in_turn).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.min("target").alias("target"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in got) == 20000
    assert all(abs(r.taken - r.target) <= 7 for r in got)


def test_pipeline_stages_lose_and_alter_no_row(spark):
    """Each row stays or goes by its text alone, whatever its id is; all texts are made up."""
    tables = data_dir("sf0.001")
    clean = spark.read.parquet(f"{tables}/documents.parquet")
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("text is not null").orderBy(F.desc(F.length("text"))).first()["text"]
    names = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnr"]
    texts = [" ".join(names[(i * 7 + k * k + i * k) % len(names)] + str(i) for k in range(30)) for i in range(40)]
    ids = [None, None, 5, 5] + [2**62 + i for i in range(36)]
    rows = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in zip(ids, texts)] + [(None, texts[9], "en", "s", 1), (5, item, "en", "s", 1), (None, item, "en", "s", 1)], clean.schema)
    stages = dict(corpus_pipeline.STAGES)
    known = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    one_each = stages["near copies"](spark, rows, tables).checkpoint()
    assert sorted(t for _, t in known(one_each)) == sorted([*texts, item])
    assert known(stages["benchmark passages"](spark, one_each, tables)) == known(one_each.where(F.col("text") != item))
    mixed = stages["source weights"](spark, one_each, tables).checkpoint()
    assert known(mixed) == known(one_each)  # with one source every document is taken once
    assert stages["shards"](spark, mixed, tables).count() == mixed.count()
