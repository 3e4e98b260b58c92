"""Ready-to-run queries over the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.bpe import Tokenizer
from pricelens.llm.decontaminate import find_benchmark_passages
from pricelens.llm.embeddings import group_embeddings
from pricelens.llm.examples import held_out
from pricelens.llm.jaccard import group_similar_texts
from pricelens.llm.language import fit_languages, language_of
from pricelens.llm.mixing import mix_sources
from pricelens.llm.personal import KINDS, find_personal_data, spans_text
from pricelens.llm.quality import fit_quality, quality_score
from pricelens.llm.search import search_documents
from pricelens.llm.sharding import place_on_shards
from pricelens.llm.substrings import remove_repeated_passages
from pricelens.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from pricelens.session import checkpoint_dir
from pricelens.sources.tables import read_table


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the language of its whole text, learnt from four fifths of the documents."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_languages(documents, documents.where(~held_out()).select("doc_id", "lang"))
    found = language_of(model)
    return documents.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that it is of good quality; 0.3 or more is predicted good."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_quality(documents, labels.where(~held_out()).select("doc_id", "quality"))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Confirmed toxic documents against the corpus as a whole, outside the held-out fifth."""
    known = labels.where(~held_out()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = known.where("toxic = 1").select("doc_id")
    return fit_toxicity(documents, toxic, documents.where(~held_out()).select("doc_id"), prior)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic; 0.5 or more is predicted toxic."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity_model(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def weigh_in_turn(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... over the ordered sources."""
    return [float(i % 3 + 1) for i in range(len(sources))]


def mix_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the words that a mix of all sources to target weights takes from it, repeats counted."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), weigh_in_turn)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, whole, with its shard of 256.  Rows without an id are spread by their text."""
    documents = read_table(spark, tables_dir, "documents")
    return place_on_shards(documents, F.coalesce("doc_id", F.xxhash64("text")))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near-duplicate texts and the number of documents it is directly alike to."""
    return group_similar_texts(read_table(spark, tables_dir, "documents"))


def deduplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: how many others have a cosine of 0.9 or more with it, its group, and whether it is the one to keep."""
    return group_embeddings(read_table(spark, tables_dir, "embeddings"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words earlier text repeats, and a digest of the words that stay."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the words that also stand in benchmark items, and whether they are too many."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def find_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many exact finds of each kind, a digest of them, and all spans to redact."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    checkpoint_dir(spark)
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the token ids and of the text they decode to.

    ``vocabulary`` is a tokenizer file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = Tokenizer(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", tokenizer.encode("text").alias("ids"))
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"))
