"""Finding benchmark passages in documents by winnowed fingerprints.

A passage counts when ``WINDOW`` consecutive words of a benchmark item occur in
a document; an item with fewer words must occur whole.  Of every window only
the least hash of its ``GRAM``-word runs is a fingerprint, and neighbouring
windows mostly share it, so a document has about a quarter as many fingerprints
as words.  Equal windows have equal fingerprints, hence no shared window is
missed.  Where a fingerprint is met in the benchmark, the hit is extended to the
exact windows around it, which the fingerprint carries along as hashes.

The texts are read once and never shuffled; all steps are SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.common import broadcast_if_bounded

WINDOW, GRAM = 13, 7
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: a document is contaminated when at least this share of its words is hit
SHARE = 20
FOUND = "array<struct<fingerprint: bigint, start: int, windows: array<bigint>>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often and deep inside lambdas it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _run(hashes: Column, at: Column, length: int) -> Column:
    """A hash of ``length`` consecutive words."""
    return F.xxhash64(F.lit(length), *[F.get(hashes, at + i) for i in range(length)])


def _places(n: Column, size: int) -> Column:
    """Where runs of ``size`` words start in a text of ``n``."""
    return F.when(n >= size, F.sequence(F.lit(0), n - size)).otherwise(F.array().cast("array<int>"))


def _words(text: str = "text") -> Column:
    """Hashes of the words of a text, A-Z lower-cased."""
    words = F.filter(F.split(F.translate(text, UPPER, UPPER.lower()), SEPARATORS), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _fingerprints(words: Column, lengths: list[int], whole: bool = False) -> Column:
    """The fingerprints of a text, each with its first window's start and the hashes of all its windows.

    Runs of ``lengths`` words are their own fingerprints; with ``whole`` only
    a run that is the whole text counts.
    """
    n, between = F.size(words), WINDOW - GRAM  # the first and the last run of a window cover all its words

    def of_grams(grams: Column) -> Column:
        least = F.transform(_places(n, WINDOW), lambda i: F.least(*[F.get(grams, i + k) for k in range(between + 1)]))
        return _let(least, lambda least: _let(changes(least), lambda starts: F.transform(starts, lambda start, k: found(grams, least, starts, start, k))))

    def changes(least: Column) -> Column:
        return F.filter(_places(n, WINDOW), lambda i: (i == 0) | (F.get(least, i) != F.get(least, i - 1)))

    def found(grams: Column, least: Column, starts: Column, start: Column, k: Column) -> Column:
        last = F.coalesce(F.get(starts, k + 1), n - WINDOW + 1) - 1
        windows = F.transform(F.sequence(start, last), lambda i: F.xxhash64(F.get(grams, i), F.get(grams, i + between)))
        return F.struct(F.get(least, start).alias("fingerprint"), start.alias("start"), windows.alias("windows"))

    def short(size: int) -> Column:
        at = F.when((n == size) | F.lit(not whole), _places(n, size)).otherwise(F.array().cast("array<int>"))
        run = lambda i: F.array(_run(words, i, size))
        return F.transform(at, lambda i: F.struct(F.get(run(i), F.lit(0)).alias("fingerprint"), i.alias("start"), run(i).alias("windows"))).cast(FOUND)

    grams = F.when(n >= WINDOW, F.transform(_places(n, GRAM), lambda i: _run(words, i, GRAM))).otherwise(F.array().cast("array<bigint>"))
    return F.concat(_let(grams, of_grams).cast(FOUND), *[short(size) for size in lengths])


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_words, n_hit, ``items`` and contaminated.

    ``n_hit`` counts the words inside any occurrence of a window of
    ``benchmark`` (item_id, text), ``items`` lists the items with such windows,
    ordered as text.  Null texts have no words and are never hit.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.size(_words()).alias("n_words"), "text").where("n_words > 0")
    lengths = sorted(r["n_words"] for r in items.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect())
    found = _let(_words(), lambda w: _fingerprints(w, lengths, whole=True))
    known = items.select("item_id", F.least("n_words", F.lit(WINDOW)).alias("length"), F.inline(found)).checkpoint()
    fingerprints = known.select("fingerprint").distinct().withColumn("met", F.lit(True))
    windows = known.select("item_id", "length", F.explode("windows").alias("window")).groupBy("window", "length").agg(F.collect_set("item_id").alias("items"))

    # one more entry for each document carries its number of words through the joins
    own = lambda w: F.array(F.struct(F.lit(None).alias("fingerprint"), (-1 - F.size(w)).alias("start"), F.array().alias("windows"))).cast(FOUND)
    found = _let(_words(), lambda w: F.concat(own(w), _fingerprints(w, lengths)))
    numbered = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))  # before rows multiply
    rows = numbered.select("doc_id", "row", F.inline(found))
    met = rows.join(broadcast_if_bounded(fingerprints), "fingerprint", "left").where("met or start < 0")
    extended = met.select("row", "doc_id", "start", F.posexplode_outer("windows").alias("k", "window"))
    hits = extended.join(broadcast_if_bounded(windows), "window", "left").where("items is not null or start < 0")
    begin = F.col("start") + F.col("k")
    span = F.when(F.col("items").isNotNull(), F.struct(begin.alias("a"), (begin + F.col("length")).alias("b")))
    found = hits.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        (-1 - F.min("start")).cast("long").alias("n_words"),
        F.sort_array(F.collect_set(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda t, s: F.struct(F.greatest(t["end"], s["b"]).alias("end"), (t["n"] + F.greatest(s["b"] - F.greatest(t["end"], s["a"]), F.lit(0))).alias("n")),
        lambda t: t["n"],
    )
    found = found.withColumn("n_hit", covered)
    hit = (F.col("n_hit") > 0) & (F.col("n_hit") * SHARE >= F.col("n_words"))
    return found.select("doc_id", "n_words", "n_hit", "items", hit.alias("contaminated"))
