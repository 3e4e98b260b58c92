"""Text quality from how well text compresses against good and bad examples.

Two zstandard dictionaries are built, one from pieces of good texts and one
from pieces of bad texts.  A text is compressed piece by piece with each; the
difference of the two sizes, divided by their sum, says which examples it
resembles.  That figure and the plain compression ratio (endlessly repeated
words shrink to almost nothing under either dictionary) become a probability
by logistic regression on labelled texts.

Pieces keep the dictionary relevant throughout a long text, and every piece of
a text counts.  Null and empty texts are scored as one empty piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.examples import sample_per_class
from pricelens.llm.textbytes import Texts, small_batches, text_udf

PIECE = 1024  # bytes
DICTIONARY = 32 * 1024  # bytes
LEVEL = 3
#: texts to learn from, at most, of either class; pieces of them for a dictionary
EXAMPLES, PIECES = 2000, 8000


@dataclass
class QualityModel:
    bad: bytes
    good: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the pieces themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY]


def _figures(texts: Texts, bad: bytes, good: bytes) -> np.ndarray:
    """Per text: the normalised difference of its two compressed sizes, and compressed size by size."""
    with_dictionary = []
    for content in (bad, good):
        options = {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}
        if content:
            options["dict_data"].precompute_compress(level=LEVEL)
        with_dictionary.append(zstandard.ZstdCompressor(level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False, **options).compress)
    as_bad, as_good = with_dictionary
    out = np.empty((len(texts), 2))
    data = memoryview(np.ascontiguousarray(texts.data))
    for i in range(len(texts)):
        b = g = 0
        start, end = int(texts.bounds[i]), int(texts.bounds[i + 1])
        for at in range(start, max(end, start + 1), PIECE):
            piece = data[at : min(at + PIECE, end)]
            b += len(as_bad(piece))
            g += len(as_good(piece))
        out[i] = (b - g) / (b + g), g / max(end - start, 1)
    return out


def _terms(figures: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    z = np.clip((figures - centre) / scale, -6, 6)
    return np.column_stack([np.ones(len(z)), z, z**2, z[:, 0] * z[:, 1], z**3])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton's method; the ridge keeps the weights finite when the classes separate."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def fit_quality(documents: DataFrame, labels: DataFrame, share_good: float | None = None) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 1 for good, 0 for bad): at most ``EXAMPLES`` texts of each class.

    ``share_good`` is the share of good texts to expect (by default as in
    ``labels``), so that scores are probabilities.  Without labels of both
    classes every score is that share.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("class"))
    if share_good is None:
        share_good = labels.agg(F.avg("class")).first()[0]
    share_good = min(max(0.5 if share_good is None else share_good, 1e-3), 1 - 1e-3)
    sample = sample_per_class(documents, labels, EXAMPLES).persist()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, kind in zip(batch["text"].to_pylist(), batch["class"].to_pylist()):
                data = text.encode()
                cut = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(cut), pa.int32()), pa.array(cut, pa.binary())], ["class", "piece"])

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = _figures(Texts.of(batch["text"]), *dictionaries)
            yield pa.RecordBatch.from_arrays([batch["class"], pa.array(found[:, 0]), pa.array(found[:, 1])], ["class", "difference", "ratio"])

    aside = F.pmod(F.xxhash64("text"), F.lit(4)) == 0  # texts that the dictionaries have not seen tell what a score is worth
    try:
        order = Window.partitionBy("class").orderBy(F.xxhash64("piece"), "piece")
        chosen = sample.where(~aside).mapInArrow(pieces, "class int, piece binary").withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIECES)
        by_class: dict[int, list[bytes]] = {0: [], 1: []}
        for r in chosen.orderBy("class", "place").select("class", "piece").collect():
            by_class[r["class"]].append(bytes(r["piece"]))
        if not by_class[0] or not by_class[1]:
            return QualityModel(b"", b"", np.zeros(2), np.ones(2), np.append(np.log(share_good / (1 - share_good)), np.zeros(7)))
        dictionaries = [_dictionary(by_class[0]), _dictionary(by_class[1])]
        measured = sample.mapInArrow(figures, "class int, difference double, ratio double")
        if sample.where(aside).select("class").distinct().count() == 2:
            measured = sample.where(aside).mapInArrow(figures, "class int, difference double, ratio double")
        found = np.array(measured.orderBy("class", "difference", "ratio").collect(), float)
    finally:
        sample.unpersist()
    y, x = found[:, 0], found[:, 1:]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = _logistic(_terms(x, centre, scale), y)
    sampled = min(max(y.mean(), 1e-3), 1 - 1e-3)
    weights[0] += np.log(share_good / (1 - share_good)) - np.log(sampled / (1 - sampled))
    return QualityModel(*dictionaries, centre, scale, weights)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """A column with the probability that each whole text is of good quality."""

    @text_udf("double")
    def score(column: pa.Array) -> pa.Array:
        terms = _terms(_figures(Texts.of(column), model.bad, model.good), model.centre, model.scale)
        return pa.array(1 / (1 + np.exp(-np.clip(terms @ model.weights, -50, 50))))

    return score(text)
