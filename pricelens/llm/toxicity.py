"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only some toxic texts are ever confirmed; the rest of a corpus is unlabelled,
not clean.  The classifier is therefore trained with the non-negative
positive-unlabelled risk: the loss on unlabelled text minus the share of it
that the class prior attributes to toxic text, never taken below zero.

A text is seen as the set of its words and word beginnings (4 to 8 bytes),
A-Z lower-cased and hashed, so an insult is recognised in its inflected forms.
All marks that are clearly more frequent in the toxic examples than in the
unlabelled ones are kept; their statistics are gathered by Spark tasks.  Copies
of a text count once there, so a text does not turn its own words into marks by
being repeated.

Null and empty texts hold no marks and get the score of a text without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.examples import sample_per_class
from pricelens.llm.textbytes import LETTERS_DIGITS, LOWER, BYTE_KEYS, Texts, Words, mix, run_hashes, small_batches, text_udf

BEGINNINGS = (4, 5, 6, 7, 8)
SPACE = 1 << 22  # hashed marks
CLEAR = 5.0
#: texts to learn from, at most, of the confirmed toxic and of the unlabelled
EXAMPLES = 3000


@dataclass
class ToxicityModel:
    marks: np.ndarray  # hashed marks, ascending
    weights: np.ndarray
    bias: float


def _marks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, mark) for every word and every word beginning, repeats included."""
    words = Words.of(texts, LETTERS_DIGITS, lower=True)
    owner = np.repeat(np.arange(len(texts)), words.counts())
    keys = BYTE_KEYS[LOWER[texts.data]]
    owners, hashes = [owner], [words.hashes]
    for n in BEGINNINGS:
        long = words.ends - words.starts >= n
        owners.append(owner[long])
        hashes.append(mix(run_hashes(keys, words.starts[long], words.starts[long] + n), n))
    return np.concatenate(owners), (np.concatenate(hashes) % np.uint64(SPACE)).astype(np.int64)


def _presence(texts: Texts, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, index into ``marks``), once for each mark that a text holds."""
    known = np.full(SPACE, -1, np.int32)
    known[marks] = np.arange(len(marks))
    owner, mark = _marks(texts)
    at = known[mark]
    pairs = np.unique(owner[at >= 0] * len(marks) + at[at >= 0]) if len(marks) else np.zeros(0, np.int64)
    return pairs // max(len(marks), 1), pairs % max(len(marks), 1)


def _count_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many toxic and how many unlabelled texts each mark occurs."""
    counts = np.zeros((2, SPACE), np.int32)
    for batch in small_batches(batches):
        texts, toxic = Texts.of(batch["text"]), np.asarray(batch["class"])
        owner, mark = _marks(texts)
        pairs = np.unique(owner * SPACE + mark)
        for k in (0, 1):
            counts[k] += np.bincount(pairs[toxic[pairs // SPACE] == k] % SPACE, minlength=SPACE).astype(np.int32)
    seen = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(seen), 100_000):
        part = seen[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[1][part]), pa.array(counts[0][part])], ["mark", "toxic", "other"])


def _choose_marks(sample: DataFrame) -> np.ndarray:
    """The marks over-represented in distinct toxic texts by at least ``CLEAR`` standard errors."""
    texts = sample.distinct().coalesce(sample.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        size = {r["class"]: r["count"] for r in texts.groupBy("class").count().collect()}
        return _clear_marks(texts, size[1], size[0])
    finally:
        texts.unpersist()


def _clear_marks(texts: DataFrame, n_toxic: int, n_other: int) -> np.ndarray:
    counts = texts.mapInArrow(_count_marks, "mark long, toxic int, other int").groupBy("mark").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o"))
    rate = (F.col("t") + F.col("o") + 1) / (n_toxic + n_other)
    contrast = (F.col("t") / n_toxic - F.col("o") / n_other) / F.sqrt(rate * (1 / n_toxic + 1 / n_other))
    clear = counts.where((F.col("t") >= 3) & (contrast >= CLEAR)).select("mark").toArrow()["mark"]
    return np.sort(clear.to_numpy().astype(np.int64))


def nonnegative_pu_fit(
    row: np.ndarray, mark: np.ndarray, n_marks: int, toxic: np.ndarray, prior: float, rounds: int = 400, rate: float = 0.05, ridge: float = 1e-4
) -> np.ndarray:
    """Weights (bias last) of a linear classifier that minimises the non-negative PU risk with the logistic loss.

    ``row`` and ``mark`` list which text holds which mark.  ``toxic`` tells the
    confirmed texts; the others are unlabelled and hold an expected share
    ``prior`` of toxic ones.  When the corrected risk of the clean class turns
    negative (the model fits noise), its gradient is reversed, as the method
    prescribes.
    """
    w, first, second = np.zeros(n_marks + 1), np.zeros(n_marks + 1), np.zeros(n_marks + 1)
    n_toxic, n_other = toxic.sum(), (~toxic).sum()
    summed = lambda v: np.append(np.bincount(mark, v[row], minlength=n_marks), v.sum())  # the texts' marks, weighted by v
    for step in range(1, rounds + 1):
        z = w[-1] + np.bincount(row, w[mark], minlength=len(toxic))
        u = 1 / (1 + np.exp(-np.clip(z, -50, 50)))  # d/dz log(1 + exp(z)), the loss of calling a row clean wrongly
        loss = np.logaddexp(0, z)
        clean_risk = loss[~toxic].mean() - prior * loss[toxic].mean()
        clean = np.where(toxic, -prior * u / n_toxic, u / n_other)
        gradient = summed(clean + np.where(toxic, prior * (u - 1) / n_toxic, 0)) if clean_risk >= 0 else -summed(clean)
        gradient = gradient + ridge * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w


def fit_toxicity(documents: DataFrame, toxic_ids: DataFrame, unlabelled_ids: DataFrame, prior: float) -> ToxicityModel:
    """Learn from the texts of confirmed toxic documents and of unlabelled ones (both one column, doc_id).

    At most ``EXAMPLES`` texts of each kind are used.  The unlabelled ones stand
    for the corpus as a whole, so they may include confirmed ones; ``prior`` is
    the share of toxic texts among them.  Without any toxic or any unlabelled
    text every score is the prior.
    """
    classes = toxic_ids.select("doc_id", F.lit(1).alias("class")).unionByName(unlabelled_ids.select("doc_id", F.lit(0).alias("class")))
    sample = sample_per_class(documents, classes, EXAMPLES).persist()
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    try:
        size = {r["class"]: r["count"] for r in sample.groupBy("class").count().collect()}
        nothing = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
        if len(size) < 2:
            return nothing
        marks = _choose_marks(sample)
        if not len(marks):
            return nothing

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                texts = Texts.of(batch["text"])
                owner, at = _presence(texts, marks)
                held = np.split(at, np.searchsorted(owner, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays([batch["class"], pa.array([h.tolist() for h in held], pa.list_(pa.int32()))], ["class", "marks"])

        found = sample.mapInArrow(rows, "class int, marks array<int>").orderBy(F.xxhash64("marks"), "class").toArrow().combine_chunks()
    finally:
        sample.unpersist()
    held = pc.list_value_length(found["marks"]).to_numpy()
    row, mark = np.repeat(np.arange(len(held)), held), pc.list_flatten(found["marks"]).to_numpy()
    w = nonnegative_pu_fit(row, mark, len(marks), found["class"].to_numpy() == 1, prior)
    return ToxicityModel(marks, w[:-1], float(w[-1]))


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """A column with each whole text's toxicity, 0 to 1."""

    @text_udf("double")
    def score(column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        owner, at = _presence(texts, model.marks)
        z = model.bias + np.bincount(owner, model.weights[at], minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(z, -50, 50))))

    return score(text)
