"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts (up to ``ORDER`` bytes back) with the
counts seen in its training texts.  A byte costs the bits that the longest
known context gives it; a byte new in a context first pays that context's
escape probability and is then predicted by the next shorter one.  The counts
are frozen after training, so the cost of every (context, byte) can be tabled
once and a text of any length is scored by table look-ups.  The language that
encodes a text in the fewest bits wins.

Bytes are lower-cased and rare ones share one symbol, which bounds the tables
at ``SYMBOLS ** (ORDER + 1)`` entries a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.examples import sample_per_class
from pricelens.llm.textbytes import LOWER, Texts, small_batches, text_udf

ORDER = 2
SYMBOLS = 64
#: texts to learn from, at most, for each language
EXAMPLES = 600
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    symbol: np.ndarray  # of each byte
    bits: np.ndarray  # (context and byte as one number, language)


def _contexts(texts: Texts, symbol: np.ndarray) -> np.ndarray:
    """For each byte, it and the ``ORDER`` symbols before it as one number; a text starts after symbol 0s."""
    s = symbol[texts.data].astype(np.int32)
    code = s.copy()
    for back in range(1, ORDER + 1):
        before = np.zeros_like(s)
        before[back:] = s[:-back]
        for shift in range(back):  # the first bytes of a text do not see the text before
            at = texts.bounds[:-1] + shift
            before[at[at < texts.bounds[1:]]] = 0
        code += before * SYMBOLS**back
    return code


def _bits(counts: np.ndarray) -> np.ndarray:
    """The cost in bits of every byte in every context, from one language's counts of the longest ones."""
    levels = [counts.reshape((SYMBOLS,) * (ORDER + 1))]
    for _ in range(ORDER):
        levels.append(levels[-1].sum(axis=0))
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for level in reversed(levels):
        total, kinds = level.sum(axis=-1, keepdims=True), (level > 0).sum(axis=-1, keepdims=True)
        known = np.maximum(total + kinds, 1)
        p = np.where(total == 0, p, np.where(level > 0, level / known, kinds / known * p))
    return -np.log2(p).reshape(-1)


def fit_languages(documents: DataFrame, languages: DataFrame) -> LanguageModel:
    """Learn from the texts of ``languages`` (doc_id, lang): at most ``EXAMPLES`` of each language."""
    sample = sample_per_class(documents, languages.select("doc_id", F.col("lang").alias("class")), EXAMPLES).persist()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in small_batches(batches):
            total += np.bincount(LOWER[Texts.of(batch["text"]).data], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            texts, languages = Texts.of(batch["text"]), batch["class"].to_pylist()
            code = _contexts(texts, symbol)
            for i, name in enumerate(languages):
                counts = seen.setdefault(name, np.zeros(SYMBOLS ** (ORDER + 1), np.int64))
                part = code[texts.bounds[i] : texts.bounds[i + 1]]
                np.add.at(counts, part, 1) if len(part) < len(counts) // 8 else np.add(counts, np.bincount(part, minlength=len(counts)), out=counts)
        for name, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(counts[at])], ["lang", "code", "n"])

    try:
        bytes_seen = sample.mapInArrow(frequencies, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).where("n > 0")
        common = [r["byte"] for r in bytes_seen.orderBy(F.desc("n"), "byte").limit(SYMBOLS - 1).collect()]
        symbol = np.zeros(256, np.int64)
        symbol[common] = np.arange(1, len(common) + 1)
        symbol = symbol[LOWER]
        counts = sample.mapInArrow(contexts, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    finally:
        sample.unpersist()
    names = sorted(set(counts["lang"].to_pylist()))
    place = {name: i for i, name in enumerate(names)}
    table = np.zeros((max(len(names), 1), SYMBOLS ** (ORDER + 1)), np.int64)
    table[[place[x] for x in counts["lang"].to_pylist()], np.asarray(counts["code"], np.int64)] = np.asarray(counts["n"])
    bits = np.stack([_bits(row) for row in table], axis=1).astype(np.float32)
    return LanguageModel(names, symbol, bits)


def _has_letter(texts: Texts) -> np.ndarray:
    """Whether each text holds any letter of any script."""
    ascii_letter = np.zeros(256, np.int64)
    ascii_letter[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
    sums = np.concatenate([[0], np.cumsum(ascii_letter[texts.data])])
    found = np.diff(sums[texts.bounds]) > 0
    for i in np.flatnonzero(~found & (np.diff(texts.bounds) > 0)):
        found[i] = any(c.isalpha() for c in texts.bytes_of(i).decode("utf-8", "replace"))
    return found


def language_of(model: LanguageModel, text: Column | str = "text") -> Column:
    """A struct column (lang, score) from each whole text.

    ``score`` is the winner's probability if the languages were equally likely
    beforehand and the code lengths were averaged over 100 bytes.  Null texts
    and texts without a letter get ``und`` and score 0, as does every text of a
    model that learnt no language.
    """

    @text_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        n, known = len(texts), _has_letter(texts)
        lang, score = np.full(n, UNKNOWN, object), np.zeros(n)
        if model.languages and known.any():
            code = _contexts(texts, model.symbol)
            total = np.empty((n, len(model.languages)))
            for k in range(len(model.languages)):
                sums = np.concatenate([[0.0], np.cumsum(model.bits[:, k][code], dtype=np.float64)])
                total[:, k] = sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]
            size = np.maximum(np.diff(texts.bounds), 1)[:, None]
            ahead = (total - total.min(axis=1, keepdims=True)) * np.minimum(1, 100 / size)
            best = total.argmin(axis=1)
            lang[known] = np.array(model.languages, object)[best[known]]
            score[known] = (1 / np.exp2(-ahead).sum(axis=1))[known]
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    return predict(text)
