"""Removing passages that also occur earlier in the corpus.

A window is a run of ``WINDOW`` consecutive words of one document.  A word goes
when a window covers it whose words also start earlier: in a document with a
smaller id, or earlier in the same one.

Grouping every window of a corpus would shuffle several times its size, and
most windows occur once.  A count-min sketch finds the others first.  To keep
it small, a window is counted through its anchor, the least of the ``GRAM``-word
runs inside it: equal windows have equal anchors at different places, so a
count of anchors is never below the count of windows.  Each task sketches its
own texts, the sketches are added up, and a second pass groups exactly those
windows whose anchor is counted twice or more.  Nothing repeated is lost.

The sketch has a fixed size (``CELLS`` bits twice), so it can be sent to every
task.  In a corpus that fills it, more windows than necessary are grouped and
the result stays the same; give large corpora a larger ``cells``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.textbytes import Texts, Words, mix, run_hashes, small_batches, text_udf

WINDOW, GRAM = 20, 10
CELLS = 1 << 27
PART = 1 << 20  # cells that are added up together
FLUSH = 1 << 22  # anchors that a task holds before it hands out a sketch


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, place, anchor): each text's windows in order, and for each the place and hash of its anchor.

    Of equal least runs the leftmost is the anchor.
    """
    grams, first_gram = words.windows(GRAM)
    per_text = np.maximum(words.counts() - WINDOW + 1, 0)
    first = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(first[-1]) + np.repeat(first_gram[:-1] - first[:-1], per_text)
    least, place, span, wanted = grams, np.arange(len(grams)), 1, WINDOW - GRAM + 1
    while span < wanted:  # each round joins two neighbouring stretches into one
        step = min(span, wanted - span)
        lower = least[step:] < least[:-step]
        least, place = np.where(lower, least[step:], least[:-step]), np.where(lower, place[step:], place[:-step])
        span += step
    return first, place[at], least[at]


def _cells(anchors: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each anchor; the second row of the sketch follows the first."""
    return (anchors % np.uint64(cells)).astype(np.int64), (mix(anchors, 9) % np.uint64(cells)).astype(np.int64) + cells


def repeated_anchors(documents: DataFrame, cells: int = CELLS) -> np.ndarray:
    """The merged sketch as bits: set where two or more anchors were counted."""
    part = min(PART, cells)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            anchors = np.concatenate(held)
            cell, times = np.unique(np.concatenate(_cells(anchors, cells)), return_counts=True)
            cuts = np.searchsorted(cell, np.arange(0, 2 * cells + 1, part))
            rows = [(k, cell[a:b] - k * part, times[a:b] > 1) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            numbers = lambda mark: pa.array([c[m == mark].astype(np.uint32).tobytes() for _, c, m in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _, _ in rows], pa.int32()), numbers(False), numbers(True)], ["part", "once", "more"])

        held, size = [], 0
        for batch in small_batches(batches):
            _, place, anchor = _anchors(Words.of(Texts.of(batch["text"])))
            if len(place):
                held.append(anchor[np.concatenate([[True], place[1:] != place[:-1]])])
                size += len(held[-1])
            if size > FLUSH:
                yield from counts(held)
                held, size = [], 0
        if held:
            yield from counts(held)

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(part, np.uint8)
        for batch in batches:
            for name, by in (("once", 1), ("more", 2)):
                for cells_seen in batch[name]:
                    at = np.frombuffer(cells_seen.as_py(), np.uint32)
                    count[at] = np.minimum(count[at] + by, 2)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(count > 1).tobytes()], pa.binary())], ["part", "bits"])

    sketches = documents.select("text").mapInArrow(sketch, "part int, once binary, more binary")
    merged = np.zeros(2 * cells // 8, np.uint8)
    for row in sketches.groupBy("part").applyInArrow(add, "part int, bits binary").toLocalIterator():
        merged[row["part"] * part // 8 : (row["part"] + 1) * part // 8] = np.frombuffer(row["bits"], np.uint8)
    return merged


def _suspects(words: Words, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, start) of the windows that may be repeated; starts count the words of their text."""
    first, _, anchor = _anchors(words)
    found = np.ones(len(anchor), bool)
    for cell in _cells(anchor, len(repeated) * 4):
        found &= (repeated[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    found = np.flatnonzero(found)
    text = np.searchsorted(first, found, side="right") - 1
    return text, found - first[text]


def remove_repeated_passages(documents: DataFrame, cells: int = CELLS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, ``kept`` text, n_words and n_removed.

    The words of ``kept`` are joined by one space.  Null texts have no words.
    Of rows that share an id, each text is a document of its own, ordered by its
    hash; a row that repeats both is the same document and treated alike.  Rows
    without an id are kept whole and make no other row repeated.  ``cells`` is a
    power of two.
    """
    documents = documents.select("doc_id", "text", F.shiftrightunsigned(F.xxhash64("text"), 33).alias("version"))
    sketch = documents.sparkSession.sparkContext.broadcast(repeated_anchors(documents.where("doc_id is not null"), cells))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The suspects, of equal ones in a batch only the earliest."""
        for batch in small_batches(batches):
            words = Words.of(Texts.of(batch["text"]))
            text, start = _suspects(words, sketch.value)
            window = _hashes(words, text, start)
            doc = np.asarray(batch["doc_id"])[text]
            place = (np.asarray(batch["version"])[text] << 32) | start
            order = np.lexsort((place, doc, window))
            order = order[np.concatenate([[True], window[order][1:] != window[order][:-1]])] if len(order) else order
            yield pa.RecordBatch.from_arrays(
                [pa.array(window[order].view(np.int64)), pa.array(doc[order]), pa.array(place[order])], ["window", "doc_id", "place"]
            )

    # a place is the version of a document and the start in its words, in one number
    suspects = documents.where("doc_id is not null").mapInArrow(windows, "window long, doc_id long, place long")
    earliest = suspects.groupBy("window").agg(F.min(F.struct("doc_id", "place")).alias("first")).select("first.*")
    earliest = earliest.groupBy("doc_id", F.shiftright("place", 32).alias("version")).agg(F.collect_list(F.col("place").bitwiseAND(2**32 - 1).cast("int")).alias("earliest"))

    @text_udf("kept string, n_words long, n_removed long")
    def keep(column: pa.Array, earliest: pa.Array, named: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        words = Words.of(texts)
        text, start = _suspects(words, sketch.value)
        at = words.first[text] + start
        stay = np.zeros(len(words.starts) + 1, bool)
        lists = earliest.fill_null([])
        stay[np.repeat(words.first[:-1], np.asarray(pa.compute.list_value_length(lists))) + np.asarray(lists.flatten(), np.int64)] = True
        at = at[~stay[at] & np.asarray(named)[text]]
        cover = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + WINDOW, -1)
        removed = np.cumsum(cover[:-1]) > 0
        sums = np.concatenate([[0], np.cumsum(removed)])
        n_removed = sums[words.first[1:]] - sums[words.first[:-1]]
        return pa.StructArray.from_arrays([_joined(texts, words, ~removed), pa.array(words.counts()), pa.array(n_removed)], ["kept", "n_words", "n_removed"])

    found = documents.join(earliest, ["doc_id", "version"], "left").select("doc_id", keep("text", "earliest", F.col("doc_id").isNotNull()).alias("k"))
    return found.select("doc_id", "k.*")


def _hashes(words: Words, text: np.ndarray, start: np.ndarray) -> np.ndarray:
    at = words.first[text] + start
    return run_hashes(words.hashes, at, at + WINDOW)


def _joined(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    index = np.flatnonzero(kept)
    owner = np.searchsorted(words.first, index, side="right") - 1
    last = np.concatenate([owner[1:] != owner[:-1], [True]]) if len(index) else np.zeros(0, bool)
    edge = np.zeros(len(texts.data) + 2, np.int8)
    np.add.at(edge, words.starts[index], 1)
    np.add.at(edge, words.ends[index] + ~last, -1)  # with the white space after it, but for the last word
    inside = np.cumsum(edge[: len(texts.data)], dtype=np.int8) > 0
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    data = texts.data[inside]
    data = np.where(space[data], np.uint8(0x20), data)
    bounds = np.concatenate([[0], np.cumsum(inside)])[texts.bounds]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())).cast(pa.string())
