"""Byte-pair encoding of texts with a published vocabulary, and decoding.

The vocabulary is a tokenizer file in JSON with byte-level symbols and marked
word ends.  A text is composed (NFC), put into lower case and split into words by the file's
own pattern; white space is dropped.  Each word starts as a list of symbols, one
for each of its bytes.  A priority queue holds the possible merges by rank, the
symbols are linked to their neighbours, and an entry whose symbols have changed
since it was queued is skipped, so a word of n bytes takes n log n steps.

Every Python worker remembers what it has encoded, up to a bound.  Most words of
a corpus are repeated, so nearly all of them are looked up.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.textbytes import text_udf

#: words that a worker remembers, and their greatest length; those that are in use outlast the others
REMEMBERED, LONG = 250_000, 64
MARKS = tuple(".,;:!?")  # single marks that often follow a word


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if it is printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder(dict):
    """Token ids of what stands between two spaces; a piece that is not remembered is encoded when it is looked up."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        model = vocabulary["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.inner = [ids[s] for s in byte_symbols()]
        self.final = [ids[s + end] for s in byte_symbols()]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.tokens = [ids[a + b] for a, b in model["merges"]]
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.names = "(" + "|".join(map(re.escape, self.special)) + ")"
        self.words: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.strings = {i: s for s, i in (ids | self.special).items()}
        self.word = vocabulary["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]

    def __reduce__(self):
        return _restored, (self.__dict__ | {"words": {}, "older": {}},)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        found = self.older.get(piece)
        if found is None:
            words = self.split(piece)  # a single word shares its ids with all its spellings
            found = self.word_ids(words[0]) if len(words) == 1 else tuple(chain.from_iterable(map(self.word_ids, words)))
        if len(piece) <= LONG:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = found
        return found

    def split(self, piece: str) -> list[str]:
        """The words of a text without spaces, and the names of special tokens in it."""
        # each letter on its own: a final sigma is no special case
        plain = normalize("NFC", piece).replace("Σ", "σ").lower()
        if plain.isalpha():
            return [plain]
        if plain[-1:] in MARKS and plain[:-1].isalpha():
            return [plain[:-1], plain[-1]]
        words = []
        for part in re.split(self.names, piece):
            words += [part] if part in self.special else regex.findall(self.word, normalize("NFC", part).replace("Σ", "σ").lower())
        return words

    def word_ids(self, word: str) -> tuple[int, ...]:
        """The token ids of a word."""
        if word in self.special:
            return (self.special[word],)
        found = self.words.get(word)
        if found is None:
            found = self.merged(word.encode())
            if len(word) <= LONG:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = found
        return found

    def merged(self, word: bytes) -> tuple[int, ...]:
        """The symbols of one word after all merges, the one of least rank first and of equal ones the leftmost."""
        ranks, tokens = self.ranks, self.tokens
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.final[word[-1]]
        last = len(symbols) - 1
        if not last:
            return (symbols[0],)
        before, after = list(range(-1, last)), list(range(1, last + 2))
        after[last] = -1
        queue = [(rank, at) for at in range(last) if (rank := ranks.get((symbols[at], symbols[at + 1]))) is not None]
        heapify(queue)
        while queue:
            rank, at = heappop(queue)
            right = after[at]
            if right < 0:
                continue
            now = ranks.get((symbols[at], symbols[right]))
            if now != rank and (now is None or tokens[now] != tokens[rank]):
                continue  # one of the two has been merged with another neighbour
            symbols[at] = token = tokens[rank]
            symbols[right] = -1
            after[at] = following = after[right]
            after[right] = -1
            if following >= 0:
                before[following] = at
                if (rank := ranks.get((token, symbols[following]))) is not None:
                    heappush(queue, (rank, at))
            left = before[at]
            if left >= 0 and (rank := ranks.get((symbols[left], token))) is not None:
                heappush(queue, (rank, left))
        return tuple([s for s in symbols if s >= 0])

    def encode(self, text: str) -> Iterator[int]:
        """The token ids of a whole text; the names of special tokens in it become those tokens."""
        return chain.from_iterable(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: list[int]) -> str:
        """The strings of the tokens, word-end marks included, joined by a space."""
        return " ".join(map(self.strings.__getitem__, ids))


def _restored(state: dict) -> Encoder:
    encoder = Encoder.__new__(Encoder)
    encoder.__dict__.update(state)
    return encoder


class Tokenizer:
    """``encode`` and ``decode`` as column functions, from the vocabulary file at ``path``.

    The driver reads the file and sends it to the workers (some megabytes,
    whatever the corpus).
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.encoder = spark.sparkContext.broadcast(Encoder(json.load(file)))

    def encode(self, text: Column | str) -> Column:
        """The token ids of a text, an array of int; null and empty texts have none."""
        encoder = self.encoder

        @text_udf("array<int>")
        def ids(column: pa.Array) -> pa.Array:
            found, ends = array("i"), [0]
            for t in column.to_pylist():
                found.extend(encoder.value.encode(t or ""))
                ends.append(len(found))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(found, np.int32)))

        return ids(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that token ids stand for."""
        encoder = self.encoder

        @F.arrow_udf("string")
        def text(column: pa.Array) -> pa.Array:
            ends = np.cumsum(np.asarray(pa.compute.list_value_length(column).fill_null(0), np.int64)).tolist()
            ids = np.asarray(column.flatten())  # one text at a time becomes a list, which takes ten times the memory
            return pa.array([encoder.value.decode(ids[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())

        # chained straight to the encoder, Spark would encode every text once more for this column
        return text(F.coalesce(ids, F.array().cast("array<int>")))
