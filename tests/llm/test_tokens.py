"""Token ids and decoded texts against the tokenizers library, on made-up texts."""

import os
import random

import pytest

from pricelens.llm.bpe import Tokenizer


def test_tokens_match_the_library(spark):
    library = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("no vocabulary file")
    known, rng = library.Tokenizer.from_file(path), random.Random(4)
    texts = [None, "", " \n\t", "Don't WE'LL 42x7 ...!", "ΑΣ ΑΣ, İß é é Å 日本語 😀👍🏽", "a<|endoftext|>b <|startoftext|> <|endof", "a b c\x1cd\x85e\x00f"]
    texts += ["ab" * 30000, "x" * 2001, "the cat sat " * 20000, "the cat sat " * 2]
    texts += ["".join(rng.choice("aeinorst THE',.\n01éß") for _ in range(400)) for _ in range(50)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tokenizer = Tokenizer(spark, path)
    encoded = rows.select("doc_id", tokenizer.encode("text").alias("tokens"))
    got = {r.doc_id: r for r in encoded.select("*", tokenizer.decode("tokens").alias("decoded")).collect()}
    for i, t in enumerate(texts):
        expected = known.encode(t or "", add_special_tokens=False).ids
        assert got[i].tokens == expected, (t or "")[:40]
        assert got[i].decoded == known.decode(expected, skip_special_tokens=False)
    assert encoded.limit(0).count() == 0
