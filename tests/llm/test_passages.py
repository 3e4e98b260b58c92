"""Repeated passages, benchmark passages and personal data against plain Python, on made-up texts."""

import random
import re

from pricelens.llm.decontaminate import find_benchmark_passages
from pricelens.llm.personal import KINDS, find_personal_data
from pricelens.llm.substrings import remove_repeated_passages

ROWS = "doc_id long, text string, start int, kind string, row long"


def _documents():
    """Made-up texts that share passages within and between each other, and odd ones."""
    rng = random.Random(2)
    words = lambda n: [rng.choice(["Ab", "cd,", "ef", "é", "gh.", "ij-kl"]) + str(rng.randrange(50)) for _ in range(n)]
    shared, texts = words(45), []
    for _ in range(12):
        cut = rng.randrange(20)
        texts.append(" ".join(words(30)) + "\n" + "\t ".join(shared[cut : cut + 25]) + " " + " ".join(words(30)))
    texts += [None, "", " \n", "one", "same " * 60, " ".join(shared), " ".join(shared), " ".join(shared[:12])]
    return list(enumerate(texts)), shared


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "k", 2) for i, t in rows], ROWS)


def test_repeated_passages_match_plain_python(spark):
    rows, _ = _documents()
    seen, expected = set(), {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = set()
        for s in range(len(w) - 19):
            key = tuple(w[s : s + 20])
            gone.update(range(s, s + 20) if key in seen else ())
            seen.add(key)
        expected[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    for cells in (1 << 20, 8):  # with eight cells every window is suspected, and the result is the same
        got = remove_repeated_passages(_frame(spark, rows), cells=cells).collect()
        assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in got} == expected


def test_repeated_passages_without_ids_or_rows(spark):
    _, shared = _documents()
    got = remove_repeated_passages(_frame(spark, [(None, " ".join(shared)), (5, " ".join(shared))]), cells=64).collect()
    assert [r.n_removed for r in got] == [0, 0]
    assert remove_repeated_passages(_frame(spark, []), cells=64).count() == 0


def test_repeated_passages_of_rows_that_share_an_id(spark):
    words = [f"w{i}" for i in range(70)]
    shared = words[:30]
    rows = [(4, " ".join(["x", "y", *shared])), (4, " ".join(shared + words[30:])), (9, " ".join(shared)), (4, None)]
    got = remove_repeated_passages(_frame(spark, rows), cells=1 << 12).collect()
    assert sorted(r.n_words for r in got) == [0, 30, 32, 70]
    assert next(r for r in got if r.doc_id == 9).kept == ""
    assert sorted(r.n_removed for r in got if r.doc_id == 4) == [0, 0, 30]  # the passage stays in one of the two


def test_benchmark_passages_match_plain_python(spark):
    rows, shared = _documents()
    items = [(1, " ".join(shared[5:25]).upper()), (10, " ".join(shared[5:25])), (2, "one"), (3, None), (4, "?!"), (5, " ".join(shared[3:10])), (6, "same same")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = {}
    for i, t in items:
        w = split(t)
        for s in range(max(0, len(w) - 12) or bool(w)):
            windows.setdefault(tuple(w[s : s + 13]), set()).add(str(i))
    expected = {}
    for i, t in rows:
        w, hit, found = split(t), set(), set()
        for run, names in windows.items():
            for s in range(len(w) - len(run) + 1):
                if tuple(w[s : s + len(run)]) == run:
                    hit.update(range(s, s + len(run)))
                    found |= names
        expected[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(_frame(spark, rows), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == expected
    assert find_benchmark_passages(_frame(spark, rows), benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_passages(_frame(spark, []), benchmark).count() == 0


def test_personal_data_spans(spark):
    # all addresses and numbers are made up; 4111 1111 1111 1111 is a published test number
    texts = [
        "a@b.c_x@y.org x@y@z.com a@b",
        "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004",
        "+1 (974) 555-3436 and +12 34",
        "4111 1111-1111 1111 4111111111111111",
        "é 😀 me@x.co +49 30 1234567.",
        "", None, "9" * 30000, "a" * 30000 + "@", "1 2. " * 3000,
    ]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        luhn = sum(d * 2 - 9 * (d > 4) if k % 2 else d for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in text.split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    got = {r.doc_id: r for r in find_personal_data(_frame(spark, enumerate(texts))).collect()}
    for i, t in enumerate(texts):
        found = sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(plain[kind], t or "") if valid(kind, m.group()))
        assert [tuple(s) for s in got[i].base] == found, t and t[:40]
        assert set(found) <= {tuple(s) for s in got[i].spans}


def test_numbers_in_a_known_format_are_added(spark):
    # made-up phone numbers; the last one lacks the plus sign that the exact pattern needs
    rows = [(i, f"call +1 (555) 555-{1000 + i}") for i in range(60)] + [(60, "call (555) 555-2000 now"), (61, "part 1234567 in stock")] * 1
    got = {r.doc_id: r for r in find_personal_data(_frame(spark, rows + [(i, "order 20240101 77") for i in range(100, 140)])).collect()}
    assert all(len(got[i].spans) == 1 for i in range(60))
    assert [tuple(s) for s in got[60].spans] == [(5, KINDS.index("phone"), 19)]
    assert got[61].spans == [] and got[100].spans == []


def test_unsigned_numbers_and_disguised_addresses_are_added_however_many(spark):
    # made-up numbers and addresses; 4111 1111 1111 1111 is a published test number
    rows = [(i, f"+49 (30) 555-{1000 + i} or 4111 1111 1111 1111") for i in range(20)]
    rows += [(i, f"ask (030) 555-{1000 + i} today") for i in range(100, 300)] + [(i, "paid 4111.1111.1111.1111 today") for i in range(300, 400)]
    rows += [(i, f"order 2024-01-{10 + i % 20} and 1234567{i}") for i in range(400, 500)]
    rows += [(500, "to ann (at) example (dot) com"), (501, "to ann at mail dot example dot org"), (502, "on 10[.]0[.]0[.]1 now"), (503, "on 2001:db8::1 now"), (504, "look at the dot at 12:30:45, std::a")]
    got = {r.doc_id: [(KINDS[s.kind], t[s.start : s.end]) for s in r.spans] for r, t in ((r, dict(rows)[r.doc_id]) for r in find_personal_data(_frame(spark, rows)).collect())}
    assert all(got[i] == [("phone", f"(030) 555-{1000 + i}")] for i in range(100, 300))
    assert all(got[i] == [("card", "4111.1111.1111.1111")] for i in range(300, 400))
    assert all(got[i] == [] for i in range(400, 500))
    assert [got[i] for i in range(500, 505)] == [
        [("email", "ann (at) example (dot) com")], [("email", "ann at mail dot example dot org")], [("ip", "10[.]0[.]0[.]1")], [("ip", "2001:db8::1")], []
    ]


def test_long_repetitive_texts(spark):
    # 1 MB each of what the patterns for disguised data start with; the last ends in a made-up address
    texts = [" dot b" * 170_000, "a at b" + " dot b" * 170_000, "1 (2) " * 170_000, "a at b" + " dot b" * 170_000 + " dot com"]
    got = {r.doc_id: r.spans for r in find_personal_data(_frame(spark, enumerate(texts))).collect()}
    assert [len(got[i]) for i in range(4)] == [0, 0, 0, 1]
