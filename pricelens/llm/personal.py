"""Finding personal data: exact patterns, disguised spellings, and boosted trees for numbers without a sign.

Fixed patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers.  Further ones find addresses in disguise, such as
``name (at) example (dot) com`` or ``10[.]0[.]0[.]1``, and IPv6 addresses.

A far looser pattern proposes every longer run of digits, however it is spaced.
Boosted decision trees judge those that touch no exact find by format (digits,
groups, brackets, separators, check digit) and by the words just before them.
They learn from the corpus itself: wanted are its exact finds rewritten without
what gives them away (phone numbers without plus and country code, cards with
dots), unwanted are numbers known to be something else (dates, parts of words,
numbers named as an order or article).  The numbers to be judged are not among
the examples, so finding them does not depend on how many there are.  A span is
added if exact finds have its format and the precision there reaches
``PRECISION``.  An unbroken run of digits counts as a phone number only after a
word that announces one.

Examples are boiled down to counts per combination of features before the
trees are grown, so what is fitted is a short list however large the corpus is.
The trees become one SQL expression.  Null texts are empty and hold no spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_AT, _DOT = (rf"\x20?[\[({{]\x20?(?:{sign})\x20?[\])}}]\x20?" for sign in ("at|@", r"dot|\."))
_HEX = "[0-9a-fA-F]{1,4}"
_SPOKEN_END = r"(?:com|org|net|edu|gov|info)\b"
# Possessive loops and look-behinds find the same leftmost matches as the plain
# patterns, without trying every place inside a long word or number again.  Any
# other loop over a group would take a level of the stack for each round.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"\(?[0-9](?:[\x20().-]{0,2}[0-9])++\p{L}?",  # a letter at the end tells that it is part of a word
    "hidden_email": rf"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?:{_AT}[a-z0-9-]++(?:(?:\.|{_DOT})[a-z0-9-]++)++|\x20at\x20[a-z0-9-]++(?:\x20dot\x20(?!{_SPOKEN_END})[a-z0-9-]++)*+\x20dot\x20{_SPOKEN_END})",
    "hidden_ip": rf"(?i)(?<![0-9]){_OCTET}(?:(?:\.|{_DOT}|\x20dot\x20){_OCTET}){{3}}(?![0-9])",
    "long_ip": rf"(?<![0-9A-Za-z:])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[a-fA-F]*[0-9])(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![0-9A-Za-z:])",
}
#: kinds that further patterns find
DISGUISED = {"hidden_email": "email", "hidden_ip": "ip", "long_ip": "ip"}
#: texts that match none of this cannot hold the kind
NEEDED = {"email": "@", "phone": r"\+", "hidden_email": r"(?i)(?:at|@)\x20?[\])}]|\x20dot\x20", "hidden_ip": r"(?i)(?:dot|\.)\x20?[\])}]|\x20dot\x20", "long_ip": "[0-9a-fA-F]:[0-9a-fA-F:]"}
CUES = {"phone": "(?i)(?:tel|phone|call|fax|mobile|mobil|whatsapp)", "card": "(?i)(?:card|visa|credit|karte|carte|tarjeta)"}
#: numbers that are no personal data, by themselves or by what stands before them
_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:19|20)[0-9]{2}"
HARMLESS = rf"\p{{L}}$|^{_YEAR}[\x20.-]?{_MONTH}[\x20.-]?{_DAY}(?![0-9])|^{_DAY}[\x20.-]{_MONTH}[\x20.-]{_YEAR}(?![0-9])|^[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}$"
OTHER_NAME = r"[\p{L}_=#/$€£]$|(?i)(?<!\p{L})(?:order|part|item|article|invoice|serial|version|token|key|isbn|issn|ean|sku|ref|id)[\s:.#=\x22']*$"
FEATURES = ("digits", "groups", "brackets", "dots", "hyphens", "checked", "phone_cue", "card_cue")
#: the features that make up how a number is written
FORMAT = ("groups", "brackets", "dots", "hyphens")
PRECISION = 0.95
TREES, RATE = 12, 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its right check digit."""
    value = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0)).otherwise(value(i))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda t, i: t + doubled(i)) % 10 == 0


def _valid(kind: Column, text: Column) -> Column:
    """The checks that a pattern cannot make; a number needs seven digits to be a candidate."""
    n = F.length(_digits(text))
    return (
        F.when(kind.isin("email", *DISGUISED), True)
        .when(kind == "ip", text.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(kind == "card", F.when(n.between(14, 19), luhn(_digits(text))).otherwise(False))
        .when(kind == "phone", n.between(10, 15))
        .otherwise(n.between(7, 19))
    )


def _matches(documents: DataFrame) -> DataFrame:
    """(row, doc_id, kind, start, match, before): all matches; one more row of no kind for each document."""
    text, none = F.coalesce("text", F.lit("")), F.array().cast("array<string>")

    def found(kind: str, pattern: str) -> Column:
        possible = text.rlike(NEEDED[kind]) if kind in NEEDED else F.lit(True)
        between = F.when(possible, F.split(text, pattern, -1)).otherwise(none)
        matches = F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)
        pairs = F.filter(F.arrays_zip(between.alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull())
        return F.transform(pairs, lambda p, k: F.struct(
            F.lit(kind).alias("kind"), k.alias("k"), F.length(p["gap"]).alias("gap"), F.right(p["gap"], F.lit(20)).alias("before"), p["match"].alias("match")
        ))

    own = F.array(F.struct(F.lit("").alias("kind"), F.lit(0).alias("k"), F.lit(0).alias("gap"), F.lit("").alias("before"), F.lit("").alias("match")))
    numbered = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))  # before rows multiply
    rows = numbered.select("doc_id", "row", F.inline(F.concat(own, *[found(*p) for p in PATTERNS.items()])))
    so_far = Window.partitionBy("row", "kind").orderBy("k")
    start = F.sum(F.col("gap") + F.length("match")).over(so_far) - F.length("match")
    return rows.withColumn("start", start.cast("int")).drop("k", "gap")


def _features(match: Column, before: Column) -> dict[str, Column]:
    return {
        "digits": F.length(_digits(match)),
        "groups": F.least(F.regexp_count(match, F.lit("[0-9]+")), F.lit(6)),
        "brackets": match.rlike(r"\([0-9]+\)").cast("int"),
        "dots": match.contains(".").cast("int"),
        "hyphens": match.contains("-").cast("int"),
        "checked": luhn(_digits(match)).cast("int"),
        "phone_cue": before.rlike(CUES["phone"]).cast("int"),
        "card_cue": before.rlike(CUES["card"]).cast("int"),
    }


def _spellings(kind: Column, match: Column) -> Column:
    """A number as it is; an exact phone or card as it looks without the signs that the exact patterns need."""
    national = F.regexp_replace(match, r"^\+[0-9]{1,3}(?:[\x20.-]+|(?=\())", "")
    trunk = F.regexp_replace(national, r"^(\(?)([1-9])", "$10$2")  # a zero before the area code
    dotted = F.regexp_replace(match, r"[\x20-]", ".")
    in_fours = F.regexp_replace(_digits(match), r"([0-9]{4})(?=[0-9])", "$1.")
    return (
        F.when(kind == "number", F.array(match))
        .when(kind == "phone", F.array(F.substring(match, 2, 1000), national, trunk))
        .when(kind == "card", F.array(dotted, in_fours))
        .otherwise(F.array().cast("array<string>"))
    )


def _harmless(match: Column, before: Column) -> Column:
    """Whether a number is known to be something else, or is a bare run of digits that nothing announces."""
    return match.rlike(HARMLESS) | (~before.rlike(CUES["phone"]) & (before.rlike(OTHER_NAME) | match.rlike("^[0-9]+$")))


def _stump(rows: list[dict], residual: list[float], weight: list[float], inside: list[bool]) -> tuple[float, str, int] | None:
    """The split of the rows ``inside`` that lowers the squared error most."""
    best = None
    for name in FEATURES:
        for cut in sorted({r[name] for r, i in zip(rows, inside) if i})[1:]:
            sums = [[0.0, 0.0], [0.0, 0.0]]
            for r, g, w, i in zip(rows, residual, weight, inside):
                if i:
                    side = sums[r[name] >= cut]
                    side[0] += g * w
                    side[1] += w
            gain = sum(g * g / (w + 1) for g, w in sums)
            if best is None or gain > best[0] + 1e-12:
                best = (gain, name, cut)
    return best


def boost(rows: list[dict], positive: str) -> list[list[tuple[list[tuple[str, int, bool]], float]]]:
    """Trees of two levels for the share ``positive`` / ``n`` of each combination of features.

    A tree is a list of leaves: the conditions (feature, cut, at least) and the value added to the log-odds.
    """
    score, weight, trees = [0.0] * len(rows), [float(r["n"]) for r in rows], []
    for _ in range(TREES if rows else 0):
        p = [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in score]
        residual = [r[positive] / r["n"] - q for r, q in zip(rows, p)]
        leaves = [([], [True] * len(rows))]
        for _ in range(2):
            split = []
            for path, inside in leaves:
                found = _stump(rows, residual, weight, inside)
                if not found:
                    split.append((path, inside))
                    continue
                _, name, cut = found
                for side in (True, False):
                    split.append(([*path, (name, cut, side)], [i and (r[name] >= cut) == side for r, i in zip(rows, inside)]))
            leaves = split
        tree = []
        for path, inside in leaves:
            slope = sum(g * w for g, w, i in zip(residual, weight, inside) if i)
            bend = sum(q * (1 - q) * w for q, w, i in zip(p, weight, inside) if i)
            tree.append((path, RATE * slope / (bend + 1)))
            score = [s + tree[-1][1] if i else s for s, i in zip(score, inside)]
        trees.append(tree)
    return trees


def tree_score(trees: list, feature: dict, when=None) -> float | Column:
    """The summed leaves for one combination of features: numbers, or columns as one SQL expression."""
    total = 0.0 if when is None else F.lit(0.0)
    for tree in trees:
        if when is None:
            total += next(v for path, v in tree if all((feature[f] >= cut) == side for f, cut, side in path))
            continue
        choice = F.lit(0.0)
        for path, value in tree:
            test = F.lit(True)
            for f, cut, side in path:
                test = test & ((feature[f] >= cut) if side else (feature[f] < cut))
            choice = F.when(test, F.lit(value)).otherwise(choice)
        total = total + choice
    return total


def examples_for(kind: str, counts: list[dict]) -> list[dict]:
    """Combinations of features with ``n`` examples, of which as many as ``kind`` says are wanted.

    ``counts`` has a combination's features, a label (phone, card, harmless or open) and n.
    A long number with a wrong check digit is no card; for nine of those, one harmless number passes by chance.
    """
    rows: dict[tuple, dict] = {}

    def add(r: dict, wanted: bool, n: float) -> None:
        row = rows.setdefault(tuple(r[f] for f in FEATURES), {f: r[f] for f in FEATURES} | {"n": 0, kind: 0})
        row["n"] += n
        row[kind] += n * wanted

    for r in counts:
        if r["label"] != "open":
            add(r, r["label"] == kind, r["n"])
        if kind == "card" and r["label"] in ("open", "harmless") and r["digits"] >= 14 and not r["checked"]:
            add(r, False, r["n"])
            add(r | {"checked": 1}, False, r["n"] / 9)
    return [rows[key] for key in sorted(rows)]


def threshold(rows: list[dict], trees: list, positive: str, share: float = 1.0) -> float:
    """The score down to which every group of equally scored examples has a precision of ``PRECISION`` or more.

    Each wanted example counts as ``share`` of one, so that many exact finds do not outweigh the harmless numbers.
    """
    groups: dict[float, list[float]] = {}
    for r in rows:
        counts = groups.setdefault(round(tree_score(trees, r), 9), [0, 0])
        counts[0] += share * r[positive]
        counts[1] += share * r[positive] + r["n"] - r[positive]
    best = math.inf
    for score in sorted(groups, reverse=True):
        hits, n = groups[score]
        if hits < PRECISION * n:
            break
        best = score
    return best


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``base`` and ``spans``, arrays of (start, kind, end).

    ``base`` has the exact finds, ``spans`` also disguised
    addresses and what the trees add.  Positions
    count code points and the end is exclusive; ``kind`` is an index into
    ``KINDS``.  Both are in order of start, then kind.
    """
    matches = _matches(documents)
    matches = matches.where((F.col("kind") == "") | _valid(F.col("kind"), F.col("match")))
    end = (F.col("start") + F.length("match")).alias("end")
    number = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1
    kind, before = F.col("kind"), F.col("before")
    features = F.transform(_spellings(kind, F.col("match")), lambda m: F.struct(*[c.cast("int").alias(f) for f, c in _features(m, before).items()]))
    disguised = F.coalesce(*[F.when(kind == name, F.lit(KINDS.index(k))) for name, k in DISGUISED.items()])
    held = matches.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.sort_array(F.collect_list(F.when(kind.isin(*KINDS), F.struct("start", number(kind).alias("kind"), end)))).alias("base"),
        F.collect_list(F.when(disguised.isNotNull(), F.struct("start", disguised.alias("kind"), end))).alias("disguised"),
        F.collect_list(F.when(kind == "number", F.struct("start", end, features[0].alias("f"), _harmless(F.col("match"), before).alias("harmless")))).alias("numbers"),
        F.collect_list(F.when(kind.isin("phone", "card"), F.struct(kind.alias("label"), features.alias("fs")))).alias("known"),
    ).checkpoint()
    meets = lambda c, s: (s["start"] < c["end"]) & (c["start"] < s["end"])
    apart = lambda spans, others: F.filter(spans, lambda c: ~F.exists(others, lambda s: meets(c, s)))
    held = held.withColumn("disguised", apart("disguised", "base"))
    held = held.withColumn("numbers", apart("numbers", F.concat("base", "disguised")))
    seen = F.transform("numbers", lambda c: F.struct(F.when(c["harmless"], "harmless").otherwise("open").alias("label"), c["f"].alias("f")))
    known = F.flatten(F.transform("known", lambda c: F.transform(c["fs"], lambda f: F.struct(c["label"].alias("label"), f.alias("f")))))
    judged = held.select(F.explode(F.concat(seen, known)).alias("c")).where("c.f.digits >= 7")
    counts = [r["f"].asDict() | {"label": r["label"], "n": r["count"]} for r in judged.groupBy("c.label", "c.f").count().collect()]  # 4 * 13 * 6 * 2**6 at most
    n_open = sum(r["n"] for r in counts if r["label"] == "open")
    more = F.col("disguised")
    for name in ("phone", "card") if n_open else ():
        rows = examples_for(name, counts)
        trees = boost(rows, name)
        least = threshold(rows, trees, name, min(1.0, n_open / max(1, sum(r[name] for r in rows))))
        formats = sorted({tuple(r[f] for f in FORMAT) for r in rows if r[name]})
        if math.isfinite(least):
            possible = (lambda f: f["digits"] <= 15) if name == "phone" else (lambda f: f["digits"].between(14, 19) & (f["checked"] == 1))
            written = lambda f: F.concat_ws(",", *[f[x].cast("string") for x in FORMAT]).isin([",".join(map(str, x)) for x in formats])
            sure = lambda c: ~c["harmless"] & possible(c["f"]) & written(c["f"]) & (tree_score(trees, {f: c["f"][f] for f in FEATURES}, when=True) >= least - 1e-6)
            span = lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index(name)).alias("kind"), c["end"].alias("end"))
            more = F.concat(more, F.transform(F.filter("numbers", sure), span))
    return held.select("doc_id", "base", F.sort_array(F.concat("base", more)).alias("spans"))


def spans_text(spans: str) -> Column:
    """Spans as text, ``kind:start:end``, joined by commas."""
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")
