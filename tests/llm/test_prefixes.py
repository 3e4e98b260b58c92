"""The prefix trie of conversations against plain Python; all chat turns are made up."""

import random
from hashlib import sha256

from pricelens.llm.prefixes import prefix_trie, turn_lists


def _expected(conversations):
    members, ends, size = {}, {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], set()).add(c)
            size[turns[:d]] = len(turns[d - 1][1].encode()) if d else 0
        ends.setdefault(turns, set()).add(c)
    out = []
    for run, m in members.items():
        below = [r for r in members if r[: len(run)] == run]
        parents = {r[:-1] for r in members if r}
        out.append((
            min(m), len(run), min(members[run[:-1]]) if run else None, len(m), sum(r[:-1] == run for r in members if r), sum(r not in parents for r in below),
            sum((len(members[r]) - 1) * size[r] for r in below), sha256(",".join(map(str, sorted(ends.get(run, ())))).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_trie_matches_plain_python(spark):
    rng = random.Random(6)
    said = [("user", "hi"), ("user", "é"), ("assistant", "hi"), ("", "x"), ("u", "ser"), ("us", "er"), ("user", "")]
    conversations = {2**40 + i: tuple(rng.choice(said[: 2 + i % 6]) for _ in range(rng.randrange(1, 7))) for i in range(200)}
    conversations |= {i: (said[0], said[2], said[1]) for i in range(100)}  # one conversation held again and again
    conversations |= {500: tuple(rng.choice(said) for _ in range(90)), 501: (said[0],)}
    rows = [(c, t, role or None, text or None, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if t == 0 else t, *more) for c, t, *more in rows] + [(None, 1, "user", "no conversation", "clash")]
    rng.shuffle(rows)
    lists = turn_lists(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")).checkpoint()
    expected = _expected(conversations)
    for chunk in (1 << 20, 700, 1):  # one tree for each task, several, one for each conversation
        assert _rows(prefix_trie(lists, chunk)) == expected


def test_trie_of_conversations_without_turns(spark):
    lists = spark.createDataFrame([(7, []), (3, [])], "conv_id long, turns array<struct<turn:long, id:string, size:long>>")
    assert _rows(prefix_trie(lists)) == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,7").hexdigest())]
    assert prefix_trie(lists.limit(0)).count() == 0
