"""The prefix trie against one built turn by turn in plain Python."""

import hashlib
import random
from collections import defaultdict

from tankline.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """{(smallest member, depth): (parent, members, children, leaves, saved, digest)} of {conv_id: [(role, text)]}."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    out = {}
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(path))
        out[own[0], len(path)] = (members[path[:-1]][0] if path else None, len(own), len(children), leaves, saved,
                                  hashlib.sha256(ends.encode()).hexdigest())
    return out


def trie_of(spark, rows, ids, **options):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    known = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in prefix_trie(turns.repartition(4), known, **options).collect()}


def test_equals_a_plain_trie(spark):
    """Shared beginnings of all lengths, copies, conversations without turns, and one much longer than a block."""
    rng, conversations = random.Random(4), {}
    for c in range(-3, 120):
        start = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.7 else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["a", "bc", "", "é中"])) for _ in range(rng.randrange(4))]
        conversations[c] = start[:rng.randrange(12)] + own
    conversations |= {200: [("user", "x")] * 23, 201: [("user", "x")] * 11, 5000: conversations[7], 9000: conversations[7], 300: []}
    rows = [(c, n, role or None, text or None, "extra") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    want = plain_trie(conversations)
    for width in (3, 8):
        assert trie_of(spark, rows, conversations, width=width) == want


def test_order_of_odd_turns(spark):
    """A NULL turn comes first, equal turns follow by role and text, and rows without an id are left out."""
    rows = [(1, None, "user", "first", ""), (1, 3, "b", "y", ""), (1, 3, "a", "z", ""), (1, 3, "a", "z", ""), (None, 1, "a", "b", "")]
    want = plain_trie({1: [("user", "first"), ("a", "z"), ("a", "z"), ("b", "y")]})
    assert trie_of(spark, rows, [1]) == want


def test_no_conversations(spark):
    assert trie_of(spark, [], []) == {}
