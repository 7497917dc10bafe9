"""The trie of conversations against one built from dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from aerocast.llm import prefix_trie


def expected(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, found = defaultdict(list), {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [found[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        found[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                       sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values(), key=str)


@pytest.mark.parametrize("width, queued", [(3, 2), (10, 5), (prefix_trie.WIDTH, prefix_trie.QUEUED)])
def test_equals_dictionaries(spark, width, queued):
    # Made-up turns: a common beginning, many branches below one turn, exact copies, one long conversation, nulls.
    draw = random.Random(9)
    turn = lambda n: (draw.choice(["user", "assistant"]), "é" * draw.randint(0, n))
    conversations = {c: [("user", "hello")] * (c % 3 != 0) + [turn(3) for _ in range(draw.randint(0, 5))] for c in range(150)}
    conversations |= {200 + c: [("user", "hello"), ("assistant", f"answer {c}")] for c in range(60)}
    conversations |= {300 + c: conversations[1] for c in range(40)}
    conversations[400] = [turn(2) for _ in range(300)]
    conversations[401] = [("", ""), ("user", "x" * 1_000_000)]
    rows = [(c, 2 * t if t else None, r or None, x or None, b"n") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node binary").repartition(6)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.shared_beginnings(table, ids, width, queued).collect()
    assert sorted(map(tuple, got), key=str) == expected(conversations)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.shared_beginnings(none).collect() == []
    # Repeated rows are turns of their own; a null id is a conversation.
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a")], none.schema)
    got = {(r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_trie.shared_beginnings(rows).collect()}
    assert got == {(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 0)}


def test_queue_keeps_order_beyond_memory():
    draw = random.Random(4)
    queue, items = prefix_trie.SpillingQueue(50), [(draw.randint(0, 20), i) for i in range(5000)]
    for item in items:
        queue.push(item)
    popped = []
    for key in range(21):
        while (item := queue.pop_if((key,))) is not None:
            popped.append(item)
    assert popped == sorted(items)
