"""The prefix trie of conversations against one built from all prefixes. The turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from squadflow.llm.prefix_trie import peel, prefix_trie, turn_sequences


def expected(conversations: dict[int, tuple]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
    return sorted((
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()), key=repr)


def test_trie_of_odd_conversations(spark):
    pick = random.Random(2)
    texts = ["", "hi", "hi there", "été"]
    rows = [(c, t, pick.choice(["user", "assistant"]), pick.choice(texts)) for c in range(-20, 1500) for t in range(pick.randint(1, 6))]
    rows += [(2000, t, "user", "again") for t in range(300)] + [(2001, t, "user", "again") for t in range(299)]
    rows += [(3000, 1, "user", "hi"), (3000, None, None, "first"), (None, 1, "user", "lost")]
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            conversations[conv].append((-1 if turn is None else turn, role or "", text))
    whole = {conv: tuple((role, text) for _, role, text in sorted(turns, key=lambda t: t[0])) for conv, turns in conversations.items()}
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert sorted((tuple(r) for r in prefix_trie(turn_sequences(table)).collect()), key=repr) == expected(whole)


def test_conversations_without_turns_end_at_the_root(spark):
    table = spark.createDataFrame([(4, []), (2, None)], "conv_id long, turns array<struct<digest:binary,chars:long>>")
    assert [tuple(r) for r in prefix_trie(table).collect()] == [
        (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())
    ]
    assert prefix_trie(table.limit(0)).count() == 0


def test_peeling_in_blocks_gives_the_same_nodes():
    pick = random.Random(4)
    ways = sorted({tuple(bytes([pick.randint(1, 3)]) for _ in range(pick.randint(0, 7))) for _ in range(500)})
    rows = [
        {"ids": [b"".join(way[: d + 1]) for d in range(len(way))], "chars": [7] * len(way), "sums": [
            {"depth": len(way), "n_convs": pick.randint(1, 3), "conv_id": i, "n_children": 0, "n_leaves": 0, "saved_tokens": 0}]}
        for i, way in enumerate(ways)
    ]
    at_once, left = peel(rows, whole=True)
    assert left == []
    finished = []
    while len(rows) > 10:
        blocks = [peel(rows[i : i + 5], whole=False) for i in range(0, len(rows), 5)]
        finished += [node for done, _ in blocks for node in done]
        rows = [row for _, left in blocks for row in left]
    finished += peel(rows, whole=True)[0]
    known = {node["node"]: node["conv_id"] for node in finished}
    for node in finished:
        node["parent_conv_id"] = known.get(node["parent"])
    assert sorted(finished, key=lambda n: n["node"]) == sorted(at_once, key=lambda n: n["node"])
