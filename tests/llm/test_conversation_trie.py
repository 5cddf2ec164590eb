"""The prefix trie and its subtree totals, however small the components that a task may sum."""

import hashlib
import random
from collections import defaultdict

import pytest

from encounter_analytics.llm.conversation_trie import prefix_trie


def expected(conversations):
    """The trie built as nested prefixes in memory."""
    members, children, totals = defaultdict(list), defaultdict(set), {}
    for conv in sorted(conversations):
        turns = conversations[conv]
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    ends = {n: ",".join(str(c) for c in m if len(conversations[c]) == len(n)) for n, m in members.items()}
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), *totals[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    }


@pytest.mark.parametrize("task_nodes", [3, 40, 10_000])
def test_trie_equals_brute_force(spark, task_nodes):
    # Made-up chats: random branches, a long thread that others leave, equal chats and chats without turns.
    draw = random.Random(2)
    thread = tuple(("user" if i % 2 else "assistant", f"é{i}") for i in range(40))
    conversations = {i: tuple((draw.choice(["", "user"]), draw.choice("ab")) for _ in range(draw.randint(0, 5))) for i in range(30)}
    conversations |= {100 + i: thread[: draw.randint(1, 40)] + ((("user", "bye"),) if i % 2 else ()) for i in range(8)}
    rows = [(c, n, role or None, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 depth", "2 node")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns, ids, task_nodes).collect()} == expected(conversations)


def test_order_of_turns_and_empty_table(spark):
    # Made-up turns: null numbers come first, equal numbers go by role and text, and null is the empty text.
    rows = [(1, 2, "b", "z"), (1, None, "x", None), (1, 2, "a", "y"), (2, 0, "x", ""), (2, 1, "a", "y"), (2, 1, "b", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in prefix_trie(turns).collect()) == [(0, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1)]
    assert prefix_trie(turns.where("false")).count() == 0
