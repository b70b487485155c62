"""The trie of shared beginnings against brute force on made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from postpulse.llm.prefix_trie import shared_beginnings
from postpulse.llm.ternary_tree import TernaryTree, medians_first


def _table(spark, rows):
    # further columns have names that the operator uses itself
    return spark.createDataFrame([(*r, "p", 7) for r in rows], "conv_id long, turn long, role string, text string, path string, depth int")


def _nodes(nodes):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "first_ended"]
    return sorted(map(tuple, nodes.select(columns).collect()), key=lambda r: r[:2])


def trie_by_brute_force(conversations):
    """``conversations``: the (role, text) turns of each id."""
    members, ended = defaultdict(list), {}
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ended.setdefault(turns, c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    rows = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        rows.append(
            (
                inside[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(inside),
                sum(len(other) == len(node) + 1 for other in below),
                sum(other in ended and not any(o[:-1] == other for o in below if o) for other in below),
                sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                ended.get(node),
            )
        )
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("range_turns", [15, 200, 10_000])
def test_nodes_equal_brute_force(spark, range_turns):
    chance = random.Random(range_turns)
    system = [("system", f"rule {i}") for i in range(12)]  # more common turns than decide the range
    conversations = {}
    for c in range(260):
        begin = system[: chance.choice([0, 3, 12, 12])]
        conversations[c] = begin + [(chance.choice(["user", "assistant"]), chance.choice(["a", "bb", "é🎉"])) for _ in range(chance.randint(0 if begin else 1, 5))]
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    chance.shuffle(rows)
    found = shared_beginnings(_table(spark, rows), range_turns=range_turns)
    assert _nodes(found.nodes) == trie_by_brute_force(conversations)
    ended = defaultdict(list)
    for c, turns in conversations.items():
        ended[tuple(turns)].append(c)
    assert sorted(r.conv_ids for r in found.ended.collect()) == sorted(ended.values())
    assert {r.first_ended for r in found.ended.collect()} == {ids[0] for ids in ended.values()}


def test_order_and_nulls(spark):
    rows = [(1, 2, "a", "third"), (1, None, "a", "first"), (1, 2, None, "second"), (1, 2, "a", "third"), (None, 0, "a", "x"), (2, 5, "a", "first"), (2, 6, "", "second")]
    found = shared_beginnings(_table(spark, rows), spark.createDataFrame([(1,), (9,)], "conv_id long"))
    shared = {1: [("a", "first"), ("", "second"), ("a", "third"), ("a", "third")], 2: [("a", "first"), ("", "second")], 9: []}
    assert _nodes(found.nodes) == trie_by_brute_force(shared)


def test_no_conversations(spark):
    found = shared_beginnings(_table(spark, []))
    assert found.nodes.count() == 0 and found.ended.count() == 0


def test_ternary_tree():
    assert sorted(medians_first(9)) == list(range(9)) and next(medians_first(9)) == 4
    tree = TernaryTree()
    last = {i: tree.insert([i, i % 3]) for i in medians_first(1000)}
    assert len(tree.item) == 2001 and tree.insert([7, 1]) == last[7]
    assert [tree.item[n] for n in tree.path(last[7])] == [-1, 7, 1]
    longest, at = 0, [(tree.down[0], 1)]
    while at:
        node, deep = at.pop()
        longest = max(longest, deep)
        at += [(n, deep + 1) for n in (tree.less[node], tree.greater[node]) if n]
    assert longest == 10  # as low as a tree of 1000 can be
