"""The trie equals a plain table of all prefixes, whatever the size of a run."""

import hashlib
import random

import pytest

from fleetpulse.llm.conversation_trie import build_tree, conversation_trie, conversation_turns

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]} by listing every prefix of every conversation."""
    members, ends = {}, {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
        ends.setdefault(tuple(turns), []).append(i)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        kids = [below(c) for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return (sum(k[0] for k in kids) or 1, own + sum(k[1] for k in kids))

    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children.get(node, [])), *below(node),
                   hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
                  for node, ids in members.items())


def made_up_conversations():
    """Short texts from a small stock, so that openings, whole conversations and single turns repeat."""
    r = random.Random(4)
    stock = [("user", "hi"), ("user", "hi there "), ("bot", "hi"), ("", ""), ("bot", "a b\tc"), ("user", "é" * 50)]
    found = {i * 3 % 1009: [r.choice(stock) for _ in range(r.choice([0, 1, 2, 3, 3, 6]))] for i in range(400)}
    found |= {i: [("user", "always"), ("bot", "the same one")] for i in range(2000, 3300)}
    return found | {5000: [("user", "long " * 3)] * 300, 5001: [("user", "long " * 3)] * 299}


@pytest.mark.parametrize("run", [20_000, 7])
def test_trie_equals_a_plain_table_of_prefixes(spark, run):
    conversations = made_up_conversations()
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in conversations.items()],
                                 "conv_id long, turns array<struct<role: string, text: string>>, depth int, parent string")
    found = conversation_trie(rows, run)
    assert found.columns == COLUMNS
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found.collect()) == plain_trie(conversations)


def test_search_tree_stays_shallow():
    sequences = [[i] for i in range(4095)]
    tree, ends = build_tree(sequences)
    assert sorted(ends) == list(range(1, 4096))

    def height(node):
        return 1 + max(height(tree.links[3 * node]), height(tree.links[3 * node + 2])) if node else 0

    assert height(tree.links[1]) == 12


def test_turns_are_ordered_and_odd_rows_have_a_place(spark):
    # Turns made up for the test, with repeated and missing numbers.
    rows = [(1, 2, "bot", "b"), (1, None, "user", "a"), (1, 2, "bot", None), (1, 2, "bot", None), (2, 0, None, "x"), (None, 0, "user", "y")]
    turns = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()}
    assert found == {1: [("user", "a"), ("bot", ""), ("bot", ""), ("bot", "b")], 2: [("", "x")], None: [("user", "y")]}
    nodes = conversation_trie(turns)
    assert nodes.where("depth = 0").collect()[0].n_convs == 2 and nodes.count() == 6
    assert conversation_trie(turns.where("false")).count() == 0
