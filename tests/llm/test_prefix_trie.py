"""The tree of shared beginnings against a direct computation, on made-up conversations."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from fleetalloc.llm import prefix_trie as trie

TURNS = "conv_id long, seq long, role string, text string, ids string, words string"


def _turns(spark, talks):
    return spark.createDataFrame([(c, i, role, text, "x", "y") for c, said in talks.items() for i, (role, text) in enumerate(said)], TURNS)


def _direct(talks):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, said in talks.items():
        said = [(role or "", text or "") for role, text in said]
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append((c, len(said) == depth))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].split())
            for total, more in (children, 1), (leaves, leaves[node]), (saved, saved[node]):
                total[node[:-1]] += more
    digest = {node: sha256(",".join(str(c) for c, ends in sorted(m) if ends).encode()).hexdigest() for node, m in members.items()}
    return sorted((min(m)[0], len(node), min(members[node[:-1]])[0] if node else -1, len(m), children[node], leaves[node], saved[node], digest[node])
                  for node, m in members.items())


def _found(nodes):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in nodes.collect())


@pytest.mark.parametrize("cells", [1, 30, trie.CELLS])
def test_nodes_equal_a_direct_computation(spark, monkeypatch, cells):
    monkeypatch.setattr(trie, "CELLS", cells)
    draw = random.Random(cells)
    talks = {c: [(draw.choice("ua"), "so it " * draw.randint(0, 2)) for _ in range(draw.randint(0, 5))] for c in range(150)}
    talks |= {c: [("u", "hello there"), ("a", "hi")] for c in range(500, 600)}  # many copies
    talks[700] = [("u", None), (None, "x"), (None, None)]
    talks[701] = [("u", ""), ("", "x")]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert _found(trie.prefix_trie(_turns(spark, talks), ids)) == _direct(talks)


def test_a_very_long_conversation(spark):
    long = [("u", f"turn {i % 7}") for i in range(5000)]
    talks = {1: long, 2: long[:4000], 3: [*long[:100], ("a", "no")], 4: [("a", "hi")]}
    assert _found(trie.prefix_trie(_turns(spark, talks))) == _direct(talks)


def test_repeated_turns_and_missing_ids(spark):
    rows = [(1, None, "u", "a", "", ""), (1, 5, "u", "b", "", ""), (1, 5, "u", "b", "", ""), (None, 1, "u", "a", "", "")]
    got = _found(trie.prefix_trie(spark.createDataFrame(rows, TURNS)))
    assert got == _direct({1: [("u", "a"), ("u", "b"), ("u", "b")]})
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
