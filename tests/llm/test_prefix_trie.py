"""The conversation trie against a recursion over made-up chat turns."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shoplens.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    kids = defaultdict(list)
    for node in members:
        if node:
            kids[node[:-1]].append(node)

    def totals(node):
        below = [totals(kid) for kid in kids[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(b[0] for b in below) if below else 1, own + sum(b[1] for b in below)

    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(kids[n]), *totals(n),
                   sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def found(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


def test_trie_equals_a_recursion(spark):
    """Few different turns, so that openings are shared; one conversation is a long chain."""
    draw = random.Random(2)
    said = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "é\U0001f600")]
    conversations = {conv: [draw.choice(said) for _ in range(draw.randrange(6))] for conv in range(-3, 60)}
    conversations[900] = [("user", "again")] * 70
    rows = [(conv, turn, role, text, "x", 1) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    everyone = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    assert found(prefix_trie.prefix_trie(turns, everyone)) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", None, None, None), (1, 0, None, "a", "n", 1), (1, 0, None, "a", "n", 1), (None, 0, "user", "a", None, None), (2, 5, "user", "", None, None)]
    turns = spark.createDataFrame(rows, TURNS)
    assert found(prefix_trie.prefix_trie(turns)) == plain({1: [("user", ""), ("", "a"), ("", "a")], 2: [("user", "")]})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    none = prefix_trie.prefix_trie(turns.limit(0), turns.select("conv_id"))
    assert found(none) == plain({1: [], 2: []})


@pytest.mark.parametrize("length", [1, 2, 40])
def test_totals_of_a_chain(spark, length):
    tree = spark.range(length).select(F.col("id").alias("node"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"), F.lit(1).cast("long").alias("size"))
    assert {r["node"]: r["size"] for r in prefix_trie.subtree_totals(tree, ["size"]).collect()} == {k: length - k for k in range(length)}


def test_ids_are_hashed_in_blocks(spark):
    ids = [0, 9, 10, 4095, 4096, 100_000]
    ends = spark.createDataFrame([(bytearray(b"n"), i) for i in reversed(ids)], "node binary, conv_id long")
    assert [r["ends_sha256"] for r in prefix_trie._ends(ends).collect()] == [sha256(",".join(map(str, ids)).encode()).hexdigest()]
