import hashlib
import random

import numpy as np
import pytest

from ledgerlake.llm import prefix_tree as module
from ledgerlake.llm.prefix_tree import RangeMinimum, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def by_brute_force(conversations):
    """conversations: id to its list of (role, text)."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        inner = {p[:-1] for p in nodes if p}
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        found.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                   sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                   sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                   hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return found


def made_up(seed, count):
    """Invented turns of few words, so that conversations share beginnings and some are equal."""
    rng = random.Random(seed)
    return {k: [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "yes", "no thanks"])) for _ in range(rng.choice([0, 1, 2, 3, 7]))]
            for k in rng.sample(range(1000), count)}


@pytest.mark.parametrize("range_size, count", [(100_000, 150), (4, 150), (1, 12), (3, 2), (5, 1)])
def test_against_brute_force(spark, monkeypatch, range_size, count):
    monkeypatch.setattr(module, "RANGE_CONVERSATIONS", range_size)
    conversations = made_up(range_size, count)
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_brute_force(conversations)


def test_long_equal_conversations_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(module, "RANGE_CONVERSATIONS", 2)
    same = [("user", f"turn {k}") for k in range(60)]
    conversations = {c: same[:60 - c % 7] + [("user", str(c))] * (c % 3) for c in range(40)}
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    assert {tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()} == by_brute_force(conversations)


def test_odd_rows(spark):
    """A null turn comes first, null roles and texts are empty, repeated rows count, rows without an id do not."""
    rows = [(1, 5, "user", None), (1, None, None, "first"), (2, 0, "", "first"), (2, 1, "user", ""), (None, 0, "user", "x"),
            (3, 0, "a", "b"), (3, 0, "a", "b")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'own' path", "1 n", "0 range")
    expected = by_brute_force({1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("a", "b"), ("a", "b")]})
    assert {tuple(r) for r in prefix_tree(turns).collect()} == expected
    assert prefix_tree(turns.where("false")).count() == 0


def test_range_minimum():
    values = np.random.default_rng(1).integers(0, 9, 37)
    table = RangeMinimum(values)
    pairs = [(a, b) for a in range(37) for b in range(a, 37)]
    assert [*table.over(*np.array(pairs).T)] == [values[a:b + 1].min() for a, b in pairs]
