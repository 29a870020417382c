"""Prefix tries against a plain dictionary of all beginnings."""

from __future__ import annotations

import random

import pytest

from bedside.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int"


def expected(rows: list[tuple]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv, turns, _ in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        ends.setdefault(path, []).append(conv)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
    children: dict[tuple, int] = {}
    for path in members:
        if path:
            children[path[:-1]] = children.get(path[:-1], 0) + 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    return sorted(
        (min(own), len(p), min(members[p[:-1]]) if p else -1, len(own), len(ends.get(p, [])), children.get(p, 0), leaves[p], saved[p], min(ends.get(p, [-1])))
        for p, own in members.items()
    )


def conversations(seed: int, n: int = 400) -> list[tuple]:
    """Made-up chats: long common beginnings, equal, empty and very long ones."""
    rnd = random.Random(seed)
    turn = lambda: (rnd.choice(["user", "assistant", None]), rnd.choice(["", "é", "yes", "no no", None, "x" * 50]))
    common = [turn() for _ in range(40)]
    rows = [(i, common[: rnd.choice([0, 1, 3, 16, 17, 32, 40])] + [turn() for _ in range(rnd.choice([0, 0, 1, 2, 5]))], 1) for i in range(n)]
    rows += [(n + i, common[:33], 1) for i in range(n // 3)] + [(5000, [turn() for _ in range(700)], 1), (5001, None, 1), (5002, [], 1)]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_turns", [100_000, 400, 30])
def test_same_nodes_as_all_beginnings(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "_SHARD_TURNS", shard_turns)
    rows = conversations(shard_turns)
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in got) == expected(rows)


def test_few_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == 0
    assert prefix_trie.prefix_trie(spark.createDataFrame([(None, [("user", "a")], 1)], SCHEMA)).count() == 0
    only_root = prefix_trie.prefix_trie(spark.createDataFrame([(3, [], 1), (2, None, 1)], SCHEMA)).collect()
    assert [tuple(r) for r in only_root] == [(2, 0, None, 2, 2, 0, 1, 0, 2)]


def test_turns_are_gathered_in_order(spark):
    """Made-up turns with null numbers, ties and a repeated row."""
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 0, "user", "z"), (2, 0, "user", "z")]
    got = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == {1: [("", "a"), ("user", ""), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("user", "z")]}
