"""The conversation trie against a brute-force trie; all turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from orbis.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(conversations):
    """Each opening's row, from ``{conv_id: [(role, text), ...]}``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple(turns)
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (
            members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
            sha256(",".join(map(str, ends[n])).encode()).hexdigest(),
        )
        for n in members
    )


def rows_of(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def made_up_conversations(n):
    rng = random.Random(3)
    texts = ["yes", "no", "", "né", "why " * 40]
    made = {i: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randint(0, 7))] for i in range(n)}
    # A third of all conversations are the same, and one is much longer than the others.
    return made | {i: [("u", "hi"), ("a", "hello"), ("u", "bye")] for i in range(0, n, 3)} | {n: [("u", "again")] * 900}


def as_rows(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.fixture()
def many_tasks(spark, monkeypatch):
    """Keep all tasks, and merge two at a time, so that several rounds are needed."""
    monkeypatch.setattr(trie, "FAN_IN", 2)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("block_turns", [1, 37])
def test_trie_over_many_tasks_and_blocks(spark, many_tasks, block_turns):
    made = made_up_conversations(400)
    turns = spark.createDataFrame(as_rows(made), SCHEMA).repartition(5)
    found = trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in made], "conv_id long"), block_turns)
    assert rows_of(found) == brute_force(made)


def test_nulls_repeats_and_ties(spark):
    rows = [
        (1, None, "u", "first", "x"), (1, 2, None, None, "x"), (1, 2, None, None, None),
        (2, 0, "u", "first", "x"), (2, 1, "", "", "x"), (None, 0, "u", "nobody's", "x"),
    ]
    found = rows_of(trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)))
    blank = ("", "")
    assert found == brute_force({1: [("u", "first"), blank, blank], 2: [("u", "first"), blank]})


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_trees_are_balanced():
    tree = trie.TernaryTree()
    for i in trie.medians(1000):
        tree.insert([i], [1], [i])
    heights = {0: 0, tree.below[0]: 1}
    for node in range(1, len(tree.number)):
        heights |= {side[node]: heights[node] + 1 for side in (tree.low, tree.high) if side[node]}
    assert len(heights) == 1001 and max(heights.values()) == 10
