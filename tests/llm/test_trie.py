"""The prefix trie against a plain dictionary of beginnings, on made-up conversations."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from herdspark.llm import tours, trie

SCHEMA = "conv_id long, turn int, role string, text string, node int, place int, block int, key_a string"


def made_up(seed, n=60):
    """Chat turns of few different texts, so that many conversations begin alike; some rows are repeated."""
    draw = random.Random(seed)
    rows = []
    for conv in draw.sample(range(-50, 20_000), n):
        length = draw.choice([1, 2, 3, 5, 30])
        rows += [(conv, t, draw.choice(["user", "user", None]), draw.choice(["é", "é", "ab", "", None])) for t in range(length)]
    return rows + [rows[3]] * 3


def expected(rows, silent=()):
    convs = {c: [] for c in silent}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], r[1])):
        convs.setdefault(c, []).append((role or "", text or ""))
    members, ends = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node):
        below = [totals(x) for x in children.get(node, [])]
        return (sum(x[0] for x in below) or 1, sum(x[1] for x in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0))

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])), *totals(node),
                   hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, m in members.items())


def found(spark, rows, **options):
    frame = spark.createDataFrame([(*r, 1, 2, 3, "x") for r in rows], SCHEMA)
    return sorted(map(tuple, trie.prefix_trie(frame, **options).collect()))


@pytest.mark.parametrize("few", [10, tours.FEW])
def test_trie_equals_a_dictionary_of_beginnings(spark, few, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 8)
    monkeypatch.setattr(tours, "BLOCK", 8)
    rows = made_up(few)
    assert found(spark, rows, few=few) == expected(rows)


def test_trie_with_silent_odd_or_no_conversations(spark):
    silent = spark.createDataFrame([(7,), (5,), (5,), (None,)], "conv_id long")
    rows = [(5, None, None, "first"), (5, 0, "user", "then"), (None, 1, "user", "nobody's")]
    assert found(spark, rows, conversations=silent) == expected([(5, -1, None, "first"), (5, 0, "user", "then")], [7])
    assert found(spark, [], conversations=silent) == expected([], [5, 7])
    assert found(spark, []) == []


def test_places_in_a_shuffled_list(spark):
    items = list(range(3000))
    random.Random(2).shuffle(items)
    frame = spark.createDataFrame(list(zip(items, [*items[1:], None])), "item long, next long")
    got = tours.places(frame, [F.col("item") % 7], few=100).collect()
    assert {r["place"]: r["item"] for r in got} == dict(enumerate(items))
