"""The conversation trie against a plain version that walks every prefix."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shopstream.llm.prefixes import number_turns, prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, stem string, length int"


def _nodes(built):
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(built[c]) == len(node))
        yield (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node],
               saved[node], hashlib.sha256(ends.encode()).hexdigest())


def _conversations(seed, n, longest):
    """Made-up turns from a few texts, so that conversations share beginnings and are often equal."""
    rng = random.Random(seed)
    return {c * 3001: tuple((rng.choice(["user", ""]), rng.choice(["", "é" * 9, "a"])) for _ in range(rng.randint(0, longest)))
            for c in range(n)}


@pytest.mark.parametrize("width, n, longest", [(1, 12, 3), (2, 60, 7), (8, 40, 3)])
def test_nodes_equal_plain_version(spark, width, n, longest):
    built = _conversations(width, n, longest)
    long_one = tuple(("user", f"{i}") for i in range(25))
    built |= {5: long_one, 7: long_one, 8: long_one[:9], 9: long_one[:6] + (("user", "other"),) * 4}
    rows = [(c, i * 40_000, role or None, text or None, "x", 1) for c, turns in built.items() for i, (role, text) in enumerate(turns)]
    turns = number_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    empty = spark.createDataFrame([(c, None, None) for c in built], "conv_id long, position long, turn_id binary")
    got = prefix_nodes(turns.unionByName(empty), width)
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(_nodes(built))


def test_turns_are_numbered_null_first_then_by_role_and_text(spark):
    rows = [(1, 70_000, "b", "x"), (1, None, "z", "late"), (1, 3, None, "b"), (1, 3, None, "a"), (1, 3, None, "a"), (None, 1, "a", "a"), (2, -5, "", "")]
    got = number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    same = {r.position: r.turn_id for r in got.where("conv_id = 1").collect()}
    assert sorted(same) == [1, 2, 3, 4, 5] and same[2] == same[3] != same[4] and got.count() == 6
    sizes = got.where("conv_id = 1").orderBy("position").select(F.expr("right(hex(turn_id), 8)")).collect()
    assert [int(r[0], 16) for r in sizes] == [4, 1, 1, 1, 1]


def test_no_conversations_no_nodes(spark):
    assert prefix_nodes(number_turns(spark.createDataFrame([], SCHEMA))).count() == 0
