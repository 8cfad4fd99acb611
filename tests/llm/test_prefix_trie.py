from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from seqdock.llm import prefix_trie


def slow_nodes(conversations: list[tuple[int, tuple]]) -> list[tuple]:
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations:
        ends[turns].append(conv_id)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].encode().split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return [
        (min(own), len(n), min(members[n[:-1]]) if n else -1, len(own), len(children[n]), leaves[n], saved[n], digest(ends[n]))
        for n, own in members.items()
    ]


def frame(spark: SparkSession, conversations: list) -> DataFrame:
    # The last column carries the name of a result.
    return spark.createDataFrame([(i, t, 0) for i, t in conversations], "conv_id long, turns array<struct<role: string, text: string>>, depth int")


@pytest.mark.parametrize("places", [4, 60, 1 << 20])
def test_nodes_match_all_prefixes(spark, monkeypatch, places):
    """Whether all conversations share a trie or each has one of its own."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", places)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 3)
    draw = random.Random(3)
    # Made-up turns of a few kinds, so that many conversations begin alike.
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "a b", "hello there you", "é x\u00a0y"]))
    conversations = [(i * 7 % 301, tuple(turn() for _ in range(draw.choice([0, 1, 2, 3, 9])))) for i in range(300)]
    conversations += [(i, (("user", "same"),) * 12) for i in range(400, 440)]
    found = prefix_trie.prefix_nodes(frame(spark, conversations)).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == sorted(slow_nodes(conversations))


def test_prefixes_of_odd_conversations(spark):
    # Made-up turns; the last conversation has one long text.
    odd = [(1, [("user", None)]), (1, [("user", "")]), (2, None), (None, [(None, "x")]), (3, []), (4, [("user", "word " * 100_000)])]
    found = {(r["depth"], r["conv_id"]): r for r in prefix_trie.prefix_nodes(frame(spark, odd)).collect()}
    assert found[0, 1]["n_convs"] == 6 and found[0, 1]["n_children"] == 3
    assert found[0, 1]["ends_sha256"] == hashlib.sha256(b"2,3").hexdigest()
    assert found[1, 1]["n_convs"] == 2 and found[1, None]["n_convs"] == 1
    assert prefix_trie.prefix_nodes(frame(spark, odd).limit(0)).count() == 0


def test_double_arrays_find_all_their_sequences_and_no_others():
    draw = np.random.default_rng(5)
    for kinds in (1, 3, 50, 4000):
        paths = draw.integers(0, kinds, (3000, 4))
        paths = paths[:, : 1 + kinds % 4]
        trie = prefix_trie.DoubleArray(paths)
        known = {tuple(p[:d]) for p in paths.tolist() for d in range(paths.shape[1] + 1)}
        tried = draw.integers(0, paths.max() + 1, paths.shape)
        for some in (paths, tried):
            nodes, alive = np.zeros(len(some), np.int64), np.ones(len(some), bool)
            for d in range(some.shape[1]):
                nodes[alive] = trie.step(nodes[alive], some[alive, d])
                alive &= nodes >= 0
                assert alive.tolist() == [tuple(p[: d + 1]) in known for p in some.tolist()]
        assert np.count_nonzero(trie.check >= 0) == len(known) - 1
