from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from seqdock.llm import exact_dedup, simhash
from seqdock.operators.graph import connected_components
from seqdock.session import work_path
from tests.llm.helpers import ENGLISH, GERMAN, SCHEMA, odd_documents


def test_index_keeps_the_largest_id_and_remembers_earlier_batches(spark):
    path = work_path(spark, "index")
    index = exact_dedup.DigestIndex(spark, path, buckets=4)
    first = {r["doc_id"]: r for r in index.add(odd_documents(spark)).collect()}
    assert (first[1]["keep_id"], first[1]["group_size"], first[1]["kept"]) == (2, 3, False)
    assert first[4]["keep_id"] == 5 and first[5]["kept"]  # null counts as empty
    assert bytes(first[1]["digest"]) == hashlib.sha256(ENGLISH.encode()).digest()
    later = spark.createDataFrame([(90, ENGLISH, "en", "a", 1), (91, "new", "en", "a", 1)], SCHEMA)
    reopened = exact_dedup.DigestIndex(spark, path, name="reopened_index", buckets=4)
    for _ in range(2):  # a repeated batch gets the same answer
        found = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in reopened.add(later).collect()}
        assert found == {90: (2, False), 91: (91, True)}


def test_one_row_of_each_text_stays(spark):
    docs = odd_documents(spark)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] or 0) for r in kept.collect())
    assert ids == [0, 2, 3, 5, 6, 7, 8, 9]
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_unique_texts_survive_when_their_id_repeats(spark):
    other = GERMAN + "Und am Ende kommt noch ein ganz anderer Satz dazu."
    rows = [(2, ENGLISH), (2, GERMAN), (9, ENGLISH), (None, other), (None, other), (None, "one two three four five six")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        kept = [r["text"] for r in drop(docs).collect()]
        assert len(kept) == len(set(kept)) and {ENGLISH, GERMAN, "one two three four five six"} <= set(kept)


def slow_components(marks: dict[int, int], max_bits: int) -> dict[int, int]:
    root = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= max_bits and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


def test_near_groups_match_all_pairs(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = {}
    for group in range(12):
        base = draw.choices(words, k=400)
        for _ in range(5):
            own = list(base)
            for _ in range(draw.choice([0, 1, 3, 12])):
                own[draw.randrange(len(own))] = draw.choice(words)
            texts[len(texts)] = " ".join(own)
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    marks = {i: r["fingerprint"] % (1 << 64) for i, r in found.items()}
    assert {i: r["component_id"] for i, r in found.items()} == slow_components(marks, 4)
    assert len({r["component_id"] for r in found.values()}) < len(texts)


def test_every_close_pair_shares_a_block():
    draw = random.Random(3)
    masks = simhash.block_masks(4)
    for _ in range(500):
        changed = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(changed & m == 0 for m in masks)


def test_fingerprint_of_odd_rows(spark):
    found = simhash.near_duplicates(odd_documents(spark)).collect()
    assert len(found) == 11
    by_id = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found}
    assert by_id[4] == by_id[5] == by_id[6] == (0, 4)
    assert by_id[1][1] == by_id[2][1] == 1
    kept = simhash.drop_near_duplicates(odd_documents(spark))
    assert len([r for r in kept.collect() if r["doc_id"] in (1, 2)]) == 1


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_linking_pairs_connect_a_dense_group():
    marks = np.array([1 << b for b in range(20)], np.uint64)
    a, b = simhash.linking_pairs(marks, 4)
    assert len(a) == len(marks) - 1 and set(a) | set(b) == set(range(20))
