from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from seqdock.llm import sharding
from seqdock.session import work_path
from tests.llm.helpers import odd_documents


def slow_jump(key: int, shards: int) -> int:
    place = following = 0
    while following < shards:
        place = following
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        following = int((place + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return place


def test_new_shards_take_rows_only_into_themselves():
    keys = np.random.default_rng(4).integers(0, 1 << 64, 20_000, np.uint64)
    before = sharding.jump(keys, 1)
    assert not before.any()
    for shards in range(2, 40):
        now = sharding.jump(keys, shards)
        moved = now != before
        assert (now[moved] == shards - 1).all() and abs(moved.mean() - 1 / shards) < 0.02
        before = now
    assert [*sharding.jump(keys[:300], 24)] == [slow_jump(int(k), 24) for k in keys[:300]]


def test_shards_hold_every_row_once_in_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FILE_BYTES", 2000)  # several files for each shard
    docs = odd_documents(spark).withColumn("slot", F.lit("x"))
    many = docs.unionByName(spark.range(3000).select(*(F.col("id").alias(c) if c == "doc_id" else F.lit("same" if c == "text" else None).cast(t).alias(c) for c, t in docs.dtypes)))
    found = sharding.write_shards(many, work_path(spark, "shards"), 5).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for row in found:
        slots[row["shard"]].append(row["slot"])
        shards[row["doc_id"]].add(row["shard"])
    assert all(sorted(own) == [*range(len(own))] for own in slots.values()) and set(slots) == set(range(5))
    assert all(len(own) == 1 for own in shards.values())
    key = lambda r: (r["doc_id"] or -1, r["text"] or "", r["lang"] or "")
    assert sorted(map(key, found)) == sorted(map(key, many.collect()))
    assert sharding.write_shards(docs.limit(0), work_path(spark, "shards"), 5).count() == 0


def test_places_of_documents(spark, small_dir):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in sharding.documents(spark, small_dir).collect()}
    found = sharding.sharded_documents(spark, small_dir).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for row in found:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"], row["law"]) == (len(text) + 8, zlib.crc32(text), "key")
        assert 0 <= row["shard"] < 24 and row["grown_shard"] in (row["shard"], 24)
