"""Barcode pools against a search through all ways to pool a few made-up samples."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from seqdock.operators.barcode_pools import EXACT_SAMPLES, plan_barcode_pools

SAMPLES = "job_id string, sample_no int, sample_id string"


def fewest_pools(n: int, pairs: set[tuple[int, int]]) -> int:
    for most in range(1, n + 1):
        if any(all(pools[a] != pools[b] for a, b in pairs) for pools in itertools.product(range(most), repeat=n)):
            return most
    return 0


def test_few_samples_get_the_fewest_pools(spark):
    rng = random.Random(3)
    sheets = {f"j{k}": {p for p in itertools.combinations(range(6), 2) if rng.random() < k / 12} for k in range(12)}
    # A ring of five needs three pools, though no three of its samples collide with each other.
    sheets["ring"] = {(0, 1), (1, 2), (2, 3), (3, 4), (0, 4)}
    sheets["level unknown"] = {(0, 1)}
    samples = spark.createDataFrame([(job, n, None if n == 2 else f"s{n}") for job in sheets for n in range(6)], SAMPLES)
    levels = spark.createDataFrame([(job, None if job == "level unknown" else 1) for job in sheets], "job_id string, m int")
    pairs = spark.createDataFrame([(job, a, b) for job, found in sheets.items() for a, b in found], "job_id string, row_a int, row_b int")
    pools = defaultdict(dict)
    for r in plan_barcode_pools(samples, levels, pairs).collect():
        pools[r.job_id][r.sample_no] = r.pool
        assert r.sample_id == (None if r.sample_no == 2 else f"s{r.sample_no}")
    assert set(pools) == set(sheets) - {"level unknown"}
    for job, pool in pools.items():
        assert all(pool[a] != pool[b] for a, b in sheets[job])
        assert set(pool.values()) == set(range(1, fewest_pools(6, sheets[job]) + 1))


def test_large_groups_stay_within_their_bound(spark):
    n = EXACT_SAMPLES * 3
    samples = spark.createDataFrame([("j", i, str(i)) for i in range(n)], SAMPLES)
    levels = spark.createDataFrame([("j", 2)], "job_id string, m int")
    pairs = spark.createDataFrame([("j", i, (i + 1)) for i in range(n - 1)], "job_id string, row_a int, row_b int")
    assert {r.pool for r in plan_barcode_pools(samples, levels, pairs).collect()} == {1, 2}
