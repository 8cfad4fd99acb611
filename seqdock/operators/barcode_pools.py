"""Pools of samples that can be sequenced together without confusing their barcodes.

This is graph colouring: samples are nodes, collisions are links and pools are colours.
Sheets are independent and small, so each is solved in one piece, and all of them at once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of colliding samples up to this size get the fewest pools possible.
EXACT_SAMPLES = 16


def _linked_groups(links: dict[int, set[int]]) -> list[list[int]]:
    """Samples that collide, directly or through others."""
    groups, seen = [], set()
    for first in links:
        if first in seen:
            continue
        seen.add(first)
        group = [first]
        for sample in group:
            new = links[sample] - seen
            seen |= new
            group += sorted(new)
        groups.append(group)
    return groups


def _most_restricted(group: list[int], links: dict[int, set[int]], pools: dict[int, int]) -> int:
    """The sample without a pool that is kept out of most pools; then the one with most collisions."""
    waiting = [s for s in group if s not in pools]
    return max(waiting, key=lambda s: (len({pools[t] for t in links[s] if t in pools}), len(links[s]), -s))


def _fill(group: list[int], links: dict[int, set[int]], most: int, pools: dict[int, int]) -> bool:
    """Put the rest of the group into ``most`` pools, taking choices back that lead nowhere."""
    if len(pools) == len(group):
        return True
    sample = _most_restricted(group, links, pools)
    taken = {pools[t] for t in links[sample] if t in pools}
    # Pools not yet in use are alike, so one of them is enough to try.
    for pool in range(1, min(most, max(pools.values(), default=0) + 1) + 1):
        if pool not in taken:
            pools[sample] = pool
            if _fill(group, links, most, pools):
                return True
            del pools[sample]
    return False


def pools_of_group(group: list[int], links: dict[int, set[int]]) -> dict[int, int]:
    """Pool of each sample: the fewest for small groups.

    Large groups are filled without taking choices back, so they need at most one pool more than any
    sample has collisions.
    """
    if len(group) <= EXACT_SAMPLES:
        for most in range(1, len(group) + 1):
            pools: dict[int, int] = {}
            if _fill(group, links, most, pools):
                return pools
    pools = {}
    while len(pools) < len(group):
        sample = _most_restricted(group, links, pools)
        taken = {pools[t] for t in links[sample] if t in pools}
        pools[sample] = next(pool for pool in range(1, len(group) + 1) if pool not in taken)
    return pools


def _plan(samples: pd.DataFrame) -> pd.DataFrame:
    links = {int(s): set() for s in samples["sample_no"]}
    for sample, others in zip(samples["sample_no"], samples["collides"]):
        for other in others:
            links[int(sample)].add(int(other))
            links[int(other)].add(int(sample))
    pools: dict[int, int] = {}
    for group in _linked_groups(links):
        pools |= pools_of_group(group, links)
    return samples.assign(pool=samples["sample_no"].map(pools))[["job_id", "sample_no", "sample_id", "pool"]]


def plan_barcode_pools(samples: DataFrame, levels: DataFrame, collisions: DataFrame) -> DataFrame:
    """A pool for every sample of jobs with a valid mismatch level, counted from 1 in each job.

    ``collisions`` has the colliding pairs ``row_a``, ``row_b`` of each job.
    """
    partners = collisions.groupBy("job_id", F.col("row_a").alias("sample_no")).agg(F.collect_set("row_b").alias("collides"))
    rows = samples.join(levels.filter("m is not null"), "job_id", "left_semi").join(partners, ["job_id", "sample_no"], "left").select(
        "job_id", "sample_no", "sample_id", F.coalesce("collides", F.array().cast("array<int>")).alias("collides")
    )
    return rows.groupBy("job_id").applyInPandas(_plan, "job_id string, sample_no int, sample_id string, pool int")
