"""Optical duplicates against a comparison of all pairs, on made-up reads crowded on small tiles."""

from __future__ import annotations

import random
from collections import defaultdict

from seqdock.operators.duplicate_spots import optical_duplicates

DEMUXED = (
    "job_id string, run_name string, sample_no int, lane int, tile int, x int, y int, "
    "segs array<struct<read_no: int, kind: string, seq: string, qual: string>>"
)


def spots(positions: list[tuple[int, int]], distance: int) -> int:
    left, found = set(range(len(positions))), 0
    while left:
        found, todo = found + 1, [left.pop()]
        while todo:
            x, y = positions[todo.pop()]
            near = {i for i in left if (positions[i][0] - x) ** 2 + (positions[i][1] - y) ** 2 <= distance**2}
            left -= near
            todo += near
    return found


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = [
        ("j", "r", rng.randrange(3), 1, rng.choice([1101, 1102]), rng.randrange(-300, 900), rng.randrange(1200), [(1, "read", rng.choice(["AC", "AC", "GT", "NN"]), None)])
        for _ in range(700)
    ]
    rows += rows[:40]  # the same position twice
    rows += [("j", "r", 7, 1, 1101, x, 0, [(1, "read", "AC", None)]) for x in (0, 100, 201, 301, 401)]
    rows += [("j", "r", 8, 1, 1101, 0, 0, [(1, "index", "AC", None)])]
    for distance in (100, 37):
        want = {}
        for sample in {row[2] for row in rows} - {8}:
            groups = defaultdict(list)
            for row in rows:
                if row[2] == sample:
                    groups[row[4], row[7][0][2]].append((row[5], row[6]))
            reads = sum(map(len, groups.values()))
            want[sample] = (reads, reads - len({seq for _, seq in groups}), reads - sum(spots(g, distance) for g in groups.values()))
        got = optical_duplicates(spark.createDataFrame(rows, DEMUXED), distance).collect()
        assert {r.sample_no: (r.reads, r.duplicates, r.optical) for r in got} == want
    assert optical_duplicates(spark.createDataFrame([], DEMUXED)).collect() == []
