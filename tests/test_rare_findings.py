"""Reports of rare findings on small made-up tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from seqdock.operators import jobs

DEMUXED = (
    "cluster_id long, job_id string, run_name string, sample_no int, "
    "segs array<struct<read_no: int, kind: string, seq: string, qual: string>>"
)


def clusters(spark, *rows):
    """Each row: sample number, then (kind, sequence) of its segments."""
    return spark.createDataFrame(
        [(i, "j", "r", n, [(k + 1, kind, seq, "I" * len(seq)) for k, (kind, seq) in enumerate(segs)]) for i, (n, *segs) in enumerate(rows)],
        DEMUXED,
    )


def test_overlapping_runs(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    runs = [("i1", "a", at(1, 0), at(3, 0)), ("i1", "b", at(2, 23), at(4, 0)), ("i1", "c", at(4, 0), at(5, 0)), ("i2", "d", at(1, 0), at(9, 0)), ("i1", "e", at(1, 0), None)]
    table = spark.createDataFrame(runs, "instrument string, run_name string, started_at timestamp, completed_at timestamp")
    assert [tuple(r)[:4] for r in jobs.overlapping_instrument_runs(table).collect()] == [("i1", "a", "b", 60.0)]
