"""Sample versions, whether jobs arrive at once or bit by bit."""

from __future__ import annotations

import datetime as dt
import random

from seqdock.operators import sample_history

START = dt.datetime(2025, 1, 1)


def slow_history(jobs: dict[str, list], samples: dict[str, dict]) -> list[tuple]:
    found = []
    for experiment, own in jobs.items():
        for sample_id in {s for job_id, _ in own for s in samples[job_id]}:
            version, last = 0, None
            for (job_id, at), following in zip(own, [*own[1:], (None, None)]):
                values = samples[job_id].get(sample_id)
                if values is not None and values != last:
                    version += 1
                    found.append([experiment, sample_id, version, *values, job_id, at, None])
                if values is not None:
                    found[-1][-1] = following[1]
                last = values
    return sorted(map(tuple, found), key=lambda r: (r[0], r[1], r[2]))


def test_history_is_the_same_however_jobs_arrive(spark, tmp_path):
    draw = random.Random(8)
    jobs, samples = {f"e{e}": [] for e in range(12)}, {}
    for i in range(90):  # some jobs are submitted at the same time
        jobs[f"e{draw.randrange(12)}"].append((f"j{i:03}", START + dt.timedelta(hours=i // 2)))
        samples[f"j{i:03}"] = {s: (draw.choice("xy"), draw.choice(["p", None]), "ACGT") for s in draw.sample(["s1", "s2", "", "s3"], k=draw.randrange(5))}
    job_rows = spark.createDataFrame([(j, e, at) for e, own in jobs.items() for j, at in own], "job_id string, experiment string, submitted_at timestamp")
    sample_rows = spark.createDataFrame(
        [(j, s, *v) for j, own in samples.items() for s, v in own.items()], "job_id string, sample_id string, sample_name string, project string, barcode string"
    )
    want = slow_history(jobs, samples)
    for cuts in ([], [10, 33]):
        path, ends = str(tmp_path / f"history{len(cuts)}"), [-1, *cuts, 99]
        sample_history.create_history(spark, path)
        for batch_id, (after, until) in enumerate(zip(ends, ends[1:])):
            arrived = job_rows.filter((job_rows.submitted_at > START + dt.timedelta(hours=after)) & (job_rows.submitted_at <= START + dt.timedelta(hours=until)))
            for _ in range(1 + (batch_id == 1)):  # a batch that is added again changes nothing
                sample_history.add_jobs(arrived, sample_rows, path, batch_id)
        found = sample_history.history(spark, path, len(cuts)).collect()
        assert sorted(map(tuple, found), key=lambda r: (r[0], r[1], r[2])) == want
