"""Executor-side file sinks: lane merges and saved job logs."""

from __future__ import annotations

import gzip
import os

from seqdock.operators.fastq_io import concat_targets


def test_concat_targets_concatenates_in_order_and_never_overwrites(spark, tmp_path):
    folder = tmp_path / "run" / "proj" / "S1"
    folder.mkdir(parents=True)
    sources = []
    for lane in (1, 2, 3):
        path = folder / f"s1_S1_L00{lane}_R1_001.fastq.gz"
        with gzip.open(path, "wt") as fh:
            fh.write(f"@r{lane}\nACGT\n+\nIIII\n")
        sources.append(str(path))
    target = str(folder / "s1_S1_L_ALL_R1_001.fastq.gz")
    taken = str(folder / "taken.fastq.gz")
    with open(taken, "wb") as fh:
        fh.write(b"keep me")
    report = spark.createDataFrame(
        [(target, sources, True), (taken, sources[:1], True), (str(folder / "skipped.gz"), sources, False)],
        "target string, sources array<string>, status boolean",
    )
    rows = {r.target: r for r in concat_targets(report).collect()}

    assert rows[target].written and rows[target].bytes == sum(os.path.getsize(s) for s in sources)
    with open(target, "rb") as fh:
        merged = fh.read()
    assert merged == b"".join(open(s, "rb").read() for s in sources)
    with gzip.open(target, "rt") as fh:
        assert fh.read() == "".join(f"@r{lane}\nACGT\n+\nIIII\n" for lane in (1, 2, 3))
    assert not rows[taken].written
    with open(taken, "rb") as fh:
        assert fh.read() == b"keep me"
    assert str(folder / "skipped.gz") not in rows and not os.path.exists(folder / "skipped.gz")


def test_lane_merge_plan_by_read_keeps_mates_apart(spark):
    from seqdock.operators.catalog import lane_merge_plan

    folder = "/o/fastqFiles/run1/proj/7"
    files = [f"{folder}/liver_S1_L00{lane}_R{r}_001.fastq.gz" for lane in (1, 2) for r in (1, 2)]
    by_sample = spark.createDataFrame(
        [("j", "run1", "7", "liver", "proj", folder, files), ("j", "run1", "8", "lung", "proj", "/o/x", [])],
        "job_id string, run_name string, sample_id string, sample_name string, project string, "
        "folder string, files array<string>",
    )
    undetermined = spark.createDataFrame([], "job_id string, run_name string, root string, path string")
    together = lane_merge_plan(by_sample, undetermined).collect()
    apart = {r.read: r for r in lane_merge_plan(by_sample, undetermined, by_read=True).collect() if r.sample_id == "7"}
    merged = [r for r in together if r.sample_id == "7"][0]
    assert merged.target == f"{folder}/liver_S1_L_ALL_R1_001.fastq.gz" and len(merged.sources) == 4
    assert set(apart) == {"R1", "R2"}
    assert apart["R2"].target == f"{folder}/liver_S1_L_ALL_R2_001.fastq.gz"
    assert apart["R2"].sources == sorted(f for f in files if "_R2_" in f)
    empty = [r for r in lane_merge_plan(by_sample, undetermined, by_read=True).collect() if r.sample_id == "8"]
    assert len(empty) == 1 and empty[0].target is None and empty[0].sources == []


def test_merge_lane_files_writes_below_the_files_root(spark, small_dir, tmp_path):
    from seqdock.plans import catalog_jobs

    planned = catalog_jobs.merge_lane_files(spark, small_dir).collect()
    for source in {s for r in planned for s in r.sources}:  # made-up contents for the listed files
        path = str(tmp_path) + source
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(gzip.compress(source.encode()))
    for _ in range(2):  # a repeated run finds its own targets
        merged = catalog_jobs.merge_lane_files(spark, small_dir, str(tmp_path)).collect()
        assert sorted(merged, key=str) == sorted(planned, key=str)
    assert any(r.status for r in merged)
    for r in merged:
        if r.status:
            with gzip.open(str(tmp_path) + r.target, "rt") as fh:
                assert fh.read() == "".join(r.sources)


def test_finalize_jobs_saves_the_logs_it_reports(spark, small_dir, tmp_path):
    from seqdock.plans import job_reports

    logs = job_reports.job_logs(spark, small_dir, str(tmp_path / "a")).collect()
    closed = {r.job_id: r for r in job_reports.finalize_jobs(spark, small_dir, str(tmp_path / "b")).collect()}
    assert closed and set(closed) == {r.job_id for r in logs}
    for root in ("a", "b"):
        saved = []
        for folder, _, names in os.walk(tmp_path / root):
            if names:
                saved.append(tuple(open(os.path.join(folder, n), newline="").read() for n in ("output.log", "error.log")))
        assert sorted(saved) == sorted((r.output, r.error) for r in logs)
    for r in closed.values():
        assert r.total == r.completed + r.failed
        assert (r.status == "succeeded") == (r.failed == 0) == r.message.startswith("all fastq files produced. ")
        assert len(r.artifacts) == (r.total if r.status == "succeeded" else 0)
