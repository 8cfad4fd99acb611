"""Listing folders on disk and reading FASTQ files back from them."""

from __future__ import annotations

import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from seqdock.operators import catalog
from seqdock.operators.fastq_io import publish_fastq
from seqdock.plans import catalog_jobs
from seqdock.sources.fastq import read_fastq, take_records
from seqdock.sources.folders import list_folders

JOB = "job_id string, source_kind string, raw_dir string, output_dir string"


def test_listing_equals_a_walk(spark, tmp_path):
    for folder in ("raw/run1/.hidden", "raw/empty", "out/ä b/_x", "elsewhere"):
        os.makedirs(tmp_path / folder)
    for name in ("raw/run1/a.txt", "raw/.dot", "out/ä b/_x/c", "elsewhere/no"):
        (tmp_path / name).write_text("content")
    os.symlink(tmp_path / "raw", tmp_path / "out" / "loop")
    jobs = spark.createDataFrame([("j", "raw", "/raw", "/out/"), ("k", "raw", "/raw", "/missing"), ("m", "raw", None, "/raw/run1")], JOB)
    found = {r["path"]: tuple(r)[1:] for r in catalog_jobs.crawl_job_folders(spark, jobs, str(tmp_path)).collect()}
    want = {}
    for root in ("raw", "out"):
        for parent, folders, files in os.walk(tmp_path / root):
            inside = parent.removeprefix(str(tmp_path))
            for name in folders + files:
                path = f"{parent}/{name}"
                is_dir = os.path.isdir(path) and not os.path.islink(path)
                want[f"{inside}/{name}"] = (inside, name, is_dir, None if is_dir else os.lstat(path).st_size)
    assert found == want
    entries = catalog.entries_of_jobs(jobs, list_folders(jobs.selectExpr("explode(array(raw_dir, output_dir)) root"), str(tmp_path)))
    runs = sorted(tuple(r) for r in catalog.discover_runs(jobs, entries).collect())
    assert runs == [("j", "empty"), ("j", "run1"), ("k", "empty"), ("k", "run1")]
    with pytest.raises(Exception, match="isn't mounted"):
        list_folders(jobs.selectExpr("raw_dir root"), str(tmp_path / "nowhere"))


def test_folders_below_several_roots_are_read_once(spark, tmp_path):
    """Roots inside others, reached through a link, spelled in other ways, repeated, null, missing or a file."""
    for folder in ("raw/run1/deep/er", "raw/run2", "out"):
        os.makedirs(tmp_path / folder)
        (tmp_path / folder / "file").write_text("content")
    os.symlink(tmp_path / "raw", tmp_path / "out" / "link")
    names = ["/raw", "/raw", "/raw/", "/raw/run1//", "/raw/run1/deep", "raw/run2", "/out", "/out/link/run1", "/raw//run2", "/raw/run2/file", "/missing", None]
    roots = spark.createDataFrame([(name,) for name in names], "root string")
    columns = ["path", "parent", "name", "is_dir", "size"]
    every = list_folders(roots, str(tmp_path)).select(*columns).collect()
    once = list_folders(roots, str(tmp_path), once=True).select(*columns).collect()
    assert sorted(once, key=str) == sorted(set(every), key=str)
    assert len({r["path"] for r in once}) == len(once) < len(every)


def test_more_than_999_parts_are_published_and_found(spark, tmp_path):
    parts = tmp_path / "parts"
    parts.mkdir()
    for i in range(1005):
        (parts / f"{i:05}.gz").write_bytes(b"%d" % i)
    files = [("j", "run", 0, "R1", str(parts / f"{i:05}.gz"), 4) for i in range(1005)]
    written = spark.createDataFrame(files, "job_id string, run_name string, sample_no int, read_label string, path string, bytes long")
    samples = spark.createDataFrame([], "job_id string, sample_no int, sample_id string, sample_name string, project string")
    jobs = spark.createDataFrame([("j", "raw", "/raw", "/out")], JOB)
    published = {r["path"] for r in publish_fastq(written, samples, jobs, str(tmp_path / "published")).collect()}
    assert len(published) == 1005
    listed = list_folders(jobs.selectExpr("output_dir root"), str(tmp_path / "published")).filter("not is_dir").collect()
    assert {str(tmp_path / "published") + r["path"] for r in listed} == published
    assert sorted(int(open(p, "rb").read()) for p in published) == [*range(1005)]
    # A second delivery must not replace the first one's reads.
    (parts / "00000.gz").write_bytes(b"new")
    with pytest.raises(Exception, match="has other reads"):
        publish_fastq(written.filter("path like '%/00000.gz'"), samples, jobs, str(tmp_path / "published"))


def made_up_record(draw: random.Random, i: int) -> tuple[list[str], tuple]:
    seq = "".join(draw.choices("ACGTN", k=draw.choice([0, 1, 5, 12])))
    qual = "".join(draw.choices("@+#IJ", k=len(seq)))
    header, fault = f"{i} {i % 3}:11", draw.choice(["none"] * 6 + ["missing", "short"])
    if fault == "missing":
        return ["@" + header, seq, "+"], (header, seq, None)
    if fault == "short" and seq:
        return ["@" + header, seq, "+", qual[1:]], (header, seq, None)
    return ["@" + header, seq, "+", qual], (header, seq, qual)


def test_broken_records_leave_their_neighbours_whole():
    draw = random.Random(6)
    for _ in range(300):
        lines, want = [], []
        for i in range(draw.randrange(12)):
            own, record = made_up_record(draw, i)
            lines += own
            want.append(record)
        found, rest = [], []
        for start in range(0, len(lines), 7):  # lines arrive in batches
            rest += lines[start : start + 7]
            new, taken = take_records(rest, last=False)
            found, rest = found + new, rest[taken:]
        found += take_records(rest, last=True)[0]
        assert [f[:3] for f in found] == want
    stray = take_records(["no", "record", "@1 1:1", "AC", "+", "II", "@2", "cut off"], last=True)[0]
    assert [(f[0], f[3]) for f in stray] == [(None, "no\nrecord"), ("1 1:1", None), (None, "@2\ncut off")]


def test_large_files_are_read_by_several_tasks(spark, tmp_path):
    for i in range(64):  # made-up reads; every eighth file is large
        (tmp_path / f"{i}.fastq.gz").write_bytes(gzip.compress(b"@1 1:1\nACGT\n+\nIIII\n" * (1 if i % 8 else 5000)))
    files = read_fastq(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).groupBy("file", "task").count().collect()
    assert len(files) == 64 and len({r["task"] for r in files if r["count"] == 5000}) > 1
