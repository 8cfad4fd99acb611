"""FASTQ files written by write_fastq hold every record once, mates in step."""

from __future__ import annotations

import gzip
import os
from collections import defaultdict

import pytest

from seqdock.operators import conversion
from seqdock.operators.fastq_io import write_fastq
from seqdock.plans.context import Facility


def test_write_fastq_round_trip(spark, medium_dir, tmp_path):
    records = conversion.fastq_records(Facility(spark, medium_dir).demux)
    expected = defaultdict(list)
    for r in records.select("job_id", "run_name", "sample_no", "read_label", "record").collect():
        expected[(r.job_id, r.run_name, str(r.sample_no), r.read_label)].append(r.record)
    out = str(tmp_path / "fastq")
    files = write_fastq(records, out).collect()
    assert files and all(f.bytes > 0 for f in files)

    found = defaultdict(list)
    headers = defaultdict(list)
    for root, _, names in os.walk(out):
        for name in sorted(names):
            if not name.endswith(".gz"):
                continue
            parts = dict(p.split("=", 1) for p in os.path.relpath(root, out).split(os.sep))
            key = (parts["job_id"], parts["run_name"], parts["sample_no"], parts["read_label"])
            with gzip.open(os.path.join(root, name), "rt") as fh:
                lines = fh.read().split("\n")
            lines = [x for x in lines if x != ""] if lines[-1] == "" else lines
            for i in range(0, len(lines), 4):
                found[key].append("\n".join(lines[i : i + 4]) + "\n")
                headers[(key[:3], key[3], name)].append(lines[i].split(" ")[0])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}

    # mates: the R1 and R2 part files written by one task list the same clusters in the same order
    by_task = defaultdict(dict)
    for (sample, label, name), ids in headers.items():
        by_task[(sample, name.split("-")[1])][label] = ids
    for labels in by_task.values():
        if "R1" in labels and "R2" in labels:
            assert labels["R1"] == labels["R2"]


def test_publish_moves_parts_into_output_trees(spark, medium_dir, tmp_path):
    import re

    from seqdock.operators.fastq_io import publish_fastq

    fac = Facility(spark, medium_dir)
    written = write_fastq(conversion.fastq_records(fac.demux), str(tmp_path / "fastq"), fac.run_sizes)
    parts = sorted((r.job_id, r.run_name, r.sample_no, r.read_label, r.bytes) for r in written.collect())
    root = tmp_path / "published"
    published = publish_fastq(written, fac.demux_samples, fac.jobs, str(root)).collect()
    assert all(r.moved for r in published)
    assert sorted((r.job_id, r.run_name, r.sample_no, r.read_label, r.bytes) for r in published) == parts
    outputs = {r.job_id: r.output_dir for r in fac.jobs.collect()}
    pattern = re.compile(r".+_S\d+_L_ALL_[RI]\d+_\d{3}\.fastq\.gz")
    for r in published:
        assert os.path.getsize(r.path) == r.bytes
        assert r.path.startswith(str(root) + "/" + outputs[r.job_id].lstrip("/") + "/fastqFiles/" + r.run_name + "/")
        assert pattern.fullmatch(os.path.basename(r.path))
        if r.sample_no == 0:
            assert os.path.basename(r.path).startswith("Undetermined_S0_")
    assert not any(n.endswith(".gz") for _, _, names in os.walk(tmp_path / "fastq") for n in names)


def test_files_of_an_earlier_write_stay_alone(spark, tmp_path):
    row = (1, "job", "run/1", 2, "R1", "@r\nACGT\n+\nFFFF\n", 1, 1101)
    records = spark.createDataFrame(
        [row], "cluster_id long, job_id string, run_name string, sample_no int, read_label string, record string, lane int, tile int"
    )
    (file,) = write_fastq(records, str(tmp_path)).collect()
    assert (file.job_id, file.run_name, file.sample_no, file.read_label) == row[1:5]
    assert "/run_name=run%2F1/" in file.path and os.path.getsize(file.path) == file.bytes
    with pytest.raises(FileExistsError):
        write_fastq(records, str(tmp_path))
    with gzip.open(file.path, "rt") as fh:
        assert fh.read() == row[5]
    assert [n for _, _, names in os.walk(tmp_path) for n in names] == [os.path.basename(file.path)]
