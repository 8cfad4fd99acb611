"""Sample shares against a dense estimate over all samples, on made-up index reads."""

from __future__ import annotations

import numpy as np

from seqdock.operators import sample_shares
from seqdock.session import work_path

SEGMENTED = (
    "cluster_id long, run_name string, job_id string, passed_filter boolean, "
    "segs array<struct<read_no: int, kind: string, seq: string, qual: string>>"
)
SAMPLES = "job_id string, sample_no int, bc1 string, bc2 string"
BARCODES = {1: "ACGTAC", 2: "ACGTTG", 4: "TTGCAAG", 5: "GGATCC"}


def likelihoods(seq: str, qual: str) -> list[float]:
    """Of one read under an unlisted sequence and each barcode, call by call."""
    out = []
    for barcode in ("", *BARCODES.values()):
        p = 1.0
        for i, (call, q) in enumerate(zip(seq, qual)):
            e = 10 ** (-(ord(q) - 33) / 10)
            if call in "ACGT":
                p *= 0.25 if i >= len(barcode) else 1 - e if call == barcode[i] else e / 3
        out.append(p)
    return out


def made_up_reads(rng: np.random.Generator, n: int):
    """Reads of known samples whose calls are wrong as often as their qualities say."""
    for _ in range(n):
        sample = int(rng.choice([0, 1, 2, 4, 5], p=[0.1, 0.5, 0.15, 0.2, 0.05]))
        quality = rng.choice([0, 2, 8, 15, 35], size=8, p=[0.02, 0.08, 0.3, 0.3, 0.3])
        true = BARCODES.get(sample, "") + "".join(rng.choice(list("ACGT"), 8))
        calls = [rng.choice([b for b in "ACGT" if b != t]) if rng.random() < 10 ** (-q / 10) else t for t, q in zip(true, quality)]
        calls[rng.integers(8)] = "N" if rng.random() < 0.1 else calls[-1]
        yield sample, "".join(calls), "".join(chr(q + 33) for q in quality)


def test_shares_are_the_likeliest(spark):
    reads = list(made_up_reads(np.random.default_rng(7), 1500))
    rows = [(i, "r", "j", None, [(1, "read", "AC", "II"), (2, "index", seq, qual)]) for i, (_, seq, qual) in enumerate(reads)]
    rows += [
        (9001, "r", "j", False, [(1, "index", "ACGTAC", "IIIIII")]),
        (9002, "r", "j", True, [(1, "index", "ACGTAC", None)]),
        (9003, "r", "j", True, [(1, "read", "ACGTAC", "IIIIII")]),
        (9004, "no sheet", "k", True, [(1, "index", "ACGTAC", "IIIIII")]),
    ]
    samples = [("j", n, barcode, "") for n, barcode in BARCODES.items()] + [("j", 3, "ACGTTG", ""), ("j", 6, "", "")]
    out_dir = work_path(spark, "probable-samples")
    runs = spark.createDataFrame([("r", "j"), ("no sheet", "k"), ("no clusters", "j")], "run_name string, job_id string")
    got = sample_shares.estimate_sample_shares(
        spark.createDataFrame(rows, SEGMENTED), spark.createDataFrame(samples, SAMPLES), runs, out_dir
    ).collect()
    shares = {r.sample_no: r.share for r in got if r.run_name == "r"}
    assert sorted(shares) == [0, *BARCODES] and abs(sum(shares.values()) - 1) < 1e-9
    assert {r.clusters for r in got if r.run_name == "r"} == {1500}
    assert [(r.sample_no, r.share, r.clusters) for r in got if r.run_name != "r"] == [(0, 1.0, 1)]

    table = np.array([likelihoods(seq, qual) for _, seq, qual in reads])
    best = np.full(5, 0.2)
    for _ in range(3000):
        best = best * (table / (table @ best)[:, None]).mean(axis=0)
    found = np.array([shares[n] for n in sorted(shares)])
    assert np.log(table @ best).mean() - np.log(table @ found).mean() < 0.001

    named = {r.cluster_id: r for r in spark.read.parquet(out_dir).filter("run_name = 'r'").collect()}
    assert len(named) == 1500 and all(0 < r.probability <= 1 + 1e-9 for r in named.values())
    right = sum(named[i].sample_no == sample for i, (sample, *_) in enumerate(reads))
    # By mismatches alone: the only barcode with one difference at most, else none.
    near = [[n for n, b in BARCODES.items() if sum(x != y for x, y in zip(seq, b)) <= 1] for _, seq, _ in reads]
    by_mismatches = sum((hits[0] if len(hits) == 1 else 0) == sample for hits, (sample, *_) in zip(near, reads))
    assert right > by_mismatches


def test_second_barcodes_and_no_clusters(spark):
    samples = spark.createDataFrame([("j", 1, "", "ACGT"), ("j", 2, "", "TGCA")], SAMPLES)
    runs = spark.createDataFrame([("r", "j")], "run_name string, job_id string")
    rows = [(i, "r", "j", True, [(1, "index", "AAAA", "IIII"), (2, "index", "TGCA", "IIII")]) for i in range(3)]
    estimate = lambda rows: sample_shares.estimate_sample_shares(
        spark.createDataFrame(rows, SEGMENTED), samples, runs, work_path(spark, "probable-samples")
    ).collect()
    assert [round(r.share, 2) for r in sorted(estimate(rows), key=lambda r: r.sample_no)] == [0, 0, 1]
    assert estimate([]) == []
