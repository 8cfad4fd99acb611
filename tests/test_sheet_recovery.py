"""Recovered sample sheets on made-up index reads, and against the sheets that runs do have."""

from __future__ import annotations

import random

from seqdock.operators import sheet_recovery, sheets

CLUSTERS = "run_name string, bases string, passed_filter boolean"
RUNS = "run_name string, job_id string, read_cycles array<int>, index_read array<boolean>"


def test_barcodes_and_their_sheet(spark, tmp_path):
    rng = random.Random(1)
    other = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    # ACGTAA and ACGTAC are two samples; ACGTAG is rare enough to be an error of the first.
    planted = {"ACGTAA": 900, "ACGTAC": 300, "GGTTCC": 40, "ACGTAG": 12, "TTTTTT": 9}
    rows = [("r", other(5) + barcode + other(4) + other(5), None) for barcode, n in planted.items() for _ in range(n)]
    rows += [("r", other(5) + "GGTTCC" + other(4), False), ("r", other(5) + "GGTTCC", True), ("r", other(5) + "GGTNCCACGT", True)]
    rows += [("few", "ACGTACGTAC", True)] * 9 + [("no index", "ACGTACGTAC", True)] * 50
    runs = spark.createDataFrame(
        [("r", "j", [5, 10, 5], [False, True, False]), ("few", "k", [10], [True]), ("no index", "k", [10], [False]), ("unknown", "k", None, None)], RUNS
    )
    found = sheet_recovery.found_barcodes(spark.createDataFrame(rows, CLUSTERS), runs)
    assert {(r.run_name, r.barcode): r.clusters for r in found.collect()} == {("r", b): planted[b] for b in ("ACGTAA", "ACGTAC", "GGTTCC")}

    sheet_recovery.write_sheets(sheet_recovery.recovered_sheets(found, runs), str(tmp_path))
    written = [(run, 1, (tmp_path / run / "SampleSheet.csv").read_text()) for run in ("r", "few", "no index", "unknown")]
    lines = sheets.sheet_lines(spark.createDataFrame(written, "job_id string, file_id long, content string"))
    assert sorted((r.job_id, r.fields["index"]) for r in sheets.sample_rows(lines).collect()) == [("r", "ACGTAA"), ("r", "ACGTAC"), ("r", "GGTTCC")]
    assert [r.cycles for r in sheets.sheet_reads(lines).filter("job_id = 'r'").orderBy("read_no").collect()] == [5, 5]
