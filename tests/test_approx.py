"""Approximate reports against exact answers, within their stated error bounds."""

from __future__ import annotations

import pytest

from seqdock.plans import conversion_sql, quality_jobs
from tests.compare import duckdb_rows

UNDETERMINED = f"""
WITH {conversion_sql.DEMUX_CTE}
SELECT run_name, coalesce(array_to_string(idx, '+'), '') AS barcode, count(*) AS clusters
FROM demux WHERE sample_no = 0 GROUP BY ALL
"""


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def exact_barcodes(request):
    tables_dir = request.getfixturevalue(request.param)
    _, rows = duckdb_rows(tables_dir, UNDETERMINED)
    per_run: dict[str, dict[str, int]] = {}
    for run, barcode, n in rows:
        per_run.setdefault(run, {})[barcode] = n
    return tables_dir, per_run


def test_approx_distinct_barcodes(spark, exact_barcodes):
    tables_dir, per_run = exact_barcodes
    got = {r.run_name: r.distinct_barcodes for r in quality_jobs.approx_distinct_barcodes(spark, tables_dir).collect()}
    assert set(got) == set(per_run)
    for run, counts in per_run.items():
        exact = len(counts)
        allowed = 1 if exact < 20 else 0.05 * exact
        assert abs(got[run] - exact) <= allowed, (run, got[run], exact)


def test_approx_top_unknown_barcodes(spark, exact_barcodes):
    tables_dir, per_run = exact_barcodes
    got = {}
    for r in quality_jobs.approx_top_unknown_barcodes(spark, tables_dir).collect():
        got[(r.run_name, r.barcode)] = r.clusters
    for run, counts in per_run.items():
        u = sum(counts.values())
        for barcode, n in counts.items():
            if n >= 0.011 * u:
                assert (run, barcode) in got, (run, barcode, n, u)
            if n < 0.009 * u:
                assert (run, barcode) not in got, (run, barcode, n, u)
            if (run, barcode) in got:
                assert abs(got[(run, barcode)] - n) <= 0.001 * u
    assert all(run in per_run for run, _ in got)


def test_approx_duplicate_rate(spark, request):
    tables_dir = request.getfixturevalue("medium_dir")
    _, exact = duckdb_rows(tables_dir, conversion_sql.DUPLICATE_READ_RATE)
    want = {(j, r, s): (reads, pct) for j, r, s, reads, _, pct in exact}
    got = {
        (x.job_id, x.run_name, x.sample_no): (x.reads, x.dup_pct)
        for x in quality_jobs.approx_duplicate_rate(spark, tables_dir).collect()
    }
    assert set(got) == set(want)
    for key, (reads, pct) in want.items():
        assert got[key][0] == reads
        assert abs(got[key][1] - pct) <= 2.0, (key, got[key], pct)
