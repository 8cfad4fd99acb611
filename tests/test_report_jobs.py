"""Catalog, job and quality reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from seqdock.plans import (
    catalog_jobs,
    catalog_sql,
    job_reports,
    job_sql,
    quality_jobs,
    quality_sql,
)
from tests.compare import assert_same_rows

CASES = {
    "discover_runs": (catalog_jobs, catalog_sql.DISCOVER_RUNS),
    "produced_fastq_files": (catalog_jobs, catalog_sql.PRODUCED_FASTQ_FILES),
    "merged_fastq_files": (catalog_jobs, catalog_sql.MERGED_FASTQ_FILES),
    "fastq_files_by_sample": (catalog_jobs, catalog_sql.FASTQ_FILES_BY_SAMPLE),
    "undetermined_files": (catalog_jobs, catalog_sql.UNDETERMINED_FILES),
    "lane_merge_plan": (catalog_jobs, catalog_sql.LANE_MERGE_PLAN),
    "merge_lane_files": (catalog_jobs, catalog_sql.MERGE_LANE_FILES),
    "samples_missing_outputs": (catalog_jobs, catalog_sql.SAMPLES_MISSING_OUTPUTS),
    "orphan_output_folders": (catalog_jobs, catalog_sql.ORPHAN_OUTPUT_FOLDERS),
    "match_orphan_folders": (catalog_jobs, catalog_sql.MATCH_ORPHAN_FOLDERS),
    "runs_without_outputs": (catalog_jobs, catalog_sql.RUNS_WITHOUT_OUTPUTS),
    "storage_by_project_rollup": (catalog_jobs, catalog_sql.STORAGE_BY_PROJECT_ROLLUP),
    "pair_read_files": (catalog_jobs, catalog_sql.PAIR_READ_FILES),
    "sample_history": (job_reports, job_sql.SAMPLE_HISTORY),
    "explain_failures": (job_reports, job_sql.EXPLAIN_FAILURES),
    "run_manifest": (job_reports, job_sql.RUN_MANIFEST),
    "job_status": (job_reports, job_sql.JOB_STATUS),
    "job_progress": (job_reports, job_sql.JOB_PROGRESS),
    "job_artifacts": (job_reports, job_sql.JOB_ARTIFACTS),
    "job_logs": (job_reports, job_sql.JOB_LOGS),
    "resume_conversion": (job_reports, job_sql.RESUME_CONVERSION),
    "job_turnaround": (job_reports, job_sql.JOB_TURNAROUND),
    "run_failure_rate_weekly": (job_reports, job_sql.RUN_FAILURE_RATE_WEEKLY),
    "overlapping_instrument_runs": (job_reports, job_sql.OVERLAPPING_INSTRUMENT_RUNS),
    "previous_conversion": (job_reports, job_sql.PREVIOUS_CONVERSION),
    "experiment_sample_changes": (job_reports, job_sql.EXPERIMENT_SAMPLE_CHANGES),
    "late_events": (job_reports, job_sql.LATE_EVENTS),
    "job_activity_sessions": (job_reports, job_sql.JOB_ACTIVITY_SESSIONS),
    "quality_by_cycle": (quality_jobs, quality_sql.QUALITY_BY_CYCLE),
    "base_composition_by_cycle": (quality_jobs, quality_sql.BASE_COMPOSITION_BY_CYCLE),
    "pass_filter_by_tile": (quality_jobs, quality_sql.PASS_FILTER_BY_TILE),
    "tile_quality_outliers": (quality_jobs, quality_sql.TILE_QUALITY_OUTLIERS),
    "ingest_clusters": (quality_jobs, quality_sql.INGEST_CLUSTERS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    module, sql = CASES[name]
    assert_same_rows(getattr(module, name)(spark, tables_dir), tables_dir, sql)
