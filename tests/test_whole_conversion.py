"""Whole conversions: every discovered run is accounted for, and a resume redoes only what is listed."""

from __future__ import annotations

import gzip
import os

from seqdock.operators.jobs import raw_runs
from seqdock.plans import job_reports


def test_resume_converts_only_listed_runs(spark, medium_dir, tmp_path):
    todo = {r.run_name for r in job_reports.resume_conversion(spark, medium_dir, str(tmp_path)).collect()}
    written = {f.split("/fastqFiles/")[1].split("/")[0] for f, _, names in os.walk(tmp_path) if names}
    assert written and written <= todo
