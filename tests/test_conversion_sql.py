"""Conversion jobs and their reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from seqdock.plans import conversion_sql, quality_jobs
from tests.compare import assert_same_rows


def test_unknown_barcode_families(spark, medium_dir):
    assert_same_rows(
        quality_jobs.unknown_barcode_families(spark, medium_dir), medium_dir, conversion_sql.UNKNOWN_BARCODE_FAMILIES
    )
