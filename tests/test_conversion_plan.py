"""The clusters table meets its lookups where it lies."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from seqdock.operators import conversion
from seqdock.plans.context import Facility
from seqdock.session import BROADCAST_BYTES, stored


def test_clusters_are_not_shuffled_before_they_are_counted(spark, medium_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")  # as if clusters were far too large
    try:
        plan = Facility(spark, medium_dir).demux._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_lookups_of_half_a_million_samples_are_still_broadcast(spark):
    """Made-up sheets of 100 samples with random barcodes; half of the jobs allow two mismatches."""
    jobs = spark.createDataFrame([(i, str(uuid.uuid4()), 1 + i % 2) for i in range(5000)], "job int, job_id string, m int")
    letters = [F.element_at(F.array(*map(F.lit, "ACGT")), F.floor(F.rand(seed) * 4).cast("int") + 1) for seed in range(16)]
    samples = jobs.join(spark.range(100).select((F.col("id") + 1).cast("int").alias("sample_no")), F.lit(True)).select(
        "job_id", "sample_no", F.concat(*letters[:8]).alias("bc1"), F.concat(*letters[8:]).alias("bc2")
    )
    lookup = stored(conversion.barcode_lookup(samples, jobs), "lookup")
    assert int(str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= BROADCAST_BYTES


def tasks_with_rows(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_sheets_are_parsed_by_many_tasks(spark, medium_dir):
    assert tasks_with_rows(Facility(spark, medium_dir).sheet_lines) > 1


def test_masks_are_parsed_by_many_tasks(spark, medium_dir):
    fac = Facility(spark, medium_dir)
    lengths = conversion.first_barcode_lengths(fac.sample_rows)
    assert tasks_with_rows(conversion.run_layouts(fac.jobs, fac.tables.run_folders, fac.options, lengths)) > 1
