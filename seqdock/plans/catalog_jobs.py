"""File-catalog jobs over the listing of raw folders and output trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.operators import catalog
from seqdock.operators.fastq_io import concat_targets
from seqdock.plans.context import Facility
from seqdock.session import stored, work_path
from seqdock.sources.folders import list_folders


def discover_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run folders directly in each job's raw folder."""
    return Facility(spark, tables_dir).runs


def produced_fastq_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return catalog.produced_fastq_files(fac.jobs, fac.sample_rows, fac.tables.file_entries)


def merged_fastq_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return catalog.merged_fastq_files(fac.jobs, fac.sample_rows, fac.tables.file_entries)


def fastq_files_by_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Facility(spark, tables_dir).files_by_sample.drop("root", "folder")


def undetermined_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Facility(spark, tables_dir).undetermined.drop("root")


def lane_merge_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Facility(spark, tables_dir).merge_plan


def merge_lane_files(spark: SparkSession, tables_dir: str, files_root: str | None = None) -> DataFrame:
    """Merge lane files into one file per target, and report every target.

    The listing may describe another machine's files. ``files_root`` is the folder
    below which they can be read here (``""`` if their paths hold as they are):
    targets are then written, and ``status`` tells which ones were. Without it,
    ``status`` tells which ones may be written.
    """
    fac = Facility(spark, tables_dir)
    report = catalog.merge_report(fac.merge_plan, fac.tables.file_entries)
    if files_root is None:
        return report
    report = stored(report, "merge-report")
    here = lambda path: F.concat(F.lit(files_root), path)
    todo = report.select(here(F.col("target")).alias("target"), F.transform("sources", here).alias("sources"), "status")
    done = stored(concat_targets(todo), "merged-targets").filter("written").select(F.col("target").alias("_written"))
    return report.join(done, F.col("status") & (here(report["target"]) == done["_written"]), "left").select(
        *(c for c in report.columns if c != "status"), F.col("_written").isNotNull().alias("status")
    )


def pair_read_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mates of each sample, also written as one CSV sheet per job.

    The sheets lie in ``out_dir/job_id=...``, by default in the shared work folder.
    """
    pairs = stored(catalog.pair_read_files(Facility(spark, tables_dir).files_by_sample), "read-pairs")
    sheet = pairs.select("job_id", F.col("sample_name").alias("sample"), "fastq_1", "fastq_2", "run_name", "unit")
    sheet.repartition("job_id").sortWithinPartitions("job_id", "sample", "run_name", "unit").write.partitionBy("job_id").option(
        "header", True
    ).csv(out_dir or work_path(spark, "input-sheets"))
    return pairs


def samples_missing_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return catalog.samples_missing_outputs(
        fac.jobs, fac.sample_infos, fac.tables.file_entries, fac.files_by_sample
    )


def orphan_output_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return catalog.orphan_output_folders(fac.jobs, fac.sample_rows, fac.tables.file_entries)


def match_orphan_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely samples of output folders that no sheet names."""
    fac = Facility(spark, tables_dir)
    return catalog.match_orphan_folders(fac.jobs, fac.sample_rows, fac.tables.file_entries)


def runs_without_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return catalog.runs_without_outputs(fac.jobs, fac.runs, fac.tables.file_entries)


def storage_by_project_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return catalog.storage_by_project_rollup(fac.jobs, fac.tables.file_entries)


def crawl_job_folders(spark: SparkSession, jobs: DataFrame, base: str = "") -> DataFrame:
    """Everything that really lies in the raw and output folders of ``jobs`` below ``base``, stored as a table."""
    roots = jobs.select(F.explode(F.array("raw_dir", "output_dir")).alias("root"))
    listing = list_folders(roots, base, once=True).select("path", "parent", "name", "is_dir", "size")
    return stored(listing, "folder-listing")
