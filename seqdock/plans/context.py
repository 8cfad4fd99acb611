"""Shared derivations over one folder of facility tables.

Many jobs start from the same derived tables (the chosen sheet of each job, its
lines and samples, the effective options).  ``Facility`` builds each of them
once per call as a lazy DataFrame so the plans stay declarative.

The parsed sample rows are checkpointed once. Run layouts, demultiplexing options
the barcode lookup (three short rows a sample at most) and sample names are written
once and read back, so their size is known: small ones are broadcast, and
clusters then meet them without a shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.operators import catalog, conversion, jobs, sheets
from seqdock.operators.fastq_io import publish_fastq, write_fastq
from seqdock.session import cut_lineage, lookup_table
from seqdock.sources.tables import Tables


class Facility:
    def __init__(self, spark: SparkSession, tables_dir: str, lenient_sheets: bool = False):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.lenient_sheets = lenient_sheets

    @cached_property
    def jobs(self) -> DataFrame:
        return self.tables.job_requests

    @cached_property
    def chosen_sheets(self) -> DataFrame:
        return sheets.choose_sheets(self.jobs, self.tables.meta_files)

    @cached_property
    def sheet_lines(self) -> DataFrame:
        return sheets.sheet_lines(self.chosen_sheets, lenient=self.lenient_sheets)

    @cached_property
    def sample_rows(self) -> DataFrame:
        return cut_lineage(sheets.sample_rows(self.sheet_lines))

    @cached_property
    def sample_infos(self) -> DataFrame:
        return sheets.sample_infos(self.sample_rows)

    @cached_property
    def runs(self) -> DataFrame:
        return catalog.discover_runs(self.jobs, self.tables.file_entries)

    @cached_property
    def files_by_sample(self) -> DataFrame:
        return catalog.fastq_files_by_sample(self.jobs, self.sample_infos, self.tables.file_entries)

    @cached_property
    def undetermined(self) -> DataFrame:
        return catalog.undetermined_files(self.jobs, self.tables.file_entries)

    @cached_property
    def merge_plan(self) -> DataFrame:
        return catalog.lane_merge_plan(self.files_by_sample, self.undetermined)

    @cached_property
    def counted_events(self) -> DataFrame:
        return jobs.counted_events(self.jobs, self.runs, self.tables.run_events)

    @cached_property
    def status(self) -> DataFrame:
        return jobs.job_status(self.jobs, self.runs, self.tables.run_events)

    @cached_property
    def previous(self) -> DataFrame:
        return jobs.previous_conversion(self.jobs)

    @cached_property
    def options(self) -> DataFrame:
        return conversion.resolve_options(self.jobs, self.chosen_sheets)

    @cached_property
    def levels(self) -> DataFrame:
        return self.options.select("job_id", conversion.mismatch_level(F.col("mismatches")).alias("m"))

    @cached_property
    def layouts(self) -> DataFrame:
        lengths = conversion.first_barcode_lengths(self.sample_rows)
        return lookup_table(conversion.run_layouts(self.jobs, self.tables.run_folders, self.options, lengths), "run-layouts")

    @cached_property
    def segmented(self) -> DataFrame:
        return conversion.cut_segments(self.tables.clusters, self.layouts)

    @cached_property
    def demux_samples(self) -> DataFrame:
        return conversion.demux_samples(self.sample_rows)

    @cached_property
    def sample_names(self) -> DataFrame:
        return lookup_table(self.demux_samples.select("job_id", "sample_no", "sample_id", "sample_name", "project"), "sample-names")

    def demuxed(self, fixed_level: int | None = None, segmented: DataFrame | None = None) -> DataFrame:
        """Demultiplexed clusters with segments; ``fixed_level`` overrides every job's level."""
        levels = self.levels
        if fixed_level is not None:
            levels = levels.select("job_id", F.lit(fixed_level).alias("m"))
        jobs = lookup_table(conversion.demux_jobs(self.demux_samples, levels), "demux-jobs")
        lookup = lookup_table(conversion.barcode_lookup(self.demux_samples, jobs), "barcode-lookup")
        return conversion.demultiplex(
            self.segmented if segmented is None else segmented, jobs, lookup, self.sample_names, conversion.length_slots(jobs)
        )

    @cached_property
    def demux(self) -> DataFrame:
        return self.demuxed()

    def convert(
        self, out_dir: str, runs: DataFrame | None = None, publish_root: str | None = None, hold_back: bool = True
    ) -> DataFrame:
        """Cut, assign and write the reads of every discovered run of a raw job.

        Returns a row for each written file, and one for each run without any.
        ``status`` is ``converted``, ``held_back`` (the job's sheet has the listed
        ``issues``) or ``no_reads`` (no cluster gives a record). Without
        ``hold_back``, jobs with issues are converted too. ``runs`` (job_id,
        run_name) limits the work, e.g. to those that a resume lists. With
        ``publish_root`` files move into each job's output tree below that folder.
        """
        issues = sheets.validate_sample_sheets(
            self.jobs, self.chosen_sheets, self.sample_rows, self.sheet_lines, self.tables.run_folders
        ).groupBy("job_id").agg(F.array_sort(F.collect_set("issue")).alias("issues"))
        todo = jobs.raw_runs(self.jobs, self.runs) if runs is None else runs
        todo = todo.select("job_id", "run_name").distinct().join(issues, "job_id", "left").withColumn(
            "held_back", F.lit(hold_back) & F.col("issues").isNotNull()
        )
        todo = lookup_table(todo, "runs-to-convert")
        segmented = self.segmented.join(todo.filter("not held_back"), ["job_id", "run_name"], "left_semi")
        files = write_fastq(conversion.fastq_records(self.demuxed(segmented=segmented)), out_dir, self.run_sizes)
        if publish_root is not None:
            files = publish_fastq(files, self.demux_samples, self.jobs, publish_root)
        status = F.when(F.col("held_back"), "held_back").when(F.col("path").isNull(), "no_reads").otherwise("converted")
        return todo.join(files, ["job_id", "run_name"], "left").select(
            "job_id", "run_name", status.alias("status"), F.coalesce("issues", F.array().cast("array<string>")).alias("issues"),
            "sample_no", "read_label", "path", "bytes",
        )

    @cached_property
    def run_sizes(self) -> DataFrame:
        """Clusters per run, from the run column alone."""
        return self.tables.clusters.groupBy("run_name").agg(F.count("*").alias("clusters"))
