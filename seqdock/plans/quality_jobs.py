"""Quality-control and demultiplexing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqdock.operators import demux_reports as dr
from seqdock.operators import conversion, duplicate_spots, foreign_barcodes, quality, recalibration, sample_shares, sheets
from seqdock.plans.context import Facility
from seqdock.session import work_path


def quality_by_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_by_cycle(Facility(spark, tables_dir).tables.clusters)


def approx_quality_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_quantiles(Facility(spark, tables_dir).tables.clusters)


def base_composition_by_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.base_composition_by_cycle(Facility(spark, tables_dir).tables.clusters)


def pass_filter_by_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.pass_filter_by_tile(Facility(spark, tables_dir).tables.clusters)


def tile_quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.tile_quality_outliers(Facility(spark, tables_dir).tables.clusters)


def ingest_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate clusters, store clean and quarantined rows, and report each cluster."""
    fac = Facility(spark, tables_dir)
    return quality.ingest_clusters(fac.tables.clusters, fac.tables.run_folders)


def demux_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.demux_report(Facility(spark, tables_dir).demux)


def sample_read_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads per sample and run with every job demultiplexed at one mismatch."""
    return dr.sample_read_counts(Facility(spark, tables_dir).demuxed(fixed_level=1))


def index_mismatch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.index_mismatch_profile(Facility(spark, tables_dir).demux)


def index_hopping_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return dr.index_hopping_pairs(fac.demux, fac.demux_samples)


def undetermined_barcodes_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.undetermined_barcodes_top(Facility(spark, tables_dir).demux)


def approx_distinct_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.approx_distinct_barcodes(Facility(spark, tables_dir).demux)


def approx_top_unknown_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.approx_top_unknown_barcodes(Facility(spark, tables_dir).demux)


def unknown_barcode_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.unknown_barcode_families(Facility(spark, tables_dir).demux)


def lane_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return dr.lane_balance(fac.demux, fac.demux_samples)


def gc_content_by_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.gc_content_by_sample(Facility(spark, tables_dir).demux)


def duplicate_read_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.duplicate_read_rate(Facility(spark, tables_dir).demux)


def approx_duplicate_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.approx_duplicate_rate(Facility(spark, tables_dir).demux)


def overrepresented_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.overrepresented_sequences(Facility(spark, tables_dir).demux)


def mean_quality_by_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.mean_quality_by_sample(Facility(spark, tables_dir).demux)


def adapter_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return dr.adapter_content(fac.demux, sheets.sheet_settings(fac.sheet_lines))


def find_swapped_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose barcodes fit another job's sheet better than their own."""
    fac = Facility(spark, tables_dir)
    return foreign_barcodes.find_swapped_sheets(fac.tables.clusters, fac.tables.run_folders, fac.sample_rows)


def index_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undetermined clusters with barcodes of the previous run on the same instrument."""
    fac = Facility(spark, tables_dir)
    return foreign_barcodes.index_carryover(fac.demux, fac.tables.run_folders, fac.demux_samples)


def estimate_sample_shares(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sample's share of a run, from all index reads and their qualities.

    Also writes each cluster's most probable sample to ``out_dir``, by default in the shared work folder.
    """
    fac = Facility(spark, tables_dir)
    runs = fac.tables.run_folders.select("run_name", "job_id")
    return sample_shares.estimate_sample_shares(fac.segmented, fac.demux_samples, runs, out_dir or work_path(spark, "probable-samples"))


def optical_duplicates(spark: SparkSession, tables_dir: str, clusters: DataFrame | None = None) -> DataFrame:
    """Duplicates from one spot read twice, told from others; ``clusters`` replaces the table of that name."""
    fac = Facility(spark, tables_dir)
    segmented = fac.segmented if clusters is None else conversion.cut_segments(clusters, fac.layouts)
    return duplicate_spots.optical_duplicates(fac.demuxed(segmented=segmented))


def recalibrate_qualities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualities of all clusters, corrected by the errors found in known barcodes."""
    fac = Facility(spark, tables_dir)
    return recalibration.recalibrate_qualities(fac.tables.clusters, fac.demux, fac.demux_samples, fac.tables.run_folders)
