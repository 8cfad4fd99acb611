"""Learned models over runs and tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqdock.operators import models, tile_faults
from seqdock.sources.tables import Tables, read_table


def run_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure probability of labelled held-out runs from a model trained on the others."""
    t = Tables(spark, tables_dir)
    return models.run_failure_model(t.run_folders, t.instruments, t.clusters, t.tile_metrics, t.run_events)


def tile_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly score and flag of every tile against learned normal tile profiles."""
    return models.tile_anomaly_model(Tables(spark, tables_dir).clusters)


def classify_tile_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely fault of every tile that wasn't inspected, or whose inspection is held out.

    Inspections of runs whose flowcell ends in a letter are learned from.
    """
    t = Tables(spark, tables_dir)
    learned = t.run_folders.filter(t.run_folders.flowcell.rlike("[A-Za-z]$"))
    return tile_faults.classify_tile_faults(t.tile_metrics, read_table(spark, tables_dir, "tile_inspections"), learned)
