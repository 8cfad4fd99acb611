"""Readers for the facility tables.

Each table is one parquet dataset ``<base_dir>/<name>.parquet``.  Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
Tables whose rows may be delivered more than once (``run_events``,
``file_entries``) have a reader that keeps one copy per identifying key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACILITY_TABLES = (
    "instruments",
    "job_requests",
    "meta_files",
    "run_folders",
    "clusters",
    "run_events",
    "file_entries",
    "tile_metrics",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def distinct_events(run_events: DataFrame) -> DataFrame:
    """One row per event_id: replays repeat the whole row, so any copy will do."""
    return run_events.dropDuplicates(["event_id"])


def distinct_entries(file_entries: DataFrame) -> DataFrame:
    """One row per listed entry: a re-crawl repeats the whole row."""
    return file_entries.dropDuplicates(["entry_id"])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).clusters``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FACILITY_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
