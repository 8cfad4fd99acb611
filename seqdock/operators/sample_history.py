"""History of each experiment's samples, kept up to date as jobs arrive.

A version is a stretch of consecutive jobs of an experiment that list a sample id with the
same name, project and barcode. The history lies in two tables: ``closed`` versions, to
which every batch of jobs only adds, and ``newest``, the last version of each sample,
which says how a later job goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqdock.session import stored
from seqdock.streaming import store

VALUES = ["sample_name", "project", "barcode"]
KEYS = ["experiment", "sample_id"]
VERSION = (
    "experiment string, sample_id string, version int, sample_name string, project string, barcode string, "
    "first_job_id string, valid_from timestamp, valid_to timestamp"
)


def job_samples(sample_rows: DataFrame) -> DataFrame:
    """The values of every job's sample ids; of rows that repeat an id the first counts."""
    field = lambda name: F.try_element_at("fields", F.lit(name))
    values = F.struct(field("Sample_Name").alias("sample_name"), field("Sample_Project").alias("project"), field("index").alias("barcode"))
    rows = sample_rows.select("job_id", field("Sample_ID").alias("sample_id"), "row_no", values.alias("v"))
    return rows.filter("sample_id is not null").groupBy("job_id", "sample_id").agg(F.min_by("v", "row_no").alias("v")).select(
        "job_id", "sample_id", "v.*"
    )


def create_history(spark: SparkSession, path: str) -> None:
    for table in ("closed", "newest"):
        store.create(spark, f"{path}/{table}", spark.createDataFrame([], VERSION).schema)


def add_jobs(jobs: DataFrame, samples: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch of jobs, all submitted after those of earlier batches, to the history at ``path``.

    ``jobs`` has ``job_id``, ``experiment`` and ``submitted_at`` of jobs whose sheet has
    sample rows, ``samples`` what :func:`job_samples` returns. Batches are numbered 0, 1,
    ...; the last one can be added again after a failure.
    """
    spark = jobs.sparkSession
    before = store.read_batch(spark, f"{path}/newest", store.place(batch_id - 1))
    order = Window.partitionBy("experiment").orderBy("submitted_at", "job_id")
    numbered = stored(
        jobs.select("job_id", "experiment", "submitted_at", F.row_number().over(order).alias("n"), F.lead("submitted_at").over(order).alias("next_at")),
        "new-jobs",
    )
    first = numbered.filter("n = 1").select("experiment", F.col("submitted_at").alias("next_at"))
    # A version that was still open stands before the first new job, so a sample that stays the same just goes on.
    old = before.join(first, "experiment").select(
        *KEYS, *VALUES, "first_job_id", "valid_from", F.col("version").alias("old_version"),
        F.when(F.col("valid_to").isNull(), 0).otherwise(-1).alias("n"), F.coalesce("valid_to", "next_at").alias("next_at"),
    )
    new = numbered.join(samples, "job_id").select(
        *KEYS, *VALUES, F.col("job_id").alias("first_job_id"), F.col("submitted_at").alias("valid_from"), F.lit(None).cast("int").alias("old_version"), "n", "next_at"
    )
    own = Window.partitionBy(*KEYS).orderBy("n")
    same = F.lag("n").over(own) == F.col("n") - 1
    for value in VALUES:
        same = same & F.lag(value).over(own).eqNullSafe(F.col(value))
    marked = old.unionByName(new).withColumn("begins", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    marked = marked.withColumn("nth", F.sum("begins").over(own)).withColumn("old_version", F.max("old_version").over(own))
    versions = stored(
        marked.groupBy(*KEYS, "nth").agg(
            F.min_by(F.struct(*VALUES, "first_job_id", "valid_from", "old_version"), "n").alias("v"), F.max_by("next_at", "n").alias("valid_to"),
            F.min("n").alias("n"),
        ).select(
            *KEYS, (F.col("nth") + F.coalesce("v.old_version", F.lit(1)) - 1).cast("int").alias("version"), *(f"v.{c}" for c in VALUES),
            "v.first_job_id", "v.valid_from", "valid_to", (F.col("n") < 0).alias("closed_before"),
        ),
        "sample-versions",
    )
    columns = [part.split()[0] for part in VERSION.split(", ")]
    store.write_batch(versions.filter("valid_to is not null and not closed_before").select(columns), f"{path}/closed", batch_id)
    last = versions.groupBy(*KEYS).agg(F.max_by(F.struct(*(c for c in columns if c not in KEYS)), "version").alias("v")).select(*KEYS, "v.*")
    others = before.select(columns).join(first, "experiment", "left_anti")
    store.write_batch(others.unionByName(last.select(columns)), f"{path}/newest", store.place(batch_id))


def history(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """All versions up to a batch: those that have ended, and those that still hold."""
    columns = [part.split()[0] for part in VERSION.split(", ")]
    closed = store.read_all(spark, f"{path}/closed", before=batch_id + 1).select(columns)
    return closed.unionByName(store.read_batch(spark, f"{path}/newest", store.place(batch_id)).filter("valid_to is null").select(columns))
