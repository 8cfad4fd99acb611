"""A stored table of job statuses, merged with one batch of run outcome events after another.

The store holds ``outcomes``, the best outcome so far of every (job, run), and
``status``, a row for every job with an outcome. A batch reads the tables that the
one before it left and writes them anew in the other of two places, so it never reads
further back. It merges outcomes by the same rule as the batch report (highest attempt,
then latest emission, then largest event id). Replayed events and replayed batches
therefore change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqdock.operators.jobs import status_from_outcomes
from seqdock.streaming import store

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("exit_code", T.IntegerType()),
    ]
)
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("completed", T.IntegerType()),
        T.StructField("failed", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)
RUN_KEYS = ["job_id", "run_name"]


def _paths(store_dir: str) -> tuple[str, str]:
    base = store_dir.rstrip("/")
    return f"{base}/outcomes", f"{base}/status"


def create_store(spark: SparkSession, store_dir: str) -> None:
    outcomes, status = _paths(store_dir)
    store.create(spark, outcomes, OUTCOME_SCHEMA)
    store.create(spark, status, STATUS_SCHEMA)


def _best(df: DataFrame) -> DataFrame:
    pick = F.max_by(
        F.struct("exit_code", "attempt", "emitted_at", "event_id"),
        F.struct("attempt", "emitted_at", "event_id"),
    )
    return df.groupBy(*RUN_KEYS).agg(pick.alias("o")).select(
        *RUN_KEYS, "o.attempt", "o.emitted_at", "o.event_id", "o.exit_code"
    )


def apply_batch(batch: DataFrame, batch_id: int, raw_runs: DataFrame, store_dir: str) -> None:
    """Merge one batch of events into the store.

    ``raw_runs`` (job_id, run_name) are the discovered runs of raw jobs; events of
    other runs are ignored. Batches are numbered 0, 1, ...; the last one can be applied again.
    """
    spark = batch.sparkSession
    outcomes_path, status_path = _paths(store_dir)
    counted = batch.select(*RUN_KEYS, "attempt", "emitted_at", "event_id", "exit_code").join(
        raw_runs, RUN_KEYS, "left_semi"
    )
    earlier = store.read_batch(spark, outcomes_path, store.place(batch_id - 1)).select(*OUTCOME_SCHEMA.fieldNames())
    store.write_batch(_best(earlier.unionByName(counted)), outcomes_path, store.place(batch_id))

    known = store.read_batch(spark, outcomes_path, store.place(batch_id)).withColumn(
        "success", F.coalesce(F.col("exit_code") == 0, F.lit(False))
    )
    status = status_from_outcomes(raw_runs.join(known.select("job_id").distinct(), "job_id", "left_semi"), known)
    store.write_batch(status.select(*STATUS_SCHEMA.fieldNames()), status_path, store.place(batch_id))


def status_after(spark: SparkSession, store_dir: str, batch_id: int) -> DataFrame:
    """The status table as batch ``batch_id``, the last or the one before it, left it."""
    return store.read_batch(spark, _paths(store_dir)[1], store.place(batch_id))
