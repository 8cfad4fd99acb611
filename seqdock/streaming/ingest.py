"""Append each distinct run event once to an events table, counting replays.

Two streaming queries read the same event source:

* ``events``: ``dropDuplicates(event_id)`` into a parquet file sink.  The file
  sink's commit log and the checkpoint make the append exactly-once across
  restarts; the de-duplication state holds one key per event id (use the
  RocksDB state store provider for large streams).
* ``deliveries``: a running count per event id in update mode; each
  micro-batch stores the new counts of ids delivered more than once, keyed by
  batch id.

The events table is the file sink's output joined with the newest delivery
count of each replayed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seqdock.streaming import store

EVENT_COLUMNS = (
    "event_id", "job_id", "run_name", "attempt", "exit_code", "stdout", "stderr", "emitted_at", "received_at",
)
DELIVERY_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("deliveries", T.LongType())]
)


def _paths(table_dir: str) -> tuple[str, str, str, str]:
    base = table_dir.rstrip("/")
    return f"{base}/events", f"{base}/deliveries", f"{base}/_checkpoints/events", f"{base}/_checkpoints/deliveries"


def _trigger(writer, available_now: bool, processing_time: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)


def start_ingest(
    events: DataFrame, table_dir: str, available_now: bool = False, processing_time: str = "1 minute"
) -> list[StreamingQuery]:
    """Start the two queries that maintain the events table below ``table_dir``."""
    spark = events.sparkSession
    events_path, deliveries_path, events_ckpt, deliveries_ckpt = _paths(table_dir)
    store.create(spark, deliveries_path, DELIVERY_SCHEMA)
    distinct = events.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])
    first = _trigger(
        distinct.writeStream.format("parquet")
        .option("path", events_path)
        .option("checkpointLocation", events_ckpt)
        .outputMode("append"),
        available_now,
        processing_time,
    ).start()
    counts = events.groupBy("event_id").agg(F.count("*").alias("deliveries"))
    second = _trigger(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", deliveries_ckpt)
        .foreachBatch(
            lambda df, batch_id: store.write_batch(df.filter(F.col("deliveries") > 1), deliveries_path, batch_id)
        ),
        available_now,
        processing_time,
    ).start()
    return [first, second]


def events_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored events: one row per event id with ``duplicates`` (extra deliveries)."""
    events_path, deliveries_path, _, _ = _paths(table_dir)
    stored = spark.read.schema(
        "event_id bigint, job_id string, run_name string, attempt int, exit_code int, stdout string, "
        "stderr string, emitted_at timestamp, received_at timestamp"
    ).parquet(events_path)
    counts = store.read_latest(spark, deliveries_path, ["event_id"])
    return stored.join(counts, "event_id", "left").select(
        *EVENT_COLUMNS,
        (F.coalesce(F.col("deliveries"), F.lit(1)) - 1).cast("int").alias("duplicates"),
    )
