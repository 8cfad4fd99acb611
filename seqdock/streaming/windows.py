"""Hourly run-outcome counts from the event stream, behind a watermark.

An event is dropped when its emission time is earlier than the greatest
emission time of all events that arrived before it, minus the delay.  Spark's
built-in watermark only advances between micro-batches, so two events of one
batch never see each other; to apply the rule per event, each micro-batch is
handled in ``foreachBatch``:

1. keep the first delivery of every event id in the batch;
2. take the running maximum of emission times in arrival order (a
   range-partitioned scan, so a large batch is not one task) and combine it
   with the maximum carried from earlier batches;
3. drop events behind that watermark, and replays of events already counted;
4. add the kept events to their one-hour windows;
5. emit the windows whose end the watermark has passed. No later event can fall
   into them.

State lives in batch-keyed tables (:mod:`seqdock.streaming.store`). Each batch
writes all the state that the next one needs: the carried maximum, the ids counted
within the delay, and the open windows. So a batch reads only the one before it,
and a replayed batch rewrites its own rows and changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seqdock.operators.scan import ordered_scan
from seqdock.streaming import store

MICROS_PER_HOUR = 3600 * 1_000_000
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("events", T.LongType()),
        T.StructField("failures", T.LongType()),
        T.StructField("emitted", T.BooleanType()),
    ]
)
HIGH_SCHEMA = T.StructType([T.StructField("high", T.LongType())])
COUNTED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("t", T.LongType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("new", T.BooleanType()),
    ]
)


def _paths(table_dir: str) -> tuple[str, str, str]:
    base = table_dir.rstrip("/")
    return f"{base}/windows", f"{base}/high", f"{base}/counted"


def create_tables(spark: SparkSession, table_dir: str) -> None:
    windows, high, counted = _paths(table_dir)
    store.create(spark, windows, WINDOW_SCHEMA)
    store.create(spark, high, HIGH_SCHEMA)
    store.create(spark, counted, COUNTED_SCHEMA)


def apply_batch(
    batch: DataFrame, batch_id: int, table_dir: str, delay_hours: float = 2.0, width_hours: float = 1.0
) -> None:
    spark = batch.sparkSession
    windows_path, high_path, counted_path = _paths(table_dir)
    delay = int(delay_hours * MICROS_PER_HOUR)
    width = int(width_hours * MICROS_PER_HOUR)

    carried = store.read_batch(spark, high_path, batch_id - 1).first()
    prev_high = carried["high"] if carried else None

    arrivals = batch.select(
        "event_id",
        "exit_code",
        F.unix_micros("emitted_at").alias("t"),
        F.unix_micros("received_at").alias("r"),
    )
    first = arrivals.groupBy("event_id").agg(
        F.min_by(F.struct("exit_code", "t", "r"), F.struct("r", "event_id")).alias("e")
    ).select("event_id", "e.exit_code", "e.t", "e.r")
    scanned = ordered_scan(first, [], ["r", "event_id"], "t", "max", "seen", exclusive=True)
    high_before = F.greatest(F.col("seen"), F.lit(prev_high).cast("long"))
    in_time = scanned.filter(high_before.isNull() | (F.col("t") >= high_before - delay))

    batch_high = first.agg(F.max("t").alias("m")).first()["m"]
    high = max((h for h in (prev_high, batch_high) if h is not None), default=None)
    store.write_batch(spark.createDataFrame([(high,)], HIGH_SCHEMA), high_path, batch_id)
    passed = lambda time: F.coalesce(time <= F.lit(high).cast("long") - delay, F.lit(False))

    earlier = store.read_batch(spark, counted_path, batch_id - 1)
    failed = ~F.coalesce(F.col("exit_code") == 0, F.lit(False))
    kept = in_time.join(earlier.select("event_id"), "event_id", "left_anti").select(
        "event_id", "t", failed.alias("failed"), F.lit(True).alias("new")
    )
    still_needed = earlier.filter(~passed(F.col("t"))).withColumn("new", F.lit(False))
    store.write_batch(kept.unionByName(still_needed), counted_path, batch_id)

    counts = (
        store.read_batch(spark, counted_path, batch_id).filter("new")
        .groupBy(F.timestamp_micros(F.floor(F.col("t") / width) * width).alias("window_start"))
        .agg(F.count("*").alias("events"), F.count_if("failed").alias("failures"))
    )
    open_before = store.read_batch(spark, windows_path, batch_id - 1).filter("not emitted").drop("emitted")
    merged = open_before.unionByName(counts).groupBy("window_start").agg(
        F.sum("events").alias("events"), F.sum("failures").alias("failures")
    )
    ends = F.unix_micros("window_start") + width
    store.write_batch(merged.withColumn("emitted", passed(ends)), windows_path, batch_id)


def end_input(spark: SparkSession, table_dir: str) -> None:
    """Emit the windows still open after the last batch.

    They are written as the next batch. Should the stream go on after all, that
    batch takes their place, and they are emitted when the watermark passes them.
    """
    windows_path, high_path, _ = _paths(table_dir)
    last = store.read_all(spark, high_path).agg(F.max(store.BATCH_COLUMN).alias("b")).first()["b"]
    if last is not None:
        left = store.read_batch(spark, windows_path, last).filter("not emitted")
        store.write_batch(left.withColumn("emitted", F.lit(True)), windows_path, last + 1)


def start_hourly_outcomes(
    events: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    delay_hours: float = 2.0,
) -> StreamingQuery:
    create_tables(events.sparkSession, table_dir)
    writer = (
        events.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, table_dir, delay_hours))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def hourly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every emitted window, once each."""
    windows_path, _, _ = _paths(table_dir)
    return store.read_all(spark, windows_path).filter("emitted").select("window_start", "events", "failures")
