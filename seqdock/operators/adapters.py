"""Cutting sequencing adapters off reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.functions.text import ctrl_trim

# Letters in which a read and an adapter must agree.
LEAST_OVERLAP = 3


def job_adapters(settings: DataFrame) -> DataFrame:
    """``a1`` and ``a2`` of each job with an adapter: that of its first read, and of later ones."""
    value = lambda key: F.max(F.when(F.col("key") == key, ctrl_trim(F.col("value"))))
    return settings.groupBy("job_id").agg(value("Adapter").alias("a1"), value("AdapterRead2").alias("second")).filter(
        "a1 != ''"
    ).select("job_id", "a1", F.coalesce(F.nullif("second", F.lit("")), "a1").alias("a2"))


def kept_length(seq: Column, adapter: Column) -> Column:
    """Letters before the adapter, which may be cut off by the read's end."""
    whole = F.position(adapter, seq)
    most = F.least(F.length(seq), F.length(adapter) - 1)
    overlaps = F.when(most >= LEAST_OVERLAP, F.sequence(F.lit(LEAST_OVERLAP), most))
    longest = F.array_max(F.filter(overlaps, lambda n: F.right(seq, n) == F.left(adapter, n)))
    return F.when((F.length(adapter) >= LEAST_OVERLAP) & (whole > 0), whole - 1).otherwise(
        F.length(seq) - F.coalesce(longest, F.lit(0))
    )


def trim_segments(demuxed: DataFrame, adapters: DataFrame) -> DataFrame:
    """Demultiplexed clusters of jobs with an adapter, their reads cut before it.

    Segments gain ``trimmed``, the letters removed; index segments stay whole.
    """

    def measure(segment: Column, i: Column) -> Column:
        reads_before = F.size(F.filter(F.slice("segs", F.lit(1), i), lambda s: s["kind"] == "read"))
        adapter = F.when(reads_before == 0, F.col("a1")).otherwise(F.col("a2"))
        keep = F.when(segment["kind"] == "read", kept_length(segment["seq"], adapter)).otherwise(F.length(segment["seq"]))
        return F.struct(segment.alias("whole"), keep.alias("keep"))

    def trim(measured: Column) -> Column:
        segment, keep = measured["whole"], measured["keep"]
        return F.struct(
            segment["read_no"].alias("read_no"), segment["kind"].alias("kind"),
            F.left(segment["seq"], keep).alias("seq"), F.left(segment["qual"], keep).alias("qual"),
            (F.length(segment["seq"]) - keep).alias("trimmed"),
        )

    # In two steps, since an expression used three times within one would be computed three times.
    cut = F.transform(F.transform("segs", measure), trim)
    return demuxed.join(adapters, "job_id").withColumn("segs", cut).drop("a1", "a2")


def trimmed_reads(trimmed: DataFrame) -> DataFrame:
    """One row per cluster and read."""
    reads = F.filter("segs", lambda s: s["kind"] == "read")
    return trimmed.select("cluster_id", "job_id", "run_name", "sample_no", F.explode(reads).alias("s")).select(
        "cluster_id", "job_id", "run_name", "sample_no", "s.read_no", "s.seq", "s.qual", "s.trimmed"
    )
