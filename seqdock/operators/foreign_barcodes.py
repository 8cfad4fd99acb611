"""Barcodes where they don't belong: runs with another job's samples, and leftovers of the previous run.

Clusters are first counted by their index sequence. These counts then meet barcodes
of equal length, by an equi-join for each length that barcodes have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqdock.session import lookup_table, stored


def _beginnings(text: Column, barcodes: DataFrame) -> Column:
    """The text's beginnings of all lengths that ``barcode`` has (at most the cycles of an index read)."""
    lengths = sorted(r[0] for r in barcodes.select(F.length("barcode")).distinct().collect())
    found = [F.when(F.length(text) >= n, F.left(text, F.lit(n))) for n in lengths]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def sheet_barcodes(sample_rows: DataFrame) -> DataFrame:
    """Distinct first barcodes of each sheet, without those that begin with another one of it.

    So a cluster's index begins with one barcode of a sheet at most.
    """
    own = stored(
        sample_rows.select("job_id", F.col("fields")["index"].alias("barcode")).filter("barcode != ''").distinct(), "sheet-barcodes"
    )
    shorter = F.transform(F.sequence(F.lit(1), F.length("barcode") - 1), lambda n: F.left(F.col("barcode"), n))
    inner = own.filter(F.length("barcode") > 1).select("job_id", "barcode", F.explode(shorter).alias("begins"))
    longer = inner.join(own.select("job_id", F.col("barcode").alias("begins")), ["job_id", "begins"], "left_semi")
    return own.join(longer.select("job_id", "barcode").distinct(), ["job_id", "barcode"], "left_anti")


def index_counts(clusters: DataFrame, run_folders: DataFrame) -> DataFrame:
    """How many passing clusters of each run have which first index read, of so many ``cycles``."""
    place = F.array_position("index_read", True).cast("int")
    before = F.aggregate(F.slice("read_cycles", F.lit(1), place - 1), F.lit(0), lambda total, c: total + c)
    runs = run_folders.filter(F.col("read_cycles").isNotNull() & (place > 0)).select(
        "run_name", "job_id", (before + 1).alias("start"), F.try_element_at("read_cycles", place).alias("cycles")
    )
    runs = lookup_table(runs, "index-reads")
    return stored(
        clusters.filter(F.coalesce("passed_filter", F.lit(True)))
        .join(runs, "run_name")
        .groupBy("run_name", "job_id", "cycles", F.substring("bases", F.col("start"), F.col("cycles")).alias("index"))
        .agg(F.count("*").alias("n")),
        "index-counts",
    )


def find_swapped_sheets(clusters: DataFrame, run_folders: DataFrame, sample_rows: DataFrame) -> DataFrame:
    """Per run, how many clusters its own sheet fits, and the other job's sheet that fits most."""
    counts = index_counts(clusters, run_folders)
    barcodes = stored(sheet_barcodes(sample_rows), "competing-barcodes")
    by_barcode = (
        counts.select("run_name", "n", F.explode(_beginnings(F.col("index"), barcodes)).alias("barcode"))
        .groupBy("run_name", "barcode").agg(F.sum("n").alias("n"))
    )
    fits = by_barcode.join(barcodes.withColumnRenamed("job_id", "sheet"), "barcode").groupBy("run_name", "sheet").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("run_name", "job_id").agg(F.sum("n").alias("clusters"))
    own = F.col("sheet") == F.col("job_id")
    best = F.min(F.when(~own, F.struct((-F.col("n")).alias("less"), F.col("sheet").alias("sheet"))))
    return (
        totals.join(fits, "run_name", "left")
        .groupBy("run_name", "job_id", "clusters")
        .agg(F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("own_fit"), best.alias("best"))
        .withColumn("best_fit", F.coalesce(-F.col("best.less"), F.lit(0)))
        .select(
            "run_name", "job_id", "clusters", "own_fit", F.col("best.sheet").alias("best_job_id"), "best_fit",
            ((F.col("best_fit") > F.col("own_fit")) & (2 * F.col("best_fit") > F.col("clusters"))).alias("suspect"),
        )
    )


def previous_runs(run_folders: DataFrame) -> DataFrame:
    """Each run's previous run on its instrument, and that run's job."""
    starts = run_folders.groupBy("instrument", "started_at").agg(F.max(F.struct("run_name", "job_id")).alias("last"))
    before = F.lag("last").over(Window.partitionBy("instrument").orderBy("started_at"))
    return run_folders.select("run_name", "instrument", "started_at").join(
        starts.withColumn("before", before), ["instrument", "started_at"]
    ).filter("before is not null").select(
        "run_name", F.col("before.run_name").alias("previous_run"), F.col("before.job_id").alias("previous_job")
    )


def index_carryover(demuxed: DataFrame, run_folders: DataFrame, samples: DataFrame) -> DataFrame:
    """Share of each run's undetermined clusters that carry a barcode of the previous run's job."""
    index = lambda k: F.try_element_at(F.filter("segs", lambda s: s["kind"] == "index"), F.lit(k))["seq"]
    counts = stored(
        demuxed.filter("sample_no = 0")
        .groupBy("run_name", F.coalesce(index(1), F.lit("")).alias("index1"), index(2).alias("index2"))
        .agg(F.count("*").alias("n")),
        "undetermined-indexes",
    )
    previous = lookup_table(previous_runs(run_folders), "previous-runs")
    known = stored(
        samples.filter("bc1 != ''").select(F.col("job_id").alias("previous_job"), F.col("bc1").alias("barcode"), "bc2").distinct(),
        "sample-barcodes",
    )
    carried = (
        counts.join(previous, "run_name")
        .withColumn("barcode", F.explode(_beginnings(F.col("index1"), known)))
        .join(known, ["previous_job", "barcode"])
        .filter((F.col("bc2") == "") | F.col("index2").isNull() | F.col("index2").startswith(F.col("bc2")))
        .select("run_name", "index1", "index2", "n").distinct()
        .groupBy("run_name").agg(F.sum("n").alias("carried"))
    )
    return (
        counts.groupBy("run_name").agg(F.sum("n").alias("undetermined"))
        .join(previous, "run_name")
        .join(carried, "run_name", "left")
        .withColumn("carried", F.coalesce("carried", F.lit(0)))
        .select("run_name", "previous_run", "undetermined", "carried", (100.0 * F.col("carried") / F.col("undetermined")).alias("carried_pct"))
    )
