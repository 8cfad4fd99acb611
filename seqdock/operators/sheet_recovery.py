"""Sample sheets rebuilt from the barcodes that a run's base calls show.

Index reads that begin with a sample's barcode are frequent, and the calls after the
barcode are arbitrary. So the barcode ends where frequent beginnings stop to foretell
their next call. Frequent sequences that are one call away from a far more frequent one
are reading errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqdock.operators.foreign_barcodes import index_counts
from seqdock.operators.logs import write_atomic
from seqdock.session import local_path, stored

#: Shorter sequences are frequent by chance in small runs.
SHORTEST = 5
#: A barcode has this many clusters at least ...
LEAST_CLUSTERS = 10
#: ... and this many times as many as if all sequences of its length were equally frequent.
LEAST_EXCESS = 3
#: Within barcodes, this share of clusters at least has the most common next call.
FORETOLD = 0.65
#: A sequence with a smaller share than this of a neighbour's clusters is an error of it.
ERROR_SHARE = 0.05


def found_barcodes(clusters: DataFrame, run_folders: DataFrame) -> DataFrame:
    """Barcodes of each run, with the clusters whose first index read begins with them.

    All barcodes of a run have the same length. Runs without frequent sequences give no rows.
    """
    whole = index_counts(clusters, run_folders).filter(F.length("index") == F.col("cycles"))
    begins = F.explode(F.transform(F.sequence(F.lit(SHORTEST), F.length("index")), lambda n: F.left(F.col("index"), n)))
    counts = stored(
        whole.filter(F.col("cycles") >= SHORTEST).select("run_name", "n", begins.alias("barcode")).filter(F.col("barcode").rlike("^[ACGT]+$"))
        .groupBy("run_name", "barcode").agg(F.sum("n").alias("clusters")),
        "index-beginnings",
    )
    length = F.length("barcode")
    next_calls = counts.groupBy("run_name", length.alias("length"), F.left(F.col("barcode"), length - 1).alias("before")).agg(
        F.sum("clusters").alias("all"), F.max("clusters").alias("most")
    )
    lengths = (
        next_calls.filter(F.col("all") >= LEAST_CLUSTERS).groupBy("run_name", "length")
        .agg((F.sum("most") / F.sum("all")).alias("foretold")).filter(F.col("foretold") >= FORETOLD)
        .groupBy("run_name").agg(F.max("length").alias("length"))
    )
    totals = whole.groupBy("run_name").agg(F.sum("n").alias("total"))
    frequent = counts.join(lengths.join(totals, "run_name"), "run_name").filter(
        (length == F.col("length")) & (F.col("clusters") >= F.greatest(F.lit(LEAST_CLUSTERS), LEAST_EXCESS * F.col("total") / F.pow(F.lit(4.0), "length")))
    )
    # Sequences that are equal but for one call share a key.
    place = F.explode(F.sequence(F.lit(1), length))
    keyed = frequent.select("run_name", "barcode", "clusters", place.alias("i"))
    alike = Window.partitionBy("run_name", "i", F.overlay("barcode", F.lit("."), F.col("i"), F.lit(1)))
    return keyed.withColumn("largest", F.max("clusters").over(alike)).groupBy("run_name", "barcode").agg(
        F.first("clusters").alias("clusters"), F.max("largest").alias("largest")
    ).filter(F.col("clusters") >= ERROR_SHARE * F.col("largest")).select("run_name", "barcode", "clusters")


def recovered_sheets(found: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_name`` and sheet ``content`` of each of the runs; samples are named after their barcodes."""
    row = F.concat_ws(",", "barcode", "barcode", F.lit(""), "barcode")
    samples = found.groupBy("run_name").agg(F.array_sort(F.collect_list(row)).alias("samples"))
    reads = F.transform(
        F.filter(F.arrays_zip("read_cycles", "index_read"), lambda r: ~F.coalesce(r["index_read"], F.lit(False))),
        lambda r: F.format_string("%02d", r["read_cycles"]),  # the sheet parser skips lines of one character
    )
    lines = F.concat(
        F.array(F.lit("[Header]"), F.concat(F.lit("Experiment Name,"), "run_name"), F.lit("[Reads]")), F.coalesce(reads, F.array().cast("array<string>")),
        F.array(F.lit("[Settings]"), F.lit("[Data]"), F.lit("Sample_ID,Sample_Name,Sample_Project,index")),
        F.coalesce("samples", F.array().cast("array<string>")),
    )
    return runs.join(samples, "run_name", "left").select("run_name", F.concat(F.array_join(lines, "\n"), F.lit("\n")).alias("content"))


def write_sheets(sheets: DataFrame, out_dir: str) -> None:
    """Write each run's ``SampleSheet.csv`` into a folder with its name."""
    root = local_path(out_dir).rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run, content in zip(batch["run_name"], batch["content"]):
                write_atomic(f"{root}/{run}/SampleSheet.csv", content)
            yield batch[["run_name"]]

    sheets.mapInPandas(write, "run_name string").write.mode("overwrite").format("noop").save()
