"""Base qualities corrected by the error rates that known barcodes reveal.

The sheet says what an assigned cluster's index calls should be. Counting how often they
differ, for each instrument and reported quality, shows how far the reported qualities are off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.session import lookup_table

#: Reported qualities, as characters from '!' to 'J'.
REPORTED = range(42)
OFFSET = 33
LEAST, MOST = 2, 41
#: The reported quality counts like this many observations.
PRIOR = 100


def _barcode_calls(k: int) -> Column:
    """Quality of each usable call over the barcode of the k-th index read, and whether it is wrong."""
    index = F.get(F.filter("segs", lambda s: s["kind"] == "index"), F.lit(k))
    barcode = F.col(f"bc{k + 1}")
    call = lambda i: F.substring(index["seq"], i, 1)
    places = F.filter(
        F.sequence(F.lit(1), F.greatest(F.length(barcode), F.lit(1))),
        lambda i: (i <= F.length(barcode)) & (i <= F.length(index["qual"])) & call(i).isin("A", "C", "G", "T"),
    )
    return F.coalesce(
        F.transform(places, lambda i: F.struct(
            (F.ascii(F.substring(index["qual"], i, 1)) - OFFSET).alias("q"), (call(i) != F.substring(barcode, i, 1)).alias("wrong")
        )),
        F.array().cast("array<struct<q:int,wrong:boolean>>"),
    )


def quality_errors(demuxed: DataFrame, samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Barcode calls ``n`` and wrong ones ``k`` per instrument and reported quality ``q``."""
    barcodes = lookup_table(samples.select("job_id", "sample_no", "bc1", "bc2"), "sample-barcodes")
    calls = demuxed.filter("sample_no > 0").select("job_id", "run_name", "sample_no", "segs").join(barcodes, ["job_id", "sample_no"])
    per_run = calls.select("run_name", F.explode(F.concat(_barcode_calls(0), _barcode_calls(1))).alias("c")).groupBy(
        "run_name", F.col("c.q").alias("q")
    ).agg(F.count("*").alias("n"), F.count_if("c.wrong").alias("k"))
    return per_run.join(runs.select("run_name", "instrument"), "run_name").groupBy("instrument", "q").agg(
        F.sum("n").alias("n"), F.sum("k").alias("k")
    )


def corrected_qualities(errors: DataFrame, runs: DataFrame) -> DataFrame:
    """Each instrument's corrected characters for the reported ones from '!' to 'J', in their order."""
    reported = runs.select("instrument").distinct().withColumn("q", F.explode(F.array(*map(F.lit, REPORTED))))
    expected = F.pow(F.lit(10.0), -F.col("q") / 10)
    rate = (F.coalesce("k", F.lit(0)) + PRIOR * expected) / (F.coalesce("n", F.lit(0)) + PRIOR)
    corrected = F.greatest(F.lit(LEAST), F.least(F.lit(MOST), F.round(-10 * F.log10(rate)).cast("int")))
    return reported.join(errors, ["instrument", "q"], "left").groupBy("instrument").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("q", F.char(corrected + OFFSET).alias("to")))), lambda s: s["to"]), "").alias("corrected")
    )


def recalibrate_qualities(clusters: DataFrame, demuxed: DataFrame, samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Qualities of all clusters that have any, corrected for their instrument.

    Other characters stay, and so do the qualities of clusters without a run folder.
    """
    tables = corrected_qualities(quality_errors(demuxed, samples, runs), runs)
    per_run = lookup_table(runs.select("run_name", "instrument").join(tables, "instrument").select("run_name", "corrected"), "corrected-qualities")
    reported = F.lit("".join(chr(q + OFFSET) for q in REPORTED))
    return clusters.filter("quals is not null").select("cluster_id", "run_name", "quals").join(per_run, "run_name", "left").select(
        "cluster_id", F.coalesce(F.call_function("translate", F.col("quals"), reported, F.col("corrected")), F.col("quals")).alias("quals")
    )
