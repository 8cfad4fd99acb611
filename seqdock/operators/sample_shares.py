"""Each sample's share of a run, estimated from all index reads and their base qualities.

Every cluster has a likelihood under each sample of its job's sheet: a call equals the
barcode unless it is wrong, and its quality says how often it is. Expectation
maximisation then finds the shares under which all clusters of a run are likeliest.

Likelihoods are worked out once, by a matrix product per block of clusters. A sheet is
small, so a cluster can be compared with all its samples. Clusters of large jobs are
spread over many groups. Most runs are small, and each of these is then estimated by one
task. For larger ones, each round reads only what is left of these likelihoods and adds one
number per sample and task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.session import lookup_table, stored

#: Stands for all sequences that the sheet doesn't list; every call has probability 1/4.
UNLISTED = 0
#: Samples this much less likely than a cluster's best one are left out. Together with
#: evening out the shares by 1e-4, this moves the mean log-likelihood by about 1e-4 at most.
NEGLIGIBLE = 1e-12
#: Rounds end when a run's mean log-likelihood is provably this near to its maximum.
GAP = 5e-4
CLUSTERS_PER_GROUP = 200_000
BLOCK = 20_000
#: A run with more likelihoods than this is estimated by many tasks.
LIKELIHOODS_PER_TASK = 2_000_000

LIKELIHOODS = "cluster_id long, run_name string, sample_nos array<int>, weights array<double>"


def index_calls(segmented: DataFrame) -> DataFrame:
    """Calls and qualities of the first two index reads of passing clusters that have both."""
    index = F.filter("segs", lambda s: s["kind"] == "index")
    part = lambda k, field: F.coalesce(F.get(index, F.lit(k))[field], F.lit(""))
    return segmented.filter(
        F.coalesce("passed_filter", F.lit(True)) & F.get(index, F.lit(0))["qual"].isNotNull()
    ).select(
        "cluster_id", "run_name", "job_id",
        part(0, "seq").alias("seq1"), part(0, "qual").alias("qual1"), part(1, "seq").alias("seq2"), part(1, "qual").alias("qual2"),
    )


def distinct_barcodes(samples: DataFrame) -> DataFrame:
    """Samples with a barcode; of those with equal barcodes the first in the sheet."""
    return samples.filter("bc1 != '' or bc2 != ''").groupBy("job_id", "bc1", "bc2").agg(F.min("sample_no").alias("sample_no"))


def _characters(texts: pd.Series, length: int) -> np.ndarray:
    """Code points of texts as a matrix; 0 follows the end of a text."""
    return np.array(texts.tolist(), dtype=f"U{length}").view(np.uint32).reshape(len(texts), length)


def _log_ratios(reads: pd.DataFrame, barcodes: pd.DataFrame) -> np.ndarray:
    """Log-likelihood of each read under each sample, less that of an unlisted sequence."""
    ratios = np.zeros((len(reads), len(barcodes)))
    for k in (1, 2):
        length = int(barcodes[f"bc{k}"].str.len().max())
        if length == 0:
            continue
        letters = _characters(barcodes[f"bc{k}"], length)
        calls = _characters(reads[f"seq{k}"], length)
        quality = _characters(reads[f"qual{k}"], length).astype(float) - 33
        known = np.isin(calls, [ord(base) for base in "ACGT"]) & (quality >= 0)
        error = 10 ** (-np.where(known, quality, 1) / 10)
        differs = np.where(known, np.log(4 * error / 3), 0)
        equals = np.where(known, np.log(4 * np.maximum(1 - error, 1e-30)), 0)
        ratios += differs @ (letters > 0).T.astype(float)
        for base in map(ord, "ACGT"):
            ratios += np.where(calls == base, equals - differs, 0) @ (letters == base).T.astype(float)
    return ratios


def _likelihoods(reads: pd.DataFrame, barcodes: pd.DataFrame) -> pd.DataFrame:
    """Samples that may explain each read, with likelihoods relative to the best one."""
    sample_nos = np.concatenate([[UNLISTED], barcodes["sample_no"].to_numpy(dtype=int)]).astype(np.int32)
    found, weights = [], []
    for start in range(0, len(reads), BLOCK):
        block = reads.iloc[start : start + BLOCK]
        ratios = np.zeros((len(block), len(sample_nos)))
        if len(barcodes):
            ratios[:, 1:] = _log_ratios(block, barcodes)
        relative = np.exp(ratios - ratios.max(axis=1, keepdims=True))
        row, column = np.nonzero(relative >= NEGLIGIBLE)
        ends = np.cumsum(np.bincount(row, minlength=len(block)))[:-1]
        found += np.split(sample_nos[column], ends)
        weights += np.split(relative[row, column], ends)
    return pd.DataFrame({"cluster_id": reads["cluster_id"], "run_name": reads["run_name"], "sample_nos": found, "weights": weights})


def sample_likelihoods(calls: DataFrame, barcodes: DataFrame) -> DataFrame:
    """For each cluster the samples that may explain it, and how likely it is under each."""
    groups = lookup_table(
        calls.groupBy("job_id").agg(F.ceil(F.count("*") / CLUSTERS_PER_GROUP).cast("int").alias("groups")), "cluster-groups"
    )
    spread = calls.join(groups, "job_id").withColumn("part", F.pmod(F.xxhash64("cluster_id"), F.col("groups")).cast("int"))
    copies = barcodes.join(groups, "job_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    return spread.drop("groups").groupBy("job_id", "part").cogroup(copies.drop("groups").groupBy("job_id", "part")).applyInPandas(
        _likelihoods, LIKELIHOODS
    )


def _explained(likelihoods: DataFrame, shares: DataFrame) -> DataFrame:
    """Likelihoods with ``total``, the cluster's likelihood under the shares of its run."""
    parts = F.zip_with("sample_nos", "weights", lambda n, w: F.get("shares", n) * w)
    return likelihoods.join(shares.select("run_name", "shares"), "run_name").withColumn("parts", parts).withColumn(
        "total", F.aggregate("parts", F.lit(0.0), lambda a, p: a + p)
    )


def _improved(likelihoods: DataFrame, shares: DataFrame) -> DataFrame:
    """One round: each share grows by the mean of likelihood over total.

    The logarithm of the largest such factor bounds what a run's mean log-likelihood
    can still gain.
    """
    factors = (
        _explained(likelihoods, shares)
        .select("run_name", "total", F.explode(F.arrays_zip("sample_nos", "weights")).alias("s"))
        .groupBy("run_name", F.col("s.sample_nos").alias("sample_no")).agg(F.sum(F.col("s.weights") / F.col("total")).alias("factor"))
        .groupBy("run_name").agg(F.map_from_entries(F.collect_list(F.struct("sample_no", "factor"))).alias("factors"))
    )
    factor = lambda n: F.coalesce(F.try_element_at("factors", n), F.lit(0.0)) / F.col("clusters")
    return shares.join(factors, "run_name").select(
        "run_name", "clusters", F.transform("shares", lambda s, n: s * factor(n)).alias("shares"),
        F.log(F.array_max(F.map_values("factors")) / F.col("clusters")).alias("gap"),
    )


def _run_shares(likelihoods: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
    """All rounds of one run."""
    now = np.array(shares["shares"].iloc[0], dtype=float)
    cluster = np.repeat(np.arange(len(likelihoods)), likelihoods["sample_nos"].str.len())
    sample, weight = np.concatenate(likelihoods["sample_nos"].tolist()), np.concatenate(likelihoods["weights"].tolist())
    gap = np.inf
    while gap > GAP:
        total = np.bincount(cluster, now[sample] * weight)
        factor = np.bincount(sample, weight / total[cluster], minlength=len(now)) / len(likelihoods)
        now, gap = now * factor, np.log(factor.max())
    return shares.assign(shares=[[None if np.isnan(s) else s for s in now.tolist()]], gap=gap)


def estimate_shares(likelihoods: DataFrame, runs: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Likeliest shares of each run: ``run_name``, ``clusters`` and ``shares``.

    ``likelihoods`` is a stored table, ``runs`` has ``run_name`` and ``job_id``. ``shares`` has
    the share of sample n at place n, counted from 0, and null where the sheet has no such barcode.
    Runs leave the rounds as soon as they are near enough to their maximum.
    """
    listed = barcodes.groupBy("job_id").agg(F.collect_set("sample_no").alias("listed"))
    counts = likelihoods.groupBy("run_name").agg(
        F.count("*").alias("clusters"), F.sum(F.size("sample_nos")).alias("likelihoods")
    ).join(runs, "run_name").join(listed, "job_id", "left")
    known = F.array_union(F.array(F.lit(UNLISTED)), F.coalesce("listed", F.array().cast("array<int>")))
    even = F.transform(F.sequence(F.lit(0), F.array_max("known")), lambda n: F.when(F.array_contains("known", n), 1 / F.size("known")))
    start = stored(
        counts.withColumn("known", known).select("run_name", "likelihoods", "clusters", even.alias("shares"), F.lit(float("inf")).alias("gap")), "even-shares"
    )
    large = F.col("likelihoods") > LIKELIHOODS_PER_TASK
    small = start.filter(~large).drop("likelihoods")
    own = likelihoods.join(small.select("run_name"), "run_name", "left_semi").groupBy("run_name")
    done = own.cogroup(small.groupBy("run_name")).applyInPandas(_run_shares, small.schema)
    shares = lookup_table(done.unionByName(start.filter(large).drop("likelihoods")), "shares")
    while not shares.filter(F.col("gap") > GAP).isEmpty():
        better = _improved(likelihoods, shares.filter(F.col("gap") > GAP))
        shares = lookup_table(better.unionByName(shares.filter(F.col("gap") <= GAP)), "shares")
    return shares.drop("gap")


def probable_samples(likelihoods: DataFrame, shares: DataFrame) -> DataFrame:
    """Each cluster's most probable sample; of equally probable ones the first in the sheet."""
    best = F.array_position("parts", F.array_max("parts")).cast("int")
    return _explained(likelihoods, shares).select(
        "cluster_id", "run_name", F.element_at("sample_nos", best).alias("sample_no"), (F.array_max("parts") / F.col("total")).alias("probability")
    )


def share_rows(shares: DataFrame) -> DataFrame:
    """One row for each run and sample of its sheet, unlisted sequences included."""
    return shares.select("run_name", "clusters", F.posexplode("shares").alias("sample_no", "share")).filter("share is not null").select(
        "run_name", "sample_no", "share", "clusters"
    )


def estimate_sample_shares(segmented: DataFrame, samples: DataFrame, runs: DataFrame, out_dir: str) -> DataFrame:
    """Shares of all runs. Each cluster's most probable sample is written to ``out_dir``."""
    barcodes = stored(distinct_barcodes(samples), "distinct-barcodes")
    likelihoods = stored(sample_likelihoods(index_calls(segmented), barcodes), "likelihoods")
    shares = estimate_shares(likelihoods, runs, barcodes)
    probable_samples(likelihoods, shares).write.parquet(out_dir)
    return share_rows(shares)
