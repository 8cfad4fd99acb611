"""Learned run and tile quality models (Spark ML).

``run_failure_model`` predicts whether a run's conversion fails from its run
description, its instrument, a summary of its base calls and the sequencer's
tile metrics.  Outcome events give the labels only; they never feed the features.

``tile_anomaly_model`` learns what normal tiles look like (quality, Q30 share,
no-calls, filter pass rate, density), each relative to the other tiles of the
same run, and scores every tile by its distance to the nearest learned
profile.  No labels are needed.

Feature tables are one row per run or per tile, built with partial
aggregation over the clusters; the models train on those small tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqdock.functions.time import hours_between
from seqdock.operators.jobs import run_outcomes
from seqdock.operators.quality import q30_count, quality_sum
from seqdock.session import stored
from seqdock.sources.tables import distinct_events

# Features of the failure model: few and coarse, since failures are rare and
# per-instrument levels would be learned from a handful of runs each.
RUN_CATEGORIES = ["model", "site"]
RUN_NUMBERS = [
    "lanes", "tiles_per_lane", "reads", "index_reads", "no_structure", "not_completed",
    "short_share", "pf_share", "mean_quality", "n_share",
    "missing_files", "tiles_with_gaps", "tile_quality", "focus",
]


def _n_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("N"), F.lit("")))


def run_labels(run_events: DataFrame) -> DataFrame:
    """(run_name, failed): the outcome of every run with events, failure as 1.0."""
    outcomes = run_outcomes(distinct_events(run_events))
    return outcomes.groupBy("run_name").agg(F.max((~F.col("success")).cast("double")).alias("failed"))


def tile_summary(tile_metrics: DataFrame) -> DataFrame:
    """Per run: missing base-call files (as a logarithm), how many tiles lack some, quality and focus."""
    quality = F.aggregate("quality", F.lit(0.0), lambda total, q: total + q) / F.size("quality")
    return tile_metrics.groupBy("run_name").agg(
        F.log1p(F.sum("missing_cycles")).alias("missing_files"),
        F.avg((F.col("missing_cycles") > 0).cast("double")).alias("tiles_with_gaps"),
        F.avg(quality).alias("tile_quality"),
        F.avg("focus").alias("focus"),
    )


def run_features(
    run_folders: DataFrame, instruments: DataFrame, clusters: DataFrame, tile_metrics: DataFrame
) -> DataFrame:
    """One row per run folder: description, instrument, and summaries of base calls and tiles."""
    total = F.aggregate("read_cycles", F.lit(0).cast("long"), lambda a, c: a + c)
    runs = run_folders.join(instruments.select("instrument", "model", "site", "installed_at"), "instrument", "left")
    described = runs.select(
        "run_name", "flowcell", "instrument", "model", "site",
        F.col("lanes").cast("double").alias("lanes"),
        F.col("tiles_per_lane").cast("double").alias("tiles_per_lane"),
        F.size("read_cycles").cast("double").alias("reads"),
        F.size(F.filter("index_read", lambda x: x)).cast("double").alias("index_reads"),
        total.cast("double").alias("total_cycles"),
        F.col("read_cycles").isNull().cast("double").alias("no_structure"),
        F.col("completed_at").isNull().cast("double").alias("not_completed"),
        hours_between(F.col("completed_at"), F.col("started_at")).alias("duration_hours"),
        (hours_between(F.col("started_at"), F.col("installed_at")) / 24.0).alias("age_days"),
    )
    cycles = run_folders.select("run_name", total.alias("cycles"))
    calls = clusters.join(cycles, "run_name", "left").groupBy("run_name").agg(
        F.count("*").cast("double").alias("clusters"),
        F.avg((F.length("bases") < F.col("cycles")).cast("double")).alias("short_share"),
        F.avg(F.coalesce(F.col("passed_filter"), F.lit(False)).cast("double")).alias("pf_share"),
        F.avg(F.col("quals").isNull().cast("double")).alias("no_quals_share"),
        (F.sum(quality_sum(F.col("quals"))) / F.sum(F.length("quals"))).alias("mean_quality"),
        (F.sum(_n_count(F.col("bases"))) / F.sum(F.length("bases"))).alias("n_share"),
    )
    return described.join(calls, "run_name", "left").join(tile_summary(tile_metrics), "run_name", "left")


def run_failure_model(
    run_folders: DataFrame, instruments: DataFrame, clusters: DataFrame, tile_metrics: DataFrame, run_events: DataFrame
) -> DataFrame:
    """p_fail for every labelled held-out run (flowcell ending in a digit).

    Trains a regularized logistic regression on labelled runs whose flowcell
    ends in a letter.
    """
    features = run_features(run_folders, instruments, clusters, tile_metrics)
    data = stored(features.join(run_labels(run_events), "run_name"), "run-features")
    is_train = F.col("flowcell").rlike("[A-Za-z]$")
    held_out = F.col("flowcell").rlike("[0-9]$")
    train = data.filter(is_train)
    stages = [
        StringIndexer(inputCols=RUN_CATEGORIES, outputCols=[f"{c}_ix" for c in RUN_CATEGORIES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in RUN_CATEGORIES], outputCols=[f"{c}_vec" for c in RUN_CATEGORIES]),
        Imputer(inputCols=RUN_NUMBERS, outputCols=[f"{c}_f" for c in RUN_NUMBERS], strategy="median"),
        VectorAssembler(
            inputCols=[f"{c}_f" for c in RUN_NUMBERS] + [f"{c}_vec" for c in RUN_CATEGORIES],
            outputCol="raw_features",
        ),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(
            featuresCol="features", labelCol="failed", regParam=0.3, elasticNetParam=0.0, maxIter=200
        ),
    ]
    fitted = Pipeline(stages=stages).fit(train)
    scored = fitted.transform(data.filter(held_out))
    return scored.select("run_name", vector_to_array("probability")[1].alias("p_fail"))


TILE_NUMBERS = ["mean_quality", "q30_share", "n_share", "pf_share", "density", "tail_quality"]


def tile_features(clusters: DataFrame, tail_cycles: int = 10) -> DataFrame:
    """One row per (run, lane, tile) with raw measures and their z-scores within the run."""
    q = F.col("quals")
    tail = F.substring(q, -tail_cycles, tail_cycles)
    tiles = clusters.groupBy("run_name", "lane", "tile").agg(
        F.count("*").cast("double").alias("clusters"),
        (F.sum(quality_sum(q)) / F.sum(F.length(q))).alias("mean_quality"),
        (F.sum(q30_count(q)) / F.sum(F.length(q))).alias("q30_share"),
        (F.sum(_n_count(F.col("bases"))) / F.sum(F.length("bases"))).alias("n_share"),
        F.avg(F.coalesce(F.col("passed_filter"), F.lit(False)).cast("double")).alias("pf_share"),
        (F.sum(quality_sum(tail)) / F.sum(F.length(tail))).alias("tail_quality"),
    )
    per_run = Window.partitionBy("run_name")
    tiles = tiles.withColumn("density", F.col("clusters") / F.avg("clusters").over(per_run))
    for c in TILE_NUMBERS:
        sd = F.stddev_pop(c).over(per_run)
        tiles = tiles.withColumn(
            f"{c}_z", F.when(sd > 0, (F.col(c) - F.avg(c).over(per_run)) / sd).otherwise(F.lit(0.0))
        )
    return tiles


def tile_anomaly_model(
    clusters: DataFrame, profiles: int = 4, cutoff_sd: float = 3.0, normal_share: float = 0.05, seed: int = 7
) -> DataFrame:
    """Anomaly score and flag for every tile.

    K-means learns ``profiles`` centres over the tiles' standardized measures.
    A centre is a normal profile when at least ``normal_share`` of all tiles
    belong to it, so a few odd tiles cannot claim a centre of their own.  The
    score is the distance to the nearest normal profile, and a tile is flagged
    when its score is more than ``cutoff_sd`` standard deviations above the
    mean score.  Runs with a single tile have all z-scores 0.
    """
    tiles = stored(tile_features(clusters), "tile-features")
    zcols = [f"{c}_z" for c in TILE_NUMBERS]
    prepared = tiles.na.fill(0.0, subset=zcols)
    assembled = VectorAssembler(inputCols=zcols, outputCol="features").transform(prepared)
    fitted = KMeans(k=profiles, seed=seed, featuresCol="features", predictionCol="profile").fit(assembled)
    sizes = fitted.summary.clusterSizes
    total = sum(sizes) or 1
    centres = [
        list(map(float, c)) for c, n in zip(fitted.clusterCenters(), sizes) if n >= normal_share * total
    ] or [[0.0] * len(zcols)]
    distances = [F.sqrt(sum((F.col(z) - F.lit(v)) ** 2 for z, v in zip(zcols, c))) for c in centres]
    scored = fitted.transform(assembled).withColumn(
        "score", F.least(*distances) if len(distances) > 1 else distances[0]
    )
    stats = scored.agg(F.avg("score").alias("mu"), F.stddev_pop("score").alias("sd")).first()
    limit = (stats["mu"] or 0.0) + cutoff_sd * (stats["sd"] or 0.0)
    return scored.select(
        "run_name", "lane", "tile",
        F.col("clusters").cast("long").alias("clusters"),
        "mean_quality", "q30_share", "n_share", "pf_share", "density",
        F.col("profile").cast("int").alias("profile"),
        "score",
        (F.col("score") > F.lit(limit)).alias("anomaly"),
    )
