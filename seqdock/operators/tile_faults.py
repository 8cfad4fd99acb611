"""Naming the fault of a tile from how its quality runs over the cycles.

A tile is compared with the middle of its run, block of cycles by block. What is left of
the series shows faults by where it changes: a bubble makes a short dip, poor focus lowers
every block, and decay falls ever further to the end. Trees learn from inspected tiles
how large such changes are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.session import lookup_table, stored

VERDICTS = ["ok", "bubble", "defocus", "decay"]
TILE = ["run_name", "lane", "tile"]
MEASURES = ["level", "lowest", "dip", "drop", "rise", "begin", "end", "before_end", "low_blocks", "out_of_focus"]
#: Quality below the run's middle from which on a block counts as low.
LOW = 3.0


def quality_changes(tile_metrics: DataFrame) -> DataFrame:
    """Per tile the measures of how its quality series departs from its run's.

    Missing series and focus values count as those of a normal tile.
    """
    blocks = tile_metrics.select("run_name", F.posexplode("quality").alias("block", "q")).groupBy("run_name", "block").agg(
        F.percentile_approx("q", 0.5, 1000).alias("middle")
    )
    usual = blocks.groupBy("run_name").agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "middle"))), lambda b: b["middle"]).alias("usual"))
    focus = tile_metrics.groupBy("run_name").agg(F.percentile_approx("focus", 0.5, 1000).alias("usual_focus"))
    runs = lookup_table(focus.join(usual, "run_name", "left"), "usual-tiles")
    series = F.coalesce(F.zip_with("quality", F.slice("usual", F.lit(1), F.size("quality")), lambda q, u: q - u), F.array().cast("array<double>"))
    rows = tile_metrics.join(runs, "run_name", "left").select(
        "metric_id", *TILE, F.filter(series, lambda d: d.isNotNull()).alias("d"), (F.col("usual_focus") - F.col("focus")).alias("out_of_focus")
    )
    n = F.size("d")
    steps = F.zip_with(F.slice("d", F.lit(1), F.greatest(n - 1, F.lit(0))), F.slice("d", F.lit(2), F.greatest(n - 1, F.lit(0))), lambda a, b: b - a)
    ordered = F.array_sort("d")
    level = F.get(ordered, F.floor(n / 2).cast("int"))
    at = lambda place: F.get("d", place)
    measures = {
        "level": level, "lowest": F.array_min("d"), "dip": F.array_min("d") - level, "drop": F.array_min(steps), "rise": F.array_max(steps),
        "begin": at(F.lit(0)), "end": at(n - 1), "before_end": at(F.greatest(n - 2, F.lit(0))),
        "low_blocks": F.size(F.filter("d", lambda d: d < -LOW)) / F.greatest(n, F.lit(1)), "out_of_focus": F.col("out_of_focus"),
    }
    return rows.select("metric_id", *TILE, *(F.coalesce(measures[m].cast("double"), F.lit(0.0)).alias(m) for m in MEASURES))


def classify_tile_faults(tile_metrics: DataFrame, tile_inspections: DataFrame, may_learn: DataFrame) -> DataFrame:
    """A verdict for every tile but those learned from.

    ``may_learn`` has the ``run_name`` of runs whose inspections may be used. Rare faults
    weigh more in learning, but not so much that they'd outnumber normal tiles. Where
    no or only one verdict can be learned, every tile gets that one, or ``ok``.
    """
    learned = tile_inspections.join(may_learn.select("run_name").distinct(), "run_name", "left_semi")
    code = F.array_position(F.array(*map(F.lit, VERDICTS)), F.col("verdict")) - 1
    labels = learned.filter(code >= 0).groupBy(*TILE).agg(F.max(code).cast("double").alias("label"))
    tiles = stored(quality_changes(tile_metrics).join(labels, TILE, "left"), "tile-changes")
    known, todo = tiles.filter("label is not null"), tiles.filter("label is null")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return todo.select("metric_id", *TILE, F.lit(VERDICTS[int(next(iter(counts), 0))]).alias("verdict"))
    weight: Column = F.coalesce(*(F.when(F.col("label") == label, (max(counts.values()) / n) ** 0.5) for label, n in counts.items()))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=MEASURES, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=60, maxDepth=7, seed=11),
    ]).fit(known.withColumn("weight", weight))
    verdict = F.get(F.array(*map(F.lit, VERDICTS)), F.col("prediction").cast("int"))
    return model.transform(todo).select("metric_id", *TILE, verdict.alias("verdict"))
