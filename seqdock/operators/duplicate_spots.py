"""Duplicates that the sequencer made by reading one spot twice, told from those made in the lab.

Equal reads of a sample on one tile belong to the same spot when a chain of neighbours
links them. Tiles are divided into square cells so small that all positions in one are
neighbours. A cell therefore lies within one spot, however many reads it holds, and only
nearby cells have to be compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqdock.operators.graph import connected_components
from seqdock.session import stored

SAMPLE = ["job_id", "run_name", "sample_no"]


def _near(a: Column, b: Column, distance: int) -> Column:
    dx, dy = (a["x"].cast("long") - b["x"]), (a["y"].cast("long") - b["y"])
    return dx * dx + dy * dy <= distance * distance


def read_cells(demuxed: DataFrame, side: int) -> DataFrame:
    """Equal first reads of a sample counted per cell of a tile, with their distinct positions.

    Positions are whole numbers, so a cell has ``side`` squared of them at most.
    """
    first = F.get(F.filter("segs", lambda s: s["kind"] == "read"), F.lit(0))["seq"]
    cell = lambda axis: F.floor(F.col(axis) / side).alias(f"cell_{axis}")
    return (
        demuxed.select(*SAMPLE, "lane", "tile", first.alias("sequence"), "x", "y")
        .filter("sequence is not null")
        .groupBy(*SAMPLE, "lane", "tile", "sequence", cell("x"), cell("y"))
        .agg(F.count("*").alias("reads"), F.collect_set(F.struct("x", "y")).alias("positions"))
    )


def neighbouring_cells(cells: DataFrame, side: int, distance: int) -> DataFrame:
    """Pairs ``u``, ``v`` of cells with equal reads where some two positions are neighbours.

    Most reads occur in one cell of a tile only, and leave first. A tile's area bounds the others.
    """
    equal_reads = Window.partitionBy(*SAMPLE, "lane", "tile", "sequence")
    several = stored(
        cells.select("cell", "cell_x", "cell_y", "positions", F.min("cell").over(equal_reads).alias("read"), F.count("*").over(equal_reads).alias("n"))
        .filter("n > 1").drop("n"),
        "repeated-reads",
    )
    # Each pair is met from one side: from the cell further left, or lower in the same column.
    reach = math.ceil(distance / side)
    steps = [(dx, dy) for dx in range(reach + 1) for dy in range(-reach, reach + 1) if (dx, dy) > (0, 0)]
    step = F.explode(F.array(*(F.struct(F.lit(dx).alias("x"), F.lit(dy).alias("y")) for dx, dy in steps)))
    here = several.select("read", F.col("cell").alias("u"), F.col("positions").alias("near_u"), "cell_x", "cell_y", step.alias("step")).withColumns(
        {"cell_x": F.col("cell_x") + F.col("step.x"), "cell_y": F.col("cell_y") + F.col("step.y")}
    )
    there = several.select("read", F.col("cell").alias("v"), F.col("positions").alias("near_v"), "cell_x", "cell_y")
    touching = F.exists("near_u", lambda a: F.exists("near_v", lambda b: _near(a, b, distance)))
    return here.join(there, ["read", "cell_x", "cell_y"]).filter(touching).select("u", "v")


def optical_duplicates(demuxed: DataFrame, distance: int = 100) -> DataFrame:
    """Reads, duplicates and optical duplicates per sample and run.

    A spot of n reads has n - 1 optical duplicates. Two equal reads on a tile are
    neighbours up to this ``distance`` in a straight line, and neighbours of neighbours
    belong to the same spot.
    """
    side = max(1, math.isqrt(distance * distance // 2))
    # Ids are given while writing, so every later step sees the same ones.
    cells = stored(read_cells(demuxed, side).withColumn("cell", F.monotonically_increasing_id()), "read-cells")
    spots = connected_components(neighbouring_cells(cells, side, distance))
    joined = spots.filter("node != root").select(F.col("node").alias("cell"), F.lit(1).alias("joined"))
    sequences = cells.join(joined, "cell", "left").groupBy(*SAMPLE, "sequence").agg(
        F.sum("reads").alias("reads"), F.sum(F.col("reads") - 1 + F.coalesce("joined", F.lit(0))).alias("optical")
    )
    return sequences.groupBy(*SAMPLE).agg(
        F.sum("reads").alias("reads"), F.sum(F.col("reads") - 1).alias("duplicates"), F.sum("optical").alias("optical")
    ).withColumn("optical_pct", 100.0 * F.col("optical") / F.col("reads"))
