"""Model jobs: the failure model's output shape and the tile anomaly flag."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seqdock.operators import models, tile_faults
from seqdock.plans import model_jobs


def test_run_failure_model_scores_held_out_labelled_runs(spark, medium_dir):
    from seqdock.sources.tables import read_table

    p = model_jobs.run_failure_model(spark, medium_dir)
    assert p.columns == ["run_name", "p_fail"]
    rows = p.collect()
    assert all(0.0 <= r.p_fail <= 1.0 for r in rows)
    held_out = (
        read_table(spark, medium_dir, "run_folders")
        .filter(F.col("flowcell").rlike("[0-9]$"))
        .join(models.run_labels(read_table(spark, medium_dir, "run_events")), "run_name")
    )
    assert sorted(r.run_name for r in rows) == sorted(r.run_name for r in held_out.collect())


def test_run_failure_model_finds_a_planted_cause(spark, medium_dir):
    from seqdock.sources.tables import Tables

    # made-up outcomes for the test: runs fail when they lack many base-call files
    t = Tables(spark, medium_dir)
    cause = F.pmod(F.xxhash64("run_name"), F.lit(3)) == 0
    tiles = t.tile_metrics.withColumn("missing_cycles", F.when(cause, 9).otherwise(0))
    events = t.run_folders.select(
        F.xxhash64("run_name").alias("event_id"), "job_id", "run_name", F.lit(1).alias("attempt"),
        cause.cast("int").alias("exit_code"), F.col("started_at").alias("emitted_at"),
    )
    p = models.run_failure_model(t.run_folders, t.instruments, t.clusters, tiles, events)
    scores = p.withColumn("failed", cause).collect()
    bad, good = ([r.p_fail for r in scores if r.failed == f] for f in (True, False))
    assert bad and good and min(bad) > max(good)


def test_tile_anomaly_flags_a_planted_bad_tile(spark):
    # made-up clusters for the test: 3 runs x 2 lanes x 8 tiles of good calls,
    # and one tile whose qualities collapse and whose calls are mostly N
    rng = random.Random(3)
    rows, cid = [], 0
    for run in ("R1", "R2", "R3"):
        for lane in (1, 2):
            for tile in range(1101, 1109):
                bad = (run, lane, tile) == ("R2", 2, 1105)
                for _ in range(30):
                    cid += 1
                    if bad:
                        bases = "".join(rng.choice("ACGTNNNN") for _ in range(40))
                        quals = "".join(rng.choice("#$%&") for _ in range(40))
                    else:
                        bases = "".join(rng.choice("ACGT") for _ in range(40))
                        quals = "".join(rng.choice("<=>?@ABCDEFGHIJ") for _ in range(40))
                    rows.append((cid, run, lane, tile, True, bases, quals))
    clusters = spark.createDataFrame(
        rows, "cluster_id long, run_name string, lane int, tile int, passed_filter boolean, bases string, quals string"
    )
    flagged = models.tile_anomaly_model(clusters).filter("anomaly").select("run_name", "lane", "tile").collect()
    assert [tuple(r) for r in flagged] == [("R2", 2, 1105)]


def test_tile_faults_are_named_on_held_out_runs(spark):
    """Made-up runs: normal tiles, a dip, a low level with poor focus, and a fall towards the end."""
    draw = random.Random(12)
    metrics, verdicts = [], {}
    for run in range(24):
        base, blocks = draw.uniform(30, 37), draw.choice([6, 16])
        for tile in range(40):
            verdict = draw.choice(["ok"] * 6 + ["bubble", "defocus", "decay"])
            series = [base - 0.3 * b + draw.gauss(0, 0.4) for b in range(blocks)]
            if verdict == "bubble":
                series[draw.randrange(blocks)] -= 9
            elif verdict == "defocus":
                series = [q - 6 for q in series]
            elif verdict == "decay":
                series = [q - 10 * (b / blocks) ** 3 for b, q in enumerate(series)]
            focus = draw.gauss(48 if verdict == "defocus" else 62, 2)
            odd = draw.random() < 0.02
            metrics.append((len(metrics), f"run{run}", 1, tile, None if odd else focus, None if odd and run % 2 else series))
            verdicts[f"run{run}", tile] = verdict
    frame = spark.createDataFrame(metrics, "metric_id long, run_name string, lane int, tile int, focus double, quality array<double>")
    looked_at = [(run, 1, tile, v) for (run, tile), v in verdicts.items()]
    inspections = spark.createDataFrame(looked_at, "run_name string, lane int, tile int, verdict string")
    learned = spark.createDataFrame([(f"run{i}",) for i in range(16)], "run_name string")
    found = {(r["run_name"], r["tile"]): r["verdict"] for r in tile_faults.classify_tile_faults(frame, inspections, learned).collect()}
    assert found.keys() == {key for key in verdicts if int(key[0][3:]) >= 16}
    for fault in ("bubble", "defocus", "decay"):
        true, named = {k for k in found if verdicts[k] == fault}, {k for k, v in found.items() if v == fault}
        assert len(true & named) >= 0.8 * max(len(true), len(named)) > 0
    untaught = tile_faults.classify_tile_faults(frame, inspections.limit(0), learned).select("verdict").distinct().collect()
    assert [r["verdict"] for r in untaught] == ["ok"]
