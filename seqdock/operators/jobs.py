"""Job and run analytics over requests, run folders and outcome events.

A conversion job runs one conversion per run folder found in its raw folder.
Each run reports outcome events; a retry has a higher attempt and a message may
be delivered more than once (same event_id).  These operators answer where a
job stands, what it produced and what must be redone, as batch queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.functions.time import hours_between, minutes_between, utc_monday
from seqdock.operators.scan import ordered_scan
from seqdock.sources.tables import distinct_events

NOT_RAW_ERROR = "should start from raw files. "
NO_RUNS_ERROR = "tried to produce fastq but did not find any bcl files. "
SUCCESS_MESSAGE = "all fastq files produced. "
# Message of a job whose runs partly failed, after the count of produced runs.
PARTIAL_FAILURE = "{n} fastq were produced but failed afterwards. "
LOG_PREAMBLE = "List of folders where to expect BCL folder structure: \n"


def raw_jobs(job_requests: DataFrame) -> DataFrame:
    return job_requests.filter(F.col("source_kind") == "raw")


def run_manifest(job_requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Target folder per discovered run, or why the job cannot start."""
    jobs = job_requests.select("job_id", "source_kind", "output_dir")
    not_raw = jobs.filter(~(F.col("source_kind") == "raw") | F.col("source_kind").isNull()).select(
        "job_id",
        F.lit(None).cast("string").alias("run_name"),
        F.lit(None).cast("string").alias("target"),
        F.lit(NOT_RAW_ERROR).alias("error"),
    )
    raw = raw_jobs(jobs)
    no_runs = raw.join(runs, "job_id", "left_anti").select(
        "job_id",
        F.lit(None).cast("string").alias("run_name"),
        F.lit(None).cast("string").alias("target"),
        F.lit(NO_RUNS_ERROR).alias("error"),
    )
    targets = raw.join(runs, "job_id").select(
        "job_id",
        "run_name",
        F.concat(F.col("output_dir"), F.lit("/fastqFiles/"), F.col("run_name")).alias("target"),
        F.lit(None).cast("string").alias("error"),
    )
    return not_raw.unionByName(no_runs).unionByName(targets)


def raw_runs(job_requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Discovered runs of raw jobs."""
    return runs.join(raw_jobs(job_requests).select("job_id"), "job_id", "left_semi")


def counted_events(job_requests: DataFrame, runs: DataFrame, run_events: DataFrame) -> DataFrame:
    """Distinct events of discovered runs of raw jobs."""
    return distinct_events(run_events).join(
        raw_runs(job_requests, runs), ["job_id", "run_name"], "left_semi"
    )


def _succeeded(exit_code: Column) -> Column:
    return F.coalesce(exit_code == 0, F.lit(False))


def run_outcomes(events: DataFrame) -> DataFrame:
    """Outcome per (job_id, run_name): highest attempt, then latest emitted_at, then event_id."""
    pick = F.max_by(
        F.struct("exit_code", "emitted_at", "event_id"),
        F.struct("attempt", "emitted_at", "event_id"),
    )
    return (
        events.groupBy("job_id", "run_name")
        .agg(pick.alias("o"))
        .select(
            "job_id",
            "run_name",
            F.col("o.exit_code").alias("exit_code"),
            F.col("o.emitted_at").alias("emitted_at"),
            F.col("o.event_id").alias("event_id"),
            _succeeded(F.col("o.exit_code")).alias("success"),
        )
    )


def status_from_outcomes(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Counts and status per job from its runs and the outcomes reported so far."""
    totals = runs.groupBy("job_id").agg(F.count("*").cast("int").alias("total"))
    done = outcomes.groupBy("job_id").agg(
        F.count_if(F.col("success")).cast("int").alias("completed"),
        F.count_if(~F.col("success")).cast("int").alias("failed"),
    )
    j = totals.join(done, "job_id", "left").select(
        "job_id",
        "total",
        F.coalesce("completed", F.lit(0)).alias("completed"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
    )
    status = (
        F.when(F.col("completed") + F.col("failed") < F.col("total"), F.lit("running"))
        .when(F.col("completed") == F.col("total"), F.lit("succeeded"))
        .otherwise(F.lit("failed"))
    )
    return j.withColumn("status", status)


def job_status(job_requests: DataFrame, runs: DataFrame, run_events: DataFrame) -> DataFrame:
    """Success, failure or still running per raw job with at least one run."""
    jobs_runs = raw_runs(job_requests, runs)
    outcomes = run_outcomes(counted_events(job_requests, runs, run_events))
    return status_from_outcomes(jobs_runs, outcomes)


def job_progress(job_requests: DataFrame, runs: DataFrame, run_events: DataFrame) -> DataFrame:
    """Running count of successfully finished runs after each counted event, in arrival order."""
    ev = counted_events(job_requests, runs, run_events).select(
        "event_id", "job_id", "run_name", "received_at", "exit_code"
    )
    first_success = (
        ev.filter(F.col("exit_code") == 0)
        .groupBy("job_id", "run_name")
        .agg(F.min_by("event_id", F.struct("received_at", "event_id")).alias("event_id"))
        .select("event_id", F.lit(1).alias("newly_done"))
    )
    marked = ev.join(first_success, "event_id", "left").select(
        "event_id", "job_id", "run_name", "received_at",
        F.coalesce("newly_done", F.lit(0)).cast("long").alias("newly_done"),
    )
    scanned = ordered_scan(marked, ["job_id"], ["received_at", "event_id"], "newly_done", "sum", "completed")
    return scanned.select(
        "event_id", "job_id", "run_name", "received_at", F.col("completed").cast("int").alias("completed")
    )


def job_artifacts(status: DataFrame, runs: DataFrame) -> DataFrame:
    """Report page of every run of each fully successful job."""
    ok = status.filter(F.col("status") == "succeeded").select("job_id")
    return runs.join(ok, "job_id", "left_semi").select(
        "job_id",
        "run_name",
        F.concat(F.lit("fastqFiles/"), F.col("run_name"), F.lit("/Reports/html/index.html")).alias("path"),
    )


def job_logs(status: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Output and error logs of finished jobs: run folder list, then logs in arrival order."""
    finished = status.filter(F.col("status").isin("succeeded", "failed")).select("job_id")
    folder_list = (
        runs.join(finished, "job_id", "left_semi")
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_list("run_name")).alias("runs"))
        .select("job_id", F.concat(F.array_join(F.transform("runs", lambda r: F.concat(r, F.lit("\n"))), "")).alias("folders"))
    )
    logs = (
        events.join(finished, "job_id", "left_semi")
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_list(F.struct("received_at", "event_id", "stdout", "stderr"))).alias("ev"))
        .select(
            "job_id",
            F.array_join(F.transform("ev", lambda e: e["stdout"]), "").alias("out_text"),
            F.array_join(F.transform("ev", lambda e: e["stderr"]), "").alias("err_text"),
        )
    )
    return (
        finished.join(folder_list, "job_id", "left")
        .join(logs, "job_id", "left")
        .select(
            "job_id",
            F.concat(
                F.lit(LOG_PREAMBLE), F.coalesce("folders", F.lit("")), F.coalesce("out_text", F.lit(""))
            ).alias("output"),
            F.coalesce("err_text", F.lit("")).alias("error"),
        )
    )


def finalize_jobs(status: DataFrame, runs: DataFrame) -> DataFrame:
    """Outcome, message and artifact list of every finished job."""
    finished = status.filter(F.col("status").isin("succeeded", "failed"))
    artifacts = (
        job_artifacts(status, runs)
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_list(F.struct("run_name", "path"))).alias("a"))
        .select("job_id", F.transform("a", lambda x: x["path"]).alias("artifacts"))
    )
    detail = F.concat(
        F.col("failed").cast("string"), F.lit(" of "), F.col("total").cast("string"), F.lit(" runs failed.")
    )
    message = (
        F.when(F.col("status") == "succeeded", F.lit(SUCCESS_MESSAGE))
        .when(
            F.col("completed") > 0,
            F.concat(
                F.col("completed").cast("string"),
                F.lit(PARTIAL_FAILURE.replace("{n}", "")),
                detail,
            ),
        )
        .otherwise(detail)
    )
    return finished.join(artifacts, "job_id", "left").select(
        "job_id",
        "total",
        "completed",
        "failed",
        "status",
        message.alias("message"),
        F.coalesce("artifacts", F.array().cast("array<string>")).alias("artifacts"),
    )


def resume_conversion(job_requests: DataFrame, runs: DataFrame, run_events: DataFrame) -> DataFrame:
    """Runs of raw jobs that still need converting: no outcome yet, or a failed outcome."""
    todo = raw_runs(job_requests, runs)
    outcomes = run_outcomes(counted_events(job_requests, runs, run_events))
    return (
        todo.join(outcomes, ["job_id", "run_name"], "left")
        .filter(~F.coalesce(F.col("success"), F.lit(False)))
        .select(
            "job_id",
            "run_name",
            F.when(F.col("event_id").isNull(), F.lit("no_outcome")).otherwise(F.lit("failed")).alias("reason"),
        )
    )


def job_turnaround(job_requests: DataFrame, status: DataFrame, events: DataFrame) -> DataFrame:
    """Hours from submission to the last counted outcome of each finished job."""
    finished = status.filter(F.col("status").isin("succeeded", "failed")).select("job_id", "status")
    last = events.groupBy("job_id").agg(F.max("emitted_at").alias("finished_at"))
    return (
        finished.join(job_requests.select("job_id", "submitted_at"), "job_id")
        .join(last, "job_id", "left")
        .select(
            "job_id",
            "status",
            "submitted_at",
            "finished_at",
            hours_between(F.col("finished_at"), F.col("submitted_at")).alias("hours"),
        )
    )


def run_failure_rate_weekly(
    run_events: DataFrame, run_folders: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Failure rate of run outcomes per instrument model and UTC week (Monday)."""
    outcomes = run_outcomes(distinct_events(run_events))
    return (
        outcomes.join(run_folders.select("run_name", "instrument").dropDuplicates(["run_name"]), "run_name")
        .join(instruments.select("instrument", "model"), "instrument")
        .select("model", utc_monday(F.col("emitted_at")).alias("week"), "success")
        .groupBy("model", "week")
        .agg(F.count("*").alias("runs"), F.count_if(~F.col("success")).alias("failed"))
        .withColumn("fail_pct", 100.0 * F.col("failed") / F.col("runs"))
    )


def overlapping_instrument_runs(run_folders: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Pairs of finished runs on one instrument whose [start, end) intervals overlap.

    Intervals are cut into time buckets and joined on (instrument, bucket), so
    only runs active in the same bucket are compared; each pair is kept in the
    bucket holding the start of its intersection.
    """
    width = bucket_hours * 3600 * 1_000_000
    runs = run_folders.filter(F.col("completed_at").isNotNull() & (F.col("completed_at") > F.col("started_at"))).select(
        "instrument",
        "run_name",
        F.unix_micros("started_at").alias("s"),
        F.unix_micros("completed_at").alias("e"),
    )
    bucketed = runs.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(F.col("s") / width), F.floor((F.col("e") - 1) / width))),
    )
    a = bucketed.select(*[F.col(c).alias(f"{c}_a") for c in ("instrument", "run_name", "s", "e", "bucket")])
    b = bucketed.select(*[F.col(c).alias(f"{c}_b") for c in ("instrument", "run_name", "s", "e", "bucket")])
    pairs = a.join(
        b,
        (F.col("instrument_a") == F.col("instrument_b"))
        & (F.col("bucket_a") == F.col("bucket_b"))
        & (F.col("run_name_a") < F.col("run_name_b")),
    )
    start = F.greatest("s_a", "s_b")
    end = F.least("e_a", "e_b")
    return pairs.filter((start < end) & (F.floor(start / width) == F.col("bucket_a"))).select(
        F.col("instrument_a").alias("instrument"),
        F.col("run_name_a").alias("run_a"),
        F.col("run_name_b").alias("run_b"),
        ((end - start) / 6e7).alias("overlap_minutes"),
    )


def previous_conversion(job_requests: DataFrame) -> DataFrame:
    """Latest earlier job of the same experiment (ties on time: largest job_id)."""
    per_time = job_requests.groupBy("experiment", "submitted_at").agg(F.max("job_id").alias("last_job"))
    per_time = per_time.withColumn("t", F.unix_micros("submitted_at"))
    prev_job = ordered_scan(per_time, ["experiment"], ["t"], "last_job", "lag", "previous_job_id")
    prev_t = ordered_scan(per_time, ["experiment"], ["t"], "t", "lag", "prev_t")
    prev = prev_job.select("experiment", "t", "previous_job_id").join(
        prev_t.select("experiment", "t", "prev_t"), ["experiment", "t"]
    )
    return (
        job_requests.select("job_id", "experiment", F.unix_micros("submitted_at").alias("t"))
        .join(prev, ["experiment", "t"], "left")
        .select(
            "job_id",
            "experiment",
            "previous_job_id",
            ((F.col("t") - F.col("prev_t")) / 3.6e9).alias("gap_hours"),
        )
    )


def experiment_sample_changes(previous: DataFrame, sample_rows: DataFrame) -> DataFrame:
    """Sample ids added or removed between a job and its previous job of the experiment."""
    ids = sample_rows.select("job_id", F.col("fields")["Sample_ID"].alias("sample_id")).filter(
        F.col("sample_id").isNotNull()
    ).distinct()
    pairs = previous.filter(F.col("previous_job_id").isNotNull()).select("job_id", "previous_job_id")
    mine = pairs.join(ids, "job_id")
    theirs = pairs.join(ids.withColumnRenamed("job_id", "previous_job_id"), "previous_job_id")
    added = mine.join(theirs, ["job_id", "previous_job_id", "sample_id"], "left_anti").withColumn(
        "change", F.lit("added")
    )
    removed = theirs.join(mine, ["job_id", "previous_job_id", "sample_id"], "left_anti").withColumn(
        "change", F.lit("removed")
    )
    return added.unionByName(removed).select("job_id", "previous_job_id", "change", "sample_id")


def late_events(run_events: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Events behind a watermark of (greatest earlier emitted_at - delay), in arrival order."""
    ev = distinct_events(run_events).select("event_id", "run_name", "emitted_at", "received_at")
    scanned = ordered_scan(ev, [], ["received_at", "event_id"], "emitted_at", "max", "seen_max", exclusive=True)
    wm = F.col("seen_max") - F.expr(f"INTERVAL {delay_minutes} MINUTES")
    return (
        scanned.withColumn("watermark", wm)
        .filter(F.col("emitted_at") < F.col("watermark"))
        .select(
            "event_id",
            "run_name",
            "emitted_at",
            "received_at",
            "watermark",
            minutes_between(F.col("watermark"), F.col("emitted_at")).alias("lag_minutes"),
        )
    )


def job_activity_sessions(run_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of emitted events per job, split at gaps longer than ``gap_minutes``."""
    ev = distinct_events(run_events).select(
        "job_id", "event_id", "emitted_at", F.unix_micros("emitted_at").alias("t")
    )
    with_prev = ordered_scan(ev, ["job_id"], ["t", "event_id"], "t", "lag", "prev_t")
    starts = with_prev.withColumn(
        "is_start",
        (F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > gap_minutes * 60 * 1_000_000)).cast("long"),
    ).drop("prev_t")
    numbered = ordered_scan(starts, ["job_id"], ["t", "event_id"], "is_start", "sum", "session_no")
    return numbered.groupBy("job_id", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("emitted_at").alias("start"),
        F.max("emitted_at").alias("end"),
        F.count("*").alias("events"),
    )
