"""Job bookkeeping reports: status, progress, logs and turnaround."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.operators import failures, jobs, sample_history as histories
from seqdock.operators.logs import write_job_logs
from seqdock.plans.context import Facility
from seqdock.session import stored, work_path
from seqdock.sources.tables import distinct_events


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return jobs.run_manifest(fac.jobs, fac.runs)


def job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Facility(spark, tables_dir).status


def job_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return jobs.job_progress(fac.jobs, fac.runs, fac.tables.run_events)


def job_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return jobs.job_artifacts(fac.status, fac.runs)


def job_logs(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Output and error log of every finished job, also saved into its output folder.

    Output folders lie below ``output_root`` (``""``: where the jobs say), by
    default a fresh folder in the shared work folder.
    """
    return _saved_logs(Facility(spark, tables_dir), output_root)


def _saved_logs(fac: Facility, output_root: str | None) -> DataFrame:
    logs = stored(jobs.job_logs(fac.status, fac.runs, fac.counted_events), "finished-job-logs")
    write_job_logs(logs, fac.jobs, work_path(fac.spark, "job-logs") if output_root is None else output_root)
    return logs


def finalize_jobs(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Close finished jobs and save their logs as :func:`job_logs` does."""
    fac = Facility(spark, tables_dir)
    _saved_logs(fac, output_root)
    return jobs.finalize_jobs(fac.status, fac.runs)


def resume_conversion(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Runs that still need converting, after converting them and no others.

    Their jobs' output folders lie below ``output_root`` (``""``: where the jobs say), by
    default a fresh folder in the shared work folder.
    """
    fac = Facility(spark, tables_dir)
    todo = stored(jobs.resume_conversion(fac.jobs, fac.runs, fac.tables.run_events), "runs-to-resume")
    fac.convert(work_path(spark, "resume"), runs=todo, publish_root=work_path(spark, "published") if output_root is None else output_root)
    return todo


def job_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return jobs.job_turnaround(fac.jobs, fac.status, fac.counted_events)


def explain_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message patterns in the logs of failed conversions."""
    return failures.explain_failures(distinct_events(Facility(spark, tables_dir).tables.run_events))


def run_failure_rate_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return jobs.run_failure_rate_weekly(
        fac.tables.run_events, fac.tables.run_folders, fac.tables.instruments
    )


def overlapping_instrument_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.overlapping_instrument_runs(Facility(spark, tables_dir).tables.run_folders)


def previous_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Facility(spark, tables_dir).previous


def experiment_sample_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = Facility(spark, tables_dir)
    return jobs.experiment_sample_changes(fac.previous, fac.sample_rows)


def sample_history(spark: SparkSession, tables_dir: str, arrivals: int = 3) -> DataFrame:
    """What each experiment's samples were called and which barcode they had, from when until when.

    Jobs are added to a stored history in ``arrivals`` batches by their time of submission.
    """
    fac = Facility(spark, tables_dir)
    samples = stored(histories.job_samples(fac.sample_rows), "job-samples")
    todo = stored(fac.jobs.join(fac.sample_rows, "job_id", "left_semi").select("job_id", "experiment", "submitted_at"), "jobs-with-samples")
    time = F.unix_micros("submitted_at")
    cuts = todo.agg(F.percentile_approx(time, [i / arrivals for i in range(1, arrivals)] or [1.0], 10_000).alias("c")).first()["c"] or []
    ends = sorted(set(cuts if arrivals > 1 else []))
    path = work_path(spark, "sample-history")
    histories.create_history(spark, path)
    for batch_id in range(len(ends) + 1):
        later = time > F.lit(ends[batch_id - 1] if batch_id else -(1 << 62))
        until = time <= F.lit(ends[batch_id] if batch_id < len(ends) else 1 << 62)
        histories.add_jobs(todo.filter(later & until), samples, path, batch_id)
    return histories.history(spark, path, len(ends))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.late_events(Facility(spark, tables_dir).tables.run_events)


def job_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.job_activity_sessions(Facility(spark, tables_dir).tables.run_events)


def distinct_run_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_events(Facility(spark, tables_dir).tables.run_events)
