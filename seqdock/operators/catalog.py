"""File catalog: run folders, produced FASTQ files and lane-merge plans.

Everything works from a file inventory table (``file_entries``: one row per
listed entry with ``path``, ``parent``, ``name``, ``is_dir``, ``size``), so the
catalog is a set of equi-joins on (job_id, folder path) instead of walking a
file system from one machine.  A re-crawl repeats whole rows, so joins dedupe
by the identifying columns before counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqdock.functions.time import utc_date

# Lane-file naming: a per-lane file name and the lane token replaced when merging.
LANE_FILE_PATTERN = r".{3,50}_L\d{1,5}_.{2,40}\.fastq\.gz"
LANE_TOKEN_PATTERN = r"L\d{3,4}"
MERGED_LANE_TOKEN = "L_ALL"
UNDEFINED_TARGET = "undefined.fastq.gz"
FASTQ_SUFFIX = ".fastq.gz"


def join_path(*parts: Column) -> Column:
    """Join folder components with '/', skipping empty ones."""
    return F.concat_ws("/", *[F.nullif(p, F.lit("")) for p in parts])


def fastq_root(jobs: DataFrame) -> Column:
    return F.concat(F.col("output_dir"), F.lit("/fastqFiles"))


def entries_of_jobs(job_requests: DataFrame, listing: DataFrame) -> DataFrame:
    """A listing of real folders in the form of ``file_entries``: each job with what lies in its own folders.

    ``listing`` is what :func:`seqdock.sources.folders.list_folders` returns.
    """
    roots = job_requests.select("job_id", F.explode(F.array_distinct(F.array("raw_dir", "output_dir"))).alias("root"))
    entries = listing.join(roots, "root").drop("root").dropDuplicates(["job_id", "path"])
    return entries.withColumn("entry_id", F.xxhash64("job_id", "path"))


def discover_runs(job_requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Directories directly in each job's raw folder: (job_id, run_name)."""
    dirs = entries.filter(F.col("is_dir")).select("job_id", "parent", F.col("name").alias("run_name"))
    jobs = job_requests.select("job_id", F.col("raw_dir").alias("parent"))
    return dirs.join(jobs, ["job_id", "parent"], "left_semi").select("job_id", "run_name").distinct()


def output_roots(job_requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Run folders of each job's output tree: (job_id, output_dir, run_name, root)."""
    jobs = job_requests.select(
        "job_id", "output_dir", fastq_root(job_requests).alias("parent")
    )
    dirs = entries.filter(F.col("is_dir")).select("job_id", "parent", "name", "path")
    return (
        dirs.join(jobs, ["job_id", "parent"])
        .select("job_id", "output_dir", F.col("name").alias("run_name"), F.col("path").alias("root"))
        .distinct()
    )


def _sample_folders(
    roots: DataFrame, samples: DataFrame, project: Column, sample_id: Column
) -> DataFrame:
    return roots.join(samples, "job_id").select(
        "job_id",
        "output_dir",
        "run_name",
        "root",
        join_path(F.col("root"), project, sample_id).alias("folder"),
    ).distinct()


def _jobs_with_columns(samples: DataFrame) -> DataFrame:
    """Sample rows of sheets whose data header has both Sample_Project and Sample_ID."""
    return samples.filter(
        F.array_contains("data_headers", "Sample_Project") & F.array_contains("data_headers", "Sample_ID")
    )


def _files_in(folders: DataFrame, entries: DataFrame, name_ok: Column) -> DataFrame:
    files = entries.filter(~F.col("is_dir") & name_ok).select(
        "job_id", F.col("parent").alias("folder"), "path", "size"
    )
    return (
        files.join(folders.select("job_id", "folder", "output_dir").distinct(), ["job_id", "folder"])
        .select(
            "job_id",
            "path",
            F.expr("substring(path, length(output_dir) + 2)").alias("relative_path"),
            "size",
        )
        .dropDuplicates(["path"])
    )


def produced_fastq_files(
    job_requests: DataFrame, sample_rows: DataFrame, entries: DataFrame
) -> DataFrame:
    """FASTQ files directly in each sheet sample's folder of every run root."""
    samples = _jobs_with_columns(sample_rows)
    folders = _sample_folders(
        output_roots(job_requests, entries),
        samples,
        F.col("fields")["Sample_Project"],
        F.col("fields")["Sample_ID"],
    )
    return _files_in(folders, entries, F.col("name").endswith(FASTQ_SUFFIX))


def merged_fastq_files(
    job_requests: DataFrame, sample_rows: DataFrame, entries: DataFrame
) -> DataFrame:
    """Lane-merged files (``_L_ALL_`` in the name), folders built from values as written."""
    samples = _jobs_with_columns(sample_rows)
    folders = _sample_folders(
        output_roots(job_requests, entries),
        samples,
        F.col("raw_fields")["Sample_Project"],
        F.col("raw_fields")["Sample_ID"],
    )
    ok = F.col("name").contains("_L_ALL_") & F.col("name").endswith(FASTQ_SUFFIX)
    return _files_in(folders, entries, ok)


def fastq_files_by_sample(
    job_requests: DataFrame, infos: DataFrame, entries: DataFrame
) -> DataFrame:
    """Per root and sample identity: sorted FASTQ files whose name starts with the sample name.

    Samples whose folder is not a listed directory give no row; a listed folder
    with no matching file gives an empty list.
    """
    roots = output_roots(job_requests, entries)
    folders = roots.join(infos, "job_id").select(
        "job_id",
        "run_name",
        "root",
        "sample_id",
        "sample_name",
        "project",
        join_path(F.col("root"), F.col("project"), F.col("sample_id")).alias("folder"),
    )
    dirs = entries.filter(F.col("is_dir")).select("job_id", F.col("path").alias("folder"))
    listed = folders.join(dirs, ["job_id", "folder"], "left_semi")
    files = entries.filter(~F.col("is_dir") & F.col("name").endswith(FASTQ_SUFFIX)).select(
        F.col("job_id").alias("f_job"), F.col("parent").alias("f_parent"), "name", "path"
    )
    cond = (
        (listed.job_id == files.f_job)
        & (listed.folder == files.f_parent)
        & files.name.startswith(listed.sample_name)
    )
    keys = ["job_id", "run_name", "sample_id", "sample_name", "project"]
    return (
        listed.join(files, cond, "left")
        .groupBy(*keys, "root", "folder")
        .agg(F.array_sort(F.collect_set("path")).alias("files"))
        .select(*keys, "files", "root", "folder")
    )


def undetermined_files(job_requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries directly in a run root named Undetermined*fastq.gz (directories too)."""
    roots = output_roots(job_requests, entries).select(
        "job_id", "run_name", F.col("root").alias("parent")
    )
    cand = entries.filter(
        F.col("name").startswith("Undetermined") & F.col("name").endswith("fastq.gz")
    ).select("job_id", "parent", "path", "size")
    return cand.join(roots, ["job_id", "parent"]).select(
        "job_id", "run_name", "path", "size", F.col("parent").alias("root")
    ).dropDuplicates(["path"])


def merge_target_name(first_source: Column) -> Column:
    """Target file name from the first source's file name."""
    name = F.substring_index(first_source, "/", -1)
    found = F.regexp_extract(name, LANE_FILE_PATTERN, 0)
    return F.when(found == "", F.lit(UNDEFINED_TARGET)).otherwise(
        F.regexp_replace(found, LANE_TOKEN_PATTERN, MERGED_LANE_TOKEN)
    )


# Read token of a per-lane file name (R1, R2, I1, ...), used to keep mates apart.
READ_TOKEN_PATTERN = r"_([RI][0-9]+)_[0-9]+\.fastq\.gz$"


def lane_merge_plan(by_sample: DataFrame, undetermined: DataFrame, by_read: bool = False) -> DataFrame:
    """One merged target per sample folder plus one per root for undetermined reads.

    All files of a sample, R1 and R2 alike, go into one target named after
    the first file.  With ``by_read`` each read (R1, R2, I1, ...) gets its own
    target instead, so mates stay in separate files; the plan then has a
    ``read`` column ('' for names without a read token).
    """
    sample_plan = by_sample.select(
        "job_id",
        "run_name",
        F.lit("sample").alias("kind"),
        "sample_id",
        "sample_name",
        "project",
        F.col("folder").alias("base"),
        F.col("files").alias("sources"),
    )
    und_plan = (
        undetermined.groupBy("job_id", "run_name", "root")
        .agg(F.array_sort(F.collect_set("path")).alias("sources"))
        .select(
            "job_id",
            "run_name",
            F.lit("undetermined").alias("kind"),
            F.lit(None).cast("string").alias("sample_id"),
            F.lit(None).cast("string").alias("sample_name"),
            F.lit(None).cast("string").alias("project"),
            F.col("root").alias("base"),
            "sources",
        )
    )
    plan = sample_plan.unionByName(und_plan)
    if by_read:
        keys = ["job_id", "run_name", "kind", "sample_id", "sample_name", "project", "base"]
        per_file = plan.select(*keys, F.explode_outer("sources").alias("source"))
        read = F.regexp_extract(F.substring_index(F.col("source"), "/", -1), READ_TOKEN_PATTERN, 1)
        plan = (
            per_file.withColumn("read", F.coalesce(read, F.lit("")))
            .groupBy(*keys, "read")
            .agg(F.array_sort(F.collect_list("source")).alias("sources"))
        )
    target = F.when(
        F.size("sources") > 0,
        F.concat(F.col("base"), F.lit("/"), merge_target_name(F.col("sources")[0])),
    )
    return plan.select(
        "job_id", "run_name", "kind", "sample_id", "sample_name", "project",
        *(["read"] if by_read else []),
        target.alias("target"), "sources",
    )


def merge_report(plan: DataFrame, entries: DataFrame) -> DataFrame:
    """The plan with each target's source bytes and whether it may be written.

    ``status`` is false without sources, when the target is already listed, and
    when an earlier row (by job, run, kind and sample) has the same target.
    """
    sizes = entries.filter(~F.col("is_dir")).groupBy(F.col("path").alias("source")).agg(F.max("size").alias("size"))
    rows = (
        plan.withColumn("source", F.explode_outer("sources"))
        .join(sizes, "source", "left")
        .groupBy(*plan.columns)
        .agg(F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"))
    )
    listed = entries.select(F.col("path").alias("target")).distinct().withColumn("listed", F.lit(True))
    # Rows without a target never compete, so they are spread by job.
    contest = Window.partitionBy("target", F.when(F.col("target").isNull(), F.col("job_id")))
    order = ["job_id", "run_name", "kind", "project", "sample_id", "sample_name"]
    first = F.row_number().over(contest.orderBy(*(F.col(c).asc_nulls_first() for c in order))) == 1
    return rows.join(listed, "target", "left").select(
        *plan.columns, "bytes", (F.col("target").isNotNull() & F.col("listed").isNull() & first).alias("status")
    )


def pair_read_files(by_sample: DataFrame) -> DataFrame:
    """Each sample's R1 and R2 files side by side; files of other reads are left out.

    ``complete`` is false without an R1 file, and without an R2 file where the run has any.
    """
    mate = r"_R([12])_([0-9]+\.fastq\.gz)\z"
    name = F.substring_index("path", "/", -1)
    keys = ["job_id", "run_name", "sample_id", "sample_name", "project"]
    files = by_sample.select(*keys, F.explode("files").alias("path")).withColumn("read", F.regexp_extract(name, mate, 1))
    path_of = lambda read: F.max(F.when(F.col("read") == read, F.col("path")))
    pairs = (
        files.filter("read != ''")
        .groupBy(*keys, F.regexp_replace(name, mate, "_$2").alias("unit"))
        .agg(path_of("1").alias("fastq_1"), path_of("2").alias("fastq_2"))
    )
    paired_run = F.max(F.col("fastq_2").isNotNull()).over(Window.partitionBy("job_id", "run_name"))
    complete = F.col("fastq_1").isNotNull() & (F.col("fastq_2").isNotNull() | ~paired_run)
    return pairs.withColumn("complete", complete)


def samples_missing_outputs(
    job_requests: DataFrame, infos: DataFrame, entries: DataFrame, by_sample: DataFrame
) -> DataFrame:
    """Sheet samples with no folder ('no_folder') or an empty folder ('no_files') per root."""
    roots = output_roots(job_requests, entries)
    keys = ["job_id", "run_name", "sample_id", "sample_name", "project"]
    all_pairs = roots.join(infos, "job_id").select(*keys)
    found = by_sample.select(*keys, (F.size("files") > 0).alias("has_files"))
    return (
        all_pairs.join(found, keys, "left")
        .filter(F.col("has_files").isNull() | ~F.col("has_files"))
        .select(
            *keys,
            F.when(F.col("has_files").isNull(), F.lit("no_folder")).otherwise(F.lit("no_files")).alias("status"),
        )
        .distinct()
    )


def orphan_output_folders(
    job_requests: DataFrame, sample_rows: DataFrame, entries: DataFrame
) -> DataFrame:
    """Directories two levels below a run root that match no sheet sample (Reports/html excluded)."""
    roots = output_roots(job_requests, entries).select("job_id", "run_name", "root")
    level1 = entries.filter(F.col("is_dir")).select(
        "job_id", F.col("parent").alias("root"), F.col("name").alias("a"), F.col("path").alias("mid")
    ).join(roots, ["job_id", "root"]).distinct()
    level2 = entries.filter(F.col("is_dir")).select(
        "job_id", F.col("parent").alias("mid"), F.col("name").alias("b"), "path"
    )
    cand = level1.join(level2, ["job_id", "mid"]).filter(
        ~((F.col("a") == "Reports") & (F.col("b") == "html"))
    ).select("job_id", "run_name", "a", "b", "path")
    known = sample_rows.select(
        "job_id",
        F.col("fields")["Sample_Project"].alias("a"),
        F.col("fields")["Sample_ID"].alias("b"),
    ).filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()
    return (
        cand.join(known, ["job_id", "a", "b"], "left_anti")
        .select("job_id", "run_name", "path")
        .dropDuplicates(["path"])
    )


def match_orphan_folders(job_requests: DataFrame, sample_rows: DataFrame, entries: DataFrame) -> DataFrame:
    """The sheet sample that each orphaned folder most likely belongs to, by the fewest changed characters.

    Candidates are the samples of the job's sheet that have no folder in that run; each is
    named ``project/id``. Of equally close ones the first in the sheet is taken. A folder is
    compared with its run's candidates in place, so no table of pairs is made.
    """
    orphans = orphan_output_folders(job_requests, sample_rows, entries)
    value = lambda name: F.coalesce(F.try_element_at("fields", F.lit(name)), F.lit(""))
    samples = sample_rows.select("job_id", "row_no", value("Sample_ID").alias("sample_id"), value("Sample_Project").alias("project"))
    runs = output_roots(job_requests, entries).join(orphans, ["job_id", "run_name"], "left_semi").select("job_id", "run_name", "root").distinct()
    folder = join_path(F.col("root"), F.col("project"), F.col("sample_id"))
    listed = entries.filter("is_dir").select("job_id", F.col("path").alias("folder"))
    free = runs.join(samples, "job_id").withColumn("folder", folder).join(listed, ["job_id", "folder"], "left_anti")
    candidates = free.groupBy("job_id", "run_name").agg(F.collect_list(F.struct("row_no", "sample_id", "project")).alias("candidates"))
    name = F.array_join(F.slice(F.split("path", "/"), -2, 2), "/")
    compared = lambda c: F.struct(
        F.levenshtein("name", F.concat(c["project"], F.lit("/"), c["sample_id"])).alias("distance"), c["row_no"].alias("sample_no"),
        c["sample_id"].alias("sample_id"), c["project"].alias("project"),
    )
    found = orphans.withColumn("name", name).join(candidates, ["job_id", "run_name"], "left").withColumn("best", F.array_min(F.transform("candidates", compared)))
    return found.select("job_id", "run_name", "path", "best.sample_no", "best.sample_id", "best.project", "best.distance")


def runs_without_outputs(job_requests: DataFrame, runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Discovered runs of raw jobs with no ``<output_dir>/fastqFiles/<run>`` folder listed."""
    raw = job_requests.filter(F.col("source_kind") == "raw").select("job_id", "output_dir")
    dirs = entries.filter(F.col("is_dir")).select("job_id", "path")
    cand = runs.join(raw, "job_id").withColumn(
        "path", F.concat(F.col("output_dir"), F.lit("/fastqFiles/"), F.col("run_name"))
    )
    return cand.join(dirs, ["job_id", "path"], "left_anti").select("job_id", "run_name").distinct()


def storage_by_project_rollup(job_requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Bytes and file counts of produced FASTQ files by project and month, rolled up."""
    jobs = job_requests.select(
        "job_id", F.concat(F.col("output_dir"), F.lit("/fastqFiles/")).alias("prefix")
    )
    files = (
        entries.dropDuplicates(["entry_id"])
        .filter(~F.col("is_dir") & F.col("name").endswith(FASTQ_SUFFIX))
        .join(jobs, "job_id")
        .filter(F.col("path").startswith(F.col("prefix")))
        .withColumn("rest", F.split(F.expr("substring(path, length(prefix) + 1)"), "/", -1))
        .filter(F.size("rest") >= 2)
    )
    project = F.when(F.size("rest") == 2, F.lit("")).otherwise(F.col("rest")[1])
    month = F.trunc(utc_date(F.col("modified_at")), "month")
    return (
        files.select(project.alias("project"), month.alias("month"), "size")
        .rollup("project", "month")
        .agg(
            F.count("*").alias("files"),
            F.sum(F.coalesce("size", F.lit(0))).cast("long").alias("bytes"),
        )
    )
