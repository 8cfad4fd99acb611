"""Sample-sheet ingestion as Spark jobs over every job's meta folder at once.

A sheet is a small text file with four sections, ``[Header]``, ``[Reads]``,
``[Settings]`` and ``[Data]``.  The parser rules are strict on purpose (they are
the rules conversion has always applied), so a sheet exported with spreadsheet
padding or a misspelt marker parses the way it always did, and every refused
line is reported by :func:`sheet_rejects` instead of vanishing.

All operators take and return DataFrames.  Lines are exploded from the sheet
text inside one task (no shuffle); the section state machine is a running max
over a window per job, whose size is bounded by one sheet file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqdock.functions.text import comma_fields, ctrl_trim, split_lines, strict_int

# Section markers in rank order; a marker starts its section only when its rank
# is above the current one.
SECTION_MARKERS = ("[Header]", "[Reads]", "[Settings]", "[Data]")
SECTION_NAMES = ("none", "header", "reads", "settings", "data")


def _sheet_tier(name: Column) -> Column:
    low = F.lower(name)
    return (
        F.when(low.contains("sample") & low.contains("sheet"), F.lit(1))
        .when(name.endswith("csv"), F.lit(2))
    )


def choose_sheets(job_requests: DataFrame, meta_files: DataFrame) -> DataFrame:
    """At most one sheet per job: (job_id, file_id, name, content).

    First choice is a name containing 'sample' and 'sheet' in any case; only
    when there is none, a name ending in 'csv'.  Ties go to the smallest name,
    then the smallest file_id.  Directories are candidates too.

    Sheets are small texts that take long to parse, so they are dealt to a fixed number
    of tasks: by their size alone Spark would leave them all to a few.
    """
    tasks = int(meta_files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cand = (
        meta_files.select("job_id", "file_id", "name", "content")
        .repartition(tasks, "job_id")
        .withColumn("tier", _sheet_tier(F.col("name")))
        .filter(F.col("tier").isNotNull())
    )
    best = cand.groupBy("job_id").agg(
        F.min_by(
            F.struct("file_id", "name", "content"),
            F.struct("tier", "name", "file_id"),
        ).alias("pick")
    )
    return job_requests.select("job_id").join(best, "job_id", "left").select(
        "job_id",
        F.col("pick.file_id").alias("file_id"),
        F.col("pick.name").alias("name"),
        F.col("pick.content").alias("content"),
    )


def select_sample_sheet(job_requests: DataFrame, meta_files: DataFrame) -> DataFrame:
    return choose_sheets(job_requests, meta_files).select("job_id", "file_id", "name")


def sheet_lines(chosen: DataFrame, lenient: bool = False) -> DataFrame:
    """Kept, trimmed lines of each sheet, tagged with their section.

    Lines of length one or less are dropped before trimming; markers must be
    the whole trimmed line and only move forward.  ``lenient`` also strips
    trailing commas (spreadsheet padding) from every trimmed line, so a
    ``[Data],`` marker starts the data section and ``76,,,,`` is a read length;
    the default keeps the strict rules.
    """
    exploded = chosen.filter(F.col("content").isNotNull()).select(
        "job_id", F.posexplode(split_lines(F.col("content"))).alias("pos", "raw")
    )
    rank = F.lit(0)
    for i, marker in reversed(list(enumerate(SECTION_MARKERS, start=1))):
        rank = F.when(F.col("line") == marker, F.lit(i)).otherwise(rank)
    kept = (
        exploded.filter(F.length("raw") > 1)
        .select(
            "job_id",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            (F.regexp_replace(ctrl_trim(F.col("raw")), r",+\z", "") if lenient else ctrl_trim(F.col("raw"))).alias(
                "line"
            ),
        )
        .withColumn("rank", rank)
    )
    before = Window.partitionBy("job_id").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev = F.coalesce(F.max("rank").over(before), F.lit(0))
    section_names = F.element_at(
        F.array(*[F.lit(s) for s in SECTION_NAMES]), F.col("section_rank") + 1
    )
    return (
        kept.withColumn("prev_rank", prev)
        .filter(F.col("rank") <= F.col("prev_rank"))
        .withColumn("section_rank", F.col("prev_rank"))
        .select("job_id", "line_no", section_names.alias("section"), "line")
    )


def _pairs(lines: DataFrame, section: str) -> DataFrame:
    fields = comma_fields(F.col("line"))
    return (
        lines.filter(F.col("section") == section)
        .select("job_id", "line_no", fields.alias("f"))
        .filter(F.size("f") == 2)
        .groupBy("job_id", F.col("f")[0].alias("key"))
        .agg(F.max_by(F.col("f")[1], F.col("line_no")).alias("value"))
    )


def sheet_header(lines: DataFrame) -> DataFrame:
    """[Header] pairs: exactly two fields, untrimmed, last line wins."""
    return _pairs(lines, "header")


def sheet_settings(lines: DataFrame) -> DataFrame:
    """[Settings] pairs, same rules as the header."""
    return _pairs(lines, "settings")


def sheet_reads(lines: DataFrame) -> DataFrame:
    """Ordered read lengths; a line counts only when it is a whole integer."""
    w = Window.partitionBy("job_id").orderBy("line_no")
    return (
        lines.filter(F.col("section") == "reads")
        .select("job_id", "line_no", strict_int(F.col("line")).alias("cycles"))
        .filter(F.col("cycles").isNotNull())
        .select(
            "job_id",
            F.row_number().over(w).cast("int").alias("read_no"),
            "cycles",
        )
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    """Data-section lines with their fields and the sheet's column names."""
    w = Window.partitionBy("job_id").orderBy("line_no")
    return (
        lines.filter(F.col("section") == "data")
        .select("job_id", "line_no", "line", comma_fields(F.col("line")).alias("parts"))
        .withColumn("names", F.first("parts").over(w))
        .withColumn("is_names", F.row_number().over(w) == 1)
    )


def _zip_fields(names: Column, values: Column) -> Column:
    """Map column name -> value; padded with '', rightmost duplicate name wins."""
    entries = F.transform(
        names,
        lambda k, i: F.struct(
            k.alias("key"),
            F.coalesce(F.try_element_at(values, i + 1), F.lit("")).alias("value"),
            i.alias("i"),
        ),
    )
    last_only = F.filter(
        entries,
        lambda e: ~F.array_contains(F.slice(names, e["i"] + 2, F.size(names)), e["key"]),
    )
    return F.map_from_entries(
        F.transform(last_only, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    )


def sample_rows(lines: DataFrame) -> DataFrame:
    """Accepted sample rows with trimmed (``fields``) and as-written (``raw_fields``) maps."""
    data = _data_lines(lines)
    rows = data.filter(~F.col("is_names") & (F.size("parts") <= F.size("names")))
    trimmed = F.transform("parts", lambda v: ctrl_trim(v))
    w = Window.partitionBy("job_id").orderBy("line_no")
    return rows.select(
        "job_id",
        F.row_number().over(w).cast("int").alias("row_no"),
        "line_no",
        _zip_fields(F.col("names"), trimmed).alias("fields"),
        _zip_fields(F.col("names"), F.col("parts")).alias("raw_fields"),
        F.col("names").alias("data_headers"),
    )


def sheet_samples(lines: DataFrame) -> DataFrame:
    return sample_rows(lines).select("job_id", "row_no", "line_no", "fields")


def data_headers(lines: DataFrame) -> DataFrame:
    """The column-name list of each sheet's first data line."""
    return (
        _data_lines(lines)
        .filter("is_names")
        .select("job_id", F.col("names").alias("data_headers"))
    )


def sheet_rejects(lines: DataFrame) -> DataFrame:
    """Refused lines with a reason: bad_integer, long_row or no_section."""
    bad_int = lines.filter(
        (F.col("section") == "reads") & strict_int(F.col("line")).isNull()
    ).select("job_id", "line_no", F.lit("bad_integer").alias("reason"), "line")
    long_row = (
        _data_lines(lines)
        .filter(~F.col("is_names") & (F.size("parts") > F.size("names")))
        .select("job_id", "line_no", F.lit("long_row").alias("reason"), "line")
    )
    no_section = lines.filter(F.col("section") == "none").select(
        "job_id", "line_no", F.lit("no_section").alias("reason"), "line"
    )
    return bad_int.unionByName(long_row).unionByName(no_section)


def sample_infos(samples: DataFrame) -> DataFrame:
    """Distinct (sample_id, sample_name, project) per job; rows lacking a column are dropped."""
    f = F.col("fields")
    return (
        samples.filter(
            F.map_contains_key(f, "Sample_ID")
            & F.map_contains_key(f, "Sample_Name")
            & F.map_contains_key(f, "Sample_Project")
        )
        .select(
            "job_id",
            f["Sample_ID"].alias("sample_id"),
            f["Sample_Name"].alias("sample_name"),
            f["Sample_Project"].alias("project"),
        )
        .distinct()
    )


def assemble_sheets(
    job_requests: DataFrame, chosen: DataFrame, lines: DataFrame
) -> DataFrame:
    """One nested record per job; a job without a sheet gets empty sections."""
    header = sheet_header(lines).groupBy("job_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("header")
    )
    settings = sheet_settings(lines).groupBy("job_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("settings")
    )
    reads = sheet_reads(lines).groupBy("job_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("read_no", "cycles"))), lambda r: r["cycles"]
        ).alias("reads")
    )
    heads = data_headers(lines)
    samples = sample_rows(lines).groupBy("job_id").agg(
        F.transform(
            F.array_sort(
                F.collect_list(F.struct("row_no", "fields")),
                lambda a, b: (a["row_no"] - b["row_no"]).cast("int"),
            ),
            lambda r: r["fields"],
        ).alias("samples")
    )
    rejects = sheet_rejects(lines).groupBy("job_id").agg(F.count("*").cast("int").alias("rejects"))
    empty_map = F.create_map().cast("map<string,string>")
    out = (
        job_requests.select("job_id")
        .join(chosen.select("job_id", F.col("name").alias("sheet_name")), "job_id", "left")
        .join(header, "job_id", "left")
        .join(reads, "job_id", "left")
        .join(settings, "job_id", "left")
        .join(heads, "job_id", "left")
        .join(samples, "job_id", "left")
        .join(rejects, "job_id", "left")
    )
    return out.select(
        "job_id",
        "sheet_name",
        F.coalesce("header", empty_map).alias("header"),
        F.coalesce("reads", F.array().cast("array<int>")).alias("reads"),
        F.coalesce("settings", empty_map).alias("settings"),
        F.coalesce("data_headers", F.array().cast("array<string>")).alias("data_headers"),
        F.coalesce("samples", F.array().cast("array<map<string,string>>")).alias("samples"),
        F.coalesce("rejects", F.lit(0)).alias("rejects"),
    )


def validate_sample_sheets(
    job_requests: DataFrame, chosen: DataFrame, rows: DataFrame, lines: DataFrame, run_folders: DataFrame
) -> DataFrame:
    """Problems that should hold a job back from conversion, one row per (job, issue, detail)."""
    jobs = job_requests.select("job_id")
    no_sheet = chosen.filter(F.col("file_id").isNull()).select(
        "job_id", F.lit("no_sheet").alias("issue"), F.lit("").alias("detail")
    )
    has_sheet = chosen.filter(F.col("file_id").isNotNull()).select("job_id")
    no_samples = has_sheet.join(rows.select("job_id").distinct(), "job_id", "left_anti").select(
        "job_id", F.lit("no_samples").alias("issue"), F.lit("").alias("detail")
    )
    heads = has_sheet.join(data_headers(lines), "job_id", "left").select(
        "job_id", F.coalesce("data_headers", F.array().cast("array<string>")).alias("h")
    )
    required = F.array(*[F.lit(c) for c in ("Sample_ID", "Sample_Name", "Sample_Project", "index")])
    missing = heads.select(
        "job_id", F.explode(F.array_except(required, F.col("h"))).alias("detail")
    ).select("job_id", F.lit("missing_column").alias("issue"), "detail")
    f = F.col("fields")
    sid = f["Sample_ID"]
    dup_id = (
        rows.filter(sid.isNotNull())
        .groupBy("job_id", sid.alias("detail"))
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= 2)
        .select("job_id", F.lit("duplicate_sample_id").alias("issue"), "detail")
    )
    has_i2 = F.array_contains(F.col("data_headers"), "index2")
    barcode = F.when(has_i2, F.concat(f["index"], F.lit("+"), f["index2"])).otherwise(f["index"])
    dup_bc = (
        rows.filter(f["index"].isNotNull())
        .groupBy("job_id", barcode.alias("detail"))
        .agg(F.countDistinct(F.coalesce(sid, F.lit("\u0000"))).alias("ids"))
        .filter(F.col("ids") >= 2)
        .select("job_id", F.lit("duplicate_barcode").alias("issue"), "detail")
    )
    values = rows.select(
        "job_id", F.explode(F.array(f["index"], f["index2"])).alias("v")
    ).filter(F.col("v").isNotNull() & (F.col("v") != ""))
    bad_bc = values.filter(~F.col("v").rlike("^[ACGT]+$")).select(
        "job_id", F.lit("bad_barcode").alias("issue"), F.col("v").alias("detail")
    )
    index_cycles = run_folders.filter(F.col("read_cycles").isNotNull() & F.col("index_read").isNotNull()).select(
        "job_id",
        F.filter(
            F.transform(F.arrays_zip("read_cycles", "index_read"), lambda z: F.when(z["index_read"], z["read_cycles"])),
            lambda c: c.isNotNull(),
        ).alias("ic"),
    )
    per_index = rows.select(
        "job_id",
        F.explode(F.array(
            F.struct(F.lit(1).alias("k"), f["index"].alias("v")),
            F.struct(F.lit(2).alias("k"), f["index2"].alias("v")),
        )).alias("e"),
    ).select("job_id", "e.k", "e.v").filter(F.col("v").isNotNull() & (F.col("v") != ""))
    too_long = (
        per_index.join(index_cycles, "job_id")
        .filter(F.length("v") > F.try_element_at(F.col("ic"), F.col("k")))
        .select("job_id", F.lit("barcode_too_long").alias("issue"), F.col("v").alias("detail"))
    )
    out = (
        no_sheet.unionByName(no_samples)
        .unionByName(missing)
        .unionByName(dup_id)
        .unionByName(dup_bc)
        .unionByName(bad_bc)
        .unionByName(too_long)
    )
    return out.join(jobs, "job_id", "left_semi").distinct()


def jobs_ready(job_requests: DataFrame, issues: DataFrame) -> DataFrame:
    """Jobs with no sheet problem: the only ones conversion starts."""
    return job_requests.join(issues.select("job_id").distinct(), "job_id", "left_anti")


def store_sheets(sheets: DataFrame, rejects: DataFrame, sheets_path: str, quarantine_path: str) -> None:
    """Write the nested sheets table and the rejected lines (quarantine)."""
    sheets.write.mode("overwrite").parquet(sheets_path)
    rejects.write.mode("overwrite").parquet(quarantine_path)
