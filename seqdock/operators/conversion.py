"""Read conversion: options, bases masks, demultiplexing and FASTQ records.

The flow for every raw job and run at once:

1. ``resolve_options``: effective parameters from the request and the sheet.
2. ``run_layouts``: per run folder, which cycles form which read segment.
3. ``cut_segments``: per cluster, the read and index sequences (one join of
   clusters with the small per-run layout table; no shuffle of clusters when
   the layout table is small enough to broadcast).
4. ``demultiplex``: per cluster, the only sample whose barcodes match within
   the allowed mismatches.  Barcodes are cut into one block more than mismatches
   are allowed (``barcode_lookup``), so a matching cluster agrees with one block at
   least.  Clusters are equi-joined on blocks and compared with the few samples found
   there, so no cluster is ever paired with all samples of its job.
5. ``fastq_records``: four-line records keyed by output file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.functions.barcodes import barcode_block, mismatch_distance
from seqdock.functions.masks import run_layout
from seqdock.functions.text import ctrl_trim

# Request parameter names and their defaults.
MISMATCH_KEY = "barcodeMismatches"
MASK_KEY = "bases-mask"
INDEX_READS_KEY = "CreateFastqForIndexReads"
DEFAULT_MISMATCHES = "1"
MAX_MISMATCHES = 2

CANDIDATES_TYPE = "array<struct<sample_no:int,bc1:string,bc2:string>>"


def resolve_options(job_requests: DataFrame, chosen: DataFrame) -> DataFrame:
    """Effective parameters per job.

    Mismatches default to '1' and are kept as written; index reads are on
    unless the parameter is present and not exactly 'true'; the mask is kept as
    written.  Without a sheet the mask is blank and index reads are off.
    """
    p = F.col("params")

    def present(key: str) -> Column:
        return F.map_contains_key(p, F.lit(key))

    def value(key: str) -> Column:
        return F.try_element_at(p, F.lit(key))

    has_sheet = F.col("file_id").isNotNull()
    mismatches = F.when(present(MISMATCH_KEY), value(MISMATCH_KEY)).otherwise(F.lit(DEFAULT_MISMATCHES))
    index_reads = F.when(~has_sheet, F.lit(False)).otherwise(
        ~present(INDEX_READS_KEY) | F.coalesce(value(INDEX_READS_KEY) == "true", F.lit(False))
    )
    mask = F.when(~has_sheet, F.lit("")).when(present(MASK_KEY), value(MASK_KEY)).otherwise(F.lit(""))
    return job_requests.select("job_id", "params").join(
        chosen.select("job_id", "file_id"), "job_id", "left"
    ).select(
        "job_id",
        has_sheet.alias("has_sheet"),
        mismatches.alias("mismatches"),
        mask.alias("bases_mask"),
        index_reads.alias("index_reads"),
    )


def mismatch_level(mismatches: Column) -> Column:
    """0, 1 or 2 from the trimmed parameter; anything else is null (job not demultiplexed)."""
    t = ctrl_trim(mismatches)
    return F.when(t.isin("0", "1", "2"), t.cast("int"))


def _index_value(key: str) -> Column:
    return F.coalesce(F.col("fields")[key], F.lit(""))


def first_barcode_lengths(sample_rows: DataFrame) -> DataFrame:
    """Length of the first non-empty index and index2 value of each sheet, in row order."""
    i1, i2 = _index_value("index"), _index_value("index2")
    return sample_rows.groupBy("job_id").agg(
        F.min_by(F.when(i1 != "", F.length(i1)), F.when(i1 != "", F.col("row_no"))).alias("first_index_len"),
        F.min_by(F.when(i2 != "", F.length(i2)), F.when(i2 != "", F.col("row_no"))).alias("first_index2_len"),
    )


def run_layouts(
    job_requests: DataFrame, run_folders: DataFrame, options: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Per run of a raw job: total cycles, segment layout and the job's options."""
    raw = job_requests.filter(F.col("source_kind") == "raw").select("job_id")
    # A run is one short row, yet its mask takes long to parse: by size alone one task would get them all.
    tasks = int(run_folders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (
        run_folders.filter(F.col("read_cycles").isNotNull())
        .repartition(tasks, "job_id")
        .join(raw, "job_id", "left_semi")
        .join(options, "job_id", "left")
        .join(lengths, "job_id", "left")
    )
    layout = run_layout(
        F.col("bases_mask"),
        F.col("read_cycles"),
        F.col("index_read"),
        F.col("first_index_len"),
        F.col("first_index2_len"),
    )
    return (
        runs.select(
            "run_name",
            "job_id",
            F.aggregate("read_cycles", F.lit(0).cast("long"), lambda a, c: a + c).alias("total_cycles"),
            layout.alias("layout"),
            mismatch_level(F.col("mismatches")).alias("m"),
            F.coalesce("index_reads", F.lit(False)).alias("index_reads"),
        )
        .filter(F.col("layout").isNotNull())
    )


def _cut(text: Column, ranges: Column) -> Column:
    return F.array_join(F.transform(ranges, lambda r: text.substr(r["start"], r["len"])), "")


def cut_segments(clusters: DataFrame, layouts: DataFrame) -> DataFrame:
    """Clusters of laid-out runs whose bases cover every cycle, with their segments."""
    joined = clusters.join(layouts, "run_name").filter(F.length("bases") == F.col("total_cycles"))
    segs = F.transform(
        "layout",
        lambda s: F.struct(
            s["read_no"].alias("read_no"),
            s["kind"].alias("kind"),
            _cut(F.col("bases"), s["ranges"]).alias("seq"),
            F.when(F.col("quals").isNotNull(), _cut(F.col("quals"), s["ranges"])).alias("qual"),
        ),
    )
    return joined.select(
        "cluster_id",
        "run_name",
        "job_id",
        "lane",
        "tile",
        "x",
        "y",
        "passed_filter",
        "m",
        "index_reads",
        segs.alias("segs"),
    )


def apply_bases_mask(segmented: DataFrame) -> DataFrame:
    """One row per cluster and kept read segment."""
    return segmented.select("cluster_id", "run_name", F.explode("segs").alias("s")).select(
        "cluster_id",
        "run_name",
        F.col("s.read_no").alias("read_no"),
        F.col("s.kind").alias("kind"),
        F.col("s.seq").alias("seq"),
        F.col("s.qual").alias("qual"),
    )


def demux_samples(sample_rows: DataFrame) -> DataFrame:
    """Samples for demultiplexing: repeated (id, index, index2) rows count once."""
    f = F.col("fields")
    rows = sample_rows.select(
        "job_id",
        "row_no",
        f["Sample_ID"].alias("sample_id"),
        f["Sample_Name"].alias("sample_name"),
        f["Sample_Project"].alias("project"),
        _index_value("index").alias("bc1"),
        _index_value("index2").alias("bc2"),
    )
    return (
        rows.groupBy("job_id", "sample_id", "bc1", "bc2")
        .agg(F.min_by(F.struct("row_no", "sample_name", "project"), F.col("row_no")).alias("r"))
        .select(
            "job_id",
            F.col("r.row_no").alias("sample_no"),
            "sample_id",
            F.col("r.sample_name").alias("sample_name"),
            F.col("r.project").alias("project"),
            "bc1",
            "bc2",
        )
    )


def demux_jobs(samples: DataFrame, levels: DataFrame) -> DataFrame:
    """Per job: mismatch level, first barcodes' lengths and the samples that have only a second barcode."""
    only_second = F.when((F.col("bc1") == "") & (F.col("bc2") != ""), F.struct("sample_no", "bc1", "bc2"))
    per_job = samples.groupBy("job_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("bc1") != "", F.length("bc1")))).alias("lens1"),
        F.collect_list(only_second).alias("wild"),
    )
    return levels.join(per_job, "job_id", "left").select(
        "job_id",
        "m",
        F.coalesce("lens1", F.array().cast("array<int>")).alias("lens1"),
        F.coalesce("wild", F.array().cast(CANDIDATES_TYPE)).alias("wild"),
    )


def barcode_lookup(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """The samples of each block of each job's first barcodes.

    Rows (job_id, blen, block, piece, cands): ``cands`` lists the samples whose barcode of
    length ``blen`` has ``piece`` as this block. There are three rows per sample at most.
    """
    levels = jobs.filter(F.col("m").isNotNull()).select("job_id", "m")
    blocks = samples.filter(F.col("bc1") != "").join(levels, "job_id").select(
        "job_id", "sample_no", "bc1", "bc2", "m", F.length("bc1").alias("blen"), F.explode(F.sequence(F.lit(0), F.col("m"))).alias("block")
    )
    piece = barcode_block(F.col("bc1"), F.col("blen"), F.col("block"), F.col("m") + 1)
    return blocks.groupBy("job_id", "blen", "block", piece.alias("piece")).agg(
        F.collect_list(F.struct("sample_no", "bc1", "bc2")).alias("cands")
    )


def length_slots(jobs: DataFrame) -> int:
    """How many distinct index lengths the most varied job has (usually 1)."""
    row = jobs.agg(F.max(F.size("lens1")).alias("k")).first()
    return int(row["k"] or 0)


def demultiplex(
    segmented: DataFrame, jobs: DataFrame, lookup: DataFrame, names: DataFrame, slots: int
) -> DataFrame:
    """Assign each passing cluster to its only matching sample, else sample_no 0.

    Keeps the cluster's segments for downstream records and reports. ``names`` has
    ``job_id``, ``sample_no``, ``sample_id``, ``sample_name`` and ``project``.
    """
    run_jobs = jobs.filter(F.col("m").isNotNull()).select("job_id", F.col("m").alias("level"), "lens1", "wild")
    c = (
        segmented.filter((F.size("segs") > 0) & F.coalesce(F.col("passed_filter"), F.lit(True)))
        .join(run_jobs, "job_id")
    )
    idx = F.filter("segs", lambda s: s["kind"] == "index")
    c = c.withColumn("idx1", F.coalesce(F.try_element_at(idx, F.lit(1))["seq"], F.lit(""))).withColumn(
        "idx2", F.coalesce(F.try_element_at(idx, F.lit(2))["seq"], F.lit(""))
    )
    found = [F.col("wild")]
    for slot in range(slots):
        length = F.try_element_at("lens1", F.lit(slot + 1))
        for block in range(MAX_MISMATCHES + 1):
            cands = f"_cands_{slot}_{block}"
            own = lookup.filter(F.col("block") == block).select(
                F.col("job_id").alias("_job"), F.col("blen").alias("_blen"), F.col("piece").alias("_piece"), F.col("cands").alias(cands)
            )
            piece = barcode_block(F.col("idx1"), length, F.lit(block), F.col("level") + 1)
            same = (F.col("job_id") == F.col("_job")) & (length == F.col("_blen")) & (piece == F.col("_piece"))
            c = c.join(own, same, "left").drop("_job", "_blen", "_piece")
            found.append(F.coalesce(cands, F.array().cast(CANDIDATES_TYPE)))
    compared = F.transform(
        F.array_distinct(F.concat(*found)),
        lambda e: F.struct(
            e["sample_no"].alias("sample_no"),
            mismatch_distance(F.col("idx1"), e["bc1"]).alias("d1"),
            mismatch_distance(F.col("idx2"), e["bc2"]).alias("d2"),
        ),
    )
    matches = F.filter(compared, lambda e: (e["d1"] <= F.col("level")) & (e["d2"] <= F.col("level")))
    hit = F.when(F.size(matches) == 1, F.try_element_at(matches, F.lit(1)))
    c = c.withColumn("hit", hit).select(
        "cluster_id", "job_id", "run_name", "lane", "tile", "x", "y", "index_reads", "segs",
        F.coalesce("hit.sample_no", F.lit(0)).alias("sample_no"), (F.col("hit.d1") + F.col("hit.d2")).alias("distance"),
    )
    return c.join(names, ["job_id", "sample_no"], "left").select(
        "cluster_id", "job_id", "run_name", "lane", "tile", "x", "y", "index_reads", "segs", "sample_no", "sample_id", "sample_name", "project", "distance"
    )


DEMUX_COLUMNS = (
    "cluster_id", "job_id", "run_name", "lane", "sample_no", "sample_id", "sample_name", "project", "distance",
)


def fastq_records(demuxed: DataFrame) -> DataFrame:
    """Four-line FASTQ record per demultiplexed read segment, keyed by output file."""
    numbered = F.transform(
        "segs",
        lambda s, i: F.struct(
            s["kind"].alias("kind"),
            s["seq"].alias("seq"),
            s["qual"].alias("qual"),
            F.size(F.filter(F.slice("segs", 1, i + 1), lambda t: t["kind"] == s["kind"])).alias("n"),
        ),
    )
    index_tag = F.array_join(
        F.transform(F.filter("segs", lambda s: s["kind"] == "index"), lambda s: s["seq"]), "+"
    )
    rows = demuxed.select(
        "cluster_id", "job_id", "run_name", "sample_no", "lane", "tile", "x", "y", "index_reads",
        index_tag.alias("index_tag"),
        F.explode(numbered).alias("s"),
    ).filter(
        F.col("s.qual").isNotNull() & ((F.col("s.kind") == "read") | F.col("index_reads"))
    )
    label = F.concat(F.when(F.col("s.kind") == "read", F.lit("R")).otherwise(F.lit("I")), F.col("s.n").cast("string"))
    record = F.concat(
        F.lit("@"), F.col("run_name"), F.lit(":"), F.col("lane").cast("string"), F.lit(":"),
        F.col("tile").cast("string"), F.lit(":"), F.col("x").cast("string"), F.lit(":"),
        F.col("y").cast("string"), F.lit(" "), F.col("s.n").cast("string"), F.lit(":N:0:"),
        F.col("index_tag"), F.lit("\n"), F.col("s.seq"), F.lit("\n+\n"), F.col("s.qual"), F.lit("\n"),
    )
    return rows.select(
        "cluster_id", "job_id", "run_name", "sample_no", label.alias("read_label"), record.alias("record"),
        "lane", "tile", "x", "y",
    )


def barcode_collisions(samples: DataFrame, levels: DataFrame) -> DataFrame:
    """Sample pairs of one sheet whose barcodes are within twice the mismatch level.

    Pairs are found by joining on shared keys of a pigeonhole split: two
    barcodes of length L within distance 2m agree exactly on at least one of
    2m + 1 blocks, so only samples sharing a block are compared.
    """
    s = samples.join(levels.filter(F.col("m").isNotNull()), "job_id").select(
        "job_id", F.col("sample_no").alias("row"), "sample_id", "bc1", "bc2", "m",
        F.length("bc1").alias("blen"),
    )
    blocks = s.withColumn("b", F.explode(F.sequence(F.lit(0), 2 * F.col("m")))).withColumn(
        "start", F.floor(F.col("b") * F.col("blen") / (2 * F.col("m") + 1)).cast("int") + 1
    ).withColumn(
        "stop", F.floor((F.col("b") + 1) * F.col("blen") / (2 * F.col("m") + 1)).cast("int") + 1
    ).withColumn("piece", F.expr("substring(bc1, start, stop - start)"))
    a = blocks.select(*[F.col(c).alias(f"{c}_a") for c in ("job_id", "row", "sample_id", "bc1", "bc2", "m", "blen", "b", "piece")])
    b = blocks.select(*[F.col(c).alias(f"{c}_b") for c in ("job_id", "row", "sample_id", "bc1", "bc2", "b", "blen", "piece")])
    pairs = (
        a.join(
            b,
            (F.col("job_id_a") == F.col("job_id_b"))
            & (F.col("blen_a") == F.col("blen_b"))
            & (F.col("b_a") == F.col("b_b"))
            & (F.col("piece_a") == F.col("piece_b"))
            & (F.col("row_a") < F.col("row_b")),
        )
        .select("job_id_a", "row_a", "row_b", "sample_id_a", "sample_id_b", "bc1_a", "bc1_b", "bc2_a", "bc2_b", "m_a")
        .distinct()
    )
    d1 = _plain_hamming(F.col("bc1_a"), F.col("bc1_b"))
    both2 = (F.col("bc2_a") != "") & (F.col("bc2_b") != "")
    d2 = F.when(both2, _plain_hamming(F.col("bc2_a"), F.col("bc2_b"))).otherwise(F.lit(0))
    ok2 = ~both2 | ((F.length("bc2_a") == F.length("bc2_b")) & (d2 <= 2 * F.col("m_a")))
    return (
        pairs.filter((d1 <= 2 * F.col("m_a")) & ok2)
        .select(
            F.col("job_id_a").alias("job_id"),
            F.col("row_a").alias("row_a"),
            F.col("row_b").alias("row_b"),
            F.col("sample_id_a").alias("sample_a"),
            F.col("sample_id_b").alias("sample_b"),
            (d1 + d2).alias("distance"),
        )
    )


def _plain_hamming(a: Column, b: Column) -> Column:
    """Hamming distance of two equal-length strings (case-sensitive)."""
    return F.aggregate(
        F.sequence(F.lit(1), F.length(a)),
        F.lit(0),
        lambda acc, i: acc + F.when(F.substring(a, i, 1) != F.substring(b, i, 1), 1).otherwise(0),
    )
