"""FASTQ sinks: gzip record files per sample and read, and lane-file merging.

``write_fastq`` writes one folder per (job, run, sample, read). A facility has
far more samples than tasks, so most files are small, and each task writes its own
and reports them: nobody has to list or commit them all afterwards.
Records are spread over (job, run, sample, bucket)
where the bucket is a hash of the cluster id, so every read of one cluster
(R1, R2, I1, ...) lands in the same task, and sorting each task by (lane,
tile, cluster) keeps mates in the same order in every read file.  A run gets
one bucket per ``clusters_per_file`` of its clusters, counted from the run
column alone, so a sample holding a large share of a big run (often
Undetermined) is written by many tasks while small runs give one file per
sample and read.  Lanes are not part of the file key, so lanes are merged.

``concat_targets`` performs planned lane merges on the executors: each target
is the byte concatenation of its sources (gzip members concatenate into a
valid gzip file), and an existing target is never replaced.
"""

from __future__ import annotations

import filecmp
import os
import re
import shutil
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqdock.session import cut_lineage, local_path, stored

FILE_KEYS = ["job_id", "run_name", "sample_no", "read_label"]
#: Bases and qualities hardly repeat: higher levels of gzip take six times as long for files a tenth smaller.
GZIP_LEVEL = 1


class GzipPart:
    """A gzip file that gets its name when it is complete, so a repeated task replaces it as a whole."""

    def __init__(self, path: str):
        self.path, self.part = path, f"{path}.part-{uuid.uuid4().hex}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        self.file = open(self.part, "xb")
        self.packer = zlib.compressobj(GZIP_LEVEL, wbits=31)

    def write(self, text: str) -> None:
        self.file.write(self.packer.compress(text.encode()))

    def finish(self) -> int:
        """Bytes of the complete file."""
        self.file.write(self.packer.flush())
        size = self.file.tell()
        self.file.close()
        os.replace(self.part, self.path)
        return size

    def drop(self) -> None:
        self.file.close()
        if os.path.exists(self.part):
            os.remove(self.part)


def _folder(keys: list[str], values: tuple) -> str:
    """Folders named ``key=value``, as Spark names and reads those of a partitioned table."""
    escape = lambda v: re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", str(v))
    return "/".join(f"{k}={escape(v) or '__HIVE_DEFAULT_PARTITION__'}" for k, v in zip(keys, values))


def write_gzip(texts: DataFrame, keys: list[str], out_dir: str) -> DataFrame:
    """Write the column ``text`` to a gzip file per partition and value of ``keys``; return the files.

    Rows of one file must follow each other in their partition. ``out_dir`` is a folder that
    all executors can open. The result has ``keys``, ``path`` and ``bytes``.
    """
    root, name = local_path(out_dir).rstrip("/"), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = f"part-{TaskContext.get().partitionId():05d}-{name}.txt.gz"
        current, file, done, kinds = None, None, [], []

        def files() -> pa.RecordBatch:
            columns = [*zip(*done)] or [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*keys, "path", "bytes"])

        try:
            for batch in batches:
                kinds = [*batch.schema.types[:-1], pa.string(), pa.int64()]
                *own, text = (c.to_pylist() for c in batch.columns)
                for values, rows in groupby(zip(zip(*own), text), key=itemgetter(0)):
                    if values != current:
                        if file:
                            done.append((*current, file.path, file.finish()))
                        current, file = values, GzipPart(f"{root}/{_folder(keys, values)}/{part}")
                    file.write("".join([r[1] for r in rows]))
                yield files()
                done = []
            if file:
                done = [(*current, file.path, file.finish())]
                yield files()
        finally:
            if file:
                file.drop()

    columns = texts.select(*keys, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields[:-1])
    return stored(columns.mapInArrow(run, f"{schema}, path string, bytes long"), "written-files")


def write_fastq(
    records: DataFrame, out_dir: str, run_sizes: DataFrame | None = None, clusters_per_file: int = 2_000_000
) -> DataFrame:
    """Write gzip FASTQ files and return the written files with their sizes.

    ``out_dir`` must be new or empty, so no read is there twice and no earlier file gets lost.
    ``run_sizes`` (run_name, clusters) sets the bucket count of each run; by
    default the records are counted (a second pass over them).
    """
    spark = records.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if run_sizes is None:
        run_sizes = records.filter(F.col("read_label") == "R1").groupBy("run_name").agg(
            F.count("*").alias("clusters")
        )
    buckets = run_sizes.select(
        "run_name", F.greatest(F.lit(1), F.ceil(F.col("clusters") / clusters_per_file)).cast("int").alias("_buckets")
    )
    spread = (
        records.join(buckets, "run_name", "left")
        .withColumn("_bucket", F.pmod(F.xxhash64("cluster_id"), F.coalesce(F.col("_buckets"), F.lit(1))))
        .repartition(n, "job_id", "run_name", "sample_no", "_bucket")
        .sortWithinPartitions(*FILE_KEYS, "lane", "tile", "cluster_id")
    )
    if "://" in local_path(out_dir):  # a store that only Spark can write to
        lines = spread.select(*FILE_KEYS, F.regexp_replace("record", r"\n\z", "").alias("value"))
        lines.write.partitionBy(*FILE_KEYS).option("compression", "gzip").text(out_dir)
        return written_files(spark, out_dir)
    if os.path.isdir(local_path(out_dir)) and os.listdir(local_path(out_dir)):
        raise FileExistsError(f"{out_dir} holds files already")
    return write_gzip(spread.withColumn("text", F.coalesce("record", F.lit("\n"))), FILE_KEYS, out_dir)


def written_files(spark, out_dir: str) -> DataFrame:
    """Files below ``out_dir`` (path and bytes) with their partition columns."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz")
    if files.load(out_dir).select("path").isEmpty():  # without files there are no partition columns
        return spark.createDataFrame([], "job_id string, run_name string, sample_no int, read_label string, path string, bytes long")
    listing = (
        files
        .schema("path string, modificationTime timestamp, length long, content binary, "
                "job_id string, run_name string, sample_no int, read_label string")
        .load(out_dir)
    )
    return listing.select(*FILE_KEYS, "path", F.col("length").alias("bytes"))


def _move(source: str, target: str) -> bool:
    """Move a written part file to its published name, which must be free; a repeated move is a no-op."""
    src, dst = local_path(source), local_path(target)
    if not os.path.exists(src):
        if not os.path.exists(dst):
            raise FileNotFoundError(f"neither {source} nor {target} can be opened as a file")
        return True
    os.makedirs(os.path.dirname(dst) or ".", exist_ok=True)
    if os.path.exists(dst):
        raise FileExistsError(f"{target} has other reads; {source} stays where it is")
    os.rename(src, dst)
    return True


def publish_fastq(written: DataFrame, samples: DataFrame, jobs: DataFrame, root: str = "") -> DataFrame:
    """Move written part files into each job's output tree under sample-sheet names.

    A file of sample ``n`` lands in ``<output_dir>/fastqFiles/<run>/<project>/<id>/``
    as ``<name>_S<k>_L_ALL_<read>_<chunk>.fastq.gz``, where ``k`` numbers the
    job's samples in sheet order and ``chunk`` numbers the parts of one sample
    and read (001, 002, ...); undetermined reads land in the run folder as
    ``Undetermined_S0_...``.  With ``root`` set, output folders are placed
    below it.  The moves run on the executors; the listing stays distributed.
    """
    base = local_path(root).rstrip("/")
    numbered = samples.select(
        "job_id", "sample_no", "sample_id", "sample_name", "project",
        F.dense_rank().over(Window.partitionBy("job_id").orderBy("sample_no")).alias("s_index"),
    )
    chunk = F.row_number().over(Window.partitionBy(*FILE_KEYS).orderBy("path"))
    files = (
        written.join(numbered, ["job_id", "sample_no"], "left")
        .join(jobs.select("job_id", "output_dir"), "job_id")
        .withColumn("chunk", chunk)
    )
    # Names come from sheets: none may leave its folder or be empty.
    safe = lambda name: F.nullif(F.regexp_replace(F.trim(name), r"/|^\.+$", "_"), F.lit(""))
    undetermined = F.col("sample_no") == 0
    run_folder = F.concat_ws("/", F.col("output_dir"), F.lit("fastqFiles"), F.col("run_name"))
    folder = F.when(undetermined, run_folder).otherwise(
        F.concat_ws("/", run_folder, safe("project"), safe("sample_id"))
    )
    name = F.concat(
        F.when(undetermined, F.lit("Undetermined")).otherwise(F.coalesce(safe("sample_name"), safe("sample_id"), F.concat(F.lit("sample"), "sample_no"))),
        F.lit("_S"),
        F.when(undetermined, F.lit(0)).otherwise(F.col("s_index")).cast("string"),
        F.lit("_L_ALL_"),
        F.col("read_label"),
        F.lit("_"),
        F.lpad(F.col("chunk").cast("string"), F.greatest(F.lit(3), F.length(F.col("chunk").cast("string"))), F.lit("0")),
        F.lit(".fastq.gz"),
    )
    target = F.concat(F.lit(base), F.concat(F.lit("/"), F.regexp_replace(folder, "^/+", ""))) if base else folder
    plan = files.select(*FILE_KEYS, "path", "bytes", F.concat(target, F.lit("/"), name).alias("target"))
    n = int(written.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.copy()
            pdf["moved"] = [_move(p, t) for p, t in zip(pdf["path"], pdf["target"])]
            yield pdf

    schema = (
        "job_id string, run_name string, sample_no int, read_label string, path string, bytes long, "
        "target string, moved boolean"
    )
    # materialized once: the moves must run exactly once, and the listing they
    # start from is gone afterwards
    moved = cut_lineage(plan.repartition(n, "job_id", "run_name").mapInPandas(run, schema))
    return moved.select(*FILE_KEYS, F.col("target").alias("path"), "bytes", "moved")


def _concat(target: str, sources: list[str]) -> tuple[bool, int]:
    """Write a target next to its place, then link it there, which fails if something has that name.

    A task that runs again finds its own earlier target, with the same bytes, and is content.
    """
    path = local_path(target)
    os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
    part = f"{path}.part-{uuid.uuid4().hex}"
    try:
        with open(part, "xb") as out:
            for src in sources:
                with open(local_path(src), "rb") as fh:
                    shutil.copyfileobj(fh, out, 1 << 20)
        size = os.path.getsize(part)
        try:
            os.link(part, path)
        except FileExistsError:
            return (True, size) if filecmp.cmp(part, path, shallow=False) else (False, 0)
        return True, size
    except FileNotFoundError:
        return False, 0
    finally:
        if os.path.exists(part):
            os.remove(part)


def concat_targets(report: DataFrame) -> DataFrame:
    """Write every target whose status is true; report (target, written, bytes).

    A target whose sources can't all be found isn't written.
    """
    todo = report.filter(F.col("status")).select("target", "sources")
    n = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(t, *_concat(t, list(s))) for t, s in zip(pdf["target"], pdf["sources"])]
            yield pd.DataFrame(rows, columns=["target", "written", "bytes"])

    return todo.repartition(n, "target").mapInPandas(run, "target string, written boolean, bytes long")
