"""Reading gzip FASTQ files as a table of records, with broken ones set apart.

A quality line may begin with ``@`` or ``+`` like other lines, so a record's end is told
by what follows: after a quality line comes the next header, after a header come bases,
which never begin with ``@``. Each gzip file is read by one task from start to end. Files
are dealt to tasks at random, so the largest don't meet in one. Spark lists them and also
reads those in a store that can't be opened like a folder.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.session import local_path

#: Lines put together when they belong to no record.
MOST_STRAY = 1000
RECORD = "file string, header string, seq string, qual string, broken string"
#: Characters read at once.
CHUNK = 1 << 20


def begins_record(lines: list[str], i: int) -> bool:
    return lines[i].startswith("@") and i + 2 < len(lines) and lines[i + 2].startswith("+")


def take_records(lines: list[str], last: bool) -> tuple[list[tuple], int]:
    """Records at the start of ``lines``, and how many lines they take.

    Unless these are the ``last`` lines of a file, a record is left for later when the
    lines that tell where it ends are still to come. Lines that belong to no record are
    put together as one broken one.
    """
    found, i, n = [], 0, len(lines)
    while i < n and (last or i + 5 < n):
        if begins_record(lines, i):
            complete = i + 3 < n and (i + 4 == n or lines[i + 4].startswith("@") or not begins_record(lines, i + 3))
            qual = lines[i + 3] if complete else None
            end = i + 3 + complete
            good = complete and len(qual) == len(lines[i + 1])
            found.append((lines[i][1:], lines[i + 1], qual if good else None, None if good else "\n".join(lines[i:end])))
        else:
            end = i + 1
            while end < n and end - i < MOST_STRAY and not begins_record(lines, end):
                end += 1
            if not last and end + 2 >= n and end - i < MOST_STRAY:
                break
            if any(lines[i:end]):
                found.append((None, None, None, "\n".join(lines[i:end])))
        i = end
    return found, i


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in [*zip(*rows)] or [[]] * len(names)], names)


def read_fastq(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ``*.gz`` files at any depth below ``path``.

    ``file`` is a record's file. ``header`` comes without its ``@``. ``broken`` is null for
    good records. Otherwise it holds the record's own lines, and ``qual`` is null: its
    quality line is missing or doesn't fit its bases, or the lines form no record at all.
    A broken record doesn't affect its neighbours.
    """

    def from_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for file, place in zip(*(c.to_pylist() for c in batch.columns)):
                with gzip.open(local_path(place), "rt", encoding="utf-8-sig", errors="replace", newline="\n") as text:
                    lines, more = [], True
                    while more:
                        more = text.readlines(CHUNK)
                        lines += [v.removesuffix("\n").removesuffix("\r") for v in more]
                        found, taken = take_records(lines, last=not more)
                        lines = lines[taken:]
                        held += [(file, *record) for record in found]
                        size += sum(map(len, more))
                        if size >= CHUNK:
                            yield as_batch(held)
                            held, size = [], 0
        yield as_batch(held)

    def from_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, lines = None, []

        def records(last: bool) -> pa.RecordBatch:
            nonlocal lines
            found, taken = take_records(lines, last)
            lines = lines[taken:]
            return as_batch([(file, *record) for record in found])

        for batch in batches:
            if not batch.num_rows:
                continue
            files, values, begin = pc.run_end_encode(batch.column(0)), batch.column(1).to_pylist(), 0
            for own, end in zip(files.values.to_pylist(), files.run_ends.to_pylist()):
                if own != file:
                    yield records(last=True)
                    file, lines = own, []
                lines += [v.removesuffix("\r") for v in values[begin:end]]
                yield records(last=False)
                begin = end
        yield records(last=True)

    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz")
    file = F.col("_metadata.file_path").alias("file")
    if "://" in local_path(path):  # a store that only Spark can read from
        return reader.option("lineSep", "\n").text(path).select(file, "value").mapInArrow(from_lines, RECORD)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return reader.format("binaryFile").load(path).select(file, "path").repartition(tasks, "path").mapInArrow(from_files, RECORD)
