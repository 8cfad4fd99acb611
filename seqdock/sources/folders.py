"""Listing of real folders: every entry below given roots, read by the executors.

Folders are listed level by level, each level dealt out anew, so one root with most of
the entries is shared by all tasks. Unlike Spark's own file listing this one knows empty
folders and names that begin with a dot or an underscore. It needs the folders mounted on
every executor.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.session import local_path, stored

ENTRY = "root string, path string, parent string, name string, is_dir boolean, size long, modified_at timestamp"
#: Entries sent on at once.
ENTRIES_AT_ONCE = 10_000


def list_folders(roots: DataFrame, base: str = "", once: bool = False) -> DataFrame:
    """Every folder and file at any depth below each distinct ``root``, which itself gives no row.

    Paths are given without ``base``, the folder below which all roots lie. Roots that
    don't exist, or are null or files, give no rows; a ``base`` that an executor doesn't
    see is an error. ``size`` is null for folders. Links are listed, not followed.

    With ``once`` no path comes twice: a folder that is itself a root isn't read again for
    a root above it, and roots are the same if they differ only in slashes at their end.
    """
    mount = local_path(base).rstrip("/")

    def entries(root: str, folder: str) -> Iterator[tuple]:
        if not os.path.isdir(mount or "/"):
            raise FileNotFoundError(f"{mount} isn't mounted here")
        try:
            found = os.scandir(mount + "/" + folder.strip("/"))
        except (FileNotFoundError, NotADirectoryError):
            return
        with found:
            for entry in found:
                is_dir, about = entry.is_dir(follow_symlinks=False), entry.stat(follow_symlinks=False)
                parent = folder.rstrip("/")
                size = None if is_dir else about.st_size
                yield root, f"{parent}/{entry.name}", parent, entry.name, is_dir, size, about.st_mtime_ns // 1000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.timestamp("us", "UTC")]
        names = [part.split()[0] for part in ENTRY.split(", ")]

        def rows(held: list[tuple]) -> pa.RecordBatch:
            columns = zip(*held) if held else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        held: list[tuple] = []
        for batch in batches:
            for root, folder in zip(*(c.to_pylist() for c in batch.columns)):
                for entry in entries(root, folder):
                    held.append(entry)
                    if len(held) == ENTRIES_AT_ONCE:
                        yield rows(held)
                        held = []
        yield rows(held)

    tasks = int(roots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    given = roots.filter("root is not null")
    if once:
        given = stored(given.select(F.rtrim("root", F.lit("/")).alias("root")).distinct(), "folder-roots")
    folders, levels = given.select("root", F.col("root").alias("folder")).distinct(), []
    while not levels or not folders.isEmpty():
        if once and levels:
            folders = folders.join(given.select(F.col("root").alias("folder")), "folder", "left_anti").select("root", "folder")
        levels.append(stored(folders.repartition(tasks, "root", "folder").mapInArrow(run, ENTRY), "folder-level"))
        folders = levels[-1].filter("is_dir").select("root", F.col("path").alias("folder"))
    return reduce(DataFrame.unionByName, levels)
