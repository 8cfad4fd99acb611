"""Sharding by jump consistent hashing: where a document lies depends on its key and the number of shards.

Shards appended at the end take rows only into themselves, and no table of places on
a ring is kept. The shards are written as files of bounded size. A document's slot is
its place in its shard, which the files themselves tell.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm.common import documents, whole_text
from seqdock.session import stored, work_path

SHARDS = 24
#: Bytes that each row takes beside its text.
ROW_BYTES = 8
#: Text in one file of a shard, before compression.
FILE_BYTES = 256 << 20


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key (Lamping and Veach, 2014).

    Each key draws the numbers of shards at which it would move on, and stays at the
    last of them that exists. As these only depend on the key, more shards change
    nothing for the others.
    """
    state, place, following = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        place[moving] = following[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(float)
        following[moving] = ((place[moving] + 1) * ((1 << 31) / draw)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return place


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a row with this key, from 0; rows without a key share one."""

    @F.pandas_udf("int")
    def places(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return places(F.xxhash64(key))


def write_shards(docs: DataFrame, path: str, shards: int, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes every row with all its columns to its shard's folder below ``path``, and reads all back.

    Adds ``shard`` and ``slot``, which numbers a shard's rows from 0 without gaps;
    columns of these names are replaced. Repeated rows are kept and null texts stay
    null. Rows are dealt to a shard's files by key and text, so neither many copies of
    a text nor many rows without a key end up in one file.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(F.octet_length(text_col) + ROW_BYTES)).first()[0] or 0
    files = math.ceil(text_bytes / shards / FILE_BYTES) or 1
    rows = docs.drop("shard", "slot").withColumn("shard", shard_of(F.col(key_col), shards))
    file = F.pmod(F.xxhash64(key_col, text_col), F.lit(files))
    rows.repartition(shards * files, "shard", file).write.partitionBy("shard").parquet(path)
    schema = rows.select(*[c for c in rows.columns if c != "shard"], "shard").schema
    placed = spark.read.schema(schema).parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    sizes = stored(placed.groupBy(F.col("shard").alias("_shard"), F.col("_file").alias("_name")).count(), "shard-files")
    before = F.expr("sum(count) over (partition by _shard order by _name rows between unbounded preceding and 1 preceding)")
    begins = sizes.select("_name", F.coalesce(before, F.lit(0)).alias("_begin"))
    return placed.join(begins, F.col("_file") == F.col("_name")).withColumn("slot", F.col("_begin") + F.col("_row")).drop(
        "_file", "_row", "_name", "_begin"
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 24 shards, its size and checksum as stored there, and its shard if there were one more."""
    docs = write_shards(documents(spark, tables_dir).select("doc_id", "text"), work_path(spark, "shards"), SHARDS)
    text = whole_text().cast("binary")
    return docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
