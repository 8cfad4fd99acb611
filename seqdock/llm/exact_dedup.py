"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by
digest. A new batch is reduced to its distinct digests, anti-joined with the
index, and what is new is appended. The index side of these joins never moves.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm.common import ROW_ID, documents, remove_rows, whole_text, with_row_ids
from seqdock.session import stored, work_path


class DigestIndex:
    """A digest table at ``path``, registered as ``name``; created if it is new.

    Opening an index again by its path finds all digests of earlier batches.
    Each batch adds one file per bucket.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.name = name or "digest_index_" + re.sub(r"\W", "_", path)[-60:]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{self.name}` (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Index a batch and tell for every row which row of its text stays.

        Returns one row per input row: ``id_col``, ``digest`` (SHA-256 of the
        UTF-8 text; null counts as empty), ``keep_id``, ``group_size`` (rows of
        this batch with the same text) and ``kept``. A text that an earlier batch
        brought keeps that batch's row; otherwise the largest id stays, and rows
        without an id stay only where no equal row has one. Rows that repeat the
        id that stays are all marked kept. Other columns are ignored. Adding the
        same batch again, as after a failure, gives the same answer.
        """
        texts = docs.select(
            F.col(id_col).alias("id"), F.unhex(F.sha2(whole_text(text_col).cast("binary"), 256)).alias("digest")
        )
        groups = stored(
            texts.groupBy("digest").agg(F.max("id").alias("last_id"), F.count(F.lit(1)).alias("group_size")),
            "digest-groups",
        )
        new = groups.join(self.rows(), "digest", "left_anti").select("digest", F.col("last_id").alias("keep_id"))
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        choice = stored(groups.join(self.rows(), "digest").select("digest", "keep_id", "group_size"), "digest-choice")
        return texts.join(choice, "digest").select(
            F.col("id").alias(id_col), "digest", "keep_id", "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document with the same text that stays."""
    index = DigestIndex(spark, work_path(spark, "digest-index"))
    return index.add(documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, all columns unchanged."""
    index = DigestIndex(docs.sparkSession, work_path(docs.sparkSession, "digest-index"))
    rows = with_row_ids(docs)
    return remove_rows(rows, index.add(rows, ROW_ID).filter("not kept"))
