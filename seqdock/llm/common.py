"""Shared pieces of the text operators: readers, folds, batches, row ids and row removal."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.session import stored
from seqdock.sources.tables import read_table

#: Rows handled at once inside a task, so that very long texts don't pile up.
ROWS_AT_ONCE = 256


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def whole_text(text: str | Column = "text") -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def fold(doc_id: str | Column, folds: int) -> Column:
    """A stable fold number from the id written as text."""
    key = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.crc32(F.coalesce(key, F.lit("")).cast("binary")) % folds


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


ROW_ID = "_row_id"


def with_row_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a number in ``ROW_ID`` that tells rows apart: its id, where no other row has it.

    Rows that share an id, or have none, get a number beyond usual ids from id and text.
    Only rows that say the same under one id then still share theirs.
    """
    ids = docs.groupBy(F.col(id_col).alias("_many_id")).count().filter("_many_id is null or count > 1")
    many = stored(ids.select("_many_id", F.lit(True).alias("_many")), "repeated-ids")
    if many.isEmpty():
        return docs.withColumn(ROW_ID, F.col(id_col).cast("long"))
    stand_in = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 2).bitwiseOR(F.lit(1 << 62))
    rows = docs.join(many, docs[id_col].eqNullSafe(many["_many_id"]), "left")
    return rows.withColumn(ROW_ID, F.when(F.col("_many"), stand_in).otherwise(F.col(id_col).cast("long"))).drop("_many_id", "_many")


def remove_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose ``ROW_ID`` is in ``dropped``, and without that column.

    ``dropped`` is stored first: Spark then knows its real size and broadcasts
    it when small, so the texts stay where they are. Of rows that say the same under one
    id, one stays; only those rows are shuffled for it.
    """
    gone = stored(dropped.select(F.col(dropped.columns[0]).alias("_gone_id")).distinct(), "dropped-ids")
    stay = rows.join(gone, rows[ROW_ID] == gone["_gone_id"], "left_anti")
    again = F.col(ROW_ID) >= 1 << 62
    if stay.filter(again).isEmpty():
        return stay.drop(ROW_ID)
    return stay.filter(~again).unionByName(stay.filter(again).dropDuplicates([ROW_ID])).drop(ROW_ID)
