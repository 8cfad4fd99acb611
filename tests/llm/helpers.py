"""Small made-up documents: nulls, empty and long texts, repeated rows, clashing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "The cat of the house is in the garden and the dog is with the man. " * 3
GERMAN = "Der Hund ist in dem Haus und die Katze ist mit der Frau auf der Wiese. " * 3


def odd_documents(spark: SparkSession) -> DataFrame:
    long_text = " ".join(f"word{i % 977} the of and" for i in range(20_000))
    rows = [
        (1, ENGLISH, "en", "a", None), (2, ENGLISH, "en", "b", 5), (2, ENGLISH, "en", "b", 5), (3, GERMAN, "de", None, 1),
        (4, None, None, None, None), (5, "", "en", "a", 0), (None, "no id here", None, "a", 3), (6, " \n\t ", "de", "a", 4),
        (7, long_text, "en", "a", 1), (8, "日本語 😀 ß É", None, "a", 1), (9, ENGLISH.replace("cat", "cow"), "en", "a", 2),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    # Columns that carry the names of results.
    return docs.withColumns({"digest": F.lit("x"), "fingerprint": F.lit(1), "tokens": F.lit("y"), "words": F.lit(2), "spans": F.lit(0)})
