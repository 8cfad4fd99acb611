"""Sample sheets rewritten so that the strict parser reads all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqdock.functions.text import LINE_END
from seqdock.operators.sheets import SECTION_MARKERS, sample_rows, sheet_lines

READS = SECTION_MARKERS.index("[Reads]")


def repaired_contents(chosen: DataFrame) -> DataFrame:
    """``job_id``, ``file_id`` and repaired ``content`` of each sheet with a text.

    Padding, blank lines and text before the first marker go. Sections are put in
    the parser's order under its own marker spelling. Lines of one character,
    which the parser skips, get a second one that changes nothing.
    """
    text = F.regexp_replace("content", r"\A\uFEFF+", "")
    line = F.regexp_replace(F.regexp_replace("raw", r"\A[\x00-\x20]+", ""), r"[\x00-\x20,]+\z", "")
    marker = F.array_position(F.array(*(F.lit(m.lower()) for m in SECTION_MARKERS)), F.lower("line"))
    lines = (
        chosen.filter(F.col("content").isNotNull())
        .select("job_id", "file_id", F.posexplode(F.split(text, LINE_END)).alias("pos", "raw"))
        .select("job_id", "file_id", "pos", line.alias("line"))
        .filter("line != ''")
        .withColumn("marker", F.when(marker > 0, (marker - 1).cast("int")))
    )
    so_far = Window.partitionBy("job_id").orderBy("pos")
    padded = F.when(F.length("line") > 1, F.col("line")).when(F.col("section") == READS, F.concat(F.lit("0"), "line")).otherwise(
        F.concat("line", F.lit(","))
    )
    sections = lines.withColumn("section", F.last("marker", ignorenulls=True).over(so_far)).groupBy("job_id", "section").agg(
        F.array_sort(F.collect_list(F.when(F.col("marker").isNull(), F.struct("pos", padded.alias("line"))))).alias("lines")
    ).filter("section is not null")
    spelled = F.get(F.array(*map(F.lit, SECTION_MARKERS)), F.col("section"))
    body = F.concat(F.array_join(F.concat(F.array(spelled), F.col("lines.line")), "\n"), F.lit("\n"))
    whole = sections.groupBy("job_id").agg(F.array_sort(F.collect_list(F.struct("section", body.alias("body")))).alias("parts"))
    return chosen.filter(F.col("content").isNotNull()).select("job_id", "file_id").join(whole, "job_id", "left").select(
        "job_id", "file_id", F.coalesce(F.array_join("parts.body", ""), F.lit("")).alias("content")
    )


def repair_sample_sheets(chosen: DataFrame) -> DataFrame:
    """Repaired sheets, with the samples that the strict parser finds before and after."""
    repaired = repaired_contents(chosen)
    samples = lambda sheets, name: sample_rows(sheet_lines(sheets)).groupBy("job_id").agg(F.count("*").cast("int").alias(name))
    return (
        repaired.join(samples(chosen, "samples_before"), "job_id", "left")
        .join(samples(repaired, "samples_after"), "job_id", "left")
        .na.fill(0, ["samples_before", "samples_after"])
        .select("job_id", "file_id", "content", "samples_before", "samples_after")
    )
