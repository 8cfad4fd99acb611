"""What failed conversions write to their logs, as message patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.functions.text import LINE_END

# A whole word, between spaces and tabs, that holds a digit.
WORD_WITH_DIGIT = r"(?<![^ \t])[^ \t0-9]*+[0-9][^ \t]*+"


def message_pattern(line: Column) -> Column:
    """The line's words joined by single spaces, those with a digit as ``#``."""
    return F.trim(F.regexp_replace(F.regexp_replace(line, WORD_WITH_DIGIT, "#"), r"[ \t]+", " "))


def explain_failures(events: DataFrame) -> DataFrame:
    """Patterns found in logs of failed events, with how often other events show them too.

    ``events`` has one row per event. Lines are counted per event first, so a
    pattern that every log repeats reaches its group as few rows.
    """
    failed = ~F.coalesce(F.col("exit_code") == 0, F.lit(False))
    logs = events.select("event_id", "emitted_at", failed.alias("failed"), "stdout", "stderr")
    totals = logs.agg(F.count_if("failed").alias("failed"), F.count_if(~F.col("failed")).alias("other")).first()
    lines = F.concat(*(F.split(F.coalesce(c, F.lit("")), LINE_END) for c in ("stdout", "stderr")))
    per_event = (
        logs.select("event_id", "emitted_at", "failed", F.explode(lines).alias("line"))
        .select("event_id", "emitted_at", "failed", message_pattern(F.col("line")).alias("pattern"))
        .filter("pattern != ''")
        .groupBy("pattern", "event_id", "failed", "emitted_at")
        .agg(F.count("*").alias("n"))
    )
    of_failed = lambda c: F.when(F.col("failed"), F.col(c))
    share = lambda n, total: F.lit(100.0) * F.col(n) / F.lit(total or None).cast("double")
    return (
        per_event.groupBy("pattern")
        .agg(
            F.count_if("failed").alias("failed_events"),
            F.count_if(~F.col("failed")).alias("other_events"),
            F.sum(of_failed("n")).alias("lines"),
            F.min(of_failed("emitted_at")).alias("first_seen"),
            F.max(of_failed("emitted_at")).alias("last_seen"),
        )
        .filter("failed_events > 0")
        .select(
            "pattern", "failed_events", "other_events", "lines",
            share("failed_events", totals["failed"]).alias("failed_pct"),
            share("other_events", totals["other"]).alias("other_pct"),
            "first_seen", "last_seen",
        )
    )
