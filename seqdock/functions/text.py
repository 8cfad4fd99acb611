"""Text expressions for sample-sheet parsing.

They mirror the JVM string rules the sheet format was written against:
trimming removes characters U+0000 to U+0020, and a comma split drops trailing
empty fields (an empty line is one empty field, a line of commas has none).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a sheet trim: U+0000 to U+0020.
_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Line ends: CRLF, CR or LF.
LINE_END = r"\r\n|\r|\n"


def ctrl_trim(col: Column) -> Column:
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def split_lines(content: Column) -> Column:
    """Physical lines; a final line end adds no empty line."""
    body = F.regexp_replace(content, r"(?:\r\n|\r|\n)\z", "")
    return F.split(body, LINE_END, -1)


def comma_fields(line: Column) -> Column:
    """Split at every comma and drop trailing empty fields."""
    stripped = F.regexp_replace(line, r",+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def strict_int(line: Column) -> Column:
    """The whole text as a 32-bit decimal integer (optional sign), else null."""
    return F.when(line.rlike(r"^[+-]?[0-9]+$"), line.try_cast("int"))
