"""Bases-mask parsing: which cycles of each read are kept, and as what.

A mask has one comma-separated element per read of the run, in sequencing
order.  An element is a sequence of tokens ``Y`` (read cycles), ``I`` (index
cycles) or ``N`` (skipped cycles), in any case, each followed by a count, by
``*`` (the read's remaining cycles) or by nothing (one cycle).  Cycles left
after the last token are skipped.  A blank mask means ``Y*`` for data reads
and, for the k-th index read, ``I<n>N*`` with n the length of the sheet's
first k-th barcode (capped at the read), or ``I*`` without one.

Everything is a built-in higher-order expression evaluated once per run
folder (a small table); the per-cluster work that uses the layout is plain
column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ELEMENT_PATTERN = r"^([YINyin]([0-9]+|\*)?)*$"
TOKEN_PATTERN = r"([YINyin](?:[0-9]+|\*)?)"
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"

LAYOUT_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("read_no", T.IntegerType()),
            T.StructField("kind", T.StringType()),
            T.StructField(
                "ranges",
                T.ArrayType(
                    T.StructType(
                        [T.StructField("start", T.IntegerType()), T.StructField("len", T.IntegerType())]
                    )
                ),
            ),
        ]
    )
)


RANGE_TYPE = "array<struct<start:int,len:int>>"


def default_mask(cycles: Column, index_flags: Column, first_index_len: Column, first_index2_len: Column) -> Column:
    """The mask used when none is given: data reads whole, index reads cut to the barcode."""

    def element(c, i):
        is_index = F.coalesce(F.try_element_at(index_flags, i + 1), F.lit(False))
        k = F.size(F.filter(F.slice(index_flags, 1, i + 1), lambda x: x))
        length = F.when(k == 1, first_index_len).when(k == 2, first_index2_len)
        return (
            F.when(~is_index, F.lit("Y*"))
            .when(length > 0, F.concat(F.lit("I"), F.least(length, c).cast("string"), F.lit("N*")))
            .otherwise(F.lit("I*"))
        )

    return F.array_join(F.transform(cycles, element), ",")


def _element_layout(element: Column, cycles: Column, i: Column) -> Column:
    """struct(read_no, kind, ranges, ok) of the element of read ``i`` (0-based)."""
    c = F.element_at(cycles, i + 1).cast("long")
    offset = F.aggregate(F.slice(cycles, 1, i), F.lit(0).cast("long"), lambda a, x: a + x)
    tokens = F.regexp_extract_all(element, F.lit(TOKEN_PATTERN), 1)
    start = F.struct(
        F.lit(0).cast("long").alias("pos"),
        F.lit(True).alias("ok"),
        F.array().cast(RANGE_TYPE).alias("ranges"),
        F.lit(False).alias("has_y"),
        F.lit(False).alias("has_i"),
    )

    def step(acc, t):
        letter = F.upper(F.substring(t, 1, 1))
        count = F.substring(t, 2, 1 << 20)
        n = (
            F.when(count == "*", c - acc["pos"])
            .when(count == "", F.lit(1).cast("long"))
            .otherwise(count.try_cast("long"))
        )
        fits = n.isNotNull() & (n >= 0) & (acc["pos"] + n <= c)
        kept = letter.isin("Y", "I") & (n > 0)
        piece = F.struct((offset + acc["pos"] + 1).cast("int").alias("start"), n.cast("int").alias("len"))
        return F.struct(
            (acc["pos"] + F.coalesce(n, F.lit(0))).alias("pos"),
            (acc["ok"] & F.coalesce(fits, F.lit(False))).alias("ok"),
            F.when(kept & fits, F.concat(acc["ranges"], F.array(piece))).otherwise(acc["ranges"]).alias("ranges"),
            (acc["has_y"] | (kept & (letter == "Y"))).alias("has_y"),
            (acc["has_i"] | (kept & (letter == "I"))).alias("has_i"),
        )

    walked = F.aggregate(tokens, start, step)
    return F.struct(
        (i + 1).cast("int").alias("read_no"),
        F.when(walked["has_i"] & ~walked["has_y"], F.lit("index")).otherwise(F.lit("read")).alias("kind"),
        walked["ranges"].alias("ranges"),
        (walked["ok"] & element.rlike(ELEMENT_PATTERN)).alias("ok"),
    )


def run_layout(
    mask: Column, cycles: Column, flags: Column, first_index_len: Column, first_index2_len: Column
) -> Column:
    """Segment layouts (array of read_no, kind, ranges) of a run, or null when the mask does not fit.

    ``start`` in a range is the 1-based cycle offset in the concatenated
    bases.  The mask does not fit when it has the wrong number of elements, a
    bad token, or a count beyond its read.
    """
    text = F.regexp_replace(F.coalesce(mask, F.lit("")), _TRIM, "")
    resolved = F.when(text == "", default_mask(cycles, flags, first_index_len.cast("int"), first_index2_len.cast("int"))).otherwise(text)
    elements = F.split(resolved, ",", -1)
    laid = F.transform(elements, lambda el, i: _element_layout(el, cycles, i))
    valid = (F.size(elements) == F.size(cycles)) & F.forall(laid, lambda e: e["ok"])
    kept = F.filter(laid, lambda e: F.size(e["ranges"]) > 0)
    shaped = F.transform(
        kept, lambda e: F.struct(e["read_no"].alias("read_no"), e["kind"].alias("kind"), e["ranges"].alias("ranges"))
    )
    return F.when(cycles.isNotNull() & valid, shaped).cast(LAYOUT_TYPE)
