"""Barcode comparison expressions.

A cluster's index sequence is compared with a sample barcode position by
position over the barcode's length; a position counts as a mismatch when the
cluster's call differs, is ``N`` or is missing (the index read is shorter).
This is a Hamming distance, not an edit distance: a shifted barcode is far.

No cluster is compared with every sample. Barcodes are cut into blocks, one more
than mismatches are allowed, so a cluster has to agree with a sample in one block
at least.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def mismatch_distance(seq: Column, barcode: Column) -> Column:
    """Positions of ``barcode`` where ``seq`` differs, holds N or is missing."""
    n = F.length(barcode)

    def step(acc, i):
        call = F.substring(seq, i, 1)
        bad = (i > F.length(seq)) | (call == "N") | (call != F.substring(barcode, i, 1))
        return acc + F.when(bad, 1).otherwise(0)

    return F.when(n == 0, F.lit(0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), n), F.lit(0), step)
    )


def barcode_block(seq: Column, length: Column, block: Column, blocks: Column) -> Column:
    """Calls of one of ``blocks`` nearly equal stretches of a barcode's ``length``, counted from 0."""
    start = F.floor(block * length / blocks).cast("int")
    return F.substring(seq, start + 1, F.floor((block + 1) * length / blocks).cast("int") - start)
