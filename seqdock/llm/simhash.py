"""Near-duplicate documents by SimHash fingerprints.

A text's word shingles vote on each bit of a 64-bit fingerprint, so texts that
share most shingles differ in few bits. Fingerprints are cut into blocks, a few
more than the bits that may differ: two close fingerprints then agree in some
set of blocks. Only fingerprints that agree there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm.common import ROW_ID, documents, remove_rows, small_batches, with_row_ids
from seqdock.operators.graph import connected_components
from seqdock.session import stored

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
VOTES_AT_ONCE = 1 << 16
#: Blocks that must agree. Two blocks of six hold 21 bits or more, so unrelated
#: fingerprints seldom meet below some ten million; take three beyond that.
AGREEING_BLOCKS = 2


def shingle_hashes(text: bytes, words_each: int) -> list[int]:
    """XXH64 of each run of ``words_each`` words, A-Z in lower case, joined by a space."""
    words = text.lower().split()
    if len(words) <= words_each:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    return [digest(line[a : b - 1], SEED) for a, b in zip(starts, starts[words_each:])]


def majority_bits(hashes: list[int]) -> int:
    """The bits that are set in over half of the hashes; zero for none."""
    votes = np.zeros(BITS, np.int64)
    values = np.array(hashes, np.uint64)
    for start in range(0, len(values), VOTES_AT_ONCE):
        part = values[start : start + VOTES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, BITS // 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(values), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of each whole text.

    Texts with fewer words than a shingle are one shingle; texts without words,
    and null, have fingerprint zero. Repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pc.fill_null(batch.column(1).cast(pa.binary()), b"")
            marks = [majority_bits(shingle_hashes(t.as_py(), shingle_words)) for t in texts]
            signed = pa.array(np.array(marks, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(max_bits: int, agreeing: int = AGREEING_BLOCKS) -> list[int]:
    """Bit masks of which two fingerprints agree on one at least if ``max_bits`` or fewer bits differ.

    Of ``max_bits + agreeing`` blocks, differing bits spoil ``max_bits`` at most.
    """
    blocks = max_bits + agreeing
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, agreeing)]


def linking_pairs(marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs that link a block's distinct fingerprints as all close pairs would.

    Each fingerprint is compared only with those that nothing has reached yet,
    so a dense group of n gives n - 1 pairs after few comparisons.
    """
    left, right = [], []
    rest = np.arange(len(marks))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(marks[rest] ^ marks[one]) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), one))
                right.append(found)
                reached.extend(found)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def close_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links ``u``, ``v`` between the ids of fingerprints at most ``max_bits`` apart.

    ``marks`` has one row per distinct ``fingerprint`` with its ``id``. The links
    connect exactly what all close pairs would connect, without listing every
    pair of a large group. Only fingerprints and ids travel, not texts.
    """
    masks = np.array(block_masks(max_bits), np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            held = np.concatenate([held, new], axis=1)
            keys = held[1] & masks[held[0]]
            cuts = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(keys) != 0)) + 1
            if len(cuts):
                yield links(held[:, : cuts[-1]], cuts)
                held = held[:, cuts[-1] :]
        yield links(held, np.array([held.shape[1]]))

    def links(rows: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        several = np.flatnonzero(ends - starts > 1)
        pairs = [(np.empty(0, np.int64),) * 2]
        for start, end in zip(starts[several], ends[several]):
            a, b = linking_pairs(rows[1, start:end].view(np.uint64), max_bits)
            pairs.append((rows[2, start + a], rows[2, start + b]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*pairs)], ["u", "v"])

    block = F.expr("fingerprint & mask")
    choices = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(int(m)).alias("mask")) for i, m in enumerate(masks))))
    rows = marks.select("fingerprint", "id", choices.alias("c")).select(
        F.col("c.i").alias("i"), "fingerprint", "id", F.col("c.mask").alias("mask")
    )
    dealt = rows.select("i", "fingerprint", "id", block.alias("key")).repartition("i", "key")
    return dealt.sortWithinPartitions("i", "key").select("i", "fingerprint", "id").mapInArrow(run, "u long, v long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every row: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer. ``component_id`` is the smallest id reachable over such links, the
    document's own included; it is null only where no reachable row has an id.
    Copies share a fingerprint, so each distinct one is compared once however
    many rows have it. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    marks = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    roots = connected_components(close_links(marks.filter("id is not null"), max_bits))
    groups = marks.join(roots, marks["id"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    return marked.join(stored(groups, "fingerprint-groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest id of each group of near copies, all columns unchanged."""
    rows = with_row_ids(docs)
    return remove_rows(rows, near_duplicates(rows, id_col=ROW_ID).filter("doc_id != component_id"))
