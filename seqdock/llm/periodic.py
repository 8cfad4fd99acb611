"""Runs of repeating words: finding them in whole texts, and cutting each to one repeat.

A run is a stretch of words that repeats with some period four times or more. Every
word in it therefore occurs four times or more, so a rarer word splits its text, and
what was frequent in the whole may be rare in a part: splitting goes on until nothing
changes. Most texts are used up by then. The parts that survive are scanned for lags,
the distances at which groups of words recur. Groups double in length, and those that
recur too seldom for longer periods split their part again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.llm.common import small_batches

#: A run has at least so many periods, and at least so many words.
PERIODS, LEAST_WORDS = 4, 6


class Places(NamedTuple):
    """Rising places ``at`` in a text, each with the ``names`` of what begins there.

    ``order`` puts equal names side by side, their places rising.
    """

    at: np.ndarray
    names: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, at: np.ndarray, names: np.ndarray) -> Places:
        """Numbers the names from 0."""
        order = np.argsort(names, kind="stable")
        sorted_names = names[order]
        numbered = np.empty(len(at), np.int64)
        numbered[order] = np.cumsum(np.diff(sorted_names, prepend=sorted_names[:1]) != 0)
        return cls(at, numbered, order)

    def only(self, stay: np.ndarray) -> Places:
        moved = np.cumsum(stay) - 1
        return Places(self.at[stay], self.names[stay], moved[self.order[stay[self.order]]])


def split_by_frequency(places: Places, least: int, shortest: int) -> Places:
    """The places that are left when rare names have split their parts again and again.

    A part is a stretch of places without a gap. A name with fewer than ``least``
    places in its part goes, and so does a part with fewer than ``shortest`` places.
    """
    while n := len(places.at):
        begins = np.flatnonzero(np.diff(places.at, prepend=-2) != 1)
        sizes = np.diff(begins, append=n)
        part = np.repeat(np.arange(len(begins)), sizes)
        # Places of a name rise in this order, so those in one part stand together.
        key = (places.names * len(begins) + part)[places.order]
        times = np.diff(np.flatnonzero(np.diff(key, prepend=-1)), append=n)
        often = np.empty(n, bool)
        often[places.order] = np.repeat(times >= least, times)
        stay = often & np.repeat(sizes >= shortest, sizes)
        if stay.all():
            break
        places = places.only(stay)
    return places


def scan_lags(places: Places, width: int) -> np.ndarray:
    """Runs whose period is at most ``width`` and over half of it, as rows of start, length and period.

    Names are those of the groups of ``width`` words that begin at each place. Inside
    such a run, and only there, neighbouring groups all recur after one period: a sooner
    return would give the run a shorter period.
    """
    at, names, order = places
    lag = np.zeros(len(at), np.int64)
    again = np.diff(names[order]) == 0
    lag[order[:-1][again]] = np.diff(at[order])[again]
    lag[(lag > width) | (lag <= width // 2)] = 0
    begins = np.flatnonzero((np.diff(lag, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    period = lag[begins]
    length = np.diff(begins, append=len(at)) + period + width - 1
    runs = np.stack([at[begins], length, period], axis=1)
    return runs[(period > 0) & (length >= np.maximum(LEAST_WORDS, PERIODS * period))]


def doubled(places: Places, width: int) -> Places:
    """Groups twice as long, wherever two of this width follow each other."""
    later = np.searchsorted(places.at, places.at + width)
    first = np.flatnonzero(places.at[np.minimum(later, len(later) - 1)] == places.at + width) if len(later) else later
    return Places.of(places.at[first], places.names[first] * (places.names.max(initial=0) + 1) + places.names[later[first]])


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word numbers, as rows of start, length and period, sorted.

    Takes some n log n steps for each doubling of the longest period, whatever the words are.
    """
    places = split_by_frequency(Places.of(np.arange(len(words)), words), PERIODS, LEAST_WORDS)
    width, found = 1, [np.empty((0, 3), np.int64)]
    while len(places.at):
        found.append(scan_lags(places, width))
        # In a run of a longer period, each group of this width recurs three times or more.
        places = doubled(split_by_frequency(places, PERIODS - 1, 3 * width + 5), width)
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, words: int) -> np.ndarray:
    """Which words some run contains after its first period."""
    edges = np.zeros(words + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every whole text.

    ``runs`` lists each longest stretch of words that repeats with the period
    ``period`` at least four times over six words or more, by ``start`` (a word number
    from 0), then period. ``collapsed`` is the text with one period left of every run,
    its words joined by single spaces. Words are what white space of ASCII separates.
    Null, empty and blank texts have no words and no runs; repeated rows are kept,
    other columns ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if not batch.num_rows:
                continue
            split = pc.ascii_split_whitespace(pc.fill_null(batch.column(1).cast(pa.string()), ""))
            words = split.flatten()
            real = pc.greater(pc.binary_length(words), 0)
            owner = pc.list_parent_indices(split).filter(real).to_numpy()
            words = words.filter(real)
            n_words = np.bincount(owner, minlength=len(batch))
            # Texts stand one after another, each after a number of its own, which splits them.
            at = np.arange(len(words)) + owner + 1
            numbers = -np.arange(1, len(words) + len(batch) + 1)
            numbers[at] = words.dictionary_encode().indices.to_numpy()
            runs = find_runs(numbers)
            starts = np.cumsum(n_words + 1) - n_words
            text_of_run = np.searchsorted(starts, runs[:, 0], side="right") - 1
            kept = ~repeated_words(runs, len(numbers))[at]
            left = pa.ListArray.from_arrays(offsets(np.bincount(owner[kept], minlength=len(batch))), words.filter(pa.array(kept)))
            runs[:, 0] -= starts[text_of_run]
            spans = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            runs_each = np.bincount(text_of_run, minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words), pa.ListArray.from_arrays(offsets(runs_each), spans), pc.binary_join(left, " ")],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return rows.mapInArrow(run, f"doc_id long, n_words long, runs {runs}, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """For each text the number of its runs, the one with the most periods, and digests of all runs and of what is left.

    Of runs with equally many periods the first counts, then the one with the shortest
    period. ``exponent_milli`` is its number of periods in thousandths, rounded down.
    """
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("top", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
