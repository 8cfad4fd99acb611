"""Document quality from its lines, labelled good or bad by a linear-chain
conditional random field.

Each line is described by its own make-up and by that of the lines around it, and
neighbouring labels influence each other. A document's quality is the mean
probability that its lines are good, weighted by their lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm.common import documents, fold, small_batches
from seqdock.sources.tables import read_table

FOLDS, HELD_OUT = 3, 1
#: About so many labelled documents, picked by a hash of their id, train the model.
TRAINING_DOCUMENTS = 6_000
STEPS, STEP_SIZE, RIDGE = 150, 0.1, 1e-4

#: Kinds of bytes whose shares describe a line; bytes of other letters are the last kind.
KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b".,;:?'\"()-", b"!",
    b"#*$%&|<>@/\\=+_{}[]~^`", bytes(range(128, 256)),
)
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _kind, _bytes in enumerate(KINDS):
    KIND_OF[list(_bytes)] = _kind


class Lines(NamedTuple):
    """Lines of several documents: a row of features each, its length, and where documents begin."""

    features: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray


def describe(texts: list[bytes]) -> Lines:
    """Features of every line, those of the lines before and after it included."""
    if not texts:
        return Lines(np.zeros((0, 0)), np.zeros(0), np.zeros(0, int))
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == ord("\n")) + 1
    begins = np.concatenate([[0], ends[:-1]])
    lengths = ends - begins - 1
    kinds = KIND_OF[data]
    counts = np.stack([np.add.reduceat(kinds == k, begins, dtype=np.int64) for k in range(len(KINDS))], axis=1)
    size = np.maximum(lengths, 1)[:, None]
    shares = np.sqrt(counts / size)
    words = counts[:, 3] + 1
    repeats, per_text = [], []
    for text in texts:
        seen, lines = set(), text.split(b"\n")
        per_text.append(len(lines))
        for line in lines:
            run = line.split()
            same = sum(map(eq, run, run[1:]))
            repeats.append((line in seen and bool(line), same / (len(run) or 1), len(set(run)) / (len(run) or 1)))
            seen.add(line)
    own = np.column_stack([
        shares, np.log1p(lengths) / 5, np.minimum(lengths / words, 20) / 10, lengths == 0, lengths < 40, np.sqrt(repeats),
    ]).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum(per_text)[:-1]])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[starts] = 0
    after[np.concatenate([starts[1:], [len(own)]]) - 1] = 0
    edge = np.zeros((len(own), 1))
    edge[starts] = 1
    return Lines(np.hstack([own, before, after, edge, np.ones_like(edge)]), lengths + 1.0, starts)


class LineModel(NamedTuple):
    """Weights of features for the labels bad and good, and of pairs of neighbouring labels."""

    features: np.ndarray
    pairs: np.ndarray
    #: Mean line probability at which good and bad documents are equally likely, and how steeply it tells.
    middle: float = 0.5
    slope: float = 4.0

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all documents at once.

        Returns each line's label probabilities, and expected label pairs summed
        over neighbouring lines.
        """
        score = lines.features @ self.features
        local = np.exp(score - score.max(axis=1, keepdims=True))
        step = np.exp(self.pairs - self.pairs.max())
        count = np.diff(np.append(lines.starts, len(score)))
        order = np.argsort(-count, kind="stable")
        starts, count = lines.starts[order], count[order]
        # Documents by falling length: those with a line at depth t come first.
        alive = np.searchsorted(-count, -np.arange(1, count.max(initial=0) + 1), side="right")
        forward, backward = local.copy(), np.ones_like(local)
        forward[starts] /= forward[starts].sum(axis=1, keepdims=True)
        for t, n in enumerate(alive[1:], 1):
            at = starts[:n] + t
            forward[at] *= forward[at - 1] @ step
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t, n in reversed([*enumerate(alive[1:], 1)]):
            at = starts[:n] + t
            coming = local[at] * backward[at]
            both = forward[at - 1][:, :, None] * step * coming[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = coming @ step.T
            backward[at - 1] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True), pairs

    def goodness(self, lines: Lines) -> np.ndarray:
        """Each document's mean probability of good lines, weighted by their lengths."""
        good = self.marginals(lines)[0][:, 1]
        return np.add.reduceat(good * lines.lengths, lines.starts) / np.add.reduceat(lines.lengths, lines.starts)

    def quality(self, lines: Lines) -> np.ndarray:
        if not len(lines.starts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-self.slope * (self.goodness(lines) - self.middle)))


def fit(texts: list[bytes], good: np.ndarray) -> LineModel:
    """Maximum likelihood by gradient steps; a document's label holds for all its lines."""
    lines = describe(texts)
    weights, pairs = np.zeros((lines.features.shape[1], 2)), np.zeros((2, 2))
    if not texts:
        return LineModel(describe([b""]).features.T @ np.zeros((1, 2)), pairs)
    count = np.diff(np.append(lines.starts, len(lines.features)))
    label = np.repeat(good.astype(int), count)
    truth, n = np.eye(2)[label], len(label)
    true_pairs = np.diag([(count - 1)[good == k].sum() for k in (0, 1)])
    moments = [np.zeros_like(weights), np.zeros_like(pairs), np.zeros_like(weights), np.zeros_like(pairs)]
    for i in range(1, STEPS + 1):
        found, found_pairs = LineModel(weights, pairs).marginals(lines)
        slopes = lines.features.T @ (truth - found) / n - RIDGE * weights, (true_pairs - found_pairs) / n - RIDGE * pairs
        for k, (value, slope) in enumerate(zip((weights, pairs), slopes)):
            moments[k] = 0.9 * moments[k] + 0.1 * slope
            moments[k + 2] = 0.99 * moments[k + 2] + 0.01 * slope**2
            value += STEP_SIZE * (moments[k] / (1 - 0.9**i)) / (np.sqrt(moments[k + 2] / (1 - 0.99**i)) + 1e-8)
    model = LineModel(weights, pairs)
    return LineModel(weights, pairs, *dividing_line(model.goodness(lines), good))


def dividing_line(goodness: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The mean line probability that tells labels apart with the fewest errors."""
    order = np.argsort(goodness, kind="stable")
    values, labels = goodness[order], good[order].astype(int)
    wrong = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    best = np.flatnonzero(wrong == wrong.min())
    cut = int(best[len(best) // 2])
    edges = np.concatenate([[0.0], values, [1.0]])
    return float((edges[cut] + edges[cut + 1]) / 2), 10.0


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> LineModel:
    """Fits the model to texts with label 1 (good) or 0 (bad).

    About ``TRAINING_DOCUMENTS`` rows are used, whole texts each, so that they
    fit on the driver; rows without a label are left out.
    """
    rows = labelled.select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")
    ).filter("label in (0, 1)")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, rows.count()))
    picked = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    sample = picked.select("text", "label").toArrow()
    texts = pc.fill_null(sample["text"].cast(pa.binary()), b"").to_pylist()
    return fit(texts, sample["label"].to_numpy() == 1)


def score(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    Null counts as empty, and an empty text as one empty line. Only the text is
    looked at; repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pc.fill_null(batch.column(1).cast(pa.binary()), b"").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.quality(describe(texts)))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    labelled = labels.filter(fold("doc_id", FOLDS) != HELD_OUT).join(docs.select("doc_id", "text"), "doc_id")
    scored = score(docs, train(labelled))
    return scored.select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
