"""Language-model scores by a hashed maximum-entropy model over word counts.

Frequent words are the leaves of a tree with up to three choices, the most frequent ones
only one choice away. A word's probability
given the words before it is the product of the choices that lead to it, so a token costs a
few dozen weights instead of thousands. Each choice is a softmax that starts from the words'
counts and adds weights that hashed n-gram and skip features share. The model tells all frequent
words apart; the rare ones split what it leaves them by their counts in the corpus,
which cover every training token.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm.common import documents, fold, small_batches
from seqdock.session import stored

FOLDS = 10
END = b"\n"  # no word contains white space
SMOOTHING = 0.1
#: A word this frequent is known to every task; at most 1 / FREQUENT words are.
FREQUENT = 1e-5
#: Rows of weights for hashed features, for each square root of the training tokens:
#: like distinct words, contexts worth telling apart grow more slowly than the text.
ROWS_PER_ROOT = 16
#: Most choices that lead to a word, and tables of weights: one for the first choice, one for all later ones.
LEVELS, TABLES = 3, 2
ROUNDS, STEP, TOKENS_AT_ONCE = 2, 0.3, 1 << 12
#: Parts in which workers' weights are added up, and words a worker remembers.
PARTS, REMEMBERED = 16, 500_000
#: Runs of rows up to this length are added up side by side.
SHORT_RUN = 32
#: Bounds of a branch's score, whose exponential is then a normal number.
LEAST, MOST = -80, 80


def word_key(word: bytes) -> int:
    """A 63-bit hash as a negative number; places of frequent words are not negative."""
    return (xxhash.xxh64_intdigest(word) >> 1) - (1 << 63)


def tokens_of(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case, then one end."""
    return [*text.lower().split(), END]


def texts_in(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


def count_words(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every distinct token in the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            keys = pa.array(map(word_key, counts), pa.int64(), size=len(counts))
            return pa.RecordBatch.from_arrays([keys, pa.array(counts.values(), pa.int64(), size=len(counts))], ["key", "n"])

        counts: Counter = Counter()
        for batch in small_batches(batches):
            for text in texts_in(batch, 0):
                counts.update(tokens_of(text))
            if len(counts) > REMEMBERED:
                yield rows()
                counts = Counter()
        yield rows()

    return texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Remembered(dict):
    """Each word's place or key, looked up when it is first met."""

    def __init__(self, places: dict[int, int]):
        self.places = places

    def __missing__(self, word: bytes) -> int:
        key = word_key(word)
        self[word] = place = self.places.get(key, key)
        return place


class Vocabulary:
    """Frequent words by falling count, in this order the leaves of a tree whose nodes all have ``width`` branches.

    The first half of the root's branches have a single leaf each, so one choice settles these words.
    """

    def __init__(self, keys: list[int], counts: list[int], tokens: int, words: int):
        self.places = {key: i for i, key in enumerate(keys)}
        self.counts, self.tokens, self.words = np.array(counts, float), tokens, words
        #: Tokens and words, with one unseen, that share the probability of all rare words.
        self.other_total = tokens - self.counts.sum() + SMOOTHING * (words - len(keys) + 1)
        self.start = len(keys) + 1  # stands before the first word
        self.width = math.ceil((2 * self.start) ** (1 / LEVELS))
        own, below = self.width // 2, self.width ** (LEVELS - 1)
        #: The first leaf that more than one choice leads to, and each word's leaf.
        self.deep, places = own * below, np.arange(self.start)
        self.leaves = np.where(places < own, places * below, self.deep + places - own)
        self.rows = math.ceil(ROWS_PER_ROOT * math.sqrt(tokens)) + 1
        mass = np.full(self.width**LEVELS, 1e-30)
        mass[self.leaves] = [self.other_total, *(self.counts + SMOOTHING)]
        #: What the counts alone say of the branches at each node of each level.
        self.priors = [
            np.log(m / m.sum(axis=1, keepdims=True)).astype(np.float32)
            for m in (mass.reshape(self.width**level, self.width, -1).sum(axis=2) for level in range(LEVELS))
        ]
        self.remembered: Remembered | None = None

    def find(self, text: bytes) -> np.ndarray:
        """The place of each token's word, or its key if it isn't frequent."""
        if self.remembered is None or len(self.remembered) > REMEMBERED:
            self.remembered = Remembered(self.places)
        tokens = tokens_of(text)
        return np.fromiter(map(self.remembered.__getitem__, tokens), np.int64, len(tokens))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"remembered": None}


def outcomes(places: np.ndarray) -> np.ndarray:
    """What the model predicts for each token: a frequent word, or 0 for all rare ones."""
    return np.maximum(places, -1) + 1


class Features(NamedTuple):
    """Hashes of each token's contexts, and the token's leaf."""

    contexts: np.ndarray
    leaves: np.ndarray


def mixed(*values: np.ndarray | int) -> np.ndarray:
    """A hash of 64 bits."""
    out = np.zeros(1, np.uint64)
    for value in values:
        out = (out ^ np.asarray(value).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def featurize(documents: list[np.ndarray], vocabulary: Vocabulary) -> Features:
    """The word before, the one before that alone, and both together."""
    start = vocabulary.start
    target = np.concatenate(documents)
    padded = np.concatenate([np.concatenate([np.full(2, start), d]) for d in documents])
    at = np.arange(len(target)) + 2 * np.repeat(np.arange(1, len(documents) + 1), [len(d) for d in documents])
    one, two = padded[at - 1], padded[at - 2]
    return Features(np.stack([mixed(1, one), mixed(2, two), mixed(3, one, two)], axis=1), vocabulary.leaves[target])


def softmax(prior: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = weights.take(rows[:, 0], axis=0, mode="clip")
    for k in range(1, rows.shape[1]):
        scores += weights.take(rows[:, k], axis=0, mode="clip")
    scores += prior
    np.clip(scores, LEAST, MOST, out=scores)
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[1], np.float32))[:, None]
    return scores


class Choices(NamedTuple):
    """Choices of one level: the tokens that come to it, their weight rows, the branches' probabilities and the right branch."""

    table: int
    tokens: np.ndarray
    rows: np.ndarray
    chances: np.ndarray
    wanted: np.ndarray


def choices(weights: np.ndarray, features: Features, vocabulary: Vocabulary, start: int) -> Iterator[Choices]:
    """Each level's choices for the tokens from ``start`` on. A context has a row of weights at every node."""
    contexts, leaves = (f[start : start + TOKENS_AT_ONCE] for f in features)
    tokens = np.arange(start, start + len(leaves))
    for level, prior in enumerate(vocabulary.priors):
        if level == 1:
            deep = np.flatnonzero(leaves >= vocabulary.deep)
            contexts, leaves, tokens = contexts.take(deep, axis=0), leaves[deep], tokens[deep]
        branch = leaves // vocabulary.width ** (LEVELS - 1 - level)
        node = branch // vocabulary.width
        hashes = (contexts ^ mixed(node * LEVELS + level)[:, None]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        rows = (hashes * np.uint64(vocabulary.rows) >> np.uint64(32)).astype(np.int64)
        table = min(level, TABLES - 1)
        yield Choices(table, tokens, rows, softmax(prior.take(node, axis=0), weights[table], rows), branch - node * vocabulary.width)


def log_probabilities(weights: np.ndarray, features: Features, vocabulary: Vocabulary) -> np.ndarray:
    """Base-10 logarithm of each outcome's probability."""
    out = np.zeros(len(features.leaves))
    for start in range(0, len(out), TOKENS_AT_ONCE):
        for _, tokens, _, chances, wanted in choices(weights, features, vocabulary, start):
            out[tokens] += np.log10(np.maximum(chances[np.arange(len(wanted)), wanted], 1e-30))
    return out


def climb(weights: np.ndarray, sizes: np.ndarray, met: np.ndarray, features: Features, vocabulary: Vocabulary) -> None:
    """Gradient steps over all tokens; rows seen often take smaller steps. ``met`` counts each row's tokens."""
    for start in range(0, len(features.leaves), TOKENS_AT_ONCE):
        for k, _, rows, slope, wanted in choices(weights, features, vocabulary, start):
            np.negative(slope, out=slope)
            slope[np.arange(len(wanted)), wanted] += 1
            flat = rows.ravel()
            order = np.argsort(flat)
            begins = np.flatnonzero(np.diff(flat[order], prepend=-1))
            own = flat[order[begins]]
            total = add_runs(slope, order // rows.shape[1], begins)
            met[k, own] += np.diff(begins, append=len(flat))
            sizes[k, own] += np.einsum("ij,ij->i", total, total) / vocabulary.width
            total *= (STEP / np.sqrt(sizes[k, own] + 1e-6))[:, None]
            weights[k][own] = weights[k].take(own, axis=0) + total


def add_runs(values: np.ndarray, order: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sums of ``values[order]`` over runs of rows. Most runs are short, so all are added to at once, row by row."""
    lengths = np.diff(begins, append=len(order))
    total = values.take(order[begins], axis=0)
    longer = np.flatnonzero(lengths > 1)
    for k in range(1, SHORT_RUN):
        total[longer] += values.take(order[begins[longer] + k], axis=0)
        longer = longer[lengths[longer] > k + 1]
    for i in np.flatnonzero(lengths > SHORT_RUN):
        total[i] += values.take(order[begins[i] + SHORT_RUN : begins[i] + lengths[i]], axis=0).sum(axis=0)
    return total


def train(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights for the first choice and for later ones, learned from every text.

    In each round workers start from the same weights and climb over their share of
    the texts. What they add to a row is averaged by how often each met it, and only
    rows that a worker met are sent. Only sums of weights reach the driver. There are as
    many workers as cores: more would send more copies of the weights at no gain.
    """
    sc = texts.sparkSession.sparkContext
    workers = sc.defaultParallelism
    words = sc.broadcast(vocabulary)
    rows, width = vocabulary.rows, vocabulary.width
    weights = np.zeros((TABLES, rows, width), np.float32)
    schema = "part int, rows binary, times binary, added binary"

    def packed(part: int, own: np.ndarray, times: np.ndarray, added: np.ndarray) -> pa.RecordBatch:
        """Rows of one part, how often each was met, and what it gained, in short numbers as all workers send them."""
        arrays = own.astype(np.int64), times.astype(np.float32), added.astype(np.float16)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([a.tobytes()]) for a in arrays)], ["part", "rows", "times", "added"])

    def unpacked(own: bytes, times: bytes, added: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.frombuffer(own, np.int64), np.frombuffer(times, np.float32)[:, None], np.frombuffer(added, np.float16).reshape(-1, width)

    for turn in range(ROUNDS):
        shared = sc.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, sizes, met = shared.value.copy(), np.zeros((TABLES, rows), np.float32), np.zeros((TABLES, rows), np.float32)
            for batch in small_batches(batches):
                if batch.num_rows:
                    climb(own, sizes, met, featurize([outcomes(words.value.find(t)) for t in texts_in(batch, 0)], words.value), words.value)
            own, before, met = own.reshape(-1, width), shared.value.reshape(-1, width), met.ravel()
            for part in range(PARTS):
                at = np.flatnonzero(met[part::PARTS]) * PARTS + part
                if len(at):
                    yield packed(part, at, met[at], own[at] - before[at])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for part, *message in zip(*(c.to_pylist() for c in batch.columns)):
                    at, times, added = unpacked(*message)
                    if part not in sums:
                        sums[part] = np.zeros((TABLES * rows // PARTS + 1, width + 1), np.float32)
                    sums[part][at // PARTS] += np.hstack([added * times, times])
            for part, total in sums.items():
                at = np.flatnonzero(total[:, -1])
                yield packed(part, at * PARTS + part, total[at, -1], total[at, :-1] / total[at, -1:])

        share = texts.filter(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == turn).select("text")
        weights = weights.copy()
        for _, *message in share.coalesce(workers).mapInArrow(run, schema).repartition(PARTS, "part").mapInArrow(add, schema).collect():
            at, _, added = unpacked(*message)
            weights.reshape(-1, width)[at] += added
    return weights


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every whole text of ``docs`` by what ``training`` says.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by smoothed counts alone) and ``score`` (by
    the model), both base-10 logarithms of the text's probability. Null counts as
    empty, which is one end token. Repeated rows are kept, other columns ignored.

    Frequent words are looked up in place. The others are joined with their
    counts: each is too rare to burden one task.
    """
    select = lambda rows: rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = stored(count_words(select(training)), "word-counts")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.filter(F.col("n") >= max(1, FREQUENT * tokens)).collect()
    frequent.sort(key=lambda r: (-r["n"], r["key"]))
    vocabulary = Vocabulary([r["key"] for r in frequent], [r["n"] for r in frequent], tokens, words)
    weights = train(select(training), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))
    names = ["row", "doc_id", "n_tokens", "n_known", "known_sum", "model_sum", "keys", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        logs = np.log10(vocabulary.counts + SMOOTHING)
        next_row = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches):
            if not batch.num_rows:
                continue
            places = [vocabulary.find(t) for t in texts_in(batch, 1)]
            features = featurize([outcomes(p) for p in places], vocabulary)
            starts = np.cumsum([0, *map(len, places)])[:-1]
            model = np.add.reduceat(log_probabilities(weights, features, vocabulary), starts)
            rows = []
            for p in places:
                known = p[p >= 0]
                keys, times = np.unique(p[p < 0], return_counts=True)
                rows.append((len(p), len(known), logs[known].sum(), keys, times))
            columns = [*zip(*rows)]
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(rows)) + next_row), batch.column(0), *(pa.array(c) for c in columns[:3]), pa.array(model),
                 pa.array(columns[3], lists), pa.array(columns[4], lists)],
                names,
            )
            next_row += len(rows)

    schema = (
        "row long, doc_id long, n_tokens long, n_known long, known_sum double, model_sum double, "
        "keys array<long>, times array<long>"
    )
    scored = stored(select(docs).select(F.col("id").cast("long"), "text").mapInArrow(run, schema), "text-scores")
    rare = scored.select("row", F.explode(F.arrays_zip("keys", "times")).alias("r")).select("row", F.col("r.keys").alias("key"), F.col("r.times").alias("times"))
    found = rare.join(counts, "key", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum"),
    )
    rows = scored.drop("keys", "times").join(found, "row", "left").withColumn("rare_sum", F.coalesce("rare_sum", F.lit(0.0)))
    all_total, other_total = (math.log10(x) for x in (tokens + SMOOTHING * (words + 1), vocabulary.other_total))
    return rows.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("known_sum") + F.col("rare_sum") - F.col("n_tokens") * all_total).alias("base_score"),
        (F.col("model_sum") + F.col("rare_sum") - (F.col("n_tokens") - F.col("n_known")) * other_total).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability, learned from nine tenths of the documents."""
    docs = documents(spark, tables_dir)
    scored = score(docs, docs.filter(fold("doc_id", FOLDS) != 0))
    return scored.select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
