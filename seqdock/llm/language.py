"""Language identification: known words first, then ever shorter letter groups.

The model holds the log frequency of each common word in each language. A word
that it doesn't know is covered from left to right by the longest letter groups
it does know, down to single letters. How long those are tells how familiar a text
is, whichever language is the likeliest.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm.common import ROW_ID, documents, fold, remove_rows, small_batches, with_row_ids
from seqdock.session import stored

UNDETERMINED = "und"
HELD_OUT_FOLDS = 5
#: A word or letter group is known if it occurs so often in a language,
LEAST_SEEN = 5
#: and makes up this share of the language's words, so the model stays small however large the corpus is.
LEAST_SHARE = 5e-6
#: Different words or letter groups that a task counts before it hands them on.
COUNTED_AT_ONCE = 300_000
LONGEST_GROUP = 5
SMOOTHING = 0.5
#: The score is the certainty that this many words of the text's kind would give.
SCORED_WORDS = 10
#: A text in a known language is at least so familiar, as a share of what is typical of the language.
LEAST_FAMILIAR = 0.7
#: Unknown words whose values a worker remembers.
REMEMBERED = 300_000

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def marked(word: str) -> str:
    """A word with its ends marked, so that letter groups tell beginnings and endings."""
    return f" {word} "


def letter_groups(word: str) -> Iterator[str]:
    whole = marked(word)
    for size in range(1, LONGEST_GROUP + 1):
        for start in range(len(whole) - size + 1):
            yield whole[start : start + size]


class LanguageModel:
    """Log frequencies by language; also remembers the unknown words that it has met."""

    def __init__(self, counts: list[tuple[str, str, int, int]]):
        """``counts``: language, word or letter group, its length (0 for words), occurrences."""
        self.languages = sorted({c[0] for c in counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        totals: dict[tuple[int, int], int] = defaultdict(int)
        kinds: dict[int, set[str]] = defaultdict(set)
        for lang, unit, size, n in counts:
            totals[size, column[lang]] += n
            kinds[size].add(unit)
        units = [(size == 0, unit, size) for size, own in kinds.items() for unit in sorted(own)]
        self.known = {(word, unit): i for i, (word, unit, _) in enumerate(units)}
        sizes = np.array([size for *_, size in units], int)
        seen = np.zeros((len(units), len(self.languages)))
        for lang, unit, size, n in counts:
            seen[self.known[size == 0, unit], column[lang]] = n
        of_size = np.array([[totals[s, i] + SMOOTHING * len(kinds[s]) for i in column.values()] for s in sizes])
        values = np.log((seen + SMOOTHING) / of_size) if units else np.zeros((0, 0))
        #: By language, and last how familiar the word or group is: by its length, and 1 for known words.
        values = np.column_stack([values, np.where(sizes == 0, 1.0, sizes / LONGEST_GROUP)])
        self.values = np.concatenate([values, np.zeros((REMEMBERED, values.shape[1]))])
        self.forget()

    def forget(self) -> None:
        self.row = {unit: i for (word, unit), i in self.known.items() if word}
        self.free = len(self.known)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"values": self.values[: len(self.known)], "row": None}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.values = np.concatenate([self.values, np.zeros((REMEMBERED, self.values.shape[1]))])
        self.forget()

    def row_of(self, word: str) -> int:
        """Where a word's values stand; an unknown word's are put together from letter groups."""
        if (row := self.row.get(word)) is None:
            if self.free == len(self.values):
                self.forget()
            row = self.row[word] = self.free
            self.free += 1
            self.values[row] = self.cover(marked(word))
        return row

    def cover(self, word: str) -> np.ndarray:
        """Sums over the groups that cover a word; its familiarity is the mean over its letters."""
        total, familiar, at = np.zeros(self.values.shape[1]), 0.0, 0
        while at < len(word):
            sizes = range(min(LONGEST_GROUP, len(word) - at), 0, -1)
            size = next((n for n in sizes if (False, word[at : at + n]) in self.known), 0)
            if size:
                total += self.values[self.known[False, word[at : at + size]]]
                familiar += size**2 / LONGEST_GROUP
            at += size or 1
        total[-1] = familiar / len(word)
        return total

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The likeliest language, a score and the text's familiarity, both from 0 to 1."""
        words = Counter(words_of(text or ""))
        if not words or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        total = np.zeros(self.values.shape[1])
        for part in batched(words.items(), REMEMBERED // 4):
            if self.free + len(part) > len(self.values):
                self.forget()
            rows = [self.row_of(word) for word, _ in part]
            total += np.array([n for _, n in part], float) @ self.values[rows]
        n = words.total()
        total, familiar = total[:-1], total[-1] / n
        certainty = np.exp((total - total.max()) * min(1.0, SCORED_WORDS / n))
        best = int(total.argmax())
        return self.languages[best], float(certainty[best] / certainty.sum()), float(familiar)


COUNTS = "lang string, unit string, size int, n long"


def count_units(batches: Iterator[pa.RecordBatch], units: Callable[..., Iterable[tuple[str, int]]], words: bool) -> Iterator[pa.RecordBatch]:
    """Adds up what ``units`` finds in each row; a row's language comes first. Words have size 0."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            sizes = [0 if words else len(unit) for unit in own]
            columns = [pa.array([lang] * len(own), pa.string()), pa.array(own.keys(), pa.string()), pa.array(sizes, pa.int32()), pa.array(own.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "unit", "size", "n"])
        counts.clear()

    for batch in small_batches(batches):
        for lang, *row in zip(*(column.to_pylist() for column in batch.columns)):
            own = counts[lang]
            for unit, n in units(*row):
                own[unit] += n
        if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
            yield from counted()
    yield from counted()


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from every row that has a text and a language."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("text is not null and lang is not null")
    add_up = lambda counts: counts.groupBy("lang", "unit", "size").agg(F.sum("n").alias("n"))
    in_text = lambda text: Counter(words_of(text)).items()
    in_word = lambda word, n: ((group, n) for group in letter_groups(word))
    words = stored(add_up(rows.mapInArrow(lambda batches: count_units(batches, in_text, True), COUNTS)), "word-counts")
    groups = add_up(words.select("lang", "unit", "n").mapInArrow(lambda batches: count_units(batches, in_word, False), COUNTS))
    least = words.groupBy("lang").agg(F.greatest(F.lit(LEAST_SEEN), F.sum("n") * LEAST_SHARE).alias("least"))
    common = words.unionByName(groups).join(F.broadcast(least), "lang").filter("n >= least")
    return LanguageModel([tuple(r) for r in common.select("lang", "unit", "size", "n").collect()])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``familiar`` (both 0 to 1) of every whole text.

    Texts without a letter, empty and null ones are undetermined with score 0.
    Only the text is looked at; repeated rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()]
            langs, scores, familiar = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(familiar, pa.float64())],
                ["doc_id", "lang_pred", "score", "familiar"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, familiar double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables_dir)
    model = train(docs.filter(fold("doc_id", HELD_OUT_FOLDS) != 0))
    found = identify(docs, model)
    return found.select("doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, least_familiar: float = LEAST_FAMILIAR) -> DataFrame:
    """``docs`` without those in no known language, all columns unchanged.

    Such a text is much less familiar than labelled ones of the language it is nearest
    to. One that mixes known languages is familiar, and stays.
    """
    rows = with_row_ids(docs)
    found = stored(identify(rows, train(docs), ROW_ID), "languages")
    labelled = rows.filter("text is not null and lang is not null").select(F.col(ROW_ID).alias("doc_id"))
    typical = found.join(labelled, "doc_id", "left_semi").groupBy("lang_pred").agg(F.percentile_approx("familiar", 0.5, 10_000).alias("typical"))
    limits = [F.when(F.col("lang_pred") == r["lang_pred"], least_familiar * r["typical"]) for r in typical.collect()]
    unclear = (F.col("lang_pred") == UNDETERMINED) | (F.col("familiar") < F.coalesce(*limits, F.lit(0.0)))
    return remove_rows(rows, found.filter(unclear))
