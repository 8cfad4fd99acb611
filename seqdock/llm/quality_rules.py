"""Quality rules: documents whose make-up is far from that of any language.

For each language of the corpus a reference is learned: how its characters fall
into classes, and how often its most common words appear. A document passes when
both its histograms are near those of some language by Jensen-Shannon distance.
Texts too short for a histogram are not judged by it. All of it is DataFrame
expressions, so texts never leave the JVM.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm.common import documents, whole_text
from seqdock.session import stored

SPACES = "\t\n\x0b\x0c\r"
SYMBOL = r"[#*$%&|<>]+"
#: Classes of characters beside symbols, white space, letters beyond ASCII, and all others.
CAPITAL, MARK = r"[A-Z]+", r"[!\"'()+,./0-9:;=?@\\\[\]^_`{}~-]+"
COMMON_WORDS = 16
#: Words that are counted at once to find the most common ones.
TRACKED_WORDS = 4096
#: Documents from which on a language has a reference, however large the corpus is.
LEAST_DOCUMENTS = 20
LEAST_WORDS, WINDOW = 50, 3
#: Words and characters from which on a histogram says something.
LEAST_HISTOGRAM_WORDS, LEAST_CHARACTERS = 50, 200
#: Largest distances from the nearest language: of words, as a share of the distance that
#: a text without any common word has; of characters, from 0 to 1.
WORD_LIMIT, CHARACTER_LIMIT = 0.98, 0.3


class CommonWords(NamedTuple):
    """A language's most common words, their shares of all its words, and its documents."""

    lang: str
    words: list[str]
    shares: list[float]
    documents: int


def words_in(text: Column) -> Column:
    for space in SPACES:  # splitting at a single character is much faster than at a pattern
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def learn_common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[CommonWords]:
    """The common words of all languages that have ``LEAST_DOCUMENTS``.

    Every word of every text with a language counts. Tasks track frequent words
    in summaries of fixed size, so only those are shuffled.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), words_in(F.col(text_col)).alias("words")).filter("lang is not null and words is not null")
    one_each = rows.select("lang", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))  # an empty word marks a document
    found = one_each.groupBy("lang").agg(
        F.count_if(F.col("word") == "").alias("documents"),
        F.count_if(F.col("word") != "").alias("n"),
        F.expr(f"approx_top_k(word, {COMMON_WORDS + 1}, {TRACKED_WORDS})").alias("top"),
    ).collect()
    common = []
    for row in sorted(found, key=lambda r: r["lang"]):
        top = [t for t in row["top"] if t["item"]][:COMMON_WORDS]
        if top and row["documents"] >= LEAST_DOCUMENTS:
            common.append(CommonWords(row["lang"], [t["item"] for t in top], [t["count"] / row["n"] for t in top], row["documents"]))
    return common


def repeated_words(hashes: Column) -> Column:
    """Words in windows that the text has twice or more, given the windows' hashes in order."""
    places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def covered(sorted_places: Column) -> Column:
        following = F.slice(sorted_places, F.lit(2), F.size(sorted_places))
        pairs = F.zip_with(sorted_places, following, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
        starts = F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.array(*(at + k for k in range(WINDOW)))))))

    # The list of one lets the sorted places be worked out once and used twice.
    several = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(several, F.transform(F.array(places), covered)[0]).otherwise(0)


def measure(docs: DataFrame, common: list[CommonWords], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts of every whole text, in three steps whose arrays the next one uses several times."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), whole_text(text_col).alias("text"))
    rows = rows.select("doc_id", "lang", "text", words_in(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.arrays_zip(*(F.slice("words", F.lit(k + 1), F.greatest(F.size("words") - WINDOW + 1, F.lit(0))) for k in range(WINDOW)))
    known = sorted({w for c in common for w in c.words})
    removed = lambda pattern: (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))).cast("long")
    rows = rows.select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").cast("long").alias("n_chars"),
        (F.octet_length("text") - F.length("text")).cast("long").alias("n_beyond"),
        removed(SYMBOL).alias("n_symbols"), removed(CAPITAL).alias("n_capitals"), removed(MARK).alias("n_marks"),
        lines.alias("lines"),
        F.transform(windows, lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter("words", lambda w: w.isin(known)).alias("common"),
    )
    counts = [F.size(F.array_remove("common", w)) for w in known]
    return rows.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_chars", "n_beyond", "n_capitals", "n_marks",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes")).cast("long").alias("n_repeat_words"),
        F.transform(F.array(*counts), lambda left: F.size("common") - left).alias("common_counts"),
    )


def character_shares() -> list[Column]:
    """Shares of symbols, capitals, other marks, white space and letters beyond ASCII; the rest is left out."""
    total = F.greatest(F.col("n_chars"), F.lit(1))
    counts = [F.col("n_symbols"), F.col("n_capitals"), F.col("n_marks"), F.col("n_chars") - F.col("word_chars"), F.col("n_beyond")]
    return [F.least(F.lit(1.0), n / total) for n in counts]


def jensen_shannon(found: list[Column], expected: list[float]) -> Column:
    """Distance, 0 to 1, of two histograms; what their shares lack to 1 is a bin of its own."""
    found = [*found, F.greatest(F.lit(0.0), 1 - sum(found[1:], found[0]))]
    expected = [*expected, max(0.0, 1 - sum(expected))]
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = [part(p, F.lit(q)) + part(F.lit(q), p) for p, q in zip(found, expected)]
    return F.sqrt(F.greatest(F.lit(0.0), sum(terms[1:], terms[0]) / 2))


def distance_without(shares: list[float]) -> float:
    """How far a text without any of a language's common words is from the language."""
    rest = max(0.0, 1 - sum(shares))
    return math.sqrt((sum(shares) + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest else 0.0)) / 2)


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and verdicts for every whole text; null counts as empty.

    ``base_failed``: fewer than ``LEAST_WORDS`` words, or most of them in repeated
    three-word windows. ``kept``: not that, and near enough to some language in
    both histograms. A histogram with too little in it counts as near, and so do
    all where no language is known. A document's own language serves only to learn
    references. Repeated rows are kept and other columns ignored.
    """
    common = learn_common_words(docs, text_col, lang_col)
    counts = stored(measure(docs, common, id_col, text_col, lang_col), "text-counts")
    # The typical document makes the character reference, so that odd ones don't blur it.
    typical = F.array(*(F.percentile_approx(s, 0.5, 1000) for s in character_shares()))
    wanted = [c.lang for c in common]
    characters = {r["lang"]: r["typical"] for r in counts.filter(F.col("lang").isin(wanted)).groupBy("lang").agg(typical.alias("typical")).collect()}
    known = sorted({w for c in common for w in c.words})
    total = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda word: F.col("common_counts")[known.index(word)] / total
    near = [
        F.struct(
            (jensen_shannon([share(w) for w in c.words], c.shares) / distance_without(c.shares)).alias("relative"),
            jensen_shannon(character_shares(), characters[c.lang]).alias("characters"),
            F.lit(distance_without(c.shares)).alias("without"),
        )
        for c in common
    ]
    unknown = F.expr("cast(null as struct<relative: double, characters: double, without: double>)")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counts.select("*", failed.alias("base_failed"), (F.array_min(F.array(*near)) if near else unknown).alias("nearest"))
    far = ((F.col("n_words") >= LEAST_HISTOGRAM_WORDS) & (F.col("nearest.relative") > WORD_LIMIT)) | (
        (F.col("n_chars") >= LEAST_CHARACTERS) & (F.col("nearest.characters") > CHARACTER_LIMIT)
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
        (F.col("nearest.relative") * F.col("nearest.without")).alias("word_distance"), F.col("nearest.characters").alias("character_distance"),
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether it is kept."""
    return apply_rules(documents(spark, tables_dir))
