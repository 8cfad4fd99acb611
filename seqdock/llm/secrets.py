"""Secrets in texts: fixed patterns, and strings that look random to a Markov model.

Two character chains are learned from labelled samples, one from random strings
and one from ordinary words and names. A long string is a secret when its
characters follow each other as in random strings rather than as in names. All of
it is DataFrame expressions, so texts never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm.common import documents, whole_text

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
#: Strings that the Markov models judge.
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
#: Shorter ones teach how ordinary strings look, since there are many more of them.
ORDINARY_STRING = r"[A-Za-z0-9+/_=-]{10,}"
LEAST_VALUE = 12
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Character codes that the models know: from + to z.
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1
SMOOTHING, BACKOFF = 0.5, 200
#: Mean log-likelihood ratio of a character from which on a string counts as random.
LEAST_RATIO = 2.0
MASK = "[SECRET]"


def no_spans() -> Column:
    return F.expr("cast(array() as array<struct<start: bigint, kind: int, end: bigint>>)")


def pattern_spans(text: Column, pattern: str, kind: str, fits: Callable[[Column], Column] | None = None) -> Column:
    """Places of the leftmost matches that don't overlap, in characters from 0, end exclusive.

    What lies between matches and the matches themselves add up to positions.
    ``fits`` says which matches count; the others still take up their text.
    """
    parts = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, match: F.struct(F.length(before).alias("before"), match.alias("match")),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["before"]
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        counts = part["match"].isNotNull() if fits is None else F.coalesce(fits(part["match"]), F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), no_spans().alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step)["spans"]).otherwise(no_spans())


def base_spans(text: Column) -> Column:
    """Assigned passwords and tokens, access keys and long hexadecimal runs."""
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= LEAST_VALUE
    return F.concat(
        pattern_spans(text, ASSIGNMENT, "assign", long_value),
        pattern_spans(text, ACCESS_KEY, "access"),
        pattern_spans(text, HEX_RUN, "hex"),
    )


def characters(value: Column) -> Column:
    return F.split(value, "")


def pair_code(first: Column, second: Column) -> Column:
    return (F.ascii(first) - FIRST_CODE) * CODES + F.ascii(second) - FIRST_CODE


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, random against ordinary.

    ``samples`` has ``value`` and ``is_random``. The pair of codes a and b, both
    counted from ``FIRST_CODE``, stands at ``a * CODES + b``. Strings with other
    characters than ``LONG_STRING`` allows are left out; without samples no pair
    tells anything. Spark counts; only the fixed number of pairs comes back.
    """
    chars = samples.filter(F.col("value").rlike(r"^[A-Za-z0-9+/_=-]{2,}$")).select("is_random", characters(F.col("value")).alias("c"))
    pairs = chars.select("is_random", F.explode(F.zip_with("c", F.slice("c", F.lit(2), F.size("c")), pair_code)).alias("pair"))
    counts = pairs.filter("pair is not null").groupBy("pair").agg(
        F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")
    )
    seen = {r["pair"]: (r["random"], r["ordinary"]) for r in counts.collect()}
    chains = []
    for sort in (0, 1):
        n = [[seen.get(a * CODES + b, (0, 0))[sort] for b in range(CODES)] for a in range(CODES)]
        follows = [sum(row[b] for row in n) + SMOOTHING for b in range(CODES)]
        # What seldom follows anything is also unlikely after a character that has been seen little.
        alone = [f / sum(follows) for f in follows]
        chains.append([(n[a][b] + BACKOFF * alone[b]) / (sum(n[a]) + BACKOFF) for a in range(CODES) for b in range(CODES)])
    return [math.log(random / ordinary) for random, ordinary in zip(*chains)]


def looks_random(value: Column, model: list[float]) -> Column:
    """Whether the mean ratio of the string's character pairs reaches the limit."""
    # Spark folds this into one constant.
    ratios = F.split(F.lit(",".join(f"{r:.2f}" for r in model)), ",").cast("array<double>")
    chars = characters(value)
    ratio = F.zip_with(chars, F.slice(chars, F.lit(2), F.length(value)), lambda a, b: F.coalesce(F.get(ratios, pair_code(a, b)), F.lit(0.0)))
    total = F.aggregate(ratio, F.lit(0.0), lambda s, r: s + r)
    return total >= LEAST_RATIO * (F.length(value) - 1)


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples from the texts themselves: ``value`` and ``is_random``.

    Digests of texts, in hexadecimal and in Base64, are random strings of the
    two usual alphabets. Strings outside the fixed patterns are ordinary, unless
    digits stand between their letters, as they do in secrets still to be found.
    """
    text = whole_text(text_col)
    digest = F.sha2(text.cast("binary"), 256)
    ordinary = F.regexp_extract_all(F.regexp_replace(text, ASSIGNMENT, " "), F.lit(ORDINARY_STRING), F.lit(0))
    ordinary = F.filter(ordinary, lambda v: ~v.rlike(f"{ACCESS_KEY}|{HEX_RUN}|[A-Za-z][0-9]+[A-Za-z]"))
    sorts = F.concat(
        F.transform(ordinary, lambda v: F.struct(v.alias("value"), F.lit(False).alias("is_random"))),
        F.transform(F.array(digest, F.base64(F.unhex(digest))), lambda v: F.struct(v.alias("value"), F.lit(True).alias("is_random"))),
    )
    return docs.select(F.inline(sorts))


def all_spans(text: Column, model: list[float]) -> Column:
    """Matches of the fixed patterns, and strings apart from them that look random."""
    both = F.struct(
        base_spans(text).alias("fixed"),
        pattern_spans(text, LONG_STRING, "random", lambda match: looks_random(match, model)).alias("odd"),
    )

    def merged(found: Column) -> Column:
        apart = lambda odd: ~F.exists(found["fixed"], lambda f: (f["start"] < odd["end"]) & (odd["start"] < f["end"]))
        return F.sort_array(F.concat(found["fixed"], F.filter(found["odd"], apart)))

    # The list of one lets Spark search once and use the result several times.
    return F.transform(F.array(both), merged)[0]


def find_secrets(docs: DataFrame, model: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` of every row.

    ``spans`` is sorted by start, then kind, and holds ``start``, ``kind`` (a
    place in ``KINDS``) and ``end``. Strings that look random are listed where no
    fixed pattern has matched. Null and empty texts have no spans; repeated rows
    are kept, other columns ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    return texts.select("doc_id", "text", all_spans(F.col("text"), model).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by fixed pattern, and all spans."""
    docs = documents(spark, tables_dir)
    found = find_secrets(docs, train(labelled_strings(docs)))
    fixed = KINDS.index("random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < fixed)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each secret, or group of overlapping ones, replaced by a mark."""

    def step(state: Column, span: Column) -> Column:
        piece = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        apart = (span["start"] >= state["at"]) | (F.size(state["kept"]) == 0)
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.array_append(state["kept"], piece)).otherwise(state["kept"]).alias("kept"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr("cast(array() as array<string>)").alias("kept"))
    end = lambda state: F.array_join(F.array_append(state["kept"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))), MASK)
    return F.aggregate(spans, start, step, end)


def mask_secrets(docs: DataFrame, text_col: str = "text", model: list[float] | None = None) -> DataFrame:
    """``docs`` with each secret in the text replaced by a mark.

    Every row stays, and texts without secrets are unchanged, null ones included.
    ``n_chars``, where there is such a column, counts the new text. Without a
    ``model``, one is trained on these texts.
    """
    spans = all_spans(F.col(text_col), model or train(labelled_strings(docs, text_col)))
    masks = docs.select("*", F.struct(spans.alias("spans")).alias("_secrets"))
    found = F.size("_secrets.spans") > 0
    clean = masks.withColumn(text_col, F.when(found, masked(F.col(text_col), F.col("_secrets.spans"))).otherwise(F.col(text_col)))
    if "n_chars" in docs.columns:
        length = F.length(text_col).cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(found, length).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)
