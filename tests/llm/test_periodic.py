from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from seqdock.llm import periodic
from tests.llm.helpers import SCHEMA, odd_documents


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    """Compares the text with itself at every lag."""
    found, seen = [], set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                stretch = (start, i - start + period)
                if stretch[1] >= max(6, 4 * period) and stretch not in seen:
                    seen.add(stretch)
                    found.append((*stretch, period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(draw: random.Random) -> list[str]:
    words: list[str] = []
    kinds = draw.choice([1, 2, 3, 6])
    for _ in range(draw.randrange(8)):
        part = [f"w{draw.randrange(kinds + 1)}" for _ in range(draw.randrange(1, 9))]
        words += (part * draw.randrange(1, 8))[: draw.randrange(1, 50)]
    return words


def test_runs_match_a_comparison_at_every_lag():
    draw = random.Random(1)
    for _ in range(1500):
        words = repetitive_words(draw)
        numbers = np.array([int(w[1:]) for w in words], np.int64)
        assert [*map(tuple, periodic.find_runs(numbers).tolist())] == slow_runs(words)


def test_texts_are_cut_to_one_period_and_summed_up(spark):
    draw = random.Random(2)
    texts = {i: repetitive_words(draw) for i in range(400)}
    docs = spark.createDataFrame([(i, "\n ".join(w), None, None, None) for i, w in texts.items()], SCHEMA)
    found = {r["doc_id"]: tuple(r)[1:] for r in periodic.run_summary(periodic.periodic_runs(docs)).collect()}
    for i, words in texts.items():
        runs = slow_runs(words)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert found[i] == (
            len(runs), *top, 1000 * top[1] // top[2] if runs else None, digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
            digest(" ".join(w for k, w in enumerate(words) if k not in repeated)),
        )


def test_runs_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = periodic.periodic_runs(docs).collect()
    assert len(found) == 11
    by_id = {r["doc_id"]: r for r in found}
    assert all((by_id[i]["n_words"], by_id[i]["runs"], by_id[i]["collapsed"]) == (0, [], "") for i in (4, 5, 6))
    assert by_id[7]["n_words"] == 80_000 and [tuple(r) for r in by_id[7]["runs"]] == [(0, 80_000, 4 * 977)]
    assert len(by_id[7]["collapsed"].split()) == 4 * 977
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
