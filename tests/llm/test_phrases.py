"""Phrases against a plain count of all word sequences. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from postguard.llm import phrases

UPPER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, max_words, min_count, top, percent):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, runs in counts.items():
        covered = Counter()
        for run, a in runs.items():
            if a >= min_count:
                for size in range(2, len(run)):
                    for i in range(len(run) - size + 1):
                        covered[run[i:i + size]] = max(covered[run[i:i + size]], a)
        kept = []
        for run, a in runs.items():
            if len(run) > 1 and a >= min_count and covered[run] * 100 < percent * a:
                score, k = min((1_000_000 * a * a // (runs[run[:k]] * runs[run[k:]]), k) for k in range(1, len(run)))
                kept.append((-score, -a, " ".join(run).encode(), runs[run[:k]], runs[run[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_rows(seed):
    draw = random.Random(seed)
    words = ["New", "york", "à", "of", "the", "Ünit", "日本", "x", "\U0001F600", "￮", "a b"]
    fixed = ["new york of the", "a b c d e f g h", "x x x x x x", "left right"]
    rows = []
    for _ in range(250):
        parts = [draw.choice(fixed if draw.random() < 0.4 else words) for _ in range(draw.randint(0, 30))]
        rows.append((draw.choice(["en", "en", "de", None, "und"]), "".join(p + draw.choice([" ", "  ", "\t", ", ", "\x0b", " "]) for p in parts)))
    return rows + [("en", None), (None, ""), ("fr", " . "), ("en", "very long " * 20_000)] + rows[:20]


@pytest.mark.parametrize(("max_words", "min_count", "top"), [(3, 10, 2000), (3, 2, 5), (4, 3, 2000), (2, 5, 50)])
def test_phrases_are_those_of_counting_all_runs(spark, max_words, min_count, top):
    rows = made_rows(max_words + top)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n long, run string").repartition(3)
    got = sorted(tuple(r) for r in phrases.find_phrases(docs, max_words, min_count, top).collect())
    assert got == plain_phrases(rows, max_words, min_count, top, 50)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 15)
    rows = made_rows(1) + [("en", " ".join(f"w{i % 9000}" for i in range(40_000)))]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = sorted(tuple(r) for r in phrases.find_phrases(docs, 3, 3, 2000).collect())
    assert got == plain_phrases(rows, 3, 3, 2000, 50)


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = [("", 0, 10**13), ("a", 1, 10**12 + 7), ("b", 1, 10**12 + 9), ("a b", 2, 10**12 + 1)]
    table = spark.createDataFrame([("en", run, size, n) for run, size, n in counts], "lang string, run string, size int, n long")
    got = phrases.ranked(table, table.where("size = 2").select("lang", "run", "size", "n"), 10).collect()
    assert [r.score for r in got] == [10**6 * (10**12 + 1) ** 2 // ((10**12 + 7) * (10**12 + 9))]


def test_no_documents(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
