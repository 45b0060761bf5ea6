"""Spelling variants against a comparison of all words. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from postguard.llm import spellings


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}
    found = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(found)


def test_variants_are_those_of_comparing_all_words(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(4, 8))) for _ in range(600)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "bababab", "strasse", "straße", "ÿÿÿÿÿ", "ÿÿÿÿÿÿ"}
    rows = [w for w in sorted(words) for _ in range(draw.choice([1, 2, 3, 4, 6, 9, 20, 50]))] + [None] * 5 + [""] * 5
    table = spark.createDataFrame([(w, 1, "x") for w in rows], "word string, n long, form string").repartition(3)
    assert sorted(tuple(r) for r in spellings.group_variants(table).collect()) == plain_variants(rows)


def test_runs_of_letters(spark):
    rows = [(1, "Hello, WÖRLDS déjà-vu straße4you"), (2, None), (3, ""), (4, "x" * 100_000), (None, "Größe Łódzki")]
    got = spellings.letter_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.word) for r in got) == [(0, "größe"), (0, "ódzki"), (1, "hello"), (1, "straße"), (1, "wÖrlds"), (4, "x" * 100_000)]


def test_no_words(spark):
    assert spellings.group_variants(spark.createDataFrame([], "word string")).count() == 0
