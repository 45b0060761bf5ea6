"""Leaked benchmark items against a comparison of all windows. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from postguard.llm import leaks

from . import rows as made


def best_windows(docs: list[tuple[int, str]], items: list[tuple[int, str]]) -> dict[tuple[int, int], tuple[float, set[int]]]:
    """The best similarity of each document and item, out of windows from every place, and where windows have it."""
    shingles = lambda words: [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found = {}
    for doc_id, text in docs:
        for item_id, item in items:
            words, wanted = text.split(), Counter(shingles(item.split()))
            size = sum(wanted.values())
            for at in range(max(len(words) - 4, 0)):
                here = Counter(shingles(words[at:at + size + 4]))
                common = (here & wanted).total()
                found.setdefault((doc_id, item_id), {}).setdefault(common / (here.total() + size - common), set()).add(at)
    return {k: (round(max(v), 6), v[max(v)]) for k, v in found.items() if max(v) >= 0.8}


def test_leaks_are_those_of_all_windows(spark):
    draw = random.Random(12)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    opening = " ".join(word() for _ in range(9))  # every item starts with it, and so do many documents
    items = [(i, f"{opening} " + " ".join(word() for _ in range(draw.randint(20, 60)))) for i in range(12)]
    items += [(20, "na " * 30), (21, items[0][1] + " " + items[0][1])]
    docs = []
    for i in range(90):
        words = draw.choice(items)[1].split()
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = word()
        cut = draw.choice([0, 0, len(words) // 2, 3])
        around = [word() for _ in range(draw.randint(0, 30))]
        docs.append((i, " ".join([*around, *words[cut:], *words[:cut], *opening.split()])))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 6), r.first_word) for r in leaks.leaked_items(made.docs(spark, docs), table).collect()}
    want = best_windows(docs, items)
    assert {k: v for k, (v, _) in got.items()} == {k: v for k, (v, _) in want.items()} and len(want) > 30
    assert all(at in want[k][1] for k, (_, at) in got.items())
