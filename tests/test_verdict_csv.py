"""Headerless verdict CSV reads back exactly what was written."""

from __future__ import annotations

from collections import Counter

from postguard.sources.verdict_csv import read_verdicts, write_verdicts

# Made-up post texts for the test, chosen to stress CSV quoting: a quoted
# CRLF first (which must not change the record separator), commas, doubled
# quotes and outer blanks and tabs.
ROWS = [
    ("first line\r\nsecond line", "Normal"),
    ('say "hi", then go', "Hateful/Abusive"),
    ("  leading and trailing  ", "Normal"),
    ("\ttabbed\t", "Normal"),
    ("multi\nline\ntext", "Hateful/Abusive"),
    ('"', "Normal"),
]


def test_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ROWS, "original string, result string")
    path = f"{scratch}/verdicts"
    write_verdicts(df, path, fresh=True, num_files=3)
    write_verdicts(df.limit(2), path)
    got = Counter(tuple(r) for r in read_verdicts(spark, path).collect())
    expected = Counter(ROWS) + Counter(ROWS[:2])
    assert got == expected


def test_fresh_write_replaces_earlier_output(spark, scratch):
    df = spark.createDataFrame(ROWS, "original string, result string")
    path = f"{scratch}/verdicts"
    write_verdicts(df, path, fresh=True)
    write_verdicts(df.limit(1), path, fresh=True)
    assert read_verdicts(spark, path).count() == 1


def test_empty_and_missing_texts_stay_apart(spark, scratch):
    df = spark.createDataFrame([("", "Normal"), ("plain", None), ("\ufeffmark", "Normal"), (None, "Normal")], "original string, result string")
    path = f"{scratch}/verdicts"
    write_verdicts(df, path, fresh=True, num_files=1)
    assert sorted(read_verdicts(spark, path).collect(), key=str) == sorted(
        [("", "Normal"), ("plain", None), ("\ufeffmark", "Normal"), (None, "Normal")], key=str
    )
