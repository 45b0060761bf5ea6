"""Word sequences and their shingles as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Letters of scripts that put no blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

#: A wider range with all of them, which is quicker to look for.
_MAYBE_UNSPACED = r"[\x{0E00}-\x{1FFF}\x{2E80}-\x{10FFFF}]"


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; null and wordless texts give none.

    In scripts without blanks between words, each letter is a word.
    """
    known = F.coalesce(text, F.lit(""))
    known = F.when(known.rlike(_MAYBE_UNSPACED), F.regexp_replace(known, UNSPACED, " $0 ")).otherwise(known)
    spaced = F.trim(F.regexp_replace(F.lower(known), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words, in order; none if there are fewer words."""

    def runs(hashed: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashed) - size)
        found = F.transform(places, lambda i: F.xxhash64(*(F.get(hashed, i + k) for k in range(size))))
        return F.when(F.size(hashed) >= size, found).otherwise(F.array().cast("array<bigint>"))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), runs)
