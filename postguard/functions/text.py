"""Column expressions that clean and tokenize post text.

Every function here maps Columns to a Column, so the work stays inside the JVM
and Catalyst can fuse it with the surrounding projection. Training and scoring,
batch and streaming, all share these expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a run of non-separator characters, trimmed to its first and last
# ASCII letter. Applied to lower-cased text it splits on space, tab, line feed,
# carriage return and form feed only, and drops pieces with no letter a-z.
TOKEN_PATTERN = r"[a-z](?:[^ \t\n\r\f]*[a-z])?"

# A user mention: '@' followed by ASCII letters, digits or underscores.
MENTION_PATTERN = r"@[a-zA-Z0-9_]+"

# Token prefixes treated as noise: links, retweet markers and mentions.
NOISE_PREFIXES = ("http", "rt", "@")

# Class names that make a training line a positive example.
POSITIVE_CLASSES = ("abusive", "hateful")

# The two verdict strings the scoring job writes.
FLAGGED = "Hateful/Abusive"
NORMAL = "Normal"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Lower-case word tokens of ``text``; NULL text gives an empty list.

    Order and repeats are kept. Every token starts and ends with a letter a-z,
    so digit-only, punctuation-only and emoji-only pieces vanish.
    """
    found = F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def strip_mentions(text: Column | str) -> Column:
    """Delete every user mention, also one inside an e-mail address."""
    return F.regexp_replace(_col(text), MENTION_PATTERN, "")


def mentioned_accounts(text: Column | str) -> Column:
    """Distinct lower-cased names that ``text`` addresses with '@'.

    Hosts of e-mail addresses don't count, and neither does the quoted author in a
    leading 'RT @name'.
    """
    own = F.regexp_replace(_col(text), r"^[ \t\r\n]*[rR][tT] " + MENTION_PATTERN, "_")
    found = F.regexp_extract_all(own, F.lit(r"(?<![a-zA-Z0-9._-])@([a-zA-Z0-9_]+)"), 1)
    return F.array_distinct(F.transform(found, F.lower))


def is_scorable(text: Column | str) -> Column:
    """True when text is non-empty and wholly ASCII (U+0000 to U+007F).

    A string is ASCII exactly when its UTF-8 byte length equals its character
    length, which avoids a regular expression on the hot path. NULL text gives
    false, never NULL, so the result can be negated safely.
    """
    t = _col(text)
    return F.coalesce(
        (F.length(t) > 0) & (F.octet_length(t) == F.length(t)), F.lit(False)
    )


def body(toks: Column | str) -> Column:
    """All tokens but the last; empty for an empty list."""
    t = _col(toks)
    return F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0)))


def last_token(toks: Column | str) -> Column:
    """The last token, or NULL for an empty list."""
    return F.try_element_at(_col(toks), F.lit(-1))


def drop_noise(toks: Column | str, prefixes: Sequence[str] = NOISE_PREFIXES) -> Column:
    """Drop tokens starting with any of ``prefixes`` and join the rest with spaces."""
    t = _col(toks)
    if not prefixes:
        return F.array_join(t, " ")

    def keep(x: Column) -> Column:
        return ~reduce(lambda a, b: a | b, [x.startswith(p) for p in prefixes])

    return F.array_join(F.filter(t, keep), " ")


def label_of(kind: Column | str, positives: Iterable[str] = POSITIVE_CLASSES) -> Column:
    """1.0 when the class name is one of ``positives``, else 0.0 (NULL included)."""
    return F.when(_col(kind).isin(*list(positives)), F.lit(1.0)).otherwise(F.lit(0.0))


def clean_post(
    text: Column | str,
    drop_last: bool = True,
    prefixes: Sequence[str] = NOISE_PREFIXES,
) -> Column:
    """Clean raw post text the way the scoring job does.

    Mentions are stripped, the text is tokenized, the last token is cut when
    ``drop_last`` is set (the training lines end in their class name, posts do
    not, so ``drop_last=False`` is the better choice for unlabelled text), and
    noise tokens are removed.
    """
    t = tokens(strip_mentions(text))
    if drop_last:
        t = body(t)
    return drop_noise(t, prefixes)


def verdict(prediction: Column | str) -> Column:
    """'Hateful/Abusive' when prediction is exactly 1.0, otherwise 'Normal'."""
    p = _col(prediction)
    return F.when(p == F.lit(1.0), F.lit(FLAGGED)).otherwise(F.lit(NORMAL))


def stringify(toks: Column | str) -> Column:
    """Render a token list as ``[a,b]``; NULL stays NULL, NULL items print 'null'."""
    return F.concat(F.lit("["), F.array_join(_col(toks), ",", "null"), F.lit("]"))


def split_words(text: Column | str) -> Column:
    """Lower-case ``text`` and split it at runs of whitespace, dropping empty pieces.

    This is the column form of the text model's first stage, for reports that
    need the words without running the model.
    """
    pieces = F.split(F.lower(F.coalesce(_col(text), F.lit(""))), r"\s+")
    return F.filter(pieces, lambda w: w != "")


def lexicon_flag(clean: Column | str, lexicon: Sequence[str]) -> Column:
    """True when any space-separated word of ``clean`` is in ``lexicon``."""
    words = F.split(F.coalesce(_col(clean), F.lit("")), " ")
    return F.arrays_overlap(words, F.array(*[F.lit(w) for w in lexicon]))
