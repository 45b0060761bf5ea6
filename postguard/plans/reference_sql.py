"""Reference SQL (DuckDB dialect) stating the exact result of jobs in ``jobs.py``.

Each constant is a query over the input tables registered as views under
their own names (``labelled_lines``, ``stop_words``, ``post_stream``,
``annotated_posts``). The tests run a job and its constant side by side and
compare the rows. Jobs whose result depends on a fitted model or on hash
buckets have no constant here; their tests check them against brute force.
"""

from __future__ import annotations

# The word-token pattern, the same as functions.text.TOKEN_PATTERN.
_TOKEN = r"'[a-z](?:[^ \t\n\r\f]*[a-z])?'"

_NOT_NOISE = "lambda x: NOT (starts_with(x, 'http') OR starts_with(x, 'rt') OR starts_with(x, '@'))"

_TOKENS = f"""
SELECT line_id, value, regexp_extract_all(lower(value), {_TOKEN}) AS t FROM labelled_lines
"""

_TRAINING = f"""
SELECT line_id,
       array_to_string(list_filter(t[:-2], {_NOT_NOISE}), ' ') AS text,
       t[-1] AS type,
       CASE WHEN t[-1] IN ('abusive', 'hateful') THEN 1.0 ELSE 0.0 END AS label
FROM ({_TOKENS}) WHERE len(t) > 0
"""

_SCORABLE = "(text IS NOT NULL AND length(text) > 0 AND octet_length(encode(text)) = length(text))"


def _clean(drop_last: bool) -> str:
    toks = f"regexp_extract_all(lower(regexp_replace(text, '@[a-zA-Z0-9_]+', '', 'g')), {_TOKEN})"
    if drop_last:
        toks += "[:-2]"
    return f"array_to_string(list_filter({toks}, {_NOT_NOISE}), ' ')"


_WORDS = r"list_filter(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')"

_FILTERED = f"""
WITH sw AS (SELECT list(lower(word)) AS sw FROM stop_words)
SELECT line_id, type, list_filter({_WORDS}, lambda w: NOT list_contains(sw, w)) AS filtered
FROM ({_TRAINING}), sw
"""

SCAN_LABELLED_LINES = "SELECT line_id, value FROM labelled_lines"

SCAN_STOP_WORDS = "SELECT word FROM stop_words"

TEXT_TOKENS = f"SELECT line_id, t AS tokens FROM ({_TOKENS})"

STRINGIFY_TOKENS = f"SELECT line_id, '[' || array_to_string(t, ',') || ']' AS rendered FROM ({_TOKENS})"

DROP_NOISE_TOKENS = f"""
SELECT line_id, array_to_string(list_filter(t, {_NOT_NOISE}), ' ') AS kept FROM ({_TOKENS})
"""

DROP_TOKENLESS = f"SELECT line_id, value FROM ({_TOKENS}) WHERE len(t) > 0"

SPLIT_TEXT_LABEL = f"SELECT line_id, t[:-2] AS body, t[-1] AS type FROM ({_TOKENS}) WHERE len(t) > 0"

BINARIZE_LABEL = f"SELECT line_id, type, label FROM ({_TRAINING})"

TRAINING_ROWS = _TRAINING

QUARANTINE_CORPUS_LINES = f"""
SELECT line_id, value,
       CASE WHEN len(t) = 0 THEN 'no_tokens' ELSE 'unknown_class' END AS reason
FROM ({_TOKENS})
WHERE len(t) = 0 OR t[-1] NOT IN ('normal', 'spam', 'abusive', 'hateful')
"""

DUPLICATE_CORPUS_LINES = """
SELECT value, count(*) AS lines, min(line_id) AS first_line_id
FROM labelled_lines GROUP BY value HAVING count(*) >= 2
"""

CONFLICTING_TRAINING_TEXTS = f"""
SELECT text, count(*) AS lines, count(*) FILTER (WHERE label = 1.0) AS positives,
       list_sort(list_distinct(list(type))) AS types
FROM ({_TRAINING}) GROUP BY text HAVING min(label) <> max(label)
"""

CORPUS_CLASS_COUNTS = f"""
SELECT type, count(*) AS lines, count(DISTINCT text) AS texts, max(label) AS label
FROM ({_TRAINING}) GROUP BY type
"""

STOP_WORD_ENTRIES = r"""
SELECT lower(word) AS entry, count(*) AS lines,
       length(lower(word)) > 0 AND NOT regexp_matches(lower(word), '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$')
       AS effective
FROM stop_words GROUP BY lower(word)
"""

WORD_SPLIT = f"SELECT line_id, {_WORDS} AS words FROM ({_TRAINING})"

REMOVE_STOP_WORDS = f"SELECT line_id, filtered FROM ({_FILTERED})"

TOP_TERMS_BY_CLASS = f"""
WITH pairs AS (
  SELECT DISTINCT line_id, type, unnest(filtered) AS word
  FROM ({_FILTERED}) WHERE type IN ('normal', 'spam', 'abusive', 'hateful')
), counts AS (
  SELECT type, word, count(*) AS rows FROM pairs GROUP BY type, word
), ranked AS (
  SELECT type, word, rows,
         row_number() OVER (PARTITION BY type ORDER BY rows DESC, word COLLATE "C" ASC) AS rank
  FROM counts
)
SELECT type, CAST(rank AS INTEGER) AS rank, word, rows FROM ranked WHERE rank <= 20
"""

_BUCKET = "CAST(('0x' || substr(md5('12345:' || CAST({k} AS VARCHAR)), 1, 8))::UBIGINT % 10 AS INTEGER)"

HASH_HOLDOUT_SPLIT = f"""
SELECT line_id, b AS bucket, CASE WHEN b = 9 THEN 'test' ELSE 'train' END AS part,
       CASE WHEN b = 9 THEN NULL ELSE CAST(b % 3 AS INTEGER) END AS fold
FROM (SELECT line_id, {_BUCKET.format(k='line_id')} AS b FROM ({_TRAINING}))
"""

SCORABLE_POSTS = f"SELECT post_id, arrived_at, text FROM post_stream WHERE {_SCORABLE}"

SKIPPED_POSTS = f"""
SELECT post_id, arrived_at, lang,
       CASE WHEN text IS NULL OR length(text) = 0 THEN 'no_text' ELSE 'non_ascii' END AS reason
FROM post_stream WHERE NOT {_SCORABLE}
"""

STRIP_MENTIONS = """
SELECT post_id, arrived_at, regexp_replace(text, '@[a-zA-Z0-9_]+', '', 'g') AS stripped FROM post_stream
"""

SCORING_ROWS = f"""
SELECT post_id, arrived_at, text AS original, {_clean(True)} AS clean, -1.0 AS label
FROM post_stream WHERE {_SCORABLE}
"""

SCORING_ROWS_KEEP_LAST = f"""
SELECT post_id, arrived_at, text AS original, {_clean(False)} AS clean, -1.0 AS label
FROM post_stream WHERE {_SCORABLE}
"""

LATE_ARRIVALS = """
SELECT post_id, created_at, arrived_at, (epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 AS lag_seconds
FROM post_stream WHERE epoch_us(arrived_at) - epoch_us(created_at) > 300000000
"""

DEDUPE_REDELIVERIES = """
WITH f AS (
  SELECT post_id,
         arg_min({'created_at': created_at, 'arrived_at': arrived_at, 'user_id': user_id,
                  'text': text}, arrived_at) AS f
  FROM post_stream GROUP BY post_id
)
SELECT post_id, f.created_at AS created_at, f.arrived_at AS arrived_at, f.user_id AS user_id,
       f.text AS text
FROM f
"""

_ANNOTATIONS = """
WITH l AS (
  SELECT post_id,
         arg_max({'text': text, 'class': class, 'votes': votes}, annotated_at) AS l,
         max(annotated_at) AS annotated_at, count(DISTINCT annotated_at) AS annotations
  FROM annotated_posts GROUP BY post_id
)
SELECT post_id, l.text AS text, lower(trim(l.class)) AS class, l.votes AS votes,
       annotated_at, annotations
FROM l
"""

LATEST_ANNOTATIONS = _ANNOTATIONS

ANNOTATION_CLASS_SUMMARY = """
WITH d AS (
  SELECT DISTINCT post_id, annotated_at, lower(trim(class)) AS class, votes FROM annotated_posts
)
SELECT class, count(*) AS annotations, count(DISTINCT post_id) AS posts, avg(votes) AS avg_votes
FROM d GROUP BY class
"""

RELABELLED_POSTS = """
WITH a AS (
  SELECT post_id, annotated_at, lower(trim(class)) AS class FROM annotated_posts WHERE class IS NOT NULL
)
SELECT post_id, list_sort(list_distinct(list(class))) AS classes,
       arg_min(class, annotated_at) AS first_class, arg_max(class, annotated_at) AS last_class
FROM a GROUP BY post_id HAVING count(DISTINCT class) >= 2
"""
