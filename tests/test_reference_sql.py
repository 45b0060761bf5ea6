"""Every job whose result SQL can state is compared, as a multiset of rows,
with its reference SQL run by DuckDB over the same Parquet tables.

The smallest scale and the table copy with nulls, repeated rows and repeated
keys are both checked.
"""

from __future__ import annotations

import pytest

from compare import mismatch
from postguard.plans import jobs
from postguard.plans import reference_sql as sql

PAIRS = {
    "scan_labelled_lines": (jobs.scan_labelled_lines, sql.SCAN_LABELLED_LINES),
    "scan_stop_words": (jobs.scan_stop_words, sql.SCAN_STOP_WORDS),
    "text_tokens": (jobs.text_tokens, sql.TEXT_TOKENS),
    "stringify_tokens": (jobs.stringify_tokens, sql.STRINGIFY_TOKENS),
    "drop_noise_tokens": (jobs.drop_noise_tokens, sql.DROP_NOISE_TOKENS),
    "drop_tokenless": (jobs.drop_tokenless, sql.DROP_TOKENLESS),
    "split_text_label": (jobs.split_text_label, sql.SPLIT_TEXT_LABEL),
    "binarize_label": (jobs.binarize_label, sql.BINARIZE_LABEL),
    "training_rows": (jobs.training_rows, sql.TRAINING_ROWS),
    "quarantine_corpus_lines": (jobs.quarantine_corpus_lines, sql.QUARANTINE_CORPUS_LINES),
    "duplicate_corpus_lines": (jobs.duplicate_corpus_lines, sql.DUPLICATE_CORPUS_LINES),
    "conflicting_training_texts": (jobs.conflicting_training_texts, sql.CONFLICTING_TRAINING_TEXTS),
    "corpus_class_counts": (jobs.corpus_class_counts, sql.CORPUS_CLASS_COUNTS),
    "stop_word_entries": (jobs.stop_word_entries, sql.STOP_WORD_ENTRIES),
    "word_split": (jobs.word_split, sql.WORD_SPLIT),
    "remove_stop_words": (jobs.remove_stop_words, sql.REMOVE_STOP_WORDS),
    "top_terms_by_class": (jobs.top_terms_by_class, sql.TOP_TERMS_BY_CLASS),
    "hash_holdout_split": (jobs.hash_holdout_split, sql.HASH_HOLDOUT_SPLIT),
    "scorable_posts": (jobs.scorable_posts, sql.SCORABLE_POSTS),
    "skipped_posts": (jobs.skipped_posts, sql.SKIPPED_POSTS),
    "strip_mentions": (jobs.strip_mentions, sql.STRIP_MENTIONS),
    "scoring_rows": (jobs.scoring_rows, sql.SCORING_ROWS),
    "scoring_rows_keep_last": (jobs.scoring_rows_keep_last, sql.SCORING_ROWS_KEEP_LAST),
    "late_arrivals": (jobs.late_arrivals, sql.LATE_ARRIVALS),
    "dedupe_redeliveries": (jobs.dedupe_redeliveries, sql.DEDUPE_REDELIVERIES),
    "latest_annotations": (jobs.latest_annotations, sql.LATEST_ANNOTATIONS),
    "annotation_class_summary": (jobs.annotation_class_summary, sql.ANNOTATION_CLASS_SUMMARY),
    "relabelled_posts": (jobs.relabelled_posts, sql.RELABELLED_POSTS),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, query = PAIRS[name]
    path = f"{data_root}/{folder}"
    assert mismatch(job(spark, path), path, query) is None
