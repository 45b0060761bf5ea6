"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding ``labelled_lines``,
``stop_words``, ``post_stream`` and ``annotated_posts`` as Parquet tables, and
returns a DataFrame. Jobs that write tables or models put them in a new folder
under the session's shared checkpoint folder.

Jobs that score posts need a fitted model. They fit the text model with the
tuned settings on the folder's corpus, save it, and load it back, exactly as a
scoring job would load a model published by training. Within one process the
saved model is reused for further jobs on the same folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postguard.functions import text as tx
from postguard.operators import annotations as an
from postguard.operators import corpus as co
from postguard.operators import features as fe
from postguard.operators import metrics as me
from postguard.operators import posts as po
from postguard.operators import splits as sp
from postguard.plans import calibration as cal
from postguard.plans import scoring as sc
from postguard.plans import text_model as tm
from postguard.plans import training as tr
from postguard.plans.idf_store import IdfStore
from postguard.session import work_dir
from postguard.sources import models as ms
from postguard.sources import tables as tb
from postguard.streaming.batch_store import BatchStore

# ---------------------------------------------------------------- inputs


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read_labelled_lines(spark, tb.table_path(folder, "labelled_lines"))


def _stop_words(spark: SparkSession, folder: str) -> list[str]:
    return tb.stop_word_list(tb.read_stop_words(spark, tb.table_path(folder, "stop_words")))


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read_posts(spark, tb.table_path(folder, "post_stream"))


def _annotations(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read_annotations(spark, tb.table_path(folder, "annotated_posts"))


def _training(spark: SparkSession, folder: str) -> DataFrame:
    return co.training_rows(_lines(spark, folder))


_MODELS: dict[tuple[str, str, str], str] = {}


def fitted_model_path(spark: SparkSession, folder: str, part: str = "all") -> str:
    """Fit the tuned text model on the folder's corpus, save it, and return its path.

    ``part`` 'all' fits on every training row; 'train' fits on the train part
    of the hash split only, leaving the hold-out unseen.
    """
    key = (spark.sparkContext.applicationId, folder, part)
    if key not in _MODELS:
        rows = _training(spark, folder)
        if part == "train":
            rows = sp.hash_holdout_split(rows).filter(F.col("part") == "train")
        model = tm.fit_text_model(rows, _stop_words(spark, folder))
        _MODELS[key] = ms.save_model(model, work_dir(spark, f"model-{part}"))
    return _MODELS[key]


def _model(spark: SparkSession, folder: str, part: str = "all"):
    return ms.load_model(fitted_model_path(spark, folder, part))


# ---------------------------------------------------------------- corpus


def scan_labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw corpus, one row per physical line, exactly as stored."""
    return _lines(spark, folder)


def scan_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-word list, one row per line, exactly as stored."""
    return tb.read_stop_words(spark, tb.table_path(folder, "stop_words"))


def text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised word tokens of every corpus line."""
    return co.text_tokens(_lines(spark, folder))


def stringify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus line's tokens rendered as one bracketed string."""
    return co.stringify_tokens(_lines(spark, folder))


def drop_noise_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus line's tokens without links, retweet markers and mentions."""
    return co.drop_noise_tokens(_lines(spark, folder))


def drop_tokenless(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus lines that yield at least one token."""
    return co.drop_tokenless(_lines(spark, folder))


def split_text_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus line's tokens cut into body and class name."""
    return co.split_text_label(_lines(spark, folder))


def binarize_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus line's class name and its 0/1 label."""
    return co.binarize_label(_lines(spark, folder))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The training table, written and read back: text, class and label of each corpus line with tokens."""
    path = work_dir(spark, "training-rows")
    co.training_rows(_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def quarantine_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Suspect corpus lines, which training uses all the same, written to a side table and read back."""
    path = work_dir(spark, "quarantined-lines")
    co.quarantine_corpus_lines(_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw corpus lines that occur more than once, byte for byte."""
    return co.duplicate_corpus_lines(_lines(spark, folder))


def conflicting_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts that occur with both labels."""
    return co.conflicting_training_texts(_training(spark, folder))


def corpus_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows, distinct texts and label per class name."""
    return co.corpus_class_counts(_training(spark, folder))


def stop_word_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-word list as the remover applies it."""
    return co.stop_word_entries(scan_stop_words(spark, folder))


# ---------------------------------------------------------------- features


def word_split(spark: SparkSession, folder: str) -> DataFrame:
    """The model's first-stage words of each training row."""
    return fe.word_split(_training(spark, folder))


def _filtered(spark: SparkSession, folder: str) -> DataFrame:
    rows = _training(spark, folder)
    return tm.filtered_words(rows, _stop_words(spark, folder))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's words without stop words."""
    return _filtered(spark, folder).select("line_id", "filtered")


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per training row and hash bucket."""
    return fe.hashed_term_counts(_filtered(spark, folder))


def _idf(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    filtered = _filtered(spark, folder)
    counts = fe.hashed_term_counts(filtered)
    return counts, fe.idf_weights(counts, filtered.count())


def idf_weights_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Word weights as of each day, from stored counts of the corpus and of the posts annotated since."""
    store = IdfStore(spark, work_dir(spark, "document-counts"), _stop_words(spark, folder))
    store.start(_training(spark, folder))
    store.add_annotated(_annotations(spark, folder))
    return store.weights()


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and inverse document frequency per hash bucket."""
    return _idf(spark, folder)[1]


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight per training row and hash bucket."""
    counts, weights = _idf(spark, folder)
    return fe.tfidf_features(counts, weights).select("line_id", "bucket", "weight")


def hash_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hash buckets shared by two or more distinct filtered words."""
    return fe.hash_collision_report(_filtered(spark, folder))


def top_terms_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most widespread filtered words per corpus class."""
    return co.top_terms_by_class(_filtered(spark, folder))


def post_tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF features of the feed's cleaned posts, with IDF fitted on the corpus."""
    _, weights = _idf(spark, folder)
    rows = po.scoring_rows(_posts(spark, folder), keep=("post_id",))
    one_per_post = rows.dropDuplicates(["post_id"]).select("post_id", F.col("clean").alias("text"))
    filtered = tm.filtered_words(one_per_post, _stop_words(spark, folder))
    counts = fe.hashed_term_counts(filtered, key="post_id")
    return fe.tfidf_features(counts, weights, key="post_id")


# ---------------------------------------------------------------- splits and tuning


def hash_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 90/10 train and hold-out parts with three train folds."""
    return sp.hash_holdout_split(_training(spark, folder)).select("line_id", "bucket", "part", "fold")


def random_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random 90/10 train and test parts."""
    return sp.random_holdout_split(_training(spark, folder)).select("line_id", "part")


def _tune(spark: SparkSession, folder: str) -> tm.TuningResult:
    split = sp.hash_holdout_split(_training(spark, folder))
    train = split.filter(F.col("part") == "train")
    return tm.cross_validate(train, _stop_words(spark, folder), "fold")


def cross_validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold RMSE of all 36 grid points, kept with the saved model."""
    tuned = _tune(spark, folder)
    path = ms.save_model(tuned.model, work_dir(spark, "tuned-model"))
    tuned.scores(spark).coalesce(1).write.parquet(f"{path}/cv_scores")
    return spark.read.parquet(f"{path}/cv_scores")


def select_best_point(spark: SparkSession, folder: str) -> DataFrame:
    """The grid point with the lowest mean RMSE, refitted on all train rows."""
    tuned = _tune(spark, folder)
    best = tuned.best
    scores = tuned.scores(spark).filter(F.col("grid_index") == best.grid_index)
    return scores.select("*", F.lit(tuned.train_rows).cast("bigint").alias("train_rows"))


def tune_for_metric(spark: SparkSession, folder: str) -> DataFrame:
    """What tuning for RMSE, accuracy or F1 picks, and the precision and recall it gives."""
    return tr.compare_tuning_metrics(_training(spark, folder), _stop_words(spark, folder))


def train_abuse_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tune, save and evaluate the classifier from the raw corpus."""
    model_path = work_dir(spark, "abuse-classifier")
    return tr.train_abuse_classifier(
        _lines(spark, folder), _stop_words(spark, folder), model_path, work_dir(spark, "training")
    ).drop("train_rows")


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the tuned classifier, then load and measure it on the hold-out."""
    model_path = work_dir(spark, "abuse-classifier")
    tr.train_abuse_classifier(
        _lines(spark, folder), _stop_words(spark, folder), model_path, work_dir(spark, "training")
    ).collect()
    return tr.evaluate_saved_model(_lines(spark, folder), model_path)


def fit_text_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the five-stage model on the train part and score every training row with it."""
    split = sp.hash_holdout_split(_training(spark, folder))
    model = tm.fit_text_model(split.filter(F.col("part") == "train"), _stop_words(spark, folder))
    return sc.predict(model, split).select("line_id", "part", "label", "probability", "prediction")


def fit_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the regression alone on TF-IDF vectors of the train part; score every row."""
    split = sp.hash_holdout_split(_filtered(spark, folder))
    tf = tm.term_hasher().transform(split)
    idf = tm.idf_stage().fit(tf.filter(F.col("part") == "train"))
    features = idf.transform(tf)
    lr = tm.logistic_regression().fit(features.filter(F.col("part") == "train"))
    scored = lr.transform(features)
    return scored.select("line_id", "part", "label", sc.probability_of_positive().alias("probability"), "prediction")


def _train_part(spark: SparkSession, folder: str) -> DataFrame:
    return sp.hash_holdout_split(_training(spark, folder)).filter(F.col("part") == "train")


def calibrated_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Plain and calibrated probability of each hold-out row, from a model saved with its calibration."""
    model = cal.fit_calibrated_model(_train_part(spark, folder), _stop_words(spark, folder))
    path = ms.save_model(model, work_dir(spark, "calibrated-model"))
    test = sp.hash_holdout_split(_training(spark, folder)).filter(F.col("part") == "test")
    return ms.load_model(path).transform(test).select("line_id", "label", sc.probability_of_positive().alias("probability"), "calibrated")


def false_flag_words(spark: SparkSession, folder: str) -> DataFrame:
    """Which words go with harmless texts being flagged, to find unfair bias before publishing a model."""
    return cal.false_flag_words(_train_part(spark, folder), _stop_words(spark, folder))


def publish_better_model(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain with the crowd's annotations, and publish the result only if it isn't worse on hold-out rows."""
    corpus = sp.hash_holdout_split(_training(spark, folder)).select("text", "label", "part", F.lit("corpus").alias("source"))
    crowd = tr.annotation_training_rows(_annotations(spark, folder)).select("text", "label", "part", F.lit("annotations").alias("source"))
    stop_words, root = _stop_words(spark, folder), work_dir(spark, "published")
    ms.publish_model(spark, tm.fit_text_model(corpus.where("part = 'train'"), stop_words), root, version=1)
    candidate = tm.fit_text_model(corpus.union(crowd).where("part = 'train'"), stop_words)
    return tr.publish_if_not_worse(spark, candidate, root, corpus.union(crowd).where("part = 'test'"), ("corpus", "annotations"))


# ---------------------------------------------------------------- scoring


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save a fitted model over an older one, load it, and compare predictions."""
    stop_words = _stop_words(spark, folder)
    rows = _training(spark, folder)
    path = work_dir(spark, "round-trip")
    older = tm.fit_text_model(rows, stop_words, num_features=100)
    ms.save_model(older, path)
    model = tm.fit_text_model(rows, stop_words)
    ms.save_model(model, path)
    loaded = ms.load_model(path)
    posts = po.scoring_rows(_posts(spark, folder))
    first = sc.predict(loaded, posts, text_col="clean").select(
        "post_id", "arrived_at", "clean",
        F.col("probability").alias("loaded_p"), F.col("prediction").alias("loaded_y"),
    )
    both = sc.predict(model, first, text_col="clean")
    same = (F.col("probability") == F.col("loaded_p")) & (F.col("prediction") == F.col("loaded_y"))
    return both.select("post_id", "arrived_at", F.col("loaded_p").alias("probability"), same.alias("same"))


def predict_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and prediction for each hold-out row, from a model saved without it."""
    model = _model(spark, folder, "train")
    test = sp.hash_holdout_split(_training(spark, folder)).filter(F.col("part") == "test")
    return sc.predict(model, test).select("line_id", "label", "probability", "prediction")


def score_corpus_in_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the saved model on its train part and on the hold-out."""
    model = _model(spark, folder, "train")
    split = sp.hash_holdout_split(_training(spark, folder))
    scored = sc.predict(model, split)
    hit = F.col("prediction") == F.col("label")
    per_part = scored.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(hit, 1)).alias("correct")
    )
    parts = spark.createDataFrame([("train",), ("test",)], "part string")  # both, also without rows
    return parts.join(per_part, "part", "left").fillna(0, ["rows", "correct"]).select(
        "part", "rows", "correct",
        me.accuracy_pct(F.col("correct"), F.col("rows")).cast("double").alias("accuracy_pct"),
    )


def classify_post_table(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict per scorable post of the feed, from the saved model."""
    return sc.classify_posts(_model(spark, folder), _posts(spark, folder))


def flag_abusive_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Which posts are hateful or abusive: fit the tuned model and score the feed."""
    model = tm.fit_text_model(_training(spark, folder), _stop_words(spark, folder))
    verdicts = sc.classify_posts(model, _posts(spark, folder), keep=("post_id",))
    return verdicts.select("post_id", "original", "result")


def drop_last_verdict_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose verdict changes when the last word is no longer cut."""
    model = _model(spark, folder)
    posts = _posts(spark, folder).filter(tx.is_scorable("text")).dropDuplicates(["post_id"])
    both = posts.select(
        "post_id",
        tx.clean_post("text", drop_last=True).alias("clean_cut"),
        tx.clean_post("text", drop_last=False).alias("clean_full"),
    ).filter(F.col("clean_cut") != F.col("clean_full"))
    cut = sc.clean_text_verdicts(model, both, "clean_cut").select(
        "post_id", "clean_cut", "clean_full", F.col("result").alias("result_cut")
    )
    full = sc.clean_text_verdicts(model, cut, "clean_full")
    return full.filter(F.col("result_cut") != F.col("result")).select(
        "post_id", "clean_cut", "clean_full", "result_cut", F.col("result").alias("result_full")
    )


def _utc_hour(ts: str) -> Column:
    """The start of the hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hourly_verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, scored and flagged posts per hour of arrival, in one pass over the feed."""
    posts = _posts(spark, folder).withColumn("hour_start", _utc_hour("arrived_at"))
    rates = sc.flag_rates_by(_model(spark, folder), posts, "hour_start")
    return rates.select("hour_start", "rows", "scored", "flagged")


def flag_rate_by_written_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rate per hour of writing time, to see when the feed drifts from the training corpus.

    Every delivery counts, as in the arrival-hour summary; late deliveries land
    in the hour their post was written.
    """
    posts = _posts(spark, folder).withColumn("hour_start", _utc_hour("created_at"))
    return sc.flag_rates_by(_model(spark, folder), posts, "hour_start")


def top_flagging_accounts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The accounts with the most distinct posts the saved model flags."""
    from pyspark.sql import Window

    model = _model(spark, folder)
    posts = _posts(spark, folder)
    scored = sc.classify_posts(model, posts, keep=("post_id", "user_id"))
    flagged = (
        scored.filter(F.col("result") == tx.FLAGGED)
        .select("user_id", "post_id").distinct()
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("flagged"))
    )
    order = [F.col("flagged").desc(), F.col("user_id").asc()]
    most = flagged.where("user_id is not null").orderBy(*order).limit(k)
    # Only the posts of these k accounts are counted.
    per_user = posts.join(F.broadcast(most), "user_id").groupBy("user_id", "flagged").agg(
        F.countDistinct("post_id").alias("posts"),
        F.max(F.struct("arrived_at", "author.screen_name")).alias("latest"),
    )
    return (
        per_user.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        .select(F.col("rank").cast("int").alias("rank"), "user_id",
                F.col("latest.screen_name").alias("screen_name"), "posts", "flagged")
    )


def flag_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, scored and flagged posts and the flag rate per posting client."""
    return sc.flag_rates_by(_model(spark, folder), _posts(spark, folder), "source")


def explain_flagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Which words made the saved model flag a post, for reviews and appeals."""
    return sc.flag_explanations(_model(spark, folder), _posts(spark, folder))


def posts_to_annotate_next(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The posts the saved model is least sure about and nobody has annotated."""
    return sc.least_certain_texts(_model(spark, folder), _posts(spark, folder), _annotations(spark, folder), k)


def metric_error_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out figures of the saved model with 95% bounds, to tell a real change from chance."""
    return me.error_bounds(predict_probabilities(spark, folder))


def flag_threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall on the hold-out at each threshold, to choose how strictly to flag."""
    return me.threshold_report(predict_probabilities(spark, folder))


def _compacted(spark: SparkSession, name: str, batches: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A new keyed table: its batches are stored by ``batch_id``, then merged into one row per key."""
    table = BatchStore(spark, work_dir(spark, name), batches.drop("batch_id").schema, merge=merge)
    table.write(batches.hint("rebalance", "batch_id"), 0, split_by="batch_id")
    table.compact()
    return table.read()


def upsert_post_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed verdict table, one current row per post, merged from hourly scoring batches."""
    model = _model(spark, folder)
    verdicts = sc.classify_posts(model, _posts(spark, folder)).withColumn(
        "batch_id", F.floor(F.unix_seconds("arrived_at") / 3600).cast("bigint")
    )
    return sc.verdict_table_view(_compacted(spark, "verdict-table", sc.batch_verdicts(verdicts), sc.merged_verdicts))


# ---------------------------------------------------------------- posts


def scorable_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with non-empty, wholly ASCII text."""
    return po.scorable_posts(_posts(spark, folder)).select("post_id", "arrived_at", "text")


def skipped_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts given no verdict and why, written to a side table and read back."""
    path = work_dir(spark, "skipped-posts")
    po.skipped_posts(_posts(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def strip_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with user mentions deleted."""
    return _posts(spark, folder).select(
        "post_id", "arrived_at", tx.strip_mentions("text").alias("stripped")
    )


def scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring table: original text, cleaned text with the last word cut, label -1."""
    return po.scoring_rows(_posts(spark, folder), drop_last=True)


def scoring_rows_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring table without cutting the last word."""
    return po.scoring_rows(_posts(spark, folder), drop_last=False)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that arrived more than five minutes after the post was written."""
    return po.late_arrivals(_posts(spark, folder))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of every post."""
    return po.first_deliveries(_posts(spark, folder))


# ---------------------------------------------------------------- annotations


def latest_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """One current label per post, from a label table that takes in one day of annotations at a time."""
    daily = _annotations(spark, folder).withColumn("batch_id", F.floor(F.unix_seconds("annotated_at") / 86400))
    return an.label_view(_compacted(spark, "label-table", an.resolve_annotations(daily, "batch_id"), an.merged_labels))


def annotation_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Annotations, posts and mean votes per normalised class."""
    return an.annotation_class_summary(_annotations(spark, folder))


def relabelled_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose annotated class changed over time."""
    return an.relabelled_posts(_annotations(spark, folder))


def train_from_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and measure the classifier on resolved crowd annotations."""
    return tr.train_from_annotations(
        _annotations(spark, folder), _stop_words(spark, folder), work_dir(spark, "annotation-model")
    )


def _scored_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Latest resolved crowd class and votes of each post, with the saved model's verdict."""
    model = _model(spark, folder)
    labels = an.latest_annotations(_annotations(spark, folder)).filter(F.col("class").isNotNull())
    posts = _posts(spark, folder).filter(tx.is_scorable("text")).dropDuplicates(["post_id"])
    joined = posts.join(labels.select("post_id", "class", "votes"), "post_id")
    scored = sc.classify_posts(model, joined, keep=("post_id", "class", "votes"))
    positive = F.col("class").isin(*tx.POSITIVE_CLASSES)
    flagged = F.col("prediction") == 1.0
    return scored.select("post_id", "class", "votes", flagged.alias("flagged"),
                         (flagged == positive).alias("agree"))


def evaluate_on_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the saved model's verdicts with the latest crowd class, per class."""
    per_class = _scored_annotations(spark, folder).groupBy("class").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("flagged"), 1)).alias("flagged"),
        F.count(F.when(F.col("agree"), 1)).alias("agree"),
    )
    classes = spark.createDataFrame([(c,) for c in co.KNOWN_CLASSES], "class string")
    return classes.join(per_class, "class", "left").select(
        "class",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("posts", "flagged", "agree")],
    )


def annotation_agreement_by_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Model and crowd agreement by the latest annotation's vote count (NULL votes kept).

    Shows how much weaker-supported labels disagree with the model, to choose a
    vote threshold for training rows.
    """
    per_votes = _scored_annotations(spark, folder).groupBy("votes").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("flagged"), 1)).alias("flagged"),
        F.count(F.when(F.col("agree"), 1)).alias("agree"),
    )
    return per_votes.select("votes", "posts", "flagged", "agree",
                            (F.col("agree") / F.col("posts")).alias("agreement"))
