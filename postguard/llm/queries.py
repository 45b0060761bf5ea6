"""Ready queries over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postguard.llm import byte_bpe, leaks, licences, mixing, phrases, quality, repeats, shards, simhash, token_files, vectors
from postguard.session import work_dir

#: Shards that the documents are spread over.
SHARDS = 8
#: Weights of sources in the mix, in turn, and its size as a share of all words.
MIX_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents are, or carry as a line."""
    return licences.find_licences(_table(spark, folder, "documents"), licences.known_licences(spark))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint, in hexadecimal, and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and its place there, with even bytes over the shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = shards.with_virtual_slot(_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long"), shards.record_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32")))
    totals = shards.slot_totals(sizes)
    slot_map = shards.SlotMap(spark, work_dir(spark, "slot-map"))
    version = slot_map.rebalance(slot_map.create(SHARDS), totals, SHARDS)
    return shards.place(sizes, slot_map, version, totals).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return where each one's ids stand."""
    path = work_dir(spark, "token-files")
    token_files.write_corpus(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return token_files.read_corpus(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, and where."""
    return leaks.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's number of near-duplicates and its group."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    found = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """A third of all ids, never learnt from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """A quality model fitted on labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id")))
    return quality.fit(_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    scored = quality.score(_table(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write a weighted mix of all sources, and return how many words of each document it took."""
    docs = _table(spark, folder, "documents")
    texts = mixing.text_sizes(docs)
    sizes = mixing.source_sizes(texts)
    weights = [MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i in range(len(sizes))]
    targets = dict(zip(sizes, mixing.target_words(list(sizes.values()), weights, MIX_SHARE * sum(sizes.values())), strict=True))
    path = work_dir(spark, "mix")
    mixing.write_mix(docs, texts, targets, path)
    taken = spark.read.parquet(path).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    sources = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "of string, source_size long, target double")
    found = texts.join(sources, F.col("source").eqNullSafe(F.col("of")), "left").join(taken, "doc_id", "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best fixed phrases of each language."""
    return phrases.find_phrases(_table(spark, folder, "documents"))
