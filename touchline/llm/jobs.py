"""Jobs over a data folder: each applies one corpus operator to a whole table.

Every function takes the session and a folder holding ``<table>.parquet`` and
returns the operator's result with one row per document (or vector or piece).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.language_model import fit_language_model, language_scores
from touchline.llm.licenses import license_notices
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack
from touchline.llm.permutation_index import nearest_neighbours
from touchline.llm.personal_data import KINDS, learn_personal_data, personal_data
from touchline.llm.ranked_search import ranked_documents
from touchline.llm.repetition import repetition
from touchline.llm.sharding import balanced_shards
from touchline.llm.shared_lines import build_line_index, without_repeated_lines
from touchline.llm.toxicity import fit_toxicity, toxicity_scores
from touchline.llm.unigram_pieces import encode_pieces


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file of the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, decided by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram piece ids of each document."""
    return encode_pieces(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = _held_out(7, 2)
    model = fit_language_model(docs.where(~held_out))
    return language_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = _held_out(3, 1)
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Basic counts and the repetition verdict of each document."""
    found = repetition(_table(spark, folder, "documents"))
    kept = ~F.col("base_failed") & ~F.col("repetitive")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        kept.alias("kept"), "sequence_coverage", "line_coverage")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document; the smallest id of a group is kept."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of the documents with near-equal bytes."""
    return balanced_shards(_table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training windows of 4096 tokens."""
    return pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that the documents state."""
    return license_notices(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts and a digest of the pattern matches, and all spans as text."""
    docs = _table(spark, folder, "documents")
    found = personal_data(docs, learn_personal_data(docs))
    place = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(place, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("found")), 256).alias("base_sha256"),
                        joined(F.concat("found", "added")).alias("spans"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that a document with a smaller id holds, as counts and a digest."""
    docs = _table(spark, folder, "documents")
    return without_repeated_lines(docs, build_line_index(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
