"""Clean a document corpus and pack it for training, one stored table per stage.

Each stage takes (spark, documents, data folder) and returns the documents that
stay, with their columns; the last returns the packed pieces.  ``run`` writes
every stage's result to the shared folder, so a lost executor repeats no
earlier stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack
from touchline.llm.personal_data import learn_personal_data, without_personal_data
from touchline.llm.repetition import without_repetition
from touchline.llm.toxicity import fit_toxicity, without_toxic
from touchline.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without_toxic(docs, model)


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return without_repetition(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each near-duplicate group, and one of rows that repeat id and text.

    Rows are told apart by id and text, so a text stays when only another row of its id is a copy.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1))
    named = docs.select(row.alias("row"), F.xxhash64("text").alias("name"), "doc_id", "text", F.struct(*docs.columns).alias("whole"))
    groups = near_duplicates(named, "row").where("id is not null").select(F.col("id").alias("row"), "component").distinct()
    ids = named.select("row", "doc_id").distinct()
    kept = groups.join(ids, "row").groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    copies = groups.select("row").join(kept, "row", "left_anti")
    return named.join(copies, "row", "left_anti").dropDuplicates(["doc_id", "name"]).select("whole.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = without_personal_data(docs, learn_personal_data(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training windows."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
