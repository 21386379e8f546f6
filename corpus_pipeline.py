"""The corpus pipeline: from raw documents to the token ids of clean, distinct ones.

Each stage takes the session, the documents that its predecessor kept, and the folder of the
input tables.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, decontam, dedup, pii, quality
from ledgerloom.llm.common import match_ids, persist, read
from ledgerloom.llm.queries import default_vocabulary
from ledgerloom.plans.jobs import write_table
from ledgerloom.session import work_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents of low quality; the model learns from the labelled ones."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, labels)
    return docs.filter(quality.score(F.col("text"), model) >= quality.ACCEPT)


def with_text_key(docs: DataFrame) -> DataFrame:
    """Each document as one value, ``row``, with its ``doc_id`` and ``text_key``.

    The key is a hash of the text, as ids may be missing, or be repeated with other texts.
    """
    return docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "doc_id", F.struct("*").alias("row"))


def by_text(docs: DataFrame) -> DataFrame:
    """The texts with their keys as ids."""
    return with_text_key(docs).select(F.col("text_key").alias("doc_id"), "row.text")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near-duplicates: the one with the least id, or one without an id if none has any."""
    keyed = with_text_key(docs)
    texts = keyed.groupBy("text_key").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n"))
    classes = dedup.classify(by_text(docs)).distinct().withColumnRenamed("doc_id", "text_key")
    placed = persist(texts.join(classes, "text_key"))
    first = F.min(F.struct(F.col("least_id").isNull().alias("no_id"), "least_id", "text_key")).alias("first")
    kept = placed.groupBy("class_id").agg(first).select(F.col("first.text_key").alias("text_key"))

    # Most texts are the only row of their class and stay where they are.
    single = placed.filter("n = 1").join(kept, "text_key", "left_semi")
    repeated = write_table(spark, "repeated", placed.filter("n > 1").join(kept, "text_key", "left_semi").select("text_key", "least_id"))
    alone = match_ids(keyed, placed.join(single, "text_key", "left_anti"), "left_anti", "text_key")
    one_each = keyed.join(repeated, "text_key").filter(F.col("doc_id").eqNullSafe(F.col("least_id"))).dropDuplicates(["text_key"])
    return alone.select("row.*").unionByName(one_each.select("row.*"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage like a benchmark item."""
    leaks = decontam.find_leaks(by_text(docs), read(spark, sf_dir, "benchmark")).withColumnRenamed("doc_id", "text_key")
    return match_ids(with_text_key(docs), leaks, "left_anti", "text_key").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask_pii(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return docs.select("doc_id", bpe.encode(F.col("text"), bpe.load_ranks(default_vocabulary())).alias("ids"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", drop_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder and read again."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
