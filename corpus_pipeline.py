"""Prepare a training corpus: keep texts in a known language, drop near-duplicates, mix sources, segment.

``STAGES`` names the steps in order.  Each is a function of ``(spark, docs, folder)`` on the
documents that the step before it kept; all but the last return the columns of ``documents``.
``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.llm.language_id import keep_known_languages, learn_languages
from socialstream.llm.minhash_dedup import near_duplicates
from socialstream.llm.mixing import mix_documents
from socialstream.llm.queries import default_vocabulary
from socialstream.llm.subword_sampling import sample_segmentations
from socialstream.session import require_checkpoint_root


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and longer texts in none of the corpus's labelled languages."""
    return keep_known_languages(docs, learn_languages(docs.select(F.col("doc_id").alias("id"), "text", "lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate component.

    Of rows that repeat an id and its text one stays; other texts under the same id count as
    documents of their own.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        copies = near_duplicates(docs).where(~F.col("kept")).select(F.col("id").alias("doc_id")).distinct()
        return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # One text keeps the repeated id; the others get keys beyond all usual ids.
    text = F.xxhash64("doc_id", "text")
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("_rows"), F.min(text).alias("_first")).where("_rows > 1")
    beyond = text.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rows = docs.join(repeated, "doc_id", "left").withColumn("_key", F.when(text != F.col("_first"), beyond).otherwise(F.col("doc_id")))
    copies = near_duplicates(rows, id_col="_key").where(~F.col("kept")).select(F.col("id").alias("_key")).distinct()
    kept = rows.join(copies, "_key", "left_anti")
    once = kept.where("_rows is not null").dropDuplicates(["_key"])
    return kept.where("_rows is null").unionByName(once).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mix_documents(docs)


def segment(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled subword segmentations of every document of the mix."""
    return sample_segmentations(docs, default_vocabulary())


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("segment", segment),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written to shared storage and read back."""
    scratch = f"{require_checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    return STAGES[-1][1](spark, docs, folder)
