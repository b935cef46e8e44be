"""Corpus queries over a folder of Parquet tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.llm.bm25_search import top_documents
from socialstream.llm.html_text import extract_main_text
from socialstream.llm.language_id import learn_languages, predict_languages
from socialstream.llm.masked_lm import pseudo_likelihood
from socialstream.llm.minhash_dedup import near_duplicates
from socialstream.llm.mixing import mixing_plan
from socialstream.llm.quality_votes import learn_quality, score_quality
from socialstream.llm.subword_sampling import Vocabulary, sample_segmentations
from socialstream.llm.vector_dedup import near_duplicate_vectors

PIECE_MODEL = "piece_bpe_32k.model"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def default_vocabulary() -> Vocabulary:
    """The subword vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return Vocabulary.from_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihood(_read(spark, folder, "documents"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled subword segmentations of every document, with inclusion scores and the text they decode to."""
    return sample_segmentations(_read(spark, folder, "documents"), default_vocabulary(), decoded=True)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing_plan(_read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, by shingles of two words."""
    return near_duplicates(_read(spark, folder, "documents"), words=2).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_main_text(_read(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every fiftieth document."""
    docs = _read(spark, folder, "documents")
    return top_documents(docs, docs.where(F.col("doc_id") % 50 == 0))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    return near_duplicate_vectors(_read(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of them is held out from learning."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = docs.where(~held_out).join(labels.select("doc_id", "quality"), "doc_id")
    space = learn_quality(labelled.select(F.col("doc_id").alias("id"), "text", F.col("quality").alias("label")))
    return score_quality(docs, space).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    )
