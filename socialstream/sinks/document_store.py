"""Replace documents of a stored collection without rewriting it.

A store is the output folder of a result store job: ``documents`` holds one collection per
channel.  Replaced documents are added under ``replaced``, keyed by channel and ``Start``, and
win over the collection when read.  Replacing the same documents again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.sinks.files import read_documents
from socialstream.sinks.merged_tables import MergedTable, merge_batch, path_exists, read_merged

KEY = ["channel", "Start"]


def _newest(rows: DataFrame) -> DataFrame:
    newest = F.max(F.struct("version", "Values")).alias("newest")
    return rows.groupBy(*KEY).agg(newest).select(*KEY, "newest.Values", "newest.version")


REPLACED = MergedTable("channel string, Start string, `Values` string, version bigint", _newest)


def replace_documents(documents: DataFrame, store: str) -> None:
    """Store documents in place of those with the same channel and ``Start``, or add them."""
    spark, table = documents.sparkSession, f"{store}/replaced"
    version = 0
    if path_exists(spark, f"{table}/parts"):
        version = (spark.read.schema("version bigint").parquet(f"{table}/parts").agg(F.max("version")).first()[0] or 0) + 1
    merge_batch(documents.select(*KEY, "Values", F.lit(version).cast("long").alias("version")), REPLACED, table, version)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Current documents of a store: ``channel, Start, Values``."""
    stored = read_documents(spark, f"{store}/documents").select(*KEY, "Values") if path_exists(spark, f"{store}/documents") else None
    if not path_exists(spark, f"{store}/replaced/parts"):
        return stored
    replaced = read_merged(spark, REPLACED, f"{store}/replaced").select(*KEY, "Values")
    return replaced if stored is None else stored.join(replaced, KEY, "left_anti").unionByName(replaced)
