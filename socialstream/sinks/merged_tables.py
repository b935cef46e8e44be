"""Keyed tables kept up to date by adding parts, never by rewriting stored rows.

Each batch writes its own partial result under ``parts/batch_id=<id>``; a
reader merges the parts.  A batch that is replayed after a stop replaces only
its own part, so a stop at any moment loses nothing.  :func:`compact` writes
the merged rows to a new snapshot folder, which readers use once it is
complete; they then read only the parts that came later.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.operators.profiles import LATEST_ORDER


@dataclass(frozen=True)
class MergedTable:
    """A table's row layout and the aggregation that merges partial rows of the same key.

    ``merge`` must give the same rows however its input was split and merged before.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame]


def _sum_comments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "post_id").agg(F.sum("comments").cast("long").alias("comments"))


def _latest(key: str, values: list[str], count: str) -> Callable[[DataFrame], DataFrame]:
    def merge(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(key)
            .agg(F.max(F.struct(*LATEST_ORDER, *values)).alias("latest"), F.sum(count).cast("long").alias(count))
            .select(key, "latest.*", count)
        )

    return merge


DAILY_COUNTS = MergedTable("window_start timestamp, post_id bigint, comments bigint", _sum_comments)
CURRENT_POSTS = MergedTable(
    "post_id bigint, ts timestamp, received_at timestamp, delivery_id bigint, "
    "user_id bigint, post string, user_name string, versions bigint",
    _latest("post_id", ["user_id", "post", "user_name"], "versions"),
)
USER_DIRECTORY = MergedTable(
    "user_id bigint, ts timestamp, received_at timestamp, delivery_id bigint, user_name string, lines bigint",
    _latest("user_id", ["user_name"], "lines"),
)


def merge_batch(rows: DataFrame, kind: MergedTable, table: str, batch_id: int) -> None:
    """Add one batch of rows (each counting as one line) to the table."""
    (
        kind.merge(rows)
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{table}/parts")
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _newest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Last batch and path of the newest complete snapshot, on any Hadoop file system."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/snapshots/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [status.getPath().getParent() for status in found]
    return max(((int(f.getName().split("-")[0]), f.toString()) for f in folders), default=None)


def read_merged(spark: SparkSession, kind: MergedTable, table: str, upto: int | None = None) -> DataFrame:
    """Current rows of the table, or its rows as of batch ``upto``."""
    parts = spark.read.schema(f"{kind.schema}, batch_id bigint").parquet(f"{table}/parts")
    if upto is not None:
        parts = parts.where(F.col("batch_id") <= upto)
    snapshot = _newest_snapshot(spark, table)
    if snapshot is None:
        return kind.merge(parts.drop("batch_id"))
    last, path = snapshot
    later = parts.where(F.col("batch_id") > last).drop("batch_id")
    return kind.merge(spark.read.schema(kind.schema).parquet(path).unionByName(later))


def compact(spark: SparkSession, kind: MergedTable, table: str) -> None:
    """Write a snapshot of all batches so far; parts and older snapshots stay until an operator removes them."""
    last = spark.read.schema(f"{kind.schema}, batch_id bigint").parquet(f"{table}/parts").agg(F.max("batch_id")).first()[0]
    if last is not None:
        read_merged(spark, kind, table, upto=last).write.parquet(f"{table}/snapshots/{last}-{uuid.uuid4().hex}")
