"""Readers for the captured input queues and result channels.

Each input queue is stored as a table of deliveries
``(delivery_id bigint, received_at timestamp, line string)``; the result
channels as ``(delivery_id, received_at, channel, body)``.  Readers only
select columns, so Catalyst prunes the Parquet scan to what a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.operators.arrival import number_rows
from socialstream.session import cut_lineage

# Input queues and the table that captures each of them.
FEED_TABLES = {
    "friendship": "friendship_log",
    "post": "post_log",
    "comment": "comment_log",
}
RESULT_TABLE = "result_msgs"


def table_path(folder: str, table: str) -> str:
    """Path of a captured table inside ``folder``."""
    return os.path.join(folder, f"{table}.parquet")


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Deliveries of one input queue: ``delivery_id, received_at, line``."""
    return spark.read.parquet(table_path(folder, FEED_TABLES[feed])).select(
        "delivery_id", "received_at", "line"
    )


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries on the result channels: ``delivery_id, received_at, channel, body``."""
    return spark.read.parquet(table_path(folder, RESULT_TABLE)).select(
        "delivery_id", "received_at", "channel", "body"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain dataset file line by line as ``value`` (no header handling)."""
    return spark.read.text(path)


def read_in_order(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Lines of a text dataset numbered from 1 by file name and place in the file: ``position, line``."""
    lines = spark.read.text(path, lineSep=line_end).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return number_rows(cut_lineage(lines), [], ["file", "block", "row"], "position").select("position", "line")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All deliveries of the three input queues as plain lines tagged with their queue.

    Columns ``feed, delivery_id, value``; the line is kept exactly as stored,
    nulls included.
    """
    parts = [
        read_feed(spark, folder, feed).select(
            F.lit(feed).alias("feed"), "delivery_id", F.col("line").alias("value")
        )
        for feed in FEED_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
