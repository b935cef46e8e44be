"""File sinks for results: text folders, channel outputs and document collections.

There is no broker or document database here: a channel output is a folder
partitioned by ``channel`` that other jobs can read, as a table or as a
stream; a document collection is a JSON folder per channel.  Every writer
refuses to replace existing output unless ``overwrite`` is set.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_text(lines: DataFrame, path: str, column: str = "line", overwrite: bool = False, line_end: str | None = None) -> None:
    """Write one text line per row of ``column`` to the folder ``path``."""
    lines.select(F.col(column).alias("value")).write.mode(_mode(overwrite)).text(path, lineSep=line_end)


def write_text_per_channel(
    lines: DataFrame, path: str, column: str = "line", overwrite: bool = False
) -> None:
    """Write each channel's lines to its own text folder ``path/channel=<name>``.

    One write job for all channels; partition folders keep them apart.
    """
    lines.select("channel", F.col(column).alias("value")).write.mode(_mode(overwrite)).partitionBy(
        "channel"
    ).text(path)


def as_messages(lines: DataFrame, column: str = "line", keys: Iterable[str] = ("channel", "line")) -> DataFrame:
    """Lines as result messages: ``channel, delivery_id, received_at, body``.

    ``delivery_id`` is a 64-bit hash of the columns that identify a message,
    so publishing the same message again gives it the same number.
    """
    return lines.select(
        "channel", F.xxhash64(*keys).alias("delivery_id"), F.current_timestamp().alias("received_at"), F.col(column).alias("body")
    )


def publish_results(
    messages: DataFrame,
    path: str,
    overwrite: bool = False,
    fmt: str = "json",
    options: Mapping[str, str] | None = None,
) -> None:
    """Publish messages (see :func:`as_messages`), each channel to its own output.

    By default the output is a JSON-lines folder per channel; readers
    subscribe by reading ``path`` or ``path/channel=<name>`` as a table or a
    stream.  ``fmt`` and ``options`` name any other installed Spark sink.
    """
    messages.write.mode(_mode(overwrite)).format(fmt).options(**(options or {})).partitionBy("channel").save(path)


DOCUMENT_SCHEMA = "delivery_id bigint, Start string, `Values` string, channel string"


def write_documents(
    documents: DataFrame,
    path: str,
    overwrite: bool = False,
    fmt: str = "json",
    options: Mapping[str, str] | None = None,
) -> None:
    """Store documents ``(channel, Start, Values, ...)`` as one collection per channel."""
    documents.write.mode(_mode(overwrite)).format(fmt).options(**(options or {})).partitionBy("channel").save(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: ``delivery_id, channel, Start, Values``."""
    return spark.read.schema(DOCUMENT_SCHEMA).json(path).select("delivery_id", "channel", "Start", "Values")


def store_table(df: DataFrame, path: str, overwrite: bool = False, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write a typed table as Parquet and return a frame that reads it back."""
    df.write.mode(_mode(overwrite)).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def output_path(root: str, name: str) -> str:
    """Path of one named output below a job's output folder."""
    return os.path.join(root, name)
